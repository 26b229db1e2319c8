"""mlyard: training-set assembly and ML experiment analytics on Apache Spark.

The library turns raw registry, experiment-tracking and job tables into
training sets, comparison tables and reports.  Every operator is a plain
function over DataFrames built from Spark's own relational operators, so
Catalyst and adaptive query execution choose the physical plan.

Subpackages
-----------
sources    readers with declared schemas, SQL sources and spines
functions  column expressions (time conversion, array cleaning, parsing)
operators  DataFrame -> DataFrame operators for features, runs, models,
           jobs and registry changes
sinks      versioned table publishing with an atomic pointer swap
plans      end-to-end jobs: read the tables under a folder, run operators
streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
