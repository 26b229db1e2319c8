"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator with a general interface and the job that
applies it to a folder of tables (`documents`, `labels`, `embeddings`).
Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Spark sends this subpackage's functions to the executors themselves, so they need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
