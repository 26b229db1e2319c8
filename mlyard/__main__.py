"""Run one job from the command line.

    spark-submit mlyard/__main__.py <job> <tables-folder> [--save TABLE] [--show N]

`<job>` is the name of a function in `mlyard.plans.training`, `.tracking`,
`.models`, `.jobs`, `.registry` or `.streams` that takes (spark, folder).
With `--save`, the result is written as a new version of catalog table
TABLE; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))  # when run as a file

from mlyard.plans import jobs, models, registry, streams, tracking, training
from mlyard.session import build_session
from mlyard.sinks import publish_table

MODULES = (training, tracking, models, jobs, registry, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if len(required) == 2:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mlyard", description="Run one mlyard job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--save", help="publish the result as this catalog table")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)
    spark = build_session()
    df = find_job(args.job)(spark, args.root)
    if args.save:
        print(publish_table(df, args.save))
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
