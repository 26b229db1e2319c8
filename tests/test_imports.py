"""Every module imports without a running Spark session (no work at import time)."""

import importlib
import pkgutil
import subprocess
import sys

import mlyard


def test_all_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(mlyard.__path__, "mlyard.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names if not n.endswith("__main__"))
    code += "from pyspark.sql import SparkSession\nassert SparkSession.getActiveSession() is None\n"
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=str(mlyard.__path__[0] + "/.."))
    assert done.returncode == 0, done.stderr[-2000:]
    assert importlib.import_module("mlyard.__main__").find_job
