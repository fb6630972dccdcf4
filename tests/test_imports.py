"""Every module imports without a Spark session (no columns are built at import time)."""

import subprocess
import sys


def test_modules_import_without_a_session():
    code = (
        "import pkgutil, importlib, sprintlake\n"
        "for m in pkgutil.walk_packages(sprintlake.__path__, 'sprintlake.'):\n"
        "    importlib.import_module(m.name)\n"
        "from pyspark import SparkContext\n"
        "assert SparkContext._active_spark_context is None\n"
    )
    subprocess.run([sys.executable, "-c", code], check=True)
