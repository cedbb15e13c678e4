"""Python workers find the package when Spark is started from another folder."""

from __future__ import annotations

import os
import subprocess
import sys

import cohortlens

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from cohortlens.plans import portal
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", len(portal.unpack_embedded_csv(spark, sys.argv[2]).collect()))
"""


def test_started_from_another_folder(sf001, tmp_path):
    home = os.path.dirname(os.path.dirname(os.path.abspath(cohortlens.__file__)))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, home, sf001], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split("rows")[-1]) > 0
