"""Give this package to executors, whatever folder Spark was started from."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_given: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send the package to Python workers once, unless they find it through PYTHONPATH or got it as an archive."""
    home, name = os.path.split(_PACKAGE)
    known = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    application = spark.sparkContext.applicationId
    if application in _given or home in known or not os.path.isdir(_PACKAGE):
        return
    _given.add(application)
    # Spark's driver serves this file to the executors.
    spark.sparkContext.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{name}", "zip", home, name))
