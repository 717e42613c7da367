"""Written intermediate tables, and this package for the Python workers."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from landfall.session import run_folder

PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared checkpoint folder and go on from the copy.

    What several later steps read is computed once, and a lost executor costs
    a read of that copy instead of a recomputation.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, so that executors need not have it installed."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    scratch = tempfile.mkdtemp(prefix="landfall-package-")  # Spark's driver serves the file from here
    atexit.register(shutil.rmtree, scratch, ignore_errors=True)
    context.addPyFile(shutil.make_archive(os.path.join(scratch, "landfall-package"), "zip",
                                          os.path.dirname(PACKAGE_DIR), os.path.basename(PACKAGE_DIR)))
    _shipped.add(context.applicationId)
