"""Reading the Parquet tables that the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps projections and filters of later operators in the scan, so
    a job that needs two columns reads only those two.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
