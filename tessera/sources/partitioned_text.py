"""Reader for line files stored one folder per value of a key, as the partitioned line writer stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_partitioned_lines(spark: SparkSession, path: str, partition_col: str, kind: str = "bigint") -> DataFrame:
    """``(value, partition_col)`` of every line under ``path``; no folders means no rows.

    The folder value is found by Spark's partition discovery and cast to
    ``kind``. An output with no folder at all (nothing was written) has no
    partition column to discover, so it is added as a null column of ``kind``.
    """
    lines = spark.read.text(path)
    if partition_col not in lines.columns:
        return lines.select("value", F.lit(None).cast(kind).alias(partition_col))
    return lines.select("value", F.col(partition_col).cast(kind).alias(partition_col))
