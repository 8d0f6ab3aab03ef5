"""Reader for labelled points stored as ``label,x1,x2`` CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A line holding this word is a header line, wherever it appears.
HEADER_MARK = "class"


def read_labelled_points(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``label,x1,x2`` lines into ``(label INT, x1 DOUBLE, x2 DOUBLE)``.

    Files may each start with a header; every line containing ``class`` is
    skipped as one. Fields split at commas; an empty, missing or unparseable
    field becomes null rather than failing the read, and repeated lines stay
    repeated. The file is read as text so a header in the middle of a
    concatenated file is skipped too, which the CSV reader's header option
    would not do.
    """
    lines = spark.read.text(path).filter(~F.col("value").contains(HEADER_MARK))
    fields = F.split(F.col("value"), ",", -1)
    return lines.select(
        F.trim(F.get(fields, 0)).try_cast("int").alias("label"),
        F.trim(F.get(fields, 1)).try_cast("double").alias("x1"),
        F.trim(F.get(fields, 2)).try_cast("double").alias("x2"),
    )
