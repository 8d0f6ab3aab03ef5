"""Writers for the plain-text layouts the batch jobs exchange.

Every writer creates its output folder, failing rather than removing anything
if it already exists, and writes with Spark's text source, so the work is
spread over the executors; an ordered export keeps the order of its
range-partitioned part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain(col: str):
    """A column as plain text: integers and doubles in Spark's decimal form."""
    return F.col(col).cast("string")


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Writes one text line per row into the new folder ``path``."""
    lines.select(F.col(line_col).alias("value")).write.text(path)


def write_key_value(df: DataFrame, path: str, keys: list[str], value: str, value_sep: str = " ") -> None:
    """Writes ``key1 key2 ... value`` lines.

    Key fields are joined by single spaces and the value follows ``value_sep``:
    a space for matrix files, a tab for report files.
    """
    key = F.concat_ws(" ", *[plain(k) for k in keys])
    line = F.concat(key, F.lit(value_sep), plain(value))
    write_lines(df.select(line.alias("line")), path)


def write_sorted_key_value(df: DataFrame, path: str, keys: list[str], value: str, value_sep: str = " ") -> None:
    """As ``write_key_value``, with lines stored in ascending key order.

    The sort is a range-partitioned global sort, so part files follow one
    another in key order and no single task holds the whole output.
    """
    key = F.concat_ws(" ", *[plain(k) for k in keys])
    line = F.concat(key, F.lit(value_sep), plain(value))
    ordered = df.orderBy(*[F.col(k).asc() for k in keys]).select(line.alias("value"))
    ordered.write.text(path)


def write_partitioned_lines(df: DataFrame, path: str, partition_col: str, line_col: str = "line") -> None:
    """Writes lines into one sub-folder per value of ``partition_col`` under the new folder ``path``.

    Rows are first clustered by the partition value so each folder is written
    by one task as one file instead of one file per input partition.
    """
    out = df.select(F.col(partition_col), F.col(line_col).alias("value"))
    out.repartition(partition_col).write.partitionBy(partition_col).text(path)
