"""Writers for cluster results as ``Cluster_<n>|<TAB><record>`` text lines.

Centers and memberships go to two folders. Numeric center lines put a blank
before the bar (``Cluster_1 |``); numeric records are ``label,x1,x2`` with the
truncated label as a whole number; mixed prototypes are
``term category/doc_no.txt tfidf`` and mixed members ``term doc tfidf``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sinks.text import write_lines


def _tag(bar: str) -> Column:
    return F.format_string(f"Cluster_%d{bar}\t", F.col("cluster"))


def numeric_center_lines(centers: DataFrame, whole_label: bool = True) -> DataFrame:
    label = F.col("c_label").cast("bigint").cast("string") if whole_label else F.col("c_label").cast("string")
    record = F.concat_ws(",", label, F.col("c_x1").cast("string"), F.col("c_x2").cast("string"))
    return centers.select(F.concat(_tag(" |"), record).alias("line"))


def numeric_member_lines(members: DataFrame) -> DataFrame:
    record = F.concat_ws(",", F.col("label").cast("string"), F.col("x1").cast("string"), F.col("x2").cast("string"))
    return members.select(F.concat(_tag("|"), record).alias("line"))


def mixed_center_lines(protos: DataFrame) -> DataFrame:
    doc = F.concat(F.col("category"), F.lit("/"), F.coalesce(F.col("doc_no").cast("string"), F.lit("")), F.lit(".txt"))
    record = F.concat_ws(" ", F.col("term"), doc, F.col("tfidf").cast("string"))
    return protos.select(F.concat(_tag("|"), record).alias("line"))


def mixed_member_lines(members: DataFrame) -> DataFrame:
    record = F.concat_ws(" ", F.col("term"), F.col("doc"), F.col("tfidf").cast("string"))
    return members.select(F.concat(_tag("|"), record).alias("line"))


def document_center_lines(centers: DataFrame) -> DataFrame:
    """A line ``Cluster_<n>|<TAB>term weight`` per term of each center."""
    return centers.select(F.concat(_tag("|"), F.concat_ws(" ", "term", F.col("weight").cast("string"))).alias("line"))


def document_member_lines(members: DataFrame) -> DataFrame:
    """A line ``Cluster_<n>|<TAB>doc similarity`` per document."""
    return members.select(F.concat(_tag("|"), F.concat_ws(" ", "doc", F.col("similarity").cast("string"))).alias("line"))


def write_clusters(center_lines: DataFrame, member_lines: DataFrame, path: str) -> None:
    """Writes the new folders ``path/centers`` and ``path/members``."""
    write_lines(center_lines.coalesce(1), f"{path}/centers")
    write_lines(member_lines, f"{path}/members")
