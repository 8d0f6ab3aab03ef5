"""Prepares a corpus for training: rejects poor texts, removes repeats, mixes sources and encodes the result.

Each stage takes the session, the documents its predecessor kept and the folder
of tables. Its result is written and read again before the next one, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.copies import one_of_each
from tessera.llm.lines import drop_repeated_lines
from tessera.llm.mixing import mixed_documents
from tessera.llm.quality import judge_quality
from tessera.llm.sentencepiece import encode_pieces, read_model
from tessera.sources.tables import read_table
from tessera.storage import fresh_path

ROWS_AT_ONCE = 1000


def bound_batches(spark: SparkSession) -> None:
    """Hands texts to Python in small batches, since single texts can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    bound_batches(spark)
    return judge_quality(docs).where("quality.kept").select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those that had nothing else go."""
    left = drop_repeated_lines(docs, output="removed_lines")
    return left.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, stored in its order."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token ids, with each piece's bytes in the text.

    ``file`` and ``row`` say where the stored mix has the document; sorted by both, the rows are in its order.
    """
    bound_batches(spark)
    places = docs.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    pieces = encode_pieces(places, read_model())
    return pieces.select("file", "row", "doc_id", "source", "pieces.ids", "pieces.starts", "pieces.ends")


STAGES = [("quality", quality), ("lines", lines), ("copies", copies), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
