"""Readers for a labelled text corpus stored as a ``<category>/<file>`` tree.

A corpus arrives either as a folder tree (one file per document, the folder
is the category) or as a table of ``(path, text)`` rows. Both become the same
``docs`` relation: ``(doc STRING, category STRING, text STRING)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.paths import last_segments, path_category
from tessera.functions.text import text_lines

DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def docs_from_table(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The ``docs`` relation of a ``(path, text)`` table; the path is the document id."""
    return files.select(
        F.col(path_col).alias("doc"),
        path_category(path_col).alias("category"),
        F.col(text_col).alias("text"),
    )


def _file_names(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``name`` of every file that ``files`` was opened on, as ``input_file_name`` gives it, empty files included.

    The names stay in the JVM, where Spark has listed them already.
    """
    jvm = spark.sparkContext._jvm
    names = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles())
    return DataFrame(spark._jsparkSession.createDataset(names, jvm.org.apache.spark.sql.Encoders.STRING()), spark).toDF("name")


def corpus_scan(spark: SparkSession, root: str) -> DataFrame:
    """Reads a corpus tree recursively, one whole file per row, as ``docs``.

    The document id is the last two path segments (``health/0123.txt``) and the
    category the folder. Files are read as bytes and decoded as UTF-8, so line
    endings, blanks and case are kept exactly; bytes that are no UTF-8 become
    replacement characters and empty files rows with an empty text.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    texts = files.select(F.input_file_name().alias("name"), F.make_valid_utf8(F.col("content").cast("string")).alias("text"))
    # Spark reads files in byte ranges, of which an empty file has none, so these come from the listing only.
    found = _file_names(spark, files).join(texts, "name", "left")
    path = F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B")))
    found = found.select(path.alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    doc = last_segments("path", 2)
    return found.select(doc.alias("doc"), path_category(doc).alias("category"), F.col("text"))


def text_line_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder of files, as Spark's line reader yields them."""
    return spark.read.text(path).select(F.col("value").alias("text"))


def table_lines(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The lines of every text of a ``(path, text)`` table: ``(path, line_no, line)``.

    Lines split at LF, CR LF or a lone CR; ``line_no`` is 1-based; empty texts
    have no lines.
    """
    exploded = files.select(F.col(path_col).alias("path"), F.posexplode(text_lines(text_col)).alias("pos", "line"))
    return exploded.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
