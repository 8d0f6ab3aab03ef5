"""Batch jobs of the corpus chain: from raw files and a stop-word list to reports.

Each job takes a session and the folder of Parquet tables holding
``corpus_files (path, text)`` and ``stop_words (word)``. Jobs with a text
output write it to ``out`` as a new version that replaces earlier ones (see
``tessera.storage``), and return the stored result read back as typed columns; the
returned DataFrame is therefore exactly what a downstream job reading the files
sees, and the chain is computed once.

The chain, as one lazy plan per job but for the filtered cells, which TF-IDF stores::

    corpus_files -> terms -> (stop-word anti join) -> cells (term, doc, freq)
      -> frequency cut -> doc_len, doc_freq, n_docs -> TF-IDF
      -> per-category average (divided by all files of the category) -> top 5
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.paths import path_category, path_doc_no
from tessera.operators import corpus as ops
from tessera.sinks.text import write_key_value, write_sorted_key_value
from tessera.sources.corpus import docs_from_table, table_lines
from tessera.sources.matrix_text import read_fields, read_matrix_text
from tessera.sources.tables import read_table
from tessera.storage import checkpointed, ensure_checkpoint_dir, latest_version, new_version, output_path


def corpus_docs(spark: SparkSession, root: str) -> DataFrame:
    """The ``docs`` relation of the ``corpus_files`` table."""
    return docs_from_table(read_table(spark, root, "corpus_files"))


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def corpus_cells(spark: SparkSession, root: str, use_stop_words: bool = True, case_sensitive: bool = False) -> DataFrame:
    """The term-document count matrix of the corpus."""
    stop = stop_words(spark, root) if use_stop_words else None
    return ops.term_doc_counts(corpus_docs(spark, root), stop, case_sensitive)


def filtered_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells that survive the frequency cut; they feed every TF-IDF statistic."""
    return ops.min_frequency_filter(corpus_cells(spark, root))


def corpus_scores(spark: SparkSession, root: str, mode: str = "truncated") -> DataFrame:
    """TF-IDF of every filtered cell.

    The scores need the cells four times. Counting them shuffles every term of every document, of
    which few are frequent enough to stay, so those are stored once.
    """
    return ops.tfidf(checkpointed(filtered_cells(spark, root)), mode)


# ---------------------------------------------------------------- word counts


def word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whitespace-token counts over all corpus text, written as ``word<TAB>n`` lines."""
    with new_version(spark, out, "word_count") as path:
        counts = ops.word_count(read_table(spark, root, "corpus_files"))
        write_key_value(counts, path, ["word"], "n", "\t")
    return read_fields(spark, path, [("word", "string"), ("n", "bigint")], free="word", last_sep="\t")


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus file as lines: ``(path, line_no, line)``."""
    return table_lines(read_table(spark, root, "corpus_files"))


def doc_path_fields(spark: SparkSession, root: str) -> DataFrame:
    """Category and numeric file number of every document: ``(doc, category, doc_no)``."""
    files = read_table(spark, root, "corpus_files")
    return files.select(F.col("path").alias("doc"), path_category("path").alias("category"),
                        path_doc_no("path").alias("doc_no"))


# ---------------------------------------------------------------- the matrix

_CELL_FIELDS = [("term", "string"), ("doc", "string"), ("freq", "bigint")]


def term_doc_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The term-document matrix with stop words removed, written as ``term doc freq`` lines."""
    with new_version(spark, out, "term_doc_counts") as path:
        write_key_value(corpus_cells(spark, root), path, ["term", "doc"], "freq")
    return read_fields(spark, path, _CELL_FIELDS, free="doc")


def term_doc_counts_case_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """The matrix with case kept: capitalised tokens are not terms."""
    return corpus_cells(spark, root, case_sensitive=True)


def term_doc_counts_all_terms(spark: SparkSession, root: str) -> DataFrame:
    """The matrix when no stop-word list is given."""
    return corpus_cells(spark, root, use_stop_words=False)


def filtered_term_doc_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cells counted at least three times, written as ``term doc freq`` lines."""
    with new_version(spark, out, "filtered_term_doc_counts") as path:
        write_key_value(filtered_cells(spark, root), path, ["term", "doc"], "freq")
    return read_fields(spark, path, _CELL_FIELDS, free="doc")


def term_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every term over the corpus, before the frequency cut."""
    return ops.term_totals(corpus_cells(spark, root))


def top_terms(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The ``k`` most frequent terms, written as ``term<TAB>total`` lines in rank order."""
    with new_version(spark, out, "top_terms") as path:
        best = ops.top_terms(ops.term_totals(corpus_cells(spark, root)), k)
        # At most k rows: one ordered file keeps the rank order on disk.
        line = F.concat("term", F.lit("\t"), F.col("total").cast("string")).alias("value")
        best.repartition(1).sortWithinPartitions("rank").select(line).write.text(path)
    back = read_fields(spark, path, [("term", "string"), ("total", "bigint")], last_sep="\t")
    return ops.top_terms(back, k)


def matrix_text_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The matrix as ``term doc freq`` lines stored in ascending (term, doc) order."""
    with new_version(spark, out, "matrix_text_export") as path:
        write_sorted_key_value(corpus_cells(spark, root), path, ["term", "doc"], "freq")
    return spark.read.text(path).select(F.col("value").alias("line"))


def matrix_text_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exports the matrix as text and reads the lines back into typed cells.

    A document path holding a blank splits into more than three fields, so
    its lines are skipped by the reader, as any line of the wrong width is.
    """
    out = out or output_path(spark, "matrix_text_import")
    matrix_text_export(spark, root, out)
    return read_matrix_text(spark, latest_version(spark, out))


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Fixed two-word phrases of the corpus with how often they occur and how surely they are no accident.

    The counted pairs feed the sums of first and second words as well, so they are checkpointed.
    """
    ensure_checkpoint_dir(spark)
    return ops.phrases(ops.neighbour_pairs(corpus_docs(spark, root)).checkpoint(), stop_words(spark, root))


# ---------------------------------------------------------------- statistics


def doc_lengths(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Length of every document that keeps a cell, written as ``doc doc_len`` lines."""
    with new_version(spark, out, "doc_lengths") as path:
        write_key_value(ops.doc_length(filtered_cells(spark, root)), path, ["doc"], "doc_len")
    return read_fields(spark, path, [("doc", "string"), ("doc_len", "bigint")], free="doc")


def doc_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Documents per length bucket, to size partitions: 0 alone, then buckets that start at powers of two.

    Returns ``(bucket_start, n_docs, n_terms)``; documents without a counted term have length 0.
    """
    lengths = corpus_docs(spark, root).select("doc").join(ops.doc_length(filtered_cells(spark, root)), "doc", "left")
    length = F.coalesce("doc_len", F.lit(0)).cast("bigint")
    power = F.pow(F.lit(2), F.length(F.bin(length)) - 1).cast("bigint")
    buckets = lengths.select(F.when(length > 0, power).otherwise(0).cast("bigint").alias("bucket_start"), length.alias("n"))
    return buckets.groupBy("bucket_start").agg(F.count("*").alias("n_docs"), F.sum("n").alias("n_terms"))


def cells_with_doc_length(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Filtered cells with their document's length: ``term doc freq doc_len`` lines."""
    with new_version(spark, out, "cells_with_doc_length") as path:
        cells = ops.join_doc_length(filtered_cells(spark, root))
        write_key_value(cells, path, ["term", "doc", "freq"], "doc_len")
    return read_fields(spark, path, _CELL_FIELDS + [("doc_len", "bigint")], free="doc")


def doc_frequencies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Documents per term after the cut, written as ``term doc_freq`` lines."""
    with new_version(spark, out, "doc_frequencies") as path:
        write_key_value(ops.doc_frequency(filtered_cells(spark, root)), path, ["term"], "doc_freq")
    return read_fields(spark, path, [("term", "string"), ("doc_freq", "bigint")])


def cells_with_doc_frequency(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Filtered cells with length and document frequency: ``term doc freq doc_len doc_freq`` lines."""
    with new_version(spark, out, "cells_with_doc_frequency") as path:
        cells = filtered_cells(spark, root)
        stats = ops.join_doc_frequency(ops.join_doc_length(cells))
        write_key_value(stats, path, ["term", "doc", "freq", "doc_len"], "doc_freq")
    return read_fields(spark, path, _CELL_FIELDS + [("doc_len", "bigint"), ("doc_freq", "bigint")], free="doc")


def corpus_size(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Number of documents after the cut, written as one ``file n_docs`` line."""
    with new_version(spark, out, "corpus_size") as path:
        size = ops.corpus_size(filtered_cells(spark, root)).withColumn("key", F.lit("file"))
        write_key_value(size.coalesce(1), path, ["key"], "n_docs")
    return read_fields(spark, path, [("key", "string"), ("n_docs", "bigint")]).select("n_docs")


def tfidf_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Truncated TF-IDF of every filtered cell, written as ``term doc tfidf`` lines."""
    with new_version(spark, out, "tfidf_scores") as path:
        write_key_value(corpus_scores(spark, root), path, ["term", "doc"], "tfidf")
    return read_fields(spark, path, [("term", "string"), ("doc", "string"), ("tfidf", "double")], free="doc")


def tfidf_scores_exact(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF with real divisions."""
    return corpus_scores(spark, root, "exact")


# ---------------------------------------------------------------- categories


def category_sizes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Files per category folder, written as ``category category_docs`` lines."""
    with new_version(spark, out, "category_sizes") as path:
        write_key_value(ops.category_sizes(corpus_docs(spark, root)), path, ["category"], "category_docs")
    return read_fields(spark, path, [("category", "string"), ("category_docs", "bigint")], free="category")


def category_averages(spark: SparkSession, root: str, mode: str = "truncated") -> DataFrame:
    """Average TF-IDF of each term over all files of each category."""
    sizes = ops.category_sizes(corpus_docs(spark, root))
    return ops.category_avg_tfidf(corpus_scores(spark, root, mode), sizes)


def category_avg_tfidf(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Category averages, written as ``term category avg`` lines."""
    with new_version(spark, out, "category_avg_tfidf") as path:
        write_key_value(category_averages(spark, root), path, ["term", "category"], "avg_tfidf")
    back = read_fields(spark, path, [("term", "string"), ("category", "string"), ("avg_tfidf", "double")],
                       free="category")
    return back.select("category", "term", "avg_tfidf")


def category_top_terms(spark: SparkSession, root: str, k: int = 5, mode: str = "truncated",
                       out: str | None = None) -> DataFrame:
    """The ``k`` best terms per category, from raw files to a ``category term<TAB>avg`` report."""
    with new_version(spark, out, "category_top_terms" if mode == "truncated" else f"category_top_terms_{mode}") as path:
        best = ops.category_top_terms(category_averages(spark, root, mode), k)
        write_key_value(best, path, ["category", "term"], "avg_tfidf", "\t")
    back = read_fields(spark, path, [("category", "string"), ("term", "string"), ("avg_tfidf", "double")],
                       free="category", last_sep="\t")
    w = Window.partitionBy("category").orderBy(F.col("avg_tfidf").desc(), F.col("term").asc())
    return back.select("category", F.row_number().over(w).cast("int").alias("rank"), "term", "avg_tfidf")


def category_top_terms_exact(spark: SparkSession, root: str) -> DataFrame:
    """The best five terms per category when TF-IDF uses real divisions."""
    return category_top_terms(spark, root, mode="exact")
