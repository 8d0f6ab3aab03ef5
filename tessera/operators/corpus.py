"""Corpus analytics: word counts, the term-document matrix, TF-IDF and top terms.

Every function maps DataFrames to a DataFrame and adds no action, so a chain
of them stays one lazy plan that Catalyst optimizes as a whole. Inputs use the
relation names of the package:

* ``docs``: ``(doc STRING, category STRING, text STRING)``, one row per file.
* ``cells``: ``(term STRING, doc STRING, freq BIGINT)``, the sparse
  term-document matrix, one row per (term, doc).
* ``scores``: ``(term STRING, doc STRING, tfidf DOUBLE)``.

Scale notes. Counting explodes tokens and aggregates with a map-side partial
aggregate, so the shuffle carries at most one row per distinct (term, doc) of a
partition. Per-term and per-document statistics are aggregates joined back on
their key, never windows over a term: a very common term then costs one
partially aggregated row per partition, and adaptive execution splits the hot
join partition or broadcasts a side that turns out small at run time. The
one-row corpus size enters as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.paths import path_category
from tessera.functions.text import is_term, term_candidates, whitespace_tokens

# The frequency cut of the TF-IDF chain: a cell is kept when counted this often.
DEFAULT_MIN_FREQ = 3

# Scale of the integer arithmetic used by the truncated TF-IDF form.
MICRO = 1_000_000


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every whitespace-separated token, case and punctuation kept.

    Returns ``(word STRING, n BIGINT)``.
    """
    words = lines.select(F.explode(whitespace_tokens(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def doc_terms(docs: DataFrame, stop: DataFrame | None = None, case_sensitive: bool = False) -> DataFrame:
    """One row per term occurrence: ``(doc, term)``.

    Text is lower-cased unless ``case_sensitive``; terms are letter, digit and
    underscore runs whose first character is an ASCII digit or a-z. Terms equal
    to a stop word, compared exactly as stored, are dropped. The stop list is a
    small side input: Spark broadcasts it when its size estimate is under the
    broadcast threshold and shuffles otherwise.
    """
    # The explicit not-null test on ``doc`` is the one the optimizer infers on
    # branches joined by document; stating it everywhere keeps the branches of
    # the TF-IDF plan identical, so they share one tokenizing shuffle.
    terms = (
        docs.filter(F.col("doc").isNotNull())
        .select("doc", F.explode(term_candidates("text", case_sensitive)).alias("term"))
        .filter(is_term("term"))
    )
    if stop is not None:
        words = stop.select(F.col("word").alias("term")).filter(F.col("term").isNotNull())
        terms = terms.join(words, "term", "left_anti")
    return terms


def term_doc_counts(docs: DataFrame, stop: DataFrame | None = None, case_sensitive: bool = False) -> DataFrame:
    """The term-document count matrix ``(term, doc, freq)``."""
    return doc_terms(docs, stop, case_sensitive).groupBy("term", "doc").agg(F.count(F.lit(1)).alias("freq"))


def neighbour_pairs(docs: DataFrame) -> DataFrame:
    """Occurrences of every two neighbouring tokens: ``(first_term, second_term, n)``.

    Tokens are all letter, digit and underscore runs of the lower-cased text.
    """
    tokens = docs.select(term_candidates("text").alias("t")).filter(F.size("t") > 1)
    pairs = F.arrays_zip(F.slice("t", F.lit(1), F.size("t") - 1).alias("a"), F.slice("t", F.lit(2), F.size("t") - 1).alias("b"))
    pair = tokens.select(F.explode(pairs).alias("p")).select(F.col("p.a").alias("first_term"), F.col("p.b").alias("second_term"))
    return pair.groupBy("first_term", "second_term").agg(F.count(F.lit(1)).alias("n"))


def phrases(pairs: DataFrame, stop: DataFrame, min_count: int = 3, min_score: float = 10.83) -> DataFrame:
    """Pairs of terms that stand together far more often than chance explains: ``(first_term, second_term, n, score)``.

    The score is the log-likelihood ratio of the pair's two-by-two table: how often
    the first token is followed by the second, by another, and how often
    another is followed by each. ``min_score`` 10.83 is a chance of one in a thousand.
    Rare pairs and those with stop words leave before the joins, after they were
    counted in the sums.
    """
    firsts = pairs.groupBy("first_term").agg(F.sum("n").alias("row"))
    seconds = pairs.groupBy("second_term").agg(F.sum("n").alias("col"))
    words = stop.filter(F.col("word").isNotNull())
    kept = pairs.filter((F.col("n") >= min_count) & is_term("first_term") & is_term("second_term"))
    for term in ("first_term", "second_term"):
        kept = kept.join(words.select(F.col("word").alias(term)), term, "left_anti")
    total = pairs.agg(F.sum("n").alias("total")).scalar()
    table = kept.join(firsts, "first_term").join(seconds, "second_term").withColumn("total", total)
    n, row, col, total = (F.col(c).cast("double") for c in ("n", "row", "col", "total"))
    cells = [(n, row, col), (row - n, row, total - col), (col - n, total - row, col), (total - row - col + n, total - row, total - col)]
    score = sum((F.when(o > 0, o * F.log(o * total / (r * c))).otherwise(0.0) for o, r, c in cells), F.lit(0.0)) * 2
    scored = table.withColumn("score", score).filter((n * total > row * col) & (F.col("score") >= min_score))
    return scored.select("first_term", "second_term", "n", "score")


def min_frequency_filter(cells: DataFrame, min_freq: int = DEFAULT_MIN_FREQ) -> DataFrame:
    """Keeps cells counted at least ``min_freq`` times; the test is per cell."""
    return cells.filter(F.col("freq") >= F.lit(min_freq))


def sum_repeated_cells(cells: DataFrame) -> DataFrame:
    """Sums the counts of repeated (term, doc) keys, as imported matrices may hold them."""
    return cells.groupBy("term", "doc").agg(F.sum("freq").alias("freq"))


def term_totals(cells: DataFrame) -> DataFrame:
    """Total occurrences of every term: ``(term, total)``."""
    return cells.groupBy("term").agg(F.sum("freq").alias("total"))


def top_terms(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms, ties broken by term: ``(rank, term, total)``.

    ``orderBy(...).limit(k)`` plans as a take-ordered operator: every partition
    keeps its best ``k`` rows and only those reach the final merge.
    """
    best = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("term").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "term", "total")


def doc_length(cells: DataFrame) -> DataFrame:
    """Length of every document in counted terms: ``(doc, doc_len)``."""
    return cells.groupBy("doc").agg(F.sum("freq").alias("doc_len"))


def doc_frequency(cells: DataFrame) -> DataFrame:
    """Number of cells, hence documents, of every term: ``(term, doc_freq)``."""
    return cells.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def corpus_size(cells: DataFrame) -> DataFrame:
    """Exact number of distinct documents among the cells: one row ``(n_docs)``."""
    return doc_length(cells).agg(F.count(F.lit(1)).alias("n_docs"))


def join_doc_length(cells: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Attaches ``doc_len`` to every cell by an equi-join on ``doc``."""
    lengths = doc_length(cells) if lengths is None else lengths
    return cells.join(lengths, "doc", "inner").select("term", "doc", "freq", "doc_len")


def join_doc_frequency(cells: DataFrame, freqs: DataFrame | None = None) -> DataFrame:
    """Attaches ``doc_freq`` by an equi-join on ``term``."""
    freqs = doc_frequency(cells) if freqs is None else freqs
    return cells.join(freqs, "term", "inner")


def join_corpus_size(cells: DataFrame, size: DataFrame) -> DataFrame:
    """Attaches the one-row corpus size to every cell as ``n_docs``.

    The size is a scalar subquery: Spark runs the global aggregate once and
    puts its single value into the projection, so the cells are neither
    joined nor shuffled for it.
    """
    return cells.withColumn("n_docs", size.select("n_docs").scalar())


def cell_statistics(cells: DataFrame) -> DataFrame:
    """Cells with ``doc_len``, ``doc_freq`` and ``n_docs`` attached."""
    lengths = doc_length(cells)
    with_freq = join_doc_frequency(cells, doc_frequency(cells))
    with_len = with_freq.join(lengths, "doc").select("term", "doc", "freq", "doc_len", "doc_freq")
    return join_corpus_size(with_len, lengths.agg(F.count(F.lit(1)).alias("n_docs")))


def tfidf_expression(mode: str = "truncated"):
    """TF-IDF of a row holding ``freq``, ``doc_len``, ``doc_freq`` and ``n_docs``.

    ``truncated`` keeps the integer divisions of the original batch jobs:
    ``((freq * 10^6) div doc_len) * log10(n_docs div doc_freq) / 10^6``, so a
    term in more than half the documents scores 0. ``exact`` uses real
    divisions. Both round to six places.
    """
    if mode == "truncated":
        tf = F.expr(f"(freq * {MICRO}) div doc_len")
        idf = F.log10(F.expr("n_docs div doc_freq"))
        return F.round(tf * idf / F.lit(float(MICRO)), 6)
    if mode == "exact":
        return F.round((F.col("freq") / F.col("doc_len")) * F.log10(F.col("n_docs") / F.col("doc_freq")), 6)
    raise ValueError(f"unknown TF-IDF mode: {mode!r}")


def tfidf(cells: DataFrame, mode: str = "truncated") -> DataFrame:
    """TF-IDF of every cell: ``(term, doc, tfidf)``."""
    stats = cell_statistics(cells)
    return stats.select("term", "doc", tfidf_expression(mode).alias("tfidf"))


def category_sizes(docs: DataFrame) -> DataFrame:
    """Documents per category: ``(category, category_docs)``, empty documents included."""
    return docs.groupBy("category").agg(F.count(F.lit(1)).alias("category_docs"))


def category_avg_tfidf(scores: DataFrame, sizes: DataFrame) -> DataFrame:
    """Average score of each term over all documents of each category.

    A document without the term counts as zero, so the divisor is the category
    size rather than the number of scores. Six-place scores are summed exactly
    as integer millionths and the quotient is rounded half up, so the result
    does not depend on the order of a floating-point sum.
    Returns ``(category, term, avg_tfidf)``.
    """
    micro = F.round(F.col("tfidf") * F.lit(float(MICRO))).cast("bigint")
    sums = (
        scores.select(path_category("doc").alias("category"), "term", micro.alias("micro"))
        .groupBy("category", "term")
        .agg(F.sum("micro").alias("micro_sum"))
    )
    joined = sums.join(sizes, "category", "left")
    # Round half up of micro_sum / category_docs in integers; scores are never negative.
    avg = F.expr("(2 * micro_sum + category_docs) div (2 * category_docs)")
    return joined.select("category", "term", (avg / F.lit(float(MICRO))).alias("avg_tfidf"))


def category_top_terms(averages: DataFrame, k: int = 5) -> DataFrame:
    """The best ``k`` terms of every category: ``(category, rank, term, avg_tfidf)``.

    A ``row_number`` window with a ``rank <= k`` filter plans as a window group
    limit: each partition keeps at most ``k`` rows per category before the
    shuffle, so a large category does not pile all its terms into one task.
    """
    w = Window.partitionBy("category").orderBy(F.col("avg_tfidf").desc(), F.col("term").asc())
    ranked = averages.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("category", "rank", "term", "avg_tfidf")
