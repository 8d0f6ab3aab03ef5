"""Quality rules: fixed bounds, then robust outlier rejection per language and source.

Every text gets a few statistics. Texts that break a fixed bound go. The others
are held against their own kind: for each language and source a minimum
covariance determinant estimate gives the centre and spread of the bulk of the
transformed statistics, and a text far outside by Mahalanobis distance goes too.

The estimate starts from medians and absolute deviations and takes
concentration steps: keep the nearest rows of each group, estimate again. Every
step is a grouped aggregate over narrow rows, so a group of any size is spread
over all tasks and only one row per group is ever gathered in one place.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tessera.sources.tables import read_table
from tessera.storage import ensure_checkpoint_dir

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Share of a group's rows that the estimate rests on.
CORE = 0.75
STEPS = 3
#: Groups with fewer rows are judged by all rows of their language, and small languages by all rows; below it even then, nothing is rejected.
LEAST_ROWS = 100
#: Squared distance beyond which a text goes: 4 statistics, chance below one in a million for normal data.
LIMIT = 36.0
#: Fitted groups are broadcast up to this number, about 200 bytes each, and joined by a shuffle beyond.
BROADCAST_GROUPS = 50_000
#: Least spread of each transformed statistic, so that uniform groups don't reject small changes. For the roots of the two shares of
#: repeats it is small enough that half the lines, or two fifths of the words, are too many by themselves.
GRANTED = (0.1, 0.5, 0.1, 0.09)
#: The nearest CORE of normal data in 4 dimensions has this part of the whole's variance.
CORE_VARIANCE = 0.673


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text; all 0 for a null or empty one."""
    if not text:
        return (0,) * len(STATISTICS)
    words = text.encode().split()
    n, repeated = len(words), 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        seen, first, covered = {}, 0, bytearray(n)
        for i, window in enumerate(windows):
            first = seen.setdefault(window, i)
            if first != i:
                covered[first:first + 3] = covered[i:i + 3] = b"\1\1\1"
        repeated = sum(covered)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (n, len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines))


@F.pandas_udf(reduce(lambda kind, name: kind.add(name, LongType()), STATISTICS, StructType()))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS)


def _features() -> list[Column]:
    """Statistics on scales where ordinary texts spread about evenly: word length, symbols, repeats."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [
        F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        F.log(F.col("n_symbols") / F.greatest("word_chars", F.lit(1)) + 0.001),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(moments: pd.Series) -> pd.Series:
    """The inverse covariance, row by row, from ``(count, sums, sums of products)``."""
    p = len(GRANTED)

    def one(values) -> np.ndarray:
        count, sums, products = values[0], np.array(values[1:1 + p]), np.array(values[1 + p:]).reshape(p, p)
        mean = sums / count
        return np.linalg.inv((products / count - np.outer(mean, mean)) / CORE_VARIANCE + np.diag(np.square(GRANTED))).ravel()

    return moments.map(one)


def _distance() -> Column:
    p = range(len(GRANTED))
    off = [F.col("x")[i] - F.col("centre")[i] for i in p]
    return reduce(add, (off[i] * off[j] * F.col("inverse")[i * len(GRANTED) + j] for i in p for j in p))


def fit_groups(rows: DataFrame, few: bool) -> DataFrame:
    """``cell``, ``centre`` and ``inverse`` covariance for each group of ``(cell, x)`` rows with LEAST_ROWS or more.

    With ``few`` groups what is known of them is broadcast, so that the rows of a large one stay where they are.
    """
    held = F.broadcast if few else lambda groups: groups
    p = range(len(GRANTED))
    start = rows.groupBy("cell").agg(
        F.count("*").alias("n"), F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in p)).alias("centre"))
    off = rows.join(held(start.where(F.col("n") >= LEAST_ROWS)), "cell")
    spread = [F.percentile_approx(F.abs(F.col("x")[i] - F.col("centre")[i]), 0.5, 1000) * 1.4826 for i in p]
    wide = off.groupBy("cell").agg(F.first("centre").alias("centre"), F.array(*spread).alias("spread"))
    diagonal = [1 / (F.col("spread")[i] ** 2 + GRANTED[i] ** 2) if i == j else F.lit(0.0) for i in p for j in p]
    groups = wide.select("cell", "centre", F.array(*diagonal).alias("inverse")).checkpoint()
    for _ in range(STEPS):
        near = rows.join(held(groups), "cell").select("cell", "x", _distance().alias("distance"))
        cut = near.groupBy("cell").agg(F.percentile_approx("distance", CORE, 1000).alias("cut"))
        sums = [F.sum(F.col("x")[i]) for i in p] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i in p for j in p]
        moments = near.join(held(cut), "cell").where("distance <= cut").groupBy("cell").agg(
            F.array(F.count("*").cast("double"), *sums).alias("m"))
        centre = F.transform(F.slice("m", 2, len(GRANTED)), lambda s: s / F.col("m")[0])
        groups = moments.select("cell", centre.alias("centre"), _inverse("m").alias("inverse")).checkpoint()
    return groups


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``quality`` struct: the statistics, ``base_failed``, squared ``distance`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``. A null or empty text has
    no words and fails; null languages and sources form groups of their own; a
    text has a null distance and stays if there are too few rows in all to judge it.
    Repeated rows are judged alike, an empty table stays empty, and a column
    already named ``quality`` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("s.n_words") < 50) | (100 * F.col("s.n_repeat_words") > 50 * F.col("s.n_words"))
    own = F.to_json(F.array("lang", "source"))
    narrow = docs.select(_statistics("text").alias("s"), own.alias("own"), F.to_json(F.array("lang")).alias("shared"))
    narrow = narrow.where(~failed).select("own", "shared", "s.*").select("own", "shared", F.array(*_features()).alias("x")).checkpoint()
    sizes = narrow.groupBy("own", "shared").count().checkpoint()
    languages = sizes.groupBy("shared").agg(F.sum("count").alias("in_language"))
    everything = F.lit("[]")
    cell = F.when(F.col("count") >= LEAST_ROWS, F.col("own")).when(F.col("in_language") >= LEAST_ROWS, F.col("shared")).otherwise(everything)
    cells = sizes.join(languages, "shared").select("own", cell.alias("cell")).checkpoint()
    # A group's rows count for its own estimate and for the wider ones that small groups need.
    serves = sizes.select("own", F.explode(F.array("own", "shared", everything)).alias("cell")).join(cells.select("cell").distinct(), "cell").checkpoint()
    few = sizes.count() <= BROADCAST_GROUPS
    member = narrow.join(F.broadcast(serves) if few else serves, "own").select("cell", "x")
    fits = cells.join(fit_groups(member, few), "cell").select("own", "centre", "inverse").checkpoint()
    if few:
        fits = F.broadcast(fits)
    # The rows travel as one struct, so that no column of theirs can clash with the names used here.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), own.alias("own"), _statistics("text").alias("s"))
    rows = rows.withColumn("failed", failed).select("row", "own", "failed", "s", "s.*")
    rows = rows.select("row", "own", "failed", "s", F.array(*_features()).alias("x")).join(fits, "own", "left")
    distance = F.when(~F.col("failed"), _distance())
    rows = rows.select("row", F.struct(
        "s.*", F.col("failed").alias("base_failed"), distance.alias("distance"),
        (~F.col("failed") & F.coalesce(distance <= LIMIT, F.lit(True))).alias("kept")).alias("quality"))
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "quality"), "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return judge_quality(docs).select("doc_id", *(F.col("quality")[n].alias(n) for n in names))
