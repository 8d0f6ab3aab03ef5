"""Language identification of texts that may mix several languages.

A model holds, per language, the likelihood of letter sequences (one to three
letters, hashed into a fixed number of cells), counted over all labelled texts.
A text is taken as a mixture: expectation-maximisation finds each language's
share of its letter sequences, and ends early once no shares can add a
language to those found. Languages join the text's set, largest share
first, only while the gain in likelihood outweighs a penalty that grows with the
text's length, so a short quotation or a name does not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from tessera.sources.tables import read_table

CELLS = 1 << 15
ROUNDS = 12
#: Gain in log-likelihood per added language: this many times half the logarithm of the number of sequences.
PENALTY = 8.0
#: Sequences handled at once; longer texts are counted piece by piece.
PIECE = 1 << 20
#: For every Unicode character, whether it is a letter; numbers such as a half or a circled two are none.
IS_LETTER = np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
BLANK = ord(" ")
UNKNOWN = "und"


def sequence_cells(text: str) -> np.ndarray:
    """The cells of a text's sequences of one, two and three letters, word borders counted as a letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = IS_LETTER[codes]
    # One blank stands before the first word and after each: of those between two words, the one that follows a letter.
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    codes = np.where(letter, codes, BLANK)[kept].astype(np.uint64)
    if len(codes) == 1:
        return np.zeros(0, np.int64)
    mix = lambda values, salt: ((values * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)) >> np.uint64(49)).astype(np.int64)
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    return np.concatenate((mix(codes[1:-1], 1 << 60), mix(pairs, 2 << 60), mix(triples, 3 << 60)))


def count_cells(texts: list[str]) -> np.ndarray:
    """How often each cell occurs in all the texts together."""
    counts = np.zeros(CELLS, np.int64)
    for text in texts:
        for at in range(0, len(text), PIECE):
            counts += np.bincount(sequence_cells(text[at:at + PIECE]), minlength=CELLS)
    return counts


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and their log-likelihoods per cell, from all rows with a text and a language.

    Each task adds up its own rows first, so the shuffle carries at most CELLS
    counts per language and task, and the driver gets one array of CELLS numbers
    per language. An empty table gives no language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("lang")["text"]:
                totals[name] = totals.get(name, 0) + count_cells(["\n".join(rows)])
        for name, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "cell": cells, "n": counts[cells]})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInPandas(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), CELLS), 0.5)
    for i, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[i, own["cell"]] += own["n"]
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(likelihoods: np.ndarray, counts: np.ndarray, goal: float | None = None) -> tuple[np.ndarray, float] | None:
    """Shares of the languages (rows) in the counted sequences (columns), and the log-likelihood they reach.

    With a ``goal``, the rounds end and give None once no shares can exceed that log-likelihood: it is
    concave in the shares, so it nowhere lies above its tangent at the shares of any round.
    """
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    total = counts.sum()
    for _ in range(ROUNDS if len(likelihoods) > 1 else 0):
        mixed = shares @ likelihoods
        slopes = likelihoods @ (counts / mixed)
        if goal is not None:
            reached = counts @ np.log(mixed)
            if reached + slopes.max() - total <= goal:
                return None
            goal = None if reached > goal else goal
        shares = shares * slopes / total
    return shares, float(counts @ np.log(shares @ likelihoods))


def language_set(text: str | None, names: list[str], table: np.ndarray) -> list[tuple[str, float]]:
    """The text's languages with their shares, largest first; none for a text without letters."""
    counts = count_cells([text]) if text else np.zeros(1, np.int64)
    cells = np.flatnonzero(counts > 0)
    if not len(cells) or not names:
        return []
    counts = counts[cells].astype(np.float64)
    logs = table[:, cells].astype(np.float64)
    likelihoods = np.exp(logs - table.take(cells, axis=1).max(axis=0))
    best = max(range(len(names)), key=lambda i: float(counts @ logs[i]))
    chosen = _mixture(likelihoods[[best]], counts)
    needed = PENALTY * np.log(counts.sum()) / 2 + 0.01 * counts.sum()
    every = _mixture(likelihoods, counts, chosen[1] + needed)
    order = [best] if every is None else [best, *(i for i in np.argsort(-every[0], kind="stable") if i != best)]
    for size in range(2, len(order) + 1):
        wider = _mixture(likelihoods[order[:size]], counts, chosen[1] + needed)
        if wider is None or wider[1] - chosen[1] <= needed:
            break
        chosen = wider
    found = sorted(zip(chosen[0].tolist(), (names[i] for i in order)), key=lambda x: (-x[0], x[1]))
    return [(name, min(1.0, share)) for share, name in found]


def identify_languages(df: DataFrame, names: list[str], table: np.ndarray, text: str = "text", output: str = "languages") -> DataFrame:
    """``df`` with an array of ``(lang, share)`` per row, the largest share first.

    Null and empty texts and those without letters have an empty array. Ties go
    to the first name. Repeated rows each get their result, an empty table stays
    empty, and a column already named ``output`` is replaced.
    """
    kind = ArrayType(StructType().add("lang", StringType()).add("share", DoubleType()))

    @F.pandas_udf(kind)
    def languages(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"lang": n, "share": s} for n, s in language_set(t, names, table)] for t in texts])

    return df.withColumn(output, languages(F.col(text)))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learnt from the four fifths of them that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    names, table = learn_languages(docs.where(~_held_out(F.col("doc_id"))).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), names, table)
    first = F.get("languages", F.lit(0))
    return found.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"),
        F.coalesce(first["lang"], F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(first["share"], F.lit(0.0)).alias("score"),
        F.transform("languages", lambda x: x["lang"]).alias("languages"))
