"""Removing lines that repeat an earlier one, exactly or nearly, across a corpus.

A line is the set of its words, a short one that of its words with their places, so
that it repeats only lines with the same words in the same order. Equal sets are merged first, and shared keys
bring together the sets that can be similar. Within such a group the join orders
each set's words by rarity and compares only lines that share one of their
rarest words (prefix filter), whose sizes allow the similarity (length filter)
and that have enough words left after the shared one (positional filter). What
remains is verified by counting the common words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sets import as_lists, clusters, key_lists, mix, search_clusters, set_hash, unused_names, word_hashes
from tessera.sources.tables import read_table
from tessera.storage import checkpointed

#: Shorter lines must agree in the order of their words too.
LEAST_WORDS = 5
PERCENT = 90
#: Texts whose lines are hashed together.
BATCH = 256
#: Earlier lines with the same rare word that a line is held against before all others.
FIRST_TRIES = 4
#: Pairs that are filtered at once, and words of pairs that are counted at once.
PAIRS = 500_000
PAIR_TOKENS = 2_000_000


def line_sets(texts: list[str | None], wanted: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes of the lines with text, their numbers, and each line's text and number.

    ``wanted`` may list the line numbers to take from each text; lines come in their
    order in the text.
    """
    found = []
    for owner, text in enumerate(texts):
        words, line = word_hashes(text)
        sizes = np.bincount(line)
        short = np.flatnonzero((sizes < LEAST_WORDS)[line])
        place = short - (np.cumsum(sizes) - sizes)[line[short]]
        words[short] = mix(words[short] + place.astype(np.uint64) + np.uint64(1))
        kept = sizes > 0
        if wanted is not None:
            kept &= np.isin(np.arange(len(sizes)), wanted[owner])
        numbers = np.flatnonzero(kept)
        found.append((words[kept[line]], sizes[kept], np.full(len(numbers), owner), numbers))
    hashes, sizes, owners, numbers = map(np.concatenate, zip(*found))
    line = np.repeat(np.arange(len(sizes)), sizes)
    # Hashed with its line, a word equals only its own repeats there.
    placed = hashes ^ mix(line.astype(np.uint64) + np.uint64(1))
    order = np.argsort(placed)
    placed, new = placed[order], np.ones(len(hashes), bool)
    new[order[1:][placed[1:] == placed[:-1]]] = False
    return hashes[new], np.bincount(line[new], minlength=len(sizes)), owners, numbers.astype(np.int32)


def _runs(costs: np.ndarray, most: int) -> list[slice]:
    """Consecutive slices whose costs add up to about ``most``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(costs) // most)) + 1
    return [slice(i, j) for i, j in zip([0, *cuts], [*cuts, len(costs)]) if i < j]


def _up_to(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each start."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def later_matches(sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The ``node`` of every set that is similar to one before it in the order of ``doc_id``, ``text_hash`` and ``line``."""
    sets = sets.sort_values(["doc_id", "text_hash", "line"], ignore_index=True)
    sizes = sets["tokens"].map(len).to_numpy()
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    words, number = np.unique(np.concatenate(sets["tokens"].tolist()), return_inverse=True)
    # Words are renumbered so that rare ones come first, in every set alike.
    rarity = np.argsort(np.argsort(np.bincount(number), kind="stable"), kind="stable")
    owner = np.repeat(np.arange(len(sizes)), sizes)
    held = np.sort(owner * len(words) + rarity[number])
    tokens, position = held - owner * len(words), np.arange(len(held)) - bounds[owner]
    # The index holds the prefixes only: for each word the sets with it, in order, and where it stands in them.
    index = np.flatnonzero(position <= sizes[owner] - -(-percent * sizes[owner] // 100))
    index = index[np.argsort(tokens[index], kind="stable")]
    holder, place, word = owner[index], position[index], tokens[index]
    first = np.searchsorted(word, word)
    earlier, similar = np.arange(len(index)) - first, np.zeros(len(sizes), bool)
    # Most repeats are similar to one of the first sets with their rare words, so only the rest is held against all others.
    for begin, end in ((0, FIRST_TRIES), (FIRST_TRIES, len(index))):
        entries = np.flatnonzero((earlier > begin) & ~similar[holder])
        counts = np.minimum(earlier[entries], end) - begin
        for run in _runs(counts, PAIRS):
            own, other = np.repeat(entries[run], counts[run]), _up_to(first[entries[run]] + begin, counts[run])
            a, b = holder[own], holder[other]
            needed = -(-percent * (sizes[a] + sizes[b]) // (100 + percent))
            # Words rarer than a pair's first shared one are not shared, so what follows it must suffice.
            near = (np.minimum(sizes[a] - place[own], sizes[b] - place[other]) >= needed) & ~similar[a]
            near &= (100 * sizes[a] >= percent * sizes[b]) & (100 * sizes[b] >= percent * sizes[a])
            a, b = np.divmod(np.unique(a[near] * len(sizes) + b[near]), len(sizes))
            for part in _runs(sizes[b], PAIR_TOKENS):
                one, lengths = a[part], sizes[b[part]]
                wanted = tokens[_up_to(bounds[b[part]], lengths)] + np.repeat(one * len(words), lengths)
                shared = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
                common = np.add.reduceat(shared.astype(np.int64), np.cumsum(lengths) - lengths)
                similar[one[(100 + percent) * common >= percent * (lengths + sizes[one])]] = True
    return sets.loc[similar, ["node"]]


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_hash`` and the numbers of the ``lines``, from 0, that are similar to an earlier line of the corpus.

    Lines are ordered by document id, nulls last, then text and place. Rows that
    repeat an id and text count as one document.
    """
    docs = docs.select("doc_id", "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = batch.iloc[at:at + BATCH]
                tokens, sizes, owners, numbers = line_sets(rows["text"].tolist())
                nodes = set_hash(tokens, sizes)
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").array[owners], "text_hash": rows["text_hash"].to_numpy()[owners], "line": numbers,
                                    "node": nodes, "size": sizes, "keys": key_lists(nodes, tokens, sizes, percent)})

    lines = checkpointed(docs.withColumn("text_hash", F.xxhash64("text")).mapInPandas(describe, "doc_id long, text_hash long, line int, node long, size int, keys array<long>"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line")
    firsts = lines.groupBy("node").agg(F.min(place).alias("first"), F.first("size").alias("size"), F.count("*").alias("copies"))
    # Most lines occur once and are near no other; only the rest is looked at again.
    open_sets = checkpointed(firsts.join(clusters(lines.select("node", "keys")), "node", "left").where("cluster is not null or copies > 1"))
    members = open_sets.where("cluster is not null")
    wanted = members.select("first.doc_id", "first.text_hash", F.struct("first.line", "cluster").alias("item"))
    wanted = wanted.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.array_sort(F.collect_list("item")).alias("items"))
    # The same join keys as in drop_repeated_lines, so that a table without more columns is shuffled once for both.
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    texts = texts.select("doc_id", F.col("_hash").alias("text_hash"), "text", F.col("items.line").alias("lines"), F.col("items.cluster").alias("clusters"))

    def tokens_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = batch.iloc[at:at + BATCH]
                tokens, sizes, owners, numbers = line_sets(rows["text"].tolist(), rows["lines"].tolist())
                yield pd.DataFrame({
                    "cluster": np.concatenate(rows["clusters"].tolist()), "node": set_hash(tokens, sizes), "doc_id": rows["doc_id"].astype("Int64").array[owners],
                    "text_hash": rows["text_hash"].to_numpy()[owners], "line": numbers, "tokens": as_lists(tokens.view(np.int64), sizes)})

    sets = texts.mapInPandas(tokens_of, "cluster long, node long, doc_id long, text_hash long, line int, tokens array<long>")
    near = search_clusters(sets, members, lambda group: later_matches(group, percent), "node long").distinct().withColumn("near", F.lit(True))
    verdict = open_sets.join(near, "node", "left").where("near or copies > 1").select("node", "first", "near")
    gone = lines.drop("keys", "size").join(verdict, "node").where(F.col("near") | (place != F.col("first")))
    return gone.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT, output: str = "removed_lines") -> DataFrame:
    """``docs`` without their repeated lines, and the number of lines that went, null texts as they are.

    A text that loses all lines is empty. Lines without words stay, an
    empty table stays empty, and a column already named ``output`` is replaced.
    """
    own_id, own_hash, removed = unused_names(docs, "id", "hash", "lines")
    gone = repeated_lines(docs, percent).select(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash), F.col("lines").alias(removed))
    rows = docs.join(gone, docs["doc_id"].eqNullSafe(F.col(own_id)) & (F.xxhash64(docs["text"]) == F.col(own_hash)), "left")

    def kept(lines: Column) -> Column:
        # array_except looks numbers up by hash, so long texts take time in proportion.
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    # The text is split once, as the only element of an array that is then transformed.
    shorter = F.get(F.transform(F.array(F.split(docs["text"], "\n")), kept), F.lit(0))
    text = F.when(F.col(removed).isNull(), docs["text"]).otherwise(shorter)
    columns = [(text if c == "text" else docs[c]).alias(c) for c in docs.columns if c != output]
    return rows.select(*columns, F.coalesce(F.size(removed), F.lit(0)).alias(output))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones of the corpus."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
