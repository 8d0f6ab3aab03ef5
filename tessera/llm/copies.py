"""Near copies of whole documents: an n-gram Jaccard join by T-occurrence search.

A document is the set of its word n-grams. Equal sets are merged first. Sets that
can be similar are brought together by shared keys, and each group is searched
through its inverted lists: two similar sets share at least T grams, so a
candidate must occur often enough in the shorter lists, which are merged, and is
then looked up in the few long ones by binary search (DivideSkip). A set that is
already linked with others is not held against them again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sets import as_lists, clusters, components, key_lists, mix, search_clusters, set_hash, unused_names, word_hashes
from tessera.sources.tables import read_table
from tessera.storage import checkpointed

#: Texts whose grams are hashed together.
BATCH = 256
#: How often sets are sorted by a smallest hash before the search through the lists.
SORTINGS = 4


def gram_sets(texts: list[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of every text, one text after the other, and their numbers.

    Words stand between blanks, A to Z in lower case. A text with fewer than ``n``
    words has its whole sequence as one gram, one without words has none.
    """
    found = []
    for text in texts:
        words, _ = word_hashes(text)
        size = min(n, len(words))
        grams = np.full(len(words) - size + 1 if size else 0, np.uint64(size))
        for i in range(size):
            grams = mix(grams + words[i:i + len(grams)])
        found.append(np.unique(grams))
    return np.concatenate(found) if found else np.zeros(0, np.uint64), np.array([len(f) for f in found], np.int64)


class Groups:
    """Sets joined by links; ``of`` names a set's group by one of its members."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def of(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.parent[self.of(i)] = self.of(j)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    counts = ends - starts
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def linked_sets(sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``(a, b)`` that connect the ``node`` sets as all their similar pairs do, from their sorted ``tokens``.

    Among sets with the same smallest hash, each is first compared with the one whose
    grams are the most common and with its neighbour, which links most copies. Then every
    set is searched for in the lists, where
    members of one group stand together, so that a set steps over its own group and
    large groups of copies cost no more than their tokens.
    """
    order = np.argsort([len(t) for t in sets["tokens"]], kind="stable")
    nodes, arrays = sets["node"].to_numpy()[order], [sets["tokens"].iloc[i] for i in order]
    n, sizes = len(arrays), np.array([len(a) for a in arrays], np.int64)
    grams, number = np.unique(np.concatenate(arrays), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    common_grams = np.add.reduceat(np.bincount(number)[number], bounds[:-1]) / sizes
    groups, links = Groups(n), []

    def link(i: int, j: int) -> None:
        links.append((nodes[i], nodes[j]))
        groups.join(i, j)

    for salt in range(1, SORTINGS + 1):
        smallest = np.minimum.reduceat(mix(grams.view(np.uint64) + np.uint64(salt))[number], bounds[:-1])
        near = np.lexsort((-common_grams, smallest))
        _, begin, places = np.unique(smallest[near], return_index=True, return_inverse=True)
        for i, j, k in zip(near[1:].tolist(), near[begin[places[1:]]].tolist(), near[:-1].tolist()):
            for other in (j, k) if smallest[i] == smallest[k] else ():
                if groups.of(i) != groups.of(other):
                    common = np.count_nonzero(np.isin(number[bounds[i]:bounds[i + 1]], number[bounds[other]:bounds[other + 1]], assume_unique=True))
                    if (100 + percent) * common >= percent * (sizes[i] + sizes[other]):
                        link(i, other)
    group = np.array([groups.of(i) for i in range(n)])
    by_group = np.argsort(group, kind="stable")
    rank = np.empty(n, np.int64)
    rank[by_group] = np.arange(n)
    first, last = np.searchsorted(group[by_group], group), np.searchsorted(group[by_group], group, side="right")
    # Inverted lists: for each gram the ranks of the sets that hold it, ascending, all lists in one array.
    postings = np.sort(number * n + rank[np.repeat(np.arange(n), sizes)])
    ends = np.cumsum(np.bincount(number, minlength=len(grams)))
    starts = np.concatenate(([0], ends[:-1]))
    for i in range(1, n):
        own = number[bounds[i]:bounds[i + 1]]
        before, after = np.searchsorted(postings, own * n + first[i]), np.searchsorted(postings, own * n + last[i])
        others = before - starts[own] + ends[own] - after
        if not others.any():
            continue
        by_length = np.argsort(others, kind="stable")
        cut = len(own) - -(-percent * int(sizes[i]) // 100) // 2
        short, long = by_length[:cut], own[by_length[cut:]]
        merged = postings[_ranges(np.concatenate((starts[own[short]], after[short])), np.concatenate((before[short], ends[own[short]])))] % n
        found, counts = np.unique(merged, return_counts=True)
        other = by_group[found]
        needed = -(-percent * (sizes[other] + sizes[i]) // (100 + percent))
        candidates = np.flatnonzero((other < i) & (counts + len(long) >= needed) & (100 * sizes[other] >= percent * sizes[i]))
        for c in candidates[np.argsort(-counts[candidates], kind="stable")]:
            if groups.of(i) == groups.of(other[c]):
                continue
            wanted = long * n + found[c]
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            if counts[c] + np.count_nonzero(postings[at] == wanted) >= needed[c]:
                link(i, other[c])
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def copy_groups(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``component`` of every document.

    Two documents are linked when their sets' Jaccard similarity is ``percent`` or
    more; ``component_id`` is the smallest id reachable by links, and ``component`` tells groups
    apart whatever their ids. A null or empty text has an empty set, is linked with
    nothing and has no ``component``. Repeated rows are linked like any
    equal texts, a null id never names a group unless all of it have none, an empty
    table stays empty, and other columns are left out.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = batch.iloc[at:at + BATCH]
                tokens, sizes = gram_sets(rows["text"].tolist(), n)
                nodes = set_hash(tokens, sizes)
                yield pd.DataFrame({"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "n_shingles": sizes,
                                    "node": nodes, "keys": key_lists(nodes, tokens, sizes, percent).set_axis(rows.index)}).astype({"doc_id": "Int64"})

    described = checkpointed(docs.mapInPandas(describe, "doc_id long, text_hash long, n_shingles long, node long, keys array<long>"))
    distinct = described.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("size"))
    together = clusters(described.select("node", "keys"))
    members = checkpointed(distinct.join(together, "node").select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"), "cluster", "size"))
    wanted = members.drop("size")
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select("cluster", "text")

    def tokens_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                tokens, sizes = gram_sets(batch["text"].iloc[at:at + BATCH].tolist(), n)
                yield pd.DataFrame({"cluster": batch["cluster"].iloc[at:at + BATCH].to_numpy(), "node": set_hash(tokens, sizes),
                                    "tokens": as_lists(tokens.view(np.int64), sizes)})

    sets = texts.mapInPandas(tokens_of, "cluster long, node long, tokens array<long>")
    linked = components(search_clusters(sets, members, lambda group: linked_sets(group, percent), "a long, b long"))
    ids = described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = ids.join(linked, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(least, "component").select("node", "component", "component_id")
    rows = described.drop("keys").join(names, "node", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "text_hash", "n_shingles", own.alias("component_id"), "component")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return copy_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near copies: the one with the smallest id, nulls last, then text hash.

    Of rows that repeat its id and text one stays. Documents without words all stay.
    """
    groups = checkpointed(copy_groups(docs, n, percent).where("component is not null").groupBy("component", "doc_id", "text_hash").count())
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    firsts = groups.groupBy("component").agg(F.min(place).alias("first"))
    own_id, own_hash = unused_names(docs, "id", "hash")
    judged = groups.join(firsts, "component").select(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash), "count", (place == F.col("first")).alias("stays"))
    same = docs["doc_id"].eqNullSafe(F.col(own_id)) & (F.xxhash64(docs["text"]) == F.col(own_hash))
    gone = judged.where("not stays")
    repeated = checkpointed(judged.where("stays and count > 1").select(own_id, own_hash))
    if repeated.isEmpty():
        return docs.join(gone, same, "left_anti")
    once = docs.join(repeated, same).dropDuplicates([own_id, own_hash]).select(*(docs[c] for c in docs.columns))
    return docs.join(gone.select(own_id, own_hash).unionByName(repeated), same, "left_anti").unionByName(once)
