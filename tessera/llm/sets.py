"""What joins on the similarity of sets share: which sets can meet at all, and what is linked with what.

Sets are arrays of 64-bit token hashes. Two sets whose Jaccard similarity
reaches a threshold differ in few tokens for their size. Hash the tokens into
more classes than that number, and some classes hold the same tokens in both
sets. So each set gets one key per class, made of all the class's tokens, and
linked sets always share a key, while sets that share only a common phrase do
not. The sets that keys connect form clusters, which a join then searches
exactly; no pair of a cluster is ever listed.

Two similar large sets agree in a good part of their classes, not just in one. So
a set has keys for a fixed number of its classes only, however large it is, and
the chance that a link has no shared key among them is below MISSED.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.storage import checkpointed

#: Tokens of a cluster that are searched together, 8 bytes each; larger clusters are split into blocks, and each pair of blocks is searched.
BLOCK_TOKENS = 4_000_000
#: Tokens from which on no further cluster joins a common search.
RUN_TOKENS = 200_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


#: Width of a size level at most, in steps from a set to the largest that can be similar to it.
LEVEL_STEPS = 3
#: Tokens that a class of the level's smallest sets has on average at least, so that few classes are empty.
CLASS_TOKENS = 3.5
#: How likely two sets at the threshold may be to share no key.
MISSED = 1e-12
#: A 64-bit number for each byte, from which words are hashed.
BYTES = mix(mix(np.arange(1, 257, dtype=np.uint64)))
IN_WORDS = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the line number, from 0, of each word of a text.

    Words stand between blanks, A to Z in lower case. Each byte is hashed with its
    place in the word, and the word's hash is made of their sum.
    """
    data = np.frombuffer(b" %b " % (text or "").encode().lower(), np.uint8)
    inside = IN_WORDS[data]
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = borders[::2], borders[1::2] - borders[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum(), dtype=np.uint64) - np.repeat(first, lengths).astype(np.uint64)
    letters = mix(BYTES[data[inside]] + place * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(letters, first)), np.searchsorted(np.flatnonzero(data == 10), starts, side="right")


def level_steps(percent: int) -> int:
    """Width of a size level, in steps from a set to the largest that can be similar to it.

    Wide levels mean more keys in each, narrow ones more sets with keys in two; LEVEL_STEPS is about the best for both.
    But a level's number of classes follows from its largest sets, and classes that are empty in
    its smallest ones would give these all the same keys, so lower thresholds get narrower levels.
    """
    steps = LEVEL_STEPS
    while steps > 1 and (percent / 100) ** steps * (100 + percent) / (200 - 2 * percent) < CLASS_TOKENS:
        steps -= 1
    return steps


def size_levels(percent: int) -> np.ndarray:
    """Bounds of size levels such that two similar sets lie in the same level or in neighbouring ones."""
    steps = level_steps(percent)
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100**steps // percent**steps)))
    return np.array(bounds, np.int64)


def enough_classes(percent: int) -> int:
    """Of how many classes two similar sets agree in one with two tokens or more, but for a chance of MISSED.

    There are 9 classes or more for 8 differing tokens, and hashing spreads these and the
    common tokens over the classes independently.
    """
    common = (percent / 100) ** (1 + level_steps(percent)) * (100 + percent) / (200 - 2 * percent) * 8 / 9
    agree = math.exp(-8 / 9) * (1 - math.exp(-common) * (1 + common))
    return math.ceil(math.log(MISSED) / math.log1p(-agree))


def class_keys(tokens: np.ndarray, sizes: np.ndarray, percent: int, wanted: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
    """``(set number, key)`` for the ``wanted`` sets, given one after the other in ``tokens``, each without repeats.

    A set gets keys in its own size level, and in the next one if similar sets can be that large.

    With at most ``d`` differing tokens and ``d + s`` classes, two similar sets
    agree in ``s`` classes at least. The strongest of those, by number of tokens, is
    never among the ``s - 1`` weakest classes of either set, so those get no key.
    Where that leaves more than ``enough_classes``, so many classes are used, the same in all sets.
    """
    bounds, enough, owners = size_levels(percent), enough_classes(percent), np.repeat(np.arange(len(sizes)), sizes)
    own_level = np.searchsorted(bounds, sizes, side="right") - 1
    found_sets, found_keys = [], []
    for step in (0, 1):
        level = own_level + step
        differing = (100 - percent) * 2 * (bounds[level + 1] - 1) // (100 + percent)
        spare = 2 + differing // 8
        reached = wanted & (sizes > 0) & (100 * sizes >= percent * bounds[level] * step)
        classes = np.where((differing > 0) & reached, differing + spare, 0)
        used = classes[owners] > 0
        token, owner = mix(tokens[used] + np.uint64(0x9E3779B97F4A7C15)), owners[used]
        number = (token % classes[owner].astype(np.uint64)).astype(np.int64)
        # Large sets have keys for their first classes only.
        large = classes - spare + 1 > enough
        classes = np.where(large, enough, classes)
        first = np.cumsum(classes) - classes
        used = number < classes[owner]
        at, token, total = first[owner[used]] + number[used], mix(token[used]), int(classes.sum())
        # Halves of the hashes are added as doubles, which is exact for sets below 2^21 tokens and the same for equal classes always.
        low = np.bincount(at, (token & np.uint64(0xFFFFFFFF)).astype(np.float64), total).astype(np.uint64)
        high = np.bincount(at, (token >> np.uint64(32)).astype(np.float64), total).astype(np.uint64)
        count = np.bincount(at, minlength=total)
        owner = np.repeat(np.arange(len(sizes)), classes)
        number = np.arange(total) - first[owner]
        order = np.lexsort((number, count, owner))
        kept = order[np.where(large[owner], count[order] > 1, number >= (spare - 1)[owner])]
        key = mix(mix(low[kept] * np.uint64(0x9E3779B97F4A7C15) + high[kept]) + (level[owner[kept]] << 32 | number[kept]).astype(np.uint64))
        found_sets.append(owner[kept])
        found_keys.append(key)
    return np.concatenate(found_sets), np.concatenate(found_keys)


def as_lists(values: np.ndarray, sizes: np.ndarray) -> pd.Series:
    """``values`` cut into consecutive arrays of the given sizes."""
    ends = np.cumsum(sizes)
    return pd.Series([values[end - size:end] for size, end in zip(sizes, ends)], dtype=object)


def key_lists(nodes: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, percent: int) -> pd.Series:
    """The keys of each set as one array of signed 64-bit integers; none for a set whose node came before."""
    new = np.zeros(len(sizes), bool)
    new[np.unique(nodes, return_index=True)[1]] = True
    owner, keys = class_keys(tokens, sizes, percent, new)
    return as_lists(keys[np.argsort(owner, kind="stable")].view(np.int64), np.bincount(owner, minlength=len(sizes)))


def set_hash(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set, the same for equal sets; 0 tokens give a hash of their own."""
    starts = np.cumsum(sizes) - sizes
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(mix(tokens) + np.uint64(1)), dtype=np.uint64)))
    return mix(sums[starts + sizes] - sums[starts] + sizes.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with as many underscores before them as it takes for ``df`` to have no such column."""
    taken, before = {c.lower() for c in df.columns}, "_"
    while any(before + name in taken for name in names):
        before += "_"
    return [before + name for name in names]


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the ``(a, b)`` edges.

    Alternates two steps until nothing changes: link a node's larger neighbours to
    its smallest one, then its smaller ones. Each step is an aggregate and a join,
    which splits hot nodes, and is checkpointed.
    """
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = checkpointed(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b"))).distinct())
        after = summary(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()


def clusters(keyed: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` for sets, given as ``node`` and an array of ``keys``, that share a key with another set.

    Rows may repeat a node, with or without its keys. The keys, which are many, are
    shuffled once: the join finds them where the smallest node of each key was taken. Most
    belong to one set only and link nothing.
    """
    # Both sides of the join must read the same columns and rows, or Spark shuffles each by itself.
    keys = keyed.select("node", F.explode("keys").alias("key")).where("node is not null and key is not null").repartition("key")
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    edges = keys.join(hubs, "key").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return components(edges).withColumnRenamed("component", "cluster")


def search_clusters(sets: DataFrame, members: DataFrame, search: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Applies ``search`` to the sets of every cluster, given as ``cluster``, ``node``, ``tokens`` and more columns.

    ``members`` has the ``cluster`` and ``size`` of each set, so that the sets themselves are made only once. A cluster above BLOCK_TOKENS is dealt into blocks and searched block pair by
    block pair, so that every two sets still meet and no task holds more than two
    blocks at a time. Small clusters are searched together, up to RUN_TOKENS.
    ``search`` gets each set once and its results may repeat.
    """
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).cast("int").alias("blocks"))
    rows = sets.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
    pair = F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
    rows = rows.withColumn("pair", pair).drop("cluster", "blocks", "block", "other")

    def search_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tokens = [], 0
        for batch in batches:
            sizes = np.cumsum(batch["tokens"].map(len).to_numpy())
            pairs, start = batch["pair"].to_numpy(), 0
            # A run may end wherever a new pair begins, at the batch's first row too.
            new = np.flatnonzero(np.append(not held or held[-1]["pair"].iloc[-1] != pairs[0], pairs[1:] != pairs[:-1]))
            for at in new:
                if tokens + (sizes[at - 1] if at else 0) - (sizes[start - 1] if start else 0) >= RUN_TOKENS:
                    yield search(pd.concat([*held, batch.iloc[start:at]]).drop_duplicates("node").reset_index(drop=True))
                    held, tokens, start = [], 0, at
            held.append(batch.iloc[start:])
            tokens += sizes[-1] - (sizes[start - 1] if start else 0)
        if held:
            yield search(pd.concat(held).drop_duplicates("node").reset_index(drop=True))

    return rows.repartition("pair").sortWithinPartitions("pair").mapInPandas(search_runs, schema)
