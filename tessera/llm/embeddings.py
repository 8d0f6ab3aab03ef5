"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine ``c`` are ``2 - 2c`` apart in squared distance. Cut into
blocks of coordinates, after a rotation that spreads every direction over all of
them, two such vectors are within a block's share of that distance in one block
at least. So each block is range-joined under its share, and only the union of
the candidates is compared in full, in double precision.

Equal vectors are merged first. The others are dealt into tiles, and each pair
of tiles is one task's work, whatever the size of the table or of its groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sets import components
from tessera.sources.tables import read_table
from tessera.storage import ensure_checkpoint_dir

LEAST_COSINE = 0.9
BLOCK_DIMENSIONS = 16
#: Vectors in a tile at most, and how many of them are held against another tile at once.
TILE = 65_536
ROWS = 512
#: Tiles at least, so that several tasks share the work; each vector is sent to as many pairs as there are tiles.
LEAST_TILES = 6
#: Candidates verified at once.
CANDIDATES = 200_000


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The components' smallest members after linking the members ``a`` with ``b``."""
    a, b, roots = labels[a], labels[b], np.arange(len(labels))
    while (roots[a] != roots[b]).any():
        least = np.minimum(roots[a], roots[b])
        for side in (a, b):
            np.minimum.at(roots, roots[side], least)
        roots = roots[roots]
    while (roots != roots[roots]).any():
        roots = roots[roots]
    return roots[labels]


def _for_range(block: np.ndarray, left: bool) -> np.ndarray:
    """A block with two columns more, so that a product of two of them is minus half their squared distance."""
    half, one = -np.square(block).sum(axis=1, keepdims=True) / 2, np.ones((len(block), 1))
    return np.hstack((block, half, one) if left else (block, one, half)).astype(np.float32)


def join_tiles(vectors: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within one tile, or between two: rows of ``a``, a member ``b`` of its component, and ``n``, its linked vectors.

    ``vectors`` has ``node``, ``tile``, ``weight`` (how many equal vectors it stands for) and ``vector``.
    """
    vectors = vectors.sort_values("tile", kind="stable")
    unit = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    node, tile, weight = (vectors[c].to_numpy() for c in ("node", "tile", "weight"))
    turned = unit @ rotation(unit.shape[1])
    blocks = [turned[:, i:i + BLOCK_DIMENSIONS] for i in range(0, unit.shape[1], BLOCK_DIMENSIONS)]
    shares = [(2 - 2 * least) * b.shape[1] / unit.shape[1] for b in blocks]
    left, right = [_for_range(b, True) for b in blocks], [_for_range(b, False) for b in blocks]
    split = int(np.searchsorted(tile, tile[0], side="right"))
    within = split == len(tile)
    labels, counts = np.arange(len(node)), np.zeros(len(node), np.int64)
    for start in range(0, split, ROWS):
        stop, other = min(start + ROWS, split), start if within else split
        near = np.zeros((stop - start, len(node) - other), bool)
        for a, b, share in zip(left, right, shares):
            near |= a[start:stop] @ b[other:].T >= np.float32(-share / 2 - 1e-5)
        first, second = np.nonzero(near)
        first, second = first + start, second + other
        if within:
            first, second = first[second > first], second[second > first]
        for at in range(0, len(first), CANDIDATES):
            a, b = first[at:at + CANDIDATES], second[at:at + CANDIDATES]
            linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
            a, b = a[linked], b[linked]
            counts += np.bincount(a, weight[b], len(node)).astype(np.int64) + np.bincount(b, weight[a], len(node)).astype(np.int64)
            labels = merge_labels(labels, a, b)
    linked = counts > 0
    return pd.DataFrame({"a": node[linked], "b": node[labels[linked]], "n": counts[linked]})


def tile_pairs(distinct: DataFrame) -> DataFrame:
    """The ``node``, ``weight`` and ``vector`` rows dealt into tiles, one copy for each pair ``i``, ``j`` that a tile is in.

    The pairs are spread over as many tasks as Spark shuffles into. Most tables have vectors of one
    length only, so nothing is shuffled by length, which would leave all pairs to one task.
    """
    tiles = distinct.groupBy(F.size("vector").alias("size")).agg(F.greatest(F.lit(LEAST_TILES), F.ceil(F.count("*") / TILE)).cast("int").alias("tiles"))
    dealt = distinct.withColumn("size", F.size("vector")).join(F.broadcast(tiles), "size")
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("node", F.lit(1)), "tiles").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("size", "node", "weight", "vector", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "size", "i", "j")


def embedding_groups(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of a table with ``vec_id`` and ``embedding``, and whether the row is ``kept``.

    Vectors that are null, empty or all zero, or that hold null or non-finite
    numbers, link with nothing, nor do vectors of different lengths. Repeated rows
    are linked like any equal vectors, an empty table stays empty, and other
    columns are left out.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", value.alias("vector"), F.when(usable, F.xxhash64(value)).alias("node"))
    distinct = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("weight"), F.first("vector").alias("vector"))
    found = tile_pairs(distinct).groupBy("size", "i", "j").applyInPandas(lambda group: join_tiles(group, least), "a long, b long, n long").checkpoint()
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = distinct.select("node", "weight").join(counts, "node", "left").join(components(found.select("a", "b")), "node", "left")
    named = named.select("node", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    placed = rows.select("vec_id", "node").join(named, "node", "left")
    names = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = placed.join(names, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many others each embedding is linked with, and the group it belongs to."""
    return embedding_groups(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
