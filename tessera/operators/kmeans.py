"""K-means over numeric points and k-prototypes-style clustering of mixed records.

The centers of a round are few (k rows), so each round is one job: the
centers enter the plan as literals, every executor computes distances to all
of them inside a generated-code projection (no join, no shuffle of points),
and a partially aggregated group-by on the cluster id brings back k rows of
sums. Only those k rows reach the driver, which compares them with the
previous centers and decides whether to go on. Numeric points, a filtered
scan, are persisted for the loop and a lost executor rereads its part of the
source; mixed records, the end of the TF-IDF chain, come checkpointed.

Numeric points are ``(point_id, label, features ARRAY<DOUBLE>)``. Mixed records
are TF-IDF cells ``(term, doc, category, doc_no, tfidf)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Seed string prefix and defaults of the clustering jobs.
DEFAULT_SEED = 42
DEFAULT_TOL = 1e-9


def seed_key(seed: int, *parts: Column) -> Column:
    """Lower-case hex MD5 of ``<seed>:<parts joined by blanks>``: a reproducible random order."""
    text = F.concat(F.lit(f"{seed}:"), F.concat_ws(" ", *[p.cast("string") for p in parts]))
    return F.md5(text)


def first_distinct(df: DataFrame, key: Column, value_cols: list[str], k: int, extra: list[str] = ()) -> list[dict]:
    """The first ``k`` rows in ``key`` order whose values differ from all rows taken before.

    Each of the ``k`` passes skips the values taken so far and brings one row, the
    next in key order, to the driver.
    """
    ordered, taken = df.withColumn("_key", key), []
    while len(taken) < k:
        row = ordered.orderBy("_key", *extra).limit(1).collect()
        if not row:
            break
        taken.append(row[0].asDict())
        same = [F.col(c).eqNullSafe(F.lit(row[0][c])) for c in value_cols]
        ordered = ordered.filter(~reduce(and_, same))
    return taken


# ---------------------------------------------------------------- numeric


def numeric_points(points: DataFrame) -> DataFrame:
    """Points with a complete ``(label, x1, x2)``, the label used as the first feature."""
    full = points.filter(F.col("label").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull())
    features = F.array(F.col("label").cast("double"), F.col("x1").cast("double"), F.col("x2").cast("double"))
    return full.select("point_id", "label", features.alias("features"))


def seed_rows(points: DataFrame, k: int = 3, seed: int = DEFAULT_SEED) -> list[dict]:
    """Seeds with their ids: ``[{'cluster', 'point_id', 'features'}]``.

    The first k distinct feature vectors in seed-hash order of ``point_id``.
    """
    rows = first_distinct(points, seed_key(seed, F.col("point_id")), ["features"], k, ["point_id"])
    return [{"cluster": i + 1, "point_id": r["point_id"], "features": list(r["features"])} for i, r in enumerate(rows)]


def kmeans_seeds(points: DataFrame, k: int = 3, seed: int = DEFAULT_SEED) -> list[list[float]]:
    """Starting centers: the features of ``seed_rows``."""
    return [r["features"] for r in seed_rows(points, k, seed)]


def _lit_vector(center: list[float]) -> list[Column]:
    return [F.lit(float(v)) for v in center]


def squared_distance(features: Column, center: list[float]) -> Column:
    """Squared Euclidean distance between an array column and a literal center."""
    terms = [F.pow(features[i] - c, F.lit(2.0)) for i, c in enumerate(_lit_vector(center))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def least_of(columns: list[Column]) -> Column:
    """The smallest of the columns, nulls aside; null without any."""
    if not columns:
        return F.lit(None).cast("double")
    return F.least(*columns) if len(columns) > 1 else columns[0]


def nearest(distances: list[Column]) -> Column:
    """``struct(distance, cluster)`` of the smallest distance; the lowest cluster wins ties."""
    return least_of([F.struct(d.alias("d"), F.lit(i + 1).alias("c")) for i, d in enumerate(distances)])


def unassigned(df: DataFrame, measure: str) -> DataFrame:
    """``df`` when there are no centers, which only an empty table has: a null cluster and ``measure``."""
    return df.withColumns({"cluster": F.lit(None).cast("int"), measure: F.lit(None).cast("double")})


def kmeans_assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Adds ``cluster`` (1-based) and ``distance`` to the nearest center, Euclidean."""
    if not centers:
        return unassigned(points, "distance")
    best = nearest([F.sqrt(squared_distance(F.col("features"), c)) for c in centers])
    return points.withColumn("_best", best).withColumns(
        {"cluster": F.col("_best.c").cast("int"), "distance": F.col("_best.d")}
    ).drop("_best")


def cluster_means(assigned: DataFrame, dims: int) -> DataFrame:
    """Per cluster: member count and mean of every feature; k rows."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(dims)]
    return assigned.groupBy("cluster").agg(*aggs)


def kmeans_update(assigned: DataFrame, centers: list[list[float]], truncate_dims: tuple[int, ...] = ()) -> list[tuple[int, list[float]]]:
    """New centers from one assignment as ``[(n, center)]`` in cluster order.

    A center is its members' mean; dimensions in ``truncate_dims`` keep only
    the integer part of the mean; a cluster without members keeps its center.
    """
    if not centers:
        return []
    dims = len(centers[0])
    rows = {r["cluster"]: r for r in cluster_means(assigned, dims).collect()}
    out = []
    for i, old in enumerate(centers, start=1):
        r = rows.get(i)
        if r is None or r["n"] == 0:
            out.append((0, list(old)))
            continue
        means = [r[f"m{d}"] for d in range(dims)]
        means = [float(math.trunc(v)) if d in truncate_dims else v for d, v in enumerate(means)]
        out.append((r["n"], means))
    return out


@dataclass
class KMeansModel:
    centers: list[list[float]]
    sizes: list[int]
    rounds: int


def kmeans_fit(points: DataFrame, k: int = 3, max_iter: int = 20, tol: float = DEFAULT_TOL,
               seed: int = DEFAULT_SEED, truncate_dims: tuple[int, ...] = (0,)) -> KMeansModel:
    """Lloyd's iterations from the seeds until no coordinate moves over ``tol`` or ``max_iter`` updates."""
    data = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = kmeans_seeds(data, k, seed)
        sizes = [0] * len(centers)
        rounds = 0
        for rounds in range(1, max_iter + 1):
            updated = kmeans_update(kmeans_assign(data, centers), centers, truncate_dims)
            new = [c for _, c in updated]
            sizes = [n for n, _ in updated]
            shift = max((abs(a - b) for old, cur in zip(centers, new) for a, b in zip(old, cur)), default=0.0)
            centers = new
            if shift <= tol:
                break
        return KMeansModel(centers, sizes, rounds)
    finally:
        data.unpersist()


def centers_frame(spark: SparkSession, centers: list[list[float]], names: list[str], sizes: list[int] | None = None) -> DataFrame:
    """The centers as a small DataFrame ``(cluster, [n,] names...)``."""
    rows = []
    for i, c in enumerate(centers):
        row = [i + 1] + ([int(sizes[i])] if sizes is not None else []) + [float(v) for v in c]
        rows.append(tuple(row))
    schema = "cluster INT, " + ("n BIGINT, " if sizes is not None else "") + ", ".join(f"{n} DOUBLE" for n in names)
    return spark.createDataFrame(rows, schema)


def cosine_assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Adds the most similar center by cosine and that ``similarity``.

    The similarity is null when either vector has zero norm; the best non-null
    similarity wins, ties to the lowest cluster; both are null when all are null.
    """
    if not centers:
        return unassigned(points, "similarity")
    f = F.col("features")
    dims = len(centers[0])
    norm = F.sqrt(sum((F.pow(f[i], F.lit(2.0)) for i in range(1, dims)), F.pow(f[0], F.lit(2.0))))
    sims = []
    for c in centers:
        c_norm = math.sqrt(sum(v * v for v in c))
        dot = sum((f[i] * F.lit(float(v)) for i, v in enumerate(c) if i > 0), f[0] * F.lit(float(c[0])))
        sims.append(F.when((norm == 0) | F.lit(c_norm == 0.0), F.lit(None).cast("double")).otherwise(
            dot / (norm * F.lit(c_norm))))
    # Highest similarity first, then lowest cluster: order by (-similarity, cluster).
    best = least_of([F.when(s.isNotNull(), F.struct((-s).alias("s"), F.lit(i + 1).alias("c"))) for i, s in enumerate(sims)])
    return points.withColumn("_best", best).withColumns(
        {"cluster": F.col("_best.c").cast("int"), "similarity": -F.col("_best.s")}
    ).drop("_best")


# ---------------------------------------------------------------- mixed records


@dataclass
class Prototype:
    term: str
    category: str
    doc_no: int | None
    tfidf: float


def mixed_seeds(records: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> list[Prototype]:
    """The first k distinct ``(term, category, doc_no, tfidf)`` in seed-hash order of ``term doc``."""
    rows = first_distinct(records, seed_key(seed, F.col("term"), F.col("doc")),
                          ["term", "category", "doc_no", "tfidf"], k, ["term", "doc"])
    return [Prototype(r["term"], r["category"], r["doc_no"], r["tfidf"]) for r in rows]


def mixed_distance(protos: list[Prototype], penalize: str = "match") -> list[Column]:
    """``sqrt(t + c + Δtfidf²)`` to each prototype.

    With ``penalize='match'`` an equal term or category adds 1, pushing like
    records apart; ``'mismatch'`` adds 1 for a differing one, the usual
    k-prototypes form.
    """
    if penalize not in ("match", "mismatch"):
        raise ValueError(f"unknown penalty: {penalize!r}")
    flag_equal = 1 if penalize == "match" else 0
    out = []
    for p in protos:
        t = F.when(F.col("term") == F.lit(p.term), F.lit(flag_equal)).otherwise(F.lit(1 - flag_equal))
        c = F.when(F.col("category") == F.lit(p.category), F.lit(flag_equal)).otherwise(F.lit(1 - flag_equal))
        out.append(F.sqrt(t + c + F.pow(F.col("tfidf") - F.lit(float(p.tfidf)), F.lit(2.0))))
    return out


def mixed_assign(records: DataFrame, protos: list[Prototype], penalize: str = "match") -> DataFrame:
    """Adds ``cluster`` and ``distance`` of the nearest prototype, ties to the lowest number."""
    if not protos:
        return unassigned(records, "distance")
    best = nearest(mixed_distance(protos, penalize))
    return records.withColumn("_best", best).withColumns(
        {"cluster": F.col("_best.c").cast("int"), "distance": F.col("_best.d")}
    ).drop("_best")


def mixed_update(assigned: DataFrame, protos: list[Prototype]) -> list[tuple[int, Prototype]]:
    """New prototypes from one assignment as ``[(n, prototype)]`` in cluster order.

    Per cluster: the modal term and the modal category (ties to the smallest),
    the integer part of the mean ``doc_no`` over members of that category, and
    the mean weight over all members. An empty cluster keeps its prototype.

    One grouping-sets aggregation counts (cluster, term) and (cluster,
    category) pairs in a single pass over the records, with a map-side partial
    step; a second, small aggregation reduces each cluster's counts to its mode
    by a min over ``struct(-count, value)``. No task ever holds a cluster's
    records, only per-value counts, and at most 2k rows reach the driver.
    """
    kind = F.grouping_id()  # 1 for the (cluster, term) set, 2 for (cluster, category)
    counts = assigned.groupingSets([["cluster", "term"], ["cluster", "category"]], "cluster", "term", "category").agg(
        kind.alias("g"), F.count(F.lit(1)).alias("cnt"), F.sum(F.col("doc_no").cast("decimal(38,0)")).alias("s"), F.count("doc_no").alias("m"),
        F.sum("tfidf").alias("w"),
    )
    value = F.when(F.col("g") == 1, F.col("term")).otherwise(F.col("category"))
    modes = counts.groupBy("cluster", "g").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), value.alias("v"), "s", "m")).alias("mode"),
        F.sum("cnt").alias("n"), F.sum("w").alias("w"),
    )
    found: dict[int, dict] = {}
    for r in modes.collect():
        entry = found.setdefault(r["cluster"], {})
        if r["g"] == 1:
            entry["term"] = r["mode"]["v"]
        else:
            entry.update(category=r["mode"]["v"], s=r["mode"]["s"], m=r["mode"]["m"], n=r["n"], w=r["w"])
    out = []
    for i, old in enumerate(protos, start=1):
        r = found.get(i)
        if r is None:
            out.append((0, old))
            continue
        doc_no = None
        if r["m"]:
            whole = int(abs(r["s"])) // r["m"]
            doc_no = whole if r["s"] >= 0 else -whole
        out.append((r["n"], Prototype(r["term"], r["category"], doc_no, r["w"] / r["n"])))
    return out


@dataclass
class MixedModel:
    protos: list[Prototype]
    sizes: list[int]
    rounds: int


def mixed_fit(records: DataFrame, k: int = 5, max_iter: int = 10, tol: float = DEFAULT_TOL,
              seed: int = DEFAULT_SEED, penalize: str = "match") -> MixedModel:
    """Repeats assignment and update until prototypes stop changing or ``max_iter`` updates.

    Categorical parts must be equal and the weight must move by at most ``tol``.
    With the inverted ``'match'`` distance the loop need not converge.

    Every round reads all records, so pass stored ones: a table, or the
    checkpointed end of a longer chain.
    """
    protos = mixed_seeds(records, k, seed)
    sizes = [0] * len(protos)
    rounds = 0
    for rounds in range(1, max_iter + 1):
        updated = mixed_update(mixed_assign(records, protos, penalize), protos)
        new = [p for _, p in updated]
        sizes = [n for n, _ in updated]
        same = all(
            a.term == b.term and a.category == b.category and a.doc_no == b.doc_no and abs(a.tfidf - b.tfidf) <= tol
            for a, b in zip(protos, new)
        )
        protos = new
        if same:
            break
    return MixedModel(protos, sizes, rounds)


def prototypes_frame(spark: SparkSession, protos: list[Prototype], sizes: list[int] | None = None) -> DataFrame:
    rows = [
        (i + 1, int(sizes[i]) if sizes is not None else None, p.term, p.category, p.doc_no, float(p.tfidf))
        for i, p in enumerate(protos)
    ]
    return spark.createDataFrame(
        rows, "cluster INT, n BIGINT, term STRING, category STRING, doc_no BIGINT, tfidf DOUBLE"
    )
