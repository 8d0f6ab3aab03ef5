"""Clustering jobs: k-means over labelled points and mixed clustering of TF-IDF cells.

Numeric jobs read ``points (point_id, label, x1, x2)``; the label is the first
feature, as the original jobs used it, and its center coordinate keeps only
its integer part unless stated otherwise. Mixed jobs cluster the scored cells
of the corpus chain (``tessera.plans.corpus``) by term, category, file number
and weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.paths import path_category, path_doc_no
from tessera.operators import kmeans as km
from tessera.plans.corpus import corpus_scores
from tessera.sinks.clusters import (
    mixed_center_lines,
    mixed_member_lines,
    numeric_center_lines,
    numeric_member_lines,
    write_clusters,
)
from tessera.sources.tables import read_table
from tessera.storage import ensure_checkpoint_dir, latest_version, new_version, output_path

K_NUMERIC = 3
K_MIXED = 5
NUMERIC_MAX_ITER = 20
MIXED_MAX_ITER = 10
CENTER_NAMES = ["c_label", "c_x1", "c_x2"]


def points_of(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled points with features ``[label, x1, x2]``."""
    return km.numeric_points(read_table(spark, root, "points"))


def _seeds(points: DataFrame) -> list[list[float]]:
    return km.kmeans_seeds(points, K_NUMERIC)


def kmeans_seeds(spark: SparkSession, root: str) -> DataFrame:
    """The three starting centers with the ids of the points they come from."""
    rows = km.seed_rows(points_of(spark, root), K_NUMERIC)
    data = [(r["cluster"], r["point_id"], *[float(v) for v in r["features"]]) for r in rows]
    return spark.createDataFrame(data, "cluster INT, point_id BIGINT, c_label DOUBLE, c_x1 DOUBLE, c_x2 DOUBLE")


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Every point's nearest seed and its distance: one assignment round."""
    points = points_of(spark, root)
    return km.kmeans_assign(points, _seeds(points)).select("point_id", "cluster", "distance")


def kmeans_update(spark: SparkSession, root: str) -> DataFrame:
    """Centers after one assignment to the seeds, with member counts."""
    points = points_of(spark, root)
    seeds = _seeds(points)
    updated = km.kmeans_update(km.kmeans_assign(points, seeds), seeds, truncate_dims=(0,))
    return km.centers_frame(spark, [c for _, c in updated], CENTER_NAMES, [n for n, _ in updated])


def fit_numeric(spark: SparkSession, root: str, truncate_label: bool = True) -> tuple[DataFrame, km.KMeansModel]:
    points = points_of(spark, root)
    model = km.kmeans_fit(points, K_NUMERIC, NUMERIC_MAX_ITER, truncate_dims=(0,) if truncate_label else ())
    return points, model


def numeric_kmeans_centers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Final centers of k-means with k = 3; centers and memberships are written as cluster lines."""
    points, model = fit_numeric(spark, root)
    centers = km.centers_frame(spark, model.centers, CENTER_NAMES)
    members = km.kmeans_assign(points, model.centers).select(
        "cluster", "label", F.col("features")[1].alias("x1"), F.col("features")[2].alias("x2")
    )
    with new_version(spark, out, "numeric_kmeans") as path:
        write_clusters(numeric_center_lines(centers), numeric_member_lines(members), path)
    return centers


def numeric_kmeans_untruncated_centers(spark: SparkSession, root: str) -> DataFrame:
    """Final centers when the label coordinate is averaged like the others."""
    _, model = fit_numeric(spark, root, truncate_label=False)
    return km.centers_frame(spark, model.centers, CENTER_NAMES)


def numeric_kmeans_members(spark: SparkSession, root: str) -> DataFrame:
    """Every point's cluster and distance after one last assignment to the final centers."""
    points, model = fit_numeric(spark, root)
    return km.kmeans_assign(points, model.centers).select("point_id", "cluster", "distance")


def kmeans_label_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """How the given labels spread over the final clusters: ``(cluster, label, n)``."""
    points, model = fit_numeric(spark, root)
    members = km.kmeans_assign(points, model.centers)
    return members.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))


def kmeans_members_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Every point's given label and final cluster, with the share of the cluster that has its most frequent label."""
    points, model = fit_numeric(spark, root)
    members = km.kmeans_assign(points, model.centers)
    counts = members.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    purity = counts.groupBy("cluster").agg((F.max("n") / F.sum("n")).alias("purity"))
    return members.join(purity, "cluster").select("point_id", "label", "cluster", "purity")


def kmeans_cost(spark: SparkSession, root: str) -> DataFrame:
    """Number of points and within-cluster sum of squared distances of the final solution."""
    points, model = fit_numeric(spark, root)
    nearest_sq = km.least_of([km.squared_distance(F.col("features"), c) for c in model.centers])
    return points.agg(F.count(F.lit(1)).alias("n_points"), F.sum(nearest_sq).alias("cost"))


def cosine_assign(spark: SparkSession, root: str) -> DataFrame:
    """Every point's most similar seed by cosine and that similarity."""
    points = points_of(spark, root)
    return km.cosine_assign(points, _seeds(points)).select("point_id", "cluster", "similarity")


# ---------------------------------------------------------------- mixed


def mixed_records(spark: SparkSession, root: str) -> DataFrame:
    """Scored cells with the category and file number of their document.

    Seeds, rounds and members all read them, so they are checkpointed once.
    """
    ensure_checkpoint_dir(spark)
    scores = corpus_scores(spark, root)
    return scores.select("term", "doc", path_category("doc").alias("category"), path_doc_no("doc").alias("doc_no"),
                         "tfidf").checkpoint()


def mixed_assign(spark: SparkSession, root: str) -> DataFrame:
    """Every scored cell's nearest seed prototype under the inverted distance."""
    records = mixed_records(spark, root)
    protos = km.mixed_seeds(records, K_MIXED)
    return km.mixed_assign(records, protos, "match").select("term", "doc", "cluster", "distance")


def mixed_update(spark: SparkSession, root: str) -> DataFrame:
    """Prototypes after one assignment to the seeds."""
    records = mixed_records(spark, root)
    protos = km.mixed_seeds(records, K_MIXED)
    updated = km.mixed_update(km.mixed_assign(records, protos, "match"), protos)
    return km.prototypes_frame(spark, [p for _, p in updated], [n for n, _ in updated])


def mixed_kmeans(spark: SparkSession, root: str, penalize: str = "match", out: str | None = None) -> DataFrame:
    """Final prototypes and member counts of mixed clustering; writes centers and members as cluster lines."""
    records = mixed_records(spark, root)
    model = km.mixed_fit(records, K_MIXED, MIXED_MAX_ITER, penalize=penalize)
    protos = km.prototypes_frame(spark, model.protos, model.sizes)
    members = km.mixed_assign(records, model.protos, penalize)
    with new_version(spark, out, f"mixed_kmeans_{penalize}") as path:
        write_clusters(mixed_center_lines(protos), mixed_member_lines(members), path)
    return protos.withColumn("rounds", F.lit(model.rounds))


def mixed_kmeans_match(spark: SparkSession, root: str) -> DataFrame:
    """Mixed clustering where an equal term or category adds distance."""
    return mixed_kmeans(spark, root, "match")


def mixed_kmeans_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Mixed clustering where a differing term or category adds distance (k-prototypes)."""
    return mixed_kmeans(spark, root, "mismatch")


def cluster_output_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Numeric and mixed clusterings written as cluster lines; returns ``(output, line)`` as stored."""
    base = out or output_path(spark, "cluster_output_lines")
    numeric_kmeans_centers(spark, root, f"{base}/numeric")
    mixed_kmeans(spark, root, "mismatch", f"{base}/mixed")
    parts = []
    for name in ("numeric", "mixed"):
        for kind in ("centers", "members"):
            lines = spark.read.text(f"{latest_version(spark, f'{base}/{name}')}/{kind}")
            parts.append(lines.select(F.lit(f"{name}_{kind}").alias("output"), F.col("value").alias("line")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
