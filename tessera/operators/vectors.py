"""Sparse document vectors: cosine similarity to profiles and clustering of whole documents.

A vector is stored as its non-zero entries, one row ``(doc, term, weight)`` each,
with the TF-IDF score in whole millionths, so that sums of vectors are exact
whatever their order. Documents and profiles meet by an equi-join on the term and
products are summed per document: the sparse form of a matrix product, in which
no document is paired with a profile that shares none of its terms.

Cosine similarity does not depend on a vector's length, so the sum of a group's
vectors serves as its mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.corpus import MICRO
from tessera.operators.kmeans import DEFAULT_SEED, first_distinct, seed_key

# Places to which similarities are rounded before they are compared.
PLACES = 9


def document_vectors(scores: DataFrame) -> DataFrame:
    """``(doc, term, weight)`` of the scores ``(term, doc, tfidf)`` above 0."""
    weight = F.round(F.col("tfidf") * F.lit(float(MICRO))).cast("bigint")
    return scores.select("doc", "term", weight.alias("weight")).filter(F.col("weight") > 0)


def vector_norm(weight: Column) -> Column:
    """Length of a vector from its grouped entries."""
    return F.sqrt(F.sum(weight.cast("double") * weight))


def profile_similarities(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(doc, profile, similarity)`` of all documents and profiles that share a term.

    ``profiles`` holds entries ``(profile, term, profile_weight)``.
    """
    dots = vectors.join(profiles, "term").groupBy("doc", "profile").agg(
        F.sum(F.col("weight").cast("double") * F.col("profile_weight")).alias("dot"))
    doc_norms = vectors.groupBy("doc").agg(vector_norm(F.col("weight")).alias("doc_norm"))
    profile_norms = profiles.groupBy("profile").agg(vector_norm(F.col("profile_weight")).alias("profile_norm"))
    similarity = F.round(F.col("dot") / (F.col("doc_norm") * F.col("profile_norm")), PLACES)
    return dots.join(doc_norms, "doc").join(profile_norms, "profile").select("doc", "profile", similarity.alias("similarity"))


def best_profiles(similarities: DataFrame, own: Column) -> DataFrame:
    """Per document its similarity to its ``own`` profile and the best profile, the smallest name on ties.

    ``(doc, own_similarity, best_profile, best_similarity)``; an aggregate with a map-side partial step.
    """
    best = F.min(F.struct((-F.col("similarity")).alias("s"), F.col("profile").alias("p")))
    own_similarity = F.max(F.when(F.col("profile") == own, F.col("similarity")))
    grouped = similarities.groupBy("doc").agg(own_similarity.alias("own_similarity"), best.alias("best"))
    return grouped.select("doc", "own_similarity", F.col("best.p").alias("best_profile"), (-F.col("best.s")).alias("best_similarity"))


# ---------------------------------------------------------------- clustering


@dataclass
class DocumentClusters:
    """``members (doc, cluster, similarity)`` and ``centers (cluster, term, weight)``."""

    members: DataFrame
    centers: DataFrame
    updates: int


def seed_documents(vectors: DataFrame, k: int, seed: int = DEFAULT_SEED) -> list[str]:
    """The first ``k`` documents with different vectors, in seed-hash order of their path."""
    entries = F.array_sort(F.collect_list(F.struct("term", "weight")))
    docs = vectors.groupBy("doc").agg(F.sha2(F.to_json(entries), 256).alias("vector"))
    return [row["doc"] for row in first_distinct(docs, seed_key(seed, F.col("doc")), ["vector"], k, ["doc"])]


def group_sums(vectors: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Sum of the vectors of each of ``k`` groups: ``(term, sums)``, one row per term with a number per group.

    A document's terms then meet all groups in one join row instead of ``k``.
    """
    sums = [F.coalesce(F.sum(F.when(F.col("cluster") == i + 1, F.col("weight"))), F.lit(0)) for i in range(k)]
    return vectors.join(members.select("doc", "cluster"), "doc").groupBy("term").agg(F.array(*sums).alias("sums"))


def most_similar_group(vectors: DataFrame, doc_norms: DataFrame, sums: DataFrame, norms: list[float]) -> DataFrame:
    """Every document's most similar group, the lowest number on ties: ``(doc, cluster, similarity)``."""
    dots = [F.sum(F.col("weight").cast("double") * F.col("sums")[i]).alias(f"dot{i}") for i in range(len(norms))]
    joined = doc_norms.join(vectors.join(sums, "term").groupBy("doc").agg(*dots), "doc", "left")
    # A document that shares no term with any group is similar to none, which the first one wins.
    similar = [F.round(F.coalesce(F.col(f"dot{i}"), F.lit(0.0)) / (F.col("norm") * F.lit(n)), PLACES) for i, n in enumerate(norms)]
    ranked = [F.struct((-s).alias("s"), F.lit(i + 1).alias("c")) for i, s in enumerate(similar)]
    best = F.least(*ranked) if len(ranked) > 1 else ranked[0]
    return joined.select("doc", best.alias("best")).select(
        "doc", F.col("best.c").alias("cluster"), F.abs("best.s").alias("similarity"))


def cluster_documents(vectors: DataFrame, k: int = 5, max_updates: int = 10, seed: int = DEFAULT_SEED) -> DocumentClusters:
    """K-means of whole documents by cosine similarity.

    Starts from ``k`` documents with different vectors. Every round assigns all
    documents and moves each center to its members' mean, until no document
    changes its cluster or ``max_updates`` is reached; a center without members
    stays. Fewer different documents give fewer clusters, none an empty result.

    ``vectors`` are read in every round, so pass stored ones. Memberships and
    centers are checkpointed each round, and only ``k`` counts and norms reach the driver.
    """
    spark = vectors.sparkSession
    seeds = seed_documents(vectors, k, seed)
    members = spark.createDataFrame([(doc, i + 1) for i, doc in enumerate(seeds)], "doc STRING, cluster INT")
    if not seeds:
        return DocumentClusters(members.withColumn("similarity", F.lit(0.0)),
                                spark.createDataFrame([], "cluster INT, term STRING, weight DOUBLE"), 0)
    k = len(seeds)
    doc_norms = vectors.groupBy("doc").agg(vector_norm(F.col("weight")).alias("norm")).checkpoint()
    sums = group_sums(vectors, members, k).checkpoint()
    sizes, updates = [1] * k, 0
    members = members.limit(0)
    while True:
        norms = sums.agg(*[vector_norm(F.col("sums")[i]).alias(f"n{i}") for i in range(k)]).first()
        before = members.select("doc", F.col("cluster").alias("before"))
        members = most_similar_group(vectors, doc_norms, sums, list(norms)).join(before, "doc", "left").checkpoint()
        moved = ~F.col("cluster").eqNullSafe(F.col("before"))
        counts = {r["cluster"]: r for r in members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(moved.cast("int")).alias("moved")).collect()}
        if updates == max_updates or not any(r["moved"] for r in counts.values()):
            break
        updates += 1
        new = group_sums(vectors, members, k)
        if len(counts) < k:
            none = F.array_repeat(F.lit(0).cast("bigint"), k)
            both = new.join(sums.withColumnRenamed("sums", "old"), "term", "full")
            parts = [F.coalesce(F.col("sums" if i + 1 in counts else "old"), none)[i] for i in range(k)]
            new = both.select("term", F.array(*parts).alias("sums"))
        sums = new.checkpoint()
        sizes = [counts[i + 1]["n"] if i + 1 in counts else n for i, n in enumerate(sizes)]
    scale = F.element_at(F.array(*[F.lit(float(MICRO * n)) for n in sizes]), F.col("i") + 1)
    centers = sums.select("term", F.posexplode("sums").alias("i", "sum")).filter(F.col("sum") > 0).select(
        (F.col("i") + 1).cast("int").alias("cluster"), "term", (F.col("sum") / scale).alias("weight"))
    return DocumentClusters(members.select("doc", "cluster", "similarity"), centers, updates)
