"""Jobs that compare whole documents by the terms that characterise them.

They read ``corpus_files (path, text)`` and ``stop_words (word)`` and start from the
TF-IDF scores of the corpus chain (``tessera.plans.corpus``), which are
checkpointed once because every step reads them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.paths import path_category
from tessera.operators import vectors as ops
from tessera.plans.corpus import corpus_docs, corpus_scores
from tessera.sinks.clusters import document_center_lines, document_member_lines, write_clusters
from tessera.storage import ensure_checkpoint_dir, new_version

K_DOCUMENTS = 5
MAX_UPDATES = 10


def corpus_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors ``(doc, term, weight)`` of all documents with a score above 0."""
    ensure_checkpoint_dir(spark)
    return ops.document_vectors(corpus_scores(spark, root)).checkpoint()


def document_clusters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Documents in five clusters by the cosine similarity of their TF-IDF vectors: ``(doc, cluster, similarity)``.

    Centers and memberships are written as cluster lines. Documents without any
    score above 0 have no direction and are left out.
    """
    found = ops.cluster_documents(corpus_vectors(spark, root), K_DOCUMENTS, MAX_UPDATES)
    with new_version(spark, out, "document_clusters") as path:
        write_clusters(document_center_lines(found.centers), document_member_lines(found.members), path)
    return found.members


def document_category_fit(spark: SparkSession, root: str) -> DataFrame:
    """Which category's vocabulary each document fits best, to find misfiled ones.

    A category's profile is the sum of the vectors filed in it. Returns ``(doc,
    category, own_similarity, best_category, best_similarity)`` for every file; a
    document without a score above 0 has nulls for the last three.
    """
    vectors = corpus_vectors(spark, root)
    profiles = vectors.groupBy(path_category("doc").alias("profile"), "term").agg(F.sum("weight").alias("profile_weight"))
    best = ops.best_profiles(ops.profile_similarities(vectors, profiles), path_category("doc"))
    files = corpus_docs(spark, root).select("doc", "category")
    return files.join(best.withColumnRenamed("best_profile", "best_category"), "doc", "left").select(
        "doc", "category", "own_similarity", "best_category", "best_similarity")
