"""Clusters and category fit of documents against plain-Python versions on dictionaries."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest

from tessera.plans import corpus, documents
from tessera.storage import latest_version
from tests.compare import data_dir


def dictionaries(spark, root):
    vectors = defaultdict(dict)
    for r in corpus.tfidf_scores(spark, root).collect():
        if r.tfidf > 0:
            vectors[r.doc][r.term] = r.tfidf
    return vectors


def cosine(a, b):
    dot = sum(w * b.get(t, 0.0) for t, w in a.items())
    return round(dot / (math.hypot(*a.values()) * math.hypot(*b.values())), 9)


def mean(vectors):
    total = Counter()
    for v in vectors:
        total.update(v)
    return {t: w / len(vectors) for t, w in total.items()}


def plain_clusters(vectors, k, updates):
    centers = []
    for doc in sorted(vectors, key=lambda d: hashlib.md5(f"42:{d}".encode()).hexdigest()):
        if len(centers) < k and vectors[doc] not in centers:
            centers.append(vectors[doc])
    before = None
    for left in range(updates, -1, -1):
        found = {d: min((-cosine(v, c), i) for i, c in enumerate(centers)) for d, v in vectors.items()}
        groups = {d: i for d, (_, i) in found.items()}
        if groups == before or not left:
            break
        before = groups
        for i in set(groups.values()):
            centers[i] = mean([vectors[d] for d in vectors if groups[d] == i])
    return {d: (i + 1, -s) for d, (s, i) in found.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_clusters_match_plain_version(spark, tmp_path, scale):
    root, out = data_dir(scale), str(tmp_path)
    expected = plain_clusters(dictionaries(spark, root), 5, 10)
    found = {r.doc: (r.cluster, r.similarity) for r in documents.document_clusters(spark, root, out).collect()}
    assert found.keys() == expected.keys()
    assert {d: c for d, (c, _) in found.items()} == {d: c for d, (c, _) in expected.items()}
    assert all(abs(found[d][1] - expected[d][1]) < 2e-9 for d in found)
    lines = spark.read.text(f"{latest_version(spark, out)}/members").collect()
    assert {r.value for r in lines} == {f"Cluster_{c}|\t{d} {s}" for d, (c, s) in found.items()}
    texts = {r.path: r.text for r in spark.read.parquet(f"{root}/corpus_files.parquet").collect()}
    clusters = defaultdict(set)
    for doc, (cluster, _) in found.items():
        clusters[texts[doc]].add(cluster)
    assert all(len(c) == 1 for c in clusters.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_category_fit_matches_plain_version(spark, scale):
    root = data_dir(scale)
    vectors = dictionaries(spark, root)
    profiles = defaultdict(Counter)
    for doc, v in vectors.items():
        profiles[doc.split("/")[0]].update(v)
    rows = documents.document_category_fit(spark, root).collect()
    assert Counter(r.doc for r in rows) == Counter(r.path for r in spark.read.parquet(f"{root}/corpus_files.parquet").collect())
    for r in rows:
        assert r.category == r.doc.split("/")[0]
        if r.doc not in vectors:
            assert (r.own_similarity, r.best_category, r.best_similarity) == (None, None, None)
            continue
        similar = {c: cosine(vectors[r.doc], p) for c, p in profiles.items()}
        assert abs(r.own_similarity - similar[r.category]) < 2e-9 and r.best_similarity >= r.own_similarity
        assert abs(r.best_similarity - max(similar.values())) < 2e-9 and similar[r.best_category] > max(similar.values()) - 2e-9


def test_few_or_no_documents(spark, tmp_path):
    stop = spark.createDataFrame([("the",)], "word string")
    # "sun" stands in two of three documents, so it scores 0 and only "sea" gives a document a direction.
    few = [("a/1.txt", "sun " * 3), ("a/2.txt", "sun " * 3), ("b/1.txt", "sea " * 4), ("b/2.txt", "")]
    for name, files, expected in [("none", [], {}), ("blank", [("a/1.txt", "")], {}), ("few", few, {"b/1.txt": (1, 1.0)})]:
        root = f"{tmp_path}/{name}"
        spark.createDataFrame(files, "path string, text string").write.parquet(f"{root}/corpus_files.parquet")
        stop.write.parquet(f"{root}/stop_words.parquet")
        found = {r.doc: (r.cluster, r.similarity) for r in documents.document_clusters(spark, root).collect()}
        assert found == expected
        assert documents.document_category_fit(spark, root).count() == len(files)
