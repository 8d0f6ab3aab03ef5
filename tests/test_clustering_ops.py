"""Clustering operators against plain-Python versions of the same algorithms on small inputs."""

from __future__ import annotations

import hashlib
import math
import random

from tessera.operators import kmeans as km


def _seed_order(key: str) -> str:
    return hashlib.md5(f"42:{key}".encode()).hexdigest()


def _python_kmeans(points, k, rounds, truncate_dims):
    ordered = sorted(points, key=lambda p: (_seed_order(str(p[0])), p[0]))
    centers, seen = [], set()
    for _, f in ordered:
        if tuple(f) not in seen:
            seen.add(tuple(f))
            centers.append(list(f))
        if len(centers) == k:
            break
    for _ in range(rounds):
        groups = {i: [] for i in range(k)}
        for _, f in points:
            d = [math.sqrt(sum((a - b) ** 2 for a, b in zip(f, c))) for c in centers]
            groups[d.index(min(d))].append(f)
        new = []
        for i in range(k):
            if not groups[i]:
                new.append(centers[i])
                continue
            mean = [sum(col) / len(groups[i]) for col in zip(*groups[i])]
            new.append([float(math.trunc(v)) if d in truncate_dims else v for d, v in enumerate(mean)])
        shift = max(abs(a - b) for o, n in zip(centers, new) for a, b in zip(o, n))
        centers = new
        if shift <= 1e-9:
            break
    return centers


def _points(spark, n=300):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        label = rng.choice([1, 2, 3])
        rows.append((i, label, [float(label), rng.gauss(label * 3, 1.0), rng.gauss(-label, 2.0)]))
    rows.append((n, 1, rows[0][2]))  # a repeated point under a new id
    rows.append((n + 1, 2, [2.0, 900.0, -900.0]))  # a far outlier
    return rows, spark.createDataFrame(rows, "point_id BIGINT, label INT, features ARRAY<DOUBLE>")


def test_kmeans_fit_matches_python(spark):
    rows, df = _points(spark)
    for truncate in ((0,), ()):
        model = km.kmeans_fit(df, 3, 20, truncate_dims=truncate)
        want = _python_kmeans([(r[0], r[2]) for r in rows], 3, 20, truncate)
        for got_c, want_c in zip(model.centers, want):
            assert all(abs(a - b) < 1e-9 for a, b in zip(got_c, want_c))


def test_cosine_assign_matches_python(spark):
    rows, df = _points(spark, 50)
    rows.append((999, 0, [0.0, 0.0, 0.0]))
    df = spark.createDataFrame(rows, "point_id BIGINT, label INT, features ARRAY<DOUBLE>")
    centers = [[1.0, 2.0, 3.0], [3.0, -1.0, 0.5], [2.0, 2.0, 2.0]]
    got = {r.point_id: (r.cluster, r.similarity) for r in km.cosine_assign(df, centers).collect()}
    for pid, _, f in rows:
        norm = math.sqrt(sum(v * v for v in f))
        if norm == 0:
            assert got[pid] == (None, None)
            continue
        sims = [sum(a * b for a, b in zip(f, c)) / (norm * math.sqrt(sum(v * v for v in c))) for c in centers]
        best = max(sims)
        assert got[pid][0] == sims.index(best) + 1
        assert abs(got[pid][1] - best) < 1e-12


def _python_mixed(records, k, rounds, penalize):
    ordered = sorted(records, key=lambda r: (_seed_order(f"{r[0]} {r[1]}"), r[0], r[1]))
    protos, seen = [], set()
    for term, doc, cat, no, w in ordered:
        if (term, cat, no, w) not in seen:
            seen.add((term, cat, no, w))
            protos.append((term, cat, no, w))
        if len(protos) == k:
            break
    eq = 1 if penalize == "match" else 0
    for _ in range(rounds):
        groups = {i: [] for i in range(k)}
        for r in records:
            d = [math.sqrt((eq if r[0] == p[0] else 1 - eq) + (eq if r[2] == p[1] else 1 - eq) + (r[4] - p[3]) ** 2)
                 for p in protos]
            groups[d.index(min(d))].append(r)
        new = []
        for i in range(k):
            g = groups[i]
            if not g:
                new.append(protos[i])
                continue
            terms, cats = {}, {}
            for r in g:
                terms[r[0]] = terms.get(r[0], 0) + 1
                cats[r[2]] = cats.get(r[2], 0) + 1
            term = min(terms, key=lambda t: (-terms[t], t))
            cat = min(cats, key=lambda c: (-cats[c], c))
            nos = [r[3] for r in g if r[2] == cat and r[3] is not None]
            no = int(sum(nos) / len(nos)) if nos else None
            new.append((term, cat, no, sum(r[4] for r in g) / len(g)))
        same = all(a[:3] == b[:3] and abs(a[3] - b[3]) <= 1e-9 for a, b in zip(protos, new))
        protos = new
        if same:
            break
    return protos


def test_mixed_fit_matches_python(spark):
    rng = random.Random(11)
    records = []
    for i in range(240):
        cat = rng.choice(["arts", "arts", "news", "sport"])
        no = None if i % 17 == 0 else rng.randint(1, 500)
        records.append((rng.choice(["alpha", "beta", "gamma", "delta", "eps"]), f"{cat}/{i:04d}.txt", cat, no,
                        round(rng.random() * 0.02, 6)))
    df = spark.createDataFrame(records, "term STRING, doc STRING, category STRING, doc_no BIGINT, tfidf DOUBLE")
    for penalize in ("match", "mismatch"):
        model = km.mixed_fit(df, 5, 10, penalize=penalize)
        want = _python_mixed(records, 5, 10, penalize)
        got = [(p.term, p.category, p.doc_no, p.tfidf) for p in model.protos]
        for g, w in zip(got, want):
            assert g[:3] == w[:3] and abs(g[3] - w[3]) < 1e-12, penalize
