"""DuckDB statements that state the results of the clustering jobs independently.

The iterative jobs are unrolled: one block of common table expressions per
round, each carrying a ``done`` flag so that centers stop changing after the
round in which no coordinate moved more than the tolerance. They read the
views ``points``, ``corpus_files`` and ``stop_words``.
"""

from tessera.plans.corpus_sql import _CHAIN, _TRUNCATED

_POINTS = """
pts AS (
  SELECT point_id, label, label::DOUBLE AS f0, x1::DOUBLE AS f1, x2::DOUBLE AS f2 FROM points
  WHERE label IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL
),
keyed AS (SELECT *, md5('42:' || point_id::VARCHAR) AS k FROM pts),
firsts AS (SELECT *, row_number() OVER (PARTITION BY f0, f1, f2 ORDER BY k, point_id) AS rn FROM keyed),
seeds AS (
  SELECT row_number() OVER (ORDER BY k, point_id)::INTEGER AS cluster, point_id, f0 AS c0, f1 AS c1, f2 AS c2
  FROM firsts WHERE rn = 1 ORDER BY k, point_id LIMIT 3
),
c0 AS MATERIALIZED (SELECT cluster, c0, c1, c2, false AS done FROM seeds)"""


def _assign(centers: str, name: str) -> str:
    return f"""
{name} AS MATERIALIZED (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.point_id, p.label, p.f0, p.f1, p.f2, c.cluster,
           sqrt((p.f0 - c.c0) ** 2 + (p.f1 - c.c1) ** 2 + (p.f2 - c.c2) ** 2) AS distance,
           row_number() OVER (PARTITION BY p.point_id ORDER BY
             sqrt((p.f0 - c.c0) ** 2 + (p.f1 - c.c1) ** 2 + (p.f2 - c.c2) ** 2), c.cluster) AS rn
    FROM pts p CROSS JOIN {centers} c
  ) WHERE rn = 1
)"""


def _round(i: int, truncate: bool) -> str:
    label = "trunc(m.m0)" if truncate else "m.m0"
    return f"""{_assign(f"c{i}", f"a{i}")},
m{i} AS (SELECT cluster, count(*) AS n, avg(f0) AS m0, avg(f1) AS m1, avg(f2) AS m2 FROM a{i} GROUP BY cluster),
u{i} AS (
  SELECT c.cluster, c.c0 AS o0, c.c1 AS o1, c.c2 AS o2, c.done,
         coalesce({label}, c.c0) AS n0, coalesce(m.m1, c.c1) AS n1, coalesce(m.m2, c.c2) AS n2
  FROM c{i} c LEFT JOIN m{i} m USING (cluster)
),
c{i + 1} AS MATERIALIZED (
  SELECT cluster,
         CASE WHEN done THEN o0 ELSE n0 END AS c0,
         CASE WHEN done THEN o1 ELSE n1 END AS c1,
         CASE WHEN done THEN o2 ELSE n2 END AS c2,
         done OR max(greatest(abs(n0 - o0), abs(n1 - o1), abs(n2 - o2))) OVER () <= 1e-9 AS done
  FROM u{i}
)"""


def kmeans_prefix(rounds: int = 20, truncate: bool = True) -> str:
    """CTEs up to ``c<rounds>``, the centers after at most ``rounds`` updates."""
    return "WITH " + _POINTS + "," + ",".join(_round(i, truncate) for i in range(rounds))


KMEANS_SEEDS_SQL = f"WITH {_POINTS} SELECT cluster, point_id, c0 AS c_label, c1 AS c_x1, c2 AS c_x2 FROM seeds"

KMEANS_ASSIGN_SQL = f"WITH {_POINTS},{_assign('c0', 'a')} SELECT point_id, cluster, distance FROM a"

KMEANS_UPDATE_SQL = f"""{kmeans_prefix(1)}
SELECT u0.cluster, coalesce(m0.n, 0)::BIGINT AS n, n0 AS c_label, n1 AS c_x1, n2 AS c_x2
FROM u0 LEFT JOIN m0 USING (cluster)"""

NUMERIC_KMEANS_CENTERS_SQL = f"{kmeans_prefix()} SELECT cluster, c0 AS c_label, c1 AS c_x1, c2 AS c_x2 FROM c20"

NUMERIC_KMEANS_UNTRUNCATED_CENTERS_SQL = (
    f"{kmeans_prefix(truncate=False)} SELECT cluster, c0 AS c_label, c1 AS c_x1, c2 AS c_x2 FROM c20"
)

NUMERIC_KMEANS_MEMBERS_SQL = f"{kmeans_prefix()},{_assign('c20', 'final')} SELECT point_id, cluster, distance FROM final"

KMEANS_LABEL_CROSSTAB_SQL = f"""{kmeans_prefix()},{_assign('c20', 'final')}
SELECT cluster, label, count(*)::BIGINT AS n FROM final GROUP BY cluster, label"""

KMEANS_COST_SQL = f"""{kmeans_prefix()},{_assign('c20', 'final')}
SELECT count(*)::BIGINT AS n_points, sum(distance * distance) AS cost FROM final"""

COSINE_ASSIGN_SQL = f"""WITH {_POINTS},
sims AS (
  SELECT p.point_id, c.cluster,
         CASE WHEN sqrt(f0 * f0 + f1 * f1 + f2 * f2) = 0 OR sqrt(c0 * c0 + c1 * c1 + c2 * c2) = 0 THEN NULL
              ELSE (f0 * c0 + f1 * c1 + f2 * c2) / (sqrt(f0 * f0 + f1 * f1 + f2 * f2) * sqrt(c0 * c0 + c1 * c1 + c2 * c2))
         END AS similarity
  FROM pts p CROSS JOIN c0 c
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY similarity DESC NULLS LAST, cluster) AS rn FROM sims
)
SELECT point_id, CASE WHEN similarity IS NULL THEN NULL ELSE cluster END AS cluster, similarity
FROM best WHERE rn = 1"""


_RECORDS = f"""{_CHAIN},
records AS (
  SELECT term, doc, split_part(doc, '/', 1) AS category,
         CASE WHEN regexp_full_match(regexp_replace(regexp_replace(doc, '^.*/', ''), '\\.txt$', ''), '[0-9]+')
              THEN TRY_CAST(regexp_replace(regexp_replace(doc, '^.*/', ''), '\\.txt$', '') AS BIGINT) END AS doc_no,
         {_TRUNCATED} AS tfidf
  FROM stats
),
rkeyed AS (SELECT *, md5('42:' || term || ' ' || doc) AS k FROM records),
rfirsts AS (
  SELECT *, row_number() OVER (PARTITION BY term, category, doc_no, tfidf ORDER BY k, term, doc) AS rn FROM rkeyed
),
protos AS (
  SELECT row_number() OVER (ORDER BY k, term, doc)::INTEGER AS cluster, term AS p_term, category AS p_category,
         doc_no AS p_doc_no, tfidf AS p_tfidf
  FROM rfirsts WHERE rn = 1 ORDER BY k, term, doc LIMIT 5
),
massigned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, p.cluster,
           sqrt((CASE WHEN r.term = p.p_term THEN 1 ELSE 0 END) + (CASE WHEN r.category = p.p_category THEN 1 ELSE 0 END)
                + (r.tfidf - p.p_tfidf) ** 2) AS distance,
           row_number() OVER (PARTITION BY r.term, r.doc ORDER BY
             sqrt((CASE WHEN r.term = p.p_term THEN 1 ELSE 0 END) + (CASE WHEN r.category = p.p_category THEN 1 ELSE 0 END)
                  + (r.tfidf - p.p_tfidf) ** 2), p.cluster) AS rn
    FROM records r CROSS JOIN protos p
  ) WHERE rn = 1
)"""

MIXED_ASSIGN_SQL = f"{_RECORDS} SELECT term, doc, cluster, distance FROM massigned"

MIXED_UPDATE_SQL = f"""{_RECORDS},
overall AS (SELECT cluster, count(*)::BIGINT AS n, avg(tfidf) AS w FROM massigned GROUP BY cluster),
tcounts AS (SELECT cluster, term, count(*) AS cnt FROM massigned GROUP BY 1, 2),
tmode AS (
  SELECT cluster, term FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY cnt DESC, term) AS rn FROM tcounts
  ) WHERE rn = 1
),
ccounts AS (
  SELECT cluster, category, count(*) AS cnt, sum(doc_no) AS s, count(doc_no) AS m FROM massigned GROUP BY 1, 2
),
cmode AS (
  SELECT cluster, category, CASE WHEN m > 0 THEN (s // m)::BIGINT END AS doc_no FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY cnt DESC, category) AS rn FROM ccounts
  ) WHERE rn = 1
)
SELECT p.cluster, coalesce(o.n, 0)::BIGINT AS n,
       CASE WHEN o.n IS NULL THEN p.p_term ELSE t.term END AS term,
       CASE WHEN o.n IS NULL THEN p.p_category ELSE c.category END AS category,
       CASE WHEN o.n IS NULL THEN p.p_doc_no ELSE c.doc_no END AS doc_no,
       CASE WHEN o.n IS NULL THEN p.p_tfidf ELSE o.w END AS tfidf
FROM protos p LEFT JOIN overall o USING (cluster) LEFT JOIN tmode t USING (cluster) LEFT JOIN cmode c USING (cluster)"""
