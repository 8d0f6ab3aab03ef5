"""The subspace join against every pair of vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import embeddings
from tessera.llm.embeddings import embedding_groups, tile_pairs


@pytest.mark.parametrize("tile", [8192, 60])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rng = np.random.default_rng(tile)
    base = rng.standard_normal((60, 40))
    x = np.repeat(base, 5, axis=0)
    x += rng.standard_normal(x.shape) * rng.choice([0.0, 0.2, 0.33, 0.4], len(x))[:, None]
    x *= rng.choice([1e-3, 1, 50], len(x))[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 40), (1003, [float("nan")] * 40), (1004, [None] + [1.0] * 39), (1005, [float("inf")] * 40), (1006, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, node int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.array([group[row].min() for row in linked])
    assert found == {**{i: (int(linked[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(x))}, **{i: (0, i, True) for i, _ in odd}}
    assert sum(linked.sum(1) > 1) > 50 and embedding_groups(df.limit(0)).count() == 0


def test_pairs_of_tiles_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 50)
    distinct = spark.range(400).selectExpr("id AS node", "1L AS weight", "array(double(id), 1D) AS vector")
    tasks = tile_pairs(distinct).select("i", "j", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({(r.i, r.j) for r in tasks}) == 8 * 9 // 2
    assert len({r.task for r in tasks}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
