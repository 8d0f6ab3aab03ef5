"""What finding the sets that share a key leaves on disk and shuffles."""

import time

from pyspark.sql import functions as F

from tessera.llm import sets
from tessera.llm.sets import clusters
from tessera.storage import checkpointed


def test_keys_are_shuffled_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(sets, "components", lambda edges: seen.append(edges) or edges.withColumnRenamed("b", "component"))
    keyed = spark.createDataFrame([(5, [1, 2]), (3, [2, 3]), (3, []), (9, [3]), (3, [2, 3]), (8, [7])], "node long, keys array<long>")
    clusters(keyed)
    assert {tuple(r) for r in seen[0].collect()} == {(5, 3), (9, 3)}
    plan = seen[0]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ShuffleQueryStage") == 2 and plan.count("ReusedExchange") == 1


def test_a_stored_step_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    stored = checkpointed(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 7 and stored.agg(F.sum("count")).first()[0] == 1000
