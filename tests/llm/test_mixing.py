"""The mix's totals, spread and repeatability."""

import re

from pyspark.sql import functions as F

from tessera.llm.mixing import SLOT_WORDS, mixed_documents, schedule, source_targets, words_taken


def test_targets():
    # 450 words are wanted; c stops at 20, the rest is shared 3 to 1.
    assert source_targets({"b": 190, "a": 100, "c": 10}) == {"a": 200.0, "b": 230.0, "c": 20.0}
    assert source_targets({}) == {} and source_targets({None: 0}) == {None: 0.0}


def test_slots_are_spread_evenly(spark):
    targets = {"a": 600.0 * SLOT_WORDS, "b": 300.0 * SLOT_WORDS, None: 100.0 * SLOT_WORDS}
    rows = schedule(spark, targets).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(1000))
    for name, words in targets.items():
        own = [r for r in rows if r.source == name]
        assert [r.block for r in own] == list(range(round(words / SLOT_WORDS)))
        assert all(abs(r.block - r.slot * words / SLOT_WORDS / 1000) < 4 for r in own)


def test_repeated_documents_lie_a_pass_apart(spark):
    """Source b is wanted twice over and spread evenly between the others' documents."""
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(300))
    df = spark.createDataFrame([(i, text(i), "b" if i % 4 == 0 else "a") for i in range(2000)], "doc_id long, text string, source string")
    sizes = {"a": 450_000, "b": 150_000}
    assert source_targets(sizes) == {"a": 675_000.0, "b": 225_000.0}
    order = [(r.doc_id, r.source) for r in mixed_documents(df).collect()]
    assert abs(len(order) - 3000) <= 2
    places = {}
    for at, (doc, source) in enumerate(order):
        places.setdefault(doc, []).append(at)
    twice = [p for p in places.values() if len(p) == 2]
    assert len(places) == 2000 and len(twice) >= 998
    assert all(abs(b - a - 2000) < 60 for a, b in twice)
    for at in range(0, 2900, 100):
        assert 5 <= sum(source == "b" for _, source in order[at:at + 100]) <= 45


def test_texts_are_shuffled_twice(spark):
    """Also when the slots are too many to broadcast, texts only go to their part of the stream and to their place."""
    df = spark.createDataFrame([(1, "some words", "a"), (2, "others", None)], "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = mixed_documents(df)
        plan = spark._jvm.PythonSQLUtils.explainString(mixed._jdf.queryExecution(), "formatted")
        assert sorted(r.doc_id for r in mixed.collect()) == [1, 1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\brow#", plan)) == 2


def test_totals_and_odd_rows(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 90 + 1)), "ab"[i % 7 == 0], "x") for i in range(400)]
    rows += [(None, None, None, "x"), (500, "", None, "x"), (501, "lone\nword ", None, "x"), (502, "long " * 30_000, "z", "x"), (1, rows[1][1], "b", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    sized = df.select("doc_id", "source", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")).cast("long").alias("size"))
    out = words_taken(sized).collect()
    assert len(out) == len(rows)
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        taken = sum(sum(r.taken or [0]) for r in own)
        assert abs(taken - own[0].target) <= 1
        assert all(sum(r.taken or [0]) <= 2 * r.size for r in own)
    again = words_taken(sized.repartition(7)).collect()
    key = lambda r: (r.doc_id or 0, r.source or "", r.size, r.taken or [])
    assert sorted(map(key, out)) == sorted(map(key, again))
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    texts = {r.text for r in df.collect()}
    for source in {r.source for r in out}:
        own = [r for r in mixed.collect() if r.source == source]
        assert all(r.text in texts for r in own)
        words = sum(len(re.findall(r"\S+", r.text)) for r in own)
        sizes = [r for r in out if r.source == source]
        assert abs(words - sizes[0].target) <= max(r.size for r in sizes) / 2 + 1
    assert words_taken(sized.limit(0)).count() == 0 and mixed_documents(df.limit(0)).count() == 0
