"""The n-gram join against every pair of documents."""

import random
import re
import time

import numpy as np
import pandas as pd
import pytest

from tessera.llm import sets
from tessera.llm.copies import copy_groups, linked_sets, one_of_each
from tessera.llm.sets import class_keys, enough_classes


def plain(rows, n, percent):
    """Smallest id reachable by links, from all pairs."""
    grams = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if grams[i] and grams[j] and 100 * len(grams[i] & grams[j]) >= percent * len(grams[i] | grams[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return [(len(grams[i]), least[group[i]]) for i in range(len(rows))]


def corpus(seed):
    rng, rows = random.Random(seed), []
    for base in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([2, 12, 40, 150]))]
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"X{rng.randrange(9)}"
            rows.append((rng.randrange(10**6) * 1000 + len(rows), " ".join(copy)))
    return rows + [(5, ""), (6, None), (7, " \n"), (8, "One two"), (9, "one  TWO")]


@pytest.mark.parametrize("block", [4_000_000, 2000])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sets, "BLOCK_TOKENS", block)
    rows = corpus(block)
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, keys int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in copy_groups(df).collect()}
    assert [found[i] for i, _ in rows] == plain(rows, 3, 90)
    left = {r.doc_id for r in one_of_each(df).collect()}
    assert left == {i for (i, t), (n, c) in zip(rows, plain(rows, 5, 80)) if i == c}
    assert copy_groups(df.limit(0)).count() == 0


def test_repeated_rows_and_null_ids(spark):
    long = " ".join(f"word{i}" for i in range(60_000))
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x"), (4, long), (3, long + " end")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in copy_groups(df).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1), (3, 3), (4, 3)]


def test_one_row_of_each_group_stays(spark):
    words = [f"word{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join(words[:-1]), " ".join(reversed(words))
    rows = [(1, text), (1, text), (1, near), (2, text), (None, other), (None, other), (None, other + " end"), (7, "alone"), (8, ""), (8, ""), (9, None)]
    left = one_of_each(spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, count string, _id int"))
    assert left.columns == ["doc_id", "text", "count", "_id"]
    found = [(r.doc_id, r.text) for r in left.collect()]
    assert sorted(i or 0 for i, _ in found) == [0, 1, 7, 8, 8, 9]
    assert all(r in rows for r in found)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        for _ in range(300):
            n = int(rng.integers(5, 400))
            a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            changes = int(rng.integers(0, len(a) * (100 - percent) // 100 + 1))
            b = np.unique(np.concatenate((a[changes:], rng.integers(0, 2**63, changes // 3).astype(np.uint64))))
            if 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)) or len(a) == len(b) and (a == b).all():
                continue
            owner, keys = class_keys(np.concatenate((a, b)), np.array([len(a), len(b)]), percent)
            assert set(keys[owner == 0]) & set(keys[owner == 1])
            assert len(linked_sets(pd.DataFrame({"node": [1, 2], "tokens": [a, b]}), percent)) == 1


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_share_no_key_and_similar_ones_do(percent):
    rng = np.random.default_rng(percent)
    for size in (300, 900, 1500, 3000):
        sizes = rng.integers(size * 97 // 100, size * 103 // 100, 100)
        owner, keys = class_keys(rng.integers(0, 2**63, sizes.sum(), dtype=np.uint64), sizes, percent)
        assert len(np.unique(keys)) == len(keys)
        for _ in range(30):
            common = rng.integers(0, 2**63, size, dtype=np.uint64)
            spare = size * (100 - percent) // percent
            more = rng.integers(0, 2**63, spare, dtype=np.uint64)
            cut = int(rng.integers(0, spare + 1))
            pair = np.concatenate((common, more[:cut], common, more[cut:]))
            owner, keys = class_keys(pair, np.array([size + cut, size + spare - cut]), percent)
            assert set(keys[owner == 0].tolist()) & set(keys[owner == 1].tolist())


@pytest.mark.parametrize("percent", [80, 90])
def test_large_sets_have_no_more_keys_than_others(percent):
    rng = np.random.default_rng(percent)
    for size in (2000, 20_000, 200_000):
        owner, _ = class_keys(rng.integers(0, 2**63, size, dtype=np.uint64), np.array([size]), percent)
        assert 0 < len(owner) <= 2 * enough_classes(percent) < 200


def test_many_copies_of_one_template_take_time_in_proportion():
    rng = np.random.default_rng(3)

    def seconds(n):
        template = np.arange(400)
        tokens = [np.unique(np.where(rng.random(400) < 0.02, rng.integers(1000, 10**9, 400), template)) for _ in range(n)]
        begin = time.perf_counter()
        links = linked_sets(pd.DataFrame({"node": np.arange(n), "tokens": tokens}), 90)
        assert len(links) == n - 1
        return time.perf_counter() - begin

    seconds(100)
    few = seconds(1000)
    assert seconds(4000) < 8 * few
