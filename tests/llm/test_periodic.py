"""Runs of repeated words against a search of every period at every word."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from tessera.llm.periodic import SquareCatcher, find_runs, run_report


def all_runs(words):
    """``(start, end, period)`` by definition: the smallest period of each stretch that can't be extended."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = None
        for i in range(p, len(words) + 1):
            same = i < len(words) and words[i] == words[i - p]
            if same and start is None:
                start = i - p
            if not same and start is not None:
                if i - start >= max(24, 3 * p):
                    found.setdefault((start, i), p)
                start = None
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up_words(rng):
    """Invented words with runs inside runs, runs that overlap and runs at both ends."""
    words = []
    while len(words) < rng.choice([0, 10, 60, 400]):
        part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 5, 7, 8, 9, 16, 31, 40]))]
        part = part * rng.choice([1, 1, 2, 3, 5, 12])
        words += part[:rng.randint(1, len(part))]
        if rng.random() < 0.3:
            words = words * rng.choice([2, 3, 4])
    return words[:2000]


@pytest.mark.parametrize("step", [1, 13, 100000])
def test_catcher_matches_definition_however_words_arrive(step):
    rng = random.Random(step)
    for _ in range(60 if step > 1 else 12):
        words = made_up_words(rng)
        catcher = SquareCatcher(len(words) // 3)
        for at in range(0, len(words), step):
            catcher.append(np.array(words[at:at + step], np.int64))
        assert catcher.runs() == all_runs(words), words


def test_report_matches_definition(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{w}" for w in made_up_words(rng)) for _ in range(80)]
    texts += [None, "", " \n ", "a b c " * 30, "the " * 200000, "x\x0by\tz\r\n" * 9, "x y z " * 7 + "x y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as runs", "2 as periodic")
    found = {r.doc_id: r for r in run_report(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        dropped = {j for s, e, p in runs for j in range(s + p, e)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in dropped)
        lines = "".join(f"{s},{e - s},{p}\n" for s, e, p in runs)
        r = found[i]
        assert r.n_runs == len(runs) and r.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        most = min(runs, key=lambda r: (-Fraction(r[1] - r[0], r[2]), r[0], r[2]), default=None)
        expected = (most[0], most[1] - most[0], most[2], 1000 * (most[1] - most[0]) // most[2]) if most else (None,) * 4
        assert (r.start, r.length, r.period, r.exponent_milli) == expected
    assert find_runs(docs.limit(0)).collect() == []
