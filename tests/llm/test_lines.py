"""Line dedup against every pair of lines."""

import random

import pytest

from tessera.llm import sets
from tessera.llm.lines import drop_repeated_lines


def plain(rows, percent=90):
    seen, out = [], {}
    for doc, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = line.lower().split()
            words = set(words if len(words) >= 5 else enumerate(words))
            if not words or not any(100 * len(words & s) >= percent * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out[doc] = "\n".join(kept)
    return out


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_lines_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sets, "BLOCK_TOKENS", block)
    rng = random.Random(block)
    bases = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 6, 12, 25, 60]))] for _ in range(60)]

    def line():
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(20)}"
        return " ".join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(8)))) for i in range(120)]
    df = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], "doc_id long, text string, node int, removed_lines int, _id int, _Lines int")
    found = drop_repeated_lines(df).collect()
    assert {r.doc_id: r.text for r in found} == plain(rows) and len(found) == len(rows)
    assert sum(r.removed_lines for r in found) > 50
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_odd_rows(spark):
    line = "one two three four five"
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(2, line), (1, line), (1, line), (None, line + "\nshort"), (None, None), (3, ""), (4, long), (5, long + " x\n\n")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted([(2, ""), (1, line), (1, line), (0, "short"), (0, ""), (3, ""), (4, long), (5, "\n")])


def test_short_lines_and_lines_without_blanks(spark):
    chinese = "本网站的所有内容均受版权保护，未经许可不得转载。"
    rows = [(1, f"All rights reserved.\n{chinese}\ndog bites man\n\n"), (2, f"{chinese}\nman bites dog\nall rights  reserved.\n\nnew")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {1: (rows[0][1], 0), 2: ("man bites dog\n\nnew", 2)}
