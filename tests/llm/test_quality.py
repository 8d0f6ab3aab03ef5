"""Quality rules against a plain count of the statistics, and on made-up outliers."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.quality import judge_quality, text_statistics


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated), len(lines))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é", " ", " ", "\n", "\t", " ", "#", "|", "\x0b", "\x1c"]), max_size=60).map("".join))
def test_statistics(text):
    assert text_statistics(text) == plain(text)


def test_outliers_go_and_odd_rows_stay_defined(spark):
    rng = random.Random(1)
    words = ["some", "ordinary", "words", "of", "every", "length", "and", "kind", "that", "texts", "have", "anywhere"]
    rows = [(i, " ".join(rng.choices(words, k=80)) + f" end{i}", "en", "web", 1) for i in range(300)]
    rows += [(900, " ".join(w + "###" for w in rng.choices(words, k=80)), "en", "web", 1), (901, None, "en", "web", 1),
             (902, "", None, None, 1), (903, rows[0][1], None, None, 1), (904, rows[0][1], None, None, 1), (905, "a b c " * 50_000, "en", "web", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, own int")
    out = {r.doc_id: r for r in judge_quality(df).collect()}
    assert len(out) == len(rows) and out[0].own == 1
    assert {i for i, r in out.items() if not r.quality.kept} == {900, 901, 902, 905}
    assert not out[900].quality.base_failed and out[902].quality.base_failed and out[903].quality.distance is not None
    few = judge_quality(df.where("doc_id in (0, 1, 900)")).collect()
    assert all(r.quality.kept and r.quality.distance is None for r in few)
    assert judge_quality(df.limit(0)).count() == 0


def test_small_groups_are_judged_by_wider_ones(spark):
    rng = random.Random(3)
    text = lambda sign="": " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) + sign for _ in range(80))
    rows = [(i, text(), "en", "web") for i in range(200)]
    rows += [(900, text("###"), "en", "rare"), (901, text(), "en", "rare"), (902, text("###"), "is", "web"), (903, text(), "is", "web")]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in out if not r.quality.kept} == {900, 902}


def test_each_statistic_rejects_alone(spark):
    rng = random.Random(2)
    words = lambda n, letters=5: ["".join(rng.choices("abcdefghijklmnop", k=letters)) for _ in range(n)]
    lines = lambda n, letters=5: [" ".join(words(10, letters)) for _ in range(n)]
    phrase = words(22)
    poor = {
        900: "\n".join(lines(10, 15)),
        901: "\n".join(lines(10)).replace("a", "#"),
        902: "\n".join(f"yes\n{line}" for line in lines(10)),
        903: "\n".join([" ".join(phrase + words(5) + phrase), *lines(5)]),
    }
    one_line = lines(10)
    rows = [*((i, "\n".join(lines(10))) for i in range(300)), *poor.items(), (904, "\n".join([*one_line, one_line[0]]))]
    out = {r.doc_id: r.quality for r in judge_quality(spark.createDataFrame([(*r, "en", "web") for r in rows], "doc_id long, text string, lang string, source string")).collect()}
    assert not any(q.base_failed for q in out.values())
    assert {i for i, q in out.items() if not q.kept} == set(poor)
