"""Personal data: fixed forms against their plain patterns, and values found by context alone."""

from __future__ import annotations

import hashlib
import random
import re
import time

from tessera.llm.personal import document_personal_data, find_personal_data, fixed_spans, passes_luhn, score_patterns
from tests.compare import data_dir

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_fixed_forms_match_plain_patterns():
    # Made-up texts from pieces of addresses and numbers; 4111 1111 1111 1111 is the usual test card.
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "@", ".", "..", "-", " ", "+", "1", "12", "255", "256", "0001", "(", ")", "é", "\n", "x@y.z", "1.2.3.4",
              "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (555) 010-0199", "٣", "%"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert fixed_spans(text) == plain_spans(text), text


def test_long_rows_of_one_character_take_linear_time():
    start = time.time()
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 500000, "+1(" * 300000, "1." * 500000, "1 " * 500000, "+" * 10**6):
        fixed_spans(text)
    assert time.time() - start < 20


def made_up_contacts():
    """Invented people with invented numbers."""
    texts = [f"Please call me at +1 (555) 010-{i:04d} before noon." for i in range(9)]
    texts += [f"Write a note: my mail is user{i}@example.com thanks" for i in range(5)]
    texts += ["Please call me at 555-0173 before noon.", "You can call me at (555) 010 0188.", "The parcel has number 555-0173 on it.",
              "Version seven of 12.000.000 copies", None, "", "my mail is someone@localhost thanks", "call me at once"]
    return texts


def test_context_finds_unseen_forms(spark):
    texts = made_up_contacts()
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    found = find_personal_data(docs).collect()
    assert len(found) == len(rows)
    likely = {(r.doc_id, s.kind, texts[r.doc_id][s.start:s.end]) for r in found for s in r.spans if s.kind.startswith("likely")}
    assert likely == {(14, "likely_phone", "555-0173"), (15, "likely_phone", "(555) 010 0188"), (20, "likely_email", "someone@localhost")}
    for r in found:
        assert [tuple(s) for s in r.spans if not s.kind.startswith("likely")] == fixed_spans(texts[r.doc_id] or "")
    assert find_personal_data(docs.limit(0)).collect() == []


def test_scores_match_plain_rounds(spark):
    rng = random.Random(8)
    rows = []
    for v in range(120):
        seed = rng.choice([None, None, "phone", "card"])
        kinds = [seed] if seed else rng.choice([["phone"], ["card", "phone"]])
        rows.append((seed, f"v{v}", kinds, [f"p{rng.randrange(25)}" for _ in range(rng.randint(0, 3))]))
    mentions = spark.createDataFrame(rows + rows[:30], "seed string, value string, kinds array<string>, patterns array<string>")
    found = {(r.pattern, r.kind): r.score for r in score_patterns(mentions, 3).collect()}
    values = {}
    for seed, value, kinds, patterns in rows:
        for p in patterns:
            values.setdefault(p, {})[value] = (seed, kinds)
    values = {p: vs for p, vs in values.items() if len(vs) >= 3}
    belief = {(v, k): float(seed == k) for vs in values.values() for v, (seed, kinds) in vs.items() for k in kinds}
    for step in range(3):
        scores = {(p, k): sum(belief.get((v, k), 0) for v in vs) / (len(vs) + 1) for p, vs in values.items() for k in ("phone", "card")}
        for v, k in belief:
            if not any(v in vs and vs[v][0] for vs in values.values()):
                doubt = 1.0
                for p, vs in values.items():
                    if v in vs:
                        doubt *= 1 - scores[p, k]
                belief[v, k] = 1 - doubt
    expected = {pk: s for pk, s in scores.items() if s > 0}
    assert set(found) == set(expected)
    assert all(abs(found[pk] - s) < 1e-6 for pk, s in expected.items())


def test_document_report_counts_and_digests_fixed_forms(spark):
    root = data_dir("odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = document_personal_data(spark, root).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = plain_spans(texts[r.doc_id] or "")
        kinds = [kind for kind, _, _ in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(kind) for kind in PLAIN]
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("likely")) == joined
