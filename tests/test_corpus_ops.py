"""Corpus operators on small hand-built inputs, checked against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter

import regex

from tessera.functions.paths import path_doc_no
from tessera.functions.text import text_lines
from tessera.operators import corpus as ops
from tessera.plans.corpus import tfidf_scores_exact
from tessera.sources.corpus import corpus_scan
from tessera.sources.matrix_text import read_matrix_text

# Small invented documents with the awkward cases of real files: CRLF, tabs,
# glued punctuation, capitals, non-ASCII letters, numbers, an empty file.
DOCS = [
    ("health/0001.txt", "The cat's café,\tcafé and CAFÉ.\r\nthe 1,000 cats ran_fast 3.5%"),
    ("health/0002.txt", ""),
    ("sport/0003.txt", "  Øresund élan ﬁne _under the the THE and"),
    ("sport/notes-17.txt", "cat cat cat dog dog dog dog"),
    ("tech/17 (copy).txt", "cat cat cat dog dog dog dog"),
]
STOP = [" the", "AND", "and", "", "dog "]


def _docs(spark):
    rows = [(p, p.split("/")[0], t) for p, t in DOCS]
    return spark.createDataFrame(rows, "doc STRING, category STRING, text STRING")


def _python_terms(text: str, case_sensitive: bool = False) -> list[str]:
    t = text if case_sensitive else text.lower()
    return [w for w in regex.findall(r"[\p{L}\p{Nd}_]+", t) if regex.match(r"[0-9a-z]", w)]


def test_term_doc_counts_match_python(spark):
    stop = spark.createDataFrame([(w,) for w in STOP], "word STRING")
    for case_sensitive in (False, True):
        got = {(r.term, r.doc): r.freq for r in ops.term_doc_counts(_docs(spark), stop, case_sensitive).collect()}
        want = Counter()
        for doc, text in DOCS:
            for term in _python_terms(text, case_sensitive):
                if term not in STOP:
                    want[(term, doc)] += 1
        assert got == dict(want)


def test_word_count_keeps_case_and_punctuation(spark):
    lines = spark.createDataFrame([("a  b\tA,",), ("",), ("b\r",)], "text STRING")
    got = {r.word: r.n for r in ops.word_count(lines).collect()}
    assert got == {"a": 1, "b": 2, "A,": 1}


def test_text_lines_split_like_a_line_reader(spark):
    rows = [("a\r\nb\rc\n",), ("",), ("\n\nx",), ("one",)]
    got = [r.l for r in spark.createDataFrame(rows, "t STRING").select(text_lines("t").alias("l")).collect()]
    assert got == [["a", "b", "c"], [], ["", "", "x"], ["one"]]


def test_path_doc_no_only_for_digit_stems(spark):
    paths = ["a/0123.txt", "a/notes-17.txt", "a/draft_17.txt", "a/17 (copy).txt", "a/17.bak.txt", "a/99999999999999999999.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "p STRING")
    got = [r.n for r in df.select(path_doc_no("p").alias("n")).collect()]
    assert got == [123, None, None, None, None, None]


def test_tfidf_matches_python(spark):
    cells = [("a", "x/1.txt", 3), ("b", "x/1.txt", 5), ("a", "y/2.txt", 4), ("c", "y/2.txt", 3), ("d", "z/3.txt", 7)]
    df = spark.createDataFrame(cells, "term STRING, doc STRING, freq BIGINT")
    length = Counter()
    docs_of = Counter()
    for t, d, f in cells:
        length[d] += f
        docs_of[t] += 1
    n_docs = len(length)
    for mode in ("truncated", "exact"):
        got = {(r.term, r.doc): r.tfidf for r in ops.tfidf(df, mode).collect()}
        for t, d, f in cells:
            if mode == "exact":
                want = f / length[d] * math.log10(n_docs / docs_of[t])
            else:
                want = (f * 1_000_000 // length[d]) * math.log10(n_docs // docs_of[t]) / 1_000_000
            assert abs(got[(t, d)] - want) < 1e-6, (mode, t, d)


def test_matrix_text_reader_skips_bad_lines_and_sums_repeats(spark, tmp_path):
    (tmp_path / "part-0").write_text("a x 1\na x 2\nb  y\t3\nshort 1\nc z 1.5\nd w 2 extra\n\ne v notanumber\n")
    got = sorted(tuple(r) for r in read_matrix_text(spark, str(tmp_path)).collect())
    assert got == [("a", "x", 3), ("b", "y", 3)]


def test_corpus_tree_reader_keeps_exact_text(spark, tmp_path):
    for path, text in DOCS:
        target = tmp_path / "tree" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode("utf-8"))
    got = {r.doc: (r.category, r.text) for r in corpus_scan(spark, str(tmp_path / "tree")).collect()}
    assert got == {p: (p.split("/")[0], t) for p, t in DOCS}


def test_tree_with_bytes_that_are_no_text(spark, tmp_path):
    (tmp_path / "art").mkdir()
    (tmp_path / "art" / "1.txt").write_bytes(b"caf\xe9 sea\r\n")
    (tmp_path / "art" / "2.txt").write_bytes("café".encode())
    assert {r.doc: r.text for r in corpus_scan(spark, str(tmp_path)).collect()} == {"art/1.txt": "caf� sea\r\n", "art/2.txt": "café"}


def test_empty_files_are_found_without_a_call_for_each_file(spark, tmp_path, monkeypatch):
    texts = {"art/a b+c%20é.txt": "", "art/2.txt": "x", "sea/1.txt": "", "sea/deep/3.txt": "y"}
    for path, text in texts.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    calls, send = [], type(spark._jvm._gateway_client).send_command

    def count(client, command, *a, **k):
        # Releasing objects of earlier calls happens at any time and does not count.
        if not command.startswith("m\n"):
            calls.append(command)
        return send(client, command, *a, **k)

    monkeypatch.setattr(type(spark._jvm._gateway_client), "send_command", count)
    corpus_scan(spark, str(tmp_path))
    few = len(calls)
    for i in range(50):
        (tmp_path / "sea" / f"more{i}.txt").write_text("")
    calls.clear()
    found = corpus_scan(spark, str(tmp_path))
    assert len(calls) < few + 50
    assert {r.doc: r.text for r in found.collect() if "more" not in r.doc} == {
        "art/a b+c%20é.txt": "", "art/2.txt": "x", "sea/1.txt": "", "deep/3.txt": "y"}
    assert found.count() == 54


def test_scores_count_the_texts_once_and_keep_odd_rows_apart(spark, tmp_path):
    files = [*DOCS, DOCS[3], ("sport/twice.txt", "cat cat"), ("sport/twice.txt", "cat owl owl owl"), (None, "cat cat cat"), ("sport/no-text.txt", None)]
    spark.createDataFrame(files, "path STRING, text STRING").write.parquet(f"{tmp_path}/corpus_files.parquet")
    spark.createDataFrame([("the",), (None,)], "word STRING").write.parquet(f"{tmp_path}/stop_words.parquet")
    scores = tfidf_scores_exact(spark, str(tmp_path))
    # Files of one path count as one document; four documents have a term at least three times.
    cells = {("cat", "sport/notes-17.txt"): 6, ("dog", "sport/notes-17.txt"): 8, ("cat", "tech/17 (copy).txt"): 3,
             ("dog", "tech/17 (copy).txt"): 4, ("cat", "sport/twice.txt"): 3, ("owl", "sport/twice.txt"): 3,
             ("café", "health/0001.txt"): 3}
    lengths, docs = Counter(), Counter(term for term, _ in cells)
    for (_, doc), n in cells.items():
        lengths[doc] += n
    want = {(term, doc): round(n / lengths[doc] * math.log10(4 / docs[term]), 6) for (term, doc), n in cells.items()}
    assert {(r.term, r.doc): r.tfidf for r in scores.collect()} == want
    assert "regexp_extract_all" not in scores._jdf.queryExecution().toString()
