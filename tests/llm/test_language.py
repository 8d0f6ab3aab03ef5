"""Language identification on held-out documents and on mixed texts."""

import os

from pyspark.sql import functions as F

from tessera.llm import language
from tessera.llm.language import document_languages, identify_languages, learn_languages

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_accuracy(spark):
    truth = spark.read.parquet(f"{SMALL}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, SMALL).join(truth, "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_mixtures_and_odd_rows(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet").where("length(text) > 2000")
    names, table = learn_languages(docs)
    text = {r.lang: r.text[:2000] for r in docs.groupBy("lang").agg(F.min("text").alias("text")).collect()}
    rows = [(1, text["de"] + text["fr"], "x"), (2, None, "x"), (3, "", "x"), (4, "123 !?", "x"), (6, "\u00bd \u00b2 \u2460", "x"), (5, text["es"] * 600, None), (5, text["es"] * 600, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, languages string")
    out = [(r.doc_id, [x.lang for x in r.languages], [x.share for x in r.languages]) for r in identify_languages(df, names, table).collect()]
    assert set(out[0][1]) == {"de", "fr"} and all(0.35 < s < 0.65 for s in out[0][2])
    assert [o[1] for o in out[1:]] == [[], [], [], [], ["es"], ["es"]]
    assert learn_languages(df.limit(0).select("text", F.lit("x").alias("lang")))[0] == []


def test_sequences_come_from_runs_of_letters():
    # Made up for this test, the half of a surrogate pair included.
    words = {"": "", " \t1_!": "", "a": "a", "\n Ab,c--D 2e": "ab c d e", "x\u00bdy \u2460z": "x y z", "\u0130ki \u039f\u0394\u039f\u03a3.": "i ki \u03bf\u03b4\u03bf\u03c2",
             "\u4e2d\u6587 \u00aa": "\u4e2d\u6587 \u00aa", "a\x00b\ud800c": "a b c"}
    for text, letters in words.items():
        assert language.sequence_cells(text).tolist() == language.sequence_cells(letters).tolist()
        assert len(language.sequence_cells(text)) == (3 * len(letters) + 1 if letters else 0)


def test_rounds_end_early_without_another_result(spark, monkeypatch):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet").select("text", "lang").dropna()
    names, table = learn_languages(docs)
    texts = [r.text for r in docs.orderBy("text").limit(300).collect()]
    texts += [a[:700] + " " + b[:500] for a, b in zip(texts, texts[1:])] + [a[:30] for a in texts] + [None, "", "7"]
    ended, mixture = [], language._mixture
    monkeypatch.setattr(language, "_mixture", lambda *a: ended.append(mixture(*a) is None) or mixture(*a))
    found = [language.language_set(text, names, table) for text in texts]
    monkeypatch.setattr(language, "_mixture", lambda likelihoods, counts, goal=None: mixture(likelihoods, counts))
    assert found == [language.language_set(text, names, table) for text in texts]
    assert sum(ended) > 300 and any(len(x) > 1 for x in found)
    assert language.language_set("a", names[:1], table[:1]) == [(names[0], 1.0)]
