"""The corpus pipeline from documents to ids."""

import os

import corpus_pipeline
from tessera.llm.sentencepiece import read_model
from sentencepiece import SentencePieceProcessor


def test_stages_keep_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).collect()
    library = SentencePieceProcessor(model_proto=read_model())
    assert {r.doc_id for r in result} <= {r.doc_id for r in docs.collect()} and len(result) > 50
    assert all(r.ids[-1] == library.eos_id() and len(r.ids) == len(r.starts) == len(r.ends) for r in result)
    assert len({(r.file, r.row) for r in result}) == len(result)
    kept = corpus_pipeline.quality(spark, docs, folder)
    assert kept.columns == docs.columns
