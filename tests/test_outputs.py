"""Outputs that a later run replaces: readers see only the latest complete result."""

from __future__ import annotations

import glob
import os

import pytest

from tessera.plans import clustering, corpus, documents, records, trips
from tessera.storage import latest_version, new_version
from tests.compare import data_dir, normalized

JOBS = [
    corpus.word_count, corpus.term_doc_counts, corpus.filtered_term_doc_counts, corpus.top_terms, corpus.matrix_text_export,
    corpus.matrix_text_import, corpus.doc_lengths, corpus.cells_with_doc_length, corpus.doc_frequencies, corpus.cells_with_doc_frequency,
    corpus.corpus_size, corpus.tfidf_scores, corpus.category_sizes, corpus.category_avg_tfidf, corpus.category_top_terms,
    clustering.numeric_kmeans_centers, clustering.cluster_output_lines, documents.document_clusters, records.member_table_load,
    records.partitioned_age_lookup, records.member_id_lookup, records.ledger_increments, trips.surge_alert_lines, trips.hourly_count_files,
    trips.zone_hourly_report, trips.trip_table_load, trips.trip_takings,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_second_run_replaces_the_first(spark, tmp_path, job):
    """The first run is over other tables, so anything left of it would show."""
    out = str(tmp_path / "out")
    job(spark, data_dir("odd"), out=out)
    again = normalized(map(tuple, job(spark, data_dir("sf0.001"), out=out).collect()))
    alone = normalized(map(tuple, job(spark, data_dir("sf0.001"), out=str(tmp_path / "other")).collect()))
    assert again == alone


def test_readers_see_only_complete_versions(spark, tmp_path):
    out = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        latest_version(spark, out)
    for n in range(1, 12):
        with new_version(spark, out, "numbers") as path:
            spark.range(n).write.parquet(path)
    with pytest.raises(ZeroDivisionError), new_version(spark, out, "numbers") as path:
        spark.range(99).write.parquet(path)
        1 / 0
    assert spark.read.parquet(latest_version(spark, out)).count() == 11
    assert len(glob.glob(os.path.join(out, "version=*"))) == 12


def test_trip_outputs_account_for_every_line(spark, tmp_path):
    for scale in ("sf0.001", "odd"):
        root = data_dir(scale)
        trips.trip_table_load(spark, root, str(tmp_path / scale))
        version = latest_version(spark, str(tmp_path / scale))
        parts = {name: spark.read.parquet(f"{version}/{name}") for name in ("table", "quarantine", "repeats")}
        assert sum(p.count() for p in parts.values()) == spark.read.parquet(f"{root}/trip_lines.parquet").count()
        assert {r.reason for r in parts["quarantine"].select("reason").distinct().collect()} <= {
            "unknown kind", "wrong number of fields", "invalid time", "invalid position"}
        assert parts["repeats"].join(parts["table"], ["file_name", "line_no"]).count() == 0


def test_lookup_by_id_reads_few_rows(spark, tmp_path):
    rows = spark.range(60_000).selectExpr("id * 7919 % 60000 as member_id", "'n' as name", "30 as age", "'p' as phone", "uuid() as address")
    records.ops.write_sorted(rows, f"{tmp_path}/by_id", "member_id")
    found = records.ops.equality_lookup(spark.read.parquet(f"{tmp_path}/by_id"), "member_id", 41_000)
    assert len(found.collect()) == 1
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() <= 2_000
