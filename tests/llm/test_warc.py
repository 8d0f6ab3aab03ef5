"""Archives: round trip of every payload, and the merged order against a plain sort."""

import datetime
import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import warc
from tessera.llm.warc import archive_pages, merge_runs, order, page_captures, range_boundaries

CAPTURES = st.tuples(st.sampled_from("abc"), st.sampled_from("12"), st.none() | st.integers(0, 3)).map(lambda c: (*c, "", "", None, 0, "", "f", 0, 0))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(CAPTURES, max_size=6), max_size=9))
def test_loser_tree_merges_like_a_sort(runs):
    merged = list(merge_runs([sorted(run, key=order) for run in runs]))
    assert list(map(order, merged)) == sorted(order(c) for run in runs for c in run)


def test_round_trip_and_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 4)
    long = "é<p>\r\n\r\nWARC/1.1\r\n</p>" * 100
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, "http://b.org/x", long, at), (2, "http://a.b.org/", long, at), (3, None, long, None), (3, None, long, None), (4, "http://b.org/ y\r\nz", None, at),
            (5, "", "", at), (None, "http://[bad", "short", at), (7, "http://b.org/x", "short", at), (8, "u", "x" * 3_000_000, at)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp").selectExpr("*", "1 as digest", "2 as bytes")
    out = archive_pages(df, str(tmp_path / "a")).orderBy("key_range", "position").collect()
    assert len(range_boundaries(df)) == 2 and len({r.key_range for r in out}) > 1
    payloads = {r[0]: (r[2] or "").encode() for r in rows}
    assert len(out) == len(rows) and [(r.url_key, r.captured_at) for r in out] == sorted((r.url_key, r.captured_at) for r in out)
    for r in out:
        data = payloads[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.page_id in (1, 2) else ("response", None))
    assert archive_pages(df.limit(0), str(tmp_path / "b")).count() == 0


def test_every_page_is_captured(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = page_captures(spark, folder).collect()
    assert {r.page_id: r.payload_digest for r in found} == {i: hashlib.sha1(p).hexdigest() for i, p in pages.items()}
