"""Web archives: writing pages as WARC records, reading them back, and merging their indexes.

Payloads that occur more than once are stored once; the other captures become
revisit records that refer to it. Reading an archive gives its captures sorted
by URL key and time, a run. Runs are cut at shared key boundaries, and each key
range merges its k runs with a loser tree, so the ranges together hold every
URL's capture history in global order without sorting the captures again.
"""

from __future__ import annotations

import gzip
import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table
from tessera.storage import fresh_path

#: Payloads below this size are always stored in full.
LEAST_SHARED_BYTES = 1000
#: Records in one archive file; about 20 MB of ordinary pages.
RECORDS_PER_ARCHIVE = 4000
#: Captures that one merge range holds on average, and keys sampled for each boundary between ranges.
RANGE_CAPTURES = 20_000
KEYS_PER_RANGE = 10
END = b"\r\n\r\n"
CAPTURE = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, archive string, offset long, length long")
NAMES = [field.split()[0] for field in CAPTURE.split(", ")]


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one record per row of ``page_id``, ``url``, ``html`` and ``captured_at`` into archives under a new folder.

    Among equal payloads of LEAST_SHARED_BYTES or more, the capture with the
    largest page id is stored, and rows that repeat that id are stored too. A null
    page is an empty one; a null URL leaves its header out. Archives are compressed.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "captured_at", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    stored = rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    stored = stored.where("n > 1").select(F.col("digest").alias("_digest"), "stored")
    rows = rows.join(stored, F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("stored"), F.lit(">")))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))))
    # Records end with two line breaks, which the text writer puts between its rows.
    record = F.concat(head, F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("html")))
    rows.select(record).write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).option("compression", "gzip").text(path)


def url_key(url: str | None) -> str:
    """A URL as its reversed host and the rest, so that the pages of a site and its parts sort together."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return url or ""
    host = ",".join(reversed((parts.netloc.rpartition("@")[2]).lower().split(".")))
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def read_records(data: bytes, archive: str) -> Iterator[tuple]:
    """The captures in one uncompressed archive, in file order; a payload that doesn't match its digest is an error."""
    at = 0
    while at < len(data):
        body = data.index(END, at) + len(END)
        head = _headers(data[at:body - len(END)])
        end = body + int(head["Content-Length"])
        payload = data.index(END, body) + len(END)
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and hashlib.sha1(data[payload:end]).hexdigest() != digest:
            raise ValueError(f"{archive}: the payload at {payload} doesn't match its digest")
        page = lambda name: int(number) if (number := head.get(name, "")[len("<urn:page:"):-1]) else None
        url = head.get("WARC-Target-URI")
        yield (url_key(url), head.get("WARC-Date", ""), page("WARC-Record-ID"), url, head["WARC-Type"], page("WARC-Refers-To"),
               int(_headers(data[body:payload - len(END)])["Content-Length"]), digest, archive, at, end - at)
        at = end + len(END)


def order(capture: tuple) -> tuple:
    """What captures are sorted by: URL key, time, then page and place, so that the order is total."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[8], capture[9]


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: each step replays one path of log2(k) matches."""
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    k = len(heads)
    losers = [-1] * k

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and order(heads[a]) <= order(heads[b])

    def replay(winner: int) -> int:
        node = (winner + k) // 2
        while node:
            if losers[node] == -1:  # while the tree is built, the first to arrive waits for its opponent
                losers[node] = winner
                return -1
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    winner = -1
    for run in range(k):
        winner = max(winner, replay(run))
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        winner = replay(winner)


def read_histories(spark: SparkSession, path: str, boundaries: list[tuple[str, str]]) -> DataFrame:
    """All captures of the archives under ``path``, with ``key_range`` and ``position``, which give their global order.

    ``boundaries`` are sorted ``(url_key, captured_at)`` pairs that cut the order
    into ranges; they steer how work is spread, not the result. One task holds one
    archive, or one range's captures, at a time.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                run = sorted(read_records(gzip.decompress(data), archive), key=order)
                parts = [(n, list(part)) for n, part in groupby(run, key=lambda c: bisect_right(boundaries, c[:2]))]
                yield pd.DataFrame(parts, columns=["key_range", "run"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        merged = merge_runs([(tuple(capture.values()) for capture in run) for run in parts["run"]])
        rows = pd.DataFrame(merged, columns=NAMES).astype({"page_id": "Int64", "refers_to": "Int64"})
        rows.insert(0, "position", range(len(rows)))
        rows.insert(0, "key_range", parts["key_range"].iloc[0])
        return rows

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    sorted_runs = files.mapInPandas(runs, f"key_range int, run array<struct<{CAPTURE.replace(' ', ':').replace(',:', ',')}>>")
    return sorted_runs.groupBy("key_range").applyInPandas(merge, f"key_range int, position long, {CAPTURE}")


def range_boundaries(pages: DataFrame) -> list[tuple[str, str]]:
    """Key boundaries for ``read_histories``, from KEYS_PER_RANGE keys for every RANGE_CAPTURES pages."""
    ranges = -(-pages.count() // RANGE_CAPTURES)
    if ranges < 2:
        return []
    time = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    some = pages.select("url", F.coalesce(time, F.lit("")).alias("at")).orderBy(F.xxhash64("url", "at")).limit(ranges * KEYS_PER_RANGE).collect()
    keys = sorted((url_key(r["url"]), r["at"]) for r in some)
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)]


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Writes ``pages`` to archives under ``path`` and reads their capture histories back.

    Repeated rows become captures of their own, columns other than those written
    are ignored, and an empty table gives no capture.
    """
    write_archives(pages, path)
    return read_histories(pages.sparkSession, path, range_boundaries(pages))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every page was archived. Pages carry no time, so their ids, which follow the crawl, count as seconds."""
    pages = read_table(spark, tables_dir, "pages").withColumn("captured_at", F.timestamp_seconds("page_id"))
    return archive_pages(pages, fresh_path(spark, "archives")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "key_range", "position")
