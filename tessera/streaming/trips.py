"""Structured Streaming jobs over a folder of trip feed files.

Feed files are headerless CSV, one file per minute, with two layouts mixed.
They are read with a declared schema of 22 text fields (never inferred from a
sample), quoting disabled and only LF as line separator, so every field
reaches the parser exactly as sent and a malformed value becomes null instead
of failing the query.

Counts are tumbling windows on drop-off time in ``complete`` output mode with
no watermark: a late line always updates its window, however late, and an
empty window has no row. Each job drains the files available at start
(``availableNow``) and stops; its checkpoint holds the files already read and
the running counts, so a restart on the same checkpoint reads only new files
and neither double counts nor repeats an alert.

After every micro-batch the full current result is written as a new Parquet
snapshot and published as a global temporary view, so it can be queried
while the stream runs. The state and the snapshots grow with keys times
windows, not with trips.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.operators import trips as ops
from tessera.sinks.text import write_partitioned_lines
from tessera.sources.partitioned_text import read_partitioned_lines
from tessera.storage import fresh_path

HOUR = "1 hour"
TEN_MINUTES = "10 minutes"


def trip_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw trip fields ``_c0`` .. ``_c21`` from the files of ``path``.

    ``files_per_batch`` bounds how many new files one micro-batch reads; None
    reads all files available at each trigger.
    """
    reader = (
        spark.readStream.schema(ops.RAW_TRIP_SCHEMA)
        .option("lineSep", "\n")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(path)


def trip_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Normalised trips ``(kind, ts, lon, lat)`` of a feed folder, as a stream."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return ops.normalize_trips(trip_file_stream(spark, path, files_per_batch))


def _writer(counts: DataFrame, name: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    return (
        counts.writeStream.queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )


def _run(counts: DataFrame, name: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    query = _writer(counts, name, checkpoint, on_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def publish_snapshots(out: str, view: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch callback that stores the full current result and republishes the view.

    Every batch writes a new folder ``out/batch=<id>/run=<random>`` and only
    then points the global temporary view at it, so readers never see a
    half-written snapshot. A batch retried after a failure writes a new run
    folder next to the failed one instead of removing it.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/batch={batch_id}/run={uuid.uuid4().hex}"
        batch.write.parquet(target)
        batch.sparkSession.read.parquet(target).createOrReplaceGlobalTempView(view)

    return on_batch


def latest_snapshot(spark: SparkSession, view: str) -> DataFrame:
    """The last published snapshot of a stream's result, in time order; usable while the stream runs.

    It has one row per window, never trips, so one task sorts it. ``orderBy`` would read the
    snapshot a second time to find ranges and shuffle it.
    """
    return spark.table(f"global_temp.{view}").coalesce(1).sortWithinPartitions("window_start")


def run_counts(spark: SparkSession, counts: DataFrame, name: str, checkpoint: str | None, out: str | None,
               view: str | None = None) -> DataFrame:
    """Runs a complete-mode count stream to the end of its input; returns its final snapshot.

    ``view`` names the global temporary view that holds the latest snapshot after
    every micro-batch. A feed without files gives no row.
    """
    checkpoint = checkpoint or fresh_path(spark, f"{name}-checkpoint")
    out = out or f"{checkpoint}-snapshots"
    view = view or f"{name}_{abs(hash(out)) % 10**8}"
    _run(counts, name, checkpoint, publish_snapshots(out, view))
    path = _snapshot_of(spark, out, checkpoint)
    return spark.read.parquet(path) if path else spark.createDataFrame([], counts.schema)


def _snapshot_of(spark: SparkSession, out: str, checkpoint: str) -> str | None:
    """The latest snapshot, or None for a feed that never had a file.

    A checkpoint whose earlier results lie elsewhere would leave them out, so it is refused.
    """
    path = latest_snapshot_path(spark, out)
    commits = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint, "commits/0")
    if path is None and commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(commits):
        raise ValueError(f"{checkpoint} belongs to results in another folder than {out}")
    return path


def latest_snapshot_path(spark: SparkSession, out: str) -> str | None:
    """The folder of the complete snapshot with the highest batch id under ``out``; None if there is none."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    root = hadoop.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    if not fs.exists(root):
        return None

    def children(path, prefix):
        return [s.getPath() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith(prefix)]

    latest = max(children(root, "batch="), key=lambda p: int(p.getName().split("=", 1)[1]))
    done = [p for p in children(latest, "run=") if fs.exists(hadoop.Path(p, "_SUCCESS"))]
    return done[0].toString()


def hourly_arrivals(spark: SparkSession, feed: str, checkpoint: str | None = None, out: str | None = None,
                    files_per_batch: int | None = None, view: str | None = None) -> DataFrame:
    """Arrivals per hour over the feed stream: ``(window_start, n)``, any kind or position.

    With ``view`` set, ``latest_snapshot(spark, view)`` gives the counts so far.
    """
    counts = ops.window_counts(trip_stream(spark, feed, files_per_batch), HOUR)
    return run_counts(spark, counts, "hourly_arrivals", checkpoint, out, view)


def follow_arrivals(spark: SparkSession, feed: str, view: str, checkpoint: str | None = None, out: str | None = None) -> StreamingQuery:
    """Starts counting arrivals per hour as feed files come in and returns the running query.

    ``latest_snapshot(spark, view)`` gives the counts so far at any time. Stop the
    query to end it; with the same checkpoint it later goes on where it stopped.
    """
    checkpoint = checkpoint or fresh_path(spark, "follow_arrivals-checkpoint")
    counts = ops.window_counts(trip_stream(spark, feed), HOUR)
    return _writer(counts, "follow_arrivals", checkpoint, publish_snapshots(out or f"{checkpoint}-snapshots", view)).start()


def record_hours(spark: SparkSession, feed: str, view: str, complete_hours: Iterable[datetime], out: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """What the running counts say after each hour of the feed: ``(feed_hour, seq, window_start, n)``.

    ``complete_hours`` yields an hour (UTC) when its last file lies in ``feed`` and is asked
    for the next one only after the snapshot named ``view`` was queried, so it can
    wait for the feed or hold back later files. Each answer is one row per window so
    far, in time order, added to the table ``out`` while the stream goes on.
    """
    out = out or fresh_path(spark, "arrival-snapshots")
    order = Window.orderBy("window_start")  # one row per hour of the feed, never trips
    query = follow_arrivals(spark, feed, view, checkpoint)
    try:
        for hour in complete_hours:
            query.processAllAvailable()
            label = F.lit(hour.replace(tzinfo=timezone.utc)).cast("timestamp").alias("feed_hour")
            snapshot = latest_snapshot(spark, view).select(label, F.row_number().over(order).alias("seq"), "window_start", "n")
            snapshot.write.mode("append").parquet(out)
    finally:
        query.stop()
    return spark.read.schema("feed_hour timestamp, seq int, window_start timestamp, n bigint").parquet(out)


def zone_window_counts(spark: SparkSession, feed: str, zones: DataFrame, width: str, keys: tuple[str, ...],
                       checkpoint: str | None = None, out: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Arrivals per key, zone and window over the feed stream.

    The zone tag is a stream-static join against the small zone table.
    """
    tagged = ops.zone_tag(trip_stream(spark, feed, files_per_batch), zones)
    counts = ops.window_counts(tagged, width, keys)
    name = "_".join(keys) + "_" + width.replace(" ", "")
    return run_counts(spark, counts, name, checkpoint, out)


def surge_alerts(spark: SparkSession, feed: str, zones: DataFrame, out: str, checkpoint: str | None = None,
                 width: str = TEN_MINUTES, min_count: int = 10, factor: int = 2,
                 files_per_batch: int | None = None) -> DataFrame:
    """Surge alerts over the feed stream, a new alert snapshot after every micro-batch.

    The stream keeps complete-mode counts per zone and window. Window functions
    are not allowed on a stream, so each micro-batch compares every window with
    the zone's previous non-empty one on the batch's full aggregate and writes
    the whole alert set as a new snapshot ``out/batch=<id>/run=<random>``, one
    folder per window start holding ``(zone,(n,start_ms,prev_n))`` lines. The
    latest snapshot replaces the earlier ones for readers, so late data that
    lowers a ratio retracts its alert, and nothing is ever deleted. Returns
    the final alerts.
    """
    checkpoint = checkpoint or fresh_path(spark, "surge_alerts-checkpoint")
    tagged = ops.zone_tag(trip_stream(spark, feed, files_per_batch), zones)
    counts = ops.window_counts(tagged, width, ("zone",))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = ops.surge_alerts(batch, "zone", min_count, factor)
        target = f"{out}/batch={batch_id}/run={uuid.uuid4().hex}"
        write_partitioned_lines(ops.alert_lines(alerts), target, "window_start_ms")

    _run(counts, "surge_alerts", checkpoint, on_batch)
    path = _snapshot_of(spark, out, checkpoint)
    if path is None:
        return spark.createDataFrame([], "zone string, window_start timestamp, n long, prev_n long")
    return read_alert_lines(spark, path)


def read_alert_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parses ``(zone,(n,start_ms,prev_n))`` alert lines back into ``(zone, window_start, n, prev_n)``."""
    pattern = r"^\((.*),\((-?\d+),(-?\d+),(-?\d+)\)\)$"
    lines = read_partitioned_lines(spark, path, "window_start_ms")
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("zone"),
        F.timestamp_millis(F.regexp_extract("value", pattern, 3).cast("bigint")).alias("window_start"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
        F.regexp_extract("value", pattern, 4).cast("bigint").alias("prev_n"),
    )
