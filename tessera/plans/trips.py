"""Batch jobs over taxi-trip feed lines and named drop-off zones.

Each job takes a session and the folder of Parquet tables holding
``trip_lines (file_name, line_no, line)``, the raw lines of the per-minute feed
files, and ``zone_vertices (zone, vertex, lon, lat)``. Times are read as UTC:
the jobs pin the session time zone, so window starts and epoch milliseconds do
not depend on the machine the job runs on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import trips as ops
from tessera.sinks.text import write_partitioned_lines
from tessera.sources.partitioned_text import read_partitioned_lines
from tessera.sources.tables import read_table
from tessera.storage import ensure_checkpoint_dir, new_version

HOUR = "1 hour"
TEN_MINUTES = "10 minutes"

TRIP_TABLE_COLUMNS = [
    "file_name", "line_no", "kind", "pickup_time", "dropoff_time", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat",
    "passengers", "distance", "payment_type", "total",
]


def pin_utc(spark: SparkSession) -> None:
    """Reads and writes times in UTC for the rest of the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_lines")


def trips_of(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalised trips ``(keep..., kind, ts, lon, lat)`` of every feed line."""
    pin_utc(spark)
    raw = ops.raw_fields(_lines(spark, root), keep=keep)
    return ops.normalize_trips(raw, keep=keep)


def zones_of(spark: SparkSession, root: str) -> DataFrame:
    return ops.zone_bounds(read_table(spark, root, "zone_vertices"))


def zone_names(spark: SparkSession, root: str) -> list[str]:
    """Zone names in the order of the vertex table; a small dimension list for the report columns."""
    order = ops.zone_order(read_table(spark, root, "zone_vertices"))
    return [r["zone"] for r in order.orderBy("first_seen").collect()]


def trip_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw mixed-layout lines as ``(file_name, line_no, kind, n_fields, ts, lon, lat)``; never fails on bad values."""
    pin_utc(spark)
    raw = ops.raw_fields(_lines(spark, root), keep=("file_name", "line_no"))
    trips = ops.normalize_trips(raw, keep=("file_name", "line_no", "n_fields"))
    return trips.select("file_name", "line_no", "kind", "n_fields", "ts", "lon", "lat")


def zone_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of every zone."""
    return zones_of(spark, root)


def tagged_trips(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ops.zone_tag(trips_of(spark, root, keep), zones_of(spark, root))


def zone_tag(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow or green drop-off with each zone whose box contains it."""
    tagged = tagged_trips(spark, root, keep=("file_name", "line_no"))
    return tagged.select("file_name", "line_no", "kind", "ts", "lon", "lat", "zone")


def zone_counts(spark: SparkSession, root: str, width: str) -> DataFrame:
    """Arrivals per zone and window, both kinds together."""
    return ops.window_counts(tagged_trips(spark, root), width, ("zone",))


def previous_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute zone counts next to the zone's previous non-empty window count."""
    return ops.previous_window_counts(zone_counts(spark, root, TEN_MINUTES)).select(
        "zone", "window_start", "n", "prev_n"
    )


def surge_alerts_batch(spark: SparkSession, root: str) -> DataFrame:
    """Surge alerts over all trip lines in one batch pass."""
    return ops.surge_alerts(zone_counts(spark, root, TEN_MINUTES))


def surge_alert_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alerts as ``(zone,(n,start_ms,prev_n))`` lines, one folder per window start."""
    with new_version(spark, out, "surge_alert_lines") as path:
        lines = ops.alert_lines(surge_alerts_batch(spark, root))
        write_partitioned_lines(lines, path, "window_start_ms")
    back = read_partitioned_lines(spark, path, "window_start_ms")
    return back.select("window_start_ms", F.col("value").alias("line"))


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per hour, any kind or position."""
    return ops.window_counts(trips_of(spark, root), HOUR)


def busiest_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hour with the most arrivals, the earliest on ties."""
    return ops.busiest_window(hourly_counts(spark, root))


def zone_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: total arrivals and the busiest hour."""
    return ops.zone_summary(zone_counts(spark, root, HOUR))


def hourly_count_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each hour's count in its own folder named by the hour's start in epoch milliseconds."""
    with new_version(spark, out, "hourly_count_files") as path:
        counts = hourly_counts(spark, root).select(
            F.unix_millis("window_start").alias("window_start_ms"), F.col("n").cast("string").alias("line")
        )
        write_partitioned_lines(counts, path, "window_start_ms")
    back = read_partitioned_lines(spark, path, "window_start_ms")
    return back.select("window_start_ms", F.col("value").cast("bigint").alias("n"))


def zone_hourly_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly counts of every zone side by side, written as ``zone: count`` lines per hour folder."""
    with new_version(spark, out, "zone_hourly_report") as path:
        names = zone_names(spark, root)
        report = ops.zone_hourly_report(zone_counts(spark, root, HOUR), names)
        entries = F.explode(F.array(*[F.struct(F.lit(z).alias("zone"), F.col(ops.quoted(z)).alias("n")) for z in names]))
        lines = report.select(F.unix_millis("window_start").alias("window_start_ms"), entries.alias("e")).select(
            "window_start_ms", F.format_string("%s: %d", F.col("e.zone"), F.col("e.n")).alias("line")
        )
        write_partitioned_lines(lines, path, "window_start_ms")
    back = read_partitioned_lines(spark, path, "window_start_ms")
    parsed = back.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.regexp_extract("value", r"^(.*): (-?\d+)$", 1).alias("zone"),
        F.regexp_extract("value", r"^(.*): (-?\d+)$", 2).cast("bigint").alias("n"),
    )
    return ops.zone_hourly_report(parsed, names)


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return ops.typed_trips(_lines(spark, root)).filter(F.col("reason").isNull())


def _loaded_trips(firsts: DataFrame) -> DataFrame:
    return ops.typed_trips(firsts).select(*TRIP_TABLE_COLUMNS)


def trip_table_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the feed into one typed table for both layouts, each trip once.

    Three outputs account for every line: ``table``, ``quarantine`` with the lines
    that are no complete trip and the reason, and ``repeats`` with the places at
    which a trip was sent again. A new load replaces all three together.
    """
    pin_utc(spark)
    rows = ops.typed_trips(_lines(spark, root)).select("file_name", "line_no", "line", "reason")
    with new_version(spark, out, "trip_table") as path:
        _loaded_trips(ops.first_deliveries(rows.filter(F.col("reason").isNull()))).write.parquet(f"{path}/table")
        rows.filter(F.col("reason").isNotNull()).write.parquet(f"{path}/quarantine")
        ops.resent_lines(_lines(spark, root)).write.parquet(f"{path}/repeats")
    return spark.read.parquet(f"{path}/table")


def trip_takings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The takings of all trips by kind, payment type and hour, with subtotals; the report replaces an earlier one."""
    report = ops.takings(_loaded_trips(ops.first_deliveries(_accepted(spark, root))))
    with new_version(spark, out, "trip_takings") as path:
        report.write.parquet(path)
    return spark.read.parquet(path)


def zone_trip_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips from zone to zone with their number and mean duration; positions outside all zones are ``elsewhere``."""
    pin_utc(spark)
    trips = ops.typed_trips(_lines(spark, root))
    return ops.zone_flows(trips.dropna(subset=["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]), zones_of(spark, root))


def dropoff_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Where drop-offs crowd, as boxes that can serve as new zones; positions off the globe and at 0,0 are errors."""
    ensure_checkpoint_dir(spark)
    trips = ops.bbox_filter(trips_of(spark, root), -180.0, 180.0, -90.0, 90.0)
    return ops.hotspots(ops.cell_counts(trips.filter((F.col("lon") != 0) | (F.col("lat") != 0))))


def zone_peak_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: total arrivals and the ten-minute window with the most, the earliest on ties."""
    return ops.zone_summary(zone_counts(spark, root, TEN_MINUTES))
