"""Trip operators and streaming jobs on small invented feed lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import trips as ops
from tessera.streaming import trips as streams


def _yellow(ts: str, lon: str, lat: str) -> str:
    return ",".join(["yellow", "1", "2023-03-15 00:00:00", ts, "1", "2.5", "-73.9", "40.7", "1", "N", lon, lat,
                     "1", "5", "0.5", "0.5", "1", "0", "0.3", "7.3"])


def _green(ts: str, lon: str, lat: str) -> str:
    return ",".join(["green", "2", "2023-03-15 00:00:00", ts, "N", "1", "-73.9", "40.7", lon, lat, "1", "2.5",
                     "5", "0.5", "0.5", "1", "0", "", "0.3", "7.3", "1", "1"])


# Invented feed lines: both layouts, a capitalised kind, bad positions, a
# short line, a bad time and a trailing carriage return.
LINES = [
    _yellow("2023-03-15 10:05:00", "-73.95", "40.75"),
    _green("2023-03-15 10:59:59", "-73.95", "40.75"),
    _yellow("2023-03-15 11:00:00", "-73.90", "40.70") + "\r",
    _yellow("2023-03-15 11:00:00", "0", "0"),
    _yellow("2023-03-15 11:10:00", "-73.98x", "40.7.5"),
    _yellow("2023-03-15 11:10:00", "NaN", "null"),
    "Yellow,1,2023-03-15 00:00:00,2023-03-15 11:20:00," + ",".join(["1"] * 16),
    "fhv,1,2023-03-15 00:00:00,2023-03-15 11:30:00",
    "yellow,1,2023-03-15",
    _green("2023-13-45 99:00:00", "-73.95", "40.75"),
    _green("", "-73.95", "40.75"),
]


def _lines(spark, lines=LINES):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no INT, line STRING")


def test_normalize_trips_never_fails_on_bad_values(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = ops.normalize_trips(ops.raw_fields(_lines(spark), keep=("line_no",)), keep=("line_no",)).orderBy("line_no")
    got = [(r.kind, r.ts, r.lon, r.lat) for r in rows.collect()]
    t = dt.datetime.fromisoformat
    assert got == [
        ("yellow", t("2023-03-15 10:05:00"), -73.95, 40.75),
        ("green", t("2023-03-15 10:59:59"), -73.95, 40.75),
        ("yellow", t("2023-03-15 11:00:00"), -73.90, 40.70),
        ("yellow", t("2023-03-15 11:00:00"), 0.0, 0.0),
        ("yellow", t("2023-03-15 11:10:00"), None, None),
        ("yellow", t("2023-03-15 11:10:00"), None, None),
        ("Yellow", t("2023-03-15 11:20:00"), None, None),
        ("fhv", t("2023-03-15 11:30:00"), None, None),
        ("yellow", None, None, None),
        ("green", None, -73.95, 40.75),
        ("green", None, -73.95, 40.75),
    ]


def test_zone_tag_matches_brute_force(spark):
    zones = [("a", -74.0, -73.9, 40.7, 40.8), ("b", -73.95, -73.85, 40.75, 40.85), ("c", 10.0, 10.0, 5.0, 5.0)]
    zdf = spark.createDataFrame(zones, "zone STRING, lon_min DOUBLE, lon_max DOUBLE, lat_min DOUBLE, lat_max DOUBLE")
    points = [(i, lon, lat) for i, (lon, lat) in enumerate([
        (-73.95, 40.75), (-74.0, 40.8), (-73.85, 40.85), (-73.9, 40.7), (-73.8999, 40.7), (10.0, 5.0),
        (-74.00001, 40.75), (0.0, 0.0), (None, 40.75),
    ])]
    pdf = spark.createDataFrame(points, "id INT, lon DOUBLE, lat DOUBLE")
    got = sorted((r.id, r.zone) for r in ops.zone_tag(pdf, zdf).collect())
    want = sorted(
        (i, z) for i, lon, lat in points for z, x0, x1, y0, y1 in zones
        if lon is not None and x0 <= lon <= x1 and y0 <= lat <= y1
    )
    assert got == want


def test_bbox_filter_is_inclusive(spark):
    points = [(1, -74.0, 40.7), (2, -73.9, 40.8), (3, -73.95, 40.75), (4, -73.89, 40.75), (5, None, 40.75)]
    df = spark.createDataFrame(points, "id INT, lon DOUBLE, lat DOUBLE")
    got = sorted(r.id for r in ops.bbox_filter(df, -74.0, -73.9, 40.7, 40.8).collect())
    assert got == [1, 2, 3]


def test_surge_alerts_need_double_and_ten(spark):
    base = dt.datetime(2023, 3, 15, 10, 0)
    counts = [("z", base + dt.timedelta(minutes=10 * i), n) for i, n in enumerate([12, 24, 10, 20, 19, 5, 10])]
    counts.append(("y", base, 50))
    df = spark.createDataFrame(counts, "zone STRING, window_start TIMESTAMP, n BIGINT")
    got = sorted((r.window_start, r.n, r.prev_n) for r in ops.surge_alerts(df).collect())
    assert got == [(base + dt.timedelta(minutes=10), 24, 12), (base + dt.timedelta(minutes=30), 20, 10),
                   (base + dt.timedelta(minutes=60), 10, 5)]


def test_hourly_stream_survives_restart(spark, tmp_path):
    feed, checkpoint, out = tmp_path / "feed", str(tmp_path / "ckpt"), str(tmp_path / "out")
    feed.mkdir()
    first = LINES[:5]
    second = LINES[5:] + [_yellow("2023-03-15 10:30:00", "-73.95", "40.75")]
    (feed / "trips-0001.csv").write_text("".join(s + "\n" for s in first))
    streams.hourly_arrivals(spark, str(feed), checkpoint, out)
    (feed / "trips-0002.csv").write_text("".join(s + "\n" for s in second))
    streams.hourly_arrivals(spark, str(feed), checkpoint, out)
    result = streams.hourly_arrivals(spark, str(feed), checkpoint, out)
    got = {r.window_start: r.n for r in result.collect()}
    want = Counter()
    for row in ops.normalize_trips(ops.raw_fields(_lines(spark, first + second))).filter(F.col("ts").isNotNull()).collect():
        want[row.ts.replace(minute=0, second=0)] += 1
    assert got == dict(want)


def test_snapshot_is_read_once_in_time_order(spark, tmp_path):
    hours = spark.range(100).selectExpr("timestamp_seconds(3600 * (id * 37 % 100)) AS window_start", "id AS n")
    streams.publish_snapshots(str(tmp_path), "many_files")(hours.repartition(7), 0)
    snapshot = streams.latest_snapshot(spark, "many_files")
    numbered = snapshot.withColumn("seq", F.row_number().over(Window.orderBy("window_start")))
    assert [r.window_start.timestamp() for r in snapshot.collect()] == [3600 * i for i in range(100)]
    assert "Exchange" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_recorded_hours_hold_late_repeated_and_bad_lines(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    late, now = _yellow("2023-03-15 09:30:00", "0", "0"), _green("2023-03-15 10:05:00", "0", "0")
    hours = {9: [], 10: [now, now, "", "yellow,1,2023-03-15"], 11: [late, now]}

    def deliver():
        for hour, lines in hours.items():
            (tmp_path / "part").write_text("".join(f"{line}\n" for line in lines))
            (tmp_path / "part").rename(feed / f"{hour}.csv")  # whole at once, as the stream is already reading
            yield dt.datetime(2023, 3, 15, hour)

    rows = streams.record_hours(spark, str(feed), "recorded", deliver()).orderBy("feed_hour", "seq").collect()
    assert [(r.feed_hour.hour, r.seq, r.window_start.hour, r.n) for r in rows] == [(10, 1, 10, 2), (11, 1, 9, 1), (11, 2, 10, 3)]
