"""Taxi-trip operators: normalising raw lines, geofencing and windowed arrival counts.

The same transforms serve batch DataFrames and streaming ones; only the
previous-window comparison needs a window function, which Structured
Streaming does not allow, so streams apply it inside ``foreachBatch``.

Relations:

* ``raw``: the 22 text fields ``_c0`` .. ``_c21`` of a feed line, as declared
  for the CSV reader (short lines leave the tail null).
* ``trips``: ``(kind, ts, lon, lat)`` plus any carried columns; ``ts`` is the
  drop-off time and ``(lon, lat)`` the drop-off position.
* ``zones``: ``(zone, lon_min, lon_max, lat_min, lat_max)`` bounding boxes.
* ``counts``: ``(keys..., window_start, n)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import finite_double, money, signed_int, trip_time
from tessera.operators.components import smallest_members

# Number of text fields a feed line is declared with: the wider, green layout.
TRIP_FIELDS = 22

# Declared all-text schema of feed files; never inferred from a sample.
RAW_TRIP_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(TRIP_FIELDS)])

# Drop-off position fields (0-based) by trip kind.
YELLOW_POSITION = (10, 11)
GREEN_POSITION = (8, 9)
DROPOFF_TIME_FIELD = 3

PICKUP_TIME_FIELD = 2
PICKUP_POSITION = (6, 7)
TOTAL_FIELD = 19


@dataclass(frozen=True)
class TripLayout:
    """Number of fields of a trip kind and where those fields are (0-based) that other kinds have elsewhere."""

    n_fields: int
    dropoff: tuple[int, int]
    passengers: int
    distance: int
    payment_type: int


TRIP_LAYOUTS = {
    "yellow": TripLayout(20, YELLOW_POSITION, passengers=4, distance=5, payment_type=12),
    "green": TripLayout(22, GREEN_POSITION, passengers=10, distance=11, payment_type=20),
}

# Side of the square grid cells used to turn the box test into an equi-join.
DEFAULT_CELL_DEGREES = 0.01


def without_return(line: str) -> Column:
    """A line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(F.col(line))


def split_lines(lines: DataFrame, line_col: str) -> DataFrame:
    """``lines`` with an array ``fields`` of their comma-separated parts.

    Exploding a one-element array makes the split a step of its own. As a plain
    column it would be copied into every later expression and filter that reads a
    field, and each line would be split dozens of times.
    """
    return lines.withColumn("fields", F.explode(F.array(F.split(F.col(line_col), ",", -1))))


def raw_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Splits raw feed lines at commas into the declared text fields.

    A line with fewer fields leaves the rest null and a trailing carriage
    return stays in the last field, so nothing fails on a malformed line.
    ``n_fields`` counts the comma-separated fields.
    """
    fields = [F.get("fields", F.lit(i)).alias(f"_c{i}") for i in range(TRIP_FIELDS)]
    return split_lines(lines, line_col).select(*keep, F.size("fields").cast("int").alias("n_fields"), *fields)


def normalize_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``trips`` of raw fields: kind, drop-off time and drop-off position.

    Only the exact kinds ``yellow`` and ``green`` have a position, each from its
    own layout; a value that is not a finite decimal number gives null.
    """
    kind = F.col("_c0")
    is_yellow, is_green = kind == F.lit("yellow"), kind == F.lit("green")

    def position(i_yellow: int, i_green: int) -> Column:
        return F.when(is_yellow, finite_double(F.col(f"_c{i_yellow}"))).when(
            is_green, finite_double(F.col(f"_c{i_green}"))
        )

    return raw.select(
        *keep,
        kind.alias("kind"),
        trip_time(F.col(f"_c{DROPOFF_TIME_FIELD}")).alias("ts"),
        position(YELLOW_POSITION[0], GREEN_POSITION[0]).alias("lon"),
        position(YELLOW_POSITION[1], GREEN_POSITION[1]).alias("lat"),
    )


# The typed columns of a trip and how each is read; in this order the fields of both layouts are lined up.
TRIP_COLUMNS = {
    "pickup_time": trip_time, "dropoff_time": trip_time, "pickup_lon": finite_double, "pickup_lat": finite_double,
    "dropoff_lon": finite_double, "dropoff_lat": finite_double, "passengers": signed_int, "distance": finite_double,
    "payment_type": signed_int, "total": money,
}


def typed_trips(lines: DataFrame) -> DataFrame:
    """Every feed line ``(file_name, line_no, line)`` with typed columns for both layouts and a ``reason``.

    The reason says why a line is no complete trip and is null for accepted ones:
    an unknown kind, a wrong number of fields, a time or a position that can't be
    read, the first that applies. One trailing carriage return is dropped from
    ``line``. A number that can't be read is null, so nothing fails on a malformed line.
    """
    rows = split_lines(lines.select("file_name", "line_no", without_return("line").alias("line")), "line")
    kind, texts = F.get("fields", F.lit(0)), F.array().cast("array<string>")
    n_fields = F.lit(None).cast("int")
    for name, x in TRIP_LAYOUTS.items():
        places = [PICKUP_TIME_FIELD, DROPOFF_TIME_FIELD, *PICKUP_POSITION, *x.dropoff, x.passengers, x.distance, x.payment_type, TOTAL_FIELD]
        texts = F.when(kind == name, F.array(*[F.get("fields", F.lit(i)) for i in places])).otherwise(texts)
        n_fields = F.when(kind == name, x.n_fields).otherwise(n_fields)
    # Steps of their own again, so that the reason and later filters use the parsed values instead of parsing once more.
    rows = rows.select("file_name", "line_no", "line", kind.alias("kind"), (F.size("fields") == n_fields).alias("complete"),
                       F.explode(F.array(texts)).alias("texts"))
    parsed = F.struct(*[read(F.get("texts", F.lit(i))).alias(column) for i, (column, read) in enumerate(TRIP_COLUMNS.items())])
    rows = rows.select("file_name", "line_no", "line", "kind", "complete", F.inline(F.array(parsed)))
    missing = lambda *names: reduce(or_, [F.col(n).isNull() for n in names])
    reason = (F.when(F.col("complete").isNull(), "unknown kind").when(~F.col("complete"), "wrong number of fields")
              .when(missing("pickup_time", "dropoff_time"), "invalid time")
              .when(missing("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"), "invalid position"))
    return rows.select("file_name", "line_no", "line", "kind", *TRIP_COLUMNS, reason.alias("reason"))


def resent_lines(lines: DataFrame) -> DataFrame:
    """Where accepted lines came again, and their first place: ``(file_name, line_no, first_file, first_line_no)``.

    Few lines are sent twice, so lines are compared as text and only the repeated ones are parsed.
    """
    lines = lines.select("file_name", "line_no", without_return("line").alias("line"))
    resent = first_deliveries(lines).filter(F.col("n") > 1)
    accepted = typed_trips(resent).filter(F.col("reason").isNull())
    firsts = accepted.select("line", F.col("file_name").alias("first_file"), F.col("line_no").alias("first_line_no"))
    again = (F.col("file_name") != F.col("first_file")) | (F.col("line_no") != F.col("first_line_no"))
    return lines.join(firsts, "line").filter(again).drop("line")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """The first place of each different ``line`` and how often it came: ``(line, file_name, line_no, n)``.

    A feed sends lines again under new numbers. The minimum has a map-side partial
    step, so a line sent very often costs one row per partition in the shuffle.
    """
    firsts = lines.groupBy("line").agg(F.min(F.struct("file_name", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    return firsts.select("line", "first.*", "n")


def takings(trips: DataFrame) -> DataFrame:
    """Trips, revenue and median total of typed trips by kind, payment type and hour, with all subtotals.

    ``level`` counts the columns that a row is grouped by, 0 for all trips together.
    Revenue is an exact decimal sum; the median comes from counts per amount, so no
    task holds a group's trips.
    """
    hours = trips.withColumn("hour", F.date_trunc("hour", "dropoff_time"))
    grouped = hours.rollup("kind", "payment_type", "hour").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.count(F.lit(1)).alias("trips"),
        F.sum("total").alias("revenue"), F.median("total").alias("median_total"))
    return grouped.select("level", "kind", "payment_type", "hour", "trips", "revenue", "median_total")


def bbox_filter(trips: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float) -> DataFrame:
    """Trips whose drop-off lies in one box, inclusive on all four sides; trips without a position drop out.

    A plain filter: on a Parquet table with position columns it reaches the
    reader as pushed range predicates.
    """
    return trips.filter(
        F.col("lon").between(F.lit(lon_min), F.lit(lon_max)) & F.col("lat").between(F.lit(lat_min), F.lit(lat_max))
    )


def zone_bounds(vertices: DataFrame) -> DataFrame:
    """Reduces each zone's polygon corners to its bounding box; repeated corners change nothing."""
    return vertices.groupBy("zone").agg(
        F.min("lon").alias("lon_min"),
        F.max("lon").alias("lon_max"),
        F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"),
    )


def zone_order(vertices: DataFrame) -> DataFrame:
    """Zones in the order they first appear in the vertex table: ``(zone, first_seen)``."""
    seen = vertices.select("zone", F.monotonically_increasing_id().alias("row_id"))
    return seen.groupBy("zone").agg(F.min("row_id").alias("first_seen"))


def zones_at(trips: DataFrame, zones: DataFrame, lon: str, lat: str, output: str, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """``trips`` with an array of the zones that hold a position, bounds inclusive; empty outside all zones.

    Unlike ``zone_tag`` this keeps one row per trip, so a trip can be tagged at
    several positions in turn. Zones are keyed by grid cells of about their own
    size, at most four each, and every cell has one row with all its zones. Each
    size that occurs is one left join on the cell, against a small table that Spark
    broadcasts after its size check.
    """
    zone_cells, levels = _zone_cells(zones, cell)
    boxes = F.collect_list(F.struct("zone", "lon_min", "lon_max", "lat_min", "lat_max"))
    by_cell = zone_cells.groupBy("level", "cx", "cy").agg(boxes.alias("_boxes"))
    x, y = F.col(quoted(lon)), F.col(quoted(lat))
    trips = trips.withColumn(output, F.array().cast("array<string>"))
    for level in levels:
        size = cell * 2.0 ** level
        keyed = trips.withColumns({"_cx": F.floor(x / size), "_cy": F.floor(y / size)})
        boxes = by_cell.filter(F.col("level") == level).select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), "_boxes")
        inside = F.filter(F.coalesce("_boxes", F.array()), lambda b: x.between(b["lon_min"], b["lon_max"]) & y.between(b["lat_min"], b["lat_max"]))
        trips = keyed.join(boxes, ["_cx", "_cy"], "left").withColumn(
            output, F.concat(output, F.transform(inside, lambda b: b["zone"]))).drop("_cx", "_cy", "_boxes")
    return trips


def cell_counts(trips: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Positions per grid cell with their extremes: ``(x, y, n, lon_min, lon_max, lat_min, lat_max)``.

    A cell's number is the position times ``cells_per_degree``, rounded down in exact decimals.
    """
    number = lambda c: F.floor(F.col(c).cast("decimal(30,20)") * cells_per_degree).cast("bigint")
    return trips.groupBy(number("lon").alias("x"), number("lat").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"))


def hotspots(cells: DataFrame, factor: int = 10) -> DataFrame:
    """Groups of touching cells that each hold at least ``factor`` times the mean of all non-empty cells.

    Cells touch at a side or corner. Returns the fullest cell of each group (ties to the
    lowest x, then y), its number of cells and positions, and the box around the positions.
    Only crowded cells, at most one in ``factor``, are linked to their eight neighbours.
    """
    mean = cells.agg((F.sum("n") / F.count("*")).alias("mean"))
    crowded = cells.filter(F.col("n") >= factor * mean.scalar()).withColumn("cell", F.struct("x", "y")).checkpoint()
    # Half of the neighbours suffice: the other half link back.
    beside = F.array(*[F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y")) for dx, dy in ((1, -1), (1, 0), (1, 1), (0, 1))])
    links = crowded.select(F.col("cell").alias("a"), F.explode(beside).alias("b")).join(
        crowded.select(F.col("cell").alias("b")), "b", "left_semi")
    groups = crowded.join(smallest_members(links).withColumnRenamed("item", "cell"), "cell", "left")
    peak = F.min(F.struct((-F.col("n")).alias("neg"), "x", "y"))
    grouped = groups.groupBy(F.coalesce("smallest", "cell").alias("group")).agg(
        peak.alias("peak"), F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n"), F.min("lon_min").alias("lon_min"),
        F.max("lon_max").alias("lon_max"), F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max"))
    return grouped.select(F.col("peak.x").alias("peak_x"), F.col("peak.y").alias("peak_y"), "cells", "n",
                          "lon_min", "lon_max", "lat_min", "lat_max")


def zone_flows(trips: DataFrame, zones: DataFrame, elsewhere: str = "elsewhere") -> DataFrame:
    """Trips between zones: ``(from_zone, to_zone, n, avg_minutes)``.

    A position in several zones counts in each, one in none as ``elsewhere``.
    ``avg_minutes`` leaves out trips without both times and is null if none has them.
    """
    seconds = F.unix_timestamp("dropoff_time") - F.unix_timestamp("pickup_time")
    rows = trips.select("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", seconds.alias("seconds"))
    rows = zones_at(rows, zones, "pickup_lon", "pickup_lat", "from_zones")
    rows = zones_at(rows, zones, "dropoff_lon", "dropoff_lat", "to_zones")
    named = lambda c: F.explode(F.when(F.size(c) > 0, F.col(c)).otherwise(F.array(F.lit(elsewhere))))
    pairs = rows.select(named("from_zones").alias("from_zone"), "to_zones", "seconds").select("from_zone", named("to_zones").alias("to_zone"), "seconds")
    return pairs.groupBy("from_zone", "to_zone").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("seconds") / F.count("seconds") / 60).alias("avg_minutes"))


def _zone_cells(zones: DataFrame, cell: float) -> tuple[DataFrame, list[int]]:
    """Zones by the grid cells that they touch ``(level, cx, cy, zone, box...)``, and the levels that occur.

    Cells double in size with each level, from ``cell`` up to the zone's own extent,
    so a zone of any size lists at most four.
    """
    extent = F.greatest(F.col("lon_max") - F.col("lon_min"), F.col("lat_max") - F.col("lat_min"))
    zones = zones.withColumn("level", F.greatest(F.ceil(F.log2(extent / cell)), F.lit(0)).cast("int")).fillna(0, ["level"])
    levels = sorted(r["level"] for r in zones.select("level").distinct().collect())
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("level"))
    zone_cells = (
        zones.withColumn("cx", F.explode(F.sequence(F.floor(F.col("lon_min") / size), F.floor(F.col("lon_max") / size))))
        .withColumn("cy", F.explode(F.sequence(F.floor(F.col("lat_min") / size), F.floor(F.col("lat_max") / size))))
    )
    return zone_cells, levels


def zone_tag(trips: DataFrame, zones: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per (trip, containing zone); bounds are inclusive on all four sides.

    The box test is a range condition, so rather than pairing every trip with
    every zone, both sides are keyed by grid cell: a zone lists the cells its
    box covers, a trip the one cell of its position, and an equi-join on the
    cell followed by the exact box test finds every containing zone. A point in
    two overlapping boxes gets two rows. The zone side is a small dimension
    table; Spark's size estimate broadcasts it, so trips are not shuffled.
    Division and floor are monotonic, so a point inside a box always falls in
    one of the box's cells, borders included. Trips without a position drop out.
    A trip has one cell for each cell size that occurs.
    """
    zone_cells, levels = _zone_cells(zones, cell)
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("level"))
    located = trips.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    located = located.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumns(
        {"cx": F.floor(F.col("lon") / size), "cy": F.floor(F.col("lat") / size)}
    )
    joined = located.join(zone_cells, ["level", "cx", "cy"], "inner").filter(
        F.col("lon").between(F.col("lon_min"), F.col("lon_max"))
        & F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
    )
    return joined.drop("level", "cx", "cy", "lon_min", "lon_max", "lat_min", "lat_max")


def window_counts(trips: DataFrame, width: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Arrivals per key and tumbling window of drop-off time: ``(keys..., window_start, n)``.

    Windows start at multiples of ``width`` from the epoch; rows without a time
    are left out and empty windows have no row. Works on streams as well.
    """
    timed = trips.filter(F.col("ts").isNotNull())
    grouped = timed.groupBy(*keys, F.window("ts", width).alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(*keys, F.col("w.start").alias("window_start"), "n")


def previous_window_counts(counts: DataFrame, key: str = "zone") -> DataFrame:
    """Adds ``prev_n``, the count of the key's latest earlier non-empty window.

    The window function partitions by the key and orders the key's windows, so
    a task holds one key's windows, never its trips.
    """
    w = Window.partitionBy(key).orderBy("window_start")
    return counts.withColumn("prev_n", F.lag("n").over(w))


def surge_alerts(counts: DataFrame, key: str = "zone", min_count: int = 10, factor: int = 2) -> DataFrame:
    """Windows whose count reaches ``min_count`` and is at least ``factor`` times the previous one.

    A key's first window never alerts. Returns ``(key, window_start, n, prev_n)``.
    """
    paired = previous_window_counts(counts, key)
    hot = (F.col("n") >= F.lit(min_count)) & F.col("prev_n").isNotNull() & (
        F.col("n") >= F.lit(factor) * F.col("prev_n")
    )
    return paired.filter(hot).select(key, "window_start", "n", "prev_n")


def alert_lines(alerts: DataFrame, key: str = "zone") -> DataFrame:
    """Formats alerts as ``(zone,(n,start_ms,prev_n))`` lines with the window start in epoch ms."""
    ms = F.unix_millis(F.col("window_start"))
    line = F.format_string("(%s,(%d,%d,%d))", F.col(key), F.col("n"), ms, F.col("prev_n"))
    return alerts.select(ms.alias("window_start_ms"), line.alias("line"))


def quoted(name: str) -> str:
    """A column name that is read as it stands, dots included."""
    return "`" + name.replace("`", "``") + "`"


def zone_hourly_report(counts: DataFrame, zone_names: list[str]) -> DataFrame:
    """One row per window with one count column per zone, 0 where the zone had none.

    A pivot aligns the zones on the window in one aggregation, with the zone
    names given so Spark needs no extra pass to find them.
    """
    wide = counts.groupBy("window_start").pivot("zone", zone_names).agg(F.sum("n"))
    return wide.select("window_start", *[F.coalesce(F.col(quoted(z)), F.lit(0)).cast("bigint").alias(z) for z in zone_names])


def busiest_window(counts: DataFrame) -> DataFrame:
    """The window with the largest count, the earliest on ties: ``(window_start, n)``."""
    return counts.orderBy(F.col("n").desc(), F.col("window_start").asc()).limit(1).select("window_start", "n")


def zone_summary(counts: DataFrame) -> DataFrame:
    """Per zone: total arrivals and its busiest window, the earliest on ties.

    ``(zone, total, peak_start, peak_n)``; the peak is a min over a struct, an
    aggregate with a map-side partial step like the sum.
    """
    peak = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("window_start").alias("start")))
    agg = counts.groupBy("zone").agg(F.sum("n").alias("total"), peak.alias("peak"))
    return agg.select(
        "zone", F.col("total").cast("bigint").alias("total"), F.col("peak.start").alias("peak_start"),
        (-F.col("peak.neg_n")).alias("peak_n"),
    )
