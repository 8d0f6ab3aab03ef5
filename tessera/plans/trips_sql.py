"""DuckDB statements that state the results of the trip jobs independently.

They read the views ``trip_lines`` and ``zone_vertices`` and serve as test
oracles; each constant has the columns of the job of the same name. Times are
UTC and windows start at multiples of their width from the epoch.
"""

_TRIPS = r"""
raw AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM trip_lines),
texts AS (
  SELECT file_name, line_no, f[1] AS kind, len(f)::INTEGER AS n_fields,
         try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN f[1] = 'yellow' THEN f[11] WHEN f[1] = 'green' THEN f[9] END AS lon_s,
         CASE WHEN f[1] = 'yellow' THEN f[12] WHEN f[1] = 'green' THEN f[10] END AS lat_s
  FROM raw
),
trips AS (
  SELECT file_name, line_no, kind, n_fields, ts,
         CASE WHEN regexp_full_match(lon_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN lon_s::DOUBLE END AS lon,
         CASE WHEN regexp_full_match(lat_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN lat_s::DOUBLE END AS lat
  FROM texts
),
zones AS (
  SELECT zone, min(lon) AS lon_min, max(lon) AS lon_max, min(lat) AS lat_min, max(lat) AS lat_max
  FROM zone_vertices GROUP BY zone
),
tagged AS (
  SELECT t.*, z.zone FROM trips t JOIN zones z
    ON t.lon BETWEEN z.lon_min AND z.lon_max AND t.lat BETWEEN z.lat_min AND z.lat_max
)"""

_TEN_MINUTE_ZONE_COUNTS = """
counts AS (
  SELECT zone, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*)::BIGINT AS n
  FROM tagged WHERE ts IS NOT NULL GROUP BY 1, 2
),
paired AS (
  SELECT *, lag(n) OVER (PARTITION BY zone ORDER BY window_start) AS prev_n FROM counts
),
alerts AS (
  SELECT zone, window_start, n, prev_n FROM paired WHERE n >= 10 AND prev_n IS NOT NULL AND n >= 2 * prev_n
)"""

_HOURLY = """
hourly AS (
  SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*)::BIGINT AS n
  FROM trips WHERE ts IS NOT NULL GROUP BY 1
)"""

_ZONE_HOURLY = """
zone_hourly AS (
  SELECT zone, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*)::BIGINT AS n
  FROM tagged WHERE ts IS NOT NULL GROUP BY 1, 2
)"""

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _number(text: str, kind: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER}) THEN try_cast({text} AS {kind}) END"


def _whole(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INTEGER) END"


# Both layouts as typed columns, before any line is left out.
_TYPED = f"""
split AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f
  FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM trip_lines)
),
typed AS (
  SELECT file_name, line_no, line, f[1] AS kind, len(f) AS n_fields,
         try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS pickup_time, try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS dropoff_time,
         {_number("f[7]")} AS pickup_lon, {_number("f[8]")} AS pickup_lat,
         CASE f[1] WHEN 'yellow' THEN {_number("f[11]")} WHEN 'green' THEN {_number("f[9]")} END AS dropoff_lon,
         CASE f[1] WHEN 'yellow' THEN {_number("f[12]")} WHEN 'green' THEN {_number("f[10]")} END AS dropoff_lat,
         CASE f[1] WHEN 'yellow' THEN {_whole("f[5]")} WHEN 'green' THEN {_whole("f[11]")} END AS passengers,
         CASE f[1] WHEN 'yellow' THEN {_number("f[6]")} WHEN 'green' THEN {_number("f[12]")} END AS distance,
         CASE f[1] WHEN 'yellow' THEN {_whole("f[13]")} WHEN 'green' THEN {_whole("f[21]")} END AS payment_type,
         {_number("f[20]", "DECIMAL(18,2)")} AS total
  FROM split
),
located AS (
  SELECT * FROM typed WHERE kind IN ('yellow', 'green')
    AND pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
),
loaded AS (
  SELECT * FROM located
  WHERE n_fields = CASE kind WHEN 'yellow' THEN 20 ELSE 22 END AND pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) = 1
)"""

TRIP_TABLE_LOAD_SQL = f"""WITH {_TYPED}
SELECT file_name, line_no, kind, pickup_time, dropoff_time, pickup_lon, pickup_lat, dropoff_lon, dropoff_lat,
       passengers, distance, payment_type, total
FROM loaded"""

TRIP_TAKINGS_SQL = f"""WITH {_TYPED}
SELECT (3 - bit_count(grouping(kind, payment_type, hour)))::INTEGER AS level, kind, payment_type, hour,
       count(*)::BIGINT AS trips, sum(total)::DECIMAL(28,2) AS revenue, median(total::DOUBLE) AS median_total
FROM (SELECT *, date_trunc('hour', dropoff_time) AS hour FROM loaded)
GROUP BY ROLLUP (kind, payment_type, hour)"""

ZONE_TRIP_FLOWS_SQL = f"""WITH {_TRIPS},{_TYPED}
SELECT coalesce(a.zone, 'elsewhere') AS from_zone, coalesce(b.zone, 'elsewhere') AS to_zone, count(*)::BIGINT AS n,
       avg(epoch(dropoff_time - pickup_time) / 60) AS avg_minutes
FROM located
LEFT JOIN zones a ON pickup_lon BETWEEN a.lon_min AND a.lon_max AND pickup_lat BETWEEN a.lat_min AND a.lat_max
LEFT JOIN zones b ON dropoff_lon BETWEEN b.lon_min AND b.lon_max AND dropoff_lat BETWEEN b.lat_min AND b.lat_max
GROUP BY 1, 2"""

TRIP_CSV_SCAN_SQL = f"WITH {_TRIPS} SELECT file_name, line_no, kind, n_fields, ts, lon, lat FROM trips"

ZONE_BOUNDS_SQL = f"WITH {_TRIPS} SELECT zone, lon_min, lon_max, lat_min, lat_max FROM zones"

ZONE_TAG_SQL = f"WITH {_TRIPS} SELECT file_name, line_no, kind, ts, lon, lat, zone FROM tagged"

PREVIOUS_WINDOW_COUNTS_SQL = f"WITH {_TRIPS},{_TEN_MINUTE_ZONE_COUNTS} SELECT zone, window_start, n, prev_n FROM paired"

SURGE_ALERTS_SQL = f"WITH {_TRIPS},{_TEN_MINUTE_ZONE_COUNTS} SELECT zone, window_start, n, prev_n FROM alerts"

SURGE_ALERT_LINES_SQL = f"""WITH {_TRIPS},{_TEN_MINUTE_ZONE_COUNTS}
SELECT epoch_ms(window_start) AS window_start_ms,
       '(' || zone || ',(' || n::VARCHAR || ',' || epoch_ms(window_start)::VARCHAR || ',' || prev_n::VARCHAR || '))'
         AS line
FROM alerts"""

HOURLY_ARRIVALS_SQL = f"WITH {_TRIPS},{_HOURLY} SELECT window_start, n FROM hourly"

HOURLY_COUNT_FILES_SQL = f"WITH {_TRIPS},{_HOURLY} SELECT epoch_ms(window_start) AS window_start_ms, n FROM hourly"

BUSIEST_HOUR_SQL = f"WITH {_TRIPS},{_HOURLY} SELECT window_start, n FROM hourly ORDER BY n DESC, window_start LIMIT 1"

ZONE_DAILY_SUMMARY_SQL = f"""WITH {_TRIPS},{_ZONE_HOURLY}
SELECT zone, sum(n)::BIGINT AS total, (array_agg(window_start ORDER BY n DESC, window_start))[1] AS peak_start, max(n) AS peak_n
FROM zone_hourly GROUP BY zone"""

ZONE_HOURLY_COUNTS_SQL = f"WITH {_TRIPS},{_ZONE_HOURLY} SELECT zone, window_start, n FROM zone_hourly"

KIND_ZONE_HOURLY_COUNTS_SQL = f"""WITH {_TRIPS}
SELECT kind, zone, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*)::BIGINT AS n
FROM tagged WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""

KIND_ZONE_10MIN_COUNTS_SQL = f"""WITH {_TRIPS}
SELECT kind, zone, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*)::BIGINT AS n
FROM tagged WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""


def zone_hourly_report_sql(zone_names: list[str]) -> str:
    """The side-by-side report for the given zone columns."""
    columns = ", ".join(
        f"coalesce(sum(n) FILTER (WHERE zone = '{z}'), 0)::BIGINT AS {z}" for z in zone_names
    )
    return f"WITH {_TRIPS},{_ZONE_HOURLY} SELECT window_start, {columns} FROM zone_hourly GROUP BY window_start"


# The zone columns of the report over the standard zone table, in its order.
STANDARD_ZONES = ["harbor_tower", "canal_tower", "central_hub", "east_market", "west_pier", "pier_annex"]

ZONE_HOURLY_REPORT_SQL = zone_hourly_report_sql(STANDARD_ZONES)

ZONE_PEAK_WINDOWS_SQL = f"""WITH {_TRIPS},{_TEN_MINUTE_ZONE_COUNTS}
SELECT zone, sum(n)::BIGINT AS total, (array_agg(window_start ORDER BY n DESC, window_start))[1] AS peak_start, max(n) AS peak_n
FROM counts GROUP BY zone"""
