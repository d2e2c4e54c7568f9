"""DuckDB reference SQL for the panel-level jobs, over views named like the tables.

These state what each job returns in plain SQL, written independently of the Spark plans
(DuckDB's own ``skewness`` and DISTINCT counts instead of power sums and sets), and the
tests compare both.
"""

from __future__ import annotations

VALID_TAPS_SQL = """
SELECT *, CAST(time AS DATE) AS date,
       CASE WHEN status = 1 THEN 'in' ELSE 'out' END AS direction,
       minute(time) AS m
FROM taps
WHERE time IS NOT NULL AND status IN (0, 1) AND stationID BETWEEN 0 AND 80 AND stationID <> 54
"""


def _bucketed(width: int) -> str:
    return f"""
SELECT *, CAST(date AS TIMESTAMP) + to_minutes(CAST(floor((hour(time) * 60 + minute(time)) / {width}) * {width} AS BIGINT)) AS startTime
FROM ({VALID_TAPS_SQL}) v
"""


def _bucket_stats(width: int) -> str:
    return f"""
SELECT stationID, direction, startTime, count(*)::BIGINT AS n,
       count(DISTINCT lineID)::BIGINT AS lines, count(DISTINCT deviceID)::BIGINT AS devices,
       count(DISTINCT payType)::BIGINT AS pays, count(DISTINCT m)::BIGINT AS mins,
       min(m)::INT AS mmin, max(m)::INT AS mmax, avg(m)::DOUBLE AS mmean,
       skewness(m) AS mskew
FROM ({_bucketed(width)}) b
GROUP BY stationID, direction, startTime
"""


def _panel(width: int) -> str:
    slots = 24 * 60 // width
    cols = []
    for d, lab in (("si", "inNums"), ("so", "outNums")):
        cols.append(f"""
       coalesce({d}.n, 0)::BIGINT AS {lab},
       coalesce({d}.lines, 0)::BIGINT AS line_unique_for_{lab},
       coalesce({d}.devices, 0)::BIGINT AS device_unique_for_{lab},
       coalesce({d}.pays, 0)::BIGINT AS pay_unique_for_{lab},
       coalesce({d}.mins, 0)::BIGINT AS minute_unique_for_{lab},
       coalesce({d}.mmin, 0)::INT AS minute_min_for_{lab},
       coalesce({d}.mmax, 0)::INT AS minute_max_for_{lab},
       coalesce({d}.mmean, 0)::DOUBLE AS minute_mean_for_{lab},
       CASE WHEN coalesce({d}.n, 0) < 3 THEN 0.0 ELSE round(coalesce({d}.mskew, 0.0), 9) END AS minute_skew_for_{lab}""")
    return f"""
WITH s AS ({_bucket_stats(width)}),
dates AS (SELECT DISTINCT CAST(startTime AS DATE) AS date FROM s),
grid AS (
  SELECT st.stationID::INT AS stationID,
         CAST(dates.date AS TIMESTAMP) + to_minutes(k.k * {width}) AS startTime
  FROM dates,
       (SELECT range::INT AS stationID FROM range(0, 81) WHERE range <> 54) st,
       (SELECT range::BIGINT AS k FROM range(0, {slots})) k
)
SELECT g.stationID, g.startTime, g.startTime + to_minutes({width}) AS endTime,
       isodow(g.startTime)::INT AS dayofweek, day(g.startTime)::INT AS day, hour(g.startTime)::INT AS hour,
       {",".join(cols)}
FROM grid g
LEFT JOIN s AS si ON si.stationID = g.stationID AND si.startTime = g.startTime AND si.direction = 'in'
LEFT JOIN s AS so ON so.stationID = g.stationID AND so.startTime = g.startTime AND so.direction = 'out'
"""


# The gap-free 10-minute panel.
BUILD_TAP_PANEL_SQL = TAP_PANEL_SQL = _panel(10)

# The same panel with hourly buckets.
BUILD_HOURLY_PANEL_SQL = _panel(60)

# Valid taps per occupied station-direction-bucket.
BUCKET_TAP_COUNTS_SQL = f"""
SELECT stationID, direction, startTime, n AS taps FROM ({_bucket_stats(10)}) s
"""

# Distinct lines, gates, payment kinds and minutes per occupied bucket.
BUCKET_DISTINCT_COUNTS_SQL = f"""
SELECT stationID, direction, startTime, lines, devices, pays AS pay_types, mins AS minutes
FROM ({_bucket_stats(10)}) s
"""

# Minute-of-hour statistics per occupied bucket.
BUCKET_MINUTE_STATS_SQL = f"""
SELECT stationID, direction, startTime, n AS taps, mmin AS minute_min, mmax AS minute_max,
       mmean AS minute_mean,
       CASE WHEN n < 3 THEN NULL ELSE round(coalesce(mskew, 0.0), 9) END AS minute_skew
FROM ({_bucket_stats(10)}) s
"""

# Taps, occupied buckets and bounds of every station-date-direction series.
STATION_DAY_COMPLETENESS_SQL = f"""
WITH s AS ({_bucket_stats(10)}),
dates AS (SELECT DISTINCT CAST(startTime AS DATE) AS date FROM s),
series AS (
  SELECT st.stationID, dates.date, dr.direction
  FROM dates, (SELECT range::INT AS stationID FROM range(0, 81) WHERE range <> 54) st,
       (SELECT unnest(['in', 'out']) AS direction) dr
),
agg AS (
  SELECT stationID, CAST(startTime AS DATE) AS date, direction, sum(n)::BIGINT AS taps,
         count(*)::INT AS occupied, min(startTime) AS first_bucket, max(startTime) AS last_bucket
  FROM s GROUP BY ALL
)
SELECT series.stationID, series.date, series.direction, coalesce(agg.taps, 0)::BIGINT AS taps,
       coalesce(agg.occupied, 0)::INT AS occupied_buckets, agg.first_bucket, agg.last_bucket,
       coalesce(agg.taps, 0) = 0 AS empty_series
FROM series LEFT JOIN agg USING (stationID, date, direction)
"""

# Per date: valid taps against panel sums, and whether the grid is complete.
PANEL_TAP_RECONCILIATION_SQL = f"""
WITH v AS ({VALID_TAPS_SQL}),
p AS ({TAP_PANEL_SQL}),
vt AS (SELECT date, count(*) FILTER (WHERE status = 1)::BIGINT AS valid_entries,
              count(*) FILTER (WHERE status = 0)::BIGINT AS valid_exits FROM v GROUP BY date),
pt AS (SELECT CAST(startTime AS DATE) AS date, sum(inNums)::BIGINT AS panel_entries,
              sum(outNums)::BIGINT AS panel_exits, count(*)::BIGINT AS panel_rows FROM p GROUP BY 1)
SELECT vt.date, valid_entries, valid_exits, coalesce(panel_entries, 0)::BIGINT AS panel_entries,
       coalesce(panel_exits, 0)::BIGINT AS panel_exits, coalesce(panel_rows, 0)::BIGINT AS panel_rows,
       (valid_entries = coalesce(panel_entries, 0) AND valid_exits = coalesce(panel_exits, 0)
        AND coalesce(panel_rows, 0) = 80 * 144) AS balanced
FROM vt LEFT JOIN pt USING (date)
"""

# Daily totals per station with the busiest bucket of each direction (earliest on ties).
PANEL_DAILY_TOTALS_SQL = f"""
WITH p AS ({TAP_PANEL_SQL})
SELECT stationID, CAST(startTime AS DATE) AS date, sum(inNums)::BIGINT AS entries, sum(outNums)::BIGINT AS exits,
       arg_min(startTime, (-inNums, startTime)) AS peak_in_start, max(inNums)::BIGINT AS peak_in,
       arg_min(startTime, (-outNums, startTime)) AS peak_out_start, max(outNums)::BIGINT AS peak_out
FROM p GROUP BY 1, 2
"""

# Per-station weekday slot means over all non-holiday history.
WEEKDAY_SLOT_PROFILE_SQL = f"""
WITH p AS ({TAP_PANEL_SQL})
SELECT stationID, dayofweek, strftime(startTime, '%H:%M:%S') AS same_period, count(*)::BIGINT AS days,
       avg(inNums)::DOUBLE AS in_mean, avg(outNums)::DOUBLE AS out_mean
FROM p WHERE NOT (month(startTime) = 1 AND day(startTime) = 1)
GROUP BY 1, 2, 3
"""

# Kept taps with date and direction.
INGEST_TAPS_SQL = """
SELECT time, lineID, stationID, deviceID, status, userID, payType, received_at, record_file,
       CAST(time AS DATE) AS date, CASE WHEN status = 1 THEN 'in' ELSE 'out' END AS direction
FROM taps
WHERE time IS NOT NULL AND status IN (0, 1) AND stationID BETWEEN 0 AND 80 AND stationID <> 54
"""

# Per delivered file: size, repeats, invalid codes, nulls and taps of other dates.
TAP_QUALITY_REPORT_SQL = """
WITH g AS (
  SELECT time, lineID, stationID, deviceID, status, userID, payType, received_at, record_file, count(*) AS c
  FROM taps GROUP BY ALL
)
SELECT record_file, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       coalesce(sum(c) FILTER (WHERE status IS NULL OR status NOT IN (0, 1)), 0)::BIGINT AS bad_status,
       coalesce(sum(c) FILTER (WHERE stationID = 54), 0)::BIGINT AS excluded_station,
       coalesce(sum(c) FILTER (WHERE stationID IS NULL OR stationID < 0 OR stationID > 80), 0)::BIGINT AS unknown_station,
       coalesce(sum(c) FILTER (WHERE lineID IS NULL), 0)::BIGINT AS null_line,
       coalesce(sum(c) FILTER (WHERE deviceID IS NULL), 0)::BIGINT AS null_device,
       coalesce(sum(c) FILTER (WHERE payType IS NULL), 0)::BIGINT AS null_pay,
       coalesce(sum(c) FILTER (WHERE userID IS NULL), 0)::BIGINT AS null_user,
       coalesce(sum(c) FILTER (WHERE CAST(time AS DATE) IS DISTINCT FROM
           TRY_CAST(regexp_extract(record_file, 'record_(\\d{4}-\\d{2}-\\d{2})\\.csv', 1) AS DATE)), 0)::BIGINT AS other_date_taps,
       min(time) AS min_time, max(time) AS max_time
FROM g GROUP BY record_file
"""

# Template rows of kept stations with slot key and calendar parts.
FORECAST_TEMPLATE_ROWS_SQL = """
SELECT stationID, startTime, endTime, strftime(startTime, '%H:%M:%S') AS same_period,
       isodow(startTime)::INT AS dayofweek, day(startTime)::INT AS day, hour(startTime)::INT AS hour,
       minute(startTime)::INT AS minute
FROM submit_template WHERE stationID <> 54
"""

# Dates of the history with activity, exclusion and lane membership for the forecast day.
CALENDAR_SUMMARY_SQL = f"""
WITH v AS ({VALID_TAPS_SQL}),
f AS (SELECT min(CAST(startTime AS DATE)) AS fday FROM submit_template),
d AS (
  SELECT date, count(*)::BIGINT AS valid_taps, count(DISTINCT stationID)::BIGINT AS stations
  FROM v, f WHERE date < f.fday GROUP BY date
  UNION ALL SELECT fday, 0, 0 FROM f
)
SELECT date, isodow(date)::INT AS dayofweek, day(date)::INT AS day, valid_taps, stations,
       (month(date) = 1 AND day(date) = 1) AS excluded,
       CASE WHEN month(date) = 1 AND day(date) = 1 THEN NULL ELSE isodow(date)::INT END AS weekly_lane,
       (NOT (month(date) = 1 AND day(date) = 1)) AND (isodow(f.fday) >= 6 OR isodow(date) <= 5) AS in_daily_lane
FROM d, f
"""

# Same-weekday slot-mean forecast for every template row.
SLOT_MEAN_BASELINE_FORECAST_SQL = f"""
WITH p AS ({TAP_PANEL_SQL}),
f AS (SELECT min(CAST(startTime AS DATE)) AS fday FROM submit_template),
m AS (
  SELECT stationID, strftime(startTime, '%H:%M:%S') AS sp, avg(inNums) AS i, avg(outNums) AS o
  FROM p, f
  WHERE CAST(startTime AS DATE) < f.fday AND NOT (month(startTime) = 1 AND day(startTime) = 1)
    AND isodow(startTime) = isodow(f.fday)
  GROUP BY 1, 2
)
SELECT t.stationID, t.startTime, t.endTime,
       CASE WHEN t.stationID = 54 THEN 0.0 ELSE coalesce(m.i, 0.0) END AS inNums,
       CASE WHEN t.stationID = 54 THEN 0.0 ELSE coalesce(m.o, 0.0) END AS outNums
FROM submit_template t LEFT JOIN m ON m.stationID = t.stationID AND m.sp = strftime(t.startTime, '%H:%M:%S')
"""

# Valid taps per station and exact line label, with the label's share of the station.
STATION_LINE_SHARE_SQL = f"""
SELECT stationID, lineID, count(*)::BIGINT AS taps,
       (count(*) / sum(count(*)) OVER (PARTITION BY stationID))::DOUBLE AS share
FROM ({VALID_TAPS_SQL}) v GROUP BY stationID, lineID
"""

OD_FLOWS_SQL = f"""
WITH taps_once AS (SELECT DISTINCT userID, time, status, stationID FROM ({VALID_TAPS_SQL}) v WHERE userID IS NOT NULL),
paired AS (
  SELECT *, lead(status) OVER w AS next_status, lead(stationID) OVER w AS next_station
  FROM taps_once WINDOW w AS (PARTITION BY userID ORDER BY time, status, stationID))
SELECT stationID AS origin, next_station AS destination, date_trunc('hour', time)::TIMESTAMP AS startTime,
       count(*)::BIGINT AS trips
FROM paired WHERE status = 1 AND next_status = 0 GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH lateness AS (
  SELECT received_at::DATE AS arrival_date, epoch_us(received_at) - epoch_us(time) AS us
  FROM ({VALID_TAPS_SQL}) v WHERE received_at IS NOT NULL),
whole AS (SELECT *, ((us - ((us % 1000000) + 1000000) % 1000000) // 1000000)::BIGINT AS s FROM lateness)
SELECT arrival_date, count(*)::BIGINT AS valid_taps, (count(*) FILTER (us > 7200000000))::BIGINT AS late_taps,
       (count(*) FILTER (us > 7200000000) / count(*))::DOUBLE AS late_share,
       quantile_disc(s, 0.5) AS seconds_p50, quantile_disc(s, 0.9) AS seconds_p90,
       quantile_disc(s, 0.99) AS seconds_p99, quantile_disc(s, 0.999) AS seconds_p999, max(s) AS seconds_max
FROM whole GROUP BY arrival_date
"""
