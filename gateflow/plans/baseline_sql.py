"""DuckDB reference SQL for the baseline and graph jobs."""

from __future__ import annotations

from gateflow.plans.lane_sql import ROAD_MAP_EDGES_SQL
from gateflow.plans.panel_sql import TAP_PANEL_SQL

_NOT_HOLIDAY = "NOT (month(startTime) = 1 AND day(startTime) = 1)"

# Cleaned weekly and daily slot means per template row, blended and damped.
BLEND_BASELINE_FORECASTS_SQL = f"""
WITH p AS ({TAP_PANEL_SQL}),
f AS (SELECT min(CAST(startTime AS DATE)) AS fday FROM submit_template),
h AS (SELECT p.*, strftime(startTime, '%H:%M:%S') AS sp FROM p, f
      WHERE CAST(startTime AS DATE) < f.fday AND {_NOT_HOLIDAY}),
wk AS (SELECT stationID, sp, avg(inNums) AS i, avg(outNums) AS o FROM h, f WHERE isodow(startTime) = isodow(f.fday) GROUP BY 1, 2),
dy AS (SELECT stationID, sp, avg(inNums) AS i, avg(outNums) AS o FROM h, f
       WHERE isodow(f.fday) >= 6 OR isodow(startTime) <= 5 GROUP BY 1, 2),
c AS (
  SELECT t.stationID, t.startTime, t.endTime,
         CAST(round_even(greatest(CASE WHEN t.stationID = 54 THEN 0 ELSE coalesce(wk.i, 0) END, 0), 0) AS BIGINT) AS weekly_in,
         CAST(round_even(greatest(CASE WHEN t.stationID = 54 THEN 0 ELSE coalesce(wk.o, 0) END, 0), 0) AS BIGINT) AS weekly_out,
         CAST(round_even(greatest(CASE WHEN t.stationID = 54 THEN 0 ELSE coalesce(dy.i, 0) END, 0), 0) AS BIGINT) AS daily_in,
         CAST(round_even(greatest(CASE WHEN t.stationID = 54 THEN 0 ELSE coalesce(dy.o, 0) END, 0), 0) AS BIGINT) AS daily_out
  FROM submit_template t
  LEFT JOIN wk ON wk.stationID = t.stationID AND wk.sp = strftime(t.startTime, '%H:%M:%S')
  LEFT JOIN dy ON dy.stationID = t.stationID AND dy.sp = strftime(t.startTime, '%H:%M:%S')
)
SELECT c.*,
       CASE WHEN day(f.fday) > 29 THEN (0.4 * weekly_in + 0.6 * daily_in) * 0.96 ELSE 0.6 * weekly_in + 0.4 * daily_in END AS inNums,
       CASE WHEN day(f.fday) > 29 THEN (0.4 * weekly_out + 0.6 * daily_out) * 0.96 ELSE 0.6 * weekly_out + 0.4 * daily_out END AS outNums
FROM c, f
"""

_VALIDATION = f"""
p AS ({TAP_PANEL_SQL}),
v AS (SELECT min(CAST(startTime AS DATE)) - 1 AS vday FROM submit_template),
m AS (SELECT stationID, strftime(startTime, '%H:%M:%S') AS sp, avg(inNums) AS i, avg(outNums) AS o
      FROM p, v WHERE CAST(startTime AS DATE) < v.vday AND {_NOT_HOLIDAY} AND isodow(startTime) = isodow(v.vday)
      GROUP BY 1, 2),
av AS (SELECT p.stationID, p.inNums, p.outNums, coalesce(m.i, 0.0) AS fi, coalesce(m.o, 0.0) AS fo
       FROM p JOIN v ON CAST(p.startTime AS DATE) = v.vday
       LEFT JOIN m ON m.stationID = p.stationID AND m.sp = strftime(p.startTime, '%H:%M:%S'))
"""

# Error of the weekday slot-mean baseline on the day before the forecast day.
BASELINE_VALIDATION_MAE_SQL = f"""
WITH {_VALIDATION}
SELECT 'in' AS direction, count(*)::BIGINT AS rows, avg(abs(inNums - fi)) AS mae, sum(inNums)::BIGINT AS actual_total,
       sum(fi)::DOUBLE AS forecast_total FROM av HAVING count(*) > 0
UNION ALL
SELECT 'out', count(*)::BIGINT, avg(abs(outNums - fo)), sum(outNums)::BIGINT, sum(fo)::DOUBLE FROM av HAVING count(*) > 0
"""

# Per-station error of the same baseline.
STATION_ERROR_BREAKDOWN_SQL = f"""
WITH {_VALIDATION}
SELECT stationID, avg(abs(inNums - fi)) AS mae_in, avg(abs(outNums - fo)) AS mae_out,
       sum(inNums)::BIGINT AS actual_in, sum(outNums)::BIGINT AS actual_out,
       sum(fi)::DOUBLE AS forecast_in, sum(fo)::DOUBLE AS forecast_out
FROM av GROUP BY stationID
"""

# Baseline error on each of the seven latest non-holiday panel dates.
ROLLING_BASELINE_BACKTEST_SQL = f"""
WITH p AS ({TAP_PANEL_SQL}),
d AS (SELECT DISTINCT CAST(startTime AS DATE) AS bt FROM p WHERE {_NOT_HOLIDAY} ORDER BY bt DESC LIMIT 7),
m AS (SELECT d.bt, stationID, strftime(startTime, '%H:%M:%S') AS sp, avg(inNums) AS i, avg(outNums) AS o
      FROM p JOIN d ON CAST(p.startTime AS DATE) < d.bt AND isodow(p.startTime) = isodow(d.bt)
      WHERE {_NOT_HOLIDAY} GROUP BY 1, 2, 3),
av AS (SELECT d.bt, p.inNums, p.outNums, coalesce(m.i, 0.0) AS fi, coalesce(m.o, 0.0) AS fo
       FROM p JOIN d ON CAST(p.startTime AS DATE) = d.bt
       LEFT JOIN m ON m.bt = d.bt AND m.stationID = p.stationID AND m.sp = strftime(p.startTime, '%H:%M:%S'))
SELECT bt AS date, 'in' AS direction, count(*)::BIGINT AS rows, avg(abs(inNums - fi)) AS mae FROM av GROUP BY bt
UNION ALL
SELECT bt, 'out', count(*)::BIGINT, avg(abs(outNums - fo)) FROM av GROUP BY bt
"""


# Degrees, self-loops and one-way neighbours per station.
ROAD_MAP_AUDIT_SQL = f"""
WITH e AS ({ROAD_MAP_EDGES_SQL}),
st AS (SELECT src AS station FROM e UNION SELECT dst FROM e)
SELECT st.station,
       (SELECT count(*) FROM e WHERE e.src = st.station)::INT AS out_degree,
       (SELECT count(*) FROM e WHERE e.dst = st.station)::INT AS in_degree,
       EXISTS (SELECT 1 FROM e WHERE e.src = st.station AND e.dst = st.station) AS self_loop,
       (SELECT count(*) FROM e a WHERE a.src = st.station AND a.dst <> st.station
          AND NOT EXISTS (SELECT 1 FROM e b WHERE b.src = a.dst AND b.dst = a.src))::INT AS one_way
FROM st
"""

# Shortest directed hop counts by recursive search.
STATION_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE e AS ({ROAD_MAP_EDGES_SQL}),
n AS (SELECT src AS s FROM e UNION SELECT dst FROM e),
walk(src, dst, hops) USING KEY (src, dst) AS (
  SELECT s, s, 0 FROM n
  UNION
  SELECT w.src, e.dst, min(w.hops + 1) FROM recurring.walk w JOIN e ON e.src = w.dst
  LEFT JOIN recurring.walk old ON old.src = w.src AND old.dst = e.dst
  WHERE old.src IS NULL GROUP BY w.src, e.dst
)
SELECT src::INT AS src, dst::INT AS dst, hops::INT AS hops FROM walk
"""

# The first eight components as float columns.
STATION_VECTOR_COLUMNS_SQL = """
SELECT stationID, """ + ", ".join(
    f"CASE WHEN len(vector) > {i} THEN vector[{i + 1}] END::FLOAT AS stationID_n2v_{i}" for i in range(8)) + """
FROM station_vectors
"""

# Mean cosine similarity to neighbours and to every other station, by brute force over pairs.
EMBEDDING_ADJACENCY_SCORE_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({ROAD_MAP_EDGES_SQL}) WHERE src <> dst),
v AS (SELECT stationID, vector[1:8]::DOUBLE[] AS v FROM station_vectors),
pairs AS (
  SELECT a.stationID AS s, b.stationID AS t,
         CASE WHEN list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0 AND len(a.v) = 8 AND len(b.v) = 8
              THEN list_cosine_similarity(a.v, b.v) END AS sim,
         EXISTS (SELECT 1 FROM e WHERE e.src = a.stationID AND e.dst = b.stationID) AS adj
  FROM v a JOIN v b ON a.stationID <> b.stationID
)
SELECT s AS stationID, avg(sim) FILTER (WHERE adj) AS neighbour_sim, avg(sim) FILTER (WHERE NOT adj) AS other_sim,
       avg(sim) FILTER (WHERE adj) - avg(sim) FILTER (WHERE NOT adj) AS gap
FROM pairs GROUP BY s
"""

EXPORT_PANEL_CSV_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY stationID, startTime) - 1)::BIGINT AS position FROM ({TAP_PANEL_SQL})
"""
