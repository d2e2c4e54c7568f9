"""DuckDB reference SQL for the lane and window jobs, written as brute force.

History statistics re-aggregate all earlier lane dates for every target (quadratic, no
running sums); EWMs are explicit weighted sums over a self-join.
"""

from __future__ import annotations

from gateflow.plans.panel_sql import TAP_PANEL_SQL, VALID_TAPS_SQL

_LANES = f"""
v AS ({VALID_TAPS_SQL}),
f AS (SELECT min(CAST(startTime AS DATE)) AS fday FROM submit_template),
ld AS (
  SELECT DISTINCT v.date FROM v, f WHERE v.date < f.fday AND NOT (month(v.date) = 1 AND day(v.date) = 1)
  UNION SELECT fday FROM f
),
lanes0 AS (
  SELECT 'weekly' AS view, isodow(date)::INT AS lane, date FROM ld
  UNION ALL
  SELECT 'daily' AS view, 0 AS lane, date FROM ld, f WHERE isodow(f.fday) >= 6 OR isodow(date) <= 5
),
lanes AS (
  SELECT view, lane, date,
         (row_number() OVER (PARTITION BY view, lane ORDER BY date) - 1)::INT AS ordinal,
         lag(date) OVER (PARTITION BY view, lane ORDER BY date) AS source_date
  FROM lanes0
),
stations AS (SELECT range::INT AS stationID FROM range(0, 81) WHERE range <> 54),
slots AS (SELECT range::BIGINT AS k FROM range(0, 144)),
spine AS (
  SELECT l.view, l.lane, l.date, l.ordinal, l.source_date, s.stationID,
         CAST(l.date AS TIMESTAMP) + to_minutes(k.k * 10) AS startTime,
         CAST(l.source_date AS TIMESTAMP) + to_minutes(k.k * 10) AS source_startTime,
         strftime(CAST(l.date AS TIMESTAMP) + to_minutes(k.k * 10), '%H:%M:%S') AS same_period
  FROM lanes l, stations s, slots k WHERE l.ordinal >= 1
)
"""

# Lane ordinals and source dates of both views.
LANE_DAY_ORDINALS_SQL = f"WITH {_LANES} SELECT view, lane, date, ordinal, source_date FROM lanes"

# Target buckets with their source slot and the target's labels.
SOURCE_TARGET_PAIRS_SQL = f"""
WITH {_LANES}, p AS ({TAP_PANEL_SQL})
SELECT spine.view, spine.stationID, spine.startTime, spine.source_startTime, p.inNums, p.outNums
FROM spine LEFT JOIN p ON p.stationID = spine.stationID AND p.startTime = spine.startTime
"""

# Train / valid / test per view, label and target date with weekend-forecast drops.
TEMPORAL_SPLIT_SQL = f"""
WITH {_LANES},
t AS (
  SELECT l.view, lab.label, l.date,
         CASE WHEN l.date = f.fday THEN 'test' WHEN l.date = f.fday - 1 THEN 'valid' ELSE 'train' END AS split,
         isodow(f.fday) >= 6 AS weekend
  FROM lanes l, f, (SELECT unnest(['inNums', 'outNums']) AS label) lab WHERE l.ordinal >= 1
)
SELECT view, label, date, split, (80 * 144)::BIGINT AS rows FROM t
WHERE NOT (view = 'weekly' AND weekend AND split = 'train' AND
           ((label = 'inNums' AND isodow(date) = 1) OR (label = 'outNums' AND isodow(date) IN (1, 2))))
"""

_HIST = """
       min({x})::DOUBLE AS {p}_min, max({x})::DOUBLE AS {p}_max, avg({x})::DOUBLE AS {p}_mean,
       CASE WHEN count({x}) < 3 THEN NULL ELSE round(coalesce(skewness({x}), 0.0), 9) END AS {p}_skew"""

# Own-slot history: every target re-aggregates all earlier lane dates.
SLOT_HISTORY_STATS_SQL = f"""
WITH {_LANES}, p AS ({TAP_PANEL_SQL}),
lp AS (SELECT l.view, l.lane, l.ordinal, p.stationID, strftime(p.startTime, '%H:%M:%S') AS sp, p.inNums, p.outNums
       FROM p JOIN lanes l ON CAST(p.startTime AS DATE) = l.date)
SELECT spine.view, spine.stationID, spine.date, spine.same_period,
       {_HIST.format(x="lp.inNums", p="period_for_in")},
       {_HIST.format(x="lp.outNums", p="period_for_out")}
FROM spine JOIN lp ON lp.view = spine.view AND lp.lane = spine.lane AND lp.ordinal < spine.ordinal
                  AND lp.stationID = spine.stationID AND lp.sp = spine.same_period
GROUP BY ALL
"""

ROAD_MAP_EDGES_SQL = """
SELECT DISTINCT src::INT AS src, CAST(substr(name, 9) AS INT) AS dst
FROM (UNPIVOT road_map ON COLUMNS('^station_[0-9]+$') INTO NAME name VALUE value)
WHERE value = 1 AND src IS NOT NULL
"""

_CON = """
       min({x})::DOUBLE AS {p}_min, max({x})::DOUBLE AS {p}_max, avg({x})::DOUBLE AS {p}_mean,
       round(stddev_samp({x}), 9)::DOUBLE AS {p}_std,
       CASE WHEN count({x}) < 3 THEN NULL ELSE round(coalesce(skewness({x}), 0.0), 9) END AS {p}_skew"""

# Neighbour history: pool every (neighbour, earlier lane date) count.
NEIGHBOUR_HISTORY_STATS_SQL = f"""
WITH {_LANES}, p AS ({TAP_PANEL_SQL}), e AS ({ROAD_MAP_EDGES_SQL}),
lp AS (SELECT l.view, l.lane, l.ordinal, p.stationID, strftime(p.startTime, '%H:%M:%S') AS sp, p.inNums, p.outNums
       FROM p JOIN lanes l ON CAST(p.startTime AS DATE) = l.date),
pool AS (
  SELECT spine.view, spine.stationID, spine.date, spine.same_period, lp.inNums, lp.outNums
  FROM spine JOIN e ON e.src = spine.stationID
  JOIN lp ON lp.view = spine.view AND lp.lane = spine.lane AND lp.ordinal < spine.ordinal
         AND lp.stationID = e.dst AND lp.sp = spine.same_period
),
agg AS (
  SELECT view, stationID, date, same_period,
         {_CON.format(x="inNums", p="con_for_in")},
         {_CON.format(x="outNums", p="con_for_out")}
  FROM pool GROUP BY ALL
)
SELECT spine.view, spine.stationID, spine.date, spine.same_period,
       agg.* EXCLUDE (view, stationID, date, same_period)
FROM spine LEFT JOIN agg USING (view, stationID, date, same_period)
"""


def _series(order: str, part: str) -> str:
    return f"""
s AS (SELECT *, CAST(startTime AS DATE) AS date,
             (row_number() OVER (PARTITION BY {part} ORDER BY {order}) - 1) AS idx
      FROM ({TAP_PANEL_SQL}) p)
"""


def _ewm(span: int, x: str, alias: str, part: str, max_back: int | None) -> str:
    r = 1.0 - 2.0 / (span + 1.0)
    same = " AND ".join(f"a.{c} = b.{c}" for c in part.split(", "))
    lim = f" AND b.idx >= a.idx - {max_back}" if max_back else ""
    den = f"((1 - pow({r!r}, a.idx + 1)) / (1 - {r!r}))" if max_back else f"sum(pow({r!r}, a.idx - b.idx))"
    return f"""
{alias} AS (SELECT a.stationID, a.startTime, sum(pow({r!r}, a.idx - b.idx) * b.{x}) / {den} AS v
       FROM s a JOIN s b ON {same} AND b.idx <= a.idx{lim} GROUP BY a.stationID, a.startTime, a.idx)
"""


def _windows_sql(compat: bool, groups) -> str:
    part, order = ("date", "stationID, startTime") if compat else ("stationID, date", "startTime")
    w = f"PARTITION BY {part} ORDER BY {order}"
    cols, ctes, joins = [], [_series(order, part)], []
    for d, x in (("in", "inNums"), ("out", "outNums")):
        if "shift" in groups:
            cols += [f"lag({x}) OVER ({w}) AS shift_b_for_{d}", f"lead({x}) OVER ({w}) AS shift_f_for_{d}"]
        for t in (6, 12):
            if "roll" in groups:
                fr = f"{w} ROWS BETWEEN {t - 1} PRECEDING AND CURRENT ROW"
                cols.append(f"CASE WHEN count({x}) OVER ({fr}) = {t} THEN avg({x}) OVER ({fr}) END AS roll_{t}_for_{d}_mean")
            if "center" in groups:
                fr = f"{w} ROWS BETWEEN {t // 2} PRECEDING AND {(t - 1) // 2} FOLLOWING"
                cols.append(f"CASE WHEN count({x}) OVER ({fr}) = {t} THEN avg({x}) OVER ({fr}) END AS roll_{t}_for_{d}_mean_center")
        if "ewm" in groups:
            for span in (6, 12):
                alias = f"e_{d}_{span}"
                ctes.append(_ewm(span, x, alias, part, 400 if compat else None))
                joins.append(f"JOIN {alias} USING (stationID, startTime)")
                cols.append(f"{alias}.v AS ewm_{span}_for_{d}_mean")
    return "WITH " + ",".join(ctes) + f"SELECT s.stationID, s.startTime, {', '.join(cols)} FROM s " + " ".join(joins)


SOURCE_DAY_SHIFTS_SQL = ("SELECT stationID, startTime, shift_b_for_in, shift_f_for_in, shift_b_for_out, shift_f_for_out "
                         f"FROM ({_windows_sql(False, ('shift',))})")
SOURCE_DAY_TRAILING_MEANS_SQL = ("SELECT stationID, startTime, roll_6_for_in_mean, roll_6_for_out_mean, "
                                 f"roll_12_for_in_mean, roll_12_for_out_mean FROM ({_windows_sql(False, ('roll',))})")
SOURCE_DAY_CENTRED_MEANS_SQL = ("SELECT stationID, startTime, roll_6_for_in_mean_center, roll_6_for_out_mean_center, "
                                "roll_12_for_in_mean_center, roll_12_for_out_mean_center "
                                f"FROM ({_windows_sql(False, ('center',))})")
SOURCE_DAY_EWM_SQL = ("SELECT stationID, startTime, ewm_6_for_in_mean, ewm_6_for_out_mean, ewm_12_for_in_mean, "
                      f"ewm_12_for_out_mean FROM ({_windows_sql(False, ('ewm',))})")
SOURCE_DAY_WINDOWS_COMPAT_SQL = (
    "SELECT stationID, startTime, shift_b_for_in, shift_f_for_in, shift_b_for_out, shift_f_for_out, "
    "roll_6_for_in_mean, roll_6_for_out_mean, roll_12_for_in_mean, roll_12_for_out_mean, "
    "roll_6_for_in_mean_center, roll_6_for_out_mean_center, roll_12_for_in_mean_center, roll_12_for_out_mean_center, "
    "ewm_6_for_in_mean, ewm_6_for_out_mean, ewm_12_for_in_mean, ewm_12_for_out_mean "
    f"FROM ({_windows_sql(True, ('shift', 'roll', 'center', 'ewm'))})")
