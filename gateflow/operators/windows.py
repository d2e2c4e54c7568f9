"""Window features over a source-day series.

A series is one station's buckets of one date, ordered by time. In compatibility mode a
series is a whole date ordered by station then time, so frames run from one station's last
bucket into the next station's first; frames never cross dates in either mode. Every
window is partitioned (by station and date, or by date), so no frame needs a
single-partition sort.

* shifts: previous and next bucket (``lag``/``lead``);
* trailing and centred means: NULL unless the frame holds all ``t`` buckets; an even
  centred frame leans back (3 before to 2 after for 6);
* EWM: the normalised form sum r^(i-j) x_j / sum r^(i-j), r = 1 - 2/(span+1), over j <= i.
  For short series it is a ratio of running sums of x_j r^-j and r^-j; for long series
  (where r^-j would overflow) the weights are rebased in chunks, with the previous chunk
  carried and older history (weight below 1e-17) dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateflow.config import FlowConfig

DIRECTIONS = {"in": "inNums", "out": "outNums"}


def series_window(compat: bool):
    if compat:
        return Window.partitionBy("date").orderBy("stationID", "startTime")
    return Window.partitionBy("stationID", "date").orderBy("startTime")


def full_frame_mean(x: Column, w, lo: int, hi: int, t: int) -> Column:
    f = w.rowsBetween(lo, hi)
    return F.when(F.count(x).over(f) == t, F.avg(x.cast("double")).over(f))


def trailing_mean(x: Column, w, t: int) -> Column:
    return full_frame_mean(x, w, -(t - 1), 0, t)


def centred_mean(x: Column, w, t: int) -> Column:
    return full_frame_mean(x, w, -(t // 2), (t - 1) // 2, t)


def ewm_chunk_rows(span: int) -> int:
    """Chunk length C with r^C below 1e-17, so only the previous chunk's carry matters."""
    r = 1.0 - 2.0 / (span + 1.0)
    return int(math.ceil(17 * math.log(10) / -math.log(r)))


def ewm_mean(x: Column, w, idx: Column, span: int, series_len: int, part: list[str] | None = None) -> Column:
    r = 1.0 - 2.0 / (span + 1.0)
    xd = x.cast("double")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    if series_len * -math.log(r) < 600 or part is None:
        weight = F.pow(F.lit(1.0 / r), idx.cast("double"))
        return F.sum(xd * weight).over(run) / F.sum(weight).over(run)
    # Long series: rebase the weights in chunks of C rows. Inside a chunk the running sum of
    # x_j r^-p_j (p = position in the chunk) stays below 1e17; the previous chunk's total,
    # taken with a range frame on the chunk number, carries the history, and anything older
    # weighs less than r^C < 1e-17. The denominator is the closed form of sum r^k.
    c_rows = ewm_chunk_rows(span)
    chunk = F.floor(idx / c_rows)
    pos = (idx % c_rows).cast("double")
    term = xd * F.pow(F.lit(1.0 / r), pos)
    inside = Window.partitionBy(*part, chunk).orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.partitionBy(*part).orderBy(chunk).rangeBetween(-1, -1)
    num = (F.pow(F.lit(r), pos) * F.sum(term).over(inside)
           + F.pow(F.lit(r), pos + c_rows) * F.coalesce(F.sum(term).over(prev), F.lit(0.0)))
    den = (F.lit(1.0) - F.pow(F.lit(r), idx.cast("double") + 1)) / F.lit(1.0 - r)
    return num / den


def source_day_features(panel: DataFrame, cfg: FlowConfig, compat: bool = False,
                        groups=("shift", "roll", "center", "ewm")) -> DataFrame:
    """Adds the window feature columns for both directions to every panel row."""
    w = series_window(compat)
    df = panel if "date" in panel.columns else panel.withColumn("date", F.to_date("startTime"))
    series_len = cfg.slots_per_day * (len(cfg.stations) if compat else 1)
    cols = []
    if "ewm" in groups:
        df = df.withColumn("_idx", F.row_number().over(w) - 1)
    for d, lab in DIRECTIONS.items():
        x = F.col(lab)
        if "shift" in groups:
            cols += [F.lag(x, 1).over(w).alias(f"shift_b_for_{d}"), F.lead(x, 1).over(w).alias(f"shift_f_for_{d}")]
        for t in cfg.roll_widths:
            if "roll" in groups:
                cols.append(trailing_mean(x, w, t).alias(f"roll_{t}_for_{d}_mean"))
            if "center" in groups:
                cols.append(centred_mean(x, w, t).alias(f"roll_{t}_for_{d}_mean_center"))
        if "ewm" in groups:
            for s in cfg.ewm_spans:
                cols.append(ewm_mean(x, w, F.col("_idx"), s, series_len, ["date"] if compat else None)
                            .alias(f"ewm_{s}_for_{d}_mean"))
    out = df.select("*", *cols)
    return out.drop("_idx") if "ewm" in groups else out
