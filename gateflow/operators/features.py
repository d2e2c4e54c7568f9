"""The feature table: one row per view, target date, kept station and slot.

Source-day columns (panel statistics, shifts, smoothers) describe the same slot of the
source date; calendar parts and labels describe the target bucket; slot and neighbour
history stop just before the target date. Labels are NULL on the forecast day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.operators.buckets import STAT_SUFFIXES
from gateflow.operators.history import lane_panel, neighbour_history, slot_history, sum_type_for
from gateflow.operators.lanes import target_spine
from gateflow.operators.windows import source_day_features
from gateflow.sources.vectors import vector_columns


def direction_columns(d: str, cfg: FlowConfig) -> list[str]:
    """The 25 feature columns of one direction ('in' or 'out')."""
    lab = "inNums" if d == "in" else "outNums"
    cols = [f"{s}_for_{lab}" for s in STAT_SUFFIXES]
    cols += [f"shift_b_for_{d}", f"shift_f_for_{d}"]
    for t in cfg.roll_widths:
        cols.append(f"roll_{t}_for_{d}_mean")
    for s in cfg.ewm_spans:
        cols.append(f"ewm_{s}_for_{d}_mean")
    for t in cfg.roll_widths:
        cols.append(f"roll_{t}_for_{d}_mean_center")
    cols += [f"period_for_{d}_{x}" for x in ("min", "max", "mean", "skew")]
    cols += [f"con_for_{d}_{x}" for x in ("min", "max", "mean", "std", "skew")]
    return cols


BASE_COLUMNS = ["stationID", "dayofweek", "day", "hour", "minute"]


def embedding_columns(cfg: FlowConfig) -> list[str]:
    return [f"stationID_n2v_{i}" for i in range(cfg.embedding_dims)]


def feature_columns(cfg: FlowConfig, with_embeddings: bool) -> list[str]:
    cols = ["stationID", "startTime", "dayofweek", "day", "hour", "minute"]
    cols += direction_columns("in", cfg) + direction_columns("out", cfg)
    if with_embeddings:
        cols += embedding_columns(cfg)
    return cols + ["inNums", "outNums"]


def source_columns(cfg: FlowConfig) -> list[str]:
    """Feature columns that describe the source day (panel statistics, shifts, smoothers)."""
    return [c for c in direction_columns("in", cfg) + direction_columns("out", cfg)
            if not c.startswith(("period_", "con_"))]


def source_day_table(panel: DataFrame, cfg: FlowConfig) -> DataFrame:
    """Source-day feature columns of every panel row, keyed (stationID, source_startTime).

    The same table serves both views, so a run may materialise it once.
    """
    return source_day_features(panel, cfg).select(
        "stationID", F.col("startTime").alias("source_startTime"), *source_columns(cfg))


def feature_table(panel: DataFrame, lanes: DataFrame, edges: DataFrame, cfg: FlowConfig,
                  view: str, vectors: DataFrame | None = None, keep_keys: bool = True,
                  source_table: DataFrame | None = None) -> DataFrame:
    """Feature rows of one view; ``keep_keys`` adds (view, lane, date, ordinal) for splitting."""
    spine = target_spine(lanes, cfg, views=(view,))
    lanes_v = lanes.filter(F.col("view") == view)
    src = source_table if source_table is not None else source_day_table(panel, cfg)
    # The last target is the forecast day, whose counts nobody may know yet.
    day = lanes_v.agg(F.max("date")).first()[0]
    labels = panel.filter(F.col("date") < F.lit(day)).select("stationID", "startTime", "inNums", "outNums")
    lp = lane_panel(panel, lanes_v)
    st = sum_type_for(panel, cfg)
    hist = (slot_history(lp, cfg, st)
            .join(neighbour_history(lp, edges, cfg, st), ["view", "lane", "stationID", "same_period", "ordinal"], "left"))
    out = (spine.join(src, ["stationID", "source_startTime"], "left")
                .join(labels, ["stationID", "startTime"], "left")
                .join(hist, ["view", "lane", "stationID", "same_period", "ordinal"], "left"))
    st = F.col("startTime")
    out = (out.withColumn("dayofweek", F.weekday(st) + 1).withColumn("day", F.dayofmonth(st))
              .withColumn("hour", F.hour(st)).withColumn("minute", F.minute(st)))
    if vectors is not None:
        # One row per station: bounded by the network size, checked by the caller.
        out = out.join(vector_columns(vectors, cfg.embedding_dims), "stationID", "left")
    cols = feature_columns(cfg, vectors is not None)
    if keep_keys:
        cols = ["view", "lane", "date", "ordinal"] + cols
    return out.select(*cols)
