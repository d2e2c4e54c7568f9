"""Jobs over forecasting lanes: ordinals, source-target pairs, splits, history and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.config import DEFAULT, FlowConfig
from gateflow.operators import lanes as lane_ops
from gateflow.operators.features import feature_table
from gateflow.operators.history import lane_panel, neighbour_history, slot_history, sum_type_for
from gateflow.plans.common import Inputs
from gateflow.sources.io import broadcast_if_small
from gateflow.sources.road_map import matrix_to_edges

# Station graphs and station vector tables are bounded by the network size; above this the
# planner decides how to join them.
NETWORK_BROADCAST_ROWS = 1_000_000


class LaneInputs(Inputs):
    """Inputs plus the lane calendar of the forecast day and the checked edge list."""

    def lanes(self) -> DataFrame:
        panel = self.panel()
        return lane_ops.local_lanes(lane_ops.lane_days(panel.select("date").distinct(), self.forecast_day, self.cfg))

    def edges(self) -> DataFrame:
        return broadcast_if_small(matrix_to_edges(self.road_map), NETWORK_BROADCAST_ROWS)

    def vector_table(self) -> DataFrame:
        return broadcast_if_small(self.vectors, NETWORK_BROADCAST_ROWS)


def lane_day_ordinals(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Every lane date of both views with its 0-based ordinal and source date."""
    return LaneInputs(spark, data_dir, cfg).lanes()


def source_target_pairs(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Each target bucket paired with the same slot of its source date, with the target's labels."""
    inp = LaneInputs(spark, data_dir, cfg)
    spine = lane_ops.target_spine(inp.lanes(), cfg)
    known = F.to_date("startTime") < F.lit(inp.forecast_day)
    labels = inp.panel().filter(known).select("stationID", "startTime", "inNums", "outNums")
    return (spine.join(labels, ["stationID", "startTime"], "left")
                 .select("view", "stationID", "startTime", "source_startTime", "inNums", "outNums"))


def temporal_split(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Train, validation or test assignment of every target date per view and label."""
    inp = LaneInputs(spark, data_dir, cfg)
    return lane_ops.temporal_split(inp.lanes(), inp.forecast_day, cfg)


def seeded_shuffle(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """A repeatable seeded order of the weekly feature rows (keys and position)."""
    inp = LaneInputs(spark, data_dir, cfg)
    keys = lane_ops.target_spine(inp.lanes(), cfg, views=("weekly",)).select("stationID", "startTime")
    return lane_ops.seeded_order(keys, ["stationID", "startTime"], seed=cfg.seed)


def _history_keys(df: DataFrame, lanes: DataFrame) -> DataFrame:
    t = lane_ops.targets(lanes).select("view", "lane", "ordinal", "date")
    return df.join(F.broadcast(t), ["view", "lane", "ordinal"])


def slot_history_stats(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Own-slot history statistics per view, target date, station and slot."""
    inp = LaneInputs(spark, data_dir, cfg)
    lanes = inp.lanes()
    panel = inp.panel()
    h = _history_keys(slot_history(lane_panel(panel, lanes), cfg, sum_type_for(panel, cfg)), lanes)
    return h.select("view", "stationID", "date", "same_period",
                    *[f"period_for_{d}_{x}" for d in ("in", "out") for x in ("min", "max", "mean", "skew")])


def neighbour_history_stats(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Pooled neighbour-slot history statistics per view, target date, station and slot."""
    inp = LaneInputs(spark, data_dir, cfg)
    lanes = inp.lanes()
    spine = lane_ops.target_spine(lanes, cfg).select("view", "lane", "ordinal", "date", "stationID", "same_period")
    panel = inp.panel()
    nh = neighbour_history(lane_panel(panel, lanes), inp.edges(), cfg, sum_type_for(panel, cfg))
    out = spine.join(nh, ["view", "lane", "stationID", "same_period", "ordinal"], "left")
    return out.select("view", "stationID", "date", "same_period",
                      *[f"con_for_{d}_{x}" for d in ("in", "out") for x in ("min", "max", "mean", "std", "skew")])


def build_feature_table_weekly(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """The 66-column week-over-week feature table (labels NULL on the forecast day)."""
    inp = LaneInputs(spark, data_dir, cfg)
    return feature_table(inp.panel(), inp.lanes(), inp.edges(), cfg, "weekly",
                         vectors=inp.vector_table(), keep_keys=False)


def build_feature_table_daily(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """The day-over-day feature table (no station vectors)."""
    inp = LaneInputs(spark, data_dir, cfg)
    return feature_table(inp.panel(), inp.lanes(), inp.edges(), cfg, "daily", keep_keys=False)
