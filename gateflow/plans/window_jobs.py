"""Jobs exposing the source-day window features of every panel row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gateflow.config import DEFAULT, FlowConfig
from gateflow.operators.windows import source_day_features
from gateflow.plans.common import Inputs


def _features(spark, data_dir, cfg, groups, compat=False):
    return source_day_features(Inputs(spark, data_dir, cfg).panel(), cfg, compat=compat, groups=groups)


def source_day_shifts(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Previous and next bucket counts within each station-day series."""
    return _features(spark, data_dir, cfg, ("shift",)).select(
        "stationID", "startTime", "shift_b_for_in", "shift_f_for_in", "shift_b_for_out", "shift_f_for_out")


def source_day_trailing_means(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Trailing full-frame means within each station-day series."""
    return _features(spark, data_dir, cfg, ("roll",)).select(
        "stationID", "startTime", "roll_6_for_in_mean", "roll_6_for_out_mean",
        "roll_12_for_in_mean", "roll_12_for_out_mean")


def source_day_centred_means(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Centred full-frame means within each station-day series."""
    return _features(spark, data_dir, cfg, ("center",)).select(
        "stationID", "startTime", "roll_6_for_in_mean_center", "roll_6_for_out_mean_center",
        "roll_12_for_in_mean_center", "roll_12_for_out_mean_center")


def source_day_ewm(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """Exponentially weighted means within each station-day series."""
    return _features(spark, data_dir, cfg, ("ewm",)).select(
        "stationID", "startTime", "ewm_6_for_in_mean", "ewm_6_for_out_mean",
        "ewm_12_for_in_mean", "ewm_12_for_out_mean")


def source_day_windows_compat(spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT) -> DataFrame:
    """All window features with series running across station boundaries within a date."""
    return _features(spark, data_dir, cfg, ("shift", "roll", "center", "ewm"), compat=True).select(
        "stationID", "startTime", "shift_b_for_in", "shift_f_for_in", "shift_b_for_out", "shift_f_for_out",
        "roll_6_for_in_mean", "roll_6_for_out_mean", "roll_12_for_in_mean", "roll_12_for_out_mean",
        "roll_6_for_in_mean_center", "roll_6_for_out_mean_center",
        "roll_12_for_in_mean_center", "roll_12_for_out_mean_center",
        "ewm_6_for_in_mean", "ewm_6_for_out_mean", "ewm_12_for_in_mean", "ewm_12_for_out_mean")
