"""Shared inputs of the jobs: tables of one data folder and the panel built from them."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gateflow.config import DEFAULT, FlowConfig
from gateflow.sources.io import table_path
from gateflow.sources.panel_store import materialize_panel
from gateflow.sources.road_map import read_road_map
from gateflow.sources.taps import read_taps, valid_taps
from gateflow.sources.template import forecast_day, read_template
from gateflow.sources.vectors import read_vectors


class Inputs:
    """Lazily opened tables of ``data_dir``; the panel is materialised once and reused."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: FlowConfig = DEFAULT):
        self.spark, self.data_dir, self.cfg = spark, data_dir, cfg

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def taps(self) -> DataFrame:
        return read_taps(self.spark, self.path("taps"))

    @cached_property
    def valid(self) -> DataFrame:
        return valid_taps(self.taps, self.cfg)

    def panel(self, width: int | None = None, reuse: bool = True) -> DataFrame:
        """The panel (with its ``date`` column), built or reused from the work folder."""
        return materialize_panel(self.spark, self.path("taps"), self.cfg, reuse=reuse, width=width)

    @cached_property
    def template(self) -> DataFrame:
        return read_template(self.spark, self.path("submit_template"))

    @cached_property
    def forecast_day(self) -> dt.date:
        return forecast_day(self.template)

    @cached_property
    def road_map(self) -> DataFrame:
        return read_road_map(self.spark, self.path("road_map"))

    @cached_property
    def vectors(self) -> DataFrame:
        return read_vectors(self.spark, self.path("station_vectors"))
