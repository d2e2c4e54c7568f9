"""What the forecast models learn from: features per view and label, and their scores as a table.

A model predicts the square root of its label with boosted trees and squares the result back with its sign.
``stationID`` is a category, and missing features stay missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.operators.boosting import Model
from gateflow.operators.features import BASE_COLUMNS, direction_columns, embedding_columns

CATEGORIES = ["stationID"]


def model_features(view: str, label: str, cfg: FlowConfig) -> list[str]:
    """Feature columns per view and label (entries use a short list, exits nearly everything)."""
    if label == "inNums":
        cols = ["line_unique_for_inNums", "device_unique_for_inNums", "pay_unique_for_inNums",
                "roll_6_for_in_mean", "period_for_in_mean",
                "con_for_in_min", "con_for_in_max", "con_for_in_mean", "con_for_in_std"]
    else:
        cols = [c for c in direction_columns("out", cfg) if c != "con_for_out_std"]
    cols = cols + BASE_COLUMNS
    if view == "weekly":
        cols = cols + embedding_columns(cfg)
    return cols


def fraction(view: str, label: str, cfg: FlowConfig) -> float:
    return {("weekly", "inNums"): cfg.weekly_fraction_in, ("weekly", "outNums"): cfg.weekly_fraction_out,
            ("daily", "inNums"): cfg.daily_fraction_in, ("daily", "outNums"): cfg.daily_fraction_out}[(view, label)]


def training_matrix(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Keys, the features in order as one array with NULL where missing, and the root of the label (``y``)."""
    return rows.select("stationID", "startTime", "split", F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
                       F.sqrt(F.greatest(F.col(label).cast("double"), F.lit(0.0))).alias("y"))


def score(rows: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Each model's predicted counts of ``rows``, as columns named like ``models``, by stationID and startTime."""
    features = sorted({c for m in models.values() for c in m.bins.features if c in rows.columns} - {"stationID"})

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["stationID", "startTime"]].assign(**{name: m.counts(batch) for name, m in models.items()})

    schema = ", ".join(["stationID int, startTime timestamp_ntz", *(f"`{name}` double" for name in models)])
    return rows.select("stationID", "startTime", *features).mapInPandas(scored, schema)
