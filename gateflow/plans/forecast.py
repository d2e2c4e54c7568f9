"""The learned forecast: weekly and daily views, four models, blend, and their reports.

A ``ForecastRun`` owns one folder under the work folder, named by a fingerprint of its
inputs and settings. Feature tables, fitted models, validation reports and per-view
predictions are written there once and reused by later jobs (forecast, report, rescoring)
only after a completed write, so no job retrains what another has already fitted.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.config import FlowConfig
from gateflow.operators import boosting
from gateflow.operators import lanes as lane_ops
from gateflow.operators import model as mdl
from gateflow.operators.baseline import blend, clean_forecast
from gateflow.operators.boosting import Model
from gateflow.operators.features import feature_table, source_day_table
from gateflow.sources.io import ensure_checkpoint_dir, path_exists, read_text, write_text

LABELS = ("inNums", "outNums")
VIEWS = ("weekly", "daily")
EPOCH = dt.date(1970, 1, 1)


class ForecastRun:
    """Train, score and report both views for one forecast day."""

    def __init__(self, spark: SparkSession, panel: DataFrame, edges: DataFrame, vectors: DataFrame | None,
                 template: DataFrame, day: dt.date, cfg: FlowConfig, path: str):
        self.spark, self.panel, self.edges, self.vectors = spark, panel, edges, vectors
        self.template, self.day, self.cfg, self.path = template, day, cfg, path
        ensure_checkpoint_dir(spark)

    # -- features -------------------------------------------------------------------------
    def lanes(self) -> DataFrame:
        return lane_ops.local_lanes(lane_ops.lane_days(self.panel.select("date").distinct(), self.day, self.cfg))

    @cached_property
    def target_dates(self) -> list[tuple[str, dt.date]]:
        """(view, date) of every labelled target date: at most two per calendar day."""
        targets = lane_ops.targets(self.lanes()).filter(F.col("date") < F.lit(self.day))
        return [(r["view"], r["date"]) for r in targets.orderBy("view", "date").collect()]

    def source_table(self) -> DataFrame:
        """Source-day window features of every panel row, written once per run for both views."""
        p = f"{self.path}/features/source_day"
        if not path_exists(self.spark, p + "/_SUCCESS"):
            source_day_table(self.panel, self.cfg).write.mode("overwrite").parquet(p)
        return self.spark.read.parquet(p)

    def feature_path(self, view: str) -> str:
        return f"{self.path}/features/{view}"

    def features(self, view: str) -> DataFrame:
        """The view's feature table, materialised as Parquet under the run folder."""
        p = self.feature_path(view)
        if not path_exists(self.spark, p + "/_SUCCESS"):
            vec = self.vectors if view == "weekly" else None
            ft = feature_table(self.panel, self.lanes(), self.edges, self.cfg, view, vectors=vec,
                               source_table=self.source_table())
            ft.write.mode("overwrite").partitionBy("date").parquet(p)
        return self.spark.read.parquet(p)

    def split_dates(self, view: str, label: str) -> tuple[list[dt.date], list[dt.date]]:
        """Target dates that one model trains on and is validated on, with the weekend-forecast weekday drops."""
        days = [d for v, d in self.target_dates if v == view]
        eve = self.day - dt.timedelta(days=1)
        # No calendar day before the forecast day in this lane: hold out the latest labelled date.
        valid = eve if eve in days else max(days)
        drop = lane_ops.dropped_weekdays(view, label, self.day, self.cfg)
        return [d for d in days if d < valid and d.isoweekday() not in drop], [valid]

    # -- models ---------------------------------------------------------------------------
    def model_path(self, view: str, label: str, kind: str = "models") -> str:
        """Folder of the final model, or with kind ``tuned`` of the one fitted on training rows alone."""
        return f"{self.path}/{kind}/{view}_{label}"

    def report(self, view: str, label: str) -> dict | None:
        """The report of a finished model."""
        done = read_text(self.spark, self.model_path(view, label) + "/_REPORT")
        return json.loads(done) if done else None

    def load_model(self, view: str, label: str, kind: str = "models") -> Model:
        return Model.load(self.spark, self.model_path(view, label, kind))

    def test_rows(self, view: str) -> DataFrame:
        ft = self.features(view)
        return ft.filter(F.col("date") == F.lit(self.day))

    def predict(self, view: str, retrain: bool = True) -> DataFrame:
        """Cleaned whole-number forecasts of one view for every template row."""
        if retrain:
            self.train_all((view,))
        preds = mdl.score(self.test_rows(view), {label: self.load_model(view, label) for label in LABELS})
        out = self.template.join(preds, ["stationID", "startTime"], "left")
        return out.select("stationID", "startTime", "endTime",
                          clean_forecast(F.col("inNums")).alias("inNums"),
                          clean_forecast(F.col("outNums")).alias("outNums"))

    def both_views(self, retrain: bool = True) -> DataFrame:
        """Cleaned forecasts of the weekly (``w_in``, ``w_out``) and daily (``d_in``, ``d_out``) views side by side."""
        if retrain:
            self.train_all()
        w = self.predict("weekly", retrain=False).withColumnsRenamed({"inNums": "w_in", "outNums": "w_out"})
        d = self.predict("daily", retrain=False).withColumnsRenamed({"inNums": "d_in", "outNums": "d_out"})
        return w.join(d.drop("endTime"), ["stationID", "startTime"], "left").fillna(0, ["d_in", "d_out"])

    def ensemble(self, retrain: bool = True) -> DataFrame:
        """Blend of the two cleaned views; damped late in the month; left unrounded."""
        return self.both_views(retrain).select(
            "stationID", "startTime", "endTime",
            blend(F.col("w_in"), F.col("d_in"), self.day, self.cfg).alias("inNums"),
            blend(F.col("w_out"), F.col("d_out"), self.day, self.cfg).alias("outNums"))

    def finished(self) -> bool:
        """Whether all four models are saved."""
        return all(self.report(v, lab) for v in VIEWS for lab in LABELS)

    def train_all(self, views=VIEWS) -> list[dict]:
        """Fit every model of ``views`` that has no report yet; returns their reports."""
        fit_models([self], views)
        return [self.report(v, lab) for v in views for lab in LABELS]


def fit_models(runs: list[ForecastRun], views=VIEWS) -> None:
    """Fit all missing models of ``runs`` side by side, save them and report on them.

    Each model is tuned on its training rows. Beside it, the final one learns from training and validation rows for
    ``extra_rounds`` more than the tuned one's best round.
    """
    todo = [(run, v, lab) for run in runs for v in views for lab in LABELS if not run.report(v, lab)]
    if not todo:
        return
    spark, cfg = runs[0].spark, runs[0].cfg
    names = sorted({c for _, v, lab in todo for c in mdl.model_features(v, lab, cfg)})
    tables = {run.feature_path(v): run.features(v) for run, v, _ in todo}
    first_part = {path: i * 1_000_000 for i, path in enumerate(tables)}
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        table.withColumn("part", F.lit(first_part[path]) + F.datediff("date", F.lit(EPOCH))) for path, table in tables.items()])
    rows = rows.filter((F.col("date") < F.lit(max(run.day for run in runs))) & F.col(LABELS[0]).isNotNull())
    # Bins come from dates that every one of the runs may know.
    bins = boosting.find_bins(rows.filter(F.col("date") < F.lit(min(run.day for run in runs))), names, mdl.CATEGORIES,
                              cfg.max_bins)
    fits = []
    for run, view, label in todo:
        first = first_part[run.feature_path(view)]
        train, valid = (np.array([first + (d - EPOCH).days for d in days], np.int32) for days in run.split_dates(view, label))
        features = np.array([names.index(c) for c in mdl.model_features(view, label, cfg)])
        known = np.concatenate([train, valid])
        tuned = boosting.Fit(LABELS.index(label), features, mdl.fraction(view, label, cfg), train, valid)
        fits += [tuned, boosting.Fit(tuned.label, features, tuned.fraction, known, known, leader=tuned)]
    top = rows.agg(F.max(F.greatest(*LABELS))).first()[0]
    blocks = boosting.binned_blocks(rows, bins, list(LABELS), ["stationID", "startTime"], len(fits))
    boosting.boost(blocks, fits, bins, top, cfg)
    for (run, view, label), tuned, final in zip(todo, fits[::2], fits[1::2]):
        Model(bins, tuned.trees[:tuned.best + 1]).save(spark, run.model_path(view, label, "tuned"))
        Model(bins, final.trees).save(spark, run.model_path(view, label))
        report = {"view": view, "label": label, "features": len(tuned.features),
                  "train_rows": final.error_rows - tuned.error_rows, "valid_rows": tuned.error_rows,
                  "best_rounds": tuned.best, "refit_rounds": final.rounds, "valid_mae": tuned.errors[tuned.best],
                  "tune": tuned.errors[1:], "refit": final.errors[1:]}
        write_text(spark, run.model_path(view, label) + "/_REPORT", json.dumps(report))


class Replay(ForecastRun):
    """Forecasts of past dates ``days`` from the feature tables of ``base``, whose rows only know earlier dates.

    The models learn from dates before the first of ``days`` and score all of them.
    """

    def __init__(self, base: ForecastRun, days: list[dt.date]):
        template = (base.panel.filter(F.col("date").isin(days) & F.col("stationID").isin(base.cfg.stations))
                    .select("stationID", "startTime", "endTime"))
        super().__init__(base.spark, base.panel, base.edges, base.vectors, template, min(days), base.cfg,
                         f"{base.path}/replay/{min(days)}")
        self.base, self.days = base, days

    def feature_path(self, view: str) -> str:
        return self.base.feature_path(view)

    def features(self, view: str) -> DataFrame:
        return self.base.features(view)

    def test_rows(self, view: str) -> DataFrame:
        return self.features(view).filter(F.col("date").isin(self.days))

    def ensemble(self, retrain: bool = True) -> DataFrame:
        """As for a forecast day, with each date's own blend weight and damping."""
        def blended(weekly: str, daily: str):
            return F.coalesce(*[F.when(F.to_date("startTime") == F.lit(d), blend(F.col(weekly), F.col(daily), d, self.cfg))
                                for d in self.days])
        return self.both_views(retrain).select("stationID", "startTime", "endTime",
                                               blended("w_in", "d_in").alias("inNums"),
                                               blended("w_out", "d_out").alias("outNums"))
