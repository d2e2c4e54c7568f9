"""Run parameters. Every constant of the forecasting method lives here with its default."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FlowConfig:
    # Network: station ids run 0..n_stations-1; excluded stations are dropped from taps and
    # panels and forecast as 0.
    n_stations: int = 81
    excluded_stations: tuple[int, ...] = (54,)
    # Dates dropped before any history or feature is built: holidays whose traffic does not
    # resemble any other day.
    excluded_dates: tuple[str, ...] = ("2031-01-01",)
    # Bucket width in minutes; must divide a day.
    bucket_minutes: int = 10
    # Status codes of entries and exits.
    entry_status: int = 1
    exit_status: int = 0
    # Rolling window widths and EWM spans over a source-day series.
    roll_widths: tuple[int, ...] = (6, 12)
    ewm_spans: tuple[int, ...] = (6, 12)
    # Number of embedding components used as features.
    embedding_dims: int = 8
    # Blend: weight of the weekly view, and the late-month rule.
    blend_weight_early: float = 0.6
    blend_weight_late: float = 0.4
    late_month_day: int = 29
    late_month_damping: float = 0.96
    # Streaming: taps arriving later than this many seconds after they happened are late.
    late_after_seconds: int = 2 * 3600
    # Boosted trees (squared loss on the square-root label).
    learning_rate: float = 0.03
    max_leaves: int = 63
    max_depth: int = 6
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    # Rounds that share one draw of training rows.
    bagging_rounds: int = 5
    max_rounds: int = 10000
    patience: int = 100
    extra_rounds: int = 30
    seed: int = 1
    weekly_fraction_in: float = 0.8
    weekly_fraction_out: float = 0.8
    daily_fraction_in: float = 0.9
    daily_fraction_out: float = 0.8
    # Weekly view with a weekend forecast day: training weekdays dropped per label.
    weekend_drop_in: tuple[int, ...] = (1,)
    weekend_drop_out: tuple[int, ...] = (1, 2)

    @property
    def stations(self) -> list[int]:
        return [s for s in range(self.n_stations) if s not in self.excluded_stations]

    @property
    def slots_per_day(self) -> int:
        if (24 * 60) % self.bucket_minutes:
            raise ValueError("bucket_minutes must divide a day")
        return 24 * 60 // self.bucket_minutes

    def excluded_date_values(self) -> list[dt.date]:
        return [dt.date.fromisoformat(d) for d in self.excluded_dates]

    def with_(self, **kw) -> "FlowConfig":
        return replace(self, **kw)


DEFAULT = FlowConfig()
