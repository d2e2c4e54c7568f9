"""Zone-less calendar expressions. Everything stays TIMESTAMP_NTZ so every day has the same slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gateflow.config import FlowConfig


def iso_weekday(ts: Column | str) -> Column:
    """Monday = 1 .. Sunday = 7 (Spark's ``dayofweek`` makes Sunday 1)."""
    return F.weekday(ts) + F.lit(1)


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's date, as TIMESTAMP_NTZ."""
    return F.to_date(ts).cast("timestamp_ntz")


def minutes(n: Column | int) -> Column:
    """A day-time interval of ``n`` minutes."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.make_dt_interval(F.lit(0), F.lit(0), n.cast("int"), F.lit(0))


def bucket_start(ts: Column | str, width_minutes: int) -> Column:
    """Start of the left-closed ``width_minutes`` bucket holding ``ts``, buckets counted from midnight."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return day_start(ts) + minutes(F.floor(minute_of_day / width_minutes) * width_minutes)


def bucket_minute_offset(ts: Column | str, width_minutes: int) -> Column:
    """Minute-of-hour of ``ts`` minus the minute-of-hour of its bucket start.

    Central moments do not change under a shift, so power sums of this small offset give the
    same skew as power sums of the raw minute with far less cancellation.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if 60 % width_minutes:  # such buckets may run past a full hour, where the minute starts again
        return F.minute(ts)
    return F.minute(ts) % F.lit(width_minutes)


def slot_key(ts: Column | str) -> Column:
    """Time-of-day key 'HH:mm:ss' (the ``same_period`` column).

    Built from the wall-clock fields, so no time-zone conversion can move a slot.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def excluded_date_filter(date_col: Column | str, cfg: FlowConfig) -> Column:
    """True for dates the configuration excludes from history."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(False)
    if cfg.excluded_dates:
        cond = cond | d.isin([F.lit(x).cast("date") for x in cfg.excluded_dates])
    return cond
