"""Trips and lateness on a few taps made up for these tests."""

import datetime as dt

from gateflow.config import DEFAULT
from gateflow.operators import quality
from gateflow.operators.quality import lateness_profile, trip_counts
from gateflow.sources.taps import TAP_SCHEMA, valid_taps


def at(hour, minute=0, second=0, micro=0):
    return dt.datetime(2031, 1, 2, hour, minute, second, micro)


def taps(spark, rows):
    """Valid taps from (time, station, status, card, arrival)."""
    full = [(t, "A", station, 1, status, card, 0, arrival, "record_2031-01-02.csv") for t, station, status, card, arrival in rows]
    return valid_taps(spark.createDataFrame(full, TAP_SCHEMA), DEFAULT)


def test_a_trip_is_an_entry_followed_by_an_exit(spark):
    rows = [(at(8, 50), 3, 1, "a", None), (at(9, 10), 4, 1, "a", None), (at(9, 10), 4, 1, "a", None),
            (at(10, 5), 7, 0, "a", None), (at(10, 20), 8, 0, "a", None),
            (at(11), 1, 1, "b", None), (at(12), 2, 1, "b", None), (at(12), 5, 0, "b", None),
            (at(13), 1, 1, None, None), (at(14), 2, 0, None, None)]
    found = {tuple(r) for r in trip_counts(taps(spark, rows), DEFAULT).collect()}
    assert found == {(4, 7, at(9), 1), (1, 5, at(11), 1)}


def test_more_taps_are_sorted_in_more_parts(spark, monkeypatch):
    rows = [(at(8 + leg, leg), 1 + leg, 1 - leg, f"card {i}", None) for i in range(50) for leg in (0, 1)] * 2
    monkeypatch.setattr(quality, "SORTED_TAPS", 5)
    trips = trip_counts(taps(spark, rows), DEFAULT)
    assert [tuple(r) for r in trips.collect()] == [(1, 2, at(8), 50)]
    assert "hashpartitioning(userID" in (plan := trips._jdf.queryExecution().toString()) and ", 40)" in plan


def test_lateness_quantiles_occur_and_the_bound_is_on_time(spark):
    late = [dt.timedelta(seconds=s) for s in (1, 2, 3, 10)]
    rows = [(at(8), 1, 1, "a", at(8) + x) for x in late] + [(at(8), 1, 1, "a", None)]
    found = lateness_profile(taps(spark, rows), DEFAULT).first()
    assert (found.valid_taps, found.late_taps, found.seconds_p50, found.seconds_p90, found.seconds_max) == (4, 0, 2, 10, 10)
    rows = [(at(8), 1, 1, "a", at(10)), (at(8), 1, 1, "a", at(10, 0, 0, 1)), (at(8, 0, 0, 500_000), 1, 1, "a", at(8))]
    found = lateness_profile(taps(spark, rows), DEFAULT).first()
    assert (found.late_taps, found.seconds_p50, found.seconds_max) == (1, 7200, 7200)
    assert lateness_profile(taps(spark, rows[2:]), DEFAULT).first().seconds_max == -1
