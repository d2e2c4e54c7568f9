"""Plan shape: one scan of the taps per panel, filters and pruning at the scan, no Python UDFs."""

import pytest

from gateflow.config import DEFAULT
from gateflow.operators.panel import build_panel_once
from gateflow.plans import baseline_jobs, lane_jobs, panel_jobs, window_jobs
from gateflow.sources.io import table_path
from gateflow.sources.taps import read_taps, valid_taps


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_materialised_panel_scans_taps_once(spark, sf0001):
    taps = read_taps(spark, table_path(sf0001, "taps"))
    panel, agg = build_panel_once(valid_taps(taps, DEFAULT), DEFAULT)
    physical = plan_text(panel)
    # Both branches (grid dates and cells) read the one cached aggregate; every scan of the
    # taps sits inside that cached relation.
    assert physical.count("InMemoryTableScan") >= 1
    assert physical.count("FileScan parquet") == physical.count("InMemoryRelation")
    agg.unpersist()


def test_panel_scan_is_pruned_and_filtered(spark, sf0001):
    taps = read_taps(spark, table_path(sf0001, "taps"))
    panel, agg = build_panel_once(valid_taps(taps, DEFAULT), DEFAULT)
    agg_plan = agg._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stationID), IsNotNull(time), In(status, [0,1])" in agg_plan
    assert "userID" not in agg_plan.split("ReadSchema:")[1].split("\n")[0]
    assert "received_at" not in agg_plan.split("ReadSchema:")[1].split("\n")[0]
    agg.unpersist()


@pytest.mark.parametrize("job", [panel_jobs.build_tap_panel, panel_jobs.tap_quality_report,
                                 window_jobs.source_day_windows_compat, lane_jobs.neighbour_history_stats,
                                 lane_jobs.build_feature_table_weekly, baseline_jobs.blend_baseline_forecasts],
                         ids=lambda f: f.__name__)
def test_no_python_udf_in_plans(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text
