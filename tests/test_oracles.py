"""Every deterministic job against its DuckDB reference SQL on the sf0.01 tables."""

import pytest

from conftest import assert_same, duck
from gateflow.plans import baseline_jobs, baseline_sql, graph_jobs, lane_jobs, lane_sql, panel_jobs, panel_sql, window_jobs

CASES = [
    (panel_jobs.build_tap_panel, panel_sql.BUILD_TAP_PANEL_SQL),
    (panel_jobs.build_hourly_panel, panel_sql.BUILD_HOURLY_PANEL_SQL),
    (panel_jobs.ingest_taps, panel_sql.INGEST_TAPS_SQL),
    (panel_jobs.tap_quality_report, panel_sql.TAP_QUALITY_REPORT_SQL),
    (panel_jobs.bucket_tap_counts, panel_sql.BUCKET_TAP_COUNTS_SQL),
    (panel_jobs.bucket_distinct_counts, panel_sql.BUCKET_DISTINCT_COUNTS_SQL),
    (panel_jobs.bucket_minute_stats, panel_sql.BUCKET_MINUTE_STATS_SQL),
    (panel_jobs.station_day_completeness, panel_sql.STATION_DAY_COMPLETENESS_SQL),
    (panel_jobs.panel_tap_reconciliation, panel_sql.PANEL_TAP_RECONCILIATION_SQL),
    (panel_jobs.panel_daily_totals, panel_sql.PANEL_DAILY_TOTALS_SQL),
    (panel_jobs.weekday_slot_profile, panel_sql.WEEKDAY_SLOT_PROFILE_SQL),
    (panel_jobs.export_panel_csv, baseline_sql.EXPORT_PANEL_CSV_SQL),
    (panel_jobs.forecast_template_rows, panel_sql.FORECAST_TEMPLATE_ROWS_SQL),
    (panel_jobs.calendar_summary, panel_sql.CALENDAR_SUMMARY_SQL),
    (panel_jobs.station_line_share, panel_sql.STATION_LINE_SHARE_SQL),
    (panel_jobs.od_flows, panel_sql.OD_FLOWS_SQL),
    (panel_jobs.late_arrival_profile, panel_sql.LATE_ARRIVAL_PROFILE_SQL),
    (panel_jobs.slot_mean_baseline_forecast, panel_sql.SLOT_MEAN_BASELINE_FORECAST_SQL),
    (window_jobs.source_day_shifts, lane_sql.SOURCE_DAY_SHIFTS_SQL),
    (window_jobs.source_day_trailing_means, lane_sql.SOURCE_DAY_TRAILING_MEANS_SQL),
    (window_jobs.source_day_centred_means, lane_sql.SOURCE_DAY_CENTRED_MEANS_SQL),
    (window_jobs.source_day_ewm, lane_sql.SOURCE_DAY_EWM_SQL),
    (window_jobs.source_day_windows_compat, lane_sql.SOURCE_DAY_WINDOWS_COMPAT_SQL),
    (lane_jobs.lane_day_ordinals, lane_sql.LANE_DAY_ORDINALS_SQL),
    (lane_jobs.source_target_pairs, lane_sql.SOURCE_TARGET_PAIRS_SQL),
    (lane_jobs.temporal_split, lane_sql.TEMPORAL_SPLIT_SQL),
    (lane_jobs.slot_history_stats, lane_sql.SLOT_HISTORY_STATS_SQL),
    (lane_jobs.neighbour_history_stats, lane_sql.NEIGHBOUR_HISTORY_STATS_SQL),
    (baseline_jobs.blend_baseline_forecasts, baseline_sql.BLEND_BASELINE_FORECASTS_SQL),
    (baseline_jobs.baseline_validation_mae, baseline_sql.BASELINE_VALIDATION_MAE_SQL),
    (baseline_jobs.station_error_breakdown, baseline_sql.STATION_ERROR_BREAKDOWN_SQL),
    (baseline_jobs.rolling_baseline_backtest, baseline_sql.ROLLING_BASELINE_BACKTEST_SQL),
    (graph_jobs.road_map_edges, lane_sql.ROAD_MAP_EDGES_SQL),
    (graph_jobs.road_map_audit, baseline_sql.ROAD_MAP_AUDIT_SQL),
    (graph_jobs.station_hop_distances, baseline_sql.STATION_HOP_DISTANCES_SQL),
    (graph_jobs.station_vector_columns, baseline_sql.STATION_VECTOR_COLUMNS_SQL),
    (graph_jobs.embedding_adjacency_score, baseline_sql.EMBEDDING_ADJACENCY_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "build_tap_panel", "ingest_taps", "tap_quality_report", "bucket_distinct_counts", "bucket_minute_stats",
    "station_day_completeness", "panel_tap_reconciliation", "calendar_summary", "forecast_template_rows",
    "slot_mean_baseline_forecast", "blend_baseline_forecasts", "road_map_edges", "road_map_audit",
    "station_vector_columns", "neighbour_history_stats", "station_line_share", "od_flows",
    "late_arrival_profile"}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_on_odd_rows(spark, odd, job, sql):
    """Nulls, repeated rows and repeated keys."""
    assert_same(job(spark, odd), duck(odd, sql))
