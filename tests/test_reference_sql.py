"""Each job with reference SQL gives the same rows as that SQL run in DuckDB on the same tables."""

import pytest

from runlens.plans import loads, modeling, report, warehouse
from runlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

JOBS = {
    "daily_job_metrics": report.daily_job_metrics,
    "normalize_jobs": report.normalize_jobs,
    "normalize_runs": report.normalize_runs,
    "latest_job_state": report.latest_job_state,
    "job_flags": report.job_flags,
    "orphan_jobs": report.orphan_jobs,
    "run_failure_stats": report.run_failure_stats,
    "run_error_text": report.run_error_text,
    "run_bucket_metrics": report.run_bucket_metrics,
    "describe_metrics": report.describe_metrics,
    "duration_profile": report.duration_profile,
    "retry_profile": report.retry_profile,
    "stability_profile": report.stability_profile,
    "analyze_runs": modeling.analyze_runs,
    "project_run_summary": report.project_run_summary,
    "slow_runs": report.slow_runs,
    "high_failure_runs": report.high_failure_runs,
    "fastest_runs": report.fastest_runs,
    "iqr_outliers": report.iqr_outliers,
    "classify_errors": report.classify_errors,
    "top_failing_jobs": report.top_failing_jobs,
    "top_failure_reasons": report.top_failure_reasons,
    "flaky_jobs": report.flaky_jobs,
    "queue_pressure": report.queue_pressure,
    "error_totals": report.error_totals,
    "daily_error_categories": report.daily_error_categories,
    "metric_totals": warehouse.metric_totals,
    "prediction_totals": warehouse.prediction_totals,
    "warehouse_counts": warehouse.warehouse_counts,
    "list_metrics": warehouse.list_metrics,
    "feature_window": warehouse.feature_window,
    "after_watermark": loads.after_watermark,
    "advance_watermark": loads.advance_watermark,
    "late_arrivals": loads.late_arrivals,
    "stage_pivot": report.stage_pivot,
    "daily_error_types": report.daily_error_types,
    "error_summary": warehouse.error_summary,
    "ranked_error_types": warehouse.ranked_error_types,
    "tag_errors": report.tag_errors,
    "list_predictions": warehouse.list_predictions,
    "triage_predictions": warehouse.triage_predictions,
    "model_info": warehouse.model_info,
    "expand_features": warehouse.expand_features,
    "standardize": warehouse.standardize,
    "stage_profile": report.stage_profile,
    "rule_anomalies": report.rule_anomalies,
    "failed_jobs": report.failed_jobs,
    "build_run_table": modeling.build_run_table,
    "describe_metrics_by_project": report.describe_metrics_by_project,
    "learn_thresholds": modeling.learn_thresholds,
    "feature_context": modeling.feature_context,
    "match_pattern": modeling.match_pattern,
    "estimate_gain": modeling.estimate_gain,
    "build_job_features": loads.build_job_features,
    "recompute_recent_days": loads.recompute_recent_days,
    "log_snippets": report.log_snippets,
    "job_error_report": report.job_error_report,
    "error_remedies": report.error_remedies,
    "stage_duration_trend": report.stage_duration_trend,
    "retry_effectiveness": report.retry_effectiveness,
    "runner_failure_rates": report.runner_failure_rates,
    "failure_signatures": report.failure_signatures,
    "branch_outages": report.branch_outages,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    assert_same_rows(JOBS[name](spark, root), duckdb_rows(root, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", ["daily_job_metrics", "late_arrivals", "list_predictions", "daily_error_categories",
                                  "recompute_recent_days"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    root = data_root("sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(JOBS[name](spark, root), duckdb_rows(root, REFERENCE_SQL[name]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
