"""Jobs of the report path and of the daily metrics, each over a folder of tables.

Every function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import daily, errors, records, runs, stats, trends
from runlens.session import materialize
from runlens.sources.tables import read_table


def _jobs(spark, root):
    return read_table(spark, root, "ci_job_records")


def _runs(spark, root):
    return read_table(spark, root, "ci_runs")


def raw_jobs(spark: SparkSession, root: str) -> DataFrame:
    """First fetch of each job whose run landed, as a raw load keeps it."""
    return records.raw_jobs(_jobs(spark, root), _runs(spark, root), daily.RAW_COLUMNS)


def run_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-run table, computed once and stored, for jobs that read it several times."""
    return materialize(runs.build_run_table(_runs(spark, root), _jobs(spark, root)), "run_table")


# Daily metrics ---------------------------------------------------------------

def daily_job_metrics(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_job_metrics(raw_jobs(spark, root))


def daily_metrics_approx(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_job_metrics(raw_jobs(spark, root), approx=True)


def daily_error_types(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_error_types(raw_jobs(spark, root))


def project_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    latest = errors.latest_jobs(_jobs(spark, root), ["project_id", "stage", "duration"])
    return daily.project_duration_quantiles_approx(latest)


def project_activity_approx(spark: SparkSession, root: str) -> DataFrame:
    return daily.project_activity_approx(_jobs(spark, root))


# Records ---------------------------------------------------------------------

def normalize_jobs(spark: SparkSession, root: str) -> DataFrame:
    return records.normalize_jobs(_jobs(spark, root))


def normalize_runs(spark: SparkSession, root: str) -> DataFrame:
    return records.normalize_runs(_runs(spark, root))


def latest_job_state(spark: SparkSession, root: str) -> DataFrame:
    return records.latest_job_state(_jobs(spark, root))


def job_flags(spark: SparkSession, root: str) -> DataFrame:
    return records.job_flags(_jobs(spark, root))


def orphan_jobs(spark: SparkSession, root: str) -> DataFrame:
    return records.orphan_jobs(_jobs(spark, root), _runs(spark, root))


# Per-run tables ----------------------------------------------------------------

def stage_pivot(spark: SparkSession, root: str) -> DataFrame:
    return runs.stage_pivot(records.normalize_jobs(_jobs(spark, root)))


def run_failure_stats(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_failure_stats(records.normalize_jobs(_jobs(spark, root)))


def run_error_text(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_error_text(records.normalize_jobs(_jobs(spark, root)))


def run_bucket_metrics(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_bucket_metrics(_runs(spark, root), _jobs(spark, root))


# Statistics over the run table -------------------------------------------------

def describe_metrics(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_metrics(run_table(spark, root))


def describe_metrics_by_project(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_metrics(run_table(spark, root), by=["project_id"])


def stage_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.stage_profile(run_table(spark, root))


def duration_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.duration_profile(run_table(spark, root))


def retry_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.retry_profile(run_table(spark, root))


def stability_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.stability_profile(run_table(spark, root))


def project_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.run_summary(run_table(spark, root), by=["project_id"])


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return stats.iqr_outliers(run_table(spark, root))


def slow_runs(spark: SparkSession, root: str) -> DataFrame:
    return stats.slow_runs(run_table(spark, root))


def high_failure_runs(spark: SparkSession, root: str) -> DataFrame:
    return stats.high_failure_runs(run_table(spark, root))


def rule_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return stats.rule_anomalies(run_table(spark, root))


def fastest_runs(spark: SparkSession, root: str) -> DataFrame:
    return stats.fastest_runs(run_table(spark, root))


# Failure reports -----------------------------------------------------------------

def classify_errors(spark: SparkSession, root: str) -> DataFrame:
    return errors.classify_errors(_jobs(spark, root))


def error_remedies(spark: SparkSession, root: str) -> DataFrame:
    return errors.error_remedies(errors.classify_errors(_jobs(spark, root)))


def tag_errors(spark: SparkSession, root: str) -> DataFrame:
    return errors.tag_errors(_jobs(spark, root))


def log_snippets(spark: SparkSession, root: str) -> DataFrame:
    return errors.log_snippets(read_table(spark, root, "ci_job_logs"))


def job_error_report(spark: SparkSession, root: str) -> DataFrame:
    return errors.job_error_report(_jobs(spark, root), _runs(spark, root),
                                   read_table(spark, root, "ci_job_logs"))


def top_failing_jobs(spark: SparkSession, root: str) -> DataFrame:
    return errors.top_failing_jobs(_jobs(spark, root))


def top_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    return errors.top_failure_reasons(_jobs(spark, root))


def flaky_jobs(spark: SparkSession, root: str) -> DataFrame:
    return errors.flaky_jobs(_jobs(spark, root))


def error_totals(spark: SparkSession, root: str) -> DataFrame:
    return errors.error_totals(_jobs(spark, root))


def queue_pressure(spark: SparkSession, root: str) -> DataFrame:
    return errors.queue_pressure(_jobs(spark, root))


def failed_jobs(spark: SparkSession, root: str, project_id: int | None = None, start=None, end=None,
                limit: int = 100, job_name: str | None = None) -> DataFrame:
    return errors.failed_jobs(_jobs(spark, root), _runs(spark, root), project_id, start, end, limit, job_name)


def daily_error_categories(spark: SparkSession, root: str) -> DataFrame:
    return errors.daily_error_categories(_jobs(spark, root))


# Trends --------------------------------------------------------------------------

def stage_duration_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.stage_duration_trend(_jobs(spark, root))


def retry_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return trends.retry_effectiveness(read_table(spark, root, "ci_job_attempts"), _jobs(spark, root))


def runner_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return trends.runner_failure_rates(_jobs(spark, root))


def failure_signatures(spark: SparkSession, root: str) -> DataFrame:
    return trends.failure_signatures(_jobs(spark, root))


def branch_outages(spark: SparkSession, root: str) -> DataFrame:
    return trends.branch_outages(_runs(spark, root), read_table(spark, root, "ci_projects"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return trends.feature_drift(*(read_table(spark, root, t) for t in ("feature_rows", "online_features", "model_versions")))
