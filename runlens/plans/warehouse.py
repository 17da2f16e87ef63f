"""Jobs over the stored warehouse tables (daily metrics, features, predictions, registry)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import features as feat
from runlens.operators import warehouse as wh
from runlens.session import new_work_dir
from runlens.sources.stored import read_parts, replace_parts
from runlens.sources.tables import read_table


def metric_totals(spark: SparkSession, root: str) -> DataFrame:
    return wh.metric_totals(read_table(spark, root, "daily_job_stats"))


def prediction_totals(spark: SparkSession, root: str) -> DataFrame:
    return wh.prediction_totals(read_table(spark, root, "prediction_log"))


def warehouse_counts(spark: SparkSession, root: str) -> DataFrame:
    return wh.warehouse_counts(read_table(spark, root, "ci_runs"), read_table(spark, root, "daily_job_stats"),
                               read_table(spark, root, "feature_rows"))


def error_summary(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return wh.error_summary(read_table(spark, root, "daily_job_stats"), start, end)


def ranked_error_types(spark: SparkSession, root: str) -> DataFrame:
    return wh.ranked_error_types(wh.error_summary(read_table(spark, root, "daily_job_stats")))


def list_metrics(spark: SparkSession, root: str, project_id=None, start=None, end=None) -> DataFrame:
    return wh.list_metrics(read_table(spark, root, "daily_job_stats"), project_id, start, end)


def list_predictions(spark: SparkSession, root: str, mode: str = "actual", version=None,
                     start=None, end=None) -> DataFrame:
    return wh.list_predictions(read_table(spark, root, "prediction_log"),
                               read_table(spark, root, "model_versions"), mode, version, start, end)


def triage_predictions(spark: SparkSession, root: str, only_anomalies: bool = False) -> DataFrame:
    return wh.triage_predictions(read_table(spark, root, "prediction_log"), only_anomalies)


def model_info(spark: SparkSession, root: str, version=None) -> DataFrame:
    return wh.model_info(read_table(spark, root, "model_versions"), version)


def feature_window(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return feat.feature_window(read_table(spark, root, "feature_rows"), start, end).select(
        "entity_key", "feature_version", "event_time", "payload")


def expand_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.expand_features(read_table(spark, root, "feature_rows"))


def standardize(spark: SparkSession, root: str, stats: str | None = None) -> DataFrame:
    """Scaled feature rows. Mean and deviation of each feature are kept in the table ``stats`` for ``apply_scaler``."""
    stats = stats or f"{new_work_dir(spark, 'scaler')}/stats"
    rows = feat.expand_features(read_table(spark, root, "feature_rows"))
    replace_parts(feat.scaler_stats(rows), stats)
    return feat.apply_scaler(rows, read_parts(spark, stats))
