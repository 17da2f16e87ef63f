"""Incremental warehouse loads over a folder of landed tables and stored warehouse tables.

Each call writes into a fresh folder under the session's shared folder (raw
tables start empty there; stored tables are copied in once) and returns the
resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import as_date, utc_day
from runlens.functions.jsonify import sanitize_records as sanitize_job_records
from runlens.operators import daily, features, incremental
from runlens.plans.modeling import DEFAULT_AS_OF
from runlens.session import materialize, new_work_dir
from runlens.sources.stored import read_parts
from runlens.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def after_watermark(spark: SparkSession, root: str) -> DataFrame:
    return incremental.after_watermark(_t(spark, root, "ci_job_records"), _t(spark, root, "ingest_marks"))


def advance_watermark(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the advanced marks to ``<out>/ingest_marks`` and return them."""
    path = f"{out or new_work_dir(spark, 'marks')}/ingest_marks"
    marks = _t(spark, root, "ingest_marks")
    incremental.store_marks(incremental.advance_watermark(_t(spark, root, "ci_runs"), _t(spark, root, "ci_job_records"), marks),
                            marks, path)
    return read_parts(spark, path).drop("updated_at")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return incremental.late_arrivals(_t(spark, root, "ci_job_records"), _t(spark, root, "ingest_marks"))


def sanitize_records(spark: SparkSession, root: str) -> DataFrame:
    return sanitize_job_records(_t(spark, root, "ci_job_records"))


def ingest_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append new runs to an empty raw runs table (partitioned by day) and return it."""
    out = out or new_work_dir(spark, "ingest_runs")
    rows = incremental.ingest_runs(_t(spark, root, "ci_runs"), _t(spark, root, "ingest_marks"))
    incremental.append_new_ids(rows.withColumn("day", utc_day("created_at")), f"{out}/runs_raw")
    return spark.read.parquet(f"{out}/runs_raw").drop("day")


def ingest_jobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append new jobs with a known run to an empty raw jobs table; quarantine the rest."""
    out = out or new_work_dir(spark, "ingest_jobs")
    accepted, rejected = incremental.ingest_jobs(_t(spark, root, "ci_job_records"), _t(spark, root, "ci_runs"),
                                                 _t(spark, root, "ingest_marks"))
    incremental.append_new_ids(accepted.withColumn("day", utc_day("created_at")), f"{out}/jobs_raw")
    incremental.append_new_ids(rejected, f"{out}/jobs_quarantine", partition_by=None)
    return spark.read.parquet(f"{out}/jobs_raw").drop("day")


def _stats_copy(spark: SparkSession, root: str, out: str) -> str:
    path = f"{out}/daily_job_stats"
    incremental.store_daily_stats(_t(spark, root, "daily_job_stats"), path)
    return path


def _read_stats(spark: SparkSession, path: str) -> DataFrame:
    return read_parts(spark, path).select(*incremental.STATS_COLUMNS)


def upsert_daily_metrics(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert daily metrics computed from all raw jobs into the stored ``table``, or into a copy of ``daily_job_stats``.

    ``table`` is a folder kept by these jobs; it may still be missing.
    """
    path = table or _stats_copy(spark, root, new_work_dir(spark, "upsert_daily"))
    raw = incremental.recent_raw_jobs(_t(spark, root, "ci_job_records"), _t(spark, root, "ci_runs"), None, 0)
    incremental.upsert_by_day(path, daily.daily_metrics_with_errors(raw))
    return _read_stats(spark, path)


def recompute_recent_days(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 3,
                          table: str | None = None) -> DataFrame:
    """Re-aggregate the last ``days`` days before ``as_of`` and upsert them into ``table``, or into a copy of ``daily_job_stats``."""
    path = table or _stats_copy(spark, root, new_work_dir(spark, "recompute_days"))
    raw = incremental.recent_raw_jobs(_t(spark, root, "ci_job_records"), _t(spark, root, "ci_runs"), as_of, days)
    incremental.upsert_by_day(path, daily.daily_metrics_with_errors(raw))
    return _read_stats(spark, path).drop("updated_at")


def _feature_stores(spark: SparkSession, root: str, out: str) -> tuple[str, str]:
    offline, online = f"{out}/feature_rows", f"{out}/online_features"
    if read_parts(spark, offline) is None or read_parts(spark, online) is None:
        incremental.store_features(_t(spark, root, "feature_rows"), _t(spark, root, "online_features"), offline, online)
    return offline, online


def build_job_features(spark: SparkSession, root: str, as_of=None, days: int = 30,
                       version: int = 1, out: str | None = None) -> DataFrame:
    """Job features over a trailing window of stored daily metrics, upserted into both feature stores.

    The stores lie in ``out`` and start as copies of ``feature_rows`` and ``online_features``
    where they are missing. Without ``as_of`` the window ends at the latest stored day.
    """
    out = out or new_work_dir(spark, "job_features")
    stats = _t(spark, root, "daily_job_stats")
    if as_of is None:
        as_of = stats.agg(F.max("day").alias("d")).first()["d"]
    new = features.build_job_features(stats, as_of, days, version)
    computed = materialize(new, "computed_features")
    offline, online = _feature_stores(spark, root, out)
    incremental.upsert_features(computed, offline, online)
    return computed


def incremental_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 3,
                        out: str | None = None) -> DataFrame:
    """Load new runs and jobs, refresh recent daily metrics and job features, then advance the marks.

    Returns one row per stage with rows read and rows actually written. The
    marks table is written last; running again over the same input adds no raw
    rows and leaves every table's content unchanged.
    """
    as_of = as_date(as_of)
    out = out or new_work_dir(spark, "refresh")
    runs, jobs, marks = (_t(spark, root, n) for n in ("ci_runs", "ci_job_records", "ingest_marks"))
    marks_path = f"{out}/ingest_marks"
    stored_marks = read_parts(spark, marks_path)
    marks = marks if stored_marks is None else stored_marks
    counts = []
    run_rows = incremental.ingest_runs(runs, marks)
    runs_read = runs.count()
    added_runs = incremental.append_new_ids(run_rows.withColumn("day", utc_day("created_at")),
                                            f"{out}/runs_raw")
    counts.append(("runs", runs_read, added_runs))
    accepted, rejected = incremental.ingest_jobs(jobs, runs, marks)
    jobs_read = jobs.count()
    added_jobs = incremental.append_new_ids(accepted.withColumn("day", utc_day("created_at")), f"{out}/jobs_raw")
    rejected_rows = incremental.append_new_ids(rejected, f"{out}/jobs_quarantine", partition_by=None)
    counts.append(("jobs", jobs_read, added_jobs))
    counts.append(("rejected_jobs", jobs_read, rejected_rows))
    stats_path = f"{out}/daily_job_stats"
    if read_parts(spark, stats_path) is None:  # first run: copy the stored metrics in
        incremental.store_daily_stats(_t(spark, root, "daily_job_stats"), stats_path)
    # Whole days are recomputed from all landed jobs, not only those past the mark.
    raw = incremental.recent_raw_jobs(jobs, runs, as_of, days)
    raw_read = raw.count()
    metric_keys = incremental.upsert_by_day(stats_path, daily.daily_metrics_with_errors(raw),
                                            keep_unchanged_stamp=True)
    counts.append(("metrics", raw_read, metric_keys))
    stats = _read_stats(spark, stats_path)
    window = incremental.window_rows(stats, as_of, 30)
    new = features.build_job_features(stats, as_of, 30, 1)
    offline, online = _feature_stores(spark, root, out)
    written = incremental.upsert_features(new, offline, online)
    counts.append(("features", window.count(), written))
    new_marks = incremental.advance_watermark(runs, jobs, marks)
    incremental.store_marks(new_marks, marks, marks_path)
    return spark.createDataFrame(counts, "stage string, rows_read bigint, rows_written bigint")
