"""Landed records: repeated fetches reduced to one row per id, and the flat
projections of runs and jobs used by the report path.

The collector fetches a run or job several times (an early ``running``
snapshot, then the finished record, sometimes an exact copy). Raw loads keep the
first fetch of an id; report views keep the latest. Both are one aggregation
keyed by id with ``min_by``/``max_by``, which Spark combines map-side before the
shuffle, so a heavily repeated id never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.columns import finite, run_id, run_id_or_file

JOB_STATUSES_BUILT = ("success", "failed")


def _leaves(c: F.Column, dtype: T.DataType) -> list[F.Column]:
    if isinstance(dtype, T.StructType):
        return [leaf for f in dtype.fields for leaf in _leaves(c[f.name], f.dataType)]
    return [c]


def _pick_per_key(df: DataFrame, key: str, order: str, latest: bool) -> DataFrame:
    """One row per key, the same whatever the partitioning.

    Copies fetched at the same instant should be identical; when they are not,
    the copy with the most present (non-null) leaf fields among the selected
    columns wins, then the one whose fields are present earliest in column
    order, then the one with the smaller row hash. Only the selected columns
    are read.
    """
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    leaves = [leaf for f in df.schema.fields if f.name not in (key, order)
              for leaf in _leaves(F.col(f"`{f.name}`"), f.dataType)]
    filled = sum((leaf.isNotNull().cast("int") for leaf in leaves), F.lit(0))
    tiebreak = F.xxhash64(*[F.col(f"`{c}`") for c in cols])
    if latest:
        presence = F.struct(*[leaf.isNotNull() for leaf in leaves]) if leaves else F.lit(0)
        picked = F.max_by(row, F.struct(F.col(order), filled, presence, -tiebreak))
    else:
        absence = F.struct(*[leaf.isNull() for leaf in leaves]) if leaves else F.lit(0)
        picked = F.min_by(row, F.struct(F.col(order), -filled, absence, tiebreak))
    return df.groupBy(key).agg(picked.alias("_row")).select("_row.*")


def job_view(jobs: DataFrame, columns: list[str]) -> DataFrame:
    """Select job columns; ``pipeline`` stands for the nested run id only (``pipeline_run``)
    and ``pipeline_url`` for the nested run link, so the scan reads just those nested fields."""
    out = []
    for c in dict.fromkeys(columns):
        if c == "pipeline":
            out.append(F.col("pipeline.id").alias("pipeline_run"))
        elif c == "pipeline_url":
            out.append(F.col("pipeline.web_url").alias("pipeline_url"))
        else:
            out.append(F.col(c))
    return jobs.select(*out)


def latest_per_key(df: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` (ties are copies)."""
    return _pick_per_key(df, key, order, latest=True)


def first_per_key(df: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the one with the least ``order`` (first write wins)."""
    return _pick_per_key(df, key, order, latest=False)


def raw_jobs(jobs: DataFrame, runs: DataFrame, columns: list[str]) -> DataFrame:
    """Jobs as a raw load stores them: first fetch per id, only when the run is known.

    ``columns`` are the job columns the caller needs; selecting them before the
    aggregation keeps the scan and the shuffle narrow. Adds ``run_id``.
    """
    needed = list(dict.fromkeys(["id", "fetched_at", "pipeline", "pipeline_id"] + columns))
    first = first_per_key(job_view(jobs, needed), "id", "fetched_at")
    first = first.withColumn("run_id", run_id()).drop("pipeline_run", "pipeline_id")
    known = runs.select(F.col("id").alias("run_id"))
    return first.join(known, "run_id", "left_semi")


def normalize_jobs(jobs: DataFrame) -> DataFrame:
    """Flat job columns of the report path, latest fetch per id, with defaults.

    Run id falls back to 0, null or NaN durations and null retries to 0, a null
    stage to ``unknown``.
    """
    cols = ["id", "fetched_at", "pipeline", "pipeline_id", "stage", "duration",
            "status", "retry", "failure_reason", "name"]
    latest = latest_per_key(job_view(jobs, cols), "id", "fetched_at")
    return latest.select(
        F.coalesce(run_id(), F.lit(0).cast("bigint")).alias("pipeline_id"),
        F.col("id").alias("job_id"),
        F.coalesce(F.col("stage"), F.lit("unknown")).alias("stage"),
        F.coalesce(finite("duration"), F.lit(0.0)).alias("duration_sec"),
        F.col("status"),
        F.coalesce(F.col("retry"), F.lit(0)).alias("retries"),
        F.col("failure_reason").alias("error_text"),
        F.col("name").alias("job_name"),
    )


def normalize_runs(runs: DataFrame) -> DataFrame:
    """Latest fetch per run with one timestamp: updated, else created, else finished."""
    latest = latest_per_key(
        runs.select("id", "fetched_at", "status", "web_url", "updated_at", "created_at", "finished_at"))
    return latest.select(
        F.col("id").alias("run_id"), "status", "web_url",
        F.coalesce("updated_at", "created_at", "finished_at").alias("ts"))


def latest_job_state(jobs: DataFrame) -> DataFrame:
    """Latest known record of each job, with its run id resolved down to the file name."""
    cols = ["id", "project_id", "pipeline", "pipeline_id", "landing_file", "name", "stage",
            "status", "duration", "failure_reason", "retry", "created_at", "fetched_at"]
    latest = latest_per_key(job_view(jobs, cols))
    return latest.select(
        "id", "project_id", run_id_or_file().alias("run_id"), "name", "stage", "status",
        finite("duration").alias("duration"), "failure_reason", "retry", "created_at", "fetched_at")


def job_flags(jobs: DataFrame, slow_seconds: float = 300.0) -> DataFrame:
    """Failed means failed or canceled; slow means a duration strictly above ``slow_seconds``."""
    latest = latest_per_key(jobs.select("id", "fetched_at", "status", "duration"))
    return latest.select(
        F.col("id").alias("job_id"),
        F.coalesce(F.col("status").isin("failed", "canceled"), F.lit(False)).alias("is_failed"),
        F.coalesce(finite("duration") > F.lit(slow_seconds), F.lit(False)).alias("is_slow"),
    )


def orphan_jobs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Jobs a raw load must reject: no run id at all, or a run that never landed.

    Jobs without a run id are decided without a join (null keys would all meet
    in one shuffle partition); the rest are anti-joined with the landed runs.
    """
    ids = job_view(jobs, ["id", "pipeline", "pipeline_id"]).withColumn("run_id", run_id())
    per_job = ids.groupBy("id").agg(F.max("run_id").alias("run_id"))
    no_run = per_job.where(F.col("run_id").isNull()).withColumn("reason", F.lit("no_run"))
    known = runs.select(F.col("id").alias("run_id"))
    unknown = (per_job.where(F.col("run_id").isNotNull()).join(known, "run_id", "left_anti")
               .withColumn("reason", F.lit("unknown_run")))
    return no_run.unionByName(unknown).select(F.col("id").alias("job_id"), "run_id", "reason")
