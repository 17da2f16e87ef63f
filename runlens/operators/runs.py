"""Per-run tables of the report path.

``build_run_table`` is the wide table every report reads: one row per landed
run with stage durations, failure share, retries and joined error text. It is
computed with a two-level aggregation (run and stage, then run), so both
shuffles move partially aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import finite, run_id, safe_ratio
from runlens.operators.records import job_view, latest_per_key, normalize_jobs

ERROR_SEPARATOR = " | "
ERROR_TEXT_CHARS = 500


def empty_stages() -> F.Column:
    return F.create_map().cast("map<string,double>")


def _not_success() -> F.Column:
    # Any status other than exactly 'success' counts, null included.
    return F.when(F.col("status").eqNullSafe("success"), 0).otherwise(1)


def stage_pivot(norm_jobs: DataFrame) -> DataFrame:
    """Per run, a map from each exact stage name to its summed job duration."""
    per_stage = norm_jobs.groupBy("pipeline_id", "stage").agg(F.sum("duration_sec").alias("d"))
    return per_stage.groupBy("pipeline_id").agg(
        F.map_from_entries(F.collect_list(F.struct("stage", "d"))).alias("stage_durations"))


def run_failure_stats(norm_jobs: DataFrame) -> DataFrame:
    """Per run: share of jobs not exactly 'success', and the highest retry count."""
    return norm_jobs.groupBy("pipeline_id").agg(
        F.avg(_not_success().cast("double")).alias("fail_rate"),
        F.max("retries").cast("int").alias("max_retries"))


def run_error_text(norm_jobs: DataFrame, max_chars: int = ERROR_TEXT_CHARS) -> DataFrame:
    """Per run with errors: non-empty texts joined by `` | `` in job id order, cut to ``max_chars``.

    Only the first ``max_chars`` texts of a run (each cut to ``max_chars``) can
    reach the cut, so each run ships at most that many rows; the limit is applied
    per task before the shuffle.
    """
    texts = norm_jobs.where(F.col("error_text").isNotNull() & (F.col("error_text") != "")).select(
        "pipeline_id", "job_id", F.substring("error_text", 1, max_chars).alias("t"))
    order = Window.partitionBy("pipeline_id").orderBy("job_id")
    head = texts.withColumn("_rk", F.row_number().over(order)).where(F.col("_rk") <= max_chars)
    joined = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("job_id", "t"))), lambda e: e["t"]),
        ERROR_SEPARATOR)
    return head.groupBy("pipeline_id").agg(F.substring(joined, 1, max_chars).alias("error_text"))


def _job_rollup(norm_jobs: DataFrame) -> DataFrame:
    """Per run: stage map, total duration, job count, non-success count, max retries."""
    per_stage = norm_jobs.groupBy("pipeline_id", "stage").agg(
        F.sum("duration_sec").alias("d"),
        F.count(F.lit(1)).alias("n"),
        F.sum(_not_success()).alias("bad"),
        F.max("retries").alias("mr"))
    return per_stage.groupBy("pipeline_id").agg(
        F.map_from_entries(F.collect_list(F.struct("stage", "d"))).alias("stage_durations"),
        F.sum("d").alias("dur_total"),
        F.sum("n").alias("job_count"),
        F.sum("bad").alias("bad_count"),
        F.max("mr").alias("max_retries"))


def latest_runs(runs: DataFrame, columns: list[str]) -> DataFrame:
    cols = list(dict.fromkeys(["id", "fetched_at"] + columns))
    return latest_per_key(runs.select(*cols))


def build_run_table(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """The wide per-run table; runs without jobs are kept, jobs of unknown runs ignored."""
    norm = normalize_jobs(jobs)
    rollup = _job_rollup(norm)
    errors = run_error_text(norm)
    base = latest_runs(runs, ["project_id", "status", "web_url", "updated_at", "created_at", "finished_at"])
    table = (base.withColumnRenamed("id", "run_id")
             .join(rollup.withColumnRenamed("pipeline_id", "run_id"), "run_id", "left")
             .join(errors.withColumnRenamed("pipeline_id", "run_id"), "run_id", "left"))
    stages = F.coalesce("stage_durations", empty_stages())
    return table.select(
        "run_id", "project_id", "status", "web_url",
        F.coalesce("updated_at", "created_at", "finished_at").alias("ts"),
        stages.alias("stage_durations"),
        F.coalesce(F.try_element_at(stages, F.lit("build")), F.lit(0.0)).alias("stage_build"),
        F.coalesce(F.try_element_at(stages, F.lit("test")), F.lit(0.0)).alias("stage_test"),
        F.coalesce(F.try_element_at(stages, F.lit("deploy")), F.lit(0.0)).alias("stage_deploy"),
        F.coalesce("dur_total", F.lit(0.0)).alias("dur_total"),
        safe_ratio(F.col("bad_count"), F.col("job_count")).alias("fail_rate"),
        F.coalesce(F.col("max_retries"), F.lit(0)).cast("int").alias("max_retries"),
        "error_text")


# Stage buckets by lower-cased stage name, first match wins; other stages count
# only in the total.
STAGE_BUCKETS = (
    ("build", ("build", "pre")),
    ("test", ("test",)),
    ("deploy", ("deploy", "release")),
)


def stage_bucket(stage: str | F.Column = "stage") -> F.Column:
    s = F.lower(F.col(stage) if isinstance(stage, str) else stage)
    expr = None
    for bucket, words in STAGE_BUCKETS:
        cond = None
        for w in words:
            c = s.contains(w)
            cond = c if cond is None else cond | c
        expr = F.when(cond, bucket) if expr is None else expr.when(cond, bucket)
    return expr


def run_bucket_metrics(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per run: job and failure counts, build/test/deploy bucket durations, success flag."""
    base = latest_runs(runs, ["status"])
    latest = latest_per_key(job_view(jobs, ["id", "fetched_at", "pipeline", "pipeline_id", "stage",
                                            "status", "duration", "retry"]))
    rows = latest.select(
        run_id().alias("run_id"), stage_bucket("stage").alias("bucket"),
        F.coalesce(finite("duration"), F.lit(0.0)).alias("d"),
        F.col("status").isin("failed", "canceled").alias("is_failed"),
        F.coalesce(F.col("retry"), F.lit(0)).alias("retry")).where(F.col("run_id").isNotNull())
    agg = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_if(F.col("is_failed")).alias("failed_count"),
        F.max("retry").alias("max_retries"),
        *[F.sum(F.when(F.col("bucket") == b, F.col("d")).otherwise(0.0)).alias(f"stage_{b}")
          for b, _ in STAGE_BUCKETS],
        F.sum("d").alias("dur_total"))
    out = base.withColumnRenamed("id", "run_id").join(agg, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"),
        F.coalesce("failed_count", F.lit(0)).cast("bigint").alias("failed_count"),
        safe_ratio(F.col("failed_count"), F.col("job_count")).alias("fail_rate"),
        F.coalesce("max_retries", F.lit(0)).cast("int").alias("max_retries"),
        *[F.coalesce(f"stage_{b}", F.lit(0.0)).alias(f"stage_{b}") for b, _ in STAGE_BUCKETS],
        F.coalesce("dur_total", F.lit(0.0)).alias("dur_total"),
        F.coalesce(F.col("status") == "success", F.lit(False)).alias("is_successful"))
