"""Reports that follow failures, durations and model inputs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import safe_ratio, utc_day
from runlens.functions.quantiles import grouped_exact_quantiles
from runlens.functions.text import UNKNOWN_CATEGORY, classify_error
from runlens.operators.features import FEATURES, expand_features, feature_window
from runlens.operators.runs import stage_bucket


def _greatest_per_id(rows: DataFrame, *columns) -> DataFrame:
    """Per ``id``, the row that is greatest in the given columns, in their order, nulls lowest."""
    return rows.groupBy("id").agg(F.max(F.struct(*columns)).alias("_row")).select("id", "_row.*")


def stage_duration_trend(jobs: DataFrame) -> DataFrame:
    """Median and p95 job duration per project, stage bucket and week, and the change from the week before.

    Weeks start on Monday, UTC. A week without jobs leaves the next one without a change.
    """
    duration = F.when(~F.isnan("duration"), F.col("duration")).alias("duration")
    latest = _greatest_per_id(jobs, "fetched_at", duration, "stage", "created_at", "project_id")
    day = utc_day("created_at")
    keys = ["project_id", "bucket", "week"]
    rows = latest.select("project_id", stage_bucket().alias("bucket"), F.date_sub(day, F.weekday(day)).alias("week"),
                         "duration").where("bucket is not null")
    weeks = grouped_exact_quantiles(rows, "duration", [0.5, 0.95], by=keys).select(
        *keys, F.col("n").alias("jobs"), F.col("quantiles")[0].alias("p50"), F.col("quantiles")[1].alias("p95"))
    before = Window.partitionBy("project_id", "bucket").orderBy("week")
    follows = F.lag("week").over(before) == F.date_sub("week", 7)
    return weeks.select("*", *[F.when(follows, F.col(p) - F.lag(p).over(before)).alias(f"{p}_change")
                               for p in ("p50", "p95")])


def retry_effectiveness(attempts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job name, how many retried jobs there are and how many succeeded in their last attempt."""
    final = attempts.groupBy(F.col("job_id").alias("id")).agg(F.max(F.struct("attempt", "status")).alias("last"))
    names = _greatest_per_id(jobs, "fetched_at", "name").where("name is not null")
    retried = final.where("last.attempt > 1").join(names, "id")
    counts = retried.groupBy(F.col("name").alias("job_name")).agg(
        F.count("*").alias("retried_jobs"), F.count_if(F.col("last.status") == "success").alias("recovered_jobs"))
    return counts.withColumn("recovered_share", safe_ratio(F.col("recovered_jobs"), F.col("retried_jobs")))


def runner_failure_rates(jobs: DataFrame) -> DataFrame:
    """Per runner: jobs, finished builds, failures and the commonest known failure category."""
    latest = _greatest_per_id(jobs, "fetched_at", F.col("runner.id").alias("runner_id"), "status", "failure_reason")
    category = F.when(F.col("status") == "failed", classify_error("failure_reason")).alias("category")
    per_category = latest.where("runner_id is not null").select("runner_id", "status", category).groupBy(
        "runner_id", "category").agg(F.count("*").alias("jobs"), F.count_if(F.col("status") == "success").alias("passed"),
                                     F.count_if(F.col("status") == "failed").alias("fails"))
    # At most one row per category, so the second aggregation is small. Of equal counts, the first name wins.
    known = F.when(F.col("category") != UNKNOWN_CATEGORY, F.struct((-F.col("fails")).alias("n"), "category"))
    totals = per_category.groupBy("runner_id").agg(
        F.sum("jobs").alias("jobs"), F.sum(F.col("passed") + F.col("fails")).alias("builds"),
        F.sum("fails").alias("fails"), F.min(known).alias("top"))
    names = jobs.where("runner.id is not null").groupBy(F.col("runner.id").alias("runner_id")).agg(
        F.max("runner.description").alias("description"))
    return totals.join(names, "runner_id").select(
        "runner_id", "description", "jobs", "builds", "fails", safe_ratio(F.col("fails"), F.col("builds")).alias("fail_share"),
        F.col("top.category").alias("top_category"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_category_fails"))


def failure_signatures(jobs: DataFrame) -> DataFrame:
    """Failure texts per project, grouped when they differ only in numbers, case or white space."""
    latest = _greatest_per_id(jobs, "fetched_at", "status", "failure_reason", "name", "created_at", "project_id")
    text = F.regexp_replace(F.lower("failure_reason"), "[0-9]+", "#")
    signature = F.trim(F.regexp_replace(text, "[ \\t\\n\\r]+", " ")).alias("signature")
    return latest.where("status = 'failed' and failure_reason is not null").groupBy("project_id", signature).agg(
        F.count("*").alias("jobs"), F.count_distinct("failure_reason").alias("texts"),
        F.count_distinct("name").alias("job_names"), F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"))


def branch_outages(runs: DataFrame, projects: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs on a project's default branch, and the success that ended it.

    The number of successes before a run names its series. It is counted within each day and
    added to the total of the days before, so no task sorts all runs of a project.
    """
    latest = _greatest_per_id(runs, "fetched_at", "status", "created_at", "project_id", "ref")
    default = projects.select("project_id", F.col("default_branch").alias("ref"))
    passed = F.col("status") == "success"
    runs = latest.where(F.col("status").isin("success", "failed")).join(default, ["project_id", "ref"]).select(
        "project_id", "id", "created_at", passed.alias("passed"), utc_day("created_at").alias("day"))
    earlier_days = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("project_id", "day").agg(F.count_if("passed").alias("n")).select(
        "project_id", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("_days_before"))
    earlier_runs = Window.partitionBy("project_id", "day").orderBy("created_at", "id").rowsBetween(
        Window.unboundedPreceding, -1)
    counted = runs.withColumn("_before", F.coalesce(F.count_if("passed").over(earlier_runs), F.lit(0)))
    series = counted.join(days, ["project_id", "day"]).groupBy(
        "project_id", (F.col("_before") + F.col("_days_before")).alias("series"))
    run = F.struct("created_at", "id")
    found = series.agg(F.min(F.when(~F.col("passed"), run)).alias("first"), F.count_if(~F.col("passed")).alias("failed_runs"),
                       F.min(F.when(F.col("passed"), run)).alias("fixed")).where("failed_runs > 0")
    micros = F.unix_micros("fixed.created_at") - F.unix_micros("first.created_at")
    return found.select(
        "project_id", F.col("first.id").alias("first_run_id"), F.col("first.created_at").alias("started_at"), "failed_runs",
        F.col("fixed.id").alias("fixed_run_id"), F.col("fixed.created_at").alias("recovered_at"),
        F.floor(micros / 1_000_000).alias("down_seconds"))


def feature_drift(features: DataFrame, online: DataFrame, registry: DataFrame) -> DataFrame:
    """Per feature, how far its mean online lies from the current model's training rows, in their deviations."""
    model = registry.where("is_current").orderBy(F.desc("model_version")).select(
        "model_version", "training_window_start", "training_window_end").first()
    version, start, end = model or (None, None, None)
    trained = expand_features(feature_window(features, start, end), keep=[]).agg(
        F.count("*").alias("train_rows"), *[F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("std")).alias(f"_t_{f}")
                                            for f in FEATURES])
    served = expand_features(online, keep=[]).agg(F.count("*").alias("online_rows"), *[F.avg(f).alias(f"_o_{f}") for f in FEATURES])
    rows = trained.crossJoin(served).select("train_rows", "online_rows", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_t_{f}.mean").alias("train_mean"), F.col(f"_t_{f}.std").alias("train_std"),
                 F.col(f"_o_{f}").alias("online_mean")) for f in FEATURES])).alias("f"))
    spread = F.when(F.col("f.train_std") == 0, 1.0).otherwise(F.col("f.train_std"))
    return rows.where(F.lit(model is not None)).select(
        "f.feature", F.lit(version).cast("int").alias("model_version"), "train_rows", "online_rows", "f.train_mean",
        "f.train_std", "f.online_mean", ((F.col("f.online_mean") - F.col("f.train_mean")) / spread).alias("shift"))
