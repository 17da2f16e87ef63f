"""Statistics and rule-based anomaly lists over the per-run table.

All statistics are aggregations over the run table, optionally grouped (for
example by ``project_id``), so every project is reported in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import safe_ratio
from runlens.functions.quantiles import with_quantiles

RUN_FEATURES = ["dur_total", "stage_build", "stage_test", "stage_deploy", "fail_rate", "max_retries"]
DURATION_METRICS = ["stage_build", "stage_test", "stage_deploy", "dur_total"]

# Health of the success share, in percent: good from 80, warning from 60.
HEALTH_GOOD_PCT = 80.0
HEALTH_WARNING_PCT = 60.0


def with_scalar_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, no shuffle)."""
    return df.crossJoin(F.broadcast(one_row))


def long_format(table: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                name: str = "metric", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows as doubles, dropping nulls."""
    cast = table.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(keep), list(columns), name, value).where(F.col(value).isNotNull())


def describe_metrics(table: DataFrame, columns: Sequence[str] = RUN_FEATURES,
                     by: Sequence[str] = ()) -> DataFrame:
    """Mean, median, sample std, p50..p99, min, max and count per metric (and group)."""
    cols = [c for c in columns if c in table.columns]
    rows = long_format(table, cols, keep=by)
    agg = rows.groupBy(*by, "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count(F.lit(1)).alias("count"))
    agg = with_quantiles(agg, rows, "value", [0.5, 0.75, 0.9, 0.95, 0.99], by=[*by, "metric"])
    return agg.select(
        *by, "metric", "mean", F.col("_p")[0].alias("median"), "std",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p75"), F.col("_p")[2].alias("p90"),
        F.col("_p")[3].alias("p95"), F.col("_p")[4].alias("p99"), "min", "max", "count")


def stage_profile(table: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Mean, median and p95 of each stage's duration over all runs, 0 where a run lacks it.

    The zeros are not materialised. Over N runs, a stage present in m of them
    has N - m padding zeros; a rank in that padded order maps to a rank among
    the m present values (negatives come before the zeros, positives after),
    whose values come from ``values_at_ranks``, so no task holds a stage's runs.
    """
    from runlens.functions.quantiles import BRACKET_ACCURACY, values_at_ranks

    probs = [0.5, 0.95]
    present = table.select(F.explode("stage_durations").alias("stage", "value")).select(
        "stage", F.col("value").cast("double").alias("value"))
    total = table.agg(F.count(F.lit(1)).alias("n_runs"))
    per_stage = with_scalar_row(present.groupBy("stage").agg(
        F.count(F.lit(1)).alias("m"), F.sum("value").alias("total"),
        F.count_if(F.col("value") < 0).alias("neg"), F.count_if(F.col("value") == 0).alias("zeros")), total)
    pad = F.col("n_runs") - F.col("m")
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("n_runs") - 1) * F.lit(p)
        for side, rank in (("lo", F.floor(pos) + 1), ("hi", F.ceil(pos) + 1)):
            present_rank = (F.when(rank <= F.col("neg"), rank)
                            .when(rank <= F.col("neg") + F.col("zeros") + pad, F.lit(None))
                            .otherwise(rank - pad))
            targets.append(F.struct(F.lit(f"{i}{side}").alias("_t"), present_rank.alias("_rank")))
    wanted = per_stage.select("stage", F.explode(F.array(*targets)).alias("x")).select("stage", "x.*")
    found = values_at_ranks(present, "value", wanted.where(F.col("_rank").isNotNull()), ["stage"],
                            accuracy=accuracy or BRACKET_ACCURACY)
    values = wanted.join(found, ["stage", "_t"], "left").select(
        "stage", "_t", F.coalesce("_value", F.lit(0.0)).alias("_value"))
    pivot = values.groupBy("stage").agg(*[F.max(F.when(F.col("_t") == t, F.col("_value"))).alias(f"v{t}")
                                          for i in range(len(probs)) for t in (f"{i}lo", f"{i}hi")])
    out = per_stage.join(pivot, "stage")
    cols = []
    for i, p in enumerate(probs):
        pos = (F.col("n_runs") - 1) * F.lit(p)
        lower, higher = F.floor(pos), F.ceil(pos)
        lo_v, hi_v = F.col(f"v{i}lo"), F.col(f"v{i}hi")
        cols.append(F.when(lower == higher, lo_v).otherwise((higher - pos) * lo_v + (pos - lower) * hi_v))
    return out.select("stage", (F.col("total") / F.col("n_runs")).alias("mean"),
                      cols[0].alias("median"), cols[1].alias("p95"))


def duration_profile(table: DataFrame) -> DataFrame:
    """p50, p75, p90 and p95 of total duration; long tail when p95 > 2 x p50."""
    agg = with_quantiles(table.agg(F.count(F.lit(1)).alias("_n")), table, "dur_total", [0.5, 0.75, 0.9, 0.95])
    p = F.col("_p")
    return agg.select(p[0].alias("p50"), p[1].alias("p75"), p[2].alias("p90"), p[3].alias("p95"),
                      (p[3] > 2 * p[0]).alias("long_tail"))


def retry_profile(table: DataFrame, high_share: float = 0.10) -> DataFrame:
    """Total retries, runs with a retry and their share, flagged above ``high_share``."""
    agg = table.agg(
        F.coalesce(F.sum("max_retries"), F.lit(0)).cast("bigint").alias("total_retries"),
        F.count_if(F.col("max_retries") > 0).alias("runs_with_retry"),
        F.count(F.lit(1)).alias("_n"))
    share = safe_ratio(F.col("runs_with_retry"), F.col("_n"))
    return agg.select("total_retries", "runs_with_retry", share.alias("retry_share"),
                      (share > high_share).alias("high_retry"),
                      (F.col("total_retries") > 0).alias("shown"))


def stability_profile(table: DataFrame, unstable_above: float = 0.5) -> DataFrame:
    """Runs without failing jobs, and runs where more than half the jobs did not succeed."""
    agg = table.agg(
        F.count_if(F.col("fail_rate") == 0).alias("stable_runs"),
        F.count_if(F.col("fail_rate") > unstable_above).alias("unstable_runs"),
        F.count(F.lit(1)).alias("_n"))
    return agg.select(
        "stable_runs", safe_ratio(F.col("stable_runs"), F.col("_n")).alias("stable_share"),
        "unstable_runs", safe_ratio(F.col("unstable_runs"), F.col("_n")).alias("unstable_share"))


def health(success_pct: F.Column) -> F.Column:
    return (F.when(success_pct >= HEALTH_GOOD_PCT, "good")
            .when(success_pct >= HEALTH_WARNING_PCT, "warning").otherwise("alert"))


def run_summary(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Totals, success share, duration centre and spread, mean retries and health."""
    agg = table.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.avg("dur_total").alias("mean_duration"),
        F.avg(F.col("max_retries").cast("double")).alias("mean_retries"))
    agg = with_quantiles(agg, table, "dur_total", [0.5, 0.95], by=by)
    pct = safe_ratio(100.0 * F.col("succeeded"), F.col("total_runs"))
    return agg.select(
        *by, "total_runs", "succeeded", "failed", pct.alias("success_pct"), "mean_duration",
        F.col("_p")[0].alias("median_duration"), F.col("_p")[1].alias("p95_duration"),
        "mean_retries", health(pct).alias("health"))


def iqr_outliers(table: DataFrame, metrics: Sequence[str] = DURATION_METRICS, k: float = 1.5) -> DataFrame:
    """Runs whose value lies strictly outside q1 - k*iqr .. q3 + k*iqr, per metric."""
    rows = long_format(table, metrics, keep=["run_id"])
    quartiles = with_quantiles(rows.select("metric").distinct(), rows, "value", [0.25, 0.75], by=["metric"],
                               out="_q")
    fences = quartiles.select(
        "metric",
        (F.col("_q")[0] - k * (F.col("_q")[1] - F.col("_q")[0])).alias("lower"),
        (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("upper"))
    # One row per metric: a bounded broadcast.
    marked = rows.join(F.broadcast(fences), "metric").withColumn(
        "side", F.when(F.col("value") < F.col("lower"), "low")
        .when(F.col("value") > F.col("upper"), "high"))
    return marked.where(F.col("side").isNotNull()).select(
        "run_id", "metric", "value", "lower", "upper", "side")


def slow_runs(table: DataFrame, limit: int = 10) -> DataFrame:
    """Runs above the 90th percentile of total duration, reported against the median."""
    cut = with_quantiles(table.agg(F.count(F.lit(1)).alias("_n")), table, "dur_total", [0.9, 0.5]).select(
        F.col("_p")[0].alias("p90"), F.col("_p")[1].alias("median"))
    slow = with_scalar_row(table.select("run_id", "dur_total"), cut).where(F.col("dur_total") > F.col("p90"))
    return slow.orderBy("run_id").limit(limit).select(
        "run_id", "dur_total", "p90", "median", F.lit(False).alias("critical"))


def high_failure_runs(table: DataFrame, above: float = 0.2, limit: int = 10) -> DataFrame:
    """Runs where more than ``above`` of the jobs did not succeed; critical."""
    return (table.where(F.col("fail_rate") > above).orderBy("run_id").limit(limit)
            .select("run_id", "fail_rate", F.lit(True).alias("critical")))


def rule_anomalies(table: DataFrame, limit: int = 10, fail_above: float = 0.2) -> DataFrame:
    """Slow runs and high-failure runs in one list; a run found by both appears twice."""
    slow = slow_runs(table, limit).select(
        F.lit("slow").alias("kind"), "run_id", F.col("dur_total").alias("value"),
        F.col("p90").alias("threshold"), "critical")
    failing = high_failure_runs(table, fail_above, limit).select(
        F.lit("high_failure").alias("kind"), "run_id", F.col("fail_rate").alias("value"),
        F.lit(fail_above).alias("threshold"), "critical")
    return slow.unionByName(failing)


def fastest_runs(table: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` successful runs with the smallest total duration (ties by run id)."""
    return (table.where(F.col("status") == "success").orderBy("dur_total", "run_id").limit(k)
            .select("run_id", "dur_total", "web_url"))
