"""Feature stores: job features from daily metrics, windows, expansion and scaling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import as_date, utc_midnight

# Model features, in schema order.
FEATURES = ["dur_total", "stage_build", "stage_test", "stage_deploy", "fail_rate", "max_retries"]
# Shares of the mean daily job duration credited to each stage in job features.
STAGE_SHARES = {"stage_build": 0.4, "stage_test": 0.5, "stage_deploy": 0.1}


def build_job_features(stats: DataFrame, as_of, days: int = 30, version: int = 1) -> DataFrame:
    """One feature vector per (project, job) over the days ``[as_of - days, as_of]``.

    dur_total is the mean daily p95; stages are fixed shares of the mean daily
    average; fail_rate is fails / (builds + 1); max_retries the maximum.
    ``days = 0`` means no lower bound.
    """
    as_of = as_date(as_of)
    cond = F.col("day") <= F.lit(as_of)
    if days:
        cond &= F.col("day") >= F.lit(as_of - dt.timedelta(days=days))
    agg = stats.where(cond).groupBy("project_id", "job_name").agg(
        F.avg("p95_duration").alias("p95"), F.avg("avg_duration").alias("avg"),
        F.sum("fails").alias("fails"), F.sum("builds").alias("builds"),
        F.max("max_retries").alias("mr"))
    values = {
        "dur_total": F.col("p95"),
        **{k: share * F.col("avg") for k, share in STAGE_SHARES.items()},
        "fail_rate": F.try_divide(F.col("fails").cast("double"), F.col("builds") + 1),
        "max_retries": F.col("mr").cast("double"),
    }
    payload = F.create_map(*[x for name in FEATURES
                             for x in (F.lit(name), F.coalesce(values[name], F.lit(0.0)).cast("double"))])
    return agg.select(
        F.concat_ws(":", F.col("project_id").cast("string"), F.col("job_name")).alias("entity_key"),
        F.lit(int(version)).alias("feature_version"), payload.alias("payload"),
        F.lit(utc_midnight(as_of)).alias("event_time"))


def feature_window(features: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start 00:00 UTC <= event_time < end + 1 day; all rows if a bound is absent."""
    start, end = as_date(start), as_date(end)
    rows = features
    if start is not None and end is not None:
        rows = rows.where((F.col("event_time") >= F.lit(utc_midnight(start)))
                          & (F.col("event_time") < F.lit(utc_midnight(end + dt.timedelta(days=1)))))
    return rows


def payload_map(payload: str | F.Column = "payload") -> F.Column:
    """A payload as map<string,double>: JSON text is parsed, non-numeric values become null."""
    c = F.col(payload) if isinstance(payload, str) else payload
    kind = lambda v: F.schema_of_variant(v)
    number = lambda k, v: F.when(kind(v).isin("BIGINT", "DOUBLE") | kind(v).startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))
    return F.transform_values(F.from_json(c, "map<string,variant>"), number)


def expand_features(df: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """One double column per feature, in schema order; missing or non-numeric values are 0.

    ``payload`` may hold JSON text or a map<string,double>.
    """
    keep = ["entity_key", "feature_version"] if keep is None else keep
    m = F.col(payload) if dict(df.dtypes)[payload].startswith("map") else payload_map(payload)
    return df.select(*keep, *[
        F.coalesce(F.try_element_at(m, F.lit(name)).cast("double"), F.lit(0.0)).alias(name)
        for name in FEATURES])


def scaler_stats(df: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """Per feature: position, mean and population std (std 0 is stored as 1)."""
    agg = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns])
    rows = [F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                     F.col(f"m_{c}").alias("mean"),
                     F.when(F.col(f"s_{c}") == 0, 1.0).otherwise(F.col(f"s_{c}")).alias("std"))
            for i, c in enumerate(columns)]
    return agg.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def apply_scaler(df: DataFrame, stats: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """(x - mean) / std with stored statistics (one broadcast row of parameters)."""
    wide = stats.groupBy().agg(*[
        F.max(F.when(F.col("feature") == c, F.struct("mean", "std"))).alias(f"_s_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(wide))
    return joined.select(*[c for c in df.columns if c not in columns],
                         *[((F.col(c) - F.col(f"_s_{c}.mean")) / F.col(f"_s_{c}.std")).alias(c) for c in columns])


def standardize(df: DataFrame, columns: list[str] = FEATURES, stats: DataFrame | None = None):
    """Scale to zero mean and unit population deviation; returns (scaled, stats)."""
    stats = scaler_stats(df, columns) if stats is None else stats
    return apply_scaler(df, stats, columns), stats
