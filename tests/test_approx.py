"""Sketch-based jobs stay within their stated tolerances; k-means labels satisfy convergence laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from runlens.operators import clusters
from runlens.operators.records import latest_per_key, raw_jobs
from runlens.plans import report
from runlens.sources.tables import read_table
from tests.conftest import data_root


def _rank_ok(values: np.ndarray, got: float, q: float, slack: float) -> bool:
    """``got`` is a value of the group whose rank range meets ceil(q n) +- slack * n."""
    values = np.sort(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    return got in values and lo - slack * n <= target <= hi + slack * n


def test_daily_metrics_approx_ranks(spark):
    root = data_root("sf0.01")
    approx = report.daily_metrics_approx(spark, root).toPandas()
    raw = raw_jobs(read_table(spark, root, "ci_job_records"), read_table(spark, root, "ci_runs"),
                   ["project_id", "name", "created_at", "status", "duration", "retry", "failure_reason"])
    rows = raw.where(F.col("name").isNotNull() & ~F.isnan("duration") & F.col("duration").isNotNull()).select(
        "project_id", F.col("name").alias("job_name"), F.to_date("created_at").alias("day"), "duration").toPandas()
    groups = {k: g["duration"].to_numpy() for k, g in rows.groupby(["project_id", "job_name", "day"])}
    exact = report.daily_job_metrics(spark, root).toPandas().set_index(["project_id", "job_name", "day"])
    checked = 0
    for r in approx.itertuples():
        key = (r.project_id, r.job_name, r.day)
        if key not in groups:
            assert pd.isna(r.p95_duration)
            continue
        assert _rank_ok(groups[key], r.p95_duration, 0.95, 0.01)
        assert _rank_ok(groups[key], r.p99_duration, 0.99, 0.01)
        e = exact.loc[key]
        assert (r.builds, r.fails, r.max_retries) == (e.builds, e.fails, e.max_retries)
        checked += 1
    assert checked > 100


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_project_quantiles_and_activity(spark, scale):
    root = data_root(scale)
    jobs = read_table(spark, root, "ci_job_records")
    q = report.project_duration_quantiles_approx(spark, root).toPandas()
    latest = latest_per_key(jobs.select("id", "fetched_at", "project_id", "stage", "duration"))
    vals = latest.where(F.col("duration").isNotNull() & ~F.isnan("duration")).select(
        "project_id", F.coalesce("stage", F.lit("unknown")).alias("stage"), "duration").toPandas()
    groups = {k: g["duration"].to_numpy() for k, g in vals.groupby(["project_id", "stage"])}
    for r in q.itertuples():
        v = groups[(r.project_id, r.stage)]
        assert r.n == len(v)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(v, getattr(r, col), p, 0.001)
    act = report.project_activity_approx(spark, root).toPandas().set_index(["project_id", "day"])
    exact = jobs.select("project_id", F.to_date("created_at").alias("day"),
                        F.coalesce(F.col("pipeline.id"), F.col("pipeline_id")).alias("run_id"), "name",
                        F.col("user.id").alias("user_id")).groupBy("project_id", "day").agg(
        F.count("*").alias("records"), F.countDistinct("run_id").alias("runs"),
        F.countDistinct("name").alias("job_names"), F.countDistinct("user_id").alias("users")).toPandas()
    for r in exact.itertuples():
        a = act.loc[(r.project_id, r.day)]
        assert a.records == r.records
        for c in ("runs", "job_names", "users"):
            assert abs(a[c] - getattr(r, c)) <= 0.05 * getattr(r, c)


def test_kmeans_laws(spark):
    table = report.run_table(spark, data_root("sf0.01"))
    labels = clusters.kmeans_clusters(table).toPandas()
    feats = table.select("run_id", *clusters.KMEANS_FEATURES).toPandas().merge(labels, on="run_id")
    x = feats[clusters.KMEANS_FEATURES].to_numpy()
    assert set(feats["cluster"]) <= {0, 1, 2}
    centers = np.array([x[feats["cluster"] == c].mean(axis=0) for c in sorted(set(feats["cluster"]))])
    assert list(centers[:, 0]) == sorted(centers[:, 0])
    nearest = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == feats["cluster"].to_numpy()).mean() > 0.999
