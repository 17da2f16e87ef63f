"""Bracketed exact percentiles equal Spark's percentile, including duplicates, tiny and lopsided groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.functions.quantiles import exact_percentiles, grouped_exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1.0]


def _compare(df, by, accuracy):
    got = grouped_exact_quantiles(df, "v", PROBS, by=by, accuracy=accuracy)
    want = df.where(F.col("v").isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"), exact_percentiles("v", PROBS).alias("want"))
    joined = (got.join(want, by, "full") if by else got.crossJoin(want)).collect()
    assert joined
    for r in joined:
        assert r["quantiles"] is not None and r["want"] is not None
        assert np.allclose(r["quantiles"], r["want"], rtol=0, atol=1e-9), (r["quantiles"], r["want"])


@pytest.mark.parametrize("accuracy", [50, 100_000])
def test_grouped_matches_spark(spark, accuracy):
    rng = np.random.default_rng(5)
    rows = [("hot", float(x)) for x in rng.integers(0, 30, 3000)]          # a third: heavy duplicates
    rows += [("cold", float(x)) for x in rng.normal(100, 20, 2000)]
    rows += [("one", 7.5), ("two", 1.0), ("two", 3.0), ("nulls", None), ("nulls", 2.0)]
    rows += [("const", 4.0)] * 500
    df = spark.createDataFrame(rows, "g string, v double")
    _compare(df, ["g"], accuracy)


def test_global_matches_spark(spark):
    rng = np.random.default_rng(9)
    df = spark.createDataFrame([(float(x),) for x in rng.exponential(3.0, 4000)] + [(None,)], "v double")
    _compare(df, [], 200)


@pytest.mark.parametrize("accuracy", [40, 100_000])
def test_stage_profile_with_padding_matches_materialised_zeros(spark, accuracy):
    from runlens.operators.stats import stage_profile
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        stages = {}
        if i % 3:
            stages["build"] = float(rng.integers(0, 5))
        if i % 5 == 0:
            stages["test"] = float(rng.normal(10, 3))
        if i % 7 == 0:
            stages["odd"] = float(rng.normal(0, 1))  # negative and positive values
        rows.append((i, stages))
    table = spark.createDataFrame(rows, "run_id long, stage_durations map<string,double>")
    got = {r["stage"]: r for r in stage_profile(table, accuracy=accuracy).collect()}
    for stage in ("build", "test", "odd"):
        full = np.array([r[1].get(stage, 0.0) for r in rows])
        assert abs(got[stage]["mean"] - full.mean()) < 1e-9
        assert abs(got[stage]["median"] - np.quantile(full, 0.5)) < 1e-9
        assert abs(got[stage]["p95"] - np.quantile(full, 0.95)) < 1e-9


def test_missed_bracket_raises_an_error(spark, monkeypatch):
    beyond = lambda value, probs, accuracy: F.transform(probs, lambda _: F.max(value) * 0 + 1e9)
    monkeypatch.setattr(F, "percentile_approx", beyond)
    df = spark.createDataFrame([(float(i),) for i in range(10)], "v double")
    with pytest.raises(Exception, match="missed its rank"):
        grouped_exact_quantiles(df, "v", [0.1, 0.9]).collect()
