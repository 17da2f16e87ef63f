"""Isolation forest properties on rows built by the test."""

import numpy as np
from pyspark.sql import functions as F

from runlens.operators import forest


def _points(spark, n=600, outliers=6, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, size=(n, 2)))]
    rows += [(n + j, 12.0 + j, -12.0 - j) for j in range(outliers)]
    return spark.createDataFrame(rows, "id long, a double, b double")


def test_average_path_length_edges():
    c = forest.average_path_length(np.array([0, 1, 2, 256]))
    assert c[0] == 0 and c[1] == 0 and c[2] == 1
    assert abs(c[3] - (2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def test_scores_range_outliers_first_and_flag_share(spark):
    df = _points(spark)
    model = forest.fit(df, ["a", "b"], ["id"], trees=100, seed=7)
    scored = forest.score(df, model)
    offset = forest.score_offset(scored, 0.1)
    out = forest.decide(scored, offset).toPandas()
    assert ((out["score"] >= -1) & (out["score"] < 0)).all()
    planted = out[out["id"] >= 600]["score"].max()
    typical = out[out["id"] < 600]["score"].median()
    assert planted < typical
    share = out["is_anomaly"].mean()
    assert abs(share - 0.1) < 0.02


def test_same_seed_same_scores_whatever_the_partitioning(spark):
    df = _points(spark, n=300, outliers=3)
    a = forest.score(df, forest.fit(df, ["a", "b"], ["id"], trees=20, seed=1)).orderBy("id").toPandas()
    shuffled = df.repartition(7)
    b = forest.score(shuffled, forest.fit(shuffled, ["a", "b"], ["id"], trees=20, seed=1)).orderBy("id").toPandas()
    assert np.allclose(a["score"], b["score"])


def test_identical_rows_and_single_row(spark):
    same = spark.createDataFrame([(i, 1.0, 1.0) for i in range(20)], "id long, a double, b double")
    s = forest.score(same, forest.fit(same, ["a", "b"], ["id"], trees=10)).select(F.countDistinct("score")).first()
    assert s[0] == 1
    one = spark.createDataFrame([(1, 2.0, 3.0)], "id long, a double, b double")
    r = forest.score(one, forest.fit(one, ["a", "b"], ["id"], trees=5)).first()["score"]
    assert r == -1.0
