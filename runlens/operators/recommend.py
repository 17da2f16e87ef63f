"""Recommendations for anomalous runs.

Runs flagged by an isolation forest get a pattern (first matching rule over
which features are elevated), the feature that deviates most, an estimated
saving against the median, a confidence level, advice text, a CI snippet and
structured evidence. Thresholds are learned over all runs; they form one small
row that is broadcast, so the per-run work is map-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.quantiles import with_quantiles
from runlens.operators import clusters, forest
from runlens.operators.stats import long_format
from runlens.session import materialize

REC_FEATURES = ["dur_total", "stage_build", "stage_test", "stage_deploy", "fail_rate"]
THRESHOLD_PCTS = [0.5, 0.75, 0.9, 0.95, 0.99]

# Levels by strict comparison with learned percentiles, highest first.
LEVELS = (("EXTREME", "p99"), ("VERY_HIGH", "p95"), ("HIGH", "p90"), ("MEDIUM_HIGH", "p75"))
ELEVATED_LEVELS = ("HIGH", "VERY_HIGH", "EXTREME")

# Optimisation patterns, first match wins: (pattern, action, category, likely cause).
PATTERNS = (
    ("slow_build_stable", "cache", "Build", "dependencies"),
    ("slow_build_unstable", "resources", "Infrastructure", "too few resources"),
    ("slow_tests", "parallel", "Test", "sequential execution"),
    ("high_failure", "retry", "Reliability", "flakiness"),
    ("generic", "review", "General", "unknown"),
)

# Confidence from the main feature's |z|: high above 2.5, medium above 2.
CONFIDENCE_HIGH_Z = 2.5
CONFIDENCE_MEDIUM_Z = 2.0

# CI configuration snippets per action, as keys to add to the job (comments only where
# there is nothing to configure).
ADVICE_YAML = {
    "cache": "# Cache dependencies per branch\ncache:\n  key: ${CI_COMMIT_REF_SLUG}\n  paths:\n    - node_modules/\n",
    "parallel": "# Split the test job into shards\nparallel: 3\n",
    "retry": "# Retry on infrastructure failures\nretry:\n  max: 2\n  when:\n"
             "    - runner_system_failure\n    - stuck_or_timeout_failure\n",
    "resources": "# Move the build to a runner with more CPU and memory\n",
    "review": "# Review the pipeline configuration\n",
}
ADVICE_TEXT = {
    "cache": ("Cache dependencies between runs",
              "The build stage is slow while the run is stable, which points at repeated dependency downloads."),
    "resources": ("Give the build more resources",
                  "The build stage is slow and jobs fail often, which points at an undersized runner."),
    "parallel": ("Run tests in parallel",
                 "The test stage is slow, which points at tests running one after another."),
    "retry": ("Retry jobs on infrastructure failures",
              "The failure share is high, which points at flaky jobs or runners."),
    "review": ("Review the pipeline configuration",
               "No single stage explains the anomaly; compare this run with typical runs."),
}


def learn_thresholds(table: DataFrame, features: list[str] = REC_FEATURES) -> DataFrame:
    """Per feature over all runs (nulls as 0): p50..p99, mean and sample std."""
    filled = table.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    rows = long_format(filled, features, name="feature")
    agg = rows.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    agg = with_quantiles(agg, rows, "value", THRESHOLD_PCTS, by=["feature"])
    return agg.select("feature", *[F.col("_p")[i].alias(f"p{int(round(p * 100))}")
                                   for i, p in enumerate(THRESHOLD_PCTS)], "mean", "std")


def _threshold_row(thresholds: DataFrame, features: list[str]) -> DataFrame:
    """Thresholds pivoted into one row of structs, one per feature (bounded, broadcast)."""
    cols = [c for c in thresholds.columns if c != "feature"]
    return thresholds.groupBy().agg(*[
        F.max(F.when(F.col("feature") == f, F.struct(*cols))).alias(f"_t_{f}") for f in features])


def level_of(value: F.Column, t: F.Column) -> F.Column:
    expr = None
    for name, pct in LEVELS:
        cond = value > t[pct]
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("NORMAL")


def z_of(value: F.Column, t: F.Column) -> F.Column:
    return F.when(t["std"] > 0, (value - t["mean"]) / t["std"]).otherwise(F.lit(0.0))


def with_context(table: DataFrame, thresholds: DataFrame, features: list[str] = REC_FEATURES,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Per run, wide: the columns to ``keep`` and a struct per feature with value, level, z, elevated and p50."""
    base = table.select("run_id", *keep, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])
    joined = base.crossJoin(F.broadcast(_threshold_row(thresholds, features)))
    ctx = []
    for f in features:
        t = F.col(f"_t_{f}")
        level = level_of(F.col(f), t)
        ctx.append(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), level.alias("level"),
                            z_of(F.col(f), t).alias("z"), level.isin(*ELEVATED_LEVELS).alias("elevated"),
                            t["p50"].alias("p50")).alias(f"_c_{f}"))
    return joined.select("run_id", *keep, *ctx)


def feature_context(table: DataFrame, thresholds: DataFrame, features: list[str] = REC_FEATURES) -> DataFrame:
    """One row per run and feature: value, level, z and whether it is elevated."""
    wide = with_context(table, thresholds, features)
    rows = wide.select("run_id", F.explode(F.array(*[F.col(f"_c_{f}") for f in features])).alias("c"))
    return rows.select("run_id", "c.feature", "c.value", "c.level", "c.z", "c.elevated")


def _elevated(features: list[str], name: str) -> F.Column:
    # An absent feature is neither elevated nor not elevated.
    return F.col(f"_c_{name}.elevated") if name in features else F.lit(None).cast("boolean")


def pattern_columns(features: list[str] = REC_FEATURES) -> list[F.Column]:
    b, t, f = (_elevated(features, n) for n in ("stage_build", "stage_test", "fail_rate"))
    conds = [b & ~f, b & f, t, f, F.lit(True)]
    out = []
    for i, field in enumerate(("pattern", "action", "category", "cause")):
        expr = None
        for cond, row in zip(conds, PATTERNS):
            c = F.coalesce(cond, F.lit(False))
            expr = F.when(c, row[i]) if expr is None else expr.when(c, row[i])
        out.append(expr.alias(field))
    return out


def gain_columns(features: list[str] = REC_FEATURES) -> list[F.Column]:
    """Main feature (largest |z|, first in order on ties), its z, gain, gain %, confidence, unit."""
    items = F.array(*[F.struct(F.col(f"_c_{f}.feature").alias("feature"), F.abs(F.col(f"_c_{f}.z")).alias("a"),
                               F.col(f"_c_{f}.z").alias("z"), F.col(f"_c_{f}.value").alias("value"),
                               F.col(f"_c_{f}.p50").alias("p50")) for f in features])
    main = F.aggregate(F.slice(items, 2, len(features)), items[0],
                       lambda acc, x: F.when(x["a"] > acc["a"], x).otherwise(acc))
    gain = F.greatest(main["value"] - main["p50"], F.lit(0.0))
    return [
        main["feature"].alias("main_feature"), main["z"].alias("z"), gain.alias("gain"),
        F.when(main["value"] != 0, 100.0 * gain / main["value"]).otherwise(F.lit(0.0)).alias("gain_pct"),
        F.when(main["a"] > CONFIDENCE_HIGH_Z, "high").when(main["a"] > CONFIDENCE_MEDIUM_Z, "medium")
        .otherwise("low").alias("confidence"),
        F.when(main["feature"] == "fail_rate", "ratio").otherwise("seconds").alias("gain_unit"),
    ]


def match_pattern(table: DataFrame, thresholds: DataFrame) -> DataFrame:
    return with_context(table, thresholds).select("run_id", *pattern_columns())


def estimate_gain(table: DataFrame, thresholds: DataFrame) -> DataFrame:
    return with_context(table, thresholds).select("run_id", *gain_columns())


def _lookup(mapping: dict, key: F.Column, pick=lambda v: v) -> F.Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(pick(v))) if expr is None else expr.when(key == k, F.lit(pick(v)))
    return expr


def advice_columns(features: list[str] = REC_FEATURES) -> list[F.Column]:
    """Advice text, reason, CI snippet and JSON evidence, from pattern and gain columns."""
    levels = F.struct(*[F.col(f"_c_{f}.level").alias(f) for f in features])
    main_level = F.element_at(F.map_from_arrays(
        F.array(*[F.lit(f) for f in features]), F.array(*[F.col(f"_c_{f}.level") for f in features])),
        F.col("main_feature"))
    evidence = F.to_json(F.struct(
        F.col("pattern"), F.col("main_feature"), F.col("z"), main_level.alias("level"),
        F.col("cluster"), levels.alias("levels")))
    return [
        _lookup(ADVICE_TEXT, F.col("action"), lambda v: v[0]).alias("action_text"),
        _lookup(ADVICE_TEXT, F.col("action"), lambda v: v[1]).alias("reason"),
        _lookup(ADVICE_YAML, F.col("action")).alias("yaml"),
        evidence.alias("evidence"),
    ]


def attach_advice(table: DataFrame, thresholds: DataFrame, cluster_labels: DataFrame) -> DataFrame:
    """Per run: pattern, advice text and reason, CI snippet and evidence."""
    wide = with_context(table, thresholds).join(cluster_labels, "run_id", "left")
    step = wide.select("*", *pattern_columns(), *gain_columns())
    return step.select("run_id", "pattern", *advice_columns())


MIN_RUNS = 10


def recommend(table: DataFrame, trees: int = 100, contamination: float = 0.1, seed: int = 42,
              with_advice: bool = False) -> DataFrame:
    """One row per run flagged by the forest, with pattern, action, main feature and gain.

    Empty below ``MIN_RUNS`` runs. The forest, k-means and thresholds all use
    the five features unscaled, nulls as 0.
    """
    base = table.select("run_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                    for c in REC_FEATURES])
    n = base.count()
    out_cols = ["run_id", "score", "cluster", "pattern", "category", "action", "main_feature", "gain",
                "gain_pct", "confidence"]
    if n < MIN_RUNS:
        empty = base.sparkSession.createDataFrame(
            [], "run_id bigint, score double, cluster int, pattern string, category string, action string, "
                "main_feature string, gain double, gain_pct double, confidence string")
        if with_advice:
            for c, t in (("action_text", "string"), ("reason", "string"), ("yaml", "string"),
                         ("evidence", "string"), ("z", "double"), ("gain_unit", "string")):
                empty = empty.withColumn(c, F.lit(None).cast(t))
        return empty
    model = forest.fit(base, REC_FEATURES, ["run_id"], trees=trees, seed=seed, n=n)
    # Every row is scored once; thresholds, clusters and advice then read the stored scores.
    scored = materialize(forest.score(base, model), "scores")
    offset = forest.score_offset(scored, contamination)
    cluster = clusters.nearest_center(clusters.fit_centers(scored, seed=seed))
    flagged = scored.where(F.col("score") < F.lit(offset)).withColumn("cluster", cluster)
    wide = with_context(flagged, learn_thresholds(scored), keep=("score", "cluster"))
    step = wide.select("*", *pattern_columns(), *gain_columns())
    if with_advice:
        step = step.select("*", *advice_columns())
        return step.select(*out_cols, "z", "gain_unit", "action_text", "reason", "yaml", "evidence")
    return step.select(*out_cols)


def recommendation_summary(recs: DataFrame) -> DataFrame:
    """Count and total gain per category, plus a grand-total row with a null category."""
    measures = [F.count(F.lit(1)).alias("recommendations"), F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain_seconds")]
    total = recs.agg(*measures).withColumn("category", F.lit(None).cast("string"))  # one row even without recommendations
    agg = recs.groupBy("category").agg(*measures).unionByName(total)
    return agg.select("category", "recommendations", "gain_seconds",
                      (F.col("gain_seconds") / 60.0).alias("gain_minutes"))
