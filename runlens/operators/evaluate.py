"""Evaluation of the isolation forest on planted anomalies.

``inject_anomalies`` perturbs a seeded sample of runs in one of four ways and
labels them; the forest is fitted once on the perturbed table and scored, and
the metrics compare flags with labels. All draws come from hashes of the run id
and a seed, so the set is reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import safe_ratio
from runlens.functions.quantiles import grouped_exact_quantiles
from runlens.functions.sampling import select_smallest, uniform
from runlens.operators import forest
from runlens.session import materialize

EVAL_FEATURES = ["dur_total", "stage_build", "stage_test", "stage_deploy", "fail_rate", "max_retries"]
STAGES = ["build", "test", "deploy"]
KINDS = ["test", "build", "all", "retry"]
SWEEP_LEVELS = [0.05, 0.10, 0.15]
HIST_BINS = 30


def inject_anomalies(table: DataFrame, fraction: float = 0.15, minimum: int = 10, seed: int = 42) -> DataFrame:
    """Perturb exactly min(n, max(minimum, floor(fraction n))) seeded runs; label them.

    test/build multiply that stage by U(2, 3) (falling back to ``all`` when the
    stage is 0 or unavailable); all multiplies every available stage (else the
    total) by one U(1.5, 2); retry sets max_retries to 3-5 and fail_rate to
    U(0.4, 0.8). The total grows by the stages' increase.
    """
    base = table.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in EVAL_FEATURES])
    base = base.withColumn("max_retries", F.col("max_retries").cast("int"))
    n = base.count()
    m = min(n, max(minimum, int(fraction * n)))
    sums = base.agg(*[F.sum(f"stage_{s}").alias(s) for s in STAGES]).first()
    available = [s for s in STAGES if (sums[s] or 0) > 0]
    kinds = KINDS if available else ["all", "retry"]
    u = lambda salt: uniform(seed, salt, "run_id")
    picked = select_smallest(base.withColumn("_u", u("pick")), "_u", m, n, ["run_id"])
    drawn = picked.withColumn(
        "kind", F.when(F.col("_picked"), F.element_at(
            F.array(*[F.lit(k) for k in kinds]), (F.floor(u("kind") * len(kinds)) + 1).cast("int"))))
    # A stage kind whose stage is 0 or unavailable becomes "all".
    stage_ok = {s: (F.lit(s in available) & (F.col(f"stage_{s}") > 0)) for s in ("test", "build")}
    eff = (F.when((F.col("kind") == "test") & ~stage_ok["test"], "all")
           .when((F.col("kind") == "build") & ~stage_ok["build"], "all").otherwise(F.col("kind")))
    drawn = drawn.withColumn("_eff", eff)
    stage_factor = 2.0 + u("stage")
    all_factor = 1.5 + 0.5 * u("all")
    new = {}
    for s in STAGES:
        c = F.col(f"stage_{s}")
        f = (F.when(F.col("_eff") == s, c * stage_factor)
             .when((F.col("_eff") == "all") & F.lit(s in available), c * all_factor).otherwise(c))
        new[s] = f
    increase = sum((new[s] - F.col(f"stage_{s}")) for s in STAGES)
    total = (F.when((F.col("_eff") == "all") & F.lit(not available), F.col("dur_total") * all_factor)
             .otherwise(F.col("dur_total") + increase))
    retry = F.col("_eff") == "retry"
    return drawn.select(
        "run_id", *[new[s].alias(f"stage_{s}") for s in STAGES], total.alias("dur_total"),
        F.when(retry, 0.4 + 0.4 * u("fail")).otherwise(F.col("fail_rate")).alias("fail_rate"),
        F.when(retry, (3 + F.floor(u("retries") * 3)).cast("int")).otherwise(F.col("max_retries"))
        .alias("max_retries"),
        F.col("_picked").alias("injected"), "kind")


def score_evaluation_set(injected: DataFrame, trees: int = 200, contamination: float = 0.10,
                         seed: int = 42) -> DataFrame:
    """Fit the forest on the evaluation set, score it once, and add decision and flag."""
    model = forest.fit(injected, EVAL_FEATURES, ["run_id"], trees=trees, seed=seed)
    scored = materialize(forest.score(injected, model), "scores")
    offset = forest.score_offset(scored, contamination)
    return forest.decide(scored, offset)


def _ratios(tp, fp, tn, fn):
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(2 * tp, 2 * tp + fp + fn)
    accuracy = safe_ratio(tp + tn, tp + fp + tn + fn)
    return precision, recall, f1, accuracy


def _counts(flag: F.Column, truth: F.Column | None = None):
    truth = F.col("injected") if truth is None else truth
    return [F.count_if(flag & truth).alias("tp"), F.count_if(flag & ~truth).alias("fp"),
            F.count_if(~flag & ~truth).alias("tn"), F.count_if(~flag & truth).alias("fn")]


def confusion_metrics(scored: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Confusion counts, totals, and precision/recall/F1/accuracy rounded half-even to 3 places."""
    agg = scored.agg(*_counts(F.col(flag)))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall, f1, accuracy = _ratios(tp, fp, tn, fn)
    return agg.select("tp", "fp", "tn", "fn", (tp + fn).alias("injected"), (tp + fp).alias("detected"),
                      F.bround(precision, 3).alias("precision"), F.bround(recall, 3).alias("recall"),
                      F.bround(f1, 3).alias("f1"), F.bround(accuracy, 3).alias("accuracy"))


def contamination_sweep(scored: DataFrame, levels: list[float] = SWEEP_LEVELS) -> DataFrame:
    """Confusion metrics at several contamination levels of one fitted forest; marks the best F1."""
    cuts = grouped_exact_quantiles(scored, "score", levels, out="_q").select("_q")
    joined = scored.crossJoin(F.broadcast(cuts))
    per_level = joined.agg(*[F.struct(*_counts(F.col("score") < F.col("_q")[i])).alias(f"l{i}")
                             for i in range(len(levels))])
    rows = per_level.select(F.explode(F.array(*[
        F.struct(F.lit(float(lv)).alias("level"), F.col(f"l{i}.*")) for i, lv in enumerate(levels)])).alias("r"))
    r = rows.select("r.*")
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall, f1, accuracy = _ratios(tp, fp, tn, fn)
    out = r.select("level", "tp", "fp", "tn", "fn", (tp + fn).alias("injected"), (tp + fp).alias("detected"),
                   F.bround(precision, 3).alias("precision"), F.bround(recall, 3).alias("recall"),
                   F.bround(f1, 3).alias("f1"), F.bround(accuracy, 3).alias("accuracy"))
    best = out.agg(F.min_by("level", F.struct(-F.col("f1"), F.col("level"))).alias("_best"))
    return out.crossJoin(F.broadcast(best)).select(
        *out.columns, (F.col("level") == F.col("_best")).alias("is_best")).orderBy("level")


def class_report(scored: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    agg = scored.agg(*_counts(F.col(flag)))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))

    def cls(name, t_p, f_p, f_n, support):
        p = safe_ratio(t_p, t_p + f_p)
        r = safe_ratio(t_p, t_p + f_n)
        f = safe_ratio(2 * p * r, p + r)
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        support.cast("bigint").alias("support"))

    normal = cls("normal", tn, fn, fp, tn + fp)
    anomaly = cls("anomaly", tp, fp, fn, tp + fn)
    total = tp + fp + tn + fn
    macro = F.struct(F.lit("macro avg").alias("class"),
                     *[((normal[m] + anomaly[m]) / 2).alias(m) for m in ("precision", "recall", "f1")],
                     total.cast("bigint").alias("support"))
    weighted = F.struct(F.lit("weighted avg").alias("class"),
                        *[safe_ratio(normal[m] * normal["support"] + anomaly[m] * anomaly["support"], total)
                          .alias(m) for m in ("precision", "recall", "f1")],
                        total.cast("bigint").alias("support"))
    return agg.select(F.explode(F.array(normal, anomaly, macro, weighted)).alias("r")).select("r.*")


def score_histogram(scored: DataFrame, bins: int = HIST_BINS, value: str = "decision") -> DataFrame:
    """Equal-width bins of ``value`` over each true class's own range; the maximum falls in the last bin."""
    ranges = scored.groupBy("injected").agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    joined = scored.join(F.broadcast(ranges), "injected")
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    return joined.groupBy("injected", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def misclassified(scored: DataFrame, k: int = 5, flag: str = "is_anomaly") -> DataFrame:
    """False positives and negatives: the first ``k`` by run id per side, with the side's total."""
    side = (F.when(F.col(flag) & ~F.col("injected"), "false_positive")
            .when(~F.col(flag) & F.col("injected"), "false_negative"))
    rows = scored.select(side.alias("side"), "run_id", "dur_total", "decision", "kind").where(F.col("side").isNotNull())
    order = Window.partitionBy("side").orderBy("run_id")
    totals = rows.groupBy("side").agg(F.count(F.lit(1)).alias("total"))
    top = rows.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return top.join(F.broadcast(totals), "side").select("side", "rank", "run_id", "dur_total", "decision",
                                                        "kind", "total")
