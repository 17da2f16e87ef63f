"""Jobs that fit, store and apply models, and the report jobs that write files.

Jobs that write take their output folder from the session's shared folder
(``spark.checkpoint.dir``), one fresh folder per call, unless one is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import clusters, evaluate, forest, models, recommend, stats
from runlens.operators.features import FEATURES, expand_features, standardize
from runlens.plans.report import run_table
from runlens.session import ensure_checkpoint_dir, materialize, new_work_dir
from runlens.sources.files import export_csv
from runlens.sources.stored import read_parts
from runlens.sources.tables import read_table

# The day the stored model data is taken to end at when no date is given.
DEFAULT_AS_OF = dt.date(2024, 9, 1)


def _stored_run_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Compute the run table once, write it into ``out``, and read it back for every report."""
    from runlens.operators.runs import build_run_table as compute
    compute(read_table(spark, root, "ci_runs"), read_table(spark, root, "ci_job_records")) \
        .write.mode("overwrite").parquet(f"{out}/run_table")
    return spark.read.parquet(f"{out}/run_table")


def build_run_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The wide per-run table, written once as Parquet and exported as CSV with a header."""
    out = out or new_work_dir(spark, "run_table")
    table = _stored_run_table(spark, root, out)
    export_csv(table, f"{out}/run_table_csv")
    return table


def analyze_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run summary and health; also writes statistics, outliers and the summary as CSV files."""
    out = out or new_work_dir(spark, "analysis")
    table = _stored_run_table(spark, root, out)
    summary = stats.run_summary(table)
    export_csv(stats.describe_metrics(table), f"{out}/statistics")
    export_csv(stats.iqr_outliers(table), f"{out}/outliers")
    export_csv(summary, f"{out}/summary")
    return spark.read.option("header", True).schema(summary.schema).csv(f"{out}/summary")


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.kmeans_clusters(run_table(spark, root))


def learn_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return recommend.learn_thresholds(run_table(spark, root))


def feature_context(spark: SparkSession, root: str) -> DataFrame:
    table = run_table(spark, root)
    return recommend.feature_context(table, recommend.learn_thresholds(table))


def match_pattern(spark: SparkSession, root: str) -> DataFrame:
    table = run_table(spark, root)
    return recommend.match_pattern(table, recommend.learn_thresholds(table))


def estimate_gain(spark: SparkSession, root: str) -> DataFrame:
    table = run_table(spark, root)
    return recommend.estimate_gain(table, recommend.learn_thresholds(table))


def attach_advice(spark: SparkSession, root: str) -> DataFrame:
    table = run_table(spark, root)
    return recommend.attach_advice(table, recommend.learn_thresholds(table), clusters.kmeans_clusters(table))


def recommend_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recommendations for runs the forest flags; writes them (with advice) and the per-category summary."""
    out = out or new_work_dir(spark, "recommendations")
    table = _stored_run_table(spark, root, out)
    recs = recommend.recommend(table, with_advice=True)
    recs.write.mode("overwrite").parquet(f"{out}/recommendations")
    stored = spark.read.parquet(f"{out}/recommendations")
    export_csv(stored, f"{out}/recommendations_csv")
    export_csv(recommend.recommendation_summary(stored), f"{out}/summary")
    return stored.select("run_id", "score", "cluster", "pattern", "category", "action", "main_feature", "gain",
                         "gain_pct", "confidence")


def recommendation_summary(spark: SparkSession, root: str) -> DataFrame:
    recs = recommend.recommend(run_table(spark, root)).persist()
    return recommend.recommendation_summary(recs)


# Detector evaluation -----------------------------------------------------------

def _evaluation_set(spark: SparkSession, root: str, out: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    injected = evaluate.inject_anomalies(run_table(spark, root))
    injected.write.mode("overwrite").parquet(f"{out}/injected")
    scored = evaluate.score_evaluation_set(spark.read.parquet(f"{out}/injected"))
    scored.write.mode("overwrite").parquet(f"{out}/evaluation")
    return spark.read.parquet(f"{out}/evaluation")


def inject_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.inject_anomalies(run_table(spark, root))


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.confusion_metrics(_evaluation_set(spark, root, new_work_dir(spark, "evaluation")))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.class_report(_evaluation_set(spark, root, new_work_dir(spark, "evaluation")))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.score_histogram(_evaluation_set(spark, root, new_work_dir(spark, "evaluation")))


def misclassified(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.misclassified(_evaluation_set(spark, root, new_work_dir(spark, "evaluation")))


def evaluate_detector(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sweep three contamination levels; writes the evaluation table and every report."""
    out = out or new_work_dir(spark, "evaluation")
    scored = _evaluation_set(spark, root, out)
    sweep = evaluate.contamination_sweep(scored)
    sweep.write.mode("overwrite").parquet(f"{out}/sweep")
    export_csv(evaluate.class_report(scored), f"{out}/class_report")
    export_csv(evaluate.score_histogram(scored), f"{out}/histogram")
    export_csv(evaluate.misclassified(scored), f"{out}/misclassified")
    return spark.read.parquet(f"{out}/sweep")


# Forest on the feature store ----------------------------------------------------------

def _scaled_features(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = standardize(expand_features(read_table(spark, root, "feature_rows")))
    return scaled


def iforest_fit(spark: SparkSession, root: str, trees: int = 200, max_samples: int = forest.MAX_SAMPLES,
                seed: int = 42) -> DataFrame:
    """The node table of a forest grown on the scaled feature rows."""
    return forest.fit(_scaled_features(spark, root), FEATURES, ["entity_key", "feature_version"],
                      trees=trees, max_samples=max_samples, seed=seed).nodes


def _scored_features(spark: SparkSession, root: str) -> DataFrame:
    scaled = _scaled_features(spark, root)
    model = forest.fit(scaled, FEATURES, ["entity_key", "feature_version"], trees=200, seed=42)
    scored = materialize(forest.score(scaled, model), "scores")
    return forest.decide(scored, forest.score_offset(scored, 0.1))


def iforest_score(spark: SparkSession, root: str) -> DataFrame:
    return _scored_features(spark, root).select("entity_key", "feature_version", "score", "decision",
                                                "is_anomaly")


def training_metrics(spark: SparkSession, root: str) -> DataFrame:
    return models.training_metrics(_scored_features(spark, root))


# Model versions ------------------------------------------------------------------

def train_model_version(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, start=None, end=None,
                        feature_version: int = 1, all_history: bool = False, store: models.ModelStore | None = None) -> DataFrame:
    """Train the next model version on the offline features and register it as current.

    Versions continue the store's own registry, or the table ``model_versions`` for a new store.
    """
    store = store or models.ModelStore(new_work_dir(spark, "models"))
    registry = read_parts(spark, store.registry)
    return models.train_model_version(read_table(spark, root, "feature_rows"),
                                      read_table(spark, root, "model_versions") if registry is None else registry, store, as_of=as_of,
                                      start=start, end=end, feature_version=feature_version, all_history=all_history)


def _scoring_store(spark: SparkSession, root: str, store: models.ModelStore | None) -> tuple[models.ModelStore, str]:
    """The given store, or a new one with a first model, and a folder for the results."""
    out = new_work_dir(spark, "scoring")
    if store is None:
        store = models.ModelStore(f"{out}/models")
        train_model_version(spark, root, store=store)
    return store, out


def _prediction_log_copy(spark: SparkSession, root: str, out: str) -> str:
    path = f"{out}/prediction_log"
    read_table(spark, root, "prediction_log").write.mode("overwrite").partitionBy("model_version").parquet(path)
    return path


def score_online(spark: SparkSession, root: str, store: models.ModelStore | None = None) -> DataFrame:
    """Score the online store with the store's current model; append to a prediction log copy.

    Like the other scoring jobs, it trains a model only when no store is given.
    """
    store, out = _scoring_store(spark, root, store)
    scored, skipped = models.score_online(read_table(spark, root, "online_features"), store)
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    result = spark.read.parquet(f"{out}/scored")
    log = _prediction_log_copy(spark, root, out)
    added = models.append_predictions(models.prediction_rows(result), log)
    spark.createDataFrame([(result.count(), skipped, added)], "scored bigint, skipped bigint, appended bigint") \
        .write.mode("overwrite").parquet(f"{out}/counts")
    return result


def backfill_predictions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30,
                         version: int | None = None, store: models.ModelStore | None = None) -> DataFrame:
    """Re-score a past window with a stored model version into a separate backfill table."""
    store, out = _scoring_store(spark, root, store)
    scored = models.backfill_predictions(read_table(spark, root, "feature_rows"), store, as_of, days, version)
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    result = spark.read.parquet(f"{out}/scored")
    models.append_predictions(models.prediction_rows(result), f"{out}/predictions_backfill")
    return result


def score_entities(spark: SparkSession, root: str, store: models.ModelStore | None = None) -> DataFrame:
    """Answer scoring requests; ok answers are appended to a prediction log copy."""
    store, out = _scoring_store(spark, root, store)
    answers = models.score_entities(read_table(spark, root, "score_requests"),
                                    read_table(spark, root, "online_features"), store)
    answers.write.mode("overwrite").parquet(f"{out}/answers")
    result = spark.read.parquet(f"{out}/answers")
    ok = result.where(F.col("status") == "ok").select(F.col("entity_key").alias("run_id"), "model_version",
                                                      "feature_version", "anomaly", "score", "label", "features")
    models.append_predictions(models.prediction_rows(ok), _prediction_log_copy(spark, root, out))
    return result.select("request_id", "entity_key", "model_version", "status", "anomaly", "score", "label")
