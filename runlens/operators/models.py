"""Versioned anomaly models: training, the model store and scoring.

A model version is stored as tables under a model folder, each partitioned by
``model_version``: the forest's node table, the scaler statistics (with the
feature order) and the model parameters (sample size, offset, threshold). The
registry is a small table with one row per version and exactly one current row;
it is rewritten last, so a failed training leaves the previous state intact.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import as_date
from runlens.functions.quantiles import with_quantiles
from runlens.operators import forest
from runlens.operators.features import FEATURES, apply_scaler, expand_features, feature_window, scaler_stats
from runlens.session import materialize
from runlens.sources.stored import read_parts, replace_parts
from runlens.sources.tables import read_stored

TRAIN_TREES = 200
CONTAMINATION = 0.1
DEFAULT_WINDOW_DAYS = 180
MODEL_TYPE = "isolation_forest"
METRICS_SCHEMA = ("n_samples bigint, n_features int, contamination double, n_anomalies bigint, anomaly_rate double, "
                  "score_mean double, score_std double, score_min double, score_max double, threshold double, "
                  "offset double")


@dataclass
class ModelStore:
    """Folders of the stored model tables."""

    root: str

    @property
    def nodes(self) -> str:
        return f"{self.root}/forest_nodes"

    @property
    def scalers(self) -> str:
        return f"{self.root}/scalers"

    @property
    def params(self) -> str:
        return f"{self.root}/model_params"

    @property
    def registry(self) -> str:
        return f"{self.root}/model_registry"


def training_window(as_of=None, start=None, end=None, days: int = DEFAULT_WINDOW_DAYS, all_history=False):
    """The window actually used: each bound as given, else ``as_of`` and ``days`` before it."""
    if all_history:
        return None, None
    start, end, as_of = as_date(start), as_date(end), as_date(as_of)
    if start is None and (as_of or end) is not None:
        start = (as_of or end) - dt.timedelta(days=days)
    return start, end or as_of


def training_metrics(scored: DataFrame, contamination: float = CONTAMINATION,
                     n_features: int = len(FEATURES)) -> DataFrame:
    """One row: counts, anomaly rate, score mean/pop std/min/max, threshold (p90) and offset."""
    agg = scored.agg(F.count(F.lit(1)).alias("n_samples"), F.avg("score").alias("score_mean"),
                     F.stddev_pop("score").alias("score_std"), F.min("score").alias("score_min"),
                     F.max("score").alias("score_max"))
    agg = with_quantiles(agg, scored, "score", [1.0 - contamination, contamination], out="_q")
    with_q = agg.select("*", F.col("_q")[0].alias("threshold"), F.col("_q")[1].alias("offset"))
    flagged = scored.crossJoin(F.broadcast(with_q.select("offset"))).agg(
        F.count_if(F.col("score") < F.col("offset")).alias("n_anomalies"))
    out = with_q.crossJoin(flagged)
    return out.select(
        "n_samples", F.lit(n_features).alias("n_features"), F.lit(float(contamination)).alias("contamination"),
        "n_anomalies", F.coalesce(F.try_divide(F.col("n_anomalies").cast("double"), F.col("n_samples")),
                                  F.lit(0.0)).alias("anomaly_rate"),
        "score_mean", "score_std", "score_min", "score_max", "threshold", "offset")


def train_model_version(features: DataFrame, registry: DataFrame, store: ModelStore, as_of=None,
                        start=None, end=None, feature_version: int = 1, all_history: bool = False,
                        trees: int = TRAIN_TREES, contamination: float = CONTAMINATION, seed: int = 42,
                        trained_by: str = "runlens") -> DataFrame:
    """Train the next model version on a window of offline features and make it current.

    Writes, in order: forest nodes, scaler statistics, model parameters, and
    finally the registry (new row current, every other row not current).
    Returns the new registry entry with its training metrics.
    """
    spark = features.sparkSession
    start, end = training_window(as_of, start, end, all_history=all_history)
    rows = expand_features(feature_window(features, start, end))
    rows = rows.persist()
    n = rows.count()
    if n == 0:
        rows.unpersist()
        raise ValueError("no training rows in the window")
    current = registry.where(F.col("is_current")).agg(F.max("model_version").alias("v")).first()["v"] or 0
    version = int(current) + 1
    stats = scaler_stats(rows)
    scaled = apply_scaler(rows, stats)
    model = forest.fit(scaled, FEATURES, ["entity_key", "feature_version"], trees=trees, seed=seed, n=n)
    _write_version(model.nodes, version, store.nodes)
    _write_version(stats, version, store.scalers)
    stored_nodes = spark.read.parquet(store.nodes).where(F.col("model_version") == version).drop("model_version")
    model = forest.Forest(stored_nodes, FEATURES, model.psi, trees)
    scored = materialize(forest.score(scaled.select(*FEATURES), model).select("score"), "scores")
    metrics = training_metrics(scored, contamination).first().asDict()
    rows.unpersist()
    params = spark.createDataFrame(
        [(version, model.psi, trees, float(metrics["offset"]), float(metrics["threshold"]),
          float(contamination), FEATURES)],
        "model_version int, psi int, trees int, offset double, threshold double, contamination double, "
        "features array<string>")
    _write_version(params.drop("model_version"), version, store.params)
    metrics_json = json.dumps({k: (round(v, 6) if isinstance(v, float) else v) for k, v in metrics.items()})
    entry = spark.createDataFrame(
        [(version, int(feature_version), MODEL_TYPE, f"{store.nodes}/model_version={version}",
          f"{store.scalers}/model_version={version}", f"{store.params}/model_version={version}",
          start, end, metrics_json, True, dt.datetime.now(dt.timezone.utc), trained_by)],
        registry.select("model_version", "feature_version", "model_type", "model_path", "scaler_path",
                        "feature_schema_path", "training_window_start", "training_window_end", "metrics",
                        "is_current", "created_at", "trained_by").schema)
    others = registry.where(F.col("model_version") != version).select(*entry.columns) \
        .withColumn("is_current", F.lit(False))
    new_registry = others.unionByName(entry)
    # The registry is tiny (one row per version); written last and whole.
    replace_parts(new_registry.coalesce(1), store.registry)
    out = spark.createDataFrame([metrics], METRICS_SCHEMA)
    return out.select(
        F.lit(version).alias("model_version"), F.lit(int(feature_version)).alias("feature_version"),
        F.lit(start).cast("date").alias("training_window_start"),
        F.lit(end).cast("date").alias("training_window_end"), "*", F.lit(True).alias("is_current"))


def _write_version(df: DataFrame, version: int, path: str) -> None:
    """Write one version's rows, replacing only that version's partition."""
    (df.withColumn("model_version", F.lit(int(version))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("model_version").parquet(path))


def stored_versions(store: ModelStore, spark: SparkSession) -> list[int]:
    return [r["model_version"] for r in spark.read.parquet(store.params).select("model_version").collect()]


def load_forest(store: ModelStore, spark: SparkSession, version: int) -> tuple[forest.Forest, DataFrame]:
    """The stored forest (with its offset) and scaler statistics of one version."""
    params = spark.read.parquet(store.params).where(F.col("model_version") == version).first()
    if params is None:
        raise KeyError(f"no stored model for version {version}")
    nodes = spark.read.parquet(store.nodes).where(F.col("model_version") == version).drop("model_version")
    stats = spark.read.parquet(store.scalers).where(F.col("model_version") == version).drop("model_version")
    model = forest.Forest(nodes, list(params["features"]), int(params["psi"]), int(params["trees"]),
                          offset=float(params["offset"]))
    return model, stats


def current_model_version(store: ModelStore, spark: SparkSession) -> int:
    registry = read_parts(spark, store.registry)
    row = None if registry is None else registry.where(F.col("is_current")).first()
    if row is None:
        raise LookupError("the registry has no current model")
    return int(row["model_version"])


def score_expanded(expanded: DataFrame, store: ModelStore, version: int) -> DataFrame:
    """Score expanded feature rows with a stored version: anomaly, score, label, features map."""
    spark = expanded.sparkSession
    model, stats = load_forest(store, spark, version)
    raw = F.create_map(*[x for f in FEATURES for x in (F.lit(f), F.col(f))])
    keep = [c for c in expanded.columns if c not in FEATURES]
    prepared = expanded.select(*keep, *FEATURES, raw.alias("features"))
    scaled = apply_scaler(prepared, stats)
    scored = forest.score(scaled, model)
    anomaly = (F.col("score") < F.lit(model.offset)).cast("int")
    return scored.select(*keep, F.lit(int(version)).alias("model_version"), anomaly.alias("anomaly"), "score",
                         F.when(anomaly == 1, "anomaly").otherwise("normal").alias("label"), "features")


def prediction_rows(scored: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
    """Scored rows in the prediction log's stored layout."""
    created_at = created_at or dt.datetime.now(dt.timezone.utc)
    prediction = F.to_json(F.struct("anomaly", "score", "features"))
    return scored.select("run_id", "model_version", "feature_version", prediction.alias("prediction"), "score",
                         "label", F.lit(None).cast("string").alias("metadata"),
                         F.lit(created_at).alias("created_at"))


def append_predictions(batch: DataFrame, table_path: str, existing: DataFrame | None = None) -> int:
    """Append rows whose (run_id, model_version) is not stored yet; first write wins.

    The table is partitioned by ``model_version``. Within the batch the first
    row per key (by created_at, then score) is kept. Returns the rows added.
    """
    spark = batch.sparkSession
    if existing is None:
        existing = read_stored(spark, table_path)
    first = batch.groupBy("run_id", "model_version").agg(
        F.min_by(F.struct(*[c for c in batch.columns if c not in ("run_id", "model_version")]),
                 F.struct("created_at", "score")).alias("_r")).select("run_id", "model_version", "_r.*")
    if existing is not None:
        first = first.join(existing.select("run_id", "model_version"), ["run_id", "model_version"], "left_anti")
    first = first.persist()
    added = first.count()
    if added:
        (first.select(*batch.columns).hint("rebalance", "model_version").write.mode("append")
         .partitionBy("model_version").parquet(table_path))
    first.unpersist()
    return added


def score_online(online: DataFrame, store: ModelStore) -> tuple[DataFrame, int]:
    """Score every online entity whose payload parses as a JSON object with the current model.

    Returns the prediction rows and the number of skipped rows.
    """
    spark = online.sparkSession
    version = current_model_version(store, spark)
    parsed = online.withColumn("_ok", F.from_json("payload", "map<string,string>").isNotNull())
    skipped = parsed.where(~F.col("_ok")).count()
    rows = expand_features(parsed.where(F.col("_ok")), keep=["entity_key", "feature_version"])
    scored = score_expanded(rows, store, version)
    return scored.select(F.col("entity_key").alias("run_id"), "model_version", "feature_version", "anomaly",
                         "score", "label", "features"), skipped


def backfill_predictions(features: DataFrame, store: ModelStore, as_of, days: int = 30,
                         version: int | None = None) -> DataFrame:
    """Re-score a past window with a chosen version: the earliest row per entity."""
    spark = features.sparkSession
    version = current_model_version(store, spark) if version is None else int(version)
    as_of = as_date(as_of)
    window = feature_window(features, as_of - dt.timedelta(days=days), as_of)
    first = window.groupBy("entity_key").agg(
        F.min_by(F.struct("feature_version", "payload"), F.struct("event_time", "feature_version")).alias("_r")
    ).select("entity_key", "_r.feature_version", "_r.payload")
    scored = score_expanded(expand_features(first), store, version)
    return scored.select(F.col("entity_key").alias("run_id"), "model_version", "feature_version", "anomaly",
                         "score", "label", "features")


def score_entities(requests: DataFrame, online: DataFrame, store: ModelStore) -> DataFrame:
    """Answer scoring requests with the requested or current model; unknown entities and models are reported."""
    spark = requests.sparkSession
    current = current_model_version(store, spark)
    versions = stored_versions(store, spark)
    feats = online.select("entity_key", F.col("feature_version"), "payload")
    req = requests.select("request_id", "entity_key",
                          F.coalesce(F.col("model_version"), F.lit(current)).alias("model_version"))
    joined = req.join(feats, "entity_key", "left")
    status = (F.when(F.col("payload").isNull(), "unknown_entity")
              .when(~F.col("model_version").isin(*versions), "unknown_model").otherwise("ok"))
    joined = joined.withColumn("status", status)
    answered = None
    for v in versions:
        part = expand_features(joined.where((F.col("status") == "ok") & (F.col("model_version") == v)),
                               keep=["request_id", "entity_key", "feature_version"])
        s = score_expanded(part, store, v).select("request_id", "anomaly", "score", "label", "feature_version",
                                                  "features")
        answered = s if answered is None else answered.unionByName(s)
    out = joined.select("request_id", "entity_key", "model_version", "status")
    if answered is not None:
        out = out.join(answered, "request_id", "left")
    else:
        out = out.select("*", F.lit(None).cast("int").alias("anomaly"), F.lit(None).cast("double").alias("score"),
                         F.lit(None).cast("string").alias("label"), F.lit(None).cast("int").alias("feature_version"),
                         F.lit(None).cast("map<string,double>").alias("features"))
    return out


def compare_models(online: DataFrame, store: ModelStore, old_version: int, new_version: int) -> DataFrame:
    """Score every online entity with two stored versions and say whose label changes. Nothing is trained or written."""
    rows = expand_features(online.where(F.from_json("payload", "map<string,string>").isNotNull()), keep=["entity_key"])
    old = score_expanded(rows, store, old_version).select(
        "entity_key", F.col("score").alias("old_score"), F.col("label").alias("old_label"), "features")
    again = expand_features(old, payload="features", keep=["entity_key", "old_score", "old_label"])
    change = F.when(F.col("old_label") == F.col("label"), "same").when(F.col("label") == "anomaly", "appeared").otherwise("cleared")
    return score_expanded(again, store, new_version).select(
        "entity_key", F.lit(int(old_version)).alias("old_version"), F.lit(int(new_version)).alias("new_version"), "old_score",
        F.col("score").alias("new_score"), "old_label", F.col("label").alias("new_label"), change.alias("change"))
