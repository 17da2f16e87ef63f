"""Boundary cases on hand-built run tables, feature rows and marks."""

import datetime as dt

from pyspark.sql import functions as F

from runlens.operators import evaluate, models, recommend, stats
from runlens.operators.features import expand_features
from runlens.session import new_work_dir

UTC = dt.timezone.utc
TABLE = ("run_id long, project_id long, status string, web_url string, ts timestamp, "
         "stage_durations map<string,double>, stage_build double, stage_test double, stage_deploy double, "
         "dur_total double, fail_rate double, max_retries int, error_text string")


def _table(spark, rows):
    full = [(i, 1, st, f"u{i}", None, {}, b, t, d, b + t + d, fr, mr, None)
            for i, (st, b, t, d, fr, mr) in enumerate(rows)]
    return spark.createDataFrame(full, TABLE)


def test_statistics_on_no_one_and_constant_runs(spark):
    empty = _table(spark, [])
    assert stats.describe_metrics(empty).count() == 0
    prof = stats.duration_profile(empty).first()
    assert prof["p50"] is None and prof["long_tail"] is None
    summary = stats.run_summary(empty).first()
    assert summary["total_runs"] == 0 and summary["success_pct"] == 0.0 and summary["health"] == "alert"
    assert stats.retry_profile(empty).first()["retry_share"] == 0.0
    one = _table(spark, [("success", 1.0, 2.0, 3.0, 0.0, 0)])
    d = {r["metric"]: r for r in stats.describe_metrics(one).collect()}
    assert d["dur_total"]["std"] is None and d["dur_total"]["p99"] == 6.0 and d["dur_total"]["count"] == 1
    const = _table(spark, [("success", 5.0, 5.0, 5.0, 0.0, 0)] * 12)
    assert stats.iqr_outliers(const).count() == 0


def test_fence_and_percentile_boundaries_are_strict(spark):
    # dur_total values 0..99 plus one more: q1 = 25 and q3 = 75 either way, so the upper fence is 150.
    rows = [("success", float(v), 0.0, 0.0, 0.0, 0) for v in range(100)]
    table = _table(spark, rows + [("success", 150.0, 0.0, 0.0, 0.0, 0)])
    assert stats.iqr_outliers(table).where("metric = 'dur_total'").count() == 0
    table = _table(spark, rows + [("success", 150.5, 0.0, 0.0, 0.0, 0)])
    out = stats.iqr_outliers(table).where("metric = 'dur_total'").collect()
    assert [(r["value"], r["side"]) for r in out] == [(150.5, "high")]
    failing = _table(spark, [("failed", 1.0, 0.0, 0.0, 0.2, 0), ("failed", 1.0, 0.0, 0.0, 0.21, 0)])
    assert [r["fail_rate"] for r in stats.high_failure_runs(failing).collect()] == [0.21]


def test_levels_z_and_confidence_boundaries(spark):
    # Ten runs with stage_test 0 except one; thresholds are learned over all of them.
    rows = [("success", 0.0, 0.0, 0.0, 0.0, 0)] * 9 + [("success", 0.0, 10.0, 0.0, 0.0, 0)]
    table = _table(spark, rows)
    thr = recommend.learn_thresholds(table)
    ctx = {(r["run_id"], r["feature"]): r for r in recommend.feature_context(table, thr).collect()}
    top = ctx[(9, "stage_test")]
    assert top["level"] == "EXTREME" and top["elevated"]
    assert ctx[(0, "stage_build")]["z"] == 0.0  # constant feature: std 0 gives z 0
    gain = {r["run_id"]: r for r in recommend.estimate_gain(table, thr).collect()}
    # dur_total equals stage_test here, so their |z| tie and the first feature in order wins;
    # for the other runs the main z is negative.
    assert gain[9]["main_feature"] == "dur_total" and gain[9]["confidence"] == "high"
    assert gain[0]["main_feature"] == "dur_total" and gain[0]["z"] < 0
    assert gain[0]["gain"] == 0.0 and gain[0]["gain_pct"] == 0.0
    pattern = {r["run_id"]: r["pattern"] for r in recommend.match_pattern(table, thr).collect()}
    assert pattern[9] == "slow_tests" and pattern[0] == "generic"


def test_each_pattern_is_reachable(spark):
    base = [("success", 1.0, 1.0, 1.0, 0.0, 0)] * 20
    rows = base + [("success", 50.0, 1.0, 1.0, 0.0, 0), ("failed", 50.0, 1.0, 1.0, 0.9, 0),
                   ("success", 1.0, 50.0, 1.0, 0.0, 0), ("failed", 1.0, 1.0, 1.0, 0.9, 0)]
    table = _table(spark, rows)
    thr = recommend.learn_thresholds(table)
    got = {r["run_id"]: r["pattern"] for r in recommend.match_pattern(table, thr).collect()}
    assert [got[20], got[21], got[22], got[23], got[0]] == [
        "slow_build_stable", "slow_build_unstable", "slow_tests", "high_failure", "generic"]
    gain = {r["run_id"]: r for r in recommend.estimate_gain(table, thr).collect()}
    assert gain[23]["main_feature"] == "fail_rate" and gain[23]["gain_unit"] == "ratio"


def test_recommend_needs_ten_runs(spark):
    nine = _table(spark, [("success", float(i), 1.0, 1.0, 0.0, 0) for i in range(9)])
    assert recommend.recommend(nine).count() == 0
    ten = _table(spark, [("success", float(i), 1.0, 1.0, 0.0, 0) for i in range(10)])
    assert recommend.recommend(ten, trees=20).count() >= 1


def test_injection_without_available_stages(spark):
    rows = [("success", 0.0, 0.0, 0.0, 0.1, 0)] * 12
    table = _table(spark, rows).withColumn("dur_total", F.lit(100.0))
    out = evaluate.inject_anomalies(table).collect()
    injected = [r for r in out if r["injected"]]
    assert len(injected) == 10
    assert {r["kind"] for r in injected} <= {"all", "retry"}
    for r in injected:
        if r["kind"] == "all":
            assert 150.0 <= r["dur_total"] <= 200.0
        else:
            assert 3 <= r["max_retries"] <= 5 and 0.4 <= r["fail_rate"] <= 0.8


def test_payload_gaps_and_scoring_unknowns(spark):
    rows = [("1:a", 1, '{"dur_total": 5, "fail_rate": null, "extra": 3}'), ("1:b", 1, "{}"),
            ("1:c", 2, '{"stage_test": "slow"}')]
    feats = spark.createDataFrame(rows, "entity_key string, feature_version int, payload string")
    got = {r["entity_key"]: r for r in expand_features(feats).collect()}
    assert got["1:a"]["dur_total"] == 5.0 and got["1:a"]["fail_rate"] == 0.0
    assert all(got["1:b"][c] == 0.0 for c in ("dur_total", "stage_build", "max_retries"))
    assert got["1:c"]["stage_test"] == 0.0


def test_scoring_reports_unknown_entities_and_models(spark):
    out = new_work_dir(spark, "test_unknowns")
    store = models.ModelStore(out)
    rng_rows = [(f"1:j{i}", 1, f'{{"dur_total": {i % 7}, "fail_rate": 0.{i % 3}}}',
                 dt.datetime(2024, 3, 2, tzinfo=UTC), dt.datetime(2024, 3, 2, tzinfo=UTC)) for i in range(40)]
    feats = spark.createDataFrame(rng_rows, "entity_key string, feature_version int, payload string, "
                                            "event_time timestamp, created_at timestamp")
    registry = spark.createDataFrame(
        [(1, 1, "isolation_forest", "m", "s", "f", None, None, "{}", True, dt.datetime(2024, 1, 1, tzinfo=UTC), "x")],
        "model_version int, feature_version int, model_type string, model_path string, scaler_path string, "
        "feature_schema_path string, training_window_start date, training_window_end date, metrics string, "
        "is_current boolean, created_at timestamp, trained_by string")
    entry = models.train_model_version(feats, registry, store, all_history=True, trees=10).first()
    assert entry["model_version"] == 2 and entry["n_samples"] == 40
    online = feats.select("entity_key", "feature_version", "payload")
    requests = spark.createDataFrame([(1, "1:j1", None), (2, "9:none", None), (3, "1:j2", 1), (4, "1:j1", None)],
                                     "request_id long, entity_key string, model_version int")
    got = {r["request_id"]: r for r in models.score_entities(requests, online, store).collect()}
    assert got[1]["status"] == "ok" and got[1]["model_version"] == 2 and -1 <= got[1]["score"] < 0
    assert got[2]["status"] == "unknown_entity" and got[2]["score"] is None
    assert got[3]["status"] == "unknown_model"
    assert got[4]["score"] == got[1]["score"] and got[4]["label"] == got[1]["label"]
