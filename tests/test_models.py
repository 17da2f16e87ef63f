"""Laws of the fitted jobs: evaluation counts, recommendations, model versions and reruns."""

import pytest
from pyspark.sql import functions as F

from runlens.operators import evaluate, recommend
from runlens.plans import loads, report
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="module")
def scored(spark, root):
    table = report.run_table(spark, root)
    injected = evaluate.inject_anomalies(table)
    return evaluate.score_evaluation_set(injected, trees=50).persist()


def test_injection_size_and_kinds(spark, root, scored):
    n = scored.count()
    expected = min(n, max(10, int(0.15 * n)))
    assert scored.where("injected").count() == expected
    kinds = {r["kind"] for r in scored.where("injected").select("kind").distinct().collect()}
    assert kinds <= {"test", "build", "all", "retry"}
    assert scored.where("not injected and kind is not null").count() == 0


def test_confusion_laws(scored):
    c = evaluate.confusion_metrics(scored).first()
    n = scored.count()
    assert c["tp"] + c["fn"] == c["injected"] and c["tp"] + c["fp"] == c["detected"]
    assert c["tp"] + c["fp"] + c["tn"] + c["fn"] == n
    assert 0 <= c["precision"] <= 1 and 0 <= c["recall"] <= 1


def test_sweep_and_reports(scored):
    sweep = evaluate.contamination_sweep(scored).collect()
    assert [r["level"] for r in sweep] == [0.05, 0.10, 0.15]
    assert sweep[0]["detected"] <= sweep[1]["detected"] <= sweep[2]["detected"]
    assert sum(r["is_best"] for r in sweep) == 1
    best = max(r["f1"] for r in sweep)
    assert [r for r in sweep if r["is_best"]][0]["f1"] == best
    classes = {r["class"]: r for r in evaluate.class_report(scored).collect()}
    assert set(classes) == {"normal", "anomaly", "macro avg", "weighted avg"}
    hist = evaluate.score_histogram(scored)
    per_class = {r["injected"]: r["n"] for r in hist.groupBy("injected").agg(F.sum("n").alias("n")).collect()}
    sizes = {r["injected"]: r["c"] for r in scored.groupBy("injected").agg(F.count("*").alias("c")).collect()}
    assert per_class == sizes
    assert hist.agg(F.min("bin"), F.max("bin")).first()[0] >= 1
    mis = evaluate.misclassified(scored).collect()
    assert all(r["rank"] <= 5 for r in mis)


def test_recommendations(spark, root):
    table = report.run_table(spark, root)
    recs = recommend.recommend(table, trees=50).persist()
    n = table.count()
    share = recs.count() / n
    assert 0.05 <= share <= 0.15
    assert {r["pattern"] for r in recs.select("pattern").distinct().collect()} <= {
        "slow_build_stable", "slow_build_unstable", "slow_tests", "high_failure", "generic"}
    summary = recommend.recommendation_summary(recs).collect()
    total = [r for r in summary if r["category"] is None][0]
    assert total["recommendations"] == sum(r["recommendations"] for r in summary if r["category"] is not None)
    small = table.limit(9)
    assert recommend.recommend(small).count() == 0


def test_feature_drift_compares_means_with_the_training_rows(spark):
    from runlens.operators.trends import feature_drift

    # Feature rows and a registry made up for this test.
    day = "timestamp'2024-01-02 00:00:00'"
    past = spark.sql(f"""select 'a' entity_key, 1 feature_version, payload, {day} event_time
                         from values ('{{"dur_total": 1}}'), ('{{"dur_total": 3}}'), ('[]') t(payload)""")
    online = spark.sql("""select 'a' entity_key, 1 feature_version, '{"dur_total": 5, "fail_rate": "2"}' payload""")
    registry = spark.sql("""select 7 model_version, true is_current, date'2024-01-01' training_window_start,
                            date'2024-01-02' training_window_end""")
    rows = {r["feature"]: r for r in feature_drift(past, online, registry).collect()}
    total = rows["dur_total"]
    assert len(rows) == 6 and (total["model_version"], total["train_rows"], total["online_rows"]) == (7, 3, 1)
    assert total["shift"] == pytest.approx((5 - 4 / 3) / (14 / 9) ** 0.5) and rows["fail_rate"]["shift"] == 0
    assert feature_drift(past, online, registry.where("false")).count() == 0


def test_advice_snippets_and_evidence(spark, root):
    import json

    import yaml

    table = report.run_table(spark, root)
    thr = recommend.learn_thresholds(table)
    from runlens.operators import clusters
    advice = recommend.attach_advice(table, thr, clusters.kmeans_clusters(table)).collect()
    assert len(advice) == table.count()
    actions = {r["pattern"]: r for r in advice}
    assert "generic" in actions
    for r in advice:
        parsed = yaml.safe_load(r["yaml"]) if r["yaml"] else None
        if r["pattern"] == "slow_build_stable":
            assert parsed["cache"]["paths"] == ["node_modules/"] and "CI_COMMIT_REF" in parsed["cache"]["key"]
        elif r["pattern"] == "slow_tests":
            assert parsed == {"parallel": 3}
        elif r["pattern"] == "high_failure":
            assert parsed["retry"]["max"] == 2
            assert set(parsed["retry"]["when"]) == {"runner_system_failure", "stuck_or_timeout_failure"}
        elif r["pattern"] == "generic":
            assert parsed is None
        assert r["action_text"] and r["reason"]
        ev = json.loads(r["evidence"])
        assert {"pattern", "main_feature", "z", "level", "cluster", "levels"} <= set(ev)
        assert set(ev["levels"]) == set(recommend.REC_FEATURES)
        assert ev["level"] == ev["levels"][ev["main_feature"]]
