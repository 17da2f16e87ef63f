"""Fetch dedup, run ids, daily metrics edge cases and per-run tables on hand-built rows.

The job records and failure texts are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from runlens.operators import records, runs

UTC = dt.timezone.utc
JOB_SCHEMA = ("id long, project_id long, pipeline struct<id:long,web_url:string>, pipeline_id long, "
              "name string, stage string, status string, duration double, retry int, failure_reason string, "
              "created_at timestamp, fetched_at timestamp, landing_file string")


def t(h, m=0, day=1):
    return dt.datetime(2024, 3, day, h, m, tzinfo=UTC)


def _jobs(spark, rows):
    return spark.createDataFrame(rows, JOB_SCHEMA)


def test_latest_and_first_fetch(spark):
    df = _jobs(spark, [
        (1, 7, (10, "u"), None, "build", "build", "running", None, None, None, t(1), t(2), "7/jobs_10.json"),
        (1, 7, (10, "u"), None, "build", "build", "success", 5.0, 0, None, t(1), t(3), "7/jobs_10.json"),
        (2, 7, None, None, "test", None, "failed", float("nan"), None, "x", t(1), t(2), "7/jobs_11.json"),
    ])
    latest = {r["id"]: r for r in records.latest_job_state(df).collect()}
    assert latest[1]["status"] == "success"
    assert latest[2]["run_id"] == 11 and latest[2]["duration"] is None
    first = {r["id"]: r["status"] for r in records.first_per_key(df).collect()}
    assert first[1] == "running"


def test_run_table_runs_without_jobs_and_error_text(spark):
    run_rows = [(10, 7, "success", "u10", t(1), t(2), None, t(3)), (11, 7, "failed", "u11", t(1), None, None, t(3)),
                (12, 7, None, "u12", None, None, t(4), t(3))]
    runs_df = spark.createDataFrame(
        run_rows, "id long, project_id long, status string, web_url string, created_at timestamp, "
                  "updated_at timestamp, finished_at timestamp, fetched_at timestamp")
    long_text = "é" * 600
    job_rows = [
        (1, 7, (10, None), None, "a", "build", "success", 5.0, 0, None, t(1), t(2), "f"),
        (2, 7, (10, None), None, "b", ".pre", "manual", None, 2, "", t(1), t(2), "f"),
        (3, 7, (11, None), None, "c", None, "failed", 7.0, None, "second", t(1), t(2), "f"),
        (0, 7, (11, None), None, "c", "Test", None, 1.0, 1, long_text, t(1), t(2), "f"),
        (9, 7, (99, None), None, "c", "test", "failed", 1.0, 1, "orphan", t(1), t(2), "f"),
    ]
    table = {r["run_id"]: r for r in runs.build_run_table(runs_df, _jobs(spark, job_rows)).collect()}
    assert set(table) == {10, 11, 12}
    r10, r11, r12 = table[10], table[11], table[12]
    assert r10["stage_build"] == 5.0 and r10["dur_total"] == 5.0 and r10["fail_rate"] == 0.5
    assert r10["stage_durations"] == {"build": 5.0, ".pre": 0.0} and r10["error_text"] is None
    assert r11["stage_test"] == 0.0 and r11["stage_durations"]["Test"] == 1.0 and r11["max_retries"] == 1
    assert r11["fail_rate"] == 1.0 and r11["error_text"] == (long_text + " | second")[:500]
    assert r12["dur_total"] == 0.0 and r12["fail_rate"] == 0.0 and r12["stage_durations"] == {}
    assert r12["ts"] == t(4).replace(tzinfo=None) and r11["ts"] == t(1).replace(tzinfo=None)
    buckets = {r["run_id"]: r for r in runs.run_bucket_metrics(runs_df, _jobs(spark, job_rows)).collect()}
    assert buckets[10]["stage_build"] == 5.0 and buckets[11]["stage_test"] == 1.0
    assert buckets[11]["failed_count"] == 1 and buckets[12]["job_count"] == 0


def test_pick_among_conflicting_copies_returns_one_of_them(spark):
    rows = [(1, 7, (10, None), None, "a", None, "success", 5.0, 0, None, t(1), t(2), "f"),
            (1, 7, (10, None), None, "a", "build", "success", 5.0, 0, None, t(1), t(2), "f")]
    got = records.latest_per_key(_jobs(spark, rows)).collect()
    assert len(got) == 1 and got[0]["stage"] in (None, "build")


def test_pick_is_the_same_for_any_partitioning(spark):
    import os
    from runlens.sources.tables import read_table
    jobs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "ci_job_records")
    one = records.latest_job_state(jobs.coalesce(1)).orderBy("id").collect()
    many = records.latest_job_state(jobs.repartition(9, "fetched_at")).orderBy("id").collect()
    assert one == many
    first_one = records.first_per_key(jobs.coalesce(1).select("id", "fetched_at", "name", "stage")).orderBy("id")
    first_many = records.first_per_key(jobs.repartition(5).select("id", "fetched_at", "name", "stage")).orderBy("id")
    assert first_one.collect() == first_many.collect()


def test_most_complete_copy_wins(spark):
    rows = [(1, 7, (10, None), None, None, "build", "success", 5.0, 0, None, t(1), t(2), "f"),
            (1, 7, (10, None), None, "a", "build", "success", 5.0, 0, None, t(1), t(2), "f")]
    df = _jobs(spark, rows)
    assert records.latest_per_key(df).first()["name"] == "a"
    assert records.first_per_key(df).first()["name"] == "a"
