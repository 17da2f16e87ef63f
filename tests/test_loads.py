"""Raw loads: record JSON round trip, ingest marks, rejects and reruns."""

from pyspark.sql import functions as F

from runlens.functions.columns import finite
from runlens.functions.jsonify import sanitize_records
from runlens.plans import loads
from runlens.sources.tables import read_table
from tests.conftest import data_root


def test_source_data_parses_back_to_the_row(spark):
    jobs = read_table(spark, data_root("odd"), "ci_job_records")
    out = sanitize_records(jobs)
    assert out.count() == jobs.count()
    schema = jobs.drop("fetched_at").schema
    parsed = out.select("job_id", F.from_json("source_data", schema).alias("r")).select("job_id", "r.*")
    clean = jobs.drop("fetched_at").withColumn("duration", finite("duration")).withColumn(
        "queued_duration", finite("queued_duration")).withColumn("coverage", finite("coverage"))
    key = ["id", "created_at", "status", "duration", "name", "stage", "failure_reason", "retry"]
    assert parsed.drop("job_id").select(*key).exceptAll(clean.select(*key)).count() == 0
    text = out.first()["source_data"]
    assert '"fetched_at"' not in text and "NaN" not in "".join(r["source_data"] for r in out.collect())


def test_upsert_stamps_replaced_rows_and_keeps_the_rest(spark):
    import datetime as dt

    root = data_root("sf0.01")
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = loads.upsert_daily_metrics(spark, root)
    stored = read_table(spark, root, "daily_job_stats").select(
        "project_id", "job_name", "day", F.col("updated_at").alias("old"))
    from runlens.plans import report
    keys = report.daily_job_metrics(spark, root).select("project_id", "job_name", "day")
    fresh = out.join(keys, ["project_id", "job_name", "day"], "left_semi")
    assert fresh.where(F.col("updated_at") < F.lit(before)).count() == 0
    kept = out.join(keys, ["project_id", "job_name", "day"], "left_anti").join(
        stored, ["project_id", "job_name", "day"])
    assert kept.count() > 0 and kept.where(F.col("updated_at") != F.col("old")).count() == 0
    assert out.count() == keys.union(stored.select("project_id", "job_name", "day")).distinct().count()
