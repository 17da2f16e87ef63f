"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes one job's result over the tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
rows with the Spark jobs.
"""

from __future__ import annotations

# Shared building blocks --------------------------------------------------------

FINITE_DURATION = "CASE WHEN isnan(duration) OR isinf(duration) THEN NULL ELSE duration END"
UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"


# Leaf fields of the nested run record in job records.
STRUCT_LEAVES = {"pipeline": [f"pipeline.{f}" for f in ("id", "iid", "project_id", "sha", "ref", "status", "source",
                                                        "created_at", "updated_at", "web_url")],
                 "runner": ["runner.id", "runner.description", "runner.is_shared"],
                 "user": ['"user".id', '"user".username']}


# Nested fields a job view reads instead of the whole run record.
VIEW_LEAVES = {"pipeline": ["pipeline.id"], "pipeline_url": ["pipeline.web_url"]}


def pick_cte(name: str, table: str, columns: list[str], latest: bool = True, whole_records: bool = False) -> str:
    """One row per id: latest (or first) fetch; among copies, most present leaf fields, then
    fields present earliest in column order. ``whole_records`` counts every nested field."""
    leaf_map = STRUCT_LEAVES if whole_records else VIEW_LEAVES
    leaves = [leaf for c in columns if c not in ("id", "fetched_at") for leaf in leaf_map.get(c, [c])]
    filled = " + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in leaves) or "0"
    presence = "".join(f", ({c} IS NOT NULL) DESC" for c in leaves)
    direction = "DESC" if latest else "ASC"
    cols = ", ".join(c for c in dict.fromkeys(["id", "fetched_at", *columns]) if c != "pipeline_url")
    return f"""
{name} AS (
  SELECT {cols} FROM {table}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at {direction}, ({filled}) DESC{presence}) = 1
)"""


NORM_JOB_COLUMNS = ["pipeline", "pipeline_id", "stage", "duration", "status", "retry", "failure_reason", "name"]
RUN_COLUMNS = ["project_id", "status", "web_url", "updated_at", "created_at", "finished_at"]
RAW_JOB_COLUMNS = ["pipeline", "pipeline_id", "project_id", "name", "created_at", "status", "duration", "retry",
                   "failure_reason"]


def latest_jobs(columns: list[str]) -> str:
    return pick_cte("latest_jobs", "ci_job_records", columns)


LATEST_RUNS = pick_cte("latest_runs", "ci_runs", RUN_COLUMNS)

RAW_JOBS = pick_cte("first_jobs", "ci_job_records", RAW_JOB_COLUMNS, latest=False) + """, raw_jobs AS (
  SELECT * FROM first_jobs
  WHERE coalesce(pipeline.id, pipeline_id) IN (SELECT id FROM ci_runs)
)"""

NORMALIZED_JOBS = f"""
{latest_jobs(NORM_JOB_COLUMNS)}, norm_jobs AS (
  SELECT coalesce(pipeline.id, pipeline_id, 0) AS pipeline_id, id AS job_id,
         coalesce(stage, 'unknown') AS stage, coalesce({FINITE_DURATION}, 0.0) AS duration_sec,
         status, coalesce(retry, 0) AS retries, failure_reason AS error_text, name AS job_name
  FROM latest_jobs
)"""

RUN_TABLE = f"""
{NORMALIZED_JOBS}, {LATEST_RUNS.strip()}, job_rollup AS (
  SELECT pipeline_id, count(*) AS n,
         sum(CASE WHEN status IS NOT DISTINCT FROM 'success' THEN 0 ELSE 1 END) AS bad,
         max(retries) AS mr, sum(duration_sec) AS total,
         sum(duration_sec) FILTER (WHERE stage = 'build') AS b,
         sum(duration_sec) FILTER (WHERE stage = 'test') AS t,
         sum(duration_sec) FILTER (WHERE stage = 'deploy') AS dp
  FROM norm_jobs GROUP BY pipeline_id
), error_texts AS (
  SELECT pipeline_id, substring(string_agg(error_text, ' | ' ORDER BY job_id), 1, 500) AS error_text
  FROM norm_jobs WHERE error_text IS NOT NULL AND error_text <> '' GROUP BY pipeline_id
), run_table AS (
  SELECT r.id AS run_id, r.project_id, r.status, r.web_url,
         coalesce(r.updated_at, r.created_at, r.finished_at) AS ts,
         coalesce(j.b, 0.0) AS stage_build, coalesce(j.t, 0.0) AS stage_test,
         coalesce(j.dp, 0.0) AS stage_deploy, coalesce(j.total, 0.0) AS dur_total,
         coalesce(CAST(j.bad AS DOUBLE) / j.n, 0.0) AS fail_rate,
         CAST(coalesce(j.mr, 0) AS INT) AS max_retries, e.error_text
  FROM latest_runs r
  LEFT JOIN job_rollup j ON j.pipeline_id = r.id
  LEFT JOIN error_texts e ON e.pipeline_id = r.id
)"""

# Daily metrics -------------------------------------------------------------------

DAILY_JOB_METRICS = f"""
WITH {RAW_JOBS.strip()}, d AS (
  SELECT project_id, name AS job_name, {UTC_DAY.format(c='created_at')} AS day, status,
         {FINITE_DURATION} AS duration, coalesce(retry, 0) AS retry
  FROM raw_jobs WHERE name IS NOT NULL
)
SELECT project_id, job_name, day,
       CAST(count(*) FILTER (WHERE status IN ('success', 'failed')) AS BIGINT) AS builds,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS fails,
       quantile_cont(duration, 0.95) AS p95_duration, quantile_cont(duration, 0.99) AS p99_duration,
       avg(duration) AS avg_duration, coalesce(sum(duration), 0.0) AS total_duration,
       CAST(max(retry) AS INT) AS max_retries
FROM d GROUP BY project_id, job_name, day
"""

# Records ---------------------------------------------------------------------------

NORMALIZE_JOBS = f"WITH {NORMALIZED_JOBS.strip()} SELECT * FROM norm_jobs"

NORMALIZE_RUNS = f"""
WITH {pick_cte("latest_runs", "ci_runs", ["status", "web_url", "updated_at", "created_at", "finished_at"]).strip()}
SELECT id AS run_id, status, web_url, coalesce(updated_at, created_at, finished_at) AS ts FROM latest_runs
"""

LATEST_JOB_STATE = f"""
WITH {latest_jobs(["project_id", "pipeline", "pipeline_id", "landing_file", "name", "stage", "status", "duration", "failure_reason", "retry", "created_at"]).strip()}
SELECT id, project_id,
       coalesce(pipeline.id, pipeline_id,
                TRY_CAST(nullif(regexp_extract(landing_file, 'jobs_(\\d+)', 1), '') AS BIGINT)) AS run_id,
       name, stage, status, {FINITE_DURATION} AS duration, failure_reason, retry, created_at, fetched_at
FROM latest_jobs
"""

JOB_FLAGS = f"""
WITH {latest_jobs(["status", "duration"]).strip()}
SELECT id AS job_id, coalesce(status IN ('failed', 'canceled'), false) AS is_failed,
       coalesce({FINITE_DURATION} > 300, false) AS is_slow
FROM latest_jobs
"""

ORPHAN_JOBS = """
WITH ids AS (
  SELECT id, max(coalesce(pipeline.id, pipeline_id)) AS run_id FROM ci_job_records GROUP BY id
)
SELECT id AS job_id, run_id, CASE WHEN run_id IS NULL THEN 'no_run' ELSE 'unknown_run' END AS reason
FROM ids WHERE run_id IS NULL OR run_id NOT IN (SELECT id FROM ci_runs)
"""

# Per-run tables ------------------------------------------------------------------------

RUN_FAILURE_STATS = f"""
WITH {NORMALIZED_JOBS.strip()}
SELECT pipeline_id,
       avg(CASE WHEN status IS NOT DISTINCT FROM 'success' THEN 0.0 ELSE 1.0 END) AS fail_rate,
       CAST(max(retries) AS INT) AS max_retries
FROM norm_jobs GROUP BY pipeline_id
"""

RUN_ERROR_TEXT = f"""
WITH {NORMALIZED_JOBS.strip()}
SELECT pipeline_id, substring(string_agg(error_text, ' | ' ORDER BY job_id), 1, 500) AS error_text
FROM norm_jobs WHERE error_text IS NOT NULL AND error_text <> '' GROUP BY pipeline_id
"""

RUN_BUCKET_METRICS = f"""
WITH {latest_jobs(["pipeline", "pipeline_id", "stage", "status", "duration", "retry"]).strip()}, {pick_cte("latest_runs", "ci_runs", ["status"]).strip()}, j AS (
  SELECT coalesce(pipeline.id, pipeline_id) AS run_id,
         CASE WHEN lower(stage) LIKE '%build%' OR lower(stage) LIKE '%pre%' THEN 'build'
              WHEN lower(stage) LIKE '%test%' THEN 'test'
              WHEN lower(stage) LIKE '%deploy%' OR lower(stage) LIKE '%release%' THEN 'deploy' END AS bucket,
         coalesce({FINITE_DURATION}, 0.0) AS d, status IN ('failed', 'canceled') AS is_failed,
         coalesce(retry, 0) AS retry
  FROM latest_jobs
), agg AS (
  SELECT run_id, count(*) AS job_count, count(*) FILTER (WHERE is_failed) AS failed_count,
         max(retry) AS max_retries,
         sum(CASE WHEN bucket = 'build' THEN d ELSE 0.0 END) AS stage_build,
         sum(CASE WHEN bucket = 'test' THEN d ELSE 0.0 END) AS stage_test,
         sum(CASE WHEN bucket = 'deploy' THEN d ELSE 0.0 END) AS stage_deploy,
         sum(d) AS dur_total
  FROM j WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT r.id AS run_id, CAST(coalesce(a.job_count, 0) AS BIGINT) AS job_count,
       CAST(coalesce(a.failed_count, 0) AS BIGINT) AS failed_count,
       coalesce(CAST(a.failed_count AS DOUBLE) / a.job_count, 0.0) AS fail_rate,
       CAST(coalesce(a.max_retries, 0) AS INT) AS max_retries,
       coalesce(a.stage_build, 0.0) AS stage_build, coalesce(a.stage_test, 0.0) AS stage_test,
       coalesce(a.stage_deploy, 0.0) AS stage_deploy, coalesce(a.dur_total, 0.0) AS dur_total,
       coalesce(r.status = 'success', false) AS is_successful
FROM latest_runs r LEFT JOIN agg a ON a.run_id = r.id
"""

# Statistics over the run table -------------------------------------------------------------

DESCRIBE_METRICS = f"""
WITH {RUN_TABLE.strip()}, long AS (
  UNPIVOT (SELECT dur_total, stage_build, stage_test, stage_deploy, fail_rate,
                  CAST(max_retries AS DOUBLE) AS max_retries FROM run_table)
  ON dur_total, stage_build, stage_test, stage_deploy, fail_rate, max_retries
  INTO NAME metric VALUE value
)
SELECT metric, avg(value) AS mean, quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, min(value) AS min,
       max(value) AS max, CAST(count(*) AS BIGINT) AS count
FROM long WHERE value IS NOT NULL GROUP BY metric
"""

DURATION_PROFILE = f"""
WITH {RUN_TABLE.strip()}
SELECT quantile_cont(dur_total, 0.5) AS p50, quantile_cont(dur_total, 0.75) AS p75,
       quantile_cont(dur_total, 0.9) AS p90, quantile_cont(dur_total, 0.95) AS p95,
       quantile_cont(dur_total, 0.95) > 2 * quantile_cont(dur_total, 0.5) AS long_tail
FROM run_table
"""

RETRY_PROFILE = f"""
WITH {RUN_TABLE.strip()}, a AS (
  SELECT CAST(coalesce(sum(max_retries), 0) AS BIGINT) AS total_retries,
         CAST(count(*) FILTER (WHERE max_retries > 0) AS BIGINT) AS runs_with_retry, count(*) AS n
  FROM run_table
)
SELECT total_retries, runs_with_retry,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(runs_with_retry AS DOUBLE) / n END AS retry_share,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(runs_with_retry AS DOUBLE) / n END > 0.10 AS high_retry,
       total_retries > 0 AS shown
FROM a
"""

STABILITY_PROFILE = f"""
WITH {RUN_TABLE.strip()}, a AS (
  SELECT CAST(count(*) FILTER (WHERE fail_rate = 0) AS BIGINT) AS stable_runs,
         CAST(count(*) FILTER (WHERE fail_rate > 0.5) AS BIGINT) AS unstable_runs, count(*) AS n
  FROM run_table
)
SELECT stable_runs, CASE WHEN n = 0 THEN 0.0 ELSE CAST(stable_runs AS DOUBLE) / n END AS stable_share,
       unstable_runs, CASE WHEN n = 0 THEN 0.0 ELSE CAST(unstable_runs AS DOUBLE) / n END AS unstable_share
FROM a
"""

_SUMMARY_SELECT = """
  CAST(count(*) AS BIGINT) AS total_runs,
  CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS succeeded,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE 100.0 * count(*) FILTER (WHERE status = 'success') / count(*) END AS success_pct,
  avg(dur_total) AS mean_duration, quantile_cont(dur_total, 0.5) AS median_duration,
  quantile_cont(dur_total, 0.95) AS p95_duration, avg(max_retries) AS mean_retries"""

_HEALTH = "CASE WHEN success_pct >= 80 THEN 'good' WHEN success_pct >= 60 THEN 'warning' ELSE 'alert' END"

ANALYZE_RUNS = f"""
WITH {RUN_TABLE.strip()}, s AS (SELECT {_SUMMARY_SELECT} FROM run_table)
SELECT *, {_HEALTH} AS health FROM s
"""

PROJECT_RUN_SUMMARY = f"""
WITH {RUN_TABLE.strip()}, s AS (SELECT project_id, {_SUMMARY_SELECT} FROM run_table GROUP BY project_id)
SELECT *, {_HEALTH} AS health FROM s
"""

SLOW_RUNS = f"""
WITH {RUN_TABLE.strip()}, q AS (
  SELECT quantile_cont(dur_total, 0.9) AS p90, quantile_cont(dur_total, 0.5) AS median FROM run_table
)
SELECT run_id, dur_total, p90, median, false AS critical
FROM run_table, q WHERE dur_total > p90 ORDER BY run_id LIMIT 10
"""

HIGH_FAILURE_RUNS = f"""
WITH {RUN_TABLE.strip()}
SELECT run_id, fail_rate, true AS critical FROM run_table WHERE fail_rate > 0.2 ORDER BY run_id LIMIT 10
"""

FASTEST_RUNS = f"""
WITH {RUN_TABLE.strip()}
SELECT run_id, dur_total, web_url FROM run_table WHERE status = 'success'
ORDER BY dur_total, run_id LIMIT 5
"""

IQR_OUTLIERS = f"""
WITH {RUN_TABLE.strip()}, long AS (
  UNPIVOT (SELECT run_id, stage_build, stage_test, stage_deploy, dur_total FROM run_table)
  ON stage_build, stage_test, stage_deploy, dur_total INTO NAME metric VALUE value
), q AS (
  SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY metric
), f AS (
  SELECT metric, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
)
SELECT run_id, long.metric, value, lower, upper, CASE WHEN value < lower THEN 'low' ELSE 'high' END AS side
FROM long JOIN f USING (metric) WHERE value < lower OR value > upper
"""

# Failure reports -------------------------------------------------------------------------

CLASSIFY_ERRORS = f"""
WITH {latest_jobs(["failure_reason"]).strip()}, t AS (SELECT id, failure_reason, lower(failure_reason) AS r FROM latest_jobs)
SELECT id AS job_id, failure_reason,
  CASE WHEN r LIKE '%timeout%' OR r LIKE '%timed out%' THEN 'timeout'
       WHEN r LIKE '%no module%' OR r LIKE '%cannot import%' OR r LIKE '%importerror%' THEN 'missing_library'
       WHEN r LIKE '%npm err%' OR r LIKE '%yarn error%' THEN 'node_package'
       WHEN r LIKE '%connection refused%' OR r LIKE '%network%' OR r LIKE '%failed to connect%' THEN 'network'
       WHEN r LIKE '%permission denied%' OR r LIKE '%access denied%' OR r LIKE '%403%' THEN 'permission'
       WHEN r LIKE '%out of memory%' OR r LIKE '%oom%' THEN 'memory'
       WHEN r LIKE '%no space left%' OR r LIKE '%disk full%' THEN 'disk'
       WHEN r LIKE '%test%' AND r LIKE '%fail%' THEN 'test_failure'
       WHEN r LIKE '%syntax error%' OR r LIKE '%compilation%' THEN 'code'
       WHEN r LIKE '%docker%' THEN 'docker'
       WHEN r LIKE '%rate limit%' OR r LIKE '%429%' THEN 'rate_limit'
       WHEN r LIKE '%database%' OR r LIKE '%sql%' THEN 'database'
       ELSE 'unknown' END AS category
FROM t
"""

TOP_FAILING_JOBS = f"""
WITH {latest_jobs(["project_id", "status", "name"]).strip()}, c AS (
  SELECT project_id, name AS job_name, CAST(count(*) AS BIGINT) AS fails FROM latest_jobs
  WHERE status = 'failed' AND name IS NOT NULL GROUP BY project_id, name
)
SELECT project_id, CAST(rank AS INT) AS rank, job_name, fails FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY fails DESC, job_name) AS rank FROM c
) WHERE rank <= 5
"""

TOP_FAILURE_REASONS = f"""
WITH {latest_jobs(["project_id", "status", "failure_reason"]).strip()}, c AS (
  SELECT project_id, coalesce(failure_reason, 'unknown') AS reason, CAST(count(*) AS BIGINT) AS n
  FROM latest_jobs WHERE status = 'failed' GROUP BY ALL
)
SELECT project_id, CAST(rank AS INT) AS rank, reason, n FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY n DESC, reason) AS rank FROM c
) WHERE rank <= 5
"""

FLAKY_JOBS = f"""
WITH {latest_jobs(["project_id", "status", "name"]).strip()}, c AS (
  SELECT project_id, name AS job_name,
         CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS fails,
         CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS successes
  FROM latest_jobs WHERE name IS NOT NULL GROUP BY project_id, name
)
SELECT project_id, CAST(rank AS INT) AS rank, job_name, fails, successes FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY fails + successes DESC, job_name) AS rank
  FROM c WHERE fails >= 1 AND successes >= 1
) WHERE rank <= 5
"""

QUEUE_PRESSURE = f"""
WITH {latest_jobs(["queued_duration"]).strip()}, q AS (
  SELECT CASE WHEN isnan(queued_duration) OR isinf(queued_duration) THEN NULL ELSE queued_duration END AS q
  FROM latest_jobs
)
SELECT CAST(count(q) AS BIGINT) AS jobs_counted, avg(q) AS mean_queued FROM q
"""

ERROR_TOTALS = f"""
WITH {latest_jobs(["project_id", "status", "failure_reason", "name", "pipeline", "pipeline_id"]).strip()}, f AS (
  SELECT project_id, name, coalesce(pipeline.id, pipeline_id) AS run_id FROM latest_jobs
  WHERE status = 'failed' AND failure_reason IS NOT NULL
)
SELECT project_id, CAST(count(*) AS BIGINT) AS errors, CAST(count(DISTINCT name) AS BIGINT) AS job_names,
       CAST(count(DISTINCT run_id) AS BIGINT) AS runs, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
FROM f GROUP BY project_id
"""

DAILY_ERROR_CATEGORIES = f"""
WITH {latest_jobs(["project_id", "status", "failure_reason", "name", "created_at"]).strip()}, c AS (
  SELECT project_id, {UTC_DAY.format(c='created_at')} AS day, name, lower(failure_reason) AS r
  FROM latest_jobs WHERE status = 'failed'
), k AS (
  SELECT project_id, day, name,
    CASE WHEN r LIKE '%timeout%' OR r LIKE '%timed out%' THEN 'timeout'
         WHEN r LIKE '%no module%' OR r LIKE '%cannot import%' OR r LIKE '%importerror%' THEN 'missing_library'
         WHEN r LIKE '%npm err%' OR r LIKE '%yarn error%' THEN 'node_package'
         WHEN r LIKE '%connection refused%' OR r LIKE '%network%' OR r LIKE '%failed to connect%' THEN 'network'
         WHEN r LIKE '%permission denied%' OR r LIKE '%access denied%' OR r LIKE '%403%' THEN 'permission'
         WHEN r LIKE '%out of memory%' OR r LIKE '%oom%' THEN 'memory'
         WHEN r LIKE '%no space left%' OR r LIKE '%disk full%' THEN 'disk'
         WHEN r LIKE '%test%' AND r LIKE '%fail%' THEN 'test_failure'
         WHEN r LIKE '%syntax error%' OR r LIKE '%compilation%' THEN 'code'
         WHEN r LIKE '%docker%' THEN 'docker'
         WHEN r LIKE '%rate limit%' OR r LIKE '%429%' THEN 'rate_limit'
         WHEN r LIKE '%database%' OR r LIKE '%sql%' THEN 'database'
         ELSE 'unknown' END AS category
  FROM c
)
SELECT project_id, day, category, CAST(count(*) AS BIGINT) AS failed_jobs,
       CAST(count(DISTINCT name) AS BIGINT) AS job_names
FROM k GROUP BY project_id, day, category
"""

# Warehouse tables ------------------------------------------------------------------------------

METRIC_TOTALS = """
SELECT project_id, CAST(count(*) AS BIGINT) AS metric_rows, CAST(coalesce(sum(builds), 0) AS BIGINT) AS builds,
       CAST(coalesce(sum(fails), 0) AS BIGINT) AS fails,
       CASE WHEN coalesce(sum(builds), 0) = 0 THEN 0.0 ELSE 100.0 * sum(fails) / sum(builds) END AS fail_pct
FROM daily_job_stats GROUP BY project_id
"""

PREDICTION_TOTALS = """
SELECT model_version, CAST(count(*) AS BIGINT) AS predictions,
       CAST(count(*) FILTER (WHERE label = 'anomaly') AS BIGINT) AS anomalies,
       100.0 * count(*) FILTER (WHERE label = 'anomaly') / count(*) AS anomaly_pct, avg(score) AS mean_score
FROM prediction_log GROUP BY model_version
"""

WAREHOUSE_COUNTS = """
WITH r AS (SELECT project_id, count(DISTINCT id) AS runs FROM ci_runs GROUP BY project_id),
     m AS (SELECT project_id, count(*) AS metric_rows FROM daily_job_stats GROUP BY project_id),
     f AS (SELECT count(*) AS feature_rows, count(DISTINCT entity_key) AS entities FROM feature_rows)
SELECT coalesce(r.project_id, m.project_id) AS project_id, CAST(coalesce(runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(metric_rows, 0) AS BIGINT) AS metric_rows, CAST(feature_rows AS BIGINT) AS feature_rows,
       CAST(entities AS BIGINT) AS entities
FROM r FULL JOIN m ON r.project_id = m.project_id CROSS JOIN f
"""

LIST_METRICS = """
SELECT CAST(row_number() OVER (ORDER BY day DESC, job_name, project_id) AS INT) AS rank, project_id, job_name,
       day, CAST(coalesce(builds, 0) AS BIGINT) AS builds, CAST(coalesce(fails, 0) AS BIGINT) AS fails,
       p95_duration, avg_duration, max_retries
FROM daily_job_stats ORDER BY day DESC, job_name, project_id LIMIT 1000
"""

FEATURE_WINDOW = "SELECT entity_key, feature_version, event_time, payload FROM feature_rows"

AFTER_WATERMARK = """
SELECT j.id, j.project_id, j.status, j.created_at, j.fetched_at
FROM ci_job_records j LEFT JOIN (SELECT project_id, last_ts FROM ingest_marks WHERE source = 'jobs') m
  ON m.project_id = j.project_id
WHERE m.last_ts IS NULL OR j.created_at > m.last_ts
"""

ADVANCE_WATERMARK = """
WITH rm AS (SELECT project_id, last_ts FROM ingest_marks WHERE source = 'runs'),
     jm AS (SELECT project_id, last_ts FROM ingest_marks WHERE source = 'jobs'),
     rb AS (SELECT r.project_id, 'runs' AS source, max(r.updated_at) AS ts FROM ci_runs r
            LEFT JOIN rm ON rm.project_id = r.project_id
            WHERE rm.last_ts IS NULL OR r.updated_at > rm.last_ts GROUP BY r.project_id),
     jb AS (SELECT j.project_id, 'jobs' AS source, max(j.created_at) AS ts FROM ci_job_records j
            LEFT JOIN jm ON jm.project_id = j.project_id
            WHERE jm.last_ts IS NULL OR j.created_at > jm.last_ts GROUP BY j.project_id),
     b AS (SELECT * FROM rb UNION ALL SELECT * FROM jb)
SELECT coalesce(m.project_id, b.project_id) AS project_id, coalesce(m.source, b.source) AS source,
       coalesce(b.ts, m.last_ts) AS last_ts
FROM (SELECT project_id, source, last_ts FROM ingest_marks) m
FULL JOIN b ON b.project_id = m.project_id AND b.source = m.source
"""

LATE_ARRIVALS = f"""
WITH {pick_cte("f", "ci_job_records", ["project_id", "created_at"], latest=False).strip()}
SELECT f.id AS job_id, f.project_id, f.created_at, f.fetched_at AS first_fetched_at, m.last_ts,
       CAST(floor((epoch_us(f.fetched_at) - epoch_us(f.created_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM f JOIN ingest_marks m ON m.project_id = f.project_id AND m.source = 'jobs' AND m.last_ts IS NOT NULL
WHERE f.created_at <= m.last_ts AND f.fetched_at > m.updated_at
"""

# More jobs: maps, summaries, features, thresholds, patterns --------------------------------------

STAGE_PIVOT = f"""
WITH {NORMALIZED_JOBS.strip()}, s AS (
  SELECT pipeline_id, stage, sum(duration_sec) AS d FROM norm_jobs GROUP BY pipeline_id, stage
)
SELECT pipeline_id, map_from_entries(list(struct_pack(k := stage, v := d))) AS stage_durations
FROM s GROUP BY pipeline_id
"""

_DAILY_GROUPS = f"""
{RAW_JOBS.strip()}, d AS (
  SELECT project_id, name AS job_name, {UTC_DAY.format(c='created_at')} AS day, failure_reason
  FROM raw_jobs WHERE name IS NOT NULL
), c AS (
  SELECT project_id, job_name, day, failure_reason, count(*) AS n FROM d
  WHERE failure_reason IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY project_id, job_name, day ORDER BY n DESC, failure_reason) AS rk
  FROM c
), m AS (
  SELECT project_id, job_name, day,
         map_from_entries(list(struct_pack(k := failure_reason, v := CAST(n AS BIGINT)) ORDER BY rk)) AS et
  FROM r WHERE rk <= 5 GROUP BY ALL
)"""

DAILY_ERROR_TYPES = f"""
WITH {_DAILY_GROUPS.strip()}, g AS (SELECT DISTINCT project_id, job_name, day FROM d)
SELECT g.project_id, g.job_name, g.day,
       coalesce(m.et, CAST(MAP {{}} AS MAP(VARCHAR, BIGINT))) AS error_types
FROM g LEFT JOIN m USING (project_id, job_name, day)
"""

_ERROR_SUMMARY_BODY = """
parsed AS (
  SELECT project_id, job_name, fails, builds,
         list_transform(list_sort(map_entries(CAST(CAST(error_types AS JSON) AS MAP(VARCHAR, BIGINT)))),
                        lambda x: struct_pack(reason := x.key, n := x.value)) AS error_types
  FROM daily_job_stats WHERE fails > 0
), summary AS (
  SELECT project_id, job_name, error_types, CAST(sum(fails) AS BIGINT) AS fails,
         CAST(coalesce(sum(builds), 0) AS BIGINT) AS builds
  FROM parsed GROUP BY project_id, job_name, error_types
), scored AS (
  SELECT *, CASE WHEN builds = 0 THEN 0.0 ELSE 100.0 * fails / builds END AS fail_pct FROM summary
)"""

ERROR_SUMMARY = f"""
WITH {_ERROR_SUMMARY_BODY.strip()}
SELECT project_id, job_name, error_types, fails, builds, fail_pct,
       CASE WHEN fail_pct > 50 THEN 'high' WHEN fail_pct > 20 THEN 'moderate' ELSE 'low' END AS severity
FROM scored
"""

RANKED_ERROR_TYPES = f"""
WITH {_ERROR_SUMMARY_BODY.strip()}, e AS (
  SELECT project_id, job_name, error_types, unnest(error_types) AS x FROM scored
), r AS (
  SELECT project_id, job_name, error_types, x.reason AS reason, x.n AS n,
         row_number() OVER (PARTITION BY project_id, job_name, error_types ORDER BY x.n DESC, x.reason) AS rk
  FROM e
)
SELECT project_id, job_name,
       CAST(to_json(map_from_entries(list_transform(error_types, lambda x: struct_pack(k := x.reason, v := x.n))))
            AS VARCHAR) AS group_key,
       CAST(rk AS INT) AS rank, reason, n, reason || ': ' || CAST(n AS VARCHAR) AS text
FROM r WHERE rk <= 5
"""

TAG_ERRORS = f"""
WITH {pick_cte("latest_jobs", "ci_job_records", ["status", "failure_reason"]).strip()},
t AS (SELECT id, lower(failure_reason) AS r FROM latest_jobs WHERE status = 'failed')
SELECT id AS job_id, list_filter([
    CASE WHEN r LIKE '%timeout%' OR r LIKE '%timed out%' THEN 'timeout' END,
    CASE WHEN r LIKE '%no module%' OR r LIKE '%cannot import%' THEN 'missing_library' END,
    CASE WHEN r LIKE '%connection%' OR r LIKE '%network%' THEN 'network' END,
    CASE WHEN r LIKE '%permission%' OR r LIKE '%access denied%' THEN 'permission' END,
    CASE WHEN r LIKE '%test%' AND r LIKE '%fail%' THEN 'test_failure' END], lambda x: x IS NOT NULL) AS tags
FROM t
"""

LIST_PREDICTIONS = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, run_id) AS INT) AS rank, run_id, model_version,
       feature_version, score, label, created_at
FROM prediction_log WHERE model_version IN (SELECT model_version FROM model_versions WHERE is_current)
ORDER BY created_at DESC, run_id LIMIT 1000
"""

TRIAGE_PREDICTIONS = """
SELECT run_id, model_version, score, label, coalesce(label = 'anomaly' AND score < -0.5, false) AS is_critical
FROM prediction_log
"""

MODEL_INFO = """
SELECT model_version, 'ok' AS status, model_type, feature_version, training_window_start, training_window_end,
       metrics, is_current
FROM model_versions WHERE is_current
"""

_EXPANDED = """
expanded AS (
  SELECT entity_key, feature_version,
         coalesce(TRY_CAST(json_extract_string(payload, '$.dur_total') AS DOUBLE), 0.0) AS dur_total,
         coalesce(TRY_CAST(json_extract_string(payload, '$.stage_build') AS DOUBLE), 0.0) AS stage_build,
         coalesce(TRY_CAST(json_extract_string(payload, '$.stage_test') AS DOUBLE), 0.0) AS stage_test,
         coalesce(TRY_CAST(json_extract_string(payload, '$.stage_deploy') AS DOUBLE), 0.0) AS stage_deploy,
         coalesce(TRY_CAST(json_extract_string(payload, '$.fail_rate') AS DOUBLE), 0.0) AS fail_rate,
         coalesce(TRY_CAST(json_extract_string(payload, '$.max_retries') AS DOUBLE), 0.0) AS max_retries
  FROM feature_rows
)"""

EXPAND_FEATURES = f"WITH {_EXPANDED.strip()} SELECT * FROM expanded"

_FEATURE_NAMES = ["dur_total", "stage_build", "stage_test", "stage_deploy", "fail_rate", "max_retries"]

STANDARDIZE = f"""
WITH {_EXPANDED.strip()}, st AS (
  SELECT {", ".join(f"avg({f}) AS m_{f}, CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS s_{f}"
                    for f in _FEATURE_NAMES)}
  FROM expanded
)
SELECT entity_key, feature_version, {", ".join(f"({f} - m_{f}) / s_{f} AS {f}" for f in _FEATURE_NAMES)}
FROM expanded, st
"""

STAGE_PROFILE = f"""
WITH {RUN_TABLE.strip()}, present AS (
  SELECT n.pipeline_id AS run_id, n.stage, sum(n.duration_sec) AS d FROM norm_jobs n
  WHERE n.pipeline_id IN (SELECT run_id FROM run_table) GROUP BY ALL
), stages AS (SELECT DISTINCT stage FROM present), grid AS (
  SELECT r.run_id, s.stage, coalesce(p.d, 0.0) AS d
  FROM run_table r CROSS JOIN stages s LEFT JOIN present p ON p.run_id = r.run_id AND p.stage = s.stage
)
SELECT stage, avg(d) AS mean, quantile_cont(d, 0.5) AS median, quantile_cont(d, 0.95) AS p95
FROM grid GROUP BY stage
"""

RULE_ANOMALIES = f"""
WITH {RUN_TABLE.strip()}, q AS (
  SELECT quantile_cont(dur_total, 0.9) AS p90 FROM run_table
), slow AS (
  SELECT 'slow' AS kind, run_id, dur_total AS value, p90 AS threshold, false AS critical
  FROM run_table, q WHERE dur_total > p90 ORDER BY run_id LIMIT 10
), failing AS (
  SELECT 'high_failure' AS kind, run_id, fail_rate AS value, 0.2 AS threshold, true AS critical
  FROM run_table WHERE fail_rate > 0.2 ORDER BY run_id LIMIT 10
)
SELECT * FROM slow UNION ALL SELECT * FROM failing
"""

FAILED_JOBS = f"""
WITH {latest_jobs(["project_id", "pipeline", "pipeline_id", "name", "stage", "status", "failure_reason",
                   "created_at"]).strip()},
{pick_cte("runs_now", "ci_runs", ["web_url", "status"]).strip()}, page AS (
  SELECT id AS job_id, coalesce(pipeline.id, pipeline_id) AS run_id, name AS job_name, stage, failure_reason,
         created_at
  FROM latest_jobs WHERE status = 'failed' AND failure_reason IS NOT NULL
  ORDER BY created_at DESC, id DESC LIMIT 100
)
SELECT p.*, r.web_url AS run_url, r.status AS run_status FROM page p LEFT JOIN runs_now r ON r.id = p.run_id
"""

BUILD_RUN_TABLE = f"""
WITH {RUN_TABLE.strip()}, s AS (
  SELECT pipeline_id, stage, sum(duration_sec) AS d FROM norm_jobs GROUP BY pipeline_id, stage
), m AS (
  SELECT pipeline_id, map_from_entries(list(struct_pack(k := stage, v := d))) AS sd FROM s GROUP BY pipeline_id
)
SELECT t.run_id, t.project_id, t.status, t.web_url, t.ts,
       coalesce(m.sd, CAST(MAP {{}} AS MAP(VARCHAR, DOUBLE))) AS stage_durations, t.stage_build, t.stage_test,
       t.stage_deploy, t.dur_total, t.fail_rate, t.max_retries, t.error_text
FROM run_table t LEFT JOIN m ON m.pipeline_id = t.run_id
"""

DESCRIBE_METRICS_BY_PROJECT = f"""
WITH {RUN_TABLE.strip()}, long AS (
  UNPIVOT (SELECT project_id, dur_total, stage_build, stage_test, stage_deploy, fail_rate,
                  CAST(max_retries AS DOUBLE) AS max_retries FROM run_table)
  ON dur_total, stage_build, stage_test, stage_deploy, fail_rate, max_retries
  INTO NAME metric VALUE value
)
SELECT project_id, metric, avg(value) AS mean, quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, min(value) AS min,
       max(value) AS max, CAST(count(*) AS BIGINT) AS count
FROM long WHERE value IS NOT NULL GROUP BY project_id, metric
"""

_THRESHOLDS = f"""
{RUN_TABLE.strip()}, long AS (
  UNPIVOT (SELECT run_id, dur_total, stage_build, stage_test, stage_deploy, fail_rate FROM run_table)
  ON dur_total, stage_build, stage_test, stage_deploy, fail_rate INTO NAME feature VALUE value
), thresholds AS (
  SELECT feature, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
         quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
         avg(value) AS mean, stddev_samp(value) AS std
  FROM long GROUP BY feature
), context AS (
  SELECT l.run_id, l.feature, l.value,
         CASE WHEN l.value > t.p99 THEN 'EXTREME' WHEN l.value > t.p95 THEN 'VERY_HIGH'
              WHEN l.value > t.p90 THEN 'HIGH' WHEN l.value > t.p75 THEN 'MEDIUM_HIGH' ELSE 'NORMAL' END AS level,
         CASE WHEN t.std > 0 THEN (l.value - t.mean) / t.std ELSE 0.0 END AS z, t.p50,
         list_position(['dur_total', 'stage_build', 'stage_test', 'stage_deploy', 'fail_rate'], l.feature) AS pos
  FROM long l JOIN thresholds t USING (feature)
)"""

LEARN_THRESHOLDS = f"WITH {_THRESHOLDS.strip()} SELECT * FROM thresholds"

FEATURE_CONTEXT = f"""
WITH {_THRESHOLDS.strip()}
SELECT run_id, feature, value, level, z, level IN ('HIGH', 'VERY_HIGH', 'EXTREME') AS elevated FROM context
"""

MATCH_PATTERN = f"""
WITH {_THRESHOLDS.strip()}, flags AS (
  SELECT run_id,
         bool_or(feature = 'stage_build' AND level IN ('HIGH', 'VERY_HIGH', 'EXTREME')) AS b,
         bool_or(feature = 'stage_test' AND level IN ('HIGH', 'VERY_HIGH', 'EXTREME')) AS t,
         bool_or(feature = 'fail_rate' AND level IN ('HIGH', 'VERY_HIGH', 'EXTREME')) AS f
  FROM context GROUP BY run_id
), p AS (
  SELECT run_id, CASE WHEN b AND NOT f THEN 1 WHEN b AND f THEN 2 WHEN t THEN 3 WHEN f THEN 4 ELSE 5 END AS k
  FROM flags
)
SELECT run_id,
  ['slow_build_stable', 'slow_build_unstable', 'slow_tests', 'high_failure', 'generic'][k] AS pattern,
  ['cache', 'resources', 'parallel', 'retry', 'review'][k] AS action,
  ['Build', 'Infrastructure', 'Test', 'Reliability', 'General'][k] AS category,
  ['dependencies', 'too few resources', 'sequential execution', 'flakiness', 'unknown'][k] AS cause
FROM p
"""

ESTIMATE_GAIN = f"""
WITH {_THRESHOLDS.strip()}, main AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs(z) DESC, pos) AS rk FROM context
)
SELECT run_id, feature AS main_feature, z, greatest(value - p50, 0.0) AS gain,
       CASE WHEN value <> 0 THEN 100.0 * greatest(value - p50, 0.0) / value ELSE 0.0 END AS gain_pct,
       CASE WHEN abs(z) > 2.5 THEN 'high' WHEN abs(z) > 2 THEN 'medium' ELSE 'low' END AS confidence,
       CASE WHEN feature = 'fail_rate' THEN 'ratio' ELSE 'seconds' END AS gain_unit
FROM main WHERE rk = 1
"""

BUILD_JOB_FEATURES = """
WITH a AS (SELECT max(day) AS as_of FROM daily_job_stats), w AS (
  SELECT s.* FROM daily_job_stats s, a WHERE s.day <= a.as_of AND s.day >= a.as_of - INTERVAL 30 DAY
), g AS (
  SELECT project_id, job_name, avg(p95_duration) AS p95, avg(avg_duration) AS av, sum(fails) AS f,
         sum(builds) AS b, max(max_retries) AS mr
  FROM w GROUP BY project_id, job_name
)
SELECT CAST(project_id AS VARCHAR) || ':' || job_name AS entity_key, 1 AS feature_version,
       MAP {'dur_total': coalesce(p95, 0.0), 'stage_build': coalesce(0.4 * av, 0.0),
            'stage_test': coalesce(0.5 * av, 0.0), 'stage_deploy': coalesce(0.1 * av, 0.0),
            'fail_rate': coalesce(CAST(f AS DOUBLE) / (b + 1), 0.0),
            'max_retries': coalesce(CAST(mr AS DOUBLE), 0.0)} AS payload,
       CAST(timezone('UTC', CAST((SELECT as_of FROM a) AS TIMESTAMP)) AS TIMESTAMPTZ) AS event_time
FROM g
"""


# Daily metrics with error types, and the stored table after an upsert -------------------------------------


def daily_with_errors(raw_filter: str = "TRUE") -> str:
    """CTEs ending in ``computed``: daily metrics plus the top-five error map of raw jobs passing a filter."""
    return f"""
{RAW_JOBS.strip()}, kept AS (SELECT * FROM raw_jobs WHERE {raw_filter}), d AS (
  SELECT project_id, name AS job_name, {UTC_DAY.format(c='created_at')} AS day, status,
         {FINITE_DURATION} AS duration, coalesce(retry, 0) AS retry, failure_reason
  FROM kept WHERE name IS NOT NULL
), c AS (
  SELECT project_id, job_name, day, failure_reason, count(*) AS n FROM d
  WHERE failure_reason IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY project_id, job_name, day ORDER BY n DESC, failure_reason) AS rk
  FROM c
), m AS (
  SELECT project_id, job_name, day,
         map_from_entries(list(struct_pack(k := failure_reason, v := CAST(n AS BIGINT)) ORDER BY rk)) AS et
  FROM r WHERE rk <= 5 GROUP BY ALL
), computed AS (
  SELECT project_id, job_name, day,
         CAST(count(*) FILTER (WHERE status IN ('success', 'failed')) AS BIGINT) AS builds,
         CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS fails,
         quantile_cont(duration, 0.95) AS p95_duration, quantile_cont(duration, 0.99) AS p99_duration,
         avg(duration) AS avg_duration, coalesce(sum(duration), 0.0) AS total_duration,
         CAST(max(retry) AS INT) AS max_retries,
         coalesce(any_value(m.et), CAST(MAP {{}} AS MAP(VARCHAR, BIGINT))) AS error_types
  FROM d LEFT JOIN m USING (project_id, job_name, day) GROUP BY project_id, job_name, day
)"""


def upserted_stats(raw_filter: str = "TRUE") -> str:
    """The stored daily metrics after upserting the computed groups (without updated_at)."""
    return f"""
WITH {daily_with_errors(raw_filter).strip()}, stored AS (
  SELECT project_id, job_name, day, builds, fails, p95_duration, p99_duration, avg_duration, total_duration,
         max_retries, coalesce(CAST(CAST(error_types AS JSON) AS MAP(VARCHAR, BIGINT)),
                               CAST(MAP {{}} AS MAP(VARCHAR, BIGINT))) AS error_types
  FROM daily_job_stats
)
SELECT * FROM computed
UNION ALL
SELECT s.* FROM stored s ANTI JOIN computed c USING (project_id, job_name, day)
"""


RECOMPUTE_RECENT_DAYS = upserted_stats(
    f"{UTC_DAY.format(c='created_at')} BETWEEN DATE '2024-08-29' AND DATE '2024-09-01'")

# Log snippets and the failed-job report -------------------------------------------------------------

# Unicode whitespace, as Java's (?U)\s matches it.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_ERROR_LINE = " OR ".join(f"contains(upper(x), '{w}')" for w in
                          ("ERROR", "FAIL", "EXCEPTION", "FATAL", "TRACEBACK", "✖", "❌"))


def _cut_sql(expr: str) -> str:
    return (f"CASE WHEN length({expr}) > 2000 THEN substring({expr}, 1, 2000) || chr(10) || '... (truncated)' "
            f"ELSE {expr} END")


LOG_SNIPPETS = f"""
WITH logs AS (
  SELECT job_id, arg_max(log, length(log)) AS log FROM ci_job_logs GROUP BY job_id
), l AS (
  SELECT job_id, log, string_split(log, chr(10)) AS lines FROM logs
), h AS (
  SELECT job_id, log, lines, len(lines) AS n,
         list_max(list_transform(lines, lambda x, i:
           CASE WHEN i - 1 > greatest(0, len(lines) - 200) AND ({_ERROR_LINE}) THEN i - 1 END)) AS hit
  FROM l
), t AS (
  SELECT *, list_slice(lines, n - least(n, 100) + 1, n) AS tail FROM h
), k AS (
  SELECT *, list_filter(list_transform(tail, lambda x, i:
              CASE WHEN NOT regexp_full_match(x, '{_WS}*') THEN i END), lambda y: y IS NOT NULL)[1] AS first_text
  FROM t
), s AS (
  SELECT *,
    array_to_string(list_slice(lines, greatest(0, hit - 5) + 1, n), chr(10)) AS around,
    CASE WHEN first_text IS NULL THEN '' ELSE array_to_string(list_slice(tail, first_text, len(tail)), chr(10))
    END AS tail_text
  FROM k
)
SELECT job_id,
  CASE WHEN log IS NULL OR regexp_full_match(log, '{_WS}*') THEN NULL
       WHEN n <= 10 THEN substring(log, 1, 2000)
       WHEN hit IS NOT NULL THEN {_cut_sql("around")}
       WHEN length(regexp_replace({_cut_sql("tail_text")}, '^{_WS}+|{_WS}+$', '', 'g')) < 50 THEN NULL
       ELSE {_cut_sql("tail_text")} END AS snippet
FROM s
"""


def _category_sql(text: str) -> str:
    """The error-category rules as a SQL CASE over lower-cased ``text``."""
    from runlens.functions.text import ERROR_CATEGORY_RULES, UNKNOWN_CATEGORY
    arms = []
    for name, tests in ERROR_CATEGORY_RULES:
        cond = " OR ".join("(" + " AND ".join(f"contains({text}, '{w}')" for w in words) + ")" for words in tests)
        arms.append(f"WHEN {cond} THEN '{name}'")
    return f"CASE {' '.join(arms)} ELSE '{UNKNOWN_CATEGORY}' END"


def _greatest(table: str, *order: str) -> str:
    """Per id, the row that is greatest in the given columns, nulls lowest."""
    ranks = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ranks}) = 1)"


STAGE_DURATION_TREND = f"""
WITH jobs AS (SELECT * REPLACE (CASE WHEN NOT isnan(duration) THEN duration END AS duration) FROM ci_job_records), b AS (
  SELECT project_id, duration, CAST(date_trunc('week', {UTC_DAY.format(c='created_at')}) AS DATE) AS week,
    CASE WHEN lower(stage) LIKE '%build%' OR lower(stage) LIKE '%pre%' THEN 'build' WHEN lower(stage) LIKE '%test%' THEN 'test'
         WHEN lower(stage) LIKE '%deploy%' OR lower(stage) LIKE '%release%' THEN 'deploy' END AS bucket
  FROM {_greatest("jobs", "fetched_at", "duration", "stage", "created_at", "project_id")} WHERE duration IS NOT NULL
), w AS (
  SELECT project_id, bucket, week, count(*) AS jobs, quantile_cont(duration, 0.5) AS p50, quantile_cont(duration, 0.95) AS p95
  FROM b WHERE bucket IS NOT NULL GROUP BY ALL
)
SELECT w.*, w.p50 - o.p50 AS p50_change, w.p95 - o.p95 AS p95_change
FROM w LEFT JOIN w o ON o.project_id = w.project_id AND o.bucket = w.bucket AND o.week + 7 = w.week
"""

RETRY_EFFECTIVENESS = f"""
WITH last AS (SELECT * FROM ci_job_attempts QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY attempt DESC) = 1)
SELECT name AS job_name, count(*) AS retried_jobs, count(*) FILTER (WHERE last.status = 'success') AS recovered_jobs,
       count(*) FILTER (WHERE last.status = 'success') / count(*) AS recovered_share
FROM last JOIN {_greatest("ci_job_records", "fetched_at", "name")} j ON j.id = last.job_id
WHERE attempt > 1 AND name IS NOT NULL GROUP BY name
"""

RUNNER_FAILURE_RATES = f"""
WITH j AS (
  SELECT runner.id AS runner_id, status, {_category_sql("lower(failure_reason)")} AS category
  FROM {_greatest("ci_job_records", "fetched_at", "runner.id", "status", "failure_reason")} WHERE runner.id IS NOT NULL
), top AS (
  SELECT runner_id, category, count(*) AS n FROM j WHERE status = 'failed' AND category <> 'unknown' GROUP BY runner_id, category
  QUALIFY row_number() OVER (PARTITION BY runner_id ORDER BY n DESC, category) = 1
), names AS (SELECT runner.id AS runner_id, max(runner.description) AS description FROM ci_job_records GROUP BY ALL)
SELECT runner_id, any_value(description) AS description, count(*) AS jobs,
       count(*) FILTER (WHERE status IN ('success', 'failed')) AS builds, count(*) FILTER (WHERE status = 'failed') AS fails,
       coalesce(count(*) FILTER (WHERE status = 'failed') / nullif(count(*) FILTER (WHERE status IN ('success', 'failed')), 0), 0)
         AS fail_share,
       any_value(top.category) AS top_category, coalesce(any_value(n), 0) AS top_category_fails
FROM j LEFT JOIN top USING (runner_id) LEFT JOIN names USING (runner_id) GROUP BY runner_id
"""

FAILURE_SIGNATURES = f"""
SELECT project_id, trim(regexp_replace(regexp_replace(lower(failure_reason), '[0-9]+', '#', 'g'), '[ \\t\\n\\r]+', ' ', 'g'), ' ')
         AS signature,
       count(*) AS jobs, count(DISTINCT failure_reason) AS texts, count(DISTINCT name) AS job_names,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM {_greatest("ci_job_records", "fetched_at", "status", "failure_reason", "name", "created_at", "project_id")}
WHERE status = 'failed' AND failure_reason IS NOT NULL GROUP BY ALL
"""

BRANCH_OUTAGES = f"""
WITH r AS (
  SELECT r.* FROM {_greatest("ci_runs", "fetched_at", "status", "created_at", "project_id", "ref")} r
  JOIN ci_projects p ON p.project_id = r.project_id AND p.default_branch = r.ref WHERE status IN ('success', 'failed')
), s AS (
  SELECT *, lag(status) OVER w AS before,
    first_value(CASE WHEN status = 'success' THEN struct_pack(id, created_at) END IGNORE NULLS) OVER (
      PARTITION BY project_id ORDER BY created_at, id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS fixed
  FROM r WINDOW w AS (PARTITION BY project_id ORDER BY created_at, id)
)
SELECT project_id, arg_min(id, (created_at, id)) AS first_run_id, min(created_at) AS started_at, count(*) AS failed_runs,
       fixed.id AS fixed_run_id, fixed.created_at AS recovered_at,
       CAST(floor((epoch_us(fixed.created_at) - epoch_us(min(created_at))) / 1000000) AS BIGINT) AS down_seconds
FROM s WHERE status = 'failed' GROUP BY project_id, fixed
"""


def _remedies_sql() -> str:
    from runlens.functions.text import ERROR_REMEDIES
    rows = ", ".join("('{}', [{}])".format(k, ", ".join("'" + t.replace("'", "''") + "'" for t in v))
                     for k, v in ERROR_REMEDIES.items())
    return f"SELECT * FROM (VALUES {rows}) AS rem(category, remedies)"


JOB_ERROR_REPORT = f"""
WITH {latest_jobs(["pipeline", "pipeline_id", "pipeline_url", "landing_file", "name", "stage", "status",
                   "failure_reason"]).strip()},
{pick_cte("runs_now", "ci_runs", ["web_url"]).strip()}, f AS (
  SELECT id AS job_id,
         coalesce(pipeline.id, pipeline_id,
                  TRY_CAST(nullif(regexp_extract(landing_file, 'jobs_(\\d+)', 1), '') AS BIGINT)) AS run_id,
         name AS job_name, stage, failure_reason, pipeline.web_url AS nested_url,
         coalesce({_category_sql("lower(failure_reason)")}, 'unknown') AS category
  FROM latest_jobs WHERE status = 'failed'
)
SELECT f.job_id, f.run_id, f.job_name, f.stage, f.failure_reason, f.category, rem.remedies,
       coalesce(snip.snippet, f.failure_reason) AS evidence, coalesce(r.web_url, f.nested_url) AS run_url
FROM f
LEFT JOIN runs_now r ON r.id = f.run_id
LEFT JOIN ({LOG_SNIPPETS}) snip ON snip.job_id = f.job_id
LEFT JOIN ({_remedies_sql()}) rem ON rem.category = f.category
"""

ERROR_REMEDIES = f"""
WITH {latest_jobs(["failure_reason"]).strip()}, c AS (
  SELECT id AS job_id, coalesce({_category_sql("lower(failure_reason)")}, 'unknown') AS category FROM latest_jobs
)
SELECT c.job_id, c.category, rem.remedies FROM c LEFT JOIN ({_remedies_sql()}) rem ON rem.category = c.category
"""

REFERENCE_SQL = {
    "daily_job_metrics": DAILY_JOB_METRICS,
    "normalize_jobs": NORMALIZE_JOBS,
    "normalize_runs": NORMALIZE_RUNS,
    "latest_job_state": LATEST_JOB_STATE,
    "job_flags": JOB_FLAGS,
    "orphan_jobs": ORPHAN_JOBS,
    "run_failure_stats": RUN_FAILURE_STATS,
    "run_error_text": RUN_ERROR_TEXT,
    "run_bucket_metrics": RUN_BUCKET_METRICS,
    "describe_metrics": DESCRIBE_METRICS,
    "duration_profile": DURATION_PROFILE,
    "retry_profile": RETRY_PROFILE,
    "stability_profile": STABILITY_PROFILE,
    "analyze_runs": ANALYZE_RUNS,
    "project_run_summary": PROJECT_RUN_SUMMARY,
    "slow_runs": SLOW_RUNS,
    "high_failure_runs": HIGH_FAILURE_RUNS,
    "fastest_runs": FASTEST_RUNS,
    "iqr_outliers": IQR_OUTLIERS,
    "classify_errors": CLASSIFY_ERRORS,
    "top_failing_jobs": TOP_FAILING_JOBS,
    "top_failure_reasons": TOP_FAILURE_REASONS,
    "flaky_jobs": FLAKY_JOBS,
    "queue_pressure": QUEUE_PRESSURE,
    "error_totals": ERROR_TOTALS,
    "daily_error_categories": DAILY_ERROR_CATEGORIES,
    "metric_totals": METRIC_TOTALS,
    "prediction_totals": PREDICTION_TOTALS,
    "warehouse_counts": WAREHOUSE_COUNTS,
    "list_metrics": LIST_METRICS,
    "feature_window": FEATURE_WINDOW,
    "after_watermark": AFTER_WATERMARK,
    "advance_watermark": ADVANCE_WATERMARK,
    "late_arrivals": LATE_ARRIVALS,
    "stage_pivot": STAGE_PIVOT,
    "daily_error_types": DAILY_ERROR_TYPES,
    "error_summary": ERROR_SUMMARY,
    "ranked_error_types": RANKED_ERROR_TYPES,
    "tag_errors": TAG_ERRORS,
    "list_predictions": LIST_PREDICTIONS,
    "triage_predictions": TRIAGE_PREDICTIONS,
    "model_info": MODEL_INFO,
    "expand_features": EXPAND_FEATURES,
    "standardize": STANDARDIZE,
    "stage_profile": STAGE_PROFILE,
    "rule_anomalies": RULE_ANOMALIES,
    "failed_jobs": FAILED_JOBS,
    "build_run_table": BUILD_RUN_TABLE,
    "describe_metrics_by_project": DESCRIBE_METRICS_BY_PROJECT,
    "learn_thresholds": LEARN_THRESHOLDS,
    "feature_context": FEATURE_CONTEXT,
    "match_pattern": MATCH_PATTERN,
    "estimate_gain": ESTIMATE_GAIN,
    "build_job_features": BUILD_JOB_FEATURES,
    "recompute_recent_days": RECOMPUTE_RECENT_DAYS,
    "log_snippets": LOG_SNIPPETS,
    "job_error_report": JOB_ERROR_REPORT,
    "error_remedies": ERROR_REMEDIES,
    "stage_duration_trend": STAGE_DURATION_TREND,
    "retry_effectiveness": RETRY_EFFECTIVENESS,
    "runner_failure_rates": RUNNER_FAILURE_RATES,
    "failure_signatures": FAILURE_SIGNATURES,
    "branch_outages": BRANCH_OUTAGES,
}


def reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
