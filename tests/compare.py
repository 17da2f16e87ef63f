"""Row comparison of Spark results with DuckDB results, order-insensitive, floats with tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ci_projects", "ci_runs", "ci_job_records", "ci_job_logs", "ingest_marks", "daily_job_stats",
          "feature_rows", "online_features", "model_versions", "prediction_log", "score_requests", "ci_job_attempts"]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is None and v == v.normalize():
            return v.date().isoformat()  # a DATE column read through pandas
        v = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return v.isoformat()
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    zone = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "timestamp":
            got[field.name] = pd.to_datetime(got[field.name]).dt.tz_localize(zone)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = normalized(got, list(got.columns)), normalized(expected, list(expected.columns))
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
