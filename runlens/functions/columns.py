"""Column expressions shared by the operators.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_id() -> Column:
    """Run id of a projected job row (see ``records.job_view``): nested run id, else ``pipeline_id``."""
    return F.coalesce(F.col("pipeline_run"), F.col("pipeline_id"))


def record_run_id() -> Column:
    """Run id of a whole job record: the nested ``pipeline.id``, else the flat ``pipeline_id``."""
    return F.coalesce(F.col("pipeline.id"), F.col("pipeline_id"))


def run_id_from_file(path: str | Column = "landing_file") -> Column:
    """Run id carried by a landing file name such as ``<project>/jobs_<run>.json``."""
    digits = F.regexp_extract(col(path), r"jobs_(\d+)", 1)
    return F.when(digits != "", digits.cast("bigint"))


def run_id_or_file() -> Column:
    """Run id with the landing file name as the last fallback."""
    return F.coalesce(run_id(), run_id_from_file())


def finite(c: str | Column) -> Column:
    """The value, or null when it is NaN or infinite (Spark orders NaN above all numbers)."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: dt.date) -> dt.datetime:
    """Midnight UTC of a date, as an aware datetime for literal comparisons."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value) -> dt.date | None:
    """Accept a date, a datetime or ISO text for date parameters."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """num / den as double, ``default`` when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def strip_ws(c: str | Column) -> Column:
    """Trim every kind of whitespace (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
