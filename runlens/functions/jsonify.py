"""Whole records as JSON text, with non-finite numbers as null at any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def sanitize(c: Column, dtype: T.DataType) -> Column:
    """Replace NaN and +-infinity by null inside a column of any nesting."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    if isinstance(dtype, T.StructType):
        if not any(_has_float(f.dataType) for f in dtype.fields):
            return c
        return F.when(c.isNull(), F.lit(None)).otherwise(
            F.struct(*[sanitize(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType) and _has_float(dtype.elementType):
        return F.transform(c, lambda x: sanitize(x, dtype.elementType))
    if isinstance(dtype, T.MapType) and _has_float(dtype.valueType):
        return F.transform_values(c, lambda k, v: sanitize(v, dtype.valueType))
    return c


def _has_float(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_float(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_float(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_float(dtype.valueType)
    return False


def sanitized_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[Column]:
    return [sanitize(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields
            if f.name not in exclude]


def record_json(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """The row (minus ``exclude``) as one JSON object: nulls kept, timestamps as UTC ISO text."""
    return F.to_json(F.struct(*sanitized_columns(df, exclude)), JSON_OPTIONS)


def sanitize_records(jobs: DataFrame) -> DataFrame:
    """Every landed job record kept whole as JSON text (repeats kept)."""
    return jobs.select(F.col("id").alias("job_id"), "fetched_at",
                       record_json(jobs, exclude=("fetched_at",)).alias("source_data"))
