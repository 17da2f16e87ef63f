"""Reading the stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a table that a job keeps, or None before its first write. Any other failure is raised.

    With a ``schema``, a folder whose first write stopped halfway reads as empty.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
