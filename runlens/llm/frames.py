"""Running a Python function over the rows of a DataFrame, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

# Rows handled at once hold about this much data in their input columns; one longer row is handled alone.
BLOCK_BYTES = 4 << 20


def blocks(batch: pa.RecordBatch, position: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose column at ``position`` holds about ``limit`` bytes."""
    if batch.num_rows == 0:
        return
    whole = batch.column(position).nbytes
    if whole <= limit:
        yield batch
        return
    lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(position)), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for row, length in enumerate(lengths):
        if size and size + length > limit:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += int(length)
    yield batch.slice(start)


def annotate(df: DataFrame, inputs: list[str], start: Callable, fields: StructType, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the columns ``fields``, computed in Python from the columns ``inputs``.

    ``start()`` runs once per task and returns a function that takes the input
    columns of some rows as Python lists and returns one list per new column.
    The first input must be a string or binary column; it bounds the block size.
    All other columns pass through. A new column replaces an existing one of the
    same name.
    """
    names = df.columns
    plain = df.toDF(*[f"c{i}" for i in range(len(names))])
    kept = [i for i, name in enumerate(names) if name not in fields.names]  # replaced columns need not travel back
    schema = StructType([*[plain.schema[i] for i in kept], *[StructField(f"r{i}", f.dataType) for i, f in enumerate(fields)]])
    positions = [names.index(name) for name in inputs]
    kinds = [to_arrow_type(f.dataType) for f in fields]
    labels = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in blocks(batch, positions[0], block_bytes):
                made = work(*[part.column(p).to_pylist() for p in positions])
                arrays = [pa.array(values, kind) for values, kind in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in kept], *arrays], names=labels)

    out = plain.mapInArrow(run, schema)
    return out.select(*[F.col(f"c{i}").alias(names[i]) for i in kept],
                      *[F.col(f"r{i}").alias(f.name) for i, f in enumerate(fields)])
