"""Short codes for vectors: each part of a vector is replaced by the number of a similar codebook entry.

The nearest entry is found by Orchard's method. Every entry has a list of all entries,
nearest first. A search walks the list of the best entry so far, jumps to the list of any
better one, and ends where the list is more than twice as far from its owner as the part
is: by the triangle inequality, nothing behind can be nearer. Integer arithmetic makes
all results exact, however the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from runlens.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 1 << 24  # larger components count as this, which keeps squared distances within 64 bits
ROWS = 4096  # vectors handled at once


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest entry, the first if several are as near."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(between, axis=1, kind="stable")
    # A last column ends every list.
    reach = np.concatenate([np.take_along_axis(between, lists, 1), np.full((len(entries), 1), np.iinfo(np.int64).max)], 1)
    best, distance = np.zeros(len(points), np.int64), ((points - entries[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    active, place = np.arange(len(points)), np.zeros(len(points), np.int64)
    while True:
        going = reach[best[active], place] <= 4 * distance[active]
        active, place = active[going], place[going]
        if not len(active):
            return best, distance
        entry = lists[best[active], place]
        place += 1
        new = np.flatnonzero(~seen[active, entry])
        row, entry = active[new], entry[new]
        seen[row, entry] = True
        found = ((points[row] - entries[entry]) ** 2).sum(1)
        better = (found < distance[row]) | (found == distance[row]) & (entry < best[row])
        best[row[better]], distance[row[better]] = entry[better], found[better]
        place[new[better]] = 0


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            some = batch.slice(at, ROWS)
            yield some, some.column(column).flatten().to_numpy().reshape(some.num_rows, -1)


def integer_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Replace ``vector`` by its components times 256, rounded down.

    Rows are left out if the vector is null or empty, has null or non-finite
    components, or another length than most.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    common = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").head()
    bound = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long")
    return usable.where(F.size(vector) == (common["size"] if common else 0)).withColumn(vector, F.transform(vector, bound))


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part of the integer vectors; none for an empty table.

    It starts with the vectors of the smallest ids (null ids last, ties by vector).
    In each round every entry moves to the mean, rounded down, of the parts nearest
    to it; entries that are nearest to none stay.
    """
    first = vectors.orderBy(F.asc_nulls_last(key), vector).limit(entries).select(F.col(vector).alias("v")).collect()
    if not first:
        return []
    books = np.array_split(np.array([r.v for r in first], np.int64), parts, axis=1)
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]  # sums, then the count
            for _, matrix in _matrices(batches, 0):
                for total, book, points in zip(totals, books, np.array_split(matrix, len(books), axis=1)):
                    np.add.at(total, nearest_entries(points, book)[0], np.pad(points, ((0, 0), (0, 1)), constant_values=1))
            for part, total in enumerate(totals):
                entry, place = np.nonzero(np.broadcast_to(total[:, -1:], total.shape))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place), pa.array(total[entry, place])],
                                                 names=["part", "entry", "place", "total"])

        sums = vectors.select(vector).mapInArrow(run, "part long, entry long, place long, total long")
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
            totals[row.part][row.entry, row.place] = row.total
        books = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b) for t, b in zip(totals, books)]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], vector: str = "embedding") -> DataFrame:
    """Add ``code`` (two hex digits for each part) and ``error`` (squared distance to the entries) to integer vectors, and drop these.

    Existing columns of these names are replaced; all others stay.
    """
    kept = [c for c in vectors.columns if c not in (vector, "code", "error")]
    rows = vectors.select(vector, *kept).toDF("v", *[f"c{i}" for i in range(len(kept))])
    schema = StructType([*rows.schema[1:], StructField("r0", StringType()), StructField("r1", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, 0):
            found = [nearest_entries(points, book) for points, book in zip(np.array_split(matrix, len(books), axis=1), books)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(d for _, d in found))],
                                             names=schema.names)

    return rows.mapInArrow(run, schema).toDF(*kept, "code", "error")


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """The table with ``code`` and ``error`` in place of the vectors, and the codebooks that the codes refer to.

    Repeated rows count each time. See ``integer_vectors`` for the rows left out.
    """
    whole = materialize(integer_vectors(vectors, vector), "vectors")
    books = learn_codebooks(whole, key, vector)
    return encode_vectors(whole, books, vector), books
