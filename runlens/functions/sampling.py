"""Seeded per-row random numbers and exact-size selection without a global sort."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, salt: str, *cols: str | F.Column) -> F.Column:
    """A reproducible draw in [0, 1) from the row's key columns, a seed and a salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53))


def select_smallest(df: DataFrame, u: str, m: int, n: int, order: list[str]) -> DataFrame:
    """Mark exactly the ``m`` rows with the smallest ``u`` (ties by ``order``) as ``_picked``.

    ``u`` is uniform on [0, 1), so about ``m`` rows lie below ``m / n``. The exact
    cut is found inside a band of width ~10 / sqrt(n) around it: rows below the
    band are picked, the band itself (about 10 sqrt(n) rows) is ranked, rows above
    are not. The band is widened in the rare case that it misses the cut.
    """
    if m <= 0:
        return df.withColumn("_picked", F.lit(False))
    if m >= n:
        return df.withColumn("_picked", F.lit(True))
    frac = m / n
    width = 5.0 / math.sqrt(n)
    while True:
        lo, hi = max(0.0, frac - width), min(1.0, frac + width)
        counts = df.agg(F.count_if(F.col(u) < lo).alias("below"),
                        F.count_if((F.col(u) >= lo) & (F.col(u) < hi)).alias("band")).first()
        below, band = counts["below"], counts["band"]
        if below <= m <= below + band or (lo == 0.0 and hi == 1.0):
            break
        width *= 4
    need = m - below
    band_rows = (df.where((F.col(u) >= lo) & (F.col(u) < hi)).select(*order, u)
                 .orderBy(u, *order).limit(need).select(*order).withColumn("_in_band", F.lit(True)))
    marked = df.join(band_rows, order, "left")
    return marked.withColumn("_picked", (F.col(u) < lo) | F.coalesce(F.col("_in_band"), F.lit(False))).drop("_in_band")
