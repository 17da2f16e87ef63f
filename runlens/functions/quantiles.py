"""Percentile helpers.

Exact percentiles interpolate linearly between order statistics (the usual
"type 7" definition), which is Spark's ``percentile``. Spark aggregates it
partially on each task as a value -> count map, so grouped percentiles over many
small groups (a job's day, a run's stage) shuffle little. Approximate variants
use a bounded-memory sketch (``percentile_approx``) and always return a value
taken from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from runlens.functions.columns import col

# Rank accuracy of the approximate percentiles: relative rank error 1/accuracy.
DEFAULT_ACCURACY = 10_000


def exact_percentiles(value: str | Column, probs: Sequence[float], frequency: str | Column | None = None) -> Column:
    """Aggregate giving an array of exact percentiles, one per probability."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if frequency is None:
        return F.percentile(col(value), arr)
    return F.percentile(col(value), arr, col(frequency))


def approx_percentiles(value: str | Column, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Aggregate giving approximate percentiles from a mergeable sketch."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    return F.percentile_approx(col(value), arr, accuracy)


# Sketch accuracy used to bracket exact ranks: each bracket spans about 6 n / accuracy ranks.
BRACKET_ACCURACY = 100_000


def grouped_exact_quantiles(df, value: str, probs: Sequence[float], by: Sequence[str] = (),
                            accuracy: int = BRACKET_ACCURACY, out: str = "quantiles"):
    """Exact linearly interpolated percentiles per group, without gathering a group in one task.

    Returns one row per group that has non-null values: the group columns, ``n``
    and ``out`` (an array with one percentile per probability, equal to Spark's
    ``percentile``). Groups of every size take the same three passes:

    1. per group, the count and a mergeable sketch (``percentile_approx``) at
       ``p - 3/accuracy`` and ``p + 3/accuracy``, which bracket the ranks that the
       interpolation at ``p`` needs, or miss them by one rank in a small group;
    2. per group and probability, the exact count of values below the bracket,
       and the nearest value on either side of it;
    3. the values inside each bracket, counted per distinct value (so a value
       repeated by a third of all rows is one row), ranked by a running sum;
       the needed ranks are read off and interpolated.

    Only step 3 orders rows: at most about ``6 n / accuracy`` distinct values per
    group and probability. A rank outside its bracket raises an error.
    """
    keys = list(by) or ["_g"]
    probs = [float(p) for p in probs]
    k = len(probs)
    eps = 3.0 / accuracy
    edges = [max(0.0, p - eps) for p in probs] + [min(1.0, p + eps) for p in probs]
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not by:
        vals = vals.withColumn("_g", F.lit(0))
    brackets = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(e) for e in edges]), accuracy).alias("_b"),
    ).select(*keys, "n", F.slice("_b", 1, k).alias("_lo"), F.slice("_b", k + 1, k).alias("_hi"))
    # Without grouping the brackets are a single row; otherwise adaptive execution decides.
    joined = vals.join(brackets if by else F.broadcast(brackets), keys)
    v = F.col("_v")
    pos = [(F.col("n") - 1) * F.lit(p) for p in probs]
    lows, highs = ([F.col(side)[i] for i in range(k)] for side in ("_lo", "_hi"))
    targets = joined.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.struct(F.count_if(v < lows[i]).alias("below"), F.max(F.when(v < lows[i], v)).alias("before"),
                   F.min(F.when(v > highs[i], v)).alias("after")).alias(f"_t{i}") for i in range(k)],
    ).select(*keys, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), pos[i].alias("_pos"), F.col(f"_t{i}").alias("_t"))
        for i in range(k)])).alias("t")).select(*keys, "n", "t._i", "t._pos", "t._t.*")
    band = joined.select(*keys, "_v", F.explode(F.array_compact(F.array(*[
        F.when((v >= lows[i]) & (v <= highs[i]), F.lit(i)) for i in range(k)]))).alias("_i"))
    counted = band.groupBy(*keys, "_i", "_v").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_last", F.sum("_c").over(running))

    def value_at(rank):
        """The value at a rank counted from the start of the bracket, or next to the bracket."""
        inside = F.max(F.when((F.col("_last") - F.col("_c") < rank) & (rank <= F.col("_last")), v))
        return F.coalesce(inside, F.max(F.when(rank == 0, F.col("before"))),
                          F.when(F.max(rank) == F.max("_last") + 1, F.max("after")))

    lower, higher = F.floor("_pos"), F.ceil("_pos")
    picked = targets.join(ranked, keys + ["_i"], "left").groupBy(*keys, "n", "_i", "_pos").agg(
        value_at(lower + 1 - F.col("below")).alias("_vlo"), value_at(higher + 1 - F.col("below")).alias("_vhi"))
    value_or_error = F.when(F.col("_vlo").isNull() | F.col("_vhi").isNull(), _missed()).when(
        lower == higher, F.col("_vlo")).otherwise(
        (higher - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - lower) * F.col("_vhi"))
    values = picked.select(*keys, "n", F.struct("_i", value_or_error.alias("_q")).alias("e")).groupBy(*keys, "n").agg(
        F.transform(F.array_sort(F.collect_list("e")), lambda e: e["_q"]).alias(out))
    # A missing percentile must not shift those after it.
    result = values.withColumn(out, F.when(F.size(out) == k, F.col(out)).otherwise(_missed()))
    return result if by else result.drop("_g")


def _missed() -> Column:
    return F.raise_error(F.lit("a bracket missed its rank"))


def with_quantiles(agg, df, value: str, probs: Sequence[float], by: Sequence[str] = (), out: str = "_p"):
    """Attach exact percentiles of ``value`` per group to a per-group aggregate ``agg``.

    Groups without values get a null array; with no grouping, ``agg`` has one
    row and keeps it even when ``df`` is empty.
    """
    q = grouped_exact_quantiles(df, value, probs, by=by, out=out).drop("n")
    if by:
        return agg.join(q, list(by), "left")
    return agg.withColumn("_g", F.lit(0)).join(F.broadcast(q.withColumn("_g", F.lit(0))), "_g", "left").drop("_g")


# Grid of sketch quantiles used to bracket arbitrary per-group ranks.
RANK_GRID = 10_000


def values_at_ranks(df, value: str, targets, by: Sequence[str], accuracy: int = BRACKET_ACCURACY,
                    grid: int = RANK_GRID):
    """Exact values at given 1-based ranks (ascending order) per group.

    ``targets`` has the group columns, ``_t`` (a target id) and ``_rank``.
    Returns the group columns, ``_t`` and ``_value``. Each rank is bracketed
    between two points of a grid of sketch quantiles (rank error at most
    n/accuracy); values below the bracket are counted exactly, and the distinct
    values inside it are ranked: about n/grid + 4n/accuracy values per target,
    never the whole group.
    """
    keys = list(by)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # One text literal instead of thousands of expressions.
    probs = F.split(F.lit(" ".join(str(i / grid) for i in range(grid + 1))), " ").cast("array<double>")
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", probs, accuracy).alias("_grid"))
    margin = 2.0 / accuracy
    frac = F.col("_rank") / F.col("_n")
    lo_i = F.greatest(F.lit(0), F.floor((frac - margin) * grid)).cast("int")
    hi_i = F.least(F.lit(grid), F.ceil((frac + margin) * grid)).cast("int")
    brackets = targets.join(sketch, keys, "inner").select(
        *keys, "_t", "_rank", F.element_at("_grid", lo_i + 1).alias("_lo"),
        F.element_at("_grid", hi_i + 1).alias("_hi"))
    joined = vals.join(brackets, keys, "inner")
    below = joined.groupBy(*keys, "_t").agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    counted = (joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
               .groupBy(*keys, "_t", "_v").agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(*keys, "_t").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_last", F.sum("_c").over(running)).withColumn(
        "_first", F.col("_last") - F.col("_c") + 1)
    want = below.join(brackets.select(*keys, "_t", "_rank"), keys + ["_t"], "inner").select(
        *keys, "_t", (F.col("_rank") - F.col("_below")).alias("_r"))
    hit = ranked.join(want, keys + ["_t"], "right").where(
        F.col("_first").isNull() | ((F.col("_first") <= F.col("_r")) & (F.col("_r") <= F.col("_last"))))
    return hit.groupBy(*keys, "_t").agg(F.max("_v").alias("_v")).select(
        *keys, "_t", F.when(F.col("_v").isNull(), _missed())
        .otherwise(F.col("_v")).alias("_value"))
