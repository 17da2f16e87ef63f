"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node with a link.

    ``links`` has the columns ``a`` and ``b``. Rounds alternate two steps: a node's
    larger neighbours, then its smaller ones, are linked to its smallest neighbour.
    The table never has more rows than links at the start. Each round is written to
    the shared folder, so a lost executor costs one round at most.
    """
    nearest = lambda t: t.groupBy("a").agg(F.min("b").alias("low"))
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = nearest(both).withColumn("low", F.least("low", "a"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(nearest(large), "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                                                       F.struct("a", F.col("low").alias("b")))).alias("x"))
        now = materialize(small.select("x.*").where("a <> b").distinct(), "links")
        seen = tuple(now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).head())
        if seen == state:
            roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        state = seen
