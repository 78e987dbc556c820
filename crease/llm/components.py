"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import checkpoint_root

SALTS = 64


def kept_on_disk(df: DataFrame) -> DataFrame:
    """The table as written to the shared checkpoint folder, so that neither plans nor lost executors repeat its work."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest of a and all its neighbours.

    A node may hold a third of all links, so the join spreads it over salts. The
    repeated rows are more than the planner expects; the hint keeps it from
    broadcasting them.
    """
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    spread = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return links.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(
        spread.hint("merge"), ["a", "salt"]
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes with a larger or smaller neighbour.

    ``links`` has columns a and b; direction and repeats don't matter. Links are
    turned towards ever smaller nodes until each node points at the smallest of
    its component (large-star and small-star steps in turn). Smallest nodes
    themselves aren't listed.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, before = kept_on_disk(down), None
    while (now := down.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()) != before:
        before = now
        both = down.union(down.select("b", "a"))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _with_smallest(large)
        pairs = F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        down = kept_on_disk(small.select(F.explode(pairs).alias("link")).select("link.*").where("a <> b").distinct())
    return down.select(F.col("a").alias("node"), F.col("b").alias("component"))
