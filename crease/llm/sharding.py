"""Reproducible shuffles of rows into shards whose sizes differ by one at most.

Rows get gapless numbers, a Feistel network permutes the numbers, and the new
number gives shard and slot by division. Anyone who knows a row's number, the
row count and the seed can compute where the row went.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUCKETS = 4096
ROUNDS = 6


def _quotient(a: Column, b: Column) -> Column:
    return ((a - a % b) / b).cast("long")


def permuted(number: Column, n: Column, seed: int = 0) -> Column:
    """Where a keyed permutation of 0 .. n - 1 puts ``number``.

    The network permutes the cells of a nearly square grid of n cells or a few
    more. A number that lands on a cell beyond n goes through it again until it
    lands inside. That takes at most as many further steps as there are cells
    beyond n, and only about one number in sqrt(n) needs any.
    """
    width = F.ceil(F.sqrt(n)).cast("long")
    height = _quotient(n + width - 1, width)

    def one_round(cell: Column, i: Column) -> Column:
        x, y = cell["x"], cell["y"]
        shifted_x = (x + F.pmod(F.xxhash64(F.lit(seed), i, y), width)) % width
        shifted_y = (y + F.pmod(F.xxhash64(F.lit(seed), i, x), height)) % height
        return F.struct(
            F.when(i % 2 == 0, shifted_x).otherwise(x).alias("x"), F.when(i % 2 == 0, y).otherwise(shifted_y).alias("y")
        )

    def network(number: Column) -> Column:
        start = F.struct((number % width).alias("x"), _quotient(number, width).alias("y"))
        rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
        return F.aggregate(rounds, start, one_round, lambda cell: cell["x"] + cell["y"] * width)

    def walk(first: Column) -> Column:
        further = F.sequence(F.lit(1).cast("long"), width * height - n)
        inside = F.aggregate(further, first, lambda at, _: F.when(at < n, at).otherwise(network(at)))
        return F.when(first < n, first).otherwise(inside)

    # A transform over one element computes the first pass once for both uses.
    return F.transform(F.array(network(number)), walk)[0]


def assign_shards(rows: DataFrame, n_shards: int, seed: int = 0, buckets: int = BUCKETS) -> DataFrame:
    """The rows with ``shard`` (0 to n_shards - 1) and ``slot`` (from 0 without gaps in each shard).

    Rows are numbered in the order of a hash over all their columns, so the
    result depends on the set of rows alone. Pass keys and other short columns,
    not texts, as rows are shuffled. Equal rows travel as one with a count and
    get a place each. Nulls are values like any other; an empty table stays
    empty. Columns of ``rows`` may not be named shard or slot.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("row")
    copies = rows.select(row, F.xxhash64(row).alias("hash")).groupBy("hash", "row").agg(F.count("*").alias("copies"))
    copies = copies.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    in_order = W.partitionBy("bucket").orderBy("hash", "row").rowsBetween(W.unboundedPreceding, -1)
    # One row for each bucket at most.
    totals = copies.groupBy("bucket").agg(F.sum("copies").alias("held"))
    starts = totals.select(
        "bucket",
        (F.sum("held").over(W.orderBy("bucket")) - F.col("held")).alias("start"),
        F.sum("held").over(W.orderBy("bucket").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)).alias("n"),
    )
    numbered = (
        copies.withColumn("before", F.coalesce(F.sum("copies").over(in_order), F.lit(0)))
        # A left join, though every bucket is found: it adds no null filter, so both uses share one shuffle.
        .join(F.broadcast(starts), "bucket", "left")
        .select("row", "n", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"), (F.col("start") + F.col("before") - 1).alias("first"))
    )
    placed = numbered.select("row", permuted(F.col("first") + F.col("copy"), F.col("n"), seed).alias("place"))
    return placed.select(
        "row.*",
        (F.col("place") % n_shards).cast("int").alias("shard"),
        _quotient(F.col("place"), F.lit(n_shards)).alias("slot"),
    )
