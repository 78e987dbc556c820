"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

The documents of a source follow each other in a pseudorandom order and are cut
into blocks. For every output shard it is drawn how many blocks each source
gives: a multinomial draw, under the condition that all shards together meet the
targets. The blocks that a source gives are numbered through all shards, and a
permutation of its block numbers says which ones they are. So a source that
gives more blocks than it has repeats all of them before any comes once more.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crease.llm.components import kept_on_disk
from crease.llm.sharding import permuted

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 14
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
BUCKETS = 4096
CHUNK = 1 << 16
ALL = (W.unboundedPreceding, W.unboundedFollowing)


def _upto(count: Column) -> Column:
    """The numbers from 0 to ``count`` - 1, for a positive count."""
    return F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)


def _div(a: Column, b: Column | int) -> Column:
    b = b if isinstance(b, Column) else F.lit(b)
    return ((a - a % b) / b).cast("long")


def _before(value: str, window: W) -> Column:
    return F.coalesce(F.sum(value).over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))


def targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sources``, one row for each with its name in ``source`` and its ``source_size``, with ``number`` and ``target``.

    Sources are numbered from 0 in the order of their names. They share the sum
    of all sizes by weights, which repeat. No target exceeds ``most`` times its
    source's size; what is left over is shared by the other sources' weights.
    """
    ranked = sources.withColumn("number", F.row_number().over(W.orderBy(F.col("source.name").asc_nulls_last())) - 1)
    weighed = ranked.withColumn("weight", F.array(*map(F.lit, weights))[F.col("number") % len(weights)]).withColumn(
        "cap", F.col("source_size") * most
    )
    by_room = W.orderBy(F.col("cap") / F.col("weight"), "number")
    # What a unit of weight gets if all sources with less room than this one are full. The highest such share is the true one.
    left = F.sum("source_size").over(W.orderBy("number").rowsBetween(*ALL)) - _before("cap", by_room)
    share = left / F.sum("weight").over(by_room.rowsBetween(W.currentRow, W.unboundedFollowing))
    shared = weighed.withColumn("share", share).withColumn("share", F.max("share").over(W.orderBy("number").rowsBetween(*ALL)))
    target = F.least(F.col("cap").cast("double"), F.col("share") * F.col("weight"))
    return shared.withColumn("target", target).drop("weight", "cap", "share")


@dataclass
class Mix:
    """A mix of documents.

    ``documents`` has a row for each document: ``key``, ``source``, ``size`` in
    words, ``source_size``, ``target``, ``number`` of the source and ``first``,
    the place of its first word in the source. ``slots`` has a row for each
    block of the mix: ``shard``, ``slot`` in the shard, ``number`` of the source and ``block``.
    """

    documents: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """The mix in full: which words of which documents fill each slot, as ``key``, ``start`` and ``stop`` (excluded)."""
        n = self.block_words
        end = F.col("first") + F.col("size")
        held = self.documents.where("size > 0").select(
            "number", "key", "first", "size", F.explode(F.sequence(_div(F.col("first"), n), _div(end - 1, n))).alias("block")
        )
        start = F.greatest(F.col("block") * n - F.col("first"), F.lit(0))
        stop = F.least((F.col("block") + 1) * n - F.col("first"), F.col("size"))
        return self.slots.join(held, ["number", "block"]).select(
            "shard", "slot", "number", "first", "key", start.alias("start"), stop.alias("stop")
        )

    def taken(self) -> DataFrame:
        """The documents with ``taken``, the number of their words in the mix, repeats counted."""
        words = self.pieces().groupBy("number", "first").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
        # An empty document lies at the same place as the one after it.
        place = F.when(F.col("size") > 0, F.col("first"))
        joined = self.documents.withColumn("first", place).join(words, ["number", "first"], "left")
        return joined.withColumn("taken", F.coalesce("taken", F.lit(0)))


def mix(
    documents: DataFrame, key: str, source: str, text: str, *, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0,
) -> Mix:
    """Mix documents so that each source gives as many words as ``targets`` says, to within about a block.

    The result depends on the rows and the seed alone. Null texts are empty;
    empty documents give nothing. A null source is a source. Rows that repeat a
    key are documents of their own, also if they are equal. The table of sources is
    handled by one task, texts are read where they lie.
    """
    rows = documents.select(
        F.col(key).alias("key"),
        F.struct(F.col(source).alias("name")).alias("source"),  # a struct is never null, so it can be joined
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), key, text).alias("hash"),
    )
    rows = kept_on_disk(rows.withColumn("bucket", F.pmod("hash", F.lit(BUCKETS))))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    sources = targets(buckets.groupBy("source").agg(F.sum("held").alias("source_size")), weights, most)
    n_blocks = F.ceil(F.col("source_size") / block_words)
    # The last block is shorter, so blocks are counted by their mean length.
    gives = F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0)
    sources = kept_on_disk(sources.withColumn("blocks", n_blocks.cast("long")).withColumn("gives", gives.cast("long")))

    starts = buckets.withColumn("start", _before("held", W.partitionBy("source").orderBy("bucket"))).drop("held")
    starts = starts.join(sources.drop("blocks", "gives"), "source")
    in_bucket = W.partitionBy("source", "bucket").orderBy("hash", "key", "size")
    placed = rows.withColumn("before", _before("size", in_bucket)).join(starts, ["source", "bucket"])
    placed = placed.select(
        "key", F.col("source.name").alias("source"), "size", "source_size", "target", "number",
        (F.col("start") + F.col("before")).alias("first"),
    )
    return Mix(kept_on_disk(placed), kept_on_disk(_slots(sources, shard_blocks, seed)), block_words)


def _slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """``shard``, ``slot``, ``number`` and ``block`` of all blocks that the ``sources`` give."""
    lots = sources.where("gives > 0").select(
        "number", "blocks", "gives", _before("gives", W.orderBy("number")).alias("first"),
        F.sum("gives").over(W.orderBy("number").rowsBetween(*ALL)).alias("all"),
    )
    # Few short rows become many here and below, so they are dealt to a fixed number of tasks first.
    n_tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each lot falls into a shard at random. Lots are made in chunks, as one source may have a third of them.
    chunks = lots.withColumn("chunk", F.explode(_upto(F.ceil(F.col("gives") / CHUNK)))).repartition(n_tasks, "number", "chunk")
    in_chunk = F.least(F.lit(CHUNK), F.col("gives") - F.col("chunk") * CHUNK)
    thrown = chunks.withColumn("lot", F.explode(_upto(in_chunk)))
    lot = F.col("first") + F.col("chunk") * CHUNK + F.col("lot")
    shard = _div(permuted(lot, F.col("all"), seed), shard_blocks)
    counts = thrown.groupBy(shard.alias("shard"), "number", "blocks").agg(F.count("*").alias("drawn"))
    # One row for each shard and source from here to the next explode.
    in_shard, in_source = W.partitionBy("shard").orderBy("number"), W.partitionBy("number").orderBy("shard")
    placed = counts.select(
        "shard", "number", "blocks", "drawn", _before("drawn", in_shard).alias("place"), _before("drawn", in_source).alias("turn"),
        F.sum("drawn").over(in_shard.rowsBetween(*ALL)).alias("size"),
    )
    placed = placed.repartition(n_tasks, "shard", "number")
    each = placed.select("shard", "number", "blocks", "place", "turn", "size", F.explode(_upto(F.col("drawn"))).alias("i"))
    turn = F.col("turn") + F.col("i")
    round_seed = F.xxhash64(F.lit(seed), "number", _div(turn, F.col("blocks")))
    return each.select(
        "shard",
        permuted(F.col("place") + F.col("i"), F.col("size"), F.xxhash64(F.lit(seed), "shard")).alias("slot"),
        "number",
        permuted(turn % F.col("blocks"), F.col("blocks"), round_seed).alias("block"),
    )
