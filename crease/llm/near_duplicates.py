"""Groups of near-duplicate texts, by SimHash fingerprints a few bits apart.

A vantage-point tree over a sample of fingerprints deals all of them into
shards: each node sends those within its radius of its vantage point one way
and the rest the other. By the triangle inequality, two close fingerprints can
be parted only where one lies near the radius; such fingerprints go both ways.
So every close pair meets in some shard, where it is found exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.batches import batch_function
from crease.llm.components import components, kept_on_disk

SHARD_ROWS = 2048
SAMPLE = 1 << 18
# A task takes up to so many shards' rows, and parts them by a tree of its own.
BLOCK_SHARDS = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 without words.

    Words are split at ASCII white space, A-Z count as a-z. A text of fewer
    words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64, len(grams))
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(grams)).view(np.int64)[0])


def fingerprints(text: Column | str, shingle: int) -> Column:
    """The fingerprint of each text; null counts as empty."""

    def work(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py() or b"", shingle) for value in column], pa.int64())

    return batch_function(lambda: work, "long")((F.col(text) if isinstance(text, str) else text).cast("binary"))


def distances(points: np.ndarray, other: int) -> np.ndarray:
    """Differing bits. They are counted unsigned, as numpy counts those of a negative number's absolute value."""
    return np.bitwise_count((points ^ np.int64(other)).view(np.uint64))


def build_tree(sample: np.ndarray, n_shards: int, seed: int = 0) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree with about ``n_shards`` leaves of equal shares of the sample.

    Nodes are (vantage point, radius, node within, node beyond); leaves are
    negative, counted from -1.
    """
    random = np.random.default_rng(seed)
    nodes: list[tuple[int, int, int, int]] = []
    n_leaves = 0

    def grow(points: np.ndarray, shards: int) -> int:
        nonlocal n_leaves
        if shards > 1 and len(points) > 1:
            # Of a few vantage points, the one whose radius has the fewest points near it.
            best = None
            for vantage in random.choice(points, min(8, len(points)), replace=False):
                away = distances(points, vantage)
                radius = int(np.partition(away, (len(away) - 1) // 2)[(len(away) - 1) // 2])
                near = np.count_nonzero(np.abs(away.astype(int) - radius) <= 2)
                if away.max() > radius and (best is None or near < best[0]):
                    best = near, int(vantage), radius, away <= radius
            if best:
                _, vantage, radius, within = best
                number = len(nodes)
                nodes.append((vantage, radius, 0, 0))
                left = max(1, min(shards - 1, round(shards * within.mean())))
                nodes[number] = (vantage, radius, grow(points[within], left), grow(points[~within], shards - left))
                return number
        n_leaves += 1
        return -n_leaves

    grow(sample, n_shards)
    return nodes


def shards_of(points: np.ndarray, nodes: list[tuple[int, int, int, int]], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every point's shards, as (position of the point, shard), such that points up to ``bits`` apart share one."""
    positions, shards = [], []
    waiting = [(0 if nodes else -1, np.arange(len(points)), np.ones(len(points), bool))]
    while waiting:
        node, rows, at_home = waiting.pop()
        if node < 0:
            positions.append(rows)
            shards.append(np.full(len(rows), -node - 1))
            continue
        vantage, radius, within, beyond = nodes[node]
        away = distances(points[rows], vantage).astype(int)
        # A point at home near the radius visits the far side; for a pair it is enough that the inner point does.
        # A visitor goes wherever a point at home could be close to it.
        inner = np.where(at_home, away <= radius, away <= radius + bits)
        outer = away > radius - bits
        waiting.append((within, rows[inner], at_home[inner]))
        waiting.append((beyond, rows[outer], (at_home & (away > radius))[outer]))
    return np.concatenate(positions), np.concatenate(shards)


def link_close(points: np.ndarray, bits: int) -> np.ndarray:
    """For each point the position of the first point of its group of chains of close points.

    Groups are grown from one point at a time over the points not yet reached,
    so no list of pairs arises however dense a group is.
    """
    group = np.arange(len(points))
    rest = np.arange(len(points))
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached:
            close = distances(points[rest], points[reached.pop()]) <= bits
            if close.any():
                group[rest[close]] = first
                reached += rest[close].tolist()
                rest = rest[~close]
    return group


def _router(spark: SparkSession, nodes: list, bits: int) -> Callable[[Column | str], Column]:
    shared = spark.sparkContext.broadcast(nodes)  # bounded by the sample

    def work(column: pa.Array) -> pa.Array:
        positions, shards = shards_of(column.to_numpy(zero_copy_only=False), shared.value, bits)
        order = np.argsort(positions, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(positions, minlength=len(column)))]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, shards[order].astype(np.int32))

    return batch_function(lambda: work, "array<int>")


def _blocks(dealt: DataFrame, most: int) -> DataFrame:
    """Split shards of more than ``most`` rows into blocks such that any two rows still meet.

    Points that lie close together can't be told apart by their distance to a
    vantage point. Such a shard's rows are cut into parts, and each pair of parts
    becomes a block.
    """
    parts = F.ceil(F.col("count") / most).cast("int")
    sizes = dealt.groupBy("shard").count().select("shard", parts.alias("parts"))  # a row for each leaf of the tree
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, part).alias("i"), F.greatest(k, part).alias("j")))
    return dealt.join(F.broadcast(sizes), "shard").withColumn("block", F.explode(met))


def link_shard(points: np.ndarray, bits: int, shard_rows: int = SHARD_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked points, as two arrays; chains of links tie all points that chains of close points tie."""
    random = np.random.default_rng(0)
    sample = random.choice(points, min(len(points), SAMPLE // 16), replace=False)
    positions, shards = shards_of(points, build_tree(sample, -(-len(points) // shard_rows)), bits)
    ends = np.flatnonzero(np.diff(shards)) + 1  # each leaf's points follow each other
    linked, first = [], []
    for rows in np.split(positions, ends):
        group = link_close(points[rows], bits)
        others = np.flatnonzero(group != np.arange(len(group)))
        linked.append(rows[others])
        first.append(rows[group[others]])
    return np.concatenate(linked), np.concatenate(first)


def group_near_duplicates(
    docs: DataFrame, key: str, text: str, shingle: int, bits: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """``key``, ``print`` (the fingerprint) and ``component`` for every row.

    Two texts are linked if their fingerprints differ in at most ``bits`` bits;
    a component is named by the smallest key that chains of links reach. Texts
    without words have fingerprint 0 and are linked like others. Rows without a
    key are left out. Rows that repeat a key each get that row's own component;
    the key doesn't tie their texts together.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), fingerprints(text, shingle).alias("print"))
    rows = kept_on_disk(rows)
    return rows.join(_named_groups(rows, bits, shard_rows), "print").select(F.col("key").alias(key), "print", "component")


def _named_groups(rows: DataFrame, bits: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``component`` of every ``print`` in the rows, named by the smallest ``key`` that chains of links reach."""
    spark = rows.sparkSession
    # Copies share a fingerprint; one row stands for all of them from here on.
    distinct = kept_on_disk(rows.groupBy("print").agg(F.min("key").alias("key")))
    n = distinct.count()
    share = int(2**32 * min(1, SAMPLE / max(n, 1)))
    drawn = distinct.where(F.pmod(F.xxhash64("print"), F.lit(2**32)) < share).select("print").toArrow()
    sample = np.sort(drawn.column("print").to_numpy())  # the order of arrival would change the tree
    route = _router(spark, build_tree(sample, min(-(-n // shard_rows), SAMPLE // 16)), bits)
    dealt = distinct.withColumn("shard", F.explode(route("print")))

    def link(block: pa.Table) -> pa.Table:
        # A key may have several texts, so a node is a fingerprint; its key goes first to name the group.
        nodes = pa.StructArray.from_arrays([block.column(c).combine_chunks() for c in ("key", "print")], ["key", "print"])
        linked, first = link_shard(block.column("print").to_numpy(), bits, shard_rows)
        return pa.table({"a": nodes.take(pa.array(linked)), "b": nodes.take(pa.array(first))})

    node = f"struct<key:{distinct.schema['key'].dataType.simpleString()},print:long>"
    blocks = _blocks(dealt, BLOCK_SHARDS * shard_rows).select("shard", "block", "print", "key")
    found = components(blocks.groupBy("shard", "block").applyInArrow(link, f"a {node}, b {node}"))
    found = found.select("node.print", F.col("component.key").alias("component"))
    return distinct.join(found, "print", "left").select("print", F.coalesce("component", "key").alias("component"))


def drop_near_duplicates(docs: DataFrame, key: str, text: str, shingle: int, bits: int) -> DataFrame:
    """The documents, of each group of near duplicates only one row, with the smallest key; rows without a key stay.

    Keys may repeat, with the same text or others: rows are told apart by key and text.
    """
    new = "_" + max(docs.columns, key=len)  # a name that no column has
    marked = docs.withColumn(new, F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    row = [key, new]
    rows = marked.where(F.col(key).isNotNull()).select(*row, fingerprints(text, shingle).alias("print"))
    rows = kept_on_disk(rows.toDF("key", "hash", "print"))
    # Fingerprints name the groups here, as a repeated key would tie its texts' groups together.
    groups = _named_groups(rows.select("print", F.col("print").alias("key")), bits)
    first = rows.join(groups, "print").groupBy("component").agg(F.min(F.struct("key", "hash")).alias("first")).select("first.*")
    counted = rows.groupBy("key", "hash").count().join(first.withColumn("stays", F.lit(True)), ["key", "hash"], "left")
    # Few rows are dropped or repeated, so only those are looked up.
    special = kept_on_disk(counted.where(F.col("stays").isNull() | (F.col("count") > 1)).select("key", "hash", "stays").toDF(*row, "stays"))
    single = marked.join(special.select(row), row, "left_anti")
    repeated = marked.join(special.where("stays").select(row), row, "left_semi").dropDuplicates(row)
    return single.select(docs.columns).union(repeated.select(docs.columns))
