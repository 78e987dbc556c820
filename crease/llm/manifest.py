"""A Merkle tree over a dataset's rows, and the roots that it would have with single rows replaced.

The rows of each group form a tree of their own; the groups' roots form one more
tree, whose root stands for the dataset. A parent is the hash of its children's
hashes. While it is computed, the state of the hash function before each child is
kept. To see what another leaf would change, the state before that leaf is taken
up again: only the replacement and what lies to its right are hashed.

Trees are built in blocks of some levels, each by one task, from the leaves up.
The way from a block to the root is then handed down to the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crease.llm.batches import batch_function, send_by_value
from crease.llm.components import kept_on_disk

FAN_OUT = 2
BLOCK_LEVELS = 10
# The way up from a node: for each parent the hashes before the node's own and those after it.
WAY = "array<struct<before:string,after:string>>"
ARROW_WAY = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_hash(columns: Iterable[str | Column]) -> Column:
    """SHA-256 of a row, in hex: each value as its length in bytes, a colon and its text, or a hyphen for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


class Block:
    """The lowest levels over some neighbouring leaves, with the hash states before each child."""

    def __init__(self, leaves: list[str], levels: int, fan_out: int):
        self.fan_out, self.rows, self.states = fan_out, [[leaf.encode() for leaf in leaves]], []
        for _ in range(levels):
            below, parents, states = self.rows[-1], [], []
            for first in range(0, len(below), fan_out):
                state = sha256()
                for child in below[first : first + fan_out]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.rows.append(parents)
            self.states.append(states)

    @property
    def root(self) -> str:
        return self.rows[-1][0].decode()

    def way(self, at: int) -> list[tuple[bytes, bytes]]:
        """The hashes before and after each node on the way up from a leaf."""
        steps = []
        for row in self.rows[:-1]:
            first = at - at % self.fan_out
            steps.append((b"".join(row[first:at]), b"".join(row[at + 1 : first + self.fan_out])))
            at //= self.fan_out
        return steps

    def fold(self, at: int, leaf: bytes) -> bytes:
        """The block's root with another leaf at this place."""
        for row, states in zip(self.rows, self.states):
            state = states[at].copy()
            state.update(leaf)
            for right in row[at + 1 : at - at % self.fan_out + self.fan_out]:
                state.update(right)
            leaf = state.hexdigest().encode()
            at //= self.fan_out
        return leaf


def _blocks(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """The blocks of all trees: ``tree``, ``block``, ``nodes`` in order, ``height``, ``top`` (the tree's root) and the ``way`` there.

    ``nodes`` has ``tree``, ``position`` from 0, ``size`` of the tree and ``node``, a struct with a field ``hash``.
    """
    width = fan_out**levels

    def roots(blocks: pa.Array) -> pa.Array:
        return pa.array([Block(block["hashes"], block["height"], fan_out).root for block in blocks.to_pylist()], pa.string())

    # A tree that fits into one block ends at its root, other blocks have all their levels.
    heights = F.lit(levels)
    for height in reversed(range(levels)):
        heights = F.when(F.col("size") <= fan_out**height, height).otherwise(heights)
    block = ((F.col("position") - F.col("position") % width) / width).cast("long")
    gathered = nodes.groupBy("tree", block.alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct("position", "node"))).alias("nodes")
    )
    built = gathered.select("tree", "block", "size", F.col("nodes.node").alias("nodes"), heights.alias("height"))
    built = kept_on_disk(built.withColumn("hash", batch_function(lambda: roots, "string")(F.struct(F.col("nodes.hash").alias("hashes"), "height"))))
    if built.where("block > 0").isEmpty():
        return built.select("tree", "block", "nodes", "height", F.col("hash").alias("top"), F.array().cast(WAY).alias("way"))
    upper = built.select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / width).alias("size"), F.struct("hash").alias("node")
    )
    above = _ways(upper, levels, fan_out).withColumnRenamed("position", "block").drop("node")
    return built.select("tree", "block", "nodes", "height").join(above, ["tree", "block"])


def _ways(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """``tree``, ``position``, ``node``, ``top`` and the ``way`` there for each of the nodes."""

    def ways(blocks: pa.Array) -> pa.Array:
        found = []
        for row in blocks.to_pylist():
            block = Block(row["hashes"], row["height"], fan_out)
            steps = ([{"before": b.decode(), "after": a.decode()} for b, a in block.way(i)] for i in range(len(row["hashes"])))
            found.append([inside + row["way"] for inside in steps])
        return pa.array(found, pa.list_(ARROW_WAY))

    blocks = _blocks(nodes, levels, fan_out)
    inside = batch_function(lambda: ways, f"array<{WAY}>")(F.struct(F.col("nodes.hash").alias("hashes"), "height", "way")).alias("ways")
    each = blocks.select("tree", "block", "top", "nodes", inside).select(
        "tree", "block", "top", F.posexplode(F.arrays_zip("nodes", "ways")).alias("i", "found")
    )
    position = F.col("block") * fan_out**levels + F.col("i")
    return each.select("tree", position.alias("position"), F.col("found.nodes").alias("node"), "top", F.col("found.ways").alias("way"))


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``position`` in their group and ``size`` of the group; a group may lie in many partitions."""
    laid = kept_on_disk(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order))
    laid = laid.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
    runs = laid.groupBy(group, "part").agg(F.min("at").alias("from"), F.count("*").alias("n"))  # a group's share of a partition
    runs = runs.select(
        group, "part", "from", F.sum("n").over(W.partitionBy(group)).alias("size"),
        (F.sum("n").over(W.partitionBy(group).orderBy("part")) - F.col("n")).alias("before"),
    )
    return laid.join(runs, [group, "part"]).withColumn("position", F.col("at") - F.col("from") + F.col("before")).drop("at", "part", "from", "before")


def manifest(
    rows: DataFrame, group: str, key: str, leaf: str, replacement: str, *, fan_out: int = FAN_OUT, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root``, ``siblings`` and ``folded_root`` for every row.

    ``leaf`` holds the rows' hashes. In each ``group`` they are ordered by ``key``,
    and ``fan_out`` neighbours at a time get a parent, the last ones maybe fewer,
    until one node is left: the ``subroot``. The subroots, ordered by group, get
    parents in the same way up to the ``root``. Nulls are values and come first;
    rows that share a key are ordered by their hashes. ``siblings`` joins the
    hashes that prove that the row belongs to the root, from the leaf up.
    ``folded_root`` is the root that these and the hash in ``replacement`` give;
    where that is null, the row's own is folded. An empty table has no rows.
    """
    send_by_value()
    named = rows.select(
        F.struct(F.col(group).alias("name")).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("hash"), F.col(replacement).alias("other")
    )
    order = ["key", "hash", "other"]
    leaves = _numbered(named, "tree", order).select("tree", "position", "size", F.struct("hash", "other", "key").alias("node"))
    blocks = _blocks(leaves, block_levels, fan_out)
    groups = _numbered(blocks.where("block = 0").select(F.lit(0).alias("all"), "tree", "top"), "all", ["tree"])
    groups = groups.select(F.col("all").alias("tree"), "position", "size", F.struct(F.col("top").alias("hash"), F.col("tree").alias("group")).alias("node"))
    groups = _ways(groups, block_levels, fan_out).select(F.col("node.group").alias("tree"), F.col("top").alias("root"), F.col("way").alias("last"))
    # Many blocks may be of one group, so these narrow rows meet before the blocks' nodes join them.
    above = blocks.select("tree", "block", F.col("top").alias("subroot"), "way").join(groups, "tree")
    above = above.select("tree", "block", "subroot", "root", F.concat("way", "last").alias("way"))
    proven = blocks.select("tree", "block", "nodes", "height").join(above, ["tree", "block"]).drop("tree", "block")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, height, subroot, root, way in zip(*(batch.column(n) for n in ("nodes", "height", "subroot", "root", "way"))):
                found = fold_all(nodes.values.field("hash").to_pylist(), nodes.values.field("other").to_pylist(), height.as_py(), way.as_py(), fan_out)
                roots = [pa.array([value.as_py()] * len(nodes.values), pa.string()) for value in (subroot, root)]
                columns = [nodes.values.field("key"), nodes.values.field("hash"), *roots, *(pa.array(c, pa.string()) for c in found)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, leaf, "subroot", "root", "siblings", "folded_root"])

    kind = rows.schema[key].dataType.simpleString()
    return proven.mapInArrow(prove, f"`{key}` {kind}, `{leaf}` string, subroot string, root string, siblings string, folded_root string")


def fold_all(
    leaves: list[str], others: list[str | None], height: int, way: list[dict[str, str]], fan_out: int
) -> tuple[list[str], list[str]]:
    """For each leaf of a block its siblings up to the root, joined, and the root with its replacement."""
    block = Block(leaves, height, fan_out)
    # All leaves share the way above the block, and with it the states before the block's own hash.
    upper = [(sha256(step["before"].encode()), step["after"].encode()) for step in way]
    siblings_above = "".join(step["before"] + step["after"] for step in way)
    siblings, roots = [], []
    for at, (own, other) in enumerate(zip(leaves, others)):
        node = block.fold(at, (other or own).encode())
        for kept, right in upper:
            state = kept.copy()
            state.update(node + right)
            node = state.hexdigest().encode()
        siblings.append(b"".join(before + after for before, after in block.way(at)).decode() + siblings_above)
        roots.append(node.decode())
    return siblings, roots
