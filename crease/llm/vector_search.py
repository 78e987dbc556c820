"""Exact search for the vectors with the highest inner products.

Queries and candidates are cut into tiles. Each pair of tiles is a matrix
product, of which every query keeps its best; the short lists are then merged
in a tree. Tiles are as large as a task's memory allows, since all rows are sent
once for each tile of queries, and all queries once for each tile of rows.
"""

from __future__ import annotations

from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.batches import send_by_value

# Numbers in a tile, and in the part of a product that is held at a time.
TILE_VALUES = 1 << 22
# Small tables are cut into tiles of at least so many rows until all cores have one.
LEAST_ROWS = 4096
FAN_IN = 16
SCALE = 1024
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
EXACT = 2.0**53


def _whole(values: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) as Python's whole numbers, also where the product is too large for a float."""
    # Numbers from 2^52 up have no fraction.
    return np.frompyfunc(lambda x: floor(x) * SCALE if abs(x) >= EXACT / 2 else floor(x * SCALE), 1, 1)(values)


def _matrix(tile: pa.Table) -> np.ndarray:
    values = tile.column("vector").combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best_of_tile(
    query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the scores and ids of its k best rows other than itself, best first, ties by smaller id.

    Sums below 2^53 are exact in floating point; those that may be larger are
    computed with whole numbers of any size and held within 64 bits.
    """
    with np.errstate(over="ignore"):
        scaled_queries, scaled_rows = np.floor(SCALE * queries), np.floor(SCALE * rows)
    query_reach, row_reach = (np.abs(m).max(axis=1, initial=0) for m in (scaled_queries, scaled_rows))
    best: list = [None] * len(queries)
    # Queries with large numbers come last, so that few others share their slower way.
    order = np.argsort(query_reach, kind="stable")
    step = max(1, TILE_VALUES // len(rows))
    for some in (order[i : i + step] for i in range(0, len(order), step)):
        with np.errstate(over="ignore", invalid="ignore"):
            large = ~(query_reach[some[-1]] * row_reach * max(1, rows.shape[1]) < EXACT)
        if large.any():
            scores = np.empty((len(some), len(rows)), np.int64)
            scores[:, ~large] = scaled_queries[some] @ scaled_rows[~large].T if not large.all() else 0
            exact = _whole(queries[some]) @ _whole(rows[large]).T
            scores[:, large] = np.minimum(np.maximum(exact, LOWEST), HIGHEST)
        else:
            scores = scaled_queries[some] @ scaled_rows.T
        for at, own in zip(some, scores):
            others = np.flatnonzero(row_ids != query_ids[at])
            if len(others) > k:
                edge = np.partition(own[others], len(others) - k)[len(others) - k]
                others = others[own[others] >= edge]
            found = others[np.lexsort((row_ids[others], -own[others]))[:k]]
            best[at] = own[found].astype(np.int64), row_ids[found]
    return best


def _usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & finite).withColumn("size", F.size("vector"))


def _n_tiles(vectors: DataFrame, tile_values: int) -> int:
    n, size = vectors.agg(F.count("*"), F.max("size")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-n * (size or 1) // tile_values), min(cores, n // LEAST_ROWS))


def top_k(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int, tile_values: int = TILE_VALUES) -> DataFrame:
    """For each query its ``k`` rows of highest score: ``query``, ``rank`` from 1, ``id`` and ``score``.

    Each component x counts as floor(1024 * x); the score is the inner product
    of these whole numbers, held within 64 bits. Ties go to the smaller id. A
    query isn't compared with rows of its own id, nor with vectors of another
    length. Vectors that are null, or hold null or non-finite components, and
    rows without an id take no part. Rows that repeat an id all take part;
    queries with the same id and vector get one list, an id with several vectors
    gets one for each.
    """
    send_by_value()
    rows = _usable(rows, key, vector)
    queries = _usable(queries, key, vector).dropDuplicates(["id", "vector"]).withColumn("print", F.xxhash64("vector"))
    n_shards, n_blocks = _n_tiles(rows, tile_values), _n_tiles(queries, tile_values)

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every block of queries meets every shard of rows; single pairs never become table rows.
    tile = ["size", "shard", "block"]
    query_tiles = queries.withColumn("block", part(n_blocks)).withColumn("shard", each(n_shards))
    row_tiles = rows.withColumn("shard", part(n_shards)).withColumn("block", each(n_blocks))

    def search(query_tile: pa.Table, row_tile: pa.Table) -> pa.Table:
        best = []
        if len(query_tile) and len(row_tile):
            sides = [side for table in (query_tile, row_tile) for side in (table.column("id").to_numpy(), _matrix(table))]
            best = best_of_tile(*sides, k)
        ends = np.cumsum([0, *(len(ids) for _, ids in best)]).astype(np.int32)
        costs, ids = (np.concatenate([np.empty(0, np.int64), *side]) for side in ([-scores for scores, _ in best], [ids for _, ids in best]))
        lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(costs), pa.array(ids)], ["cost", "id"]))
        names = {name: query_tile.column(source).slice(0, len(best)) for name, source in (("query", "id"), ("print", "print"), ("shard", "shard"))}
        return pa.table(names | {"best": lists})

    best = query_tiles.groupBy(tile).cogroup(row_tiles.groupBy(tile)).applyInArrow(
        search, "query long, print long, shard int, best array<struct<cost:long,id:long>>"
    )
    while n_shards > 1:
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
        best = best.groupBy("query", "print", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(merged.alias("best"))
        n_shards = -(-n_shards // FAN_IN)
    return best.select("query", F.posexplode("best").alias("place", "found")).select(
        "query", (F.col("place") + 1).alias("rank"), "found.id", (-F.col("found.cost")).alias("score")
    )
