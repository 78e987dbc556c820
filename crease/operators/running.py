"""Running and trailing totals per key, in order, that stay balanced when one key is huge.

The chase features are order-dependent sums per match: totals so far and
totals over the last few rows. A plain ``Window.partitionBy(match_id)`` puts
every row of a match into one task, so one replayed match holding a third of
the table would hold a third of the work in one task. This module computes
the same sums as a segmented prefix scan that no single key can unbalance:

1. Copies (rows equal in key, order and values) collapse into one weighted row
   with partial aggregation before the shuffle, so a row repeated a billion
   times is one row with weight 1e9.
2. Weighted rows fall into chunks of ``order div chunk_width``. A chunk's
   totals are small; a window over the chunk table per key gives each chunk
   the totals of all earlier chunks.
3. A window per (key, chunk) gives each row the totals before it within its
   chunk; joined with the chunk offsets (both sides partitioned by key and
   chunk) this gives global totals.
4. Trailing sums over the last ``trailing`` rows are ``C(q) - C(q - trailing)``
   where ``C(n)`` is the running total at position ``n``. Each row emits
   lookup records for its own last positions and probe records for the
   positions it needs; a window partitioned by (key, position) hands each
   probe its lookup. Positions are unique, so those partitions are even
   whatever the key sizes.
5. Weighted rows expand back into one output row per copy, each copy seeing the
   totals after itself. With trailing sums, copy blocks of a huge copy group
   are shuffled with the probes and expand on many tasks; without them, a
   group expands block by block in bounded memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a chunk in units of the order column. A chunk is the unit of
# parallelism inside one key; with seq as order a chunk holds at most this
# many rows of a key.
DEFAULT_CHUNK_WIDTH = 1 << 17

# Copies expanded by one task; larger copy groups are split into blocks first.
EXPAND_BLOCK = 1 << 16


def attach_per_key(
    rows: DataFrame, key_table: DataFrame, keys: Sequence[str], order: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """``rows`` with the other columns of ``key_table``, which has one row per key; null for keys it lacks.

    A key may hold a large share of the rows, and a join on the key alone would
    bring them all into one task. So the table first meets the chunks of
    ``order`` that each key has, and rows then join their chunk.
    """
    keys = list(keys)
    chunked = rows.withColumn("_chunk", F.expr(f"CAST(`{order}` DIV {int(chunk_width)} AS BIGINT)"))
    chunks = chunked.select(*keys, "_chunk").distinct().join(key_table, keys, "left")
    return chunked.join(chunks, [*keys, "_chunk"], "left").drop("_chunk")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    values: Sequence[str],
    *,
    trailing: int | None = None,
    carry: Sequence[str] = (),
    key_table: DataFrame | None = None,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    weight: str | None = None,
    expand: bool = True,
    unique: bool = False,
) -> DataFrame:
    """Per row, totals of ``values`` over its key's rows up to it in ``order``.

    ``df`` holds ``keys``, the ``order`` column or columns, integer ``values``
    and optional ``carry`` columns passed through unchanged. The last order
    column is integral and is cut into chunks of ``chunk_width``; earlier order
    columns (a file name before a line number, say) are part of the chunk.
    Each input row, copies included, gives one output row with:

    - ``row_no``: 1-based position of the row within its key;
    - ``run_<v>``: sum of ``v`` over the key's rows up to and including it;
    - ``last_<v>`` (with ``trailing``): sum over it and up to ``trailing - 1``
      rows before it.

    Of rows tied in order, copies take consecutive positions; distinct rows
    tied in order (which a well-formed feed never has) are ordered by their
    values. ``key_table`` has one row per key, or per leading key columns
    (a match within (match, segment), say); its other columns are attached
    to every output row of that key (a left join: missing keys give nulls).
    It is joined at chunk level, so rows are not shuffled by key alone.

    Rows with a null key or order column are left out. ``weight`` names a
    column counting how many copies a row stands for
    (rows already collapsed upstream, which aren't shuffled to collapse again). With ``expand=False`` (no trailing
    sums) copies are not expanded: each distinct row comes once with
    ``copies`` and ``before_<v>``, the totals before its first copy. For
    inputs without copies, such as lines of a file, ``unique`` leaves out the
    shuffle that collapses them; copies are then still counted one by one.
    """
    keys, values, carry = list(keys), list(values), list(carry)
    order_cols = [order] if isinstance(order, str) else list(order)
    lead, last = order_cols[:-1], order_cols[-1]
    if trailing is not None and trailing < 2:
        raise ValueError("trailing must be at least 2 rows")
    grouped = keys + order_cols + carry + values
    chunk_key = keys + lead + ["_chunk"]

    # 1. Copies collapse into weighted rows (map-side partial aggregation).
    if unique or weight:
        weighted = df.select(*grouped, (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"))
    else:
        weighted = df.select(*grouped).groupBy(*grouped).agg(F.count(F.lit(1)).alias("_w"))
    weighted = weighted.withColumn("_chunk", F.expr(f"CAST(`{last}` DIV {int(chunk_width)} AS BIGINT)"))
    # Rows without a key or order have no place in any sequence. Stating that
    # here, once for both uses of the collapsed rows, keeps their plans equal
    # so the exchange below is computed once and reused.
    weighted = weighted.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in chunk_key]))

    # 2. Chunk totals and, per key, the totals of all earlier chunks.
    chunk_sums = [F.sum("_w").alias("_cw")] + [
        F.sum(F.col(v).cast("long") * F.col("_w")).alias(f"_c_{v}") for v in values
    ]
    chunks = weighted.groupBy(*chunk_key).agg(*chunk_sums)
    before_chunk = Window.partitionBy(*keys).orderBy(*lead, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *chunk_key,
        *[
            F.coalesce(F.sum(c).over(before_chunk), F.lit(0)).cast("long").alias(f"_o{c}")
            for c in ["_cw"] + [f"_c_{v}" for v in values]
        ],
    )
    if key_table is not None:
        chunks = chunks.join(key_table, on=[k for k in keys if k in key_table.columns], how="left")
    attached = [c for c in (key_table.columns if key_table is not None else []) if c not in keys]

    # 3. Totals before each weighted row within its chunk, plus chunk offsets.
    before_row = (
        Window.partitionBy(*chunk_key)
        .orderBy(last, *carry, *values)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = weighted.select(
        *grouped,
        "_w",
        "_chunk",
        F.coalesce(F.sum("_w").over(before_row), F.lit(0)).alias("_lw"),
        *[
            F.coalesce(F.sum(F.col(v).cast("long") * F.col("_w")).over(before_row), F.lit(0)).alias(f"_l_{v}")
            for v in values
        ],
    )
    rows = local.join(chunks, on=chunk_key, how="inner").select(
        *grouped,
        *attached,
        "_w",
        (F.col("_o_cw") + F.col("_lw")).alias("_p"),
        *[(F.col(f"_o_c_{v}") + F.col(f"_l_{v}")).alias(f"_s_{v}") for v in values],
    )

    base_cols = [*grouped, *attached]
    t = int(trailing) if trailing is not None else None
    if t is None and not expand:
        return rows.select(
            *base_cols, F.col("_w").alias("copies"), *[F.col(f"_s_{v}").alias(f"before_{v}") for v in values]
        )
    if t is None and unique and weight is None:
        return rows.select(
            *base_cols, (F.col("_p") + 1).alias("row_no"), *[(F.col(f"_s_{v}") + F.col(v)).alias(f"run_{v}") for v in values]
        )
    if t is None:
        # One output row per copy: blocks of at most EXPAND_BLOCK copies keep
        # memory bounded for any copy count, and shuffled by block they spread
        # a huge copy group over many tasks.
        blocks = rows.withColumn(
            "_b", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_w") - 1) / EXPAND_BLOCK).cast("long")))
        ).repartition(*keys, *order_cols, "_b")
        lo = F.col("_b") * EXPAND_BLOCK + 1
        copies = blocks.withColumn("_k", F.explode(F.sequence(lo, F.least(F.col("_w"), lo + EXPAND_BLOCK - 1))))
        return copies.select(
            *base_cols,
            (F.col("_p") + F.col("_k")).alias("row_no"),
            *[(F.col(f"_s_{v}") + F.col("_k") * F.col(v)).alias(f"run_{v}") for v in values],
        )

    # 4. Trailing sums. Copy k of a row at positions _p+1.._p+_w needs the
    # running total at position n = _p + k - trailing. For k >= trailing that
    # position lies inside the row itself, so those copies need no lookup.
    # Otherwise it lies in earlier rows, each of which offers its last
    # `trailing` positions. One generator emits, per weighted row:
    #   kind 0: lookups (n, running totals at n), without the row's payload;
    #   kind 1: probes, one per copy k < trailing, at n = _p + k - trailing;
    #   kind 2: blocks of copies k >= trailing, at positions no lookup or
    #           probe uses.
    # A window partitioned by (key, n) hands each probe its lookup; positions
    # are unique, so those partitions are even whatever the key sizes, and
    # blocks of a huge copy group reach many tasks before they expand.
    w, p = F.col("_w"), F.col("_p")
    null_long = F.lit(None).cast("long")

    def rec(kind, n, k, hi, at):
        fields = [F.lit(kind).alias("kind"), n.alias("n"), k.alias("k"), hi.alias("hi")]
        return F.struct(*fields, *[a.alias(f"at_{v}") for a, v in zip(at, values)])

    lookups = F.transform(
        F.sequence(F.lit(0).cast("long"), F.least(w, F.lit(t)) - 1),
        lambda j: rec(0, p + w - j, null_long, null_long, [F.col(f"_s_{v}") + (w - j) * F.col(v) for v in values]),
    )
    probes = F.transform(
        F.sequence(F.lit(1).cast("long"), F.least(w, F.lit(t - 1))),
        lambda k: rec(1, p + k - t, k, k, [null_long for _ in values]),
    )
    # With fewer than `trailing` copies the block range is empty; sequence()
    # would count down, so the filter drops those entries.
    blocks = F.filter(
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.floor((w - t) / EXPAND_BLOCK).cast("long")),
            lambda b: rec(
                2,
                p + b * EXPAND_BLOCK,
                b * EXPAND_BLOCK + t,
                F.least(w, b * EXPAND_BLOCK + t + EXPAND_BLOCK - 1),
                [null_long for _ in values],
            ),
        ),
        lambda r: w >= t,
    )
    payload = [*base_cols, "_p", *[f"_s_{v}" for v in values]]
    records = rows.select(*payload, F.explode(F.concat(lookups, probes, blocks)).alias("_r"))
    is_lookup = F.col("_r.kind") == 0
    records = records.select(
        *keys,
        *[F.when(~is_lookup, F.col(c)).alias(c) for c in payload if c not in keys],
        F.col("_r.kind").alias("_kind"),
        F.col("_r.n").alias("_n"),
        F.col("_r.k").alias("_k0"),
        F.col("_r.hi").alias("_hi"),
        *[F.col(f"_r.at_{v}").alias(f"_at_{v}") for v in values],
    )
    position = Window.partitionBy(*keys, "_n")
    matched = records.select(
        *[c for c in records.columns if not c.startswith("_at_")],
        *[F.max(f"_at_{v}").over(position).alias(f"_at_{v}") for v in values],
    ).where(F.col("_kind") != 0)
    expanded = matched.withColumn("_k", F.explode(F.sequence(F.col("_k0"), F.col("_hi"))))
    k = F.col("_k")
    probe = F.col("_kind") == 1
    return expanded.select(
        *base_cols,
        (F.col("_p") + k).alias("row_no"),
        *[(F.col(f"_s_{v}") + k * F.col(v)).alias(f"run_{v}") for v in values],
        *[
            F.when(probe, F.col(f"_s_{v}") + k * F.col(v) - F.coalesce(F.col(f"_at_{v}"), F.lit(0)))
            .otherwise(F.lit(t) * F.col(v).cast("long"))
            .alias(f"last_{v}")
            for v in values
        ],
    )
