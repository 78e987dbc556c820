"""Attach to each row the facts known at its time, where each fact may come in parts and be revised.

A key may hold a large share of the rows, so they aren't put in order as a whole.
Time is cut into slots: what was known when a slot began comes from a small table
with one row per key and slot, and within a slot rows and facts are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600


def latest_known(
    rows: DataFrame, facts: DataFrame, key: str, at: str, announced: str, order: str, names: Sequence[str], slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """``rows`` with the columns ``names`` of ``facts``: of each the latest value that isn't null.

    Facts count that have the row's ``key`` and were ``announced`` at or before its
    time ``at``. Of facts announced together the one with the greatest ``order`` is
    the latest. Where there is none, the column is null. Rows may not have columns
    called like the facts'; rows without a time have no facts.
    """

    def slot(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / slot_seconds).alias("_slot")

    told = facts.select(key, slot(announced), F.col(announced).alias("_at"), F.col(order).alias("_order"), *names)
    by_time = F.struct("_at", "_order")
    ends = told.groupBy(key, "_slot").agg(*[F.max_by(n, F.when(F.col(n).isNotNull(), by_time)).alias(n) for n in names])
    places = rows.select(key, slot(at)).distinct()
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = places.join(ends, [key, "_slot"], "full").select(
        key, "_slot", *[F.last(n, ignorenulls=True).over(earlier).alias(f"_{n}") for n in names]
    )
    # Facts stand before the rows of the same instant.
    both = rows.select("*", slot(at), F.col(at).alias("_at"), F.lit(True).alias("_is_row")).unionByName(
        told.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(key, "_slot").orderBy("_at", "_is_row", "_order").rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumns({n: F.last(n, ignorenulls=True).over(so_far) for n in names}).where("_is_row")
    joined = known.join(begins, [key, "_slot"], "left")
    return joined.select(*rows.columns, *[F.coalesce(n, f"_{n}").alias(n) for n in names])
