"""Fetch one match's deliveries in order, by exact id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.running import running_totals
from crease.schemas import STORED_DELIVERY_COLUMNS


def match_scan(deliveries: DataFrame, match_id: str, inning: int | None = None) -> DataFrame:
    """Rows whose match_id equals ``match_id`` exactly (no trimming), optionally of one innings.

    Returns row_no, the 1-based rank by seq (copies take consecutive ranks),
    then every stored column; nulls in other fields are kept. The equality
    filters are pushed into the Parquet scan. Ranks come from the chunked
    running count, so a match with a large share of the table is ranked by
    many tasks rather than one.
    """
    rows = deliveries.where(F.col("match_id") == F.lit(match_id))
    if inning is not None:
        rows = rows.where(F.col("inning") == F.lit(inning))
    others = [c for c in STORED_DELIVERY_COLUMNS if c not in ("seq", "match_id")]
    ranked = running_totals(
        rows.withColumn("_one", F.lit(1)), ["match_id"], "seq", ["_one"], carry=others
    )
    return ranked.select("row_no", *STORED_DELIVERY_COLUMNS)
