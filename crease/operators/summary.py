"""Scorecard totals and match selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.deliveries import is_legal, is_wicket, numeric_match_id


def match_innings_summary(valid: DataFrame) -> DataFrame:
    """Per match and innings: deliveries, runs, wickets and legal balls."""
    return valid.groupBy("match_id", "inning").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("total_run").cast("long").alias("runs"),
        F.sum(is_wicket()).cast("long").alias("wickets"),
        F.sum(is_legal()).cast("long").alias("legal_balls"),
    )


def match_filter(deliveries: DataFrame, match_number: int) -> DataFrame:
    """Rows of one match recognised by number: ' 58115' and '058115' are 58115.

    The id must be all digits once white space is trimmed; rows are returned
    unchanged, id text included. The test is a plain predicate, so it runs
    inside the scan's stage.
    """
    return deliveries.where(numeric_match_id(F.col("match_id")) == F.lit(match_number).cast("decimal(38,0)"))
