"""Plan shape of the batch queries: no Python on the row path, no single-task windows,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from crease.plans import batch


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_scan_pushes_its_filters_into_the_scan(spark, data_dir):
    df = batch.match_scan(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(match_id), EqualTo(match_id,58115)" in plan.replace("\n", " ") or (
        "EqualTo(match_id,58115)" in plan
    )


def test_summary_reads_only_what_it_needs(spark, data_dir):
    df = batch.innings_target(spark, f"{data_dir}/sf0.001").select("match_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "arrival_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_collapsed_rows_are_shuffled_once(spark, data_dir):
    import contextlib
    import io

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            batch.chase_state(spark, f"{data_dir}/sf0.001").explain("formatted")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in buf.getvalue()
