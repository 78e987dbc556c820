"""Sinks write what they are given: read-backs against the rows handed to them."""

from __future__ import annotations

import json
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crease.operators import chase
from crease.plans import streams
from crease.schemas import  MODEL_INPUT_COLUMNS
from crease.sources.tables import read_deliveries
from tests.compare import assert_same_rows

SCALE = "odd"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/{SCALE}"


def test_live_rows_reach_topic_table_and_store(spark, folder):
    held = streams.live_sinks_job(spark, folder)
    live = streams.live_chase_job(spark, folder).toPandas()
    latest = live.sort_values("seq").groupby("match_id", as_index=False).tail(1)
    for sink, rows in {"topic": live, "table": live, "store": latest}.items():
        assert_same_rows(held.where(F.col("sink") == sink).drop("sink"), rows[MODEL_INPUT_COLUMNS].reset_index(drop=True))


def test_delivery_source_stream_equals_bounded_read(spark, folder):
    assert_same_rows(streams.delivery_source(spark, folder), read_deliveries(spark, folder).toPandas())


def test_feature_sinks_hold_every_valid_message(spark, folder):
    from crease.plans import messages

    loaded = messages.model_input_load(spark, folder)
    assert_same_rows(streams.feature_table_sink_job(spark, folder), loaded.select(*MODEL_INPUT_COLUMNS).toPandas())
    assert_same_rows(
        streams.stream_insert_select(spark, folder),
        loaded.select("match_id", "target_runs", "current_score", "wickets_down", "balls_remaining").toPandas(),
    )
    batched = streams.jdbc_batched_insert(spark, folder).dropDuplicates(["partition", "offset"])
    assert_same_rows(batched, loaded.drop("arrival_ts").toPandas())


def test_scoreboard_holds_the_live_jobs_latest_row_per_match(spark, folder):
    live = streams.live_chase_job(spark, folder).toPandas()
    latest = live.sort_values("seq").groupby("match_id", as_index=False).tail(1)
    assert_same_rows(streams.scoreboard_kv_job(spark, folder), latest.reset_index(drop=True))


def test_feature_snapshot_holds_latest_valid_message_per_match(spark, folder):
    from crease.operators import validation
    from crease.sources.tables import table_path
    from crease.sources.topics import stored_messages

    checked = validation.checked_features(stored_messages(spark, table_path(folder, "feature_messages")))
    valid = checked.where("_reason IS NULL").toPandas()
    latest = valid.sort_values(["arrival_ts", "partition", "offset"]).groupby("match_id", as_index=False).tail(1)
    expected = latest[["match_id", "value"]].rename(columns={"match_id": "key"}).reset_index(drop=True)
    assert_same_rows(streams.feature_kv_snapshot(spark, folder), expected)
