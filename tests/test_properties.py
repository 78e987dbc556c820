"""Properties of chase state over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.operators import chase
from crease.sources.tables import read_deliveries
from tests.compare import assert_same_rows


def test_repartitioned_input_gives_the_same_rows(spark, data_dir):
    deliveries = read_deliveries(spark, f"{data_dir}/odd")
    shuffled = deliveries.repartition(7, F.xxhash64("seq", "team_name"))
    assert_same_rows(chase.chase_state(shuffled, chunk_width=64), chase.chase_state(deliveries).toPandas())


def test_running_features_behave(spark, data_dir):
    rows = chase.chase_state(read_deliveries(spark, f"{data_dir}/sf0.01"), with_position=True).toPandas()
    rows = rows.sort_values(["match_id", "row_no"])
    valid = chase.valid_deliveries(read_deliveries(spark, f"{data_dir}/sf0.01"))
    assert len(rows) == valid.where("inning = 2").count()
    by_match = rows.groupby("match_id")
    assert by_match["balls_remaining"].apply(lambda s: s.is_monotonic_decreasing).all()
    assert by_match["current_score"].apply(lambda s: s.is_monotonic_increasing).all()
    assert by_match["row_no"].apply(lambda s: list(s) == list(range(1, len(s) + 1))).all()
    early = rows[rows["row_no"] <= 12]
    assert (early["runs_last_12_balls"] == early["current_score"]).all()
    assert (early["wickets_last_12_balls"] == early["wickets_down"]).all()
    assert (rows["runs_last_12_balls"] <= rows["current_score"]).all()
