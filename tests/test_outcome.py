"""Run rates and results of chases against a plain loop over chase state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import chase, win_probability
from crease.plans import batch
from crease.sources.tables import read_deliveries


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_chase_results(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    deliveries = read_deliveries(spark, folder)
    rows = chase.chase_state(deliveries, with_position=True).orderBy("match_id", "row_no").collect()
    both = {r["match_id"] for r in chase.valid_deliveries(deliveries).where(F.col("inning") == 1).select("match_id").collect()}
    expected = {}
    for r in rows:
        if r["match_id"] in both and expected.get(r["match_id"], ("",) * 4)[2] != "won":
            short = r["target_runs"] - 1 - r["current_score"]
            result = ("won", 10 - r["wickets_down"], r["seq"], r["balls_remaining"])
            if short >= 0:
                result = ("tied" if short == 0 else "lost", short, None, None)
            expected[r["match_id"]] = (r["target_runs"], r["current_score"], *result)
        elif r["match_id"] in both:
            won = expected[r["match_id"]]
            expected[r["match_id"]] = (won[0], r["current_score"], *won[2:])
    got = {r["match_id"]: tuple(r)[1:] for r in batch.chase_result(spark, folder).collect()}
    assert got == expected


def test_required_run_rate(spark, data_dir):
    for r in batch.required_run_rate(spark, f"{data_dir}/sf0.001").collect():
        needed = max(0, r["target_runs"] - r["current_score"])
        rate = 0.0 if not needed else 6 * needed / r["balls_remaining"] if r["balls_remaining"] > 0 else None
        assert (r["runs_needed"], r["required_run_rate"]) == (needed, rate)


def test_win_probability_beats_guessing_the_share_of_wins(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    chances = batch.win_probability_job(spark, folder).toPandas()
    assert len(chances) == batch.chase_state(spark, folder).count()
    assert chances["win_probability"].between(0, 1).all()
    known = chances[chances["won"].notna()].astype({"won": float})
    error = ((known["win_probability"] - known["won"]) ** 2).groupby(known["match_id"]).mean().mean()
    won = known.groupby("match_id")["won"].first().mean()
    assert error <= 0.8 * won * (1 - won)


def test_win_probability_without_learnable_matches(spark):
    state = spark.createDataFrame(
        [("1", 1, 10, 4, 119, 0), ("1", 2, 10, 10, 118, 0)],
        "match_id string, seq long, target_runs int, current_score int, balls_remaining int, wickets_down int",
    )
    outcomes = win_probability.chase_outcomes(state, state.limit(0))
    models = win_probability.learn(win_probability.situations(state, outcomes))
    rows = win_probability.win_probability(state, outcomes, models).orderBy("seq").collect()
    assert [r["won"] for r in rows] == [None, None] and rows[1]["win_probability"] == 1
    assert abs(rows[0]["win_probability"] - 0.5) < 0.01
