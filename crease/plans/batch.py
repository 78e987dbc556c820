"""Batch queries over a folder holding the deliveries table.

Every function takes (spark, folder) and returns a DataFrame; no rows are
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.functions.messages import model_input_message
from crease.operators import chase, outcome, scorecard, summary, targets, transition, win_probability
from crease.operators.running import attach_per_key
from crease.schemas import FEATURE_COLUMNS, MODEL_INPUT_COLUMNS
from crease.session import scratch_path
from crease.sources.match import match_scan as scan_match
from crease.sources.tables import read_deliveries

# Width of the windows the live feed publishes targets in, and of the
# windows the bounded target job uses.
LIVE_WINDOW_SECONDS = 10
BATCH_WINDOW_SECONDS = 60


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return chase.valid_deliveries(read_deliveries(spark, folder))


def chase_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state of the chase after every second-innings delivery, as model input."""
    return chase.chase_state(read_deliveries(spark, folder))


def running_score(spark: SparkSession, folder: str) -> DataFrame:
    """Runs scored so far in the chase after each second-innings delivery."""
    return chase_state(spark, folder).select("match_id", "seq", "current_score")


def running_wickets(spark: SparkSession, folder: str) -> DataFrame:
    """Wickets fallen so far in the chase after each second-innings delivery."""
    return chase_state(spark, folder).select("match_id", "seq", "wickets_down")


def balls_remaining(spark: SparkSession, folder: str) -> DataFrame:
    """Legal balls left of the 120 after each second-innings delivery; may go below 0."""
    return chase_state(spark, folder).select("match_id", "seq", "balls_remaining")


def runs_last_12(spark: SparkSession, folder: str) -> DataFrame:
    """Runs in the last 12 chase rows (wides and no-balls take a slot)."""
    return chase_state(spark, folder).select("match_id", "seq", "runs_last_12_balls")


def wickets_last_12(spark: SparkSession, folder: str) -> DataFrame:
    """Wickets in the last 12 chase rows."""
    return chase_state(spark, folder).select("match_id", "seq", "wickets_last_12_balls")


def model_input(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-column model-input record of every chase delivery (context fields '')."""
    return chase_state(spark, folder).select(*MODEL_INPUT_COLUMNS)


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 11 feature columns a win-probability model consumes."""
    return chase_state(spark, folder).select(*FEATURE_COLUMNS)


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current scoreboard: the last chase-state row of every match."""
    return chase.latest_state(read_deliveries(spark, folder))


def required_run_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Runs still needed per six legal balls left after each chase delivery."""
    return outcome.required_run_rate(chase_state(spark, folder))


def chase_result(spark: SparkSession, folder: str) -> DataFrame:
    """How each chase ended, by what margin, and at which delivery it was won."""
    positioned = chase.chase_state(read_deliveries(spark, folder), with_position=True)
    return outcome.chase_result(positioned, innings_target(spark, folder))


def win_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    """The chasing side's chance of winning after every chase delivery, learned from the other chases.

    Chase state is written out once, as learning and judging both read it.
    """
    work = scratch_path(spark, "win-probability")
    chase_state(spark, folder).write.parquet(f"{work}/state")
    state = spark.read.parquet(f"{work}/state")
    win_probability.chase_outcomes(state, innings_target(spark, folder)).write.parquet(f"{work}/outcomes")
    outcomes = spark.read.parquet(f"{work}/outcomes")
    win_probability.situations(state, outcomes).write.parquet(f"{work}/situations")
    models = win_probability.learn(spark.read.parquet(f"{work}/situations"))
    return win_probability.win_probability(state, outcomes, models)


def scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's balls, runs and wickets, per match, innings and role."""
    return scorecard.player_scorecards(_valid(spark, folder))


def over_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each over of every chase, beside the first innings at the same stage."""
    return scorecard.over_comparison(_valid(spark, folder))


def innings_target(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings target per match: its runs plus one."""
    return targets.innings_target(_valid(spark, folder))


def innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings runs, wickets and deliveries per match."""
    return targets.innings_totals(_valid(spark, folder))


def target_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every chase delivery with its match's whole first-innings target (200 if none)."""
    valid = _valid(spark, folder)
    rows = chase.innings_route(valid, 2).select("match_id", "seq")
    with_target = attach_per_key(rows, targets.innings_target(valid), ["match_id"], "seq")
    return with_target.fillna({"target_runs": targets.DEFAULT_TARGET})


def delivery_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Wicket and legal-ball flags of every valid delivery."""
    return chase.delivery_flags(_valid(spark, folder))


def innings_route(spark: SparkSession, folder: str, inning: int = 2) -> DataFrame:
    """Valid deliveries of one innings (2 by default); innings 3 and 4 go nowhere."""
    return chase.innings_route(_valid(spark, folder), inning)


def target_tumbling_batch(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings target per match and 60-second window of arrival time."""
    return targets.window_targets(_valid(spark, folder), BATCH_WINDOW_SECONDS)


def latest_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per match, the target of its latest 10-second first-innings window."""
    return targets.latest_target(targets.window_targets(_valid(spark, folder), LIVE_WINDOW_SECONDS))


def target_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each chase delivery with the latest 10-second window target known at its arrival."""
    valid = _valid(spark, folder)
    windows = targets.window_targets(valid, LIVE_WINDOW_SECONDS)
    rows = chase.innings_route(valid, 2).select("match_id", "seq", "arrival_ts")
    return targets.target_asof(rows, windows, LIVE_WINDOW_SECONDS)


def chase_state_last_window(spark: SparkSession, folder: str) -> DataFrame:
    """Chase state whose target is the latest 10-second first-innings window before arrival."""
    valid = _valid(spark, folder)
    windows = targets.window_targets(valid, LIVE_WINDOW_SECONDS)
    return chase.chase_state_asof(valid, windows, LIVE_WINDOW_SECONDS)


def state_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Chase state where start markers restart the totals of their innings."""
    return chase.state_reset(read_deliveries(spark, folder))


def match_innings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard totals per match and innings: deliveries, runs, wickets, legal balls."""
    return summary.match_innings_summary(_valid(spark, folder))


def match_scan(spark: SparkSession, folder: str, match_id: str = "58115", inning: int | None = 2) -> DataFrame:
    """One match's rows by exact id, optionally of one innings, ranked by seq."""
    return scan_match(read_deliveries(spark, folder), match_id, inning)


def match_filter(spark: SparkSession, folder: str, match_number: int = 58115) -> DataFrame:
    """Rows of one match recognised by number, whatever spaces or leading zeros its id has."""
    return summary.match_filter(read_deliveries(spark, folder), match_number)


def model_input_json(spark: SparkSession, folder: str) -> DataFrame:
    """Chase-state rows as model-input JSON messages, beside match_id and seq."""
    rows = chase_state(spark, folder)
    return model_input_message(rows).select("match_id", "seq", "value")


def inning_transition(spark: SparkSession, folder: str) -> DataFrame:
    """Innings transition: target notices (trigger row's runs included) and passed rows."""
    return transition.inning_transition(_valid(spark, folder), include_trigger_run=True)


def inning_transition_no_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """Innings transition with the cricket target: the trigger row's runs left out."""
    return transition.inning_transition(_valid(spark, folder), include_trigger_run=False)

