"""Worked examples on small hand-built matches (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators import chase, targets, transition
from crease.schemas import STORED_DELIVERY
from crease.streaming import jobs

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def delivery(seq, inning, runs, extra="", kind="", match="m1", second=None):
    at = T0 + dt.timedelta(seconds=seq if second is None else second)
    return (seq, at, inning, "Reds", 0, "A", "B", "C", extra, 0, runs, runs, kind, "", "", match)


def frame(spark, rows):
    return spark.createDataFrame(rows, STORED_DELIVERY)


# A chase of 15 rows: row 4 is a no-ball, row 10 wides; from row 13 on the first rows leave the frame of twelve.
TRACE = [
    (2, "", ""), (0, "", "caught"), (6, "", ""), (1, "noballs", ""), (3, "", ""),
    (0, "", ""), (1, "legbyes", ""), (0, "", "run out"), (4, "", ""), (5, "wides", ""),
    (0, "", ""), (1, "", ""), (2, "", ""), (0, "", "lbw"), (6, "", ""),
]
TRACE_EXPECTED = [
    (2, 0, 119, 2, 0), (2, 1, 118, 2, 1), (8, 1, 117, 8, 1), (9, 1, 117, 9, 1), (12, 1, 116, 12, 1),
    (12, 1, 115, 12, 1), (13, 1, 114, 13, 1), (13, 2, 113, 13, 2), (17, 2, 112, 17, 2), (22, 2, 112, 22, 2),
    (22, 2, 111, 22, 2), (23, 2, 110, 23, 2), (25, 2, 109, 23, 2), (25, 3, 108, 23, 2), (31, 3, 107, 23, 2),
]
FEATURES = ["current_score", "wickets_down", "balls_remaining", "runs_last_12_balls", "wickets_last_12_balls"]


def features(df):
    return [tuple(r[c] for c in FEATURES) for r in df.orderBy("seq").collect()]


def test_chase_trace(spark):
    rows = [delivery(i + 1, 2, r, e, k) for i, (r, e, k) in enumerate(TRACE)]
    out = chase.chase_state(frame(spark, rows))
    assert features(out) == TRACE_EXPECTED
    assert {r["target_runs"] for r in out.collect()} == {200}


def test_chase_trace_split_over_small_chunks(spark):
    rows = [delivery(i + 1, 2, r, e, k) for i, (r, e, k) in enumerate(TRACE)]
    assert features(chase.chase_state(frame(spark, rows), chunk_width=4)) == TRACE_EXPECTED


def test_edge_cases(spark):
    rows = [delivery(1, 2, 0, "", "retired hurt", match="hurt")]
    rows += [delivery(1, 2, 1, "wides", "stumped", match="wide")]
    rows += [delivery(1, 2, 0, "match_start", match="mark"), delivery(2, 2, 1, match="mark")]
    rows += [delivery(5, 2, 1, match="same")] * 121
    rows += [delivery(1, 1, 4, match="same")]
    out = {(r["match_id"], r["seq"], r["current_score"]): r for r in chase.chase_state(frame(spark, rows)).collect()}
    hurt = out[("hurt", 1, 0)]
    assert (hurt["wickets_down"], hurt["target_runs"]) == (1, 200)
    wide = out[("wide", 1, 1)]
    assert (wide["wickets_down"], wide["balls_remaining"]) == (1, 120)
    assert out[("mark", 1, 0)]["balls_remaining"] == 119 and out[("mark", 2, 1)]["balls_remaining"] == 118
    last = out[("same", 5, 121)]
    assert (last["balls_remaining"], last["runs_last_12_balls"], last["target_runs"]) == (-1, 12, 5)
    assert sum(1 for k in out if k[0] == "same") == 121

    reset = chase.state_reset(frame(spark, [delivery(1, 2, 0, "match_start", match="mark"), delivery(2, 2, 1, match="mark")]))
    assert [(r["seq"], r["balls_remaining"]) for r in reset.collect()] == [(2, 119)]


def test_window_targets_and_asof(spark):
    rows = [
        delivery(1, 1, 4, second=1), delivery(2, 1, 6, second=5), delivery(3, 1, 2, second=12),
        delivery(4, 2, 1, second=15), delivery(5, 2, 0, second=20),
    ]
    valid = frame(spark, rows)
    windows = targets.window_targets(valid, 10)
    asof = targets.target_asof(valid.where("inning = 2"), windows, 10)
    assert [(r["seq"], r["target_runs"]) for r in asof.orderBy("seq").collect()] == [(4, 11), (5, 3)]
    latest = targets.latest_target(windows).collect()[0]
    assert latest["target_runs"] == 3
    whole = chase.chase_state(valid)
    assert {r["target_runs"] for r in whole.collect()} == {13}


TRANSITIONS = [
    ("1:7 1:3 2:0 2:6", True, 11, [3, 4]),
    ("1:7 1:3 2:6 2:0", True, 17, [3, 4]),
    ("1:7 1:3 2:6 2:0", False, 11, [3, 4]),
    ("1:5 1:2", True, None, []),
    ("2:4 1:9 2:1", True, None, [1, 2, 3]),
    ("1:9 3:5 2:0 1:7", True, 15, [3, 4]),
]


def transition_rows(spec, match="t"):
    return [delivery(i + 1, int(x.split(":")[0]), int(x.split(":")[1]), match=match) for i, x in enumerate(spec.split())]


@pytest.mark.parametrize("spec,trigger,target,passed", TRANSITIONS)
def test_inning_transition(spark, spec, trigger, target, passed):
    out = transition.inning_transition(frame(spark, transition_rows(spec)), include_trigger_run=trigger).collect()
    notices = [r["target_score"] for r in out if r["record_type"] == "target"]
    assert notices == ([] if target is None else [target])
    assert sorted(r["seq"] for r in out if r["record_type"] == "delivery") == passed


def test_transition_stream_matches_the_examples(spark, tmp_path):
    rows = []
    for i, (spec, trigger, _, _) in enumerate(TRANSITIONS):
        if trigger:
            rows += transition_rows(spec, match=f"t{i}")
    landing = tmp_path / "landing"
    frame(spark, rows).coalesce(1).write.parquet(str(landing))
    stream = jobs.delivery_stream(spark, str(landing))
    jobs.run_transition(stream, str(tmp_path / "ck"), jobs.into_folder(str(tmp_path / "out"))).awaitTermination()
    got = jobs.read_folder(spark, str(tmp_path / "out"), transition.OUTPUT)
    batch = transition.inning_transition(frame(spark, rows))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.select(*got.columns).collect()))
    assert got.where(F.col("record_type") == "target").count() == 3
