"""The chunked running-totals scan against a brute-force per-key loop."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest

from crease.operators import running


def brute(rows, trailing):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: (r[1], r[2], r[3]))
        run_a = run_b = 0
        hist = []
        for i, (k, o, a, b) in enumerate(rs, start=1):
            run_a += a
            run_b += b
            hist.append((a, b))
            recent = hist[-trailing:]
            out.append((k, o, a, b, i, run_a, run_b, sum(x for x, _ in recent), sum(y for _, y in recent)))
    return sorted(out)


def make_rows(seed):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for key in ["hot", "a", " a", "0a", "b"]:
        n = 400 if key == "hot" else rnd.randint(1, 30)
        for _ in range(n):
            seq += rnd.choice([1, 1, 1, 2, 5])
            row = (key, seq, rnd.randint(0, 6), rnd.randint(0, 1))
            copies = rnd.choice([1] * 20 + [2, 3, 13, 40])
            rows.extend([row] * copies)
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("chunk_width", [3, 17, 1 << 17])
def test_running_totals_equal_brute_force(spark, chunk_width):
    rows = make_rows(chunk_width)
    df = spark.createDataFrame(rows, "k string, o long, a int, b int")
    got = running.running_totals(df, ["k"], "o", ["a", "b"], trailing=12, chunk_width=chunk_width)
    got = got.select("k", "o", "a", "b", "row_no", "run_a", "run_b", "last_a", "last_b").collect()
    assert sorted(tuple(r) for r in got) == brute(rows, 12)


def test_large_copy_groups_expand_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(running, "EXPAND_BLOCK", 7)
    rows = [("m", 1, 1, 0)] * 30 + [("m", 2, 2, 1)] * 3 + [("m", 5, 0, 0)] * 16
    df = spark.createDataFrame(rows, "k string, o long, a int, b int")
    got = running.running_totals(df, ["k"], "o", ["a", "b"], trailing=12, chunk_width=2)
    got = got.select("k", "o", "a", "b", "row_no", "run_a", "run_b", "last_a", "last_b").collect()
    assert sorted(tuple(r) for r in got) == brute(rows, 12)
    plain = running.running_totals(df, ["k"], "o", ["a"], chunk_width=2).select("row_no", "run_a").toPandas()
    assert plain.sort_values("row_no")["run_a"].tolist() == pd.Series(
        [1] * 30 + [2] * 3 + [0] * 16
    ).cumsum().tolist()


def test_weighted_rows_equal_their_copies(spark):
    rows = make_rows(5)
    counts = {}
    for r in rows:
        counts[r] = counts.get(r, 0) + 1
    weighted = spark.createDataFrame([(*r, n) for r, n in counts.items()], "k string, o long, a int, b int, n long")
    got = running.running_totals(weighted, ["k"], "o", ["a", "b"], trailing=12, chunk_width=17, weight="n")
    got = got.select("k", "o", "a", "b", "row_no", "run_a", "run_b", "last_a", "last_b").collect()
    assert sorted(tuple(r) for r in got) == brute(rows, 12)

    unexpanded = running.running_totals(weighted, ["k"], "o", ["a", "b"], chunk_width=17, weight="n", expand=False)
    by_row = {(r["k"], r["o"], r["a"], r["b"]): (r["copies"], r["before_a"]) for r in unexpanded.collect()}
    for (k, o, a, b, i, run_a, *_rest) in brute(rows, 12):
        copies, before = by_row[(k, o, a, b)]
        assert copies == counts[(k, o, a, b)]
        assert before + a <= run_a <= before + copies * a


def test_collapsed_rows_are_shuffled_by_chunk_only(spark):
    rows = spark.createDataFrame([("a", 1, 2, "x", 3), ("a", 2, 5, "y", 1)], "k string, seq long, v int, note string, n long")
    totals = running.running_totals(rows, ["k"], "seq", ["v"], carry=["note"], weight="n", expand=False)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k#" in plan and not re.search(r"hashpartitioning\([^)]*note#", plan)
    assert sorted((r.seq, r.copies, r.before_v) for r in totals.collect()) == [(1, 3, 0), (2, 1, 6)]
