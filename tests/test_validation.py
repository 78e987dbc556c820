"""Message validation against a plain-Python validator of the same rules."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crease.operators import validation
from crease.plans import messages
from crease.schemas import DELIVERY, MODEL_INPUT
from tests.compare import assert_same_rows

SPACE = "[ \t\n\r\x0b\x0c]*"
INTEGER_TEXT = re.compile(f"{SPACE}([+-]?[0-9]+)(\\.0+)?{SPACE}")


def check(value, schema):
    """(reason, typed record) of one message, by the rules, in plain Python."""
    if value is None:
        return "parse", None
    try:
        doc = json.loads(value, object_pairs_hook=dict, parse_constant=lambda c: float("nan"))
    except ValueError:
        return "parse", None
    if not isinstance(doc, dict):
        return "schema", None
    record = {}
    for field in schema.fields:
        v = doc.get(field.name)
        if v is None:
            return "schema", None
        if field.dataType.typeName() == "integer":
            if isinstance(v, bool):
                v = int(v)
            elif isinstance(v, int):
                pass
            elif isinstance(v, float):
                if v != v or v in (float("inf"), float("-inf")) or not v.is_integer():
                    return "schema", None
                v = int(v)
            elif isinstance(v, str):
                m = INTEGER_TEXT.fullmatch(v)
                if not m:
                    return "schema", None
                v = int(m.group(1))
            else:
                return "schema", None
            if not -(2**31) <= v < 2**31:
                return "schema", None
        elif not isinstance(v, str):
            return "schema", None
        record[field.name] = v
    return None, record


def brute_valid(rows, schema, keep):
    out = []
    for r in rows:
        reason, rec = check(r["value"], schema)
        if reason is None:
            out.append({**{k: r[k] for k in keep}, **rec})
    return pd.DataFrame(out, columns=keep + [f.name for f in schema.fields])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_validate_matches_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    raw = pd.read_parquet(f"{folder}/delivery_messages.parquet")
    rows = raw.rename(columns={"offset": "seq", "timestamp": "arrival_ts"}).to_dict("records")
    expected = brute_valid(rows, DELIVERY, ["partition", "seq", "arrival_ts"])
    assert_same_rows(messages.delivery_validate(spark, folder), expected)

    reasons = pd.Series([check(r["value"], DELIVERY)[0] or "valid" for r in rows]).value_counts()
    expected_summary = pd.DataFrame({"outcome": reasons.index, "messages": reasons.values})
    assert_same_rows(messages.reject_summary(spark, folder), expected_summary)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_partition_the_messages(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    raw = pd.read_parquet(f"{folder}/delivery_messages.parquet")
    expected = pd.DataFrame(
        [
            (r["partition"], r["offset"], r["key"], r["value"], reason)
            for r in raw.to_dict("records")
            for reason in [check(r["value"], DELIVERY)[0]]
            if reason is not None
        ],
        columns=["partition", "offset", "key", "value", "reject_reason"],
    )
    assert_same_rows(messages.delivery_rejects(spark, folder), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_input_load_matches_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    raw = pd.read_parquet(f"{folder}/feature_messages.parquet")
    rows = raw.rename(columns={"timestamp": "arrival_ts"}).to_dict("records")
    expected = brute_valid(rows, MODEL_INPUT, ["partition", "offset", "arrival_ts"])
    assert_same_rows(messages.model_input_load(spark, folder), expected)
    rejected = pd.DataFrame(
        [
            (r["partition"], r["offset"], r["value"], reason)
            for r in rows
            for reason in [check(r["value"], MODEL_INPUT)[0]]
            if reason is not None
        ],
        columns=["partition", "offset", "value", "reject_reason"],
    )
    assert_same_rows(messages.feature_rejects(spark, folder), rejected)


# Made-up messages for the test, one rule broken per row.
BASE = {
    "inning": "2", "team_name": "Reds", "over_num": "0", "batsman_name": "A", "bowler": "B",
    "non_striker": "C", "extra_type": "", "extra_run": "0", "total_run": "4", "batsman_run": "4",
    "dismissal_kind": "", "dismissed_player": "", "fielders_name": "", "match_id": "7",
}


def variant(**changes):
    doc = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


EDGE_CASES = [
    (variant(), None, 4),
    (variant(total_run=" 4 "), None, 4),
    (variant(total_run="4.0"), None, 4),
    (variant(total_run=4.0), None, 4),
    (variant(total_run=True), None, 1),
    (variant(total_run="4.5"), "schema", None),
    (variant(total_run=4.5), "schema", None),
    (variant(total_run=4.0000000001), "schema", None),
    (variant() + " " + variant(), "parse", None),
    (variant() + " x}", "parse", None),
    (variant() + "}", "parse", None),
    (variant() + ", " + variant(), "parse", None),
    ("[1] x", "parse", None),
    ('"a" b', "parse", None),
    ("12 zz", "parse", None),
    ("12", "schema", None),
    (" " + variant() + " \n", None, 4),
    (variant(total_run=""), "schema", None),
    (variant(total_run="four"), "schema", None),
    (variant(total_run=2**31), "schema", None),
    (variant(total_run=None), "schema", None),
    (variant(total_run=KeyError), "schema", None),
    (variant(team_name=7), "schema", None),
    (variant(extra_type="   "), None, 4),
    (variant(note="x" * 3000), None, 4),
    (variant()[:-1] + ', "total_run": "6"}', None, 6),
    (variant().replace('"', "'"), "parse", None),
    (variant()[:40], "parse", None),
    ("[" + variant() + "]", "schema", None),
    ("", "parse", None),
    (None, "parse", None),
]


def test_edge_cases(spark):
    rows = [(i, i, "k", v) for i, (v, _, _) in enumerate(EDGE_CASES)]
    df = spark.createDataFrame(rows, "partition int, seq long, key string, value string").withColumn(
        "arrival_ts", F.current_timestamp()
    )
    got = {r["seq"]: r for r in validation.checked_deliveries(df).collect()}
    for i, (value, reason, runs) in enumerate(EDGE_CASES):
        assert got[i]["_reason"] == reason, (value, got[i]["_reason"])
        assert check(value, DELIVERY)[0] == reason, value
        if reason is None:
            assert got[i]["total_run"] == runs


def test_fields_are_found_in_one_pass(spark):
    """A document is searched once for all of its fields, also one that isn't an object."""
    texts = ["[1]", "7", "null", "{}", json.dumps(dict.fromkeys(DELIVERY.names, "1"))]
    rows = validation.validate_messages(spark.createDataFrame([(t,) for t in texts], "value string"), DELIVERY, ["value"])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "$.inning" not in plan and "$.match_id" not in plan
    assert {r["value"]: r["_reason"] for r in rows.collect()} == dict.fromkeys(texts[:-1], "schema") | {texts[-1]: None}
