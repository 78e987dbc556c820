"""A replayed match against a plain loop over its stored rows; parallel reads of a database table."""

from __future__ import annotations

import json

import pytest

from crease.plans import replay
from crease.schemas import DELIVERY_COLUMNS
from crease.sources.tables import read_deliveries


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_in_order(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    stored = read_deliveries(spark, folder).where("match_id = '58115'").orderBy("seq").collect()
    expected = []
    for inning in (1, 2):
        texts = dict.fromkeys(DELIVERY_COLUMNS, "") | dict.fromkeys(["over_num", "extra_run", "total_run", "batsman_run"], 0)
        expected.append(texts | {"inning": inning, "extra_type": "match_start", "match_id": "58115"})
        expected += [{c: "" if row[c] is None else str(row[c]) for c in DELIVERY_COLUMNS} for row in stored if row.inning == inning]
    got = replay.match_replay_job(spark, folder).orderBy("position").collect()
    assert [row.position for row in got] == list(range(1, len(expected) + 1)) and {row.key for row in got} == {"58115"}
    assert [json.loads(row.value) for row in got] == expected
