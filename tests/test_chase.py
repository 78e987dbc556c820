"""Chase-state features against SQL window functions over the same tables."""

from __future__ import annotations

from importlib import resources

import pytest

from crease.plans import batch
from tests.compare import assert_same_rows, duck


def chase_sql() -> str:
    return resources.files("crease.operators").joinpath("chase_state.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chase_state_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(batch.chase_state(spark, folder), duck(folder, chase_sql()))
