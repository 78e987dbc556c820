"""Helpers for column functions that work on Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP_CHARS = 1 << 21


def send_by_value() -> None:
    """Let this package's functions travel to executors by value; those need only the libraries."""
    for name, module in list(sys.modules.items()):
        if name.startswith("crease.llm"):
            cloudpickle.register_pickle_by_value(module)


def batch_function(make: Callable[[], Callable[..., pa.Array]], returns: str) -> Callable[..., Column]:
    """A column function that maps Arrow arrays to an Arrow array of the type ``returns``.

    ``make`` builds it once per task, so that it can set up what it needs.
    """
    send_by_value()

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            yield work(batch)

    # Marked so that the planner neither repeats nor moves the calls.
    return F.arrow_udf(one, returns).asNondeterministic()


def text_groups(column: pa.Array, most: int = GROUP_CHARS) -> Iterator[list]:
    """The column's values in order, in lists of about ``most`` characters (null: empty).

    Working arrays then stay small however many rows a batch has. One longer
    text forms a list of its own.
    """
    empty = "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b""
    group, size = [], 0
    for value in column:
        text = value.as_py() or empty
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
