"""Column expressions over delivery rows: validity, wicket and legal-ball flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.schemas import DELIVERY_COLUMNS

# Extra types that do not count as a legal ball (exact, case-sensitive).
ILLEGAL_EXTRAS = ["wides", "noballs"]

# Marker row a feed sends when a match (re)starts.
START_MARKER = "match_start"


def is_complete() -> Column:
    """True when none of the 14 delivery fields is null (a damaged cell voids the row)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in DELIVERY_COLUMNS])


def is_wicket() -> Column:
    """1 when anyone is out: dismissal_kind is any text but '' (untrimmed)."""
    return (F.col("dismissal_kind") != F.lit("")).cast("int")


def is_legal() -> Column:
    """1 unless the ball is exactly a wide or a no-ball; byes and markers are legal."""
    return (~F.col("extra_type").isin(*ILLEGAL_EXTRAS)).cast("int")


def is_marker() -> Column:
    return F.col("extra_type") == F.lit(START_MARKER)


def numeric_match_id(text: Column) -> Column:
    """The match number of an id written with spaces or leading zeros, else null.

    Only ids that are all digits after trimming white space qualify, so
    '058115' and ' 58115' give 58115 while '58115.0' gives null.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("decimal(38,0)"))
