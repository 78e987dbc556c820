"""Samples of texts to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_texts(documents: DataFrame, key: str, text: str, chosen: DataFrame, most: int) -> DataFrame:
    """``text`` and the columns of ``chosen`` for up to ``most`` of its rows, drawn by a hash of ``key``.

    The rows are drawn before their texts are looked up, so texts aren't
    shuffled. Rows without a key or document are left out; of documents that
    share a key any one counts.
    """
    few = chosen.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), *chosen.columns).limit(most)
    found = documents.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(few), key)
    return found.dropDuplicates(chosen.columns)
