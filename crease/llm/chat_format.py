"""Render logged conversations as training texts, without their earlier snapshots.

Chat systems log a conversation anew after each exchange, so most logs are
beginnings of longer ones. A rolling hash over the turns names every beginning;
a conversation whose whole hash is a beginning of another is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}<|end|>\n"


def longest_conversations(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The conversations that no other one continues: ``conversation``, and ``n_turns``.

    Of equal conversations the smallest id stays. A turn stored twice counts
    once; different rows with the same turn number follow each other by the hash
    of their content. Nulls in role or text count as empty, a null turn comes first.
    """
    said = [F.coalesce(F.col(name), F.lit("")) for name in (role, text)]
    # Two hashes of 64 bits, as many conversations start alike but for a few words. Texts aren't shuffled here.
    short = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("id"), F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit("second"), *said).alias("h2"),
    ).distinct()
    in_order = W.partitionBy("id").orderBy("turn", "h1", "h2")
    so_far = in_order.rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = short.withColumn("n", F.row_number().over(in_order)).withColumn("turns", F.count("*").over(W.partitionBy("id")))
    hashed = placed.select(
        "id", "n", "turns", *[F.bit_xor(F.xxhash64("n", h)).over(so_far).alias(h) for h in ("h1", "h2")]
    )
    beginnings = hashed.where("n < turns").select("n", "h1", "h2").distinct()
    whole = hashed.where("n = turns").groupBy("n", "h1", "h2").agg(F.min("id").alias("id"))
    longest = whole.join(beginnings, ["n", "h1", "h2"], "left_anti")
    return longest.select(F.col("id").alias(conversation), F.col("n").cast("long").alias("n_turns"))


def render(turns: DataFrame, conversation: str, turn: str, role: str, text: str, template: str = TURN) -> DataFrame:
    """One row per longest conversation: ``conversation``, ``n_turns`` and ``formatted``, its turns in the template.

    ``{role}`` and ``{text}`` in the template are replaced. See
    ``longest_conversations`` for odd rows. Other columns are left out.
    """
    kept = longest_conversations(turns, conversation, turn, role, text).select(F.col(conversation).alias("id"), "n_turns")
    said = [F.coalesce(F.col(name), F.lit("")) for name in (role, text)]
    line = F.struct(
        F.col(turn).alias("turn"), F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit("second"), *said).alias("h2"),
        said[0].alias("role"), said[1].alias("text"),
    )
    lines = turns.select(F.col(conversation).alias("id"), line.alias("line")).join(kept, "id")
    gathered = lines.groupBy("id", "n_turns").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    return gathered.select(
        F.col("id").alias(conversation), "n_turns",
        F.array_join(F.transform("lines", lambda one: _filled(template, one)), "").alias("formatted"),
    )


def _filled(template: str, line: Column) -> Column:
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    return F.concat(F.lit(before), line["role"], F.lit(between), line["text"], F.lit(after))
