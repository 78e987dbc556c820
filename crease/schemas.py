"""Fixed schemas of the records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a delivery event, in feed order; the five integers are
# inning, over_num, extra_run, total_run and batsman_run.
DELIVERY_FIELDS = [
    ("inning", T.IntegerType()),
    ("team_name", T.StringType()),
    ("over_num", T.IntegerType()),
    ("batsman_name", T.StringType()),
    ("bowler", T.StringType()),
    ("non_striker", T.StringType()),
    ("extra_type", T.StringType()),
    ("extra_run", T.IntegerType()),
    ("total_run", T.IntegerType()),
    ("batsman_run", T.IntegerType()),
    ("dismissal_kind", T.StringType()),
    ("dismissed_player", T.StringType()),
    ("fielders_name", T.StringType()),
    ("match_id", T.StringType()),
]
DELIVERY_COLUMNS = [name for name, _ in DELIVERY_FIELDS]
DELIVERY_INT_COLUMNS = [n for n, t in DELIVERY_FIELDS if isinstance(t, T.IntegerType)]

DELIVERY = T.StructType([T.StructField(n, t, True) for n, t in DELIVERY_FIELDS])

# A stored delivery row: order and arrival time, then the 14 fields.
STORED_DELIVERY = T.StructType(
    [T.StructField("seq", T.LongType(), False), T.StructField("arrival_ts", T.TimestampType(), False)]
    + [T.StructField(n, t, True) for n, t in DELIVERY_FIELDS]
)
STORED_DELIVERY_COLUMNS = ["seq", "arrival_ts"] + DELIVERY_COLUMNS

# The model-input record published per chase delivery (13 fields).
MODEL_INPUT_FIELDS = [
    ("match_id", T.StringType()),
    ("inning", T.IntegerType()),
    ("season", T.StringType()),
    ("match_type", T.StringType()),
    ("batting_team", T.StringType()),
    ("toss_winner", T.StringType()),
    ("city", T.StringType()),
    ("target_runs", T.IntegerType()),
    ("current_score", T.IntegerType()),
    ("wickets_down", T.IntegerType()),
    ("balls_remaining", T.IntegerType()),
    ("runs_last_12_balls", T.IntegerType()),
    ("wickets_last_12_balls", T.IntegerType()),
]
MODEL_INPUT_COLUMNS = [n for n, _ in MODEL_INPUT_FIELDS]
MODEL_INPUT = T.StructType([T.StructField(n, t, True) for n, t in MODEL_INPUT_FIELDS])

# Context fields the model accepts but the feed does not carry; always ''.
CONTEXT_COLUMNS = ["season", "match_type", "batting_team", "toss_winner", "city"]

# Features a win-probability model consumes: model input without identifiers.
FEATURE_COLUMNS = [c for c in MODEL_INPUT_COLUMNS if c not in ("match_id", "inning")]

# Chase state as returned by batch queries: model input plus the row's seq.
CHASE_STATE_COLUMNS = ["match_id", "seq"] + MODEL_INPUT_COLUMNS[1:]

CHASE_STATE = T.StructType(
    [T.StructField("match_id", T.StringType(), True), T.StructField("seq", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in MODEL_INPUT_FIELDS[1:]]
)

# Raw messages of a topic, as a Kafka source gives them.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
