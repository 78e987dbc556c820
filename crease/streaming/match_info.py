"""The live chase with each match's official target and context, which come as a stream of notices.

Both streams are read by one query. Chase state is computed as deliveries come
in, but a row waits until the notices have been read up to its time. So the order
in which the two streams arrive doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crease.functions.deliveries import is_complete
from crease.operators.latest_known import latest_known
from crease.operators.targets import DEFAULT_TARGET
from crease.schemas import CHASE_STATE, CHASE_STATE_COLUMNS
from crease.streaming import jobs
from crease.streaming.chase import INPUT_COLUMNS, ChaseStream, Deliver
from crease.streaming.state_table import StateTable

CONTEXT = ["season", "match_type", "toss_winner", "city"]
NOTICE = T.StructType([
    T.StructField("notice_id", T.LongType()), T.StructField("announced_at", T.TimestampType()), T.StructField("match_id", T.StringType()),
    *[T.StructField(name, T.StringType()) for name in CONTEXT], T.StructField("target_runs", T.IntegerType()),
])
WAITING = T.StructType([
    *CHASE_STATE.fields, T.StructField("row_no", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("team_name", T.StringType()), T.StructField("published", T.BooleanType()),
])

# Each micro-batch stores its rows, then those it publishes; another version is for the rows published at the end.
VERSIONS = 3


class InformedChase:
    """Chase state with official targets and context; what it keeps lies below ``checkpoint``.

    ``deliver`` gets each row once, with a number for each call; a call repeated
    after a failure has the same number and rows.
    """

    def __init__(self, deliveries: DataFrame, notices: DataFrame, checkpoint: str, deliver: Deliver):
        self.spark, self.checkpoint, self.deliver = deliveries.sparkSession, checkpoint, deliver
        self.chase = ChaseStream(self.spark, checkpoint, carry=("arrival_ts", "team_name"))
        self.notices = StateTable(self.spark, f"{checkpoint}/notices", NOTICE, ["notice_id"])
        self.waiting = StateTable(self.spark, f"{checkpoint}/waiting", WAITING, ["match_id", "row_no"], forget="published")
        played = deliveries.where(is_complete()).select(F.struct(*INPUT_COLUMNS, "team_name").alias("delivery"))
        told = notices.select(F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in NOTICE.fields]).alias("notice"))
        self.both = played.unionByName(told, allowMissingColumns=True)

    def start(self, **options) -> StreamingQuery:
        """Start the query; options are those of ``jobs.run``."""
        return jobs.run(self.both, self.checkpoint, for_each_batch=self._advance, **options)

    def _advance(self, batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        self.notices.write(batch.where("notice IS NOT NULL").select("notice.*"), VERSIONS * number)
        rows = batch.where("delivery IS NOT NULL").select("delivery.*")
        keep = lambda chase, _: self.waiting.write(chase.withColumn("published", F.lit(False)), VERSIONS * number)
        self.chase.advance(rows, number, keep)
        read_to = self.notices.before(VERSIONS * number + 1).agg(F.max("announced_at")).first()[0]
        self._publish(F.col("arrival_ts") < F.lit(read_to), VERSIONS * number + 1)
        batch.unpersist()

    def _publish(self, ready: Column, version: int) -> None:
        """Deliver the waiting rows that are ready, and note that they were."""
        rows = self.waiting.before(version).where(~F.col("published") & ready).persist()
        informed = latest_known(
            rows.drop("target_runs", *CONTEXT), self.notices.before(version), "match_id", "arrival_ts", "announced_at", "notice_id",
            ["target_runs", *CONTEXT],
        ).withColumn("batting_team", F.col("team_name"))
        texts = {name: F.coalesce(name, F.lit("")) for name in CONTEXT}
        informed = informed.withColumns({"target_runs": F.coalesce("target_runs", F.lit(DEFAULT_TARGET)), **texts})
        self.deliver(informed.select(*CHASE_STATE_COLUMNS), version)
        self.waiting.write(rows.withColumn("published", F.lit(True)), version)
        rows.unpersist()

    def finish(self) -> None:
        """Deliver the rows that still wait, when no more notices will come."""
        newest = self.waiting.newest()
        self._publish(F.lit(True), newest - newest % VERSIONS + 2)
