"""crease: ball-by-ball cricket analytics on Spark.

Validates delivery events from tables, CSV exports and topics, derives each
match's first-innings target, computes the state of the chase after every
second-innings delivery, and writes those features to topics, JDBC tables
and key-value stores, in batch and as Structured Streaming jobs.
"""

__all__ = ["schemas", "session"]
