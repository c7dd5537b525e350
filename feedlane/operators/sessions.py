"""Activity sessions: runs of an author's messages without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.operators import scan


def user_sessions(messages: DataFrame, gap_minutes: int = 30, block: str = "hour") -> DataFrame:
    """Sessions per user from (user_id, received_at, msg_id, id) rows.

    A new session starts when the gap to the user's previous message is at
    least ``gap_minutes``.  session_end is the last message plus the gap.
    The ordered scan runs in time blocks with carries across blocks, so a
    very active user does not land in one task, and sessions are then
    aggregated with ordinary (partially aggregated) group-bys.
    """
    gap_ms = gap_minutes * 60_000
    order = ["received_at", "msg_id"]
    rows = (messages.select("user_id", "received_at", "msg_id", "id")
            .withColumn("_block", scan.time_block("received_at", block)))
    with_prev = scan.previous_row(rows, ["user_id"], order, "_block", ["received_at"], "_prev")
    gap = F.unix_millis("received_at") - F.unix_millis("_prev.received_at")
    flagged = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (gap >= gap_ms), 1).otherwise(0))
    numbered = scan.running_sum(flagged.drop("_prev"), ["user_id"], order, "_block", "_start",
                                "_session")
    per_post = (numbered.groupBy("user_id", "_session", "id")
                .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last"),
                     F.count(F.lit(1)).alias("_messages")))
    return (per_post.groupBy("user_id", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("_last"),
                 F.sum("_messages").alias("messages"), F.count(F.lit(1)).alias("posts"))
            .select("user_id", "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                    "messages", "posts"))
