"""Monitoring the topic and the producer: duplicates, gaps, lateness, delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import codecs
from feedlane.operators import scan
from feedlane.operators.decode import classify_topic_records

POSITION = ["topic", "partition", "offset"]


def positions(records: DataFrame) -> DataFrame:
    """Distinct record positions; a record read twice is an identical row."""
    return records.dropDuplicates(POSITION)


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    return (records.groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("reads"), F.first("key").alias("key"))
            .filter(F.col("reads") >= 2)
            .select(*POSITION, codecs.long_from_bytes("key").alias("post_id"), "reads"))


def topic_offset_gaps(records: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Runs of missing offsets between two present ones, per partition.

    Offsets are scanned in blocks of ``block_size`` so one topic partition is
    spread over many tasks.
    """
    offsets = (records.select(*POSITION).distinct()
               .withColumn("_block", scan.offset_block("offset", block_size)))
    nxt = scan.next_row(offsets, ["topic", "partition"], ["offset"], "_block", ["offset"], "_next")
    following = F.col("_next.offset")
    return (nxt.filter(following > F.col("offset") + 1)
            .select("topic", "partition",
                    (F.col("offset") + 1).alias("first_missing"),
                    (following - 1).alias("last_missing"),
                    (following - F.col("offset") - 1).alias("missing")))


def late_record_report(records: DataFrame, threshold_ms: int = 60_000,
                       block_size: int = 1 << 16) -> DataFrame:
    """Records whose timestamp trails an earlier record of their partition by more than the threshold."""
    distinct = (positions(records).select(*POSITION, "timestamp")
                .withColumn("_block", scan.offset_block("offset", block_size)))
    prior = scan.max_before(distinct, ["topic", "partition"], ["offset"], "_block",
                            "timestamp", "_prior_max")
    return (prior.withColumn("lag_ms", F.unix_millis("_prior_max") - F.unix_millis("timestamp"))
            .filter(F.col("lag_ms") > threshold_ms)
            .select(*POSITION, "timestamp", "lag_ms"))


def topic_value_formats(records: DataFrame) -> DataFrame:
    """Records per partition and value format (json or line), and how many decode."""
    flagged = classify_topic_records(records, keep=("partition",))
    fmt = F.when(F.col("is_json"), "json").otherwise("line")
    return (flagged.groupBy("partition", fmt.alias("format"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("decodable")))


def delivery_report(acks: DataFrame) -> DataFrame:
    """Sends per (topic, partition, error), with the offsets reached and missing callbacks."""
    return (acks.groupBy("topic", "partition", "error")
            .agg(F.count(F.lit(1)).alias("sends"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count(F.when(F.col("acked_at").isNull(), 1)).alias("unacked")))


def delivery_reconcile(acks: DataFrame, records: DataFrame) -> DataFrame:
    """Match acknowledged sends to topic positions; flag leftovers on both sides."""
    acked = (acks.filter(F.col("partition").isNotNull() & F.col("offset").isNotNull())
             .select(*POSITION, "send_id", "post_id"))
    present = (records.groupBy(*POSITION).agg(F.first("key").alias("key"))
               .select(*POSITION, codecs.long_from_bytes("key").alias("key_id"),
                       F.lit(True).alias("_in_topic")))
    both = acked.join(present, POSITION, "full_outer")
    status = (F.when(F.col("send_id").isNull(), "unacked_record")
               .when(F.col("_in_topic").isNull(), "missing_in_topic")
               .when(F.col("key_id").eqNullSafe(F.col("post_id")), "matched")
               .otherwise("key_mismatch"))
    return both.select(*POSITION, "send_id", "post_id", status.alias("status"))


def hourly_send_errors(acks: DataFrame) -> DataFrame:
    errors = F.count(F.when(F.col("error").isNotNull(), 1))
    return (acks.groupBy(F.date_trunc("hour", "sent_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sends"), errors.alias("errors"),
                 F.count(F.when(F.col("error").isNull() & F.col("acked_at").isNull(), 1))
                 .alias("no_callback"))
            .withColumn("error_rate", F.col("errors").cast("double") / F.col("sends")))
