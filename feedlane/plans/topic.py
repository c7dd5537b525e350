"""Reports over topic records and producer callbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.functions import codecs
from feedlane.operators import decode, ingest, keyed, topic
from feedlane.plans.common import accepted, scratch, table
from feedlane.streaming.jobs import keyed_batch


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode.message_decode(table(spark, root, "topic_records"))


def _line_records(spark: SparkSession, root: str) -> DataFrame:
    records = table(spark, root, "topic_records")
    return (records.select("partition", "offset", codecs.utf8_text("value").alias("value"))
            .filter(~decode.value_is_json(F.col("value"))))


def line_decode_positional(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_lines_positional(_line_records(spark, root), keep=("partition", "offset"))


def line_decode_lossless(spark: SparkSession, root: str) -> DataFrame:
    """Delimited topic values read whole; those that cannot be are stored as rejects."""
    columns = ["partition", "offset", "id", "lang", "location", "followers"]
    flagged = decode.flagged_lines(_line_records(spark, root), keep=("partition", "offset"))
    return accepted(flagged, scratch(spark, "line_decode_lossless"), columns)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return topic.duplicate_deliveries(table(spark, root, "topic_records"))


def topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return topic.topic_offset_gaps(table(spark, root, "topic_records"))


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    return topic.late_record_report(table(spark, root, "topic_records"))


def topic_value_formats(spark: SparkSession, root: str) -> DataFrame:
    return topic.topic_value_formats(table(spark, root, "topic_records"))


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return topic.delivery_report(table(spark, root, "delivery_acks"))


def delivery_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return topic.delivery_reconcile(table(spark, root, "delivery_acks"),
                                    table(spark, root, "topic_records"))


def hourly_send_errors(spark: SparkSession, root: str) -> DataFrame:
    return topic.hourly_send_errors(table(spark, root, "delivery_acks"))


def daily_ingest_volume(spark: SparkSession, root: str) -> DataFrame:
    return ingest.daily_ingest_volume(table(spark, root, "feed_messages"),
                                      table(spark, root, "topic_records"),
                                      table(spark, root, "delivery_acks"),
                                      table(spark, root, "archive_lines"))


def cells_encode(spark: SparkSession, root: str) -> DataFrame:
    """The three cells of each decodable topic record, values in upper-case hex."""
    rows, _rejects = keyed_batch(table(spark, root, "topic_records"))
    cells = keyed.cells_encode(rows, keep=("partition", "offset"))
    return cells.select("partition", "offset", "row_key", "family", "qualifier",
                        F.hex("value").alias("value_hex"))
