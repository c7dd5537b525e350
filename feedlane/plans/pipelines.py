"""End-to-end pipelines: feed to topic, and topic through the archive to SQL."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlane.functions import codecs
from feedlane.functions.lines import encode_line
from feedlane.functions.posts import interval_end_ms
from feedlane.operators import filters
from feedlane.operators.decode import decode_feed
from feedlane.plans.common import scratch, table
from feedlane.sources import archive as archive_files
from feedlane.sources import topic as topic_log
from feedlane.sources.topic import Topic

log = logging.getLogger(__name__)

TOPIC = "posts"


def kept_posts(feed: DataFrame, track: str = filters.DEFAULT_TRACK,
               needle: str = filters.DEFAULT_NEEDLE) -> tuple[DataFrame, DataFrame]:
    """Decode the feed and keep tracked posts from users whose location holds the needle."""
    decoded = decode_feed(feed)
    rows = decoded.rows.filter(F.col("id") != 0)
    kept = rows.filter(filters.keyword_match(rows, track) & filters.location_match(needle))
    return kept, decoded.rejects


def post_records(kept: DataFrame, topic: Topic) -> DataFrame:
    """Each kept post as a topic record: its delimited line, keyed by post id.

    The feed message id travels in a record header so consumers can trace
    each record to its source message.
    """
    header = F.array(F.struct(F.lit("msg_id").alias("key"),
                              codecs.long_to_bytes("msg_id").alias("value")))
    line = encode_line(F.col("id"), F.col("lang"), F.col("location"), F.col("followers"))
    return topic_log.topic_records(kept, topic, key=codecs.long_to_bytes("id"), value=codecs.utf8_bytes(line),
                                   timestamp=F.col("received_at"), headers=header)


def published_records(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic read back with the source message id from the header."""
    records = topic_log.read_topic(spark, topic)
    msg = F.filter("headers", lambda h: h["key"] == "msg_id")
    return records.withColumn("msg_id", codecs.long_from_bytes(F.get(msg, 0)["value"]))


def feed_to_topic(spark: SparkSession, root: str, topic: Topic | None = None) -> DataFrame:
    """Publish tracked US posts from the feed and return the records read back.

    Without a ``topic`` of your own the records go to a new folder.
    """
    work = scratch(spark, "feed_to_topic")
    topic = topic or Topic(TOPIC, f"{work}/topic")
    kept, rejects = kept_posts(table(spark, root, "feed_messages"))
    rejects.write.parquet(f"{work}/quarantine")
    topic_log.publish(post_records(kept, topic), topic)
    records = published_records(spark, topic)
    for row in topic_log.partition_report(records).orderBy("partition").toLocalIterator():
        log.info("sends per partition: %s", row.asDict())
    return records.select("msg_id", F.hex("key").alias("key_hex"),
                          codecs.utf8_text("value").alias("value"))


def tracked_usa_posts(spark: SparkSession, root: str, interval_ms: int = 5000, topic: Topic | None = None) -> DataFrame:
    """Publish, archive in 5-second folders and read back through an external table.

    Identical lines of one interval are interchangeable, so archived lines are
    matched back to their source messages by (interval, line, copy number).
    """
    work = scratch(spark, "tracked_usa_posts")
    kept, _rejects = kept_posts(table(spark, root, "feed_messages"))
    topic = topic or Topic(TOPIC, f"{work}/topic")
    topic_log.publish(post_records(kept, topic), topic)
    query = archive_files.start_archive(topic_log.stream_topic(spark, topic), f"{work}/archive", f"{work}/ckpt", interval_ms)
    query.awaitTermination()
    name = f"archive_{uuid.uuid4().hex[:8]}"
    rows = archive_files.create_external_table(spark, name, f"{work}/archive")
    archived = rows.withColumn(
        "batch_ms", F.regexp_extract("file_path", r"batch_ms=([0-9]+)", 1).cast("bigint"))
    copy = Window.partitionBy("batch_ms", "value")
    archived = archived.withColumn("copy_no", F.row_number().over(copy.orderBy("file_path")))
    sent = published_records(spark, topic).select(
        "msg_id", interval_end_ms("timestamp", interval_ms).alias("batch_ms"),
        codecs.utf8_text("value").alias("value"))
    sent = sent.withColumn("copy_no", F.row_number().over(copy.orderBy("msg_id")))
    matched = archived.join(sent, ["batch_ms", "value", "copy_no"])
    return matched.select("msg_id", "id", "language", "state", "country", "followers")
