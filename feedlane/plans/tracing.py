"""Jobs that follow posts across all stores, and act on what they find."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.functions import codecs
from feedlane.operators import tracing
from feedlane.operators.archive import FILE
from feedlane.plans.common import scratch, table
from feedlane.schemas import ARCHIVE_LINES, KEYED_CELLS
from feedlane.sources import topic as topic_log
from feedlane.sources.archive import latest_version, publish_version


def post_lineage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which stores hold each post, and where published posts get lost."""
    tables = (table(spark, root, name) for name in
              ("feed_messages", "delivery_acks", "topic_records", "archive_lines", "keyed_cells"))
    return tracing.post_lineage(*tables)


def replay_lost_sends(acks: DataFrame, records: DataFrame, feed: DataFrame, topic: topic_log.Topic, report: str) -> DataFrame:
    """Publish lost posts again, keyed by id; returns post_id, msg_id and value of each.

    All lost posts are stored in ``report``, with a null msg_id where the feed cannot restore
    them.
    """
    tracing.lost_sends(acks, records, feed).write.parquet(report)
    found = feed.sparkSession.read.parquet(report).filter("msg_id is not null")
    header = F.array(F.struct(F.lit("msg_id").alias("key"), codecs.long_to_bytes("msg_id").alias("value")))
    topic_log.publish(topic_log.topic_records(found, topic, codecs.long_to_bytes("post_id"), codecs.utf8_bytes("value"),
                                              F.col("received_at"), header), topic)
    return found.select("post_id", "msg_id", "value")


def lost_send_replay(spark: SparkSession, root: str, topic: topic_log.Topic | None = None) -> DataFrame:
    """Send posts again that were sent but never reached the topic."""
    work = scratch(spark, "lost_send_replay")
    tables = (table(spark, root, name) for name in ("delivery_acks", "topic_records", "feed_messages"))
    return replay_lost_sends(*tables, topic or topic_log.Topic("posts", f"{work}/topic"), f"{work}/lost")


def purge_deleted(feed: DataFrame, lines: DataFrame, cells: DataFrame, store: str) -> DataFrame:
    """Write archive lines and keyed cells anew without the posts that the feed says were deleted.

    Both go to a new version of ``store``, which readers see once it is whole: one marker
    switches both.  Returns what was removed for each deleted post.
    """
    spark = feed.sparkSession
    version = f"v-{uuid.uuid4().hex[:12]}"
    target = f"{store}/{version}"
    tracing.deletion_notices(feed).write.parquet(f"{target}/notices")
    notices = spark.read.parquet(f"{target}/notices")
    tracing.deleted_lines(notices, lines).write.parquet(f"{target}/removed_lines")
    gone = spark.read.parquet(f"{target}/removed_lines")
    tracing.purge_report(notices, gone, cells).write.parquet(f"{target}/report")
    lines.join(gone, [*FILE, "line_no"], "left_anti").select(ARCHIVE_LINES.names).write.parquet(f"{target}/archive_lines")
    kept = tracing.with_key_id(cells).join(notices.select(F.col("id").cast("string").alias("_key_id")), "_key_id", "left_anti")
    kept.select(KEYED_CELLS.names).write.parquet(f"{target}/keyed_cells")
    publish_version(spark, store, version)
    return spark.read.parquet(f"{target}/report")


def read_purged(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """Archive lines and keyed cells of the current version of a purged store."""
    current = latest_version(spark, store)
    return (spark.read.schema(ARCHIVE_LINES).parquet(f"{current}/archive_lines"),
            spark.read.schema(KEYED_CELLS).parquet(f"{current}/keyed_cells"))


def deleted_posts_purge(spark: SparkSession, root: str) -> DataFrame:
    """Remove deleted posts from the text archive and the keyed table, and report what went."""
    tables = (table(spark, root, name) for name in ("feed_messages", "archive_lines", "keyed_cells"))
    return purge_deleted(*tables, scratch(spark, "deleted_posts_purge"))
