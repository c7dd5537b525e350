"""The whole ingest as one live application: feed, topic, archive and keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlane.plans.common import prepare, scratch
from feedlane.plans.pipelines import TOPIC, kept_posts, post_records
from feedlane.sources import fs
from feedlane.sources import topic as topic_log
from feedlane.sources.archive import start_archive
from feedlane.sources.keyed_table import ensure_keyed_table, read_keyed_table
from feedlane.sources.tables import FILES_PER_BATCH, stream_table
from feedlane.streaming.jobs import start_feed_rejects, start_keyed_upsert
from feedlane.streaming.service import KEEP_RUNNING, caught_up, stop_file, supervise


def start_ingest(feed: DataFrame, topic: topic_log.Topic, folder: str, trigger: dict | None = None,
                 files_per_batch: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Start all parts of the ingest on a stream of feed messages.

    Tracked posts go to ``topic``, what is no JSON to ``folder``/feed_rejects.  Read back, each
    record is archived in ``folder``/archive and upserted into ``folder``/keyed, or its
    reason stored in ``folder``/keyed_rejects.  Started again with the same folder, every part
    resumes where it stopped.
    """
    spark, trigger = feed.sparkSession, trigger or KEEP_RUNNING
    checkpoint = f"{folder}/checkpoints"
    ensure_keyed_table(spark, f"{folder}/keyed")
    if topic.folder:
        fs.make_folder(spark, topic.folder)
    kept, _ = kept_posts(feed)
    records = topic_log.stream_topic(spark, topic, files_per_batch)
    return [
        topic_log.start_publish(post_records(kept, topic), topic, f"{checkpoint}/publish", trigger),
        start_feed_rejects(feed, f"{folder}/feed_rejects", f"{checkpoint}/feed_rejects", trigger),
        start_archive(records, f"{folder}/archive", f"{checkpoint}/archive", trigger=trigger),
        start_keyed_upsert(records, f"{folder}/keyed", f"{folder}/keyed_rejects", f"{checkpoint}/keyed", trigger),
    ]


def serve(feed: DataFrame, topic: topic_log.Topic, folder: str, trigger: dict | None = None) -> None:
    """Run the ingest until a file named STOP appears in ``folder`` or a part of it fails."""
    prepare(feed.sparkSession)
    supervise(start_ingest(feed, topic, folder, trigger), stop_file(feed.sparkSession, f"{folder}/STOP"))


def live_ingest_service(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the live ingest on the feed table until all of it is in the keyed table, and return that.

    ``messages`` counts the published messages that gave a row.
    """
    folder = scratch(spark, "live_ingest_service")
    feed = stream_table(spark, root, "feed_messages", files_per_batch)
    queries = start_ingest(feed, topic_log.Topic(TOPIC, f"{folder}/topic"), folder, files_per_batch=files_per_batch)
    supervise(queries, caught_up(queries))
    return read_keyed_table(spark, f"{folder}/keyed", "messages").drop("day", "partition", "offset")
