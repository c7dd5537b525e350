"""Streaming jobs run over the input tables until the input is exhausted.

Each function streams a table (a bounded number of files per micro-batch),
runs the job with an ``availableNow`` trigger into fresh folders under the
checkpoint root, waits for it to finish and returns the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.plans.common import scratch
from feedlane.schemas import POST_COLUMNS
from feedlane.sources import archive as archive_files
from feedlane.sources.keyed_table import ensure_keyed_table, read_keyed_table
from feedlane.sources.tables import FILES_PER_BATCH, stream_table
from feedlane.streaming import jobs
from feedlane.streaming.first_reads import distinct_lines
from feedlane.streaming.service import KEEP_RUNNING, caught_up, supervise


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_read(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "feed_read")
    _run(jobs.start_feed_read(stream_table(spark, root, "feed_messages", files_per_batch), f"{work}/raw", f"{work}/ckpt"))
    return spark.read.parquet(f"{work}/raw")


def stream_feed_decode(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_feed_decode")
    _run(jobs.start_feed_decode(stream_table(spark, root, "feed_messages", files_per_batch), f"{work}/posts",
                                f"{work}/quarantine", f"{work}/ckpt"))
    return spark.read.schema(jobs.POSTS_TABLE).parquet(f"{work}/posts").select(*POST_COLUMNS)


def stream_late_quarantine(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_late_quarantine")
    _run(jobs.start_late_quarantine(stream_table(spark, root, "feed_messages", files_per_batch), f"{work}/late",
                                    f"{work}/posts", f"{work}/ckpt"))
    return spark.read.schema(jobs.LATE_TABLE).parquet(f"{work}/late").select("msg_id", "id", "delay_ms")


def stream_user_profile_upsert(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_user_profile_upsert")
    _run(jobs.start_profile_upsert(stream_table(spark, root, "feed_messages", files_per_batch), f"{work}/profiles",
                                   f"{work}/ckpt"))
    return jobs.read_profiles(spark, f"{work}/profiles")


def stream_event_time_counts(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_event_time_counts")
    _run(jobs.start_event_time_counts(stream_table(spark, root, "topic_records", files_per_batch), f"{work}/facts",
                                      f"{work}/ckpt"))
    return jobs.read_event_time_counts(spark, f"{work}/facts")


def stream_hashtag_windows(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_hashtag_windows")
    _run(jobs.start_hashtag_windows(stream_table(spark, root, "feed_messages", files_per_batch), f"{work}/facts",
                                    f"{work}/ckpt"))
    return jobs.read_hashtag_windows(spark, f"{work}/facts")


def stream_keyword_windows(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_keyword_windows")
    _run(jobs.start_keyword_windows(stream_table(spark, root, "feed_messages", files_per_batch), f"{work}/facts",
                                    f"{work}/ckpt"))
    return jobs.read_keyword_windows(spark, f"{work}/facts")


def stream_user_sessions(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_user_sessions")
    _run(jobs.start_sessions_facts(stream_table(spark, root, "feed_messages", files_per_batch), f"{work}/facts",
                                   f"{work}/ckpt"))
    return jobs.read_sessions(spark, f"{work}/facts")


def stream_send_error_windows(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_send_error_windows")
    _run(jobs.start_send_error_windows(stream_table(spark, root, "delivery_acks", files_per_batch), f"{work}/windows",
                                       f"{work}/ckpt"))
    return jobs.read_send_error_windows(spark, f"{work}/windows")


def stream_dedup_records(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_dedup_records")
    _run(jobs.start_dedup_records(stream_table(spark, root, "topic_records", files_per_batch), f"{work}/records",
                                  f"{work}/ckpt"))
    return spark.read.parquet(f"{work}/records")


def stream_preview(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "stream_preview")
    _run(jobs.start_preview(stream_table(spark, root, "topic_records", files_per_batch), f"{work}/counts",
                            f"{work}/ckpt"))
    return spark.read.parquet(f"{work}/counts")


def topic_to_archive(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "topic_to_archive")
    _run(archive_files.start_archive(stream_table(spark, root, "topic_records", files_per_batch), f"{work}/archive",
                                     f"{work}/ckpt"))
    return archive_files.read_archive(spark, f"{work}/archive")


def stream_topic_dedup_archive(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Archive each distinct topic record as one line; values that are not UTF-8 are stored apart."""
    work = scratch(spark, "stream_topic_dedup_archive")
    records = stream_table(spark, root, "topic_records", files_per_batch)
    _run(archive_files.start_lines(distinct_lines(records), f"{work}/archive", f"{work}/ckpt"))
    _run(jobs.start_invalid_values(records, f"{work}/invalid", f"{work}/ckpt-invalid"))
    return archive_files.read_archive(spark, f"{work}/archive")


def topic_batch_monitor(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "topic_batch_monitor")
    _run(jobs.start_batch_monitor(stream_table(spark, root, "topic_records", files_per_batch), f"{work}/counts",
                                  f"{work}/ckpt"))
    return jobs.read_batch_monitor(spark, f"{work}/counts")


def topic_keyed_upsert(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    work = scratch(spark, "topic_keyed_upsert")
    ensure_keyed_table(spark, f"{work}/keyed")
    _run(jobs.start_keyed_upsert(stream_table(spark, root, "topic_records", files_per_batch), f"{work}/keyed",
                                 f"{work}/rejects", f"{work}/ckpt"))
    return read_keyed_table(spark, f"{work}/keyed").select("row_key", "id", "lang", "location")


def stream_fan_out(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One topic stream feeding the archive and the interval counter, each with its own checkpoint."""
    work = scratch(spark, "stream_fan_out")
    source = stream_table(spark, root, "topic_records", files_per_batch)
    both = [archive_files.start_archive(source, f"{work}/archive", f"{work}/ckpt-archive", trigger=KEEP_RUNNING),
            jobs.start_batch_monitor(source, f"{work}/counts", f"{work}/ckpt-counts", trigger=KEEP_RUNNING)]
    supervise(both, caught_up(both))
    counts = jobs.read_batch_monitor(spark, f"{work}/counts")
    archived = (archive_files.read_archive(spark, f"{work}/archive")
                .groupBy("batch_ms").agg(F.count(F.lit(1)).alias("archived")))
    return counts.join(archived, "batch_ms", "left").select(
        "batch_ms", "records", "partitions", F.coalesce("archived", F.lit(0)).alias("archived"))
