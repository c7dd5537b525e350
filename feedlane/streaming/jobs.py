"""Streaming jobs.

Every job reads a stream, applies the same DataFrame operators as the batch
queries and writes through a sink that is exactly-once across restarts:

* the file sink (its metadata log commits each micro-batch once), or
* ``foreachBatch`` writing the micro-batch to its own ``batch_id``
  partition with a dynamic partition overwrite, so a replayed batch
  replaces itself.

Results that span micro-batches (distinct counts over windows, sessions,
latest profiles) are kept as per-batch facts or per-batch candidates and
resolved when read, so they do not depend on where batches are cut and
count late rows in full.
"""

from __future__ import annotations

import logging
from concurrent.futures import Future
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlane.functions import codecs
from feedlane.functions import text as TX
from feedlane.functions.posts import created_at_ts, interval_end_ms
from feedlane.operators import filters
from feedlane.operators.decode import decode_feed, decode_topic_posts, parse_feed, posts_of, quarantine_of
from feedlane.operators.keyed import with_row_key
from feedlane.operators.sessions import user_sessions
from feedlane.schemas import POST_COLUMNS
from feedlane.sources.batch_tables import latest_per_key, write_batch
from feedlane.sources.keyed_table import merged, one_source, write_rows

log = logging.getLogger(__name__)

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
           trigger: dict | None, name: str | None = None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(batch_fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# --- feed ingest -----------------------------------------------------------

def start_feed_read(feed: DataFrame, raw_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Land raw feed messages unchanged in a raw table through the file sink."""
    return (feed.select("msg_id", "received_at", "source_file", "value").writeStream
            .format("parquet").option("path", raw_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def start_feed_rejects(feed: DataFrame, rejects_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Store the messages of a feed that are not one JSON object, with the reason."""
    return (decode_feed(feed).rejects.writeStream.format("parquet").option("path", rejects_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


POSTS_TABLE = T.StructType(
    [T.StructField(c, t) for c, t in [
        ("msg_id", T.LongType()), ("id", T.LongType()), ("text", T.StringType()),
        ("lang", T.StringType()), ("user_id", T.LongType()), ("user_name", T.StringType()),
        ("screen_name", T.StringType()), ("location", T.StringType()),
        ("followers", T.IntegerType()), ("lon", T.FloatType()), ("lat", T.FloatType()),
        ("created_at", T.StringType()), ("batch_id", T.LongType())]])
QUARANTINE_TABLE = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("batch_id", T.LongType())])


def start_feed_decode(feed: DataFrame, posts_path: str, quarantine_path: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the feed into a posts table and a quarantine table, once per message."""
    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(df).persist()
        write_batch(_with_batch(posts_of(parsed, keep=()), batch_id), posts_path)
        write_batch(_with_batch(quarantine_of(parsed), batch_id), quarantine_path)
        parsed.unpersist()
    return _start(feed, checkpoint, batch, trigger)


LATE_TABLE = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("id", T.LongType()),
                           T.StructField("delay_ms", T.LongType()), T.StructField("batch_id", T.LongType())])


def start_late_quarantine(feed: DataFrame, late_path: str, posts_path: str, checkpoint: str,
                          max_delay_ms: int = 600_000,
                          trigger: dict | None = None) -> StreamingQuery:
    """Divert posts received long after creation to a late table; the rest go on to posts."""
    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = decode_feed(df).rows.filter(F.col("id") != 0)
        delay = F.unix_millis("received_at") - F.unix_millis(created_at_ts("created_at"))
        flagged = decoded.withColumn("delay_ms", delay).persist()
        late = F.coalesce(F.col("delay_ms") > max_delay_ms, F.lit(False))
        write_batch(_with_batch(flagged.filter(late).select("msg_id", "id", "delay_ms"), batch_id),
                    late_path)
        write_batch(_with_batch(flagged.filter(~late).select(*POST_COLUMNS), batch_id), posts_path)
        flagged.unpersist()
    return _start(feed, checkpoint, batch, trigger)


PROFILE_CANDIDATES = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("user_name", T.StringType()),
    T.StructField("screen_name", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("followers", T.IntegerType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("last_msg_id", T.LongType()), T.StructField("batch_id", T.LongType())])
PROFILE_COLUMNS = ["user_name", "screen_name", "location", "followers", "last_seen"]


def start_profile_upsert(feed: DataFrame, profile_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Upsert each author's newest profile per micro-batch.

    Each batch writes its newest message per author; the table's current row
    per author is the newest across batches, so a newer message that arrives
    in an earlier batch still wins and a replay changes nothing.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = decode_feed(df).rows.filter((F.col("id") != 0) & F.col("user_id").isNotNull())
        newest = latest_per_key(rows.withColumnRenamed("received_at", "last_seen")
                                .withColumnRenamed("msg_id", "last_msg_id"),
                                ["user_id"], ["last_seen", "last_msg_id"],
                                PROFILE_COLUMNS + ["last_msg_id"])
        write_batch(_with_batch(newest, batch_id), profile_path)
    return _start(feed, checkpoint, batch, trigger)


def read_profiles(spark: SparkSession, profile_path: str) -> DataFrame:
    cand = _read(spark, profile_path, PROFILE_CANDIDATES)
    return latest_per_key(cand, ["user_id"], ["last_seen", "last_msg_id"], PROFILE_COLUMNS)


# --- windowed facts --------------------------------------------------------

def _window_facts_job(stream: DataFrame, facts_path: str, checkpoint: str,
                      to_facts: Callable[[DataFrame], DataFrame],
                      trigger: dict | None) -> StreamingQuery:
    """Write each batch's distinct facts to partitions (day, batch_id)."""
    def batch(df: DataFrame, batch_id: int) -> None:
        facts = to_facts(df).distinct()
        facts = facts.withColumn("day", F.to_date("window_start"))
        write_batch(_with_batch(facts, batch_id), facts_path, ("day", "batch_id"))
    return _start(stream, checkpoint, batch, trigger)


def event_time_facts(df: DataFrame, window: str = "1 minute") -> DataFrame:
    """Record positions and post ids labelled with their event-time window."""
    w = F.window("timestamp", window)
    return df.select(w.start.alias("window_start"), w.end.alias("window_end"),
                     "topic", "partition", "offset",
                     codecs.long_from_bytes("key").alias("post_id"))


def count_windows(facts: DataFrame) -> DataFrame:
    """Distinct records and distinct posts per window."""
    positions = facts.dropDuplicates(["window_start", "topic", "partition", "offset"])
    return (positions.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("post_id").alias("posts")))


def start_event_time_counts(records: DataFrame, facts_path: str, checkpoint: str,
                            window: str = "1 minute", trigger: dict | None = None,
                            windows_path: str | None = None) -> StreamingQuery:
    """Count records and posts per one-minute window of record time, late records included.

    Each micro-batch writes its facts to partitions (day, batch_id), then
    recounts only the windows it touched -- reading just those days'
    partitions -- and emits them to the windows table under its batch id.
    The newest row per window is current, so a late record updates its
    window whenever it arrives, and a replayed batch rewrites the same rows.
    """
    spark = records.sparkSession
    windows_path = windows_path or facts_path.rstrip("/") + "_windows"

    def batch(df: DataFrame, batch_id: int) -> None:
        facts = event_time_facts(df, window).distinct().withColumn("day", F.to_date("window_start"))
        facts = facts.persist()
        write_batch(_with_batch(facts, batch_id), facts_path, ("day", "batch_id"))
        touched = facts.select("window_start", "day").distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]
        history = (_read(spark, facts_path, EVENT_FACTS).filter(F.col("day").isin(days))
                   .join(touched, ["window_start", "day"], "left_semi"))
        write_batch(_with_batch(count_windows(history), batch_id), windows_path)
        facts.unpersist()
    return _start(records, checkpoint, batch, trigger)


EVENT_FACTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("post_id", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])


WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("records", T.LongType()), T.StructField("posts", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def read_event_time_counts(spark: SparkSession, facts_path: str,
                           windows_path: str | None = None) -> DataFrame:
    """The windows table: the newest emitted row per window."""
    rows = _read(spark, windows_path or facts_path.rstrip("/") + "_windows", WINDOW_COUNTS)
    return latest_per_key(rows, ["window_start"], ["batch_id"], ["window_end", "records", "posts"])


def start_hashtag_windows(feed: DataFrame, facts_path: str, checkpoint: str,
                          length: str = "1 hour", slide: str = "15 minutes",
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep (window, hashtag, post id) facts over sliding windows of receipt time."""
    def to_facts(df):
        rows = decode_feed(df).rows.filter(F.col("id") != 0)
        return rows.select(F.window("received_at", length, slide).start.alias("window_start"),
                           F.explode(TX.hashtags("text")).alias("hashtag"), "id")
    return _window_facts_job(feed, facts_path, checkpoint, to_facts, trigger)


HASHTAG_FACTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("hashtag", T.StringType()),
    T.StructField("id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType())])


def read_hashtag_windows(spark: SparkSession, facts_path: str) -> DataFrame:
    facts = _read(spark, facts_path, HASHTAG_FACTS)
    return (facts.select("window_start", "hashtag", "id").distinct()
            .groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("posts")))


def start_keyword_windows(feed: DataFrame, facts_path: str, checkpoint: str,
                          window: str = "5 minutes", track: str = filters.DEFAULT_TRACK,
                          needle: str = filters.DEFAULT_NEEDLE,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep (window, post id, passes location) facts for keyword-matching messages."""
    def to_facts(df):
        rows = decode_feed(df).rows.filter((F.col("id") != 0) & TX.matches_track(F.col("text"), track))
        return rows.select(F.window("received_at", window).start.alias("window_start"), "id",
                           filters.location_match(needle).alias("usa"))
    return _window_facts_job(feed, facts_path, checkpoint, to_facts, trigger)


KEYWORD_FACTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("id", T.LongType()),
    T.StructField("usa", T.BooleanType()), T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType())])


def read_keyword_windows(spark: SparkSession, facts_path: str) -> DataFrame:
    facts = _read(spark, facts_path, KEYWORD_FACTS)
    per_post = facts.groupBy("window_start", "id").agg(F.max(F.col("usa").cast("int")).alias("usa"))
    return per_post.groupBy("window_start").agg(F.count(F.lit(1)).alias("posts"),
                                                F.sum("usa").cast("bigint").alias("usa_posts"))


# --- streaming aggregates with small state ---------------------------------

def _latest_counts_job(agg: DataFrame, path: str, checkpoint: str, key: str,
                       trigger: dict | None) -> StreamingQuery:
    """Write updated aggregate rows per batch; the newest row per key is current."""
    def batch(df: DataFrame, batch_id: int) -> None:
        updated = Observation(f"updated-{batch_id}")
        write_batch(_with_batch(df, batch_id).observe(
            updated, F.count(F.lit(1)).alias("rows"), F.min(key).alias("first"), F.max(key).alias("last")), path)
        log.info("batch %s updated %s", batch_id, updated.get)
    return _start(agg, checkpoint, batch, trigger, output_mode="update")


def batch_monitor_counts(records: DataFrame, interval_ms: int = 5000) -> DataFrame:
    """Streaming aggregate: records and distinct partitions per interval.

    State is one row per interval (its count and its set of partitions,
    bounded by the topic's partition count).
    """
    labelled = records.select(interval_end_ms("timestamp", interval_ms).alias("batch_ms"), "partition")
    return labelled.groupBy("batch_ms").agg(F.count(F.lit(1)).alias("records"),
                                            F.collect_set("partition").alias("parts"))


def start_batch_monitor(records: DataFrame, path: str, checkpoint: str, interval_ms: int = 5000,
                        trigger: dict | None = None) -> StreamingQuery:
    agg = batch_monitor_counts(records, interval_ms)
    return _latest_counts_job(agg, path, checkpoint, "batch_ms", trigger)


MONITOR_TABLE = T.StructType([
    T.StructField("batch_ms", T.LongType()), T.StructField("records", T.LongType()),
    T.StructField("parts", T.ArrayType(T.IntegerType())), T.StructField("batch_id", T.LongType())])


def read_batch_monitor(spark: SparkSession, path: str) -> DataFrame:
    rows = _read(spark, path, MONITOR_TABLE)
    latest = latest_per_key(rows, ["batch_ms"], ["batch_id"], ["records", "parts"])
    return latest.select("batch_ms", "records", F.size("parts").alias("partitions"))


def start_send_error_windows(acks: DataFrame, path: str, checkpoint: str,
                             window: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Streaming aggregate of sends, errors and missing callbacks per send-time window."""
    agg = (acks.groupBy(F.window("sent_at", window).start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("sends"),
                F.count(F.when(F.col("error").isNotNull(), 1)).alias("errors"),
                F.count(F.when(F.col("error").isNull() & F.col("acked_at").isNull(), 1))
                .alias("no_callback")))
    return _latest_counts_job(agg, path, checkpoint, "window_start", trigger)


SEND_WINDOWS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("sends", T.LongType()),
    T.StructField("errors", T.LongType()), T.StructField("no_callback", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def read_send_error_windows(spark: SparkSession, path: str) -> DataFrame:
    rows = _read(spark, path, SEND_WINDOWS)
    return latest_per_key(rows, ["window_start"], ["batch_id"], ["sends", "errors", "no_callback"])


# --- topic consumers ---------------------------------------------------------

def start_dedup_records(records: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Drop repeated reads of a position with streaming deduplication state.

    No watermark: a repeat is dropped however late it comes, so the state
    holds every position seen (use the RocksDB state store at scale).
    """
    out = (records.dropDuplicates(["topic", "partition", "offset"])
           .select("topic", "partition", "offset", codecs.long_from_bytes("key").alias("post_id"),
                   codecs.utf8_text("value").alias("value")))
    return (out.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def start_invalid_values(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the records of a topic whose values are not UTF-8 text, as they were read."""
    return (records.filter(codecs.utf8_text("value").isNull()).writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def keyed_batch(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode records and key them; returns (keyed rows, rejects), both with the record's day."""
    dated = records.withColumn("day", F.date_format("timestamp", "yyyyMMdd").cast("int"))
    decoded = decode_topic_posts(dated, keep=("day", "partition", "offset"))
    return with_row_key(decoded.rows).rows, decoded.rejects


def start_keyed_upsert(records: DataFrame, table_path: str, rejects_path: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert each non-empty micro-batch into the keyed table, once and whole.

    The writer is the query's id, which lives in its checkpoint: a restart replaces its
    own batches, and a query with a new checkpoint replaces nobody's.
    """
    started: Future[str] = Future()

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        if not df.isEmpty():
            rows, rejects = keyed_batch(df)
            for part, path in ((merged(one_source(rows, "topic")), table_path), (rejects, rejects_path)):
                write_rows(part, path, F.lit(started.result()), F.lit(batch_id))
        df.unpersist()
    query = _start(records, checkpoint, batch, trigger)
    started.set_result(f"stream-{query.id}")
    return query


def start_preview(records: DataFrame, counts_path: str, checkpoint: str, num_rows: int = 20,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print up to ``num_rows`` arriving records per batch, with record and partition counts."""
    def batch(df: DataFrame, batch_id: int) -> None:
        shown = df.select(codecs.long_from_bytes("key").alias("post_id"),
                          codecs.utf8_text("value").alias("value"), "partition", "offset")
        shown.show(num_rows, truncate=80)
        counts = df.agg(F.count(F.lit(1)).alias("records"),
                        F.countDistinct("partition").alias("partitions"))
        write_batch(_with_batch(counts, batch_id), counts_path)
    return _start(records, checkpoint, batch, trigger)


def start_sessions_facts(feed: DataFrame, facts_path: str, checkpoint: str,
                         buckets: int = 64, trigger: dict | None = None) -> StreamingQuery:
    """Keep (user, received_at, msg_id, post id) facts, bucketed by user for pruning."""
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = decode_feed(df).rows.filter((F.col("id") != 0) & F.col("user_id").isNotNull())
        facts = rows.select("user_id", "received_at", "msg_id", "id",
                            F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket"))
        write_batch(_with_batch(facts, batch_id), facts_path, ("bucket", "batch_id"))
    return _start(feed, checkpoint, batch, trigger)


SESSION_FACTS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_id", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])


def read_sessions(spark: SparkSession, facts_path: str, gap_minutes: int = 30) -> DataFrame:
    facts = _read(spark, facts_path, SESSION_FACTS).dropDuplicates(["msg_id"])
    return user_sessions(facts, gap_minutes)
