"""Streaming jobs: results independent of micro-batch cuts, restarts and replays.

Inputs are the smallest tables split by the test into several files, so the
streams run as several micro-batches; results are compared with the
reference SQL over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlane.plans import reference_sql as R
from feedlane.plans.keyed import backfill_lines, upsert_days
from feedlane.sources.keyed_table import ensure_keyed_table, read_keyed_table
from feedlane.sources.tables import read_table, stream_folder
from feedlane.streaming import jobs
from tests.compare import diff

SQL = R.oracle_queries()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="feedlane-stream-")


def land(spark, smallest, name, path, parts=5, where=None):
    df = read_table(spark, smallest, name)
    if where is not None:
        df = df.filter(where)
    df.repartition(parts).write.mode("append").parquet(path)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_feed_read_exactly_once_across_restart(spark, smallest, work):
    landing = f"{work}/landing"
    land(spark, smallest, "feed_messages", landing, where="msg_id % 2 = 0")
    run(jobs.start_feed_read(stream_folder(spark, landing, "feed_messages", 1), f"{work}/raw", f"{work}/ckpt"))
    land(spark, smallest, "feed_messages", landing, where="msg_id % 2 = 1")
    run(jobs.start_feed_read(stream_folder(spark, landing, "feed_messages", 1), f"{work}/raw", f"{work}/ckpt"))
    assert diff(spark.read.parquet(f"{work}/raw"), smallest, SQL["feed_read"]) is None


def test_feed_decode_and_quarantine_many_batches(spark, smallest, work):
    landing = f"{work}/landing"
    land(spark, smallest, "feed_messages", landing, parts=7)
    run(jobs.start_feed_decode(stream_folder(spark, landing, "feed_messages", 1), f"{work}/posts",
                               f"{work}/quarantine", f"{work}/ckpt"))
    posts = spark.read.schema(jobs.POSTS_TABLE).parquet(f"{work}/posts").drop("batch_id")
    assert diff(posts, smallest, SQL["json_decode"]) is None
    quarantine = spark.read.schema(jobs.QUARANTINE_TABLE).parquet(f"{work}/quarantine").drop("batch_id")
    assert diff(quarantine, smallest, SQL["feed_quarantine"]) is None


def test_keyed_upsert_replay_changes_nothing(spark, smallest, work):
    landing = f"{work}/landing"
    land(spark, smallest, "topic_records", landing, parts=4)
    ensure_keyed_table(spark, f"{work}/keyed")
    run(jobs.start_keyed_upsert(stream_folder(spark, landing, "topic_records", 1), f"{work}/keyed",
                                f"{work}/rejects", f"{work}/ckpt"))
    first = read_keyed_table(spark, f"{work}/keyed").collect()
    # A second checkpoint replays every batch id into the same table.
    run(jobs.start_keyed_upsert(stream_folder(spark, landing, "topic_records", 1), f"{work}/keyed",
                                f"{work}/rejects", f"{work}/ckpt-replay"))
    again = read_keyed_table(spark, f"{work}/keyed")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    assert diff(again.select("row_key", "id", "lang", "location"), smallest,
                SQL["topic_keyed_upsert"]) is None


def test_writers_of_one_keyed_table_keep_each_others_rows(spark, smallest, work):
    keyed_path, rejects = f"{work}/keyed", f"{work}/rejects"
    records, archived = (read_table(spark, smallest, t) for t in ("topic_records", "archive_lines"))
    land(spark, smallest, "topic_records", f"{work}/landing", parts=2)
    ensure_keyed_table(spark, keyed_path)

    def stream(folder, checkpoint):
        run(jobs.start_keyed_upsert(stream_folder(spark, folder, "topic_records", 1), keyed_path, rejects,
                                    f"{work}/{checkpoint}"))

    def rows():
        return {tuple(r) for r in read_keyed_table(spark, keyed_path).collect()}

    stream(f"{work}/landing", "ckpt")
    streamed = rows()
    backfill_lines(archived, keyed_path, rejects)
    both = rows()
    assert {r[0] for r in streamed} <= {r[0] for r in both}
    # A new checkpoint that starts with one record counts its batches from 0 again.
    records.limit(1).write.parquet(f"{work}/one")
    stream(f"{work}/one", "ckpt-new")
    upsert_days(records, keyed_path, rejects)
    backfill_lines(archived, keyed_path, rejects)
    assert rows() == both


@pytest.mark.parametrize("name,start,read,table", [
    ("stream_hashtag_windows", jobs.start_hashtag_windows, jobs.read_hashtag_windows, "feed_messages"),
    ("stream_keyword_windows", jobs.start_keyword_windows, jobs.read_keyword_windows, "feed_messages"),
    ("stream_event_time_counts", jobs.start_event_time_counts, jobs.read_event_time_counts,
     "topic_records"),
    ("stream_user_sessions", jobs.start_sessions_facts, jobs.read_sessions, "feed_messages"),
    ("stream_user_profile_upsert", jobs.start_profile_upsert, jobs.read_profiles, "feed_messages"),
    ("topic_batch_monitor", jobs.start_batch_monitor, jobs.read_batch_monitor, "topic_records"),
    ("stream_send_error_windows", jobs.start_send_error_windows, jobs.read_send_error_windows,
     "delivery_acks"),
])
def test_stream_equals_batch(spark, smallest, work, name, start, read, table):
    landing = f"{work}/landing"
    land(spark, smallest, table, landing, parts=6)
    run(start(stream_folder(spark, landing, table, 1), f"{work}/out", f"{work}/ckpt"))
    assert diff(read(spark, f"{work}/out"), smallest, SQL[name]) is None


def test_dedup_records_across_batches(spark, smallest, work):
    landing = f"{work}/landing"
    land(spark, smallest, "topic_records", landing, parts=6)
    run(jobs.start_dedup_records(stream_folder(spark, landing, "topic_records", 1), f"{work}/out",
                                 f"{work}/ckpt"))
    assert diff(spark.read.parquet(f"{work}/out"), smallest, SQL["stream_dedup_records"]) is None


def test_late_quarantine_splits_posts(spark, smallest, work):
    landing = f"{work}/landing"
    land(spark, smallest, "feed_messages", landing, parts=3)
    run(jobs.start_late_quarantine(stream_folder(spark, landing, "feed_messages", 1), f"{work}/late",
                                   f"{work}/posts", f"{work}/ckpt"))
    late = spark.read.schema(jobs.LATE_TABLE).parquet(f"{work}/late").drop("batch_id")
    assert diff(late, smallest, SQL["stream_late_quarantine"]) is None
    on_time = spark.read.schema(jobs.POSTS_TABLE).parquet(f"{work}/posts")
    total = read_table(spark, smallest, "feed_messages")
    from feedlane.operators.decode import decode_feed
    assert on_time.count() + late.count() == decode_feed(total).rows.filter(F.col("id") != 0).count()
