"""Blocked ordered scans give the same answers however small the blocks are."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedlane.operators import posts, scan, topic
from feedlane.operators.sessions import user_sessions
from feedlane.plans import reference_sql as R
from feedlane.plans.common import decoded_feed, table
from tests.compare import diff

SQL = R.oracle_queries()


def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("block_size", [1, 2, 7, 1 << 16])
def test_offset_gaps_and_late_records_any_block(spark, block_size):
    root = sf001()
    records = table(spark, root, "topic_records")
    assert diff(topic.topic_offset_gaps(records, block_size), root, SQL["topic_offset_gaps"]) is None
    assert diff(topic.late_record_report(records, block_size=block_size), root,
                SQL["late_record_report"]) is None


@pytest.mark.parametrize("block", ["minute", "hour", "month"])
def test_location_history_and_sessions_any_block(spark, block):
    root = sf001()
    decoded = decoded_feed(spark, root)
    assert diff(posts.user_location_history(decoded, block), root,
                SQL["user_location_history"]) is None
    msgs = decoded.filter("id <> 0 AND user_id IS NOT NULL")
    assert diff(user_sessions(msgs, 30, block), root, SQL["stream_user_sessions"]) is None


def test_scan_helpers_on_invented_rows(spark):
    t = dt.datetime(2024, 3, 1)
    # Made-up keyed rows; offsets 1..9 of key "a" span several blocks of two.
    rows = [("a", 1, t), ("a", 2, t + dt.timedelta(minutes=5)), ("a", 5, t - dt.timedelta(hours=1)),
            ("a", 9, t + dt.timedelta(minutes=1)), ("b", 3, t)]
    df = spark.createDataFrame(rows, "k string, o long, ts timestamp").withColumn(
        "blk", scan.offset_block("o", 2))
    prev = scan.previous_row(df, ["k"], ["o"], "blk", ["o"], "p")
    assert {r.o: (r.p.o if r.p else None) for r in prev.collect()} == {1: None, 2: 1, 5: 2, 9: 5, 3: None}
    nxt = scan.next_row(df, ["k"], ["o"], "blk", ["o"], "n")
    assert {r.o: (r.n.o if r.n else None) for r in nxt.collect()} == {1: 2, 2: 5, 5: 9, 9: None, 3: None}
    mx = scan.max_before(df, ["k"], ["o"], "blk", "ts", "m")
    assert {r.o: r.m for r in mx.collect()} == {
        1: None, 2: t, 5: t + dt.timedelta(minutes=5), 9: t + dt.timedelta(minutes=5), 3: None}
    df = df.withColumn("one", df.o * 0 + 1)
    rs = scan.running_sum(df, ["k"], ["o"], "blk", "one", "s")
    assert {r.o: r.s for r in rs.collect()} == {1: 1, 2: 2, 5: 3, 9: 4, 3: 1}
