"""Streams run as one application: idle, stopped, failed and resumed."""

from __future__ import annotations

import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from feedlane.plans import live
from feedlane.sources import fs
from feedlane.sources.keyed_table import read_keyed_table
from feedlane.sources.tables import read_table, stream_folder
from feedlane.sources.topic import Topic
from feedlane.streaming.jobs import start_feed_read, start_preview
from feedlane.streaming.service import KEEP_RUNNING, supervise
from tests.compare import diff


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="feedlane-live-")


def test_runs_idle_until_the_stop_file_appears(spark, smallest, work):
    fs.make_folder(spark, f"{work}/landing")
    feed = stream_folder(spark, f"{work}/landing", "feed_messages")
    service = threading.Thread(target=live.serve, args=(feed, Topic("posts", f"{work}/topic"), work))
    service.start()
    time.sleep(8)
    assert service.is_alive()
    read_table(spark, smallest, "feed_messages").write.mode("append").parquet(f"{work}/landing")
    for _ in range(60):
        if read_keyed_table(spark, f"{work}/keyed").count():
            break
        time.sleep(1)
    assert service.is_alive()
    fs.make_folder(spark, f"{work}/STOP")
    service.join(60)
    assert not service.is_alive()
    assert read_keyed_table(spark, f"{work}/keyed").count()


def test_one_failure_stops_the_others(spark, smallest, work):
    read_table(spark, smallest, "feed_messages").write.parquet(f"{work}/landing")
    feed = stream_folder(spark, f"{work}/landing", "feed_messages")
    good = start_feed_read(feed, f"{work}/raw", f"{work}/ckpt", KEEP_RUNNING)
    broken = feed.withColumn("value", F.raise_error(F.lit("made-up failure")).cast("string"))
    bad = start_feed_read(broken, f"{work}/broken", f"{work}/ckpt-broken", KEEP_RUNNING)
    with pytest.raises(Exception, match="made-up failure"):
        supervise([good, bad], lambda: False)
    assert not good.isActive and not bad.isActive


def test_preview_counts_every_batch(spark, smallest, work, capfd):
    records = read_table(spark, smallest, "topic_records")
    records.repartition(3).write.parquet(f"{work}/landing")
    start_preview(stream_folder(spark, f"{work}/landing", "topic_records", 1), f"{work}/counts", f"{work}/ckpt", 5).awaitTermination()
    counts = spark.read.parquet(f"{work}/counts").collect()
    assert len(counts) == 3 and sum(r.records for r in counts) == records.count()
    assert all(r.partitions == 4 for r in counts)
