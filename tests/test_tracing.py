"""Mended records, replayed sends, deletions and folded keyed tables; small rows are made up."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from feedlane.operators.archive import archived_records
from feedlane.plans import keyed, tracing
from feedlane.schemas import ARCHIVE_LINES
from feedlane.sources.keyed_table import current_batches, fold_batches, read_keyed_table
from feedlane.sources.tables import read_table
from feedlane.sources.topic import Topic, read_topic


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="feedlane-tracing-")


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_records_reach_over_blocks(spark, block):
    lines = ["lost, USA,4", "1,en,Stone,", "", "Georgia", " USA,9", "2,en,USA,3", '{"id":3,"lang":"en",', '"user":{"location":"USA"}}',
             "-4,en,null,x", "5,en", "7 en"]
    rows = [("record-1", "part-0", i, v) for i, v in enumerate(lines, 1)] + [("record-1", "part-1", 1, "6,de,Bonn,1")]
    found = archived_records(spark.createDataFrame(rows, ARCHIVE_LINES), block).orderBy("part_file", "line_no").collect()
    assert [(r.line_no, len(r.line_nos), r.id, r.location, r.followers, r.reason) for r in found] == [
        (1, 1, None, None, None, "orphan"), (2, 4, 1, "Stone,\n\nGeorgia\n USA", 9, None), (6, 1, 2, "USA", 3, None),
        (7, 2, 3, "USA", 0, None), (9, 1, -4, None, None, None), (10, 2, None, None, None, "too_few_fields"), (1, 1, 6, "Bonn", 1, None)]


def test_lost_posts_are_sent_once(spark, smallest, work):
    acks, records, feed = (read_table(spark, smallest, t) for t in ("delivery_acks", "topic_records", "feed_messages"))
    records = records.filter("offset % 4 > 0")  # as if a quarter had been lost
    topic = Topic("posts", f"{work}/topic")
    sent = tracing.replay_lost_sends(acks, records, feed, topic, f"{work}/lost").count()
    assert sent and read_topic(spark, topic).count() == sent
    more = records.unionByName(read_topic(spark, topic).withColumn("offset", F.lit(None).cast("bigint")).select(*records.columns))
    assert tracing.replay_lost_sends(acks, more, feed, topic, f"{work}/lost-again").count() == 0


def test_a_second_purge_removes_nothing(spark, smallest, work):
    feed, lines, cells = (read_table(spark, smallest, t) for t in ("feed_messages", "archive_lines", "keyed_cells"))
    first = tracing.purge_deleted(feed, lines, cells, work).agg(F.sum("lines_removed").alias("lines"), F.sum("rows_removed").alias("rows")).first()
    kept = tracing.read_purged(spark, work)
    assert first.lines and first.rows
    assert kept[0].count() == lines.count() - first.lines and kept[0].exceptAll(lines).isEmpty()
    keys = [df.select("row_key").distinct().count() for df in (cells, kept[1])]
    assert keys[1] == keys[0] - first.rows and kept[1].exceptAll(cells).isEmpty()
    assert tracing.purge_deleted(feed, *kept, work).filter("lines_removed + rows_removed > 0").isEmpty()
    again = tracing.read_purged(spark, work)
    assert [df.count() for df in again] == [df.count() for df in kept]


def test_deletion_notices_hold_exact_ids(spark):
    from feedlane.operators.tracing import deletion_notices
    values = ['{"delete":{"status":{"id":1400000000000000001}}}', '{"delete":{"status":{"id":1400000000000000001}},"x":1}',
              '{"delete":{"status":{"id":5.5}}}', '{"delete":{"status":{"id":"6"}}}', '{"delete":{"status":{"id":0}}}', '{"delete":7}', '{"id":8}', "[]"]
    df = spark.createDataFrame([(i, None, "f", v) for i, v in enumerate(values)], "msg_id long, received_at timestamp, source_file string, value string")
    assert [(r.id, r.notices) for r in deletion_notices(df).collect()] == [(1400000000000000001, 2)]


def test_folding_changes_no_row(spark, smallest, work):
    records, lines = (read_table(spark, smallest, t) for t in ("topic_records", "archive_lines"))
    path, rejects = f"{work}/keyed", f"{work}/rejects"

    def rows():
        return sorted(tuple(map(str, r)) for r in read_keyed_table(spark, path, "sources", "messages").collect())

    keyed.upsert_days(records, path, rejects)
    before = rows()
    fold_batches(spark, path, open_batches=3)
    assert rows() == before
    assert current_batches(spark, path).select("writer", "batch_id").distinct().count() == 4
    keyed.upsert_days(records, path, rejects)  # a replay of folded and open batches
    assert rows() == before
    keyed.backfill_lines(lines, path, rejects)
    both = rows()
    fold_batches(spark, path)
    fold_batches(spark, path)
    assert rows() == both and both != before


def test_a_repaired_table_needs_no_repair(spark, smallest, work):
    cells = read_table(spark, smallest, "keyed_cells")
    odd = spark.createDataFrame([("rowkey.7.en.", "twitter", "id", bytearray(8), 1)], cells.schema)
    found = keyed.repair_cells(cells.unionByName(odd), f"{work}/restored", f"{work}/unreadable")
    assert found.count() and [r.row_key for r in spark.read.parquet(f"{work}/unreadable").collect()] == ["rowkey.7.en."]
    both = cells.unionByName(spark.read.parquet(f"{work}/restored"))
    assert keyed.repair_cells(both, f"{work}/again", f"{work}/unreadable-again").count() == 0


def test_changed_rows_are_told_with_both_writes(spark, smallest, work):
    records = read_table(spark, smallest, "topic_records")
    keyed.upsert_days(records, f"{work}/one", f"{work}/rejects")
    keyed.upsert_days(records.filter("offset % 2 = 0"), f"{work}/two", f"{work}/rejects-two")
    one, two = (read_keyed_table(spark, f"{work}/{t}") for t in ("one", "two"))
    changed = keyed.changed_rows(one, two).collect()
    assert changed and all(r.second is None or r.first != r.second for r in changed)
    assert keyed.changed_rows(one, one).count() == 0


def test_a_load_applied_again_changes_nothing(spark, smallest, work):
    from datetime import date

    from feedlane.plans.summary import apply_load, read_summary
    feed = read_table(spark, smallest, "feed_messages")
    days = [date(2024, 3, d) for d in (5, 6, 7)]
    for day in days:
        apply_load(feed.filter(F.to_date("received_at") == F.lit(day)), day, work)
    before = sorted(map(tuple, read_summary(spark, work).collect()))
    for day in days[1:]:
        apply_load(feed.filter(F.to_date("received_at") == F.lit(day)), day, work)
    assert sorted(map(tuple, read_summary(spark, work).collect())) == before and before
