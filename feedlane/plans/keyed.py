"""The keyed post table: cell scans, decoding, upserts, history and compaction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.operators import decode, keyed
from feedlane.plans.common import scratch, table
from feedlane.sources import archive as archive_files
from feedlane.sources.keyed_table import current_batches, ensure_keyed_table, merged, one_source, read_keyed_table, seed_rows, write_rows
from feedlane.sources.tables import stream_table
from feedlane.sources.views import view_query
from feedlane.streaming.jobs import keyed_batch, start_keyed_upsert


def keyed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    newest = keyed.newest_cells(table(spark, root, "keyed_cells"))
    return newest.select("row_key", "family", "qualifier", F.hex("value").alias("value_hex"), "version")


def cells_decode(spark: SparkSession, root: str) -> DataFrame:
    return keyed.cells_decode(table(spark, root, "keyed_cells"))


def cell_version_history(spark: SparkSession, root: str) -> DataFrame:
    return keyed.cell_version_history(table(spark, root, "keyed_cells"))


def id_location_variants(spark: SparkSession, root: str) -> DataFrame:
    return keyed.id_location_variants(keyed.cells_decode(table(spark, root, "keyed_cells")))


def keyed_table_sql_report(spark: SparkSession, root: str) -> DataFrame:
    """Keyed rows registered as a view; one row per post id from its first row key."""
    rows = keyed.cells_decode(table(spark, root, "keyed_cells"))
    name = f"keyed_posts_{uuid.uuid4().hex[:8]}"
    view_query(rows, name)
    report = spark.sql(f"""
        SELECT id, first.lang AS lang, first.location AS location, row_keys,
               CAST(NULL AS STRING) AS text, CAST(NULL AS STRING) AS created_at,
               CAST(NULL AS FLOAT) AS lon, CAST(NULL AS FLOAT) AS lat
        FROM (SELECT id, min_by(struct(lang, location), row_key) AS first,
                     count(*) AS row_keys
              FROM {name} WHERE id IS NOT NULL GROUP BY id)
    """)
    report.orderBy("id").show(20, truncate=False)
    return report


def _write_days(rows: DataFrame, rejects: DataFrame, source: str, writer: str, table_path: str, rejects_path: str) -> None:
    """Write keyed rows and rejects, one batch per day."""
    ensure_keyed_table(rows.sparkSession, table_path)
    for part, path in ((merged(one_source(rows, source), ("day", "row_key")), table_path), (rejects, rejects_path)):
        write_rows(part.hint("rebalance", "day"), path, F.lit(writer), F.col("day"))


def upsert_days(records: DataFrame, table_path: str, rejects_path: str) -> None:
    """Write topic records into a keyed table, one batch per UTC day.

    Writing a day again replaces that day's batch of this writer and nothing else, so
    ``records`` has to hold each of its days whole.
    """
    rows, rejects = keyed_batch(records)
    _write_days(rows, rejects, "topic", "daily", table_path, rejects_path)


def backfill_lines(lines: DataFrame, table_path: str, rejects_path: str) -> None:
    """Write archived lines into a keyed table, one batch per UTC day of their folders.

    Unreadable lines and lines without a lang or location go to the rejects.  Writing a
    day again replaces the backfill of that day alone.
    """
    sent = F.timestamp_millis(F.regexp_extract("dir_name", r"([0-9]+)\z", 1).try_cast("bigint"))
    dated = lines.select("value", F.coalesce(F.date_format(sent, "yyyyMMdd").cast("int"), F.lit(0)).alias("day"),
                         F.lit(-1).alias("partition"), F.col("line_no").cast("bigint").alias("offset"))
    decoded = decode.decode_lines_lossless(dated, keep=("day", "partition", "offset"))
    keyed_rows = keyed.with_row_key(decoded.rows)
    rejects = decoded.rejects.unionByName(keyed_rows.rejects.select(
        "day", "partition", "offset", F.lit(None).cast("string").alias("value"), "reason"))
    _write_days(keyed_rows.rows, rejects, "archive", "archive", table_path, rejects_path)


def keyed_table_shared_load(spark: SparkSession, root: str) -> DataFrame:
    """One keyed table that starts from stored cells and takes the topic, as a stream and by day, and the archive.

    ``sources`` says where each row key occurs: archive, stored, topic.
    """
    work = scratch(spark, "keyed_table_shared_load")
    path, rejects = f"{work}/keyed", f"{work}/rejects"
    seed_rows(keyed.cells_decode(table(spark, root, "keyed_cells")), path)
    query = start_keyed_upsert(stream_table(spark, root, "topic_records"), path, rejects, f"{work}/ckpt")
    upsert_days(table(spark, root, "topic_records"), path, rejects)
    backfill_lines(table(spark, root, "archive_lines"), path, rejects)
    query.awaitTermination()
    return read_keyed_table(spark, path, "sources").drop("day", "partition", "offset")


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert topic records in daily batches; the greatest (day, partition, offset) wins."""
    work = scratch(spark, "keyed_upsert")
    upsert_days(table(spark, root, "topic_records"), f"{work}/keyed", f"{work}/rejects")
    return read_keyed_table(spark, f"{work}/keyed").select(
        "row_key", "id", "lang", "location", F.col("day").alias("batch_id"), "partition", "offset")


def archive_to_keyed_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the archived lines into the keyed table."""
    work = scratch(spark, "archive_to_keyed_backfill")
    backfill_lines(table(spark, root, "archive_lines"), f"{work}/keyed", f"{work}/rejects")
    return read_keyed_table(spark, f"{work}/keyed").select("row_key", "id", "lang", "location")


def keyed_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the cells keeping only each cell's newest version, then read it back."""
    work = scratch(spark, "keyed_table_compaction")
    newest = keyed.newest_cells(table(spark, root, "keyed_cells"))
    version = f"v-{uuid.uuid4().hex[:12]}"
    newest.write.parquet(f"{work}/{version}")
    archive_files.publish_version(spark, work, version)
    current = spark.read.parquet(archive_files.latest_version(spark, work))
    return current.select("row_key", "family", "qualifier", F.hex("value").alias("value_hex"), "version")



def replay_shuffled(records: DataFrame, table_path: str, rejects_path: str, groups: int = 3) -> None:
    """Apply every daily batch twice, each time in another order: days go in groups by a hash, not by date."""
    day = F.to_date("timestamp")
    for turn in (1, 2):
        for group in range(groups):
            upsert_days(records.filter(F.pmod(F.xxhash64(day, F.lit(turn)), F.lit(groups)) == group), table_path, rejects_path)


def changed_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of the first keyed table that the second lacks or holds with another winning write or other values."""
    own = ["id", "lang", "location", "day", "partition", "offset"]
    other = second.select("row_key", F.struct(*own).alias("second"))
    return (first.select("row_key", F.struct(*own).alias("first")).join(other, "row_key", "left")
            .filter(~F.col("first").eqNullSafe(F.col("second"))))


def keyed_table_replay_report(spark: SparkSession, root: str) -> DataFrame:
    """Load one keyed table in order and one with replays in disorder, and count the differences per batch.

    Rows that changed, none if writes are replay-safe, are stored with both winning writes.
    """
    work = scratch(spark, "keyed_table_replay_report")
    records = table(spark, root, "topic_records")
    upsert_days(records, f"{work}/once", f"{work}/rejects")
    replay_shuffled(records, f"{work}/replayed", f"{work}/rejects-replayed")
    first, second = (read_keyed_table(spark, f"{work}/{t}") for t in ("once", "replayed"))
    changed_rows(first, second).write.parquet(f"{work}/changed")
    changed = spark.read.parquet(f"{work}/changed").groupBy(F.col("first.day").alias("batch_id")).agg(F.count(F.lit(1)).alias("changed"))
    written = current_batches(spark, f"{work}/once").groupBy(F.col("day").alias("batch_id")).agg(F.count(F.lit(1)).alias("written"))
    winners = second.groupBy(F.col("day").alias("batch_id")).agg(F.count(F.lit(1)).alias("winners"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("written", "winners", "changed")]
    return written.join(winners, "batch_id", "left").join(changed, "batch_id", "left").select("batch_id", *counts)


def repair_cells(cells: DataFrame, restored_path: str, unreadable_path: str) -> DataFrame:
    """Restore missing and damaged cells from their row keys; returns what was wrong in each row.

    The restored cells, newer than all of their row's, are stored in ``restored_path`` in the
    cells' columns: the repaired table is both together.  Row keys that cannot be read are
    stored apart.
    """
    checked = keyed.checked_rows(cells)
    checked.filter("id is null").select("row_key").write.parquet(unreadable_path)
    wrong = keyed.wrong_cells(checked.filter("id is not null"))
    keyed.restored_cells(wrong).write.parquet(restored_path)
    return wrong.select("row_key", "missing", "damaged", "id", "lang", "location")


def keyed_table_repair(spark: SparkSession, root: str) -> DataFrame:
    """Find and restore the keyed table's missing and damaged cells."""
    work = scratch(spark, "keyed_table_repair")
    return repair_cells(table(spark, root, "keyed_cells"), f"{work}/restored", f"{work}/unreadable")
