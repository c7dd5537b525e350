"""Reports over the text archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.operators import archive
from feedlane.operators.ingest import line_shape_report as shape_report
from feedlane.plans.common import accepted, scratch, table
from feedlane.sources import archive as archive_files


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_scan(table(spark, root, "archive_lines"))


def archive_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_batch_counts(table(spark, root, "archive_lines"))


def line_tokenize(spark: SparkSession, root: str) -> DataFrame:
    return archive.line_tokenize(table(spark, root, "archive_lines"))


def line_shape_report(spark: SparkSession, root: str) -> DataFrame:
    return shape_report(table(spark, root, "archive_lines"))


def archive_mend_records(spark: SparkSession, root: str) -> DataFrame:
    """Archived posts, those rejoined whose location held a line feed; the unreadable are stored as rejects."""
    records = archive.archived_records(table(spark, root, "archive_lines"))
    columns = ["dir_name", "part_file", "line_no", "lines", "id", "lang", "location", "followers"]
    flagged = records.withColumn("lines", F.size("line_nos")).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return accepted(flagged.select(*columns, "value", "reason"), scratch(spark, "archive_mend_records"), columns)


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the archive with one file per batch folder and read it back."""
    lines = archive.with_batch_ms(table(spark, root, "archive_lines"))
    target = scratch(spark, "archive_compaction")
    archive_files.compact_archive(lines, target)
    return archive_files.read_compacted(spark, target)
