"""The text archive as rows: batch labels, counts, tokens and positional reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import lines
from feedlane.operators import scan
from feedlane.operators.decode import decode_texts

# Batch folders are named record-<ms> (older layout) or batch_ms=<ms>.
BATCH_DIR_PATTERN = r"(?:^|/)(?:record-|batch_ms=)([0-9]+)(?:/|$)"


def batch_ms_of(dir_col) -> F.Column:
    return F.regexp_extract(dir_col, BATCH_DIR_PATTERN, 1).try_cast("bigint")


def with_batch_ms(archive: DataFrame) -> DataFrame:
    """Archive lines with the batch time taken from the folder name."""
    return archive.withColumn("batch_ms", batch_ms_of(F.col("dir_name")))


def archive_scan(archive: DataFrame) -> DataFrame:
    return with_batch_ms(archive).select("dir_name", "part_file", "line_no", "batch_ms", "value")


def archive_batch_counts(archive: DataFrame) -> DataFrame:
    """Lines and part files per batch; both folder layouts with one ms form one batch."""
    return (with_batch_ms(archive).groupBy("batch_ms")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("dir_name", "part_file").cast("int").alias("files")))


def line_tokenize(archive: DataFrame) -> DataFrame:
    """Positioned non-empty comma tokens of each line."""
    return archive.select("dir_name", "part_file", "line_no",
                          F.posexplode(lines.line_tokens(F.col("value"))).alias("pos", "token"))


def positional_table_rows(archive: DataFrame) -> DataFrame:
    """Each archived line read by position, as the external table reads it."""
    f = lines.positional_fields(F.col("value"))
    return archive.select("dir_name", "part_file", "line_no",
                          *[f[c].alias(c) for c in ["id", "language", "state", "country", "followers"]])


#: A line that starts a record: post JSON, or an id and a comma.
RECORD_START = r"^(\{|-?[0-9]+,)"
FILE = ["dir_name", "part_file"]


def archived_records(archive: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Archive lines joined to the records that line feeds in a location had split.

    One row per record: its file, the ``line_no`` of its first line, ``line_nos`` of all,
    the ``value``, and id, lang, location and followers as decoded, or else a ``reason``.
    Lines before the first record of their file are orphans, a row each.  Files are
    searched in blocks of ``block_size`` lines, so a large one is spread over tasks, and
    a record may reach over several blocks.
    """
    starts = archive.select(*FILE, "line_no", "value", F.when(F.col("value").rlike(RECORD_START), F.col("line_no")).alias("_start"),
                            F.floor(F.col("line_no") / block_size).alias("_block"))
    known = scan.max_before(starts, FILE, ["line_no"], "_block", "_start", "_before")
    first = F.coalesce("_start", "_before")
    records = (known.groupBy(*FILE, first.isNull().alias("_orphan"), F.coalesce(first, F.col("line_no")).alias("line_no"))
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("_lines")))
    joined = records.select(*FILE, "line_no", "_orphan", F.col("_lines.line_no").alias("line_nos"),
                            F.array_join("_lines.value", "\n").alias("value"))
    decoded = decode_texts(joined.withColumn("is_json", F.startswith("value", F.lit("{"))), "value",
                           (*FILE, "line_no", "line_nos", "_orphan"))
    return decoded.withColumn("reason", F.when(F.col("_orphan"), "orphan").otherwise(F.col("reason"))).drop("is_json", "_orphan")
