"""The keyed post table, stored as whole batches of its writers.

A row key's current row is the newest one over all batches, so writers never replace each
other's rows and a batch written again replaces itself.  ``fold_batches`` keeps reading
cheap: it merges closed batches into one.
"""

from __future__ import annotations

import json
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlane.sources import fs
from feedlane.sources.batch_tables import ensure_table, read_batches, write_batch

#: A keyed table's partitions: who wrote the batch, and its number among that writer's.
KEYED_BATCH = ("writer", "batch_id")
#: ``day`` (yyyymmdd) is when a record was sent; it orders the rows of all writers.
#: ``sources`` says where the row key occurs, and ``messages`` how often in this batch.
KEYED_ROWS = T.StructType([
    T.StructField("day", T.IntegerType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("id", T.LongType()), T.StructField("lang", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("sources", T.ArrayType(T.StringType())), T.StructField("messages", T.LongType()),
    T.StructField("writer", T.StringType()), T.StructField("batch_id", T.LongType())])

NEWEST = ["day", "partition", "offset"]
#: The writer of folded batches, and the marker that says which batches they hold.
FOLDED, FOLD_MARKER = "folded", "_FOLDED-"


def merged(rows: DataFrame, keys: tuple[str, ...] = ("row_key",)) -> DataFrame:
    """One row per key: the newest, with the sources and messages of all."""
    columns = ["id", "lang", "location", *NEWEST]
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), F.struct(*NEWEST)).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"), F.sum("messages").alias("messages"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns if c not in keys], "sources", "messages")


def one_source(rows: DataFrame, source: str) -> DataFrame:
    """Single rows of a batch before they are merged."""
    return rows.withColumn("sources", F.array(F.lit(source))).withColumn("messages", F.lit(1).cast("bigint"))


def write_rows(rows: DataFrame, path: str, writer: Column, batch_id: Column) -> None:
    """Write merged rows (or rejects) as whole batches of a writer."""
    batches = rows.withColumn("writer", writer).withColumn("batch_id", batch_id.cast("bigint"))
    write_batch(batches, path, KEYED_BATCH)


def ensure_keyed_table(spark: SparkSession, path: str) -> None:
    """Create an empty keyed table at ``path`` if none exists."""
    ensure_table(spark, path, KEYED_ROWS, KEYED_BATCH)


def seed_rows(rows: DataFrame, path: str) -> None:
    """Store typed rows (row_key, id, lang, location) as what was there before any writer; all writes win over them."""
    ensure_keyed_table(rows.sparkSession, path)
    oldest = [F.lit(-1).cast(KEYED_ROWS[c].dataType).alias(c) for c in NEWEST]
    write_rows(merged(one_source(rows.select("row_key", "id", "lang", "location", *oldest), "stored")), path, F.lit("stored"), F.lit(0))


def _fold(spark: SparkSession, path: str) -> dict | None:
    """The newest fold: its batch_id, and each writer's last batch that it holds."""
    marks = [m for m in fs.list_names(spark, path, FOLD_MARKER) if not m.endswith(".tmp")]
    return json.loads(fs.read_text(spark, f"{path}/{marks[-1]}")) if marks else None


def current_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest fold and of all batches since; older batches are not read."""
    rows = read_batches(spark, path, KEYED_ROWS)
    fold = _fold(spark, path)
    if fold is None:
        return rows.filter(F.col("writer") != FOLDED)
    held = [(F.col("writer") == w) & (F.col("batch_id") <= b) for w, b in fold["closed"].items()]
    return rows.filter(((F.col("writer") == FOLDED) & (F.col("batch_id") == fold["batch_id"]))
                       | ((F.col("writer") != FOLDED) & ~reduce(Column.__or__, held)))


def read_keyed_table(spark: SparkSession, path: str, *more: str) -> DataFrame:
    """The keyed table's current rows: the newest (day, partition, offset) per row key.

    ``more`` may name ``sources``, all places where the row key occurs, and ``messages``, how
    many of its records were written; a writer that reads them anew counts them again.
    """
    return merged(current_batches(spark, path)).select("row_key", "id", "lang", "location", *NEWEST, *more)


def fold_batches(spark: SparkSession, path: str, open_batches: int = 1) -> None:
    """Merge the batches of each writer but its newest ``open_batches`` into one.

    Reading gives the same rows before and after.  Readers see the fold once it is whole.
    A folded batch takes no more changes: writing it again has no effect, so leave as many
    batches open as may still be written anew with other rows.  Run one fold at a time.
    The files of folded batches stay where they are.
    """
    fold = _fold(spark, path) or {"batch_id": -1, "closed": {}}
    batches = read_batches(spark, path, KEYED_ROWS).filter(F.col("writer") != FOLDED).select(*KEYED_BATCH).distinct()
    newest = batches.groupBy("writer").agg(F.sort_array(F.collect_list("batch_id"), asc=False).alias("ids"))
    last = newest.select("writer", F.get("ids", F.lit(open_batches)).alias("batch_id")).filter("batch_id is not null")
    closed = fold["closed"] | {r.writer: r.batch_id for r in last.collect()}
    if closed == fold["closed"]:
        return
    held = reduce(Column.__or__, [(F.col("writer") == w) & (F.col("batch_id") <= b) for w, b in closed.items()])
    batch_id = fold["batch_id"] + 1
    write_rows(merged(current_batches(spark, path).filter((F.col("writer") == FOLDED) | held)), path, F.lit(FOLDED), F.lit(batch_id))
    fs.write_text_atomically(spark, f"{path}/{FOLD_MARKER}{time.time_ns():020d}", json.dumps({"batch_id": batch_id, "closed": closed}))
