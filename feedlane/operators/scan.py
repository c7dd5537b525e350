"""Ordered scans per key that stay parallel when one key holds most rows.

A window partitioned by a key sends all of that key's rows to one task.
Here rows are also split into blocks of a coarse, order-preserving value
(an offset range, an hour): windows run per (key, block), and a small
per-block summary -- one row per block -- carries values across block
boundaries.  Results are exact; the largest task holds one block, not one
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_block(keys: list[str], block: str) -> list[str]:
    return [*keys, block]


def previous_row(df: DataFrame, keys: list[str], order: list[str], block: str,
                 cols: list[str], out: str = "prev") -> DataFrame:
    """Add struct ``out`` with ``cols`` of the previous row in ``order`` within ``keys``.

    ``block`` must not decrease along ``order``.  ``out`` is null on each
    key's first row.
    """
    inner = Window.partitionBy(*keys, block).orderBy(*order)
    rows = df.withColumn("_in", F.lag(F.struct(*cols)).over(inner))
    last = (df.groupBy(*keys, block)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")))
    across = Window.partitionBy(*keys).orderBy(block)
    carry = last.withColumn("_carry", F.lag("_last").over(across)).drop("_last")
    return (rows.join(carry, _key_block(keys, block), "left")
            .withColumn(out, F.coalesce("_in", "_carry")).drop("_in", "_carry"))


def next_row(df: DataFrame, keys: list[str], order: list[str], block: str,
             cols: list[str], out: str = "next") -> DataFrame:
    """Add struct ``out`` with ``cols`` of the next row in ``order``; null on the last row."""
    inner = Window.partitionBy(*keys, block).orderBy(*order)
    rows = df.withColumn("_in", F.lead(F.struct(*cols)).over(inner))
    first = (df.groupBy(*keys, block)
             .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_first")))
    across = Window.partitionBy(*keys).orderBy(block)
    carry = first.withColumn("_carry", F.lead("_first").over(across)).drop("_first")
    return (rows.join(carry, _key_block(keys, block), "left")
            .withColumn(out, F.coalesce("_in", "_carry")).drop("_in", "_carry"))


def max_before(df: DataFrame, keys: list[str], order: list[str], block: str,
               col: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``col`` over the key's earlier rows (null for the first)."""
    inner = (Window.partitionBy(*keys, block).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    rows = df.withColumn("_in", F.max(col).over(inner))
    per_block = df.groupBy(*keys, block).agg(F.max(col).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.max("_bmax").over(across)).drop("_bmax")
    return (rows.join(carry, _key_block(keys, block), "left")
            .withColumn(out, F.greatest("_in", "_carry")).drop("_in", "_carry"))


def running_sum(df: DataFrame, keys: list[str], order: list[str], block: str,
                col: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``col`` over the key's rows up to and including this one."""
    inner = (Window.partitionBy(*keys, block).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0))
    rows = df.withColumn("_in", F.sum(col).over(inner))
    per_block = df.groupBy(*keys, block).agg(F.sum(col).alias("_bsum"))
    across = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.coalesce(F.sum("_bsum").over(across), F.lit(0))) \
        .drop("_bsum")
    return (rows.join(carry, _key_block(keys, block), "left")
            .withColumn(out, F.col("_in") + F.col("_carry")).drop("_in", "_carry"))


def offset_block(offset: str = "offset", size: int = 1 << 16) -> Column:
    """Blocks of ``size`` consecutive offsets."""
    return F.floor(F.col(offset) / F.lit(size))


def time_block(ts: str, unit: str = "hour") -> Column:
    """Blocks of one calendar ``unit`` of a timestamp."""
    return F.date_trunc(unit, F.col(ts))
