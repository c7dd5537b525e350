"""Tables written in whole batches, so replays are safe without MERGE.

Each batch lands in its own ``batch_id=<n>`` partition through a dynamic
partition overwrite: writing a batch again replaces exactly that
partition, so a replay changes nothing.  Readers resolve the current row
per key across batches with one ``max_by`` aggregation (one exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlane.sources import fs


def write_batch(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("batch_id",)) -> None:
    """Replace the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_cols: tuple[str, ...] = ("batch_id",),
                 name: str | None = None) -> None:
    """Create an empty table at ``path`` if none exists, and register it by name."""
    if not fs.exists(spark, path):
        spark.createDataFrame([], schema).write.partitionBy(*partition_cols).parquet(path)
    if name:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE {name}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` for each key, as ``keys + cols``."""
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
