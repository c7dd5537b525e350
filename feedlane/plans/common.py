"""Shared inputs of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlane.operators.decode import decode_feed
from feedlane.session import prepare, work_dir
from feedlane.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def decoded_feed(spark: SparkSession, root: str) -> DataFrame:
    """Decoded posts (with received_at) of the whole feed table."""
    return decode_feed(table(spark, root, "feed_messages")).rows


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint root for one run."""
    prepare(spark)
    return work_dir(spark, name)


def accepted(flagged: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Store flagged rows in one pass and return those without a ``reason``.

    The others stay as rejects in ``path``/rejected=true.
    """
    flagged.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)
    schema = T.StructType([*flagged.schema, T.StructField("rejected", T.BooleanType())])
    return flagged.sparkSession.read.schema(schema).parquet(path).filter("not rejected").select(columns)
