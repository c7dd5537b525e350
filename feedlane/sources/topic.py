"""The post topic: a Kafka topic, or a folder of Parquet files with the same columns.

The folder serves where no Kafka connector is on the classpath.  Its records have a
partition, by a hash of the key, and no offsets, which only a broker can give; every
consumer works on both.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlane.schemas import TOPIC_RECORDS
from feedlane.sources.tables import FILES_PER_BATCH


@dataclass(frozen=True)
class Topic:
    """A topic's name and its folder, or without one the Kafka options to reach it,
    such as kafka.bootstrap.servers."""

    name: str
    folder: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 4


def topic_records(rows: DataFrame, topic: Topic, key: Column, value: Column, timestamp: Column, headers: Column) -> DataFrame:
    """``rows`` as records for ``publish``; ``key`` and ``value`` are binary or strings.

    Kafka assigns partitions and, unlike the folder, its own timestamps.
    """
    out = [key.cast("binary").alias("key"), value.cast("binary").alias("value"), headers.alias("headers")]
    if topic.folder:
        out += [F.lit(topic.name).alias("topic"), F.pmod(F.xxhash64(key), F.lit(topic.partitions)).cast("int").alias("partition"),
                timestamp.alias("timestamp"), F.lit(0).alias("timestampType")]
    return rows.select(*out)


def publish(records: DataFrame, topic: Topic) -> None:
    """Append a batch of ``topic_records`` to the topic."""
    if topic.folder:
        records.write.mode("append").parquet(topic.folder)
    else:
        records.write.format("kafka").option("topic", topic.name).options(**topic.options).save()


def start_publish(records: DataFrame, topic: Topic, checkpoint: str, trigger: dict, query_name: str | None = None) -> StreamingQuery:
    """Publish a stream of ``topic_records``.

    Into a folder each record goes exactly once; Kafka may get the last micro-batch
    again after a failure.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    if topic.folder:
        return writer.format("parquet").option("path", topic.folder).start()
    return writer.format("kafka").option("topic", topic.name).options(**topic.options).start()


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records of a topic, headers included, in the columns of Spark's Kafka source."""
    if topic.folder:
        return spark.read.parquet(topic.folder).filter(F.col("topic") == topic.name)
    return (spark.read.format("kafka").option("subscribe", topic.name).option("includeHeaders", "true")
            .options(**topic.options).load())


def stream_topic(spark: SparkSession, topic: Topic, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Subscribe to a topic from its start; a restart resumes from the checkpoint.

    Kafka takes the size of a micro-batch from ``options`` (maxOffsetsPerTrigger).
    """
    if topic.folder:
        return (spark.readStream.schema(TOPIC_RECORDS).option("maxFilesPerTrigger", files_per_batch)
                .parquet(topic.folder).filter(F.col("topic") == topic.name))
    return (spark.readStream.format("kafka").option("subscribe", topic.name)
            .option("startingOffsets", "earliest").options(**topic.options).load())


def partition_report(records: DataFrame) -> DataFrame:
    """Sends per partition of a topic."""
    return records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("sends"))
