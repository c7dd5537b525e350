"""Reading the input tables, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.schemas import TABLE_SCHEMAS
from feedlane.sources import fs


#: Most files that a micro-batch of a stream takes, where a job sets no other number.
FILES_PER_BATCH = 1000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A table read as a stream with its fixed schema and no inference.

    A folder of parquet files is streamed as files land in it, a bounded
    number per micro-batch.  A table kept as one file is streamed from its
    folder through a file-name filter.
    """
    path = table_path(root, name)
    reader = (spark.readStream.schema(TABLE_SCHEMAS[name])
              .option("maxFilesPerTrigger", files_per_batch))
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_folder(spark: SparkSession, path: str, name: str,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A landing folder of parquet files holding table ``name``, read as a stream."""
    return (spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))
