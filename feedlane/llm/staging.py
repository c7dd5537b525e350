"""Intermediate tables in the shared folder, so no later step recomputes them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlane.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The written table cuts the lineage: an executor lost later costs one reread
    of its files, and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
