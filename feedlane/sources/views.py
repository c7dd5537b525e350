"""Named views for ad hoc SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def view_query(df: DataFrame, name: str, sql: str | None = None) -> DataFrame:
    """Register ``df`` as temp view ``name``, log its schema and run ``sql`` (default: all rows)."""
    df.createOrReplaceTempView(name)
    log.info("view %s schema: %s", name, df.schema.simpleString())
    return df.sparkSession.sql(sql or f"SELECT * FROM {name}")
