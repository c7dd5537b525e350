"""Exact removal of repeated reads from a topic stream, with one bit of state per position."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlane.functions import codecs
from feedlane.functions.posts import interval_end_ms

#: Offsets that share one state, so a busy partition is spread over many tasks.
BLOCK = 1 << 14


def first_reads(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block whose offsets were not seen before."""
    seen = (np.frombuffer(zlib.decompress(state.get[0]), np.uint8).copy() if state.exists
            else np.zeros(BLOCK // 8, np.uint8))
    for rows in parts:
        rows = rows.drop_duplicates("offset")
        at = rows["offset"].to_numpy() % BLOCK
        new = (seen[at >> 3] >> (at & 7) & 1) == 0
        np.bitwise_or.at(seen, at[new] >> 3, (1 << (at[new] & 7)).astype(np.uint8))
        yield rows.loc[new, ["timestamp", "value"]]
    state.update((zlib.compress(seen.tobytes(), 1),))


def distinct_lines(records: DataFrame, interval_ms: int = 5000) -> DataFrame:
    """(batch_ms, value) of each distinct record of a stream, however far apart its reads arrive.

    Line breaks in a value become blanks, so that a record is one line.  Values that are
    not UTF-8 are left out.  The state is a bitmap per block of offsets, which packs to a
    few bytes where the block is full.
    """
    value = F.translate(codecs.utf8_text("value"), "\r\n", "  ")
    rows = records.select("topic", "partition", "offset", F.floor(F.col("offset") / BLOCK).alias("block"), "timestamp", value.alias("value"))
    return (rows.filter("value is not null").groupBy("topic", "partition", "block")
            .applyInPandasWithState(first_reads, "timestamp timestamp, value string", "seen binary", "append", GroupStateTimeout.NoTimeout)
            .select(interval_end_ms("timestamp", interval_ms).alias("batch_ms"), "value"))
