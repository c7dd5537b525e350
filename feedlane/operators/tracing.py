"""Posts followed across the feed, the sends, the topic, the archive and the keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import codecs
from feedlane.functions.lines import encode_line
from feedlane.functions.posts import member
from feedlane.operators import filters
from feedlane.operators.archive import FILE, archived_records
from feedlane.operators.decode import classify_topic_records, decode_feed, decode_lines_lossless, parse_feed
from feedlane.operators.keyed import cells_decode

#: Stores in the order in which a post passes them.
STORES = ["feed", "sends", "topic", "archive", "keyed"]


def topic_value_ids(records: DataFrame) -> DataFrame:
    """The ids that topic values hold, of every record that can be read."""
    readable = F.col("reason").isNull() | F.col("reason").isin("no_lang", "no_location")
    return classify_topic_records(records, keep=()).filter(readable).select("id")


def post_lineage(feed: DataFrame, acks: DataFrame, records: DataFrame, archive: DataFrame, cells: DataFrame,
                 needle: str = filters.DEFAULT_NEEDLE) -> DataFrame:
    """Which stores hold each post id, and where a post that should be in all of them is first missing.

    A post is expected everywhere if one of its messages passes the location filter.  The
    stores' ids meet in one aggregation, reduced to one row per id and task beforehand.
    """
    posts = decode_feed(feed, keep=()).rows
    found = {"feed": posts.select("id", filters.location_match(needle).alias("expected")),
             "sends": acks.select(F.col("post_id").alias("id")),
             "topic": topic_value_ids(records),
             "archive": decode_lines_lossless(archive).rows.select("id"),
             "keyed": cells_decode(cells).select("id")}
    flagged = [df.select("id", *(F.lit(s == store).alias(f"in_{s}") for s in STORES),
                         F.col("expected") if store == "feed" else F.lit(False).alias("expected")) for store, df in found.items()]
    flags = [f"in_{s}" for s in STORES] + ["expected"]
    per_id = (reduce(DataFrame.unionByName, flagged).filter("id <> 0").groupBy("id")
              .agg(*(F.bool_or(c).alias(c) for c in flags)))
    lost = F.coalesce(*(F.when(~F.col(f"in_{s}"), s) for s in STORES[1:]))
    return per_id.withColumn("lost_at", F.when(F.col("expected"), lost))


def lost_sends(acks: DataFrame, records: DataFrame, feed: DataFrame, needle: str = filters.DEFAULT_NEEDLE) -> DataFrame:
    """Posts that were sent but are not in the topic, with the line to send again.

    A post is in the topic if a record has its id as key or in its value.  The line is
    that of the post's first message that passes the location filter; ``msg_id`` and
    ``value`` are null where the feed has none.
    """
    sent = acks.filter("post_id <> 0").select(F.col("post_id").alias("id"))
    present = records.select(codecs.long_from_bytes("key").alias("id")).union(topic_value_ids(records))
    missing = sent.distinct().join(present, "id", "left_anti")
    line = encode_line(F.col("id"), F.col("lang"), F.col("location"), F.col("followers"))
    first = (filters.location_filter(decode_feed(feed).rows, needle).join(missing, "id", "left_semi").groupBy("id")
             .agg(F.min_by(F.struct("msg_id", line.alias("value"), "received_at"), F.struct("received_at", "msg_id")).alias("m")))
    return missing.join(first, "id", "left").select(F.col("id").alias("post_id"), "m.msg_id", "m.value", "m.received_at")


def deletion_notices(feed: DataFrame) -> DataFrame:
    """Posts that the feed says were deleted: id, ``notices`` and the time of the first one."""
    deleted = member(F.col("_parsed"), "delete.status.id", "variant")
    exact = F.when(F.schema_of_variant(deleted) == "BIGINT", F.try_variant_get(deleted, "$", "bigint"))
    return (parse_feed(feed).filter("_is_object").select(exact.alias("id"), "received_at").filter("id <> 0")
            .groupBy("id").agg(F.count(F.lit(1)).alias("notices"), F.min("received_at").alias("first_notice")))


def with_key_id(cells: DataFrame) -> DataFrame:
    """Cells with the post id in their row key, as it is written there."""
    return cells.withColumn("_key_id", F.regexp_extract("row_key", r"^rowkey\.(0|-?[1-9][0-9]*)\.", 1))


def deleted_lines(notices: DataFrame, archive: DataFrame) -> DataFrame:
    """The archive lines of deleted posts, all lines of a split record included: id, file and line_no."""
    records = archived_records(archive).filter("reason is null").select("id", *FILE, "line_nos")
    return records.join(notices.select("id"), "id").select("id", *FILE, F.explode("line_nos").alias("line_no"))


def purge_report(notices: DataFrame, lines: DataFrame, cells: DataFrame) -> DataFrame:
    """What goes with each deleted post: ``lines`` of ``deleted_lines`` and row keys of ``cells``."""
    n_lines = lines.groupBy("id").agg(F.count(F.lit(1)).alias("lines_removed"))
    keys = (with_key_id(cells).select(F.col("_key_id").try_cast("bigint").alias("id"), "row_key")
            .join(notices.select("id"), "id", "left_semi").groupBy("id").agg(F.countDistinct("row_key").alias("rows_removed")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines_removed", "rows_removed")]
    return notices.join(n_lines, "id", "left").join(keys, "id", "left").select("id", "notices", "first_notice", *counts)
