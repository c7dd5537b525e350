"""A stored summary per day of posting, kept up to date with daily loads of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlane.functions.posts import created_at_ts
from feedlane.operators import filters
from feedlane.operators.decode import decode_feed
from feedlane.operators.posts import posts_only
from feedlane.plans.common import scratch, table
from feedlane.sources.batch_tables import ensure_table, latest_per_key, read_batches, write_batch

LOAD = ("load", "day")
#: What a load says of a day: a post by an author, and whether it is tracked.
FACTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
                      T.StructField("tracked", T.BooleanType()), T.StructField("load", T.DateType()), T.StructField("day", T.DateType())])
COUNTS = ["posts", "tracked", "authors"]
#: One row per load and day that it changed; the newest load's row is current.
SUMMARY = T.StructType([T.StructField("day", T.DateType()), *(T.StructField(c, T.LongType()) for c in COUNTS),
                        T.StructField("revisions", T.LongType()), T.StructField("load", T.DateType())])


def read_summary(spark: SparkSession, store: str, before: object = None) -> DataFrame:
    """The current row of every day, or that before a load."""
    rows = read_batches(spark, f"{store}/summary", SUMMARY)
    rows = rows if before is None else rows.filter(F.col("load") < F.lit(before))
    return latest_per_key(rows, ["day"], ["load"], [*COUNTS, "revisions"])


def apply_load(feed: DataFrame, load: object, store: str) -> None:
    """Add the messages received on the date ``load`` to the summary in ``store``.

    Only the days that the load holds posts of are counted again, from the stored facts of
    those days.  Loads go in date order; one applied again, after a stop for instance,
    replaces what it wrote and changes nothing.
    """
    spark = feed.sparkSession
    for name, schema, partitions in (("facts", FACTS, LOAD), ("summary", SUMMARY, ("load",))):
        ensure_table(spark, f"{store}/{name}", schema, partitions)
    posts = posts_only(decode_feed(feed).rows).withColumn("day", F.to_date(created_at_ts("created_at"))).filter("day is not null")
    facts = (posts.groupBy("id", "user_id", "day").agg(F.bool_or(filters.keyword_match(posts)).alias("tracked"))
             .select("id", "user_id", "tracked", F.lit(load).cast("date").alias("load"), "day"))
    write_batch(facts, f"{store}/facts", LOAD)
    known = read_batches(spark, f"{store}/facts", FACTS).filter(F.col("load") <= F.lit(load))
    touched = known.filter(F.col("load") == F.lit(load)).select("day").distinct()
    held = known.join(touched, "day", "left_semi")
    per_post = held.groupBy("day", "id").agg(F.bool_or("tracked").alias("tracked"))
    counts = per_post.groupBy("day").agg(F.count(F.lit(1)).alias("posts"), F.count_if("tracked").alias("tracked"))
    authors = held.groupBy("day").agg(F.countDistinct("user_id").alias("authors"))
    before = read_summary(spark, store, load).select("day", F.struct(*COUNTS).alias("was"), F.col("revisions").alias("earlier"))
    new = counts.join(authors, "day").join(before, "day", "left").filter(~F.struct(*COUNTS).eqNullSafe(F.col("was")))
    revised = new.select("day", *COUNTS, (F.coalesce("earlier", F.lit(0)) + 1).cast("bigint").alias("revisions"),
                         F.lit(load).cast("date").alias("load"))
    write_batch(revised, f"{store}/summary", ("load",))


def daily_summary_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Posts, tracked posts and authors per day after all daily loads, and how often each day was restated."""
    store = scratch(spark, "daily_summary_upkeep")
    feed = table(spark, root, "feed_messages")
    received = F.to_date("received_at")
    for row in feed.select(received.alias("load")).distinct().orderBy("load").collect():
        apply_load(feed.filter(received == F.lit(row.load)), row.load, store)
    return read_summary(spark, store)
