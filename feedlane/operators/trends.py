"""Which hashtags go together and which rise, and which authors come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.functions import text as T
from feedlane.operators.posts import first_message, posts_only


def post_tag_sets(decoded: DataFrame) -> DataFrame:
    """id and sorted distinct hashtags of each post that has any, from its first message."""
    tags = first_message(decoded, ["text"]).select("id", F.array_sort(T.hashtags("text")).alias("tags"))
    return tags.filter(F.size("tags") > 0)


def hashtag_associations(tag_sets: DataFrame) -> DataFrame:
    """Pairs of hashtags that posts use together, and how much more often than by chance.

    Pairs are made within each post and counted before they are shuffled, so a hashtag of
    most posts costs no more than its different partners.  ``tag_sets`` is read three times.
    """
    posts = tag_sets.count()
    later = lambda i: F.slice("tags", i + 2, F.size("tags"))
    pairs = F.flatten(F.transform("tags", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    together = tag_sets.select(F.explode(pairs).alias("p")).groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("posts"))
    alone = tag_sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        together = together.join(alone.select(F.col("tag").alias(f"tag_{side}"), F.col("n").alias(f"n_{side}")), f"tag_{side}")
    lift = (F.col("posts") * F.lit(posts)).cast("double") / (F.col("n_a") * F.col("n_b"))
    return together.select("tag_a", "tag_b", "posts", lift.alias("lift"))


def trending_hashtags(daily: DataFrame, days: int = 7, top: int = 10) -> DataFrame:
    """Per day the hashtags that rose most above their average of the ``days`` before.

    ``daily`` has day, hashtag and posts; missing days count 0.  Rises are compared as
    whole numbers of 1/``days`` posts; ties go by hashtag.
    """
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rise = F.col("posts") * days - F.col("previous")
    risen = daily.withColumn("previous", F.coalesce(F.sum("posts").over(before), F.lit(0))).withColumn("_rise", rise).filter("_rise > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("_rise"), "hashtag"))
    return risen.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "day", "rank", "hashtag", "posts", "previous", (F.col("posts") - F.col("previous") / days).alias("rise"))


def author_retention(decoded: DataFrame) -> DataFrame:
    """How many authors first seen in a week were active in each later week, idle weeks included.

    An author's weeks meet in one row.  The grid is filled from the counts, one row per
    cohort.
    """
    week = F.to_date(F.date_trunc("week", "received_at"))
    weeks = (posts_only(decoded).filter("user_id is not null").groupBy("user_id")
             .agg(F.array_sort(F.collect_set(week)).alias("weeks")))
    seen = weeks.select(F.get("weeks", F.lit(0)).alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = seen.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("authors"))
    cohorts = counts.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("weeks_later", "authors"))).alias("active"),
        F.max(F.date_add("cohort_week", F.col("weeks_later") * 7)).alias("newest"))
    last = F.max("newest").over(Window.partitionBy(F.lit(0)))
    grid = cohorts.withColumn("_last", last).select(
        "cohort_week", "active", F.explode(F.sequence(F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int"))).alias("weeks_later"))
    authors = F.coalesce(F.try_element_at("active", "weeks_later"), F.lit(0))
    return grid.select("cohort_week", "weeks_later", authors.alias("authors"),
                       (authors.cast("double") / F.element_at("active", F.lit(0))).alias("share"))
