"""Analytics over decoded posts: deduplication, counts, profiles and history.

Posts are redelivered, so most reports count each post id once through its
first message, the one with the smallest (received_at, msg_id).  That pick
is one ``min_by`` aggregation keyed by id: partial aggregation runs before
the shuffle, so a hot post collapses map-side and no group is ever
collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.functions import text as T
from feedlane.functions.posts import created_at_ts
from feedlane.operators import scan



def first_key():
    """Receipt order of messages: (received_at, msg_id)."""
    return F.struct("received_at", "msg_id")


def posts_only(decoded: DataFrame) -> DataFrame:
    """Decoded rows that are posts (control messages decode with id 0)."""
    return decoded.filter(F.col("id") != 0)


def first_message(decoded: DataFrame, cols: list[str]) -> DataFrame:
    """One row per post id with ``cols`` from its first received message."""
    picked = (posts_only(decoded).groupBy("id")
              .agg(F.min_by(F.struct(*cols), first_key()).alias("_first")))
    return picked.select("id", *[F.col("_first")[c].alias(c) for c in cols])


def first_per_id(decoded: DataFrame) -> DataFrame:
    """Coordinates, creation time and text of each post's first message, nulls kept."""
    return first_message(decoded, ["lon", "lat", "created_at", "text"])


def result_preview(first: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ids (a distributed top-k)."""
    return first.orderBy("id").limit(n)


def posts_per_language(decoded: DataFrame) -> DataFrame:
    first = first_message(decoded, ["lang", "user_id"])
    return first.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"),
                                     F.countDistinct("user_id").alias("users"))


def location_counts(decoded: DataFrame, needle: str = "USA") -> DataFrame:
    first = first_message(decoded, ["location"]).filter(F.col("location").isNotNull())
    return (first.groupBy("location").agg(F.count(F.lit(1)).alias("posts"))
            .withColumn("has_usa", F.col("location").contains(needle)))


def post_hashtags(decoded: DataFrame) -> DataFrame:
    """(id, hashtag) for each post's first message, one row per distinct hashtag."""
    first = first_message(decoded, ["text", "created_at"])
    return first.select("id", "created_at", F.explode(T.hashtags("text")).alias("hashtag"))


def hashtag_counts(decoded: DataFrame) -> DataFrame:
    return post_hashtags(decoded).groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_daily_counts(decoded: DataFrame) -> DataFrame:
    tagged = post_hashtags(decoded).withColumn("day", F.to_date(created_at_ts("created_at")))
    return (tagged.filter(F.col("day").isNotNull())
            .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts")))


def geo_grid_counts(decoded: DataFrame) -> DataFrame:
    first = first_message(posts_only(decoded).filter(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()), ["lon", "lat"])
    return (first.select(F.floor("lon").cast("int").alias("cell_lon"),
                         F.floor("lat").cast("int").alias("cell_lat"))
            .groupBy("cell_lon", "cell_lat").agg(F.count(F.lit(1)).alias("posts")))


def posts_per_box(decoded: DataFrame, boxes: DataFrame) -> DataFrame:
    """Distinct posts inside each named box; boxes without posts show 0.

    Boxes are a small lookup table.  The range test is a non-equi join, so
    points are first matched to one-degree cells and only boxes overlapping
    a cell are compared exactly; the join on the cell key stays an
    equi-join, and Spark broadcasts the expanded boxes only when its size
    estimate is under the broadcast threshold.
    """
    points = (posts_only(decoded)
              .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
              .select("id", F.col("lon").cast("double").alias("x"),
                      F.col("lat").cast("double").alias("y"))
              .withColumn("cx", F.floor("x")).withColumn("cy", F.floor("y")))
    box_cells = (boxes
                 .withColumn("cx", F.explode(F.sequence(F.floor("west"), F.floor("east"))))
                 .withColumn("cy", F.explode(F.sequence(F.floor("south"), F.floor("north")))))
    inside = (points.join(box_cells, ["cx", "cy"])
              .filter(F.col("x").between(F.col("west"), F.col("east"))
                      & F.col("y").between(F.col("south"), F.col("north")))
              .select("box_id", "id").distinct()
              .groupBy("box_id").agg(F.count(F.lit(1)).alias("posts")))
    return (boxes.select("box_id", "name").join(inside, "box_id", "left")
            .select("box_id", "name", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))


def duplicate_texts(decoded: DataFrame) -> DataFrame:
    """Normalised texts shared by two or more post ids."""
    first = first_message(decoded.filter(F.col("text").isNotNull()), ["text", "user_id"])
    return (first.withColumn("norm_text", T.normalise_text("text"))
            .groupBy("norm_text")
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("users"),
                 F.min("id").alias("first_id"))
            .filter(F.col("posts") >= 2))


def _user_posts(decoded: DataFrame) -> DataFrame:
    """Per (user, post id): that post's latest message of the user and its sighting times.

    Reducing to one row per (user, post) first keeps the count of distinct
    posts an ordinary count, and the heavy account's rows combine map-side.
    """
    authored = posts_only(decoded).filter(F.col("user_id").isNotNull())
    return (authored.groupBy("user_id", "id")
            .agg(F.max_by(F.struct("user_name", "screen_name", "location", "followers"),
                          first_key()).alias("last"),
                 F.max(first_key()).alias("last_key"),
                 F.min("received_at").alias("first_seen"),
                 F.max("received_at").alias("last_seen")))


def latest_user_profile(decoded: DataFrame) -> DataFrame:
    """One current profile per author, with post count and first and last sighting."""
    per_post = _user_posts(decoded)
    prof = (per_post.groupBy("user_id")
            .agg(F.max_by("last", "last_key").alias("p"),
                 F.count(F.lit(1)).alias("posts"),
                 F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen")))
    return prof.select("user_id", F.col("p.user_name").alias("user_name"),
                       F.col("p.screen_name").alias("screen_name"),
                       F.col("p.location").alias("location"),
                       F.col("p.followers").alias("followers"),
                       "posts", "first_seen", "last_seen")


def top_users_by_posts(decoded: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` authors with the most distinct posts, ranked 1..n."""
    prof = latest_user_profile(decoded)
    top = prof.orderBy(F.col("posts").desc(), F.col("user_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "screen_name", "posts")


def user_location_history(decoded: DataFrame, block: str = "hour") -> DataFrame:
    """One row per period in which an author's stated location stayed the same.

    The ordered scan per author runs in time blocks, so a very active author
    is spread over many tasks.
    """
    authored = (posts_only(decoded).filter(F.col("user_id").isNotNull())
                .select("user_id", "received_at", "msg_id", "location")
                .withColumn("_block", scan.time_block("received_at", block)))
    order = ["received_at", "msg_id"]
    with_prev = scan.previous_row(authored, ["user_id"], order, "_block", ["location"], "_prev")
    starts = with_prev.filter(F.col("_prev").isNull()
                              | ~F.col("_prev.location").eqNullSafe(F.col("location")))
    nxt = scan.next_row(starts.drop("_prev"), ["user_id"], order, "_block", ["received_at"], "_next")
    return nxt.select("user_id", F.col("received_at").alias("valid_from"),
                      F.col("_next.received_at").alias("valid_to"), "location",
                      F.col("_next").isNull().alias("is_current"))


def published_posts_per_language(decoded: DataFrame, track: str, needle: str) -> DataFrame:
    """Distinct published posts (tracked subject, location holding the needle) per language."""
    kept = posts_only(decoded).filter(T.matches_track(F.col("text"), track)
                                      & F.coalesce(F.col("location").contains(needle), F.lit(False)))
    return kept.groupBy("lang").agg(F.countDistinct("id").alias("posts"),
                                    F.countDistinct("user_id").alias("users"))
