"""Reports over the decoded feed: decoding, filters, deduplication and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.functions.lines import encode_line
from feedlane.operators import approx, decode, filters, graph, language, members, posts, similarity, states, trends
from feedlane.operators.ingest import ingest_funnel as funnel, ingest_latency_stats as latency
from feedlane.operators.ingest import phrase_match_counts as phrase_counts
from feedlane.operators import keyed as keyed_ops
from feedlane.plans.common import accepted, decoded_feed, scratch, table
from feedlane.schemas import POST_COLUMNS
from feedlane.sources.batch_tables import latest_per_key, write_batch
from feedlane.sources.views import view_query


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded posts of every feed message; values that are no JSON object are stored as rejects."""
    flagged = decode.flagged_feed(table(spark, root, "feed_messages"))
    return accepted(flagged, scratch(spark, "json_decode"), POST_COLUMNS)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable messages with their reason, written to a quarantine table and read back."""
    out = scratch(spark, "feed_quarantine") + "/quarantine"
    decode.feed_quarantine(table(spark, root, "feed_messages")).write.parquet(out)
    return spark.read.parquet(out)


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    rows = posts.posts_only(decoded_feed(spark, root))
    return filters.keyword_filter(rows).select("msg_id", "id", "text")


def location_filter(spark: SparkSession, root: str) -> DataFrame:
    return filters.location_filter(decoded_feed(spark, root)).select("msg_id", "id", "location")


def bbox_filter(spark: SparkSession, root: str) -> DataFrame:
    return filters.bbox_filter(decoded_feed(spark, root)).select("msg_id", "id", "lon", "lat")


def line_encode(spark: SparkSession, root: str) -> DataFrame:
    rows = decoded_feed(spark, root).filter(F.col("user_id").isNotNull())
    return rows.select("msg_id", encode_line(F.col("id"), F.col("lang"), F.col("location"),
                                             F.col("followers")).alias("line"))


def point_format(spark: SparkSession, root: str) -> DataFrame:
    """Each post's point as {coordinates:[ longitude: X, latitude: Y]}, or ''."""
    rows = posts.posts_only(decoded_feed(spark, root))
    point = F.when(F.col("lon").isNull(), F.lit("")).otherwise(
        F.format_string("{coordinates:[ longitude: %s, latitude: %s]}",
                        F.col("lon").cast("string"), F.col("lat").cast("string")))
    return rows.select("msg_id", point.alias("point"))


def row_key(spark: SparkSession, root: str) -> DataFrame:
    """Row keys of all posts; those that lack a part are stored as rejects."""
    flagged = keyed_ops.flagged_row_keys(posts.posts_only(decoded_feed(spark, root)))
    columns = ["msg_id", "id", "row_key"]
    return accepted(flagged.select(*columns, "lang", "location", "reason"), scratch(spark, "row_key"), columns)


def first_per_id(spark: SparkSession, root: str) -> DataFrame:
    return posts.first_per_id(decoded_feed(spark, root))


def result_preview(spark: SparkSession, root: str) -> DataFrame:
    return posts.result_preview(posts.first_per_id(decoded_feed(spark, root)), 20)


def posts_per_language(spark: SparkSession, root: str) -> DataFrame:
    return posts.posts_per_language(decoded_feed(spark, root))


def location_counts(spark: SparkSession, root: str) -> DataFrame:
    return posts.location_counts(decoded_feed(spark, root))


def top_users_by_posts(spark: SparkSession, root: str) -> DataFrame:
    return posts.top_users_by_posts(decoded_feed(spark, root), 10)


def latest_user_profile(spark: SparkSession, root: str) -> DataFrame:
    return posts.latest_user_profile(decoded_feed(spark, root))


def user_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Location periods per author, written as a history table and read back."""
    out = scratch(spark, "user_location_history") + "/history"
    posts.user_location_history(decoded_feed(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return posts.hashtag_counts(decoded_feed(spark, root))


def hashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return posts.hashtag_daily_counts(decoded_feed(spark, root))


def hashtag_associations(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags used together, with the lift over chance."""
    tags = scratch(spark, "hashtag_associations") + "/tags"
    trends.post_tag_sets(decoded_feed(spark, root)).write.parquet(tags)
    return trends.hashtag_associations(spark.read.schema("id long, tags array<string>").parquet(tags))


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten hashtags of each day that rose most above their week before."""
    return trends.trending_hashtags(posts.hashtag_daily_counts(decoded_feed(spark, root)))


def author_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of new authors and how many of them came back."""
    return trends.author_retention(decoded_feed(spark, root))


def feed_member_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every member that feed messages carry, with its types and when it was seen."""
    return members.feed_member_profile(table(spark, root, "feed_messages"))


def tracked_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Posts per US state and the share of them on the tracked subject."""
    return states.tracked_share_by_state(decoded_feed(spark, root))


def posts_per_box(spark: SparkSession, root: str) -> DataFrame:
    return posts.posts_per_box(decoded_feed(spark, root), table(spark, root, "geo_boxes"))


def geo_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    return posts.geo_grid_counts(decoded_feed(spark, root))


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    return posts.duplicate_texts(decoded_feed(spark, root))


def phrase_match_counts(spark: SparkSession, root: str) -> DataFrame:
    return phrase_counts(decoded_feed(spark, root), table(spark, root, "track_phrases"))


def ingest_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel(table(spark, root, "feed_messages"))


def ingest_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return latency(decoded_feed(spark, root))


def distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.distinct_users_approx(decoded_feed(spark, root))


def follower_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.follower_quantiles_approx(posts.latest_user_profile(decoded_feed(spark, root)))


def top_hashtags_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_hashtags_approx(decoded_feed(spark, root))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_texts(decoded_feed(spark, root))


def mention_graph_components(spark: SparkSession, root: str) -> DataFrame:
    scratch(spark, "mention_graph_components")
    return graph.mention_graph_components(decoded_feed(spark, root))


def author_mention_pairs(spark: SparkSession, root: str) -> DataFrame:
    return graph.author_mention_pairs(decoded_feed(spark, root))


def published_posts_per_language(spark: SparkSession, root: str) -> DataFrame:
    return posts.published_posts_per_language(decoded_feed(spark, root), filters.DEFAULT_TRACK,
                                              filters.DEFAULT_NEEDLE)


def mention_rank(spark: SparkSession, root: str) -> DataFrame:
    scratch(spark, "mention_rank")
    return graph.mention_rank(decoded_feed(spark, root))


def language_guess_model(spark: SparkSession, root: str) -> DataFrame:
    """Guesses for held-out posts.

    The trained model is saved under the checkpoint root, and the held-out
    accuracy is written beside it as a one-row metrics table.
    """
    work = scratch(spark, "language_guess_model")
    guesses, accuracy = language.language_guess_model(decoded_feed(spark, root), work)
    spark.createDataFrame([(accuracy,)], "heldout_accuracy double").write.parquet(f"{work}/metrics")
    return guesses


def posts_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge decoded posts by id in daily batches; each id keeps its latest received version."""
    out = scratch(spark, "posts_table_merge") + "/posts"
    rows = posts.posts_only(decoded_feed(spark, root)).withColumn(
        "batch_id", F.date_format("received_at", "yyyyMMdd").cast("int"))
    cols = POST_COLUMNS[1:] + ["received_at", "msg_id"]
    per_batch = latest_per_key(rows, ["batch_id", "id"], ["received_at", "msg_id"], cols[1:])
    write_batch(per_batch, out)
    merged = latest_per_key(spark.read.schema(per_batch.schema).parquet(out), ["id"], ["received_at", "msg_id"], cols[1:])
    return merged.select(*POST_COLUMNS[1:], F.col("msg_id").alias("last_msg_id"))


def ad_hoc_view_sql(spark: SparkSession, root: str,
                    sql: str = "SELECT lang, count(*) AS messages, count(DISTINCT id) AS posts "
                               "FROM posts WHERE id <> 0 GROUP BY lang") -> DataFrame:
    """Register decoded posts (``posts``) and keyed rows (``keyed_posts``) and run ``sql``."""
    view_query(decoded_feed(spark, root), "posts")
    view_query(keyed_ops.cells_decode(table(spark, root, "keyed_cells")), "keyed_posts")
    return spark.sql(sql)
