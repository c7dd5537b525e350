"""Ingest reports: funnel, latency, daily volume, line shapes and phrase matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import lines
from feedlane.functions import text as T
from feedlane.functions.posts import created_at_ts, is_json_object, post_columns, with_parsed_post
from feedlane.operators import filters, scan
from feedlane.operators.archive import with_batch_ms

STAGES = ["messages", "not_json", "control", "posts", "keyword_pass",
          "location_pass", "published", "box_pass"]


def ingest_funnel(feed: DataFrame, track: str = filters.DEFAULT_TRACK,
                  needle: str = filters.DEFAULT_NEEDLE) -> DataFrame:
    """Distinct posts surviving each stage from raw message to published record.

    One pass: each message is parsed once and flagged, the flags are reduced
    per post id (unparsable messages and control messages form their own
    groups, combined map-side before the shuffle), and one global sum gives
    every stage.
    """
    parsed = with_parsed_post(feed.select("value"), "value", "p")
    ok = is_json_object(F.col("value"), F.col("p"))
    cols = post_columns(F.col("p"))
    flagged = parsed.select(
        ok.alias("ok"), F.when(ok, cols["id"]).alias("id"),
        *[F.when(ok, cols[c]).alias(c) for c in ["text", "location", "lon", "lat"]])
    kw = T.matches_track(F.col("text"), track)
    loc = filters.location_match(needle)
    box = filters.box_match(*filters.FEED_BOX)
    per_id = flagged.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.max(kw.cast("int")).alias("kw"),
        F.max(loc.cast("int")).alias("loc"), F.max((kw & loc).cast("int")).alias("pub"),
        F.max(box.cast("int")).alias("box"))
    is_post = F.col("id").isNotNull() & (F.col("id") != 0)

    def posts_with(flag):
        return F.sum(F.when(is_post, F.col(flag)).otherwise(0))
    totals = per_id.agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("not_json"),
        F.sum(F.when(F.col("id") == 0, F.col("n")).otherwise(0)).alias("control"),
        F.count(F.when(is_post, 1)).alias("posts"),
        posts_with("kw").alias("keyword_pass"), posts_with("loc").alias("location_pass"),
        posts_with("pub").alias("published"), posts_with("box").alias("box_pass"))
    totals = totals.select(*[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in STAGES])
    stacked = ", ".join(f"'{s}', {s}" for s in STAGES)
    return totals.selectExpr(f"stack({len(STAGES)}, {stacked}) as (stage, count)")


def latency_rows(decoded: DataFrame) -> DataFrame:
    """Per message: UTC receipt day and creation-to-receipt latency in ms."""
    created = created_at_ts("created_at")
    return (decoded.filter((F.col("id") != 0) & created.isNotNull())
            .select(F.to_date("received_at").alias("day"),
                    (F.unix_millis("received_at") - F.unix_millis(created)).alias("latency_ms")))


def ingest_latency_stats(decoded: DataFrame, block_ms: int = 1000) -> DataFrame:
    """Per day: messages, exact nearest-rank p50 and p95, and the maximum latency.

    Latencies are counted per distinct (day, value) first; the cumulative
    count that locates each rank is a blocked scan over those values
    (blocks of ``block_ms`` of latency), so one day never lands in one task.
    """
    counts = latency_rows(decoded).groupBy("day", "latency_ms").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.withColumn("_block", F.floor(F.col("latency_ms") / F.lit(block_ms)))
    cum = scan.running_sum(counts, ["day"], ["latency_ms"], "_block", "c", "cum")
    totals = counts.groupBy("day").agg(F.sum("c").alias("n"))
    ranked = cum.join(totals, "day")

    def nearest_rank(pct):
        return F.min(F.when(F.col("cum") * 100 >= F.col("n") * pct, F.col("latency_ms")))
    return (ranked.groupBy("day")
            .agg(F.max("n").alias("messages"), nearest_rank(50).alias("p50_ms"),
                 nearest_rank(95).alias("p95_ms"), F.max("latency_ms").alias("max_ms")))


def daily_ingest_volume(feed: DataFrame, records: DataFrame, acks: DataFrame,
                        archive: DataFrame) -> DataFrame:
    """Daily counts at each stage; a union of four daily aggregates, no joins."""
    zero = F.lit(0).cast("bigint")

    def daily(df, day, name):
        counted = df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias(name))
        return counted.select("day", *[(F.col(name) if s == name else zero).alias(s)
                                       for s in ["feed", "topic", "acked", "archived"]])
    topic = records.dropDuplicates(["topic", "partition", "offset"])
    archived = with_batch_ms(archive)
    parts = [
        daily(feed, F.to_date("received_at"), "feed"),
        daily(topic, F.to_date("timestamp"), "topic"),
        daily(acks.filter(F.col("acked_at").isNotNull()), F.to_date("acked_at"), "acked"),
        daily(archived, F.to_date(F.timestamp_millis("batch_ms")), "archived"),
    ]
    allparts = parts[0]
    for p in parts[1:]:
        allparts = allparts.unionByName(p)
    return (allparts.groupBy("day")
            .agg(*[F.sum(c).alias(c) for c in ["feed", "topic", "acked", "archived"]]))


def line_shape_report(archive: DataFrame) -> DataFrame:
    """Lines per field count, and how many each reader reads fully."""
    value = F.col("value")
    pos = lines.positional_fields(value)
    los = lines.lossless_fields(value)
    return (archive.select(
        F.size(lines.split_fields(value)).alias("fields"),
        pos["followers"].isNotNull().alias("pos_ok"),
        (los["matched"] & los["id"].isNotNull() & los["followers"].isNotNull()).alias("los_ok"))
        .groupBy("fields")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count(F.when(F.col("pos_ok"), 1)).alias("positional_ok"),
             F.count(F.when(F.col("los_ok"), 1)).alias("lossless_ok")))


def phrase_terms(phrases: DataFrame) -> DataFrame:
    """One row per (phrase_id, term index, matching token) of each active phrase."""
    norm = F.regexp_replace(F.trim(F.lower(F.col("phrase"))), " +", " ")
    terms = F.filter(F.split(norm, " "), lambda t: t != "")
    active = phrases.filter("active").select("phrase_id", terms.alias("terms"))
    counted = active.withColumn("n_terms", F.size(F.array_distinct("terms")))
    exploded = counted.select("phrase_id", "n_terms", F.explode(F.array_distinct("terms")).alias("term"))
    keys = F.when(F.col("term").startswith("#"), F.array("term")).otherwise(
        F.array("term", F.concat(F.lit("#"), "term"), F.concat(F.lit("@"), "term")))
    return exploded.select("phrase_id", "n_terms", "term", F.explode(keys).alias("token"))


def phrase_match_counts(decoded: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct posts matching each active phrase; phrases matching nothing show 0.

    Matching is relational: message tokens join the phrase-term tokens on
    equality, and a message matches a phrase when every distinct term of the
    phrase is hit.  The phrase list is a lookup table; Spark broadcasts it
    only when its size estimate is under the broadcast threshold.
    """
    toks = (decoded.filter((F.col("id") != 0) & F.col("text").isNotNull())
            .select("msg_id", "id", F.explode(F.array_distinct(T.tokens("text"))).alias("token")))
    terms = phrase_terms(phrases)
    hits = (toks.join(terms, "token")
            .groupBy("msg_id", "id", "phrase_id", "n_terms")
            .agg(F.countDistinct("term").alias("hit_terms"))
            .filter(F.col("hit_terms") == F.col("n_terms")))
    counts = hits.select("phrase_id", "id").distinct().groupBy("phrase_id") \
        .agg(F.count(F.lit(1)).alias("posts"))
    return (phrases.filter("active").select("phrase_id", "phrase")
            .join(counts, "phrase_id", "left")
            .select("phrase_id", "phrase", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))
