"""Decoding raw feed messages and topic records into typed rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import codecs, lines
from feedlane.functions.posts import has_user, is_json_object, member, post_columns, with_parsed_post
from feedlane.schemas import POST_COLUMNS


class Decoded(NamedTuple):
    """Accepted rows and rejected rows (with a reason) of one decode."""
    rows: DataFrame
    rejects: DataFrame


def _with_parsed(df: DataFrame, value_col: str = "value") -> DataFrame:
    return (with_parsed_post(df, value_col)
            .withColumn("_is_object", is_json_object(value_col, F.col("_parsed"))))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Feed messages with the parsed post (``_parsed``) and the ``_is_object`` flag."""
    return _with_parsed(feed)


def posts_of(parsed: DataFrame, keep: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Flat posts from a parsed feed (see ``parse_feed``)."""
    cols = post_columns(F.col("_parsed"))
    return (parsed.filter("_is_object")
            .select("msg_id", *[cols[c].alias(c) for c in POST_COLUMNS[1:]],
                    *[F.col(k) for k in keep]))


def flagged_feed(feed: DataFrame) -> DataFrame:
    """Every message with its post columns, or else with its ``value`` and a ``reason``."""
    cols = post_columns(F.col("_parsed"))
    ok = F.col("_is_object")
    return parse_feed(feed).select("msg_id", *[F.when(ok, cols[c]).alias(c) for c in POST_COLUMNS[1:]],
                                   F.when(~ok, F.col("value")).alias("value"), F.when(~ok, "not_json").alias("reason"))


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """Unusable messages of a parsed feed, with the first reason that applies."""
    p = F.col("_parsed")
    reason = (F.when(~F.col("_is_object"), "not_json")
               .when(member(p, "id", "bigint").isNull(), "no_id")
               .when(~has_user(p), "no_user")
               .when(member(p, "user.location").isNull(), "no_location"))
    return (parsed.select("msg_id", reason.alias("reason"), "value")
                  .filter(F.col("reason").isNotNull()))


def decode_feed(feed: DataFrame, keep: tuple[str, ...] = ("received_at",)) -> Decoded:
    """Decode feed messages into flat posts; values that are not one JSON object are rejects.

    ``keep`` names input columns carried along (``received_at`` by default,
    which the first/latest-message queries order by).
    """
    parsed = parse_feed(feed)
    rejects = (parsed.filter(~F.col("_is_object"))
               .select("msg_id", "value", F.lit("not_json").alias("reason")))
    return Decoded(posts_of(parsed, keep), rejects)


def json_decode(feed: DataFrame) -> Decoded:
    """Decoded posts with exactly the post columns, plus the rejects."""
    decoded = decode_feed(feed, keep=())
    return Decoded(decoded.rows.select(*POST_COLUMNS), decoded.rejects)


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Messages that are not usable posts, with the first reason that applies."""
    return quarantine_of(parse_feed(feed))


def message_decode(records: DataFrame) -> DataFrame:
    """Topic records with the key as a signed post id and the value as text."""
    return records.select(
        codecs.long_from_bytes("key").alias("post_id"),
        codecs.utf8_text("value").alias("value"),
        "topic", "partition", "offset", "timestamp")


def value_is_json(value_text) -> F.Column:
    """Topic values starting with { after white space carry post JSON."""
    return F.coalesce(value_text.rlike(r"^[ \t\n\x0B\f\r]*\{"), F.lit(False))


def flagged_lines(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every ``id,lang,location,followers`` line decoded, or else with its ``value`` and a ``reason``.

    The location may hold commas.  Null lines, lines with fewer than three commas and those
    with an unreadable id have a reason.
    """
    f = lines.lossless_fields(F.col(value_col))
    staged = df.select(*keep, F.col(value_col).alias("value"), f["matched"].alias("_matched"),
                       *[f[c].alias(c) for c in ["id", "lang", "location", "followers"]])
    reason = (F.when(F.col("value").isNull(), "no_text").when(~F.col("_matched"), "too_few_fields")
              .when(F.col("id").isNull(), "bad_id"))
    return staged.select(*keep, "id", "lang", "location", "followers",
                         F.when(reason.isNotNull(), F.col("value")).alias("value"), reason.alias("reason"))


def decode_lines_lossless(df: DataFrame, value_col: str = "value",
                          keep: tuple[str, ...] = ()) -> Decoded:
    """The lines of ``flagged_lines`` that can be read, and the rejects."""
    flagged = flagged_lines(df, value_col, keep)
    return Decoded(flagged.filter("reason is null").select(*keep, "id", "lang", "location", "followers"),
                   flagged.filter("reason is not null").select(*keep, "value", "reason"))


def decode_lines_positional(df: DataFrame, value_col: str = "value",
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Read lines by position into id, language, state, country and followers."""
    f = lines.positional_fields(F.col(value_col))
    return df.select(*keep, *[f[c].alias(c) for c in
                              ["id", "language", "state", "country", "followers"]])


def decode_texts(df: DataFrame, text: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Post JSON and delimited lines, told apart by ``is_json``, as id, lang, location and followers.

    ``reason`` is null where a text decodes.
    """
    staged = with_parsed_post(df.withColumn("_json", F.when(F.col("is_json"), F.col(text))), "_json")
    ok = is_json_object(text, F.col("_parsed"))
    jcols = post_columns(F.col("_parsed"))
    lcols = lines.lossless_fields(F.col(text))
    is_json = F.col("is_json")
    both = {c: F.when(is_json, F.when(ok, jcols[c])).otherwise(lcols[c]) for c in ["id", "lang", "location", "followers"]}
    reason = (F.when(F.col(text).isNull(), "no_text").when(is_json, F.when(~ok, "not_json"))
              .when(~lcols["matched"], "too_few_fields").when(lcols["id"].isNull(), "no_id"))
    return staged.select(*keep, text, "is_json", *[both[c].alias(c) for c in both], reason.alias("reason"))


def classify_topic_records(records: DataFrame,
                           keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode every topic record; ``reason`` is null for accepted records.

    Values starting with { (after white space) are post JSON; any other value
    is a delimited line.  A record is accepted when it decodes with a
    non-null id, lang and location.  Where a value is not valid UTF-8, ``value_text`` is
    null and ``value_bytes`` holds it; else that is null.
    """
    text = F.col("value_text")
    staged = records.withColumn("value_text", codecs.utf8_text("value")).withColumn("is_json", value_is_json(text))
    staged = staged.withColumn("value_bytes", F.when(text.isNull(), F.col("value")))
    decoded = decode_texts(staged, "value_text", (*keep, "value_bytes"))
    reason = (F.when(F.col("value_bytes").isNotNull(), "not_utf8").when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("lang").isNull(), "no_lang")
               .when(F.col("location").isNull(), "no_location"))
    return decoded.withColumn("reason", reason)


def decode_topic_posts(records: DataFrame,
                       keep: tuple[str, ...] = ("partition", "offset")) -> Decoded:
    """Accepted topic posts (id, lang, location) and the rejects with their reason."""
    flagged = classify_topic_records(records, keep)
    rows = flagged.filter(F.col("reason").isNull()).select(*keep, "id", "lang", "location")
    rejects = flagged.filter(F.col("reason").isNotNull()).select(
        *keep, F.col("value_text").alias("value"), "value_bytes", "reason")
    return Decoded(rows, rejects)
