"""Decoding of raw post JSON into flat, typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A message is one JSON object: optional JSON white space, then {.
OBJECT_START = r"^[ \t\r\n]*\{"


def parse_message(value: Column | str) -> Column:
    """A message as the first element of a VARIANT array whose second one is the message's hash.

    The parser stops after one value, whatever follows it; only a message that is one value
    leaves its hash in second place (see ``is_json_object``).  Null where the array is no JSON.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), F.xxhash64(c).cast("string"), F.lit("]")))


def with_parsed_post(df: DataFrame, value: str, out: str = "_parsed") -> DataFrame:
    """Add the parsed message as column ``out``, parsing each message once.

    The parse is materialised by a one-element generator: filters on the
    parsed fields cannot be pushed below it, so the optimizer never copies
    the JSON parse into a filter (which would parse every message again).
    """
    one = F.array(F.struct(parse_message(value).alias(out)))
    return df.select("*", F.inline(one))


def is_json_object(value: Column | str, parsed: Column) -> Column:
    """True when the message is exactly one well-formed JSON object."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c.rlike(OBJECT_START) & (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(c)), F.lit(False))


def member(parsed: Column, path: str, type_name: str = "string") -> Column:
    """A member of a parsed message, such as user.name; null when absent, null or of no fitting type."""
    return F.try_variant_get(parsed, f"$[0].{path}", type_name)


def has_user(parsed: Column) -> Column:
    """True when the message's user is an object."""
    return member(parsed, "user", "struct<id variant>").isNotNull()


def post_columns(parsed: Column) -> dict[str, Column]:
    """Flat post columns with the binding's defaults.

    Missing numbers are 0; missing strings are null; a missing or null user
    leaves every user column null, the follower count included.  Numbers may stand in
    quotes.  A member of another type than expected counts as missing.
    """
    def number(path: str, type_name: str) -> Column:
        return F.coalesce(member(parsed, path, type_name), F.lit(0).cast(type_name))
    return {
        "id": number("id", "bigint"),
        "text": member(parsed, "text"),
        "lang": member(parsed, "lang"),
        "user_id": F.when(has_user(parsed), number("user.id", "bigint")),
        "user_name": member(parsed, "user.name"),
        "screen_name": member(parsed, "user.screen_name"),
        "location": member(parsed, "user.location"),
        "followers": F.when(has_user(parsed), number("user.followers_count", "int")),
        "lon": member(parsed, "coordinates.coordinates[0]", "double").cast("float"),
        "lat": member(parsed, "coordinates.coordinates[1]", "double").cast("float"),
        "created_at": member(parsed, "created_at"),
    }


CREATED_AT = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} "
              r"[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z")


def created_at_ts(created_at: Column | str) -> Column:
    """Read ``Tue Mar 05 03:04:05 +0000 2024`` as a UTC timestamp; null when unreadable."""
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    # Spark reads no day names, so the whole text is checked before that part is cut off.
    return F.when(c.rlike(CREATED_AT),
                  F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy")))


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def interval_end_ms(ts: Column | str, interval_ms: int) -> Column:
    """End of the fixed, epoch-aligned interval holding a timestamp, in epoch ms."""
    ms = epoch_ms(ts)
    return ms - F.pmod(ms, F.lit(interval_ms).cast("bigint")) + F.lit(interval_ms).cast("bigint")
