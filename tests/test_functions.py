"""Edge cases of the decoders, filters and codecs on small invented rows."""

from __future__ import annotations

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlane.functions import codecs, lines
from feedlane.functions import text as T
from feedlane.operators import decode, filters, keyed
from feedlane.schemas import FEED_MESSAGES


def feed(spark, values):
    rows = [(i, None, "feed-0.jsonl", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_MESSAGES)


# A made-up post for the tests; the user and text are invented.
POST = ('{"id":1400000000000000001,"text":"#Covid vaccine clinic opens","lang":"en",'
        '"user":{"id":7,"name":"A B","screen_name":"ab","location":"Utah, USA","followers_count":120},'
        '"coordinates":{"type":"Point","coordinates":[-111.5,40.25]},'
        '"created_at":"Tue Jan 02 03:04:05 +0000 2024","extra":{"x":[1,2]}}')


def test_json_decode_defaults_and_rejects(spark):
    values = [POST, '{"id":2,"user":{"location":"USA"}}', '{"limit":{"track":3}}', '{"id":6,',
              "7,en,USA,3", "", " ", "null", "{}", "[]", "﻿{\"id\":1}", '{"id":8,"user":null}',
              '  {"id":9}\n', '{"id":10} trailing']
    out = decode.json_decode(feed(spark, values))
    rows = {r.msg_id: r for r in out.rows.collect()}
    rejected = {r.msg_id for r in out.rejects.collect()}
    assert rejected == {3, 4, 5, 6, 7, 9, 10, 13}
    first = rows[0]
    assert first.id == 1400000000000000001  # above 2**53: no trip through a double
    assert (first.user_id, first.location, first.followers) == (7, "Utah, USA", 120)
    assert (first.lon, first.lat) == (-111.5, 40.25)
    assert (rows[1].id, rows[1].lang, rows[1].user_id, rows[1].followers) == (2, None, 0, 0)
    assert rows[2].id == 0 and rows[2].user_id is None
    assert rows[8].id == 0
    assert rows[11].user_id is None and rows[11].followers is None
    assert rows[12].id == 9


@pytest.mark.parametrize("value,expected", [
    ('{"id":10} {"id":11}', None), ('{"id":10}}', None), ("{'id':1}", None), ('{"id":1},{"id":2}', None), ('{"id":1}],[0', None),
    ('{"id":1},0] x', None), ('{"id":1,}', None), ('{"a":"\t"}', None), ("\x0b{}", None), (None, None),
    ('{"id":"5"}', (5, None, None)), ('{"id":1,"user":"x"}', (1, None, None)), ('{"id":1,"coordinates":[]}', (1, None, None)),
    ('{"id":1,"user":{"id":"7"},"coordinates":{"coordinates":[1]}}', (1, 7, 1.0)), ('{"id":99999999999999999999}', (0, None, None)),
    ('{"id":1,"id":2}', (2, None, None)), ('{"id":9223372036854775807}', (9223372036854775807, None, None)),
])
def test_exactly_one_json_object(spark, value, expected):
    out = decode.json_decode(feed(spark, [value]))
    assert [(r.id, r.user_id, r.lon) for r in out.rows.collect()] == ([expected] if expected else [])
    assert out.rejects.count() == (expected is None)


def test_values_that_are_not_utf8(spark):
    records = spark.createDataFrame([(0, 1, bytearray(b"1,en,\xff,2")), (0, 2, bytearray(b"1,en,USA,2"))], "partition int, offset long, value binary")
    out = decode.decode_topic_posts(records)
    assert [r.offset for r in out.rows.collect()] == [2]
    assert [(r.value, bytes(r.value_bytes), r.reason) for r in out.rejects.collect()] == [(None, b"1,en,\xff,2", "not_utf8")]


def test_quarantine_reasons(spark):
    values = ['{"id":6,', '{"delete":{"status":{"id":5}}}', '{"id":1}', '{"id":2,"user":{}}', POST]
    got = {r.msg_id: r.reason for r in decode.feed_quarantine(feed(spark, values)).collect()}
    assert got == {0: "not_json", 1: "no_id", 2: "no_user", 3: "no_location"}


@pytest.mark.parametrize("text,kept", [
    ("#Covid vaccine clinic opens", True),
    ("VACCINE news, #covid19!", True),
    ("#COVID19 #vaccine", True),
    ("covid vaccine without a tag", False),
    ("#Covid vaccines plural", False),
    (None, False),
])
def test_keyword_cases(spark, text, kept):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.filter(T.matches_track(F.col("text"), filters.DEFAULT_TRACK)).count() == int(kept)


def test_location_is_case_sensitive_substring(spark):
    df = spark.createDataFrame([("Utah, USA",), ("BUSAN",), ("Utah, usa",), (None,), ("fUSA",)],
                               "location string")
    assert sorted(r.location for r in filters.location_filter(df).collect()) == \
        ["BUSAN", "Utah, USA", "fUSA"]


# Made-up delimited lines covering commas, padding, emoji and quotes in locations.
LINE_CASES = [
    ("11,en,Utah, USA,120", ["Utah", " USA", 120], ["Utah, USA", 120]),
    ("12,en,USA,35", ["USA", "35", None], ["USA", 35]),
    ("13,en,Provo, UT, USA,9", ["Provo", " UT", None], ["Provo, UT, USA", 9]),
    ("14,und, USA,8", [" USA", "8", None], [" USA", 8]),
    ("16,es,Idaho, USA ,4", ["Idaho", " USA ", 4], ["Idaho, USA ", 4]),
    ("17,en,USA \U0001F335,2", ["USA \U0001F335", "2", None], ["USA \U0001F335", 2]),
    ('18,en,"Utah, USA,5', ['"Utah', " USA", 5], ['"Utah, USA', 5]),
    ("19,en,, USA,5", ["", " USA", 5], [", USA", 5]),
]


@pytest.mark.parametrize("line,positional,lossless", LINE_CASES)
def test_line_readers(spark, line, positional, lossless):
    df = spark.createDataFrame([(line,)], "value string")
    p = decode.decode_lines_positional(df).first()
    assert [p.state, p.country, p.followers] == positional
    r = decode.decode_lines_lossless(df).rows.first()
    assert [r.location, r.followers] == lossless


def test_lossless_rejects_and_nulls(spark):
    df = spark.createDataFrame([("1,en,USA",), ("x,en,USA,3",), ("5,null,null,7",),
                                ("6,en,Stone,\nUSA,9",)], "value string")
    out = decode.decode_lines_lossless(df)
    assert sorted(r.reason for r in out.rejects.collect()) == ["bad_id", "too_few_fields"]
    rows = {r.id: r for r in out.rows.collect()}
    assert rows[5].lang is None and rows[5].location is None
    assert rows[6].location == "Stone,\nUSA"


def test_line_encode_round_trip(spark):
    df = spark.createDataFrame(
        [(1400000000000000001, "en", "Provo, UT, USA", 9), (2, None, None, 0), (3, "es", "a\r\nb", 5)],
        "id bigint, lang string, location string, followers int")
    enc = df.select(lines.encode_line(F.col("id"), F.col("lang"), F.col("location"),
                                      F.col("followers")).alias("value"))
    assert [r.value for r in enc.collect()] == [
        "1400000000000000001,en,Provo, UT, USA,9", "2,null,null,0", "3,es,a  b,5"]
    back = {r.id: r for r in decode.decode_lines_lossless(enc).rows.collect()}
    assert (back[1400000000000000001].location, back[1400000000000000001].followers) == \
        ("Provo, UT, USA", 9)
    assert back[2].lang is None and back[2].location is None


def test_long_bytes_round_trip(spark):
    ids = [21, -2, 1400000000000000001, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    out = df.select("id", codecs.long_to_hex("id").alias("h"),
                    codecs.long_from_bytes(codecs.long_to_bytes("id")).alias("back")).collect()
    for r in out:
        assert r.back == r.id
        assert bytes.fromhex(r.h) == struct.pack(">q", r.id)
    assert out[0].h == "0000000000000015"
    short = spark.createDataFrame([(b"\x00\x00\x00\x15",)], "k binary")
    assert short.select(codecs.long_from_bytes("k").alias("v")).first().v is None


def test_cells_round_trip(spark):
    posts = spark.createDataFrame(
        [(21, "en", "Utah, USA"), (21, "en", "Idaho, USA"), (22, None, "USA"), (23, "de", "Bär")],
        "id bigint, lang string, location string")
    rows = keyed.with_row_key(posts)
    assert rows.rejects.count() == 1
    cells = keyed.cells_encode(rows.rows).withColumn("version", F.lit(1).cast("bigint"))
    decoded = keyed.cells_decode(cells).orderBy("row_key").collect()
    assert [(r.row_key, r.id, r.lang, r.location) for r in decoded] == [
        ("rowkey.21.en.Idaho, USA.", 21, "en", "Idaho, USA"),
        ("rowkey.21.en.Utah, USA.", 21, "en", "Utah, USA"),
        ("rowkey.23.de.Bär.", 23, "de", "Bär")]
    first = keyed.first_row_per_id(keyed.cells_decode(cells)).filter("id = 21").first()
    assert (first.location, first.row_keys) == ("Idaho, USA", 2)


def java_float_text(x: float) -> str:
    """Float.toString: shortest repr, E notation below 1e-3 or from 1e7."""
    f = np.float32(x)
    if f == 0:
        return "0.0" if not np.signbit(f) else "-0.0"
    a = abs(float(f))
    if 1e-3 <= a < 1e7:
        s = np.format_float_positional(f, unique=True, trim="-")
        return s if "." in s else s + ".0"
    s = np.format_float_scientific(f, unique=True, trim="-", exp_digits=1)
    mant, exp = s.split("e")
    if "." not in mant:
        mant += ".0"
    return f"{mant}E{int(exp)}"


def test_point_format_matches_float_text(spark, smallest):
    from feedlane.plans.feed import point_format
    from feedlane.plans.common import decoded_feed
    got = {r.msg_id: r.point for r in point_format(spark, smallest).collect()}
    for r in decoded_feed(spark, smallest).filter("id <> 0").collect():
        want = "" if r.lon is None else (
            f"{{coordinates:[ longitude: {java_float_text(r.lon)}, latitude: {java_float_text(r.lat)}]}}")
        assert got[r.msg_id] == want
    df = spark.createDataFrame([(0.0001, 123.5), (12345678.0, -0.5)], "lon float, lat float")
    df = df.select(F.col("lon").cast("string").alias("a"), F.col("lat").cast("string").alias("b"))
    assert [tuple(r) for r in df.collect()] == [("1.0E-4", "123.5"), ("1.2345678E7", "-0.5")]
