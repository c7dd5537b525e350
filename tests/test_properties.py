"""Round-trip and invariance laws checked on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlane.functions import lines
from feedlane.operators import decode, keyed, posts
from feedlane.plans.common import decoded_feed

FAST = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])
ids = st.integers(min_value=-(2**63), max_value=2**63 - 1)
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@FAST
@given(st.lists(st.tuples(
    ids,
    texts.filter(lambda s: "," not in s and s != "null"),
    texts.filter(lambda s: "\r" not in s and "\n" not in s and s != "null"),
    st.integers(min_value=-(2**31), max_value=2**31 - 1)), min_size=1, max_size=30))
def test_lossless_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, lang string, location string, followers int")
    enc = df.select(lines.encode_line(F.col("id"), F.col("lang"), F.col("location"),
                                      F.col("followers")).alias("value"))
    back = decode.decode_lines_lossless(enc).rows
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@FAST
@given(st.lists(st.tuples(ids, texts, texts), min_size=1, max_size=30,
                unique_by=lambda r: f"rowkey.{r[0]}.{r[1]}.{r[2]}."))
def test_cells_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, lang string, location string")
    cells = keyed.cells_encode(keyed.with_row_key(df).rows).withColumn("version", F.lit(7).cast("bigint"))
    back = keyed.cells_decode(cells).select("id", "lang", "location")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@FAST
@given(st.integers(min_value=1, max_value=13))
def test_first_message_ignores_partitioning(spark, smallest, parts):
    decoded = decoded_feed(spark, smallest)
    base = sorted(map(tuple, posts.first_per_id(decoded).collect()))
    shuffled = decoded.repartition(parts, F.rand(parts))
    assert sorted(map(tuple, posts.first_per_id(shuffled).collect())) == base
