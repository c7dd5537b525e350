"""Fixed schemas of every input and stored table.

Schemas are declared, never inferred, so a stream or a file read cannot drift
when a file with unusual content lands.
"""

from pyspark.sql import types as T

FEED_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Columns of Spark's Kafka source; the topic log on files uses the same ones.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ARCHIVE_LINES = T.StructType([
    T.StructField("dir_name", T.StringType()),
    T.StructField("part_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

KEYED_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version", T.LongType()),
])

DELIVERY_ACKS = T.StructType([
    T.StructField("send_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("acked_at", T.TimestampType()),
])

TRACK_PHRASES = T.StructType([
    T.StructField("phrase_id", T.IntegerType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

GEO_BOXES = T.StructType([
    T.StructField("box_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "feed_messages": FEED_MESSAGES,
    "topic_records": TOPIC_RECORDS,
    "archive_lines": ARCHIVE_LINES,
    "keyed_cells": KEYED_CELLS,
    "delivery_acks": DELIVERY_ACKS,
    "track_phrases": TRACK_PHRASES,
    "geo_boxes": GEO_BOXES,
}

# Flat, typed post row produced by decoding: the columns every decoder returns.
POST_COLUMNS = [
    "msg_id", "id", "text", "lang", "user_id", "user_name", "screen_name",
    "location", "followers", "lon", "lat", "created_at",
]

KEYED_FAMILY = "twitter"
KEYED_QUALIFIERS = ["id", "lang", "location"]
