"""The keyed post table in its cell form: row keys, cells, scans and history.

A wide-column table stores one cell per (row key, family, qualifier,
version).  Scans keep the newest version of each cell.  Every operator here
is one aggregation or window keyed by the row key, so a scan costs a single
exchange and partial aggregation runs before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.functions import codecs, lines
from feedlane.operators.decode import Decoded
from feedlane.schemas import KEYED_FAMILY, KEYED_QUALIFIERS


def flagged_row_keys(posts: DataFrame) -> DataFrame:
    """``posts`` with ``row_key``, or else a ``reason``: no user, lang or location."""
    has_user = F.col("user_id").isNotNull() if "user_id" in posts.columns else F.lit(True)
    reason = (F.when(~has_user, "no_user")
               .when(F.col("lang").isNull(), "no_lang")
               .when(F.col("location").isNull(), "no_location"))
    key = lines.row_key(F.col("id"), F.col("lang"), F.col("location"))
    return posts.withColumn("reason", reason).withColumn("row_key", F.when(F.col("reason").isNull(), key))


def with_row_key(posts: DataFrame) -> Decoded:
    """Add ``row_key``; posts without a lang, a location or a user are rejects."""
    flagged = flagged_row_keys(posts)
    return Decoded(flagged.filter("reason is null").drop("reason"),
                   flagged.filter("reason is not null").drop("row_key"))


def cells_encode(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One cell per qualifier: the id as 8 big-endian bytes, text as UTF-8."""
    cells = F.array(
        F.struct(F.lit("id").alias("qualifier"), codecs.long_to_bytes("id").alias("value")),
        F.struct(F.lit("lang").alias("qualifier"), codecs.utf8_bytes("lang").alias("value")),
        F.struct(F.lit("location").alias("qualifier"), codecs.utf8_bytes("location").alias("value")),
    )
    return (rows.select(*keep, "row_key", F.inline(cells))
                .select(*keep, "row_key", F.lit(KEYED_FAMILY).alias("family"),
                        "qualifier", "value"))


def newest_cells(cells: DataFrame) -> DataFrame:
    """The value and version of the newest version of each cell."""
    return (cells.groupBy("row_key", "family", "qualifier")
                 .agg(F.max_by("value", "version").alias("value"),
                      F.max("version").alias("version")))


def cells_decode(cells: DataFrame, family: str = KEYED_FAMILY) -> DataFrame:
    """Typed rows from the newest id, lang and location cells of each row key.

    A single aggregation on ``row_key`` picks the newest version of each of
    the three qualifiers, so the scan shuffles once.
    """
    picked = cells.filter((F.col("family") == family)
                          & F.col("qualifier").isin(*KEYED_QUALIFIERS))

    def newest(q):
        return F.max_by(F.when(F.col("qualifier") == q, F.col("value")),
                        F.when(F.col("qualifier") == q, F.col("version")))
    rows = picked.groupBy("row_key").agg(*[newest(q).alias(q) for q in KEYED_QUALIFIERS])
    return rows.select("row_key", codecs.long_from_bytes("id").alias("id"),
                       codecs.utf8_text("lang").alias("lang"),
                       codecs.utf8_text("location").alias("location"))


def cell_version_history(cells: DataFrame) -> DataFrame:
    """Every stored version, numbered from newest (age 1) to oldest."""
    cell = Window.partitionBy("row_key", "family", "qualifier")
    return cells.select(
        "row_key", "family", "qualifier", "version",
        codecs.upper_hex("value").alias("value_hex"),
        F.row_number().over(cell.orderBy(F.col("version").desc())).alias("age"),
        F.count(F.lit(1)).over(cell).cast("int").alias("versions"))


def id_location_variants(rows: DataFrame) -> DataFrame:
    """Post ids stored under two or more row keys, with their distinct locations."""
    per_key = rows.filter(F.col("id").isNotNull()).select("id", "row_key", "location")
    return (per_key.groupBy("id")
            .agg(F.count(F.lit(1)).alias("row_keys"),
                 F.array_sort(F.collect_set("location")).alias("locations"))
            .filter(F.col("row_keys") >= 2))


def first_row_per_id(rows: DataFrame) -> DataFrame:
    """Per post id, the lang and location of its first row key in binary order."""
    return (rows.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min_by(F.struct("lang", "location"), "row_key").alias("first"),
                 F.count(F.lit(1)).alias("row_keys"))
            .select("id", "first.lang", "first.location", "row_keys"))


#: A row key's id in plain decimal, its lang up to the next dot, and its location.
ROW_KEY = r"(?s)^rowkey\.(0|-?[1-9][0-9]*)\.([^.]*)\.(.*)\.\z"


def checked_rows(cells: DataFrame, family: str = KEYED_FAMILY) -> DataFrame:
    """Per row key its newest cells beside the values that the key gives; id is null if the key cannot be read."""
    own = cells.filter(F.col("family") == family)
    newest = {q: F.max_by(F.when(F.col("qualifier") == q, F.col("value")), F.when(F.col("qualifier") == q, F.col("version")))
              for q in KEYED_QUALIFIERS}
    rows = own.groupBy("row_key").agg(F.max("version").alias("version"), *(c.alias(f"cell_{q}") for q, c in newest.items()))
    part = lambda i: F.when(F.col("row_key").rlike(ROW_KEY), F.regexp_extract("row_key", ROW_KEY, i))
    return rows.withColumns({"id": part(1).try_cast("bigint"), "lang": part(2), "location": part(3)})


def wrong_cells(checked: DataFrame) -> DataFrame:
    """The rows with missing or damaged cells, and which these are."""
    right = {"id": codecs.long_to_bytes("id"), "lang": codecs.utf8_bytes("lang"), "location": codecs.utf8_bytes("location")}
    cell = {q: F.col(f"cell_{q}") for q in right}
    missing = F.array_compact(F.array(*(F.when(cell[q].isNull(), q) for q in right)))
    damaged = F.array_compact(F.array(*(F.when(cell[q] != right[q], q) for q in right)))
    return checked.withColumns({"missing": missing, "damaged": damaged}).filter((F.size("missing") > 0) | (F.size("damaged") > 0))


def restored_cells(wrong: DataFrame) -> DataFrame:
    """The right cells in place of missing and damaged ones, as newest versions."""
    cells = cells_encode(wrong, keep=("version", "missing", "damaged"))
    return (cells.filter(F.array_contains(F.concat("missing", "damaged"), F.col("qualifier")))
            .select("row_key", "family", "qualifier", "value", (F.col("version") + 1).alias("version")))
