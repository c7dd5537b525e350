"""The delimited line ``id,lang,location,followers`` and its readers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two leading fields, one trailing field, the rest is the location.
LOSSLESS_PATTERN = r"(?s)^([^,]*),([^,]*),(.*),([^,]*)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def encode_line(id_col: Column, lang: Column, location: Column,
                followers: Column) -> Column:
    """Unquoted ``id,lang,location,followers``; nulls print as ``null``.

    CR and LF in the location become spaces so one post stays one line.
    """
    def text(c):
        return F.coalesce(c.cast("string"), F.lit("null"))
    return F.concat(text(id_col), F.lit(","), text(lang), F.lit(","),
                    text(F.translate(location, "\r\n", "  ")), F.lit(","),
                    text(followers))


def strict_int(text: Column, type_name: str) -> Column:
    """Parse an optional sign and decimal digits; null when not that or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def split_fields(value: Column) -> Column:
    """Every comma separates a field; nothing is trimmed."""
    return F.split(value, ",", -1)


def positional_fields(value: Column) -> dict[str, Column]:
    """Read a line by position as the external table does."""
    f = split_fields(value)
    f4 = F.get(f, 4)
    return {
        "id": F.get(f, 0),
        "language": F.get(f, 1),
        "state": F.get(f, 2),
        "country": F.get(f, 3),
        "followers": strict_int(f4, "int"),
    }


def lossless_fields(value: Column) -> dict[str, Column]:
    """Invert ``encode_line``; ``matched`` is false when there are fewer than three commas."""
    def group(i):
        return F.regexp_extract(value, LOSSLESS_PATTERN, i)
    matched = F.coalesce(value.rlike(LOSSLESS_PATTERN), F.lit(False))

    def null_word(c):
        return F.when(c != "null", c)
    return {
        "matched": matched,
        "id": F.when(matched, strict_int(group(1), "bigint")),
        "lang": F.when(matched, null_word(group(2))),
        "location": F.when(matched, null_word(group(3))),
        "followers": F.when(matched, strict_int(group(4), "int")),
    }


def line_tokens(value: Column) -> Column:
    """Comma-separated tokens with empty ones removed."""
    return F.filter(split_fields(value), lambda t: t != "")


def row_key(id_col: Column, lang: Column, location: Column) -> Column:
    """``rowkey.<id>.<lang>.<location>.``; null when a part is null."""
    return F.concat(F.lit("rowkey."), id_col.cast("string"), F.lit("."), lang,
                    F.lit("."), location, F.lit("."))
