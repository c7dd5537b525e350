"""Byte and text codecs for topic keys and keyed-table cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_from_bytes(col: Column | str) -> Column:
    """Read 8 bytes as a big-endian two's-complement long; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.octet_length(c) == 8,
                  F.conv(F.hex(c), 16, -10).cast("bigint"))


def long_to_hex(col: Column | str) -> Column:
    """A long as 16 upper-case hex digits (8 bytes, big-endian, signed)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(F.hex(c), 16, "0")


def long_to_bytes(col: Column | str) -> Column:
    """A long as 8 bytes, big-endian two's complement."""
    return F.unhex(long_to_hex(col))


def utf8_bytes(col: Column | str) -> Column:
    """The UTF-8 bytes of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.encode(c, "UTF-8")


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8 text; null where they are not valid UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_validate_utf8(c.cast("string"))


def upper_hex(col: Column | str) -> Column:
    """Binary shown as upper-case hex."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hex(c)
