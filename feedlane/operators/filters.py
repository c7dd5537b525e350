"""Keyword, location and bounding-box filters over decoded posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlane.functions import text as T

# The subject the feed tracks: (#covid and vaccine) or (#covid19 and vaccine).
DEFAULT_TRACK = "#covid vaccine,#covid19 vaccine"
DEFAULT_NEEDLE = "USA"
# The feed's bounding box in degrees: west, south, east, north.
FEED_BOX = (-161.75583, 19.50139, -68.01197, 64.85694)


def keyword_match(df: DataFrame, track: str = DEFAULT_TRACK) -> Column:
    return T.matches_track(F.col("text"), track)


def keyword_filter(df: DataFrame, track: str = DEFAULT_TRACK) -> DataFrame:
    """Keep posts whose text matches any phrase of the track list."""
    return df.filter(keyword_match(df, track))


def location_match(needle: str = DEFAULT_NEEDLE) -> Column:
    """Case-sensitive substring test on the user location; null fails."""
    return F.coalesce(F.col("location").contains(needle), F.lit(False))


def location_filter(df: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    return df.filter(location_match(needle))


def box_match(west: float, south: float, east: float, north: float) -> Column:
    """Inclusive bounds, comparing the 32-bit coordinates as doubles."""
    lon = F.col("lon").cast("double")
    lat = F.col("lat").cast("double")
    return F.coalesce(lon.between(west, east) & lat.between(south, north), F.lit(False))


def bbox_filter(df: DataFrame, west: float = FEED_BOX[0], south: float = FEED_BOX[1],
                east: float = FEED_BOX[2], north: float = FEED_BOX[3]) -> DataFrame:
    """Keep posts whose point lies inside the box; posts without a point fail."""
    return df.filter(box_match(west, south, east, north))
