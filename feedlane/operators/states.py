"""US states named in users' locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlane.functions import text as T
from feedlane.operators import filters
from feedlane.operators.posts import first_message

# Postal codes and names of the 50 states and the District of Columbia.
STATES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia", "HI": "Hawaii",
    "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana",
    "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi",
    "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey",
    "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina", "SD": "South Dakota",
    "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont", "VA": "Virginia", "WA": "Washington",
    "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}


def state_of(location: Column) -> Column:
    """The postal code of the last part between commas that names a state; null if none does."""
    codes = {code.lower(): code for code in STATES} | {name.lower(): code for code, name in STATES.items()}
    by_name = F.create_map(*(F.lit(x) for pair in codes.items() for x in pair))
    parts = F.transform(F.split(location, ","), lambda p: F.lower(F.regexp_replace(p, f"^{T.SPACE}+|{T.SPACE}+\\z", "")))
    return F.try_element_at(F.filter(F.transform(parts, lambda p: F.try_element_at(by_name, p)), lambda c: c.isNotNull()), F.lit(-1))


def tracked_share_by_state(decoded: DataFrame, track: str = filters.DEFAULT_TRACK, needle: str = filters.DEFAULT_NEEDLE) -> DataFrame:
    """Per state the posts from there, how many are on the tracked subject, and by how many authors."""
    first = filters.location_filter(first_message(decoded, ["text", "location", "user_id"]), needle)
    tracked = filters.keyword_match(first, track)
    named = first.select(state_of(F.col("location")).alias("state"), tracked.alias("on"), "user_id")
    counts = named.groupBy("state").agg(F.count(F.lit(1)).alias("posts"), F.count_if("on").alias("tracked"),
                                        F.countDistinct(F.when(F.col("on"), F.col("user_id"))).alias("authors"))
    return counts.withColumn("share", F.col("tracked").cast("double") / F.col("posts"))
