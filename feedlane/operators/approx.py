"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import text as T
from feedlane.session import checkpoint_root


def distinct_users_approx(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct authors per UTC receipt day with HyperLogLog++ (1% standard error)."""
    authored = decoded.filter((F.col("id") != 0) & F.col("user_id").isNotNull())
    return (authored.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users")))


def follower_quantiles_approx(profiles: DataFrame, qs=(0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Follower-count quantiles with a rank error of at most n / accuracy."""
    known = profiles.filter(F.col("followers").isNotNull())
    est = known.agg(F.percentile_approx("followers", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "followers")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("followers").cast("int").alias("followers"))


def _misra_gries(k: int):
    """Per-partition frequent-items summary with at most ``k`` counters.

    Each Arrow batch is counted, added to the counters, and when more than
    ``k`` counters exist every counter is lowered by the (k+1)-th largest
    and non-positive ones are dropped.  A counter undercounts its item by at
    most n/(k+1) for the partition's n items.  The last row carries n.
    """
    def run(batches):
        counters: dict[str, int] = {}
        n = 0
        for pdf in batches:
            n += len(pdf)
            for item, c in pdf["item"].value_counts().items():
                counters[item] = counters.get(item, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {h: c - cut for h, c in counters.items() if c > cut}
        rows = {"item": list(counters) + [None],
                "count": list(counters.values()) + [0],
                "n": [0] * len(counters) + [n]}
        yield pd.DataFrame(rows)
    return run


def frequent_items(items: DataFrame, support: float, error: float) -> DataFrame:
    """Items with frequency above ``support`` (of all items) and estimated counts.

    One pass with bounded memory: each partition keeps a Misra-Gries summary
    of k = ceil(1/error) counters; summaries add up across partitions with
    a total undercount of at most N/(k+1) <= error*N.  Items are reported
    when their estimate clears ``support - error``, and the estimate is
    centred by half the bound, so reported counts lie within error*N of the
    truth, every item above ``support`` is reported and none below
    ``support - 2*error`` is.  The total N is one number read on the driver;
    the small summaries (at most k rows per partition) are checkpointed
    before that read, so the items are scanned once.
    """
    checkpoint_root(items.sparkSession)
    k = int(1 / error) + 1
    summary = items.select(F.col(items.columns[0]).alias("item")).mapInPandas(
        _misra_gries(k), "item string, count long, n long").checkpoint()
    total = summary.agg(F.sum("n")).first()[0] or 0
    bound = total / (k + 1)
    merged = (summary.filter(F.col("item").isNotNull())
              .groupBy("item").agg(F.sum("count").alias("count")))
    found = (merged.filter(F.col("count") >= (support - error) * total)
             .select("item", (F.col("count") + F.lit(bound / 2)).alias("estimate")))
    return found


def top_hashtags_approx(decoded: DataFrame, support: float = 0.0075,
                        error: float = 0.0005) -> DataFrame:
    """Frequent hashtags over messages (each message counts a hashtag once)."""
    tags = (decoded.filter(F.col("id") != 0)
            .select(F.explode(T.hashtags("text")).alias("hashtag")))
    found = frequent_items(tags, support, error)
    return found.select(F.col("item").alias("hashtag"), F.col("estimate").alias("messages"))
