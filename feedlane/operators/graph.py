"""The @-mention graph between authors: connected components and rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions import text as T
from feedlane.operators.posts import latest_user_profile
from feedlane.session import checkpoint_root


def mention_posts(decoded: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """(src, dst, id): post ``id`` by author src mentions user dst.

    A mention @name refers to every user whose latest screen name,
    lower-cased, is name.  Self-mentions are dropped.
    """
    authored = decoded.filter((F.col("id") != 0) & F.col("user_id").isNotNull())
    if profiles is None:
        profiles = latest_user_profile(decoded)
    names = (profiles.filter(F.col("screen_name").isNotNull())
             .select(F.col("user_id").alias("dst"), F.lower("screen_name").alias("name")))
    said = authored.select(F.col("user_id").alias("src"), "id",
                           F.explode(T.mentions("text")).alias("name")).distinct()
    return (said.join(names, "name").filter(F.col("src") != F.col("dst"))
            .select("src", "dst", "id"))


def mention_edges(decoded: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Distinct directed edges (src, dst): author src mentioned user dst."""
    return mention_posts(decoded, profiles).select("src", "dst").distinct()


def author_mention_pairs(decoded: DataFrame) -> DataFrame:
    """Distinct posts per (author, mentioned user): the weighted mention edges."""
    return (mention_posts(decoded).select("src", "dst", "id").distinct()
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("posts"))
            .select(F.col("src").alias("user_id"), F.col("dst").alias("mentioned_id"), "posts"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (d.filter(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).filter(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    lower = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return lower.unionByName(own).filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with the smallest node id of each component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest node in
    O(log^2 n) rounds.  Each round is a few keyed aggregations and joins;
    the edge set is checkpointed to the shared checkpoint folder every
    round so lineage stays short.  The rounds end when one changes nothing.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .filter(F.col("a") != F.col("b")).distinct().checkpoint()
    before = None
    while (now := _fingerprint(e)) != before:
        before = now
        e = _small_star(_large_star(e)).checkpoint()
    d = _both_ways(e)
    return d.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("component")) \
        .select(F.col("u").alias("node"), "component")


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of edges and a sum of their hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def mention_graph_components(decoded: DataFrame) -> DataFrame:
    edges = mention_edges(decoded).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    comp = connected_components(edges)
    return comp.select(F.col("node").alias("user_id"), "component")


#: Rounds of rank passing between two checkpoints.
ROUNDS = 10


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300) -> DataFrame:
    """Stationary rank of a directed graph with uniform teleport and dangling mass.

    Ranks are in proportion to the solution of y(v) = (1-d) + d * (sum over u->v of
    y(u)/outdeg(u)): what dangling nodes hand out reaches all alike, so it only scales y.
    y needs no totals on the way; several rounds make one job, and y is divided by its sum
    at the end.  Iterates until the ranks' L1 change between two checkpoints is below ``tol``
    and fails if ``max_iter`` rounds do not get there.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select("src", "dst").distinct()
    outdeg = e.groupBy("src").agg((damping / F.count(F.lit(1))).alias("w"))
    weighted = e.join(outdeg, "src").checkpoint()
    nodes = weighted.select(F.col("src").alias("node")).union(weighted.select("dst")).distinct().checkpoint()
    if nodes.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank double")
    ranks, change = nodes.withColumn("rank", F.lit(1.0)), None
    for _ in range(0, max_iter, ROUNDS):
        before = ranks.withColumnRenamed("rank", "old")
        for _ in range(ROUNDS):
            given = (weighted.join(ranks.withColumnRenamed("node", "src"), "src")
                     .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("given")))
            ranks = nodes.join(given, "node", "left").select("node", (F.lit(1 - damping) + F.coalesce("given", F.lit(0.0))).alias("rank"))
        both = ranks.join(before, "node").checkpoint()
        total = both.agg(F.sum("rank").alias("rank"), F.sum("old").alias("old")).first()
        change = both.agg(F.sum(F.abs(F.col("rank") / total.rank - F.col("old") / total.old))).first()[0]
        ranks = both.select("node", "rank")
        if change < tol:
            return ranks.select(F.col("node").alias("user_id"), (F.col("rank") / total.rank).alias("rank"))
    raise RuntimeError(f"ranks still change by {change} after {max_iter} iterations")


def mention_rank(decoded: DataFrame) -> DataFrame:
    return pagerank(mention_edges(decoded))
