"""Link the members of candidate buckets into groups without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.staging import staged
from feedlane.operators.graph import connected_components

#: So many times more members are named in each round: few rounds, as each has a fixed cost.
GROWTH = 16


def linked_groups(members: DataFrame, near: Callable[[Column, Column], Column],
                  verify: Callable[[DataFrame], DataFrame], marks: DataFrame | None = None) -> DataFrame:
    """(node, component) of every node that a verified link joins to another.

    ``members`` holds (bucket, node, mark); nodes that share a bucket may be alike if
    ``near`` holds for their marks.  Large marks are given apart, as ``marks`` of (node, mark), so
    that only nodes that share a bucket carry them.  ``verify`` takes distinct pairs (a, b) and
    returns those that are alike.

    In each round every bucket names some members, one at first and GROWTH times as many each
    time, and compares the others with them alone.  It names those with the most company in all their
    buckets first: where many copies were made from one text, and are less like each other, that
    is the text itself.  Groups found so far count as one, so a bucket whose members
    are all in one group is done, and members of its largest group wait to be named.  As soon as
    comparing all members that are still apart takes no more pairs than a bucket's members with
    the named ones would, that is done instead, and the bucket is done too: no
    link is lost, and large groups of copies take time in proportion to their rows.
    """
    spark = members.sparkSession
    own = ["mark"] if marks is None else []
    shared = members.select("bucket", "node", *own, F.count(F.lit(1)).over(Window.partitionBy("bucket")).alias("n"))
    open_rows = staged(shared.filter("n > 1"), "open-buckets")
    company = open_rows.groupBy("node").agg((-F.sum("n")).alias("o"))
    if marks is not None:
        company = company.join(marks, "node")
    order = F.row_number().over(Window.partitionBy("bucket").orderBy("o", "node"))
    open_rows = staged(open_rows.join(company, "node").select("bucket", "node", "mark", order.alias("rank"), F.col("node").alias("component")),
                       "open-buckets")
    groups, tried, named = None, None, 1
    while not open_rows.isEmpty():
        sizes = open_rows.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        apart = (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2
        state = staged(sizes.groupBy("bucket").agg((apart <= named * F.sum("n")).alias("last"), F.max_by("component", "n").alias("largest")),
                       "bucket-sizes")
        rows = open_rows.join(state, "bucket")
        one = rows.filter(F.col("last") | (F.col("component") != F.col("largest")))
        other = rows.filter(F.col("last") | (F.col("rank") <= named)).select(
            "bucket", F.col("node").alias("b"), F.col("component").alias("c"), F.col("mark").alias("m"))
        pairs = (one.join(other, "bucket").filter((F.col("component") != F.col("c")) & near(F.col("mark"), F.col("m")))
                 .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = staged(pairs, "pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = staged(verify(pairs), "links")
        if groups is None:
            groups = staged(connected_components(found), "groups")
        elif not found.isEmpty():  # a group is known by its links to the node that names it
            known = groups.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = staged(connected_components(known.unionByName(found)), "groups")
        left = rows.filter("not last").drop("component").join(groups, "node", "left").select(
            "bucket", "node", "mark", "rank", F.coalesce("component", "node").alias("component"))
        several = left.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("bucket")
        open_rows = staged(left.join(several, "bucket"), "open-buckets")
        named *= GROWTH
    return spark.createDataFrame([], "node long, component long") if groups is None else groups
