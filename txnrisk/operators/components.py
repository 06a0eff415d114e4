"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node of its component, from edges a, b; nodes without an edge are left out.

    Each round links every node's neighbours to the smallest of them, first the
    larger ones and then the smaller ones, until nothing changes.  A node with
    very many neighbours is only ever a group key of an aggregation and a join.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(small_least, "a")
        links = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(small_least.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def linked_groups(uses: DataFrame, member: str, shared: list[str]) -> DataFrame:
    """``member`` and ``group``, the smallest member that it is connected with through rows that agree in all ``shared`` columns.

    NULL and NaN agree with nothing.  Members linked with no other are left out.
    Each member is linked only to the smallest one of its shared values, so a
    value that very many share adds one link for each of them, not one for each pair.
    """
    ensure_checkpoint_dir(uses.sparkSession)
    known = [F.col(c).isNotNull() for c in [member, *shared]] + [~F.isnan(c) for c in shared if dict(uses.dtypes)[c] in ("double", "float")]
    pairs = uses.select(member, *shared).where(reduce(and_, known)).distinct()
    first = pairs.groupBy(*shared).agg(F.min(member).alias("b"))
    found = connected_components(pairs.join(first, shared).select(F.col(member).alias("a"), "b"))
    return found.select(F.col("node").alias(member), F.col("component").alias("group"))
