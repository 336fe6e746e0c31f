"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage


def components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Component of every node that has an edge: (node, component), named by
    the component's smallest node.  ``edges`` has columns a and b; with ``by``,
    each value of those columns is a graph of its own.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    both a grouped minimum and a join, until a whole round changes nothing.
    The number of rounds grows with the logarithm of a component's size."""
    by = list(by)
    a, b = F.col("a"), F.col("b")
    current = cut_lineage(edges.where(a != b).select(*by, F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        before, state = state, current.agg(F.count("*"), F.bit_xor(F.xxhash64(*by, "a", "b"))).first()
        if state == before:
            break
        ends = current.unionByName(current.select(*by, b.alias("a"), a.alias("b")))
        least = ends.groupBy(*by, "a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        large = ends.join(least, [*by, "a"]).where(b > a).select(*by, b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy(*by, "a").agg(F.min("b").alias("m"))
        small = large.join(least, [*by, "a"]).where(b != F.col("m")).select(*by, b.alias("a"), F.col("m").alias("b"))
        current = cut_lineage(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
    return current.select(*by, a.alias("node"), b.alias("component")) \
        .unionByName(current.select(*by, b.alias("node"), b.alias("component")).distinct())
