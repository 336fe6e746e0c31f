"""Order statistics without a task that holds all values of a group.

Equal values are counted first.  The counts are dealt by ranges of values, so a
large group spreads over many tasks; each range adds up on its own and starts
from the total of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import cut_lineage


def running_totals(rows: DataFrame, by: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``<value>_before`` for each of ``values``: its sum over the
    rows of the group that come earlier in ``order``, which has no ties."""
    # The written rows keep their range for both passes.
    dealt = cut_lineage(rows.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()))
    before = lambda window, c: F.coalesce(F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = dealt.groupBy("_range", *by).agg(*[F.sum(v).alias(v) for v in values])
    starts = ranges.select("_range", *[F.col(c).alias(f"_{c}") for c in by], *[
        before(Window.partitionBy(*by).orderBy("_range"), v).alias(f"_start_{v}") for v in values])
    inside = dealt.withColumns({f"{v}_before": before(Window.partitionBy("_range", *by).orderBy(order), v) for v in values})
    same = inside["_range"] == starts["_range"]
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return inside.join(starts, same).select(*rows.columns, *[
        (F.col(f"{v}_before") + F.col(f"_start_{v}")).alias(f"{v}_before") for v in values])


def quantiles(rows: DataFrame, by: Sequence[str], value: str, shares: Sequence[float], name: str = "q") -> DataFrame:
    """Exact quantiles of each group as an array, interpolated linearly; nulls
    don't count, and a group of nothing else has no row."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_x")).agg(F.count("*").alias("_n"))
    placed = running_totals(counts, by, "_x", ["_n"])
    totals = counts.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.sum("_n").alias("_total"))
    same = F.lit(True)
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    # One row per group; without groups, a single row.
    placed = placed.join(totals, same) if by else placed.withColumn("_total", totals.scalar())

    def at(rank):
        """The value that has this rank, counted from 0."""
        return F.max(F.when((F.col("_n_before") <= rank) & (rank < F.col("_n_before") + F.col("_n")), F.col("_x")))

    ranks = [p * (F.col("_total") - 1) for p in shares]
    found = placed.groupBy(*by).agg(F.max("_total").alias("_total"), F.array(*[
        F.struct(at(F.floor(r)).alias("low"), at(F.ceil(r)).alias("high")) for r in ranks]).alias("_found"))
    between = [F.when(F.floor(r) == F.ceil(r), F.col("_found")[i]["low"]).otherwise(
        (F.ceil(r) - r) * F.col("_found")[i]["low"] + (r - F.floor(r)) * F.col("_found")[i]["high"]) for i, r in enumerate(ranks)]
    return found.select(*by, F.array(*between).alias(name))


def percentiles(rows: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of whole columns, for use as constants."""
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])).alias("v")).select("v.*")
    # One row per column.
    found = {r["column"]: r["q"] for r in quantiles(long, ["column"], "x", shares).collect()}
    return {c: found.get(c, [None] * len(shares)) for c in columns}
