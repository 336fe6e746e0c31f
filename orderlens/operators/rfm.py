"""Per-customer recency / frequency / monetary tables and their profiles.

The per-customer aggregation is a single hash aggregate keyed by customer_id
with map-side partial aggregation, so a walk-in account holding a large share
of all lines is pre-aggregated in every task before the shuffle.  Distinct
counts are planned by Spark as a two-level aggregate on (customer, order),
which spreads a hot customer's orders over many tasks.  The global reference
date is a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import safe_ratio, signed_log1p
from orderlens.operators.ranks import quantiles
from orderlens.sources.cleaning import CLEAN_LINES_SQL as _CLEAN

RFM_VARIABLES = ["recency", "frequency", "monetary", "avg_order_value", "avg_profit"]
CLUSTER_FEATURES = ["recency", "frequency_log", "monetary_log", "aov_log", "avg_profit"]


def reference_date(clean: DataFrame, cutoff=None) -> F.Column:
    """Latest order date plus one day, as a scalar subquery column."""
    if cutoff is not None:
        return F.date_add(F.lit(cutoff).cast("date"), 1)
    return F.date_add(clean.agg(F.max("order_date")).scalar(), 1)


def segmenter_features(clean: DataFrame) -> DataFrame:
    """RFM table of the feature job: first-seen segment/region/state (the line
    with the smallest row_id) and the most frequent category."""
    ref = reference_date(clean)
    first = F.min_by(F.struct("segment", "region", "state"), F.col("row_id"))
    agg = clean.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("frequency"),
        F.sum("sales").alias("monetary"),
        F.sum("profit").alias("total_profit"),
        F.sum("quantity").alias("total_quantity"),
        F.mode("category", True).alias("preferred_category"),
        first.alias("first_line"),
        F.max("order_date").alias("last_purchase"),
        F.min("order_date").alias("first_purchase"),
    )
    return agg.select(
        "customer_id", "frequency", "monetary", "total_profit", "total_quantity",
        "preferred_category",
        F.col("first_line.segment").alias("segment"),
        F.col("first_line.region").alias("region"),
        F.col("first_line.state").alias("state"),
        F.datediff(ref, "last_purchase").alias("recency"),
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"),
        (F.col("total_profit") / F.col("frequency")).alias("avg_profit"),
        F.datediff("last_purchase", "first_purchase").alias("days_as_customer"),
        (F.col("total_quantity") / F.col("frequency")).alias("avg_quantity"),
    )


RFM_COLUMNS = ["customer_id", "last_purchase", "first_purchase", "purchase_dates_count",
               "frequency", "monetary", "total_profit", "total_quantity", "avg_discount",
               "preferred_segment", "preferred_category", "region", "recency",
               "avg_order_value", "avg_profit", "days_as_customer", "avg_items_per_order",
               "profit_margin"]


def rfm_features(clean: DataFrame, cutoff=None) -> DataFrame:
    """Full RFM table of the segmentation job.

    ``cutoff`` (a date) restricts to lines ordered on or before it and makes the
    reference date cutoff + 1 day, for year-end snapshots."""
    if cutoff is not None:
        clean = clean.filter(F.col("order_date") <= F.lit(cutoff).cast("date"))
    ref = reference_date(clean, cutoff)
    agg = clean.groupBy("customer_id").agg(
        F.max("order_date").alias("last_purchase"),
        F.min("order_date").alias("first_purchase"),
        F.countDistinct("order_date").alias("purchase_dates_count"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("sales").alias("monetary"),
        F.sum("profit").alias("total_profit"),
        F.sum("quantity").alias("total_quantity"),
        F.avg("discount").alias("avg_discount"),
        F.mode("segment", True).alias("preferred_segment"),
        F.mode("category", True).alias("preferred_category"),
        F.mode("region", True).alias("region"),
    )
    return agg.withColumns({
        "recency": F.datediff(ref, "last_purchase"),
        "avg_order_value": F.col("monetary") / F.col("frequency"),
        "avg_profit": F.col("total_profit") / F.col("frequency"),
        "days_as_customer": F.datediff("last_purchase", "first_purchase"),
        "avg_items_per_order": F.col("total_quantity") / F.col("frequency"),
        "profit_margin": safe_ratio("total_profit", "monetary", zero_value=0.0),
    }).select(*RFM_COLUMNS)


def raw_cluster_features(rfm: DataFrame) -> DataFrame:
    """The five clustering inputs before clipping: recency, signed logs of
    frequency, monetary and order value, and average profit."""
    return rfm.select(
        "customer_id",
        F.col("recency").cast("double").alias("recency"),
        signed_log1p("frequency").alias("frequency_log"),
        signed_log1p("monetary").alias("monetary_log"),
        signed_log1p("avg_order_value").alias("aov_log"),
        F.col("avg_profit").cast("double").alias("avg_profit"),
    )


def distribution_stats(rfm: DataFrame) -> DataFrame:
    """Mean, sample std, median and biased skewness of each RFM variable.

    One pass: the five variables are unpivoted and aggregated together."""
    long = rfm.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x"))
        for v in RFM_VARIABLES])).alias("v")).select("v.*")
    stats = long.groupBy("variable").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.skewness("x").alias("skewness"))
    return stats.join(quantiles(long, ["variable"], "x", [0.5]), "variable", "left").select(
        "variable", "n", "mean", "std", F.col("q")[0].alias("median"), "skewness")


def histogram(rfm: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bin counts per RFM variable, empty bins included."""
    long = rfm.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x"))
        for v in RFM_VARIABLES])).alias("v")).select("v.*")
    ranges = long.groupBy("variable").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = long.join(F.broadcast(ranges), "variable").select(
        "variable",
        F.when(F.col("hi") == F.col("lo"), 1)
         .otherwise(F.least(F.floor(bins * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1,
                            F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("variable", "bin").agg(F.count("*").alias("n"))
    grid = ranges.select("variable", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["variable", "bin"], "left")
            .select("variable", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(F.col("bin") == bins, F.col("hi"))
                     .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


# Reference SQL (DuckDB) of the customer tables, over the order_lines table.
def _mode_sql(col: str) -> str:
    return (f"(SELECT customer_id, {col} AS v, row_number() OVER (PARTITION BY customer_id "
            f"ORDER BY count(*) DESC, {col}) AS rn FROM c WHERE {col} IS NOT NULL "
            f"GROUP BY customer_id, {col})")


SEGMENTER_FEATURES_SQL = f"""
WITH c AS ({_CLEAN}),
ref AS (SELECT max(order_date) + 1 AS d FROM c),
firsts AS (SELECT customer_id, segment, region, state,
                  row_number() OVER (PARTITION BY customer_id ORDER BY row_id) AS rn FROM c),
agg AS (SELECT customer_id, count(DISTINCT order_id) AS frequency, sum(sales) AS monetary,
               sum(profit) AS total_profit, sum(quantity) AS total_quantity,
               max(order_date) AS lp, min(order_date) AS fp FROM c GROUP BY customer_id)
SELECT a.customer_id, frequency, monetary, total_profit, total_quantity,
       m.v AS preferred_category, f.segment, f.region, f.state,
       CAST((SELECT d FROM ref) - lp AS INTEGER) AS recency,
       monetary / frequency AS avg_order_value, total_profit / frequency AS avg_profit,
       CAST(lp - fp AS INTEGER) AS days_as_customer, total_quantity / frequency AS avg_quantity
FROM agg a
LEFT JOIN {_mode_sql('category')} m ON m.customer_id = a.customer_id AND m.rn = 1
JOIN firsts f ON f.customer_id = a.customer_id AND f.rn = 1"""

RFM_FEATURES_SQL = f"""
WITH c AS ({_CLEAN}),
ref AS (SELECT max(order_date) + 1 AS d FROM c),
agg AS (SELECT customer_id, max(order_date) AS last_purchase, min(order_date) AS first_purchase,
               count(DISTINCT order_date) AS purchase_dates_count,
               count(DISTINCT order_id) AS frequency, sum(sales) AS monetary,
               sum(profit) AS total_profit, sum(quantity) AS total_quantity,
               avg(discount) AS avg_discount FROM c GROUP BY customer_id)
SELECT a.customer_id, last_purchase, first_purchase, purchase_dates_count, frequency, monetary,
       total_profit, total_quantity, avg_discount, ms.v AS preferred_segment,
       mc.v AS preferred_category, mr.v AS region,
       CAST((SELECT d FROM ref) - last_purchase AS INTEGER) AS recency,
       monetary / frequency AS avg_order_value, total_profit / frequency AS avg_profit,
       CAST(last_purchase - first_purchase AS INTEGER) AS days_as_customer,
       total_quantity / frequency AS avg_items_per_order,
       CASE WHEN monetary = 0 THEN 0.0 ELSE total_profit / monetary END AS profit_margin
FROM agg a
LEFT JOIN {_mode_sql('segment')} ms ON ms.customer_id = a.customer_id AND ms.rn = 1
LEFT JOIN {_mode_sql('category')} mc ON mc.customer_id = a.customer_id AND mc.rn = 1
LEFT JOIN {_mode_sql('region')} mr ON mr.customer_id = a.customer_id AND mr.rn = 1"""

_RFM_LONG_SQL = f"""
SELECT customer_id, v.variable, v.x FROM ({RFM_FEATURES_SQL}) r,
LATERAL (VALUES ('recency', CAST(recency AS DOUBLE)), ('frequency', CAST(frequency AS DOUBLE)),
                ('monetary', monetary), ('avg_order_value', avg_order_value),
                ('avg_profit', avg_profit)) v(variable, x)"""

RFM_DISTRIBUTION_STATS_SQL = f"""
WITH l AS ({_RFM_LONG_SQL}),
m AS (SELECT variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
             quantile_cont(x, 0.5) AS median, stddev_pop(x) AS sp FROM l GROUP BY variable)
SELECT m.variable, n, mean, std, median,
       (SELECT avg(power(l.x - m.mean, 3)) FROM l WHERE l.variable = m.variable) / power(sp, 3) AS skewness
FROM m"""

RFM_HISTOGRAM_SQL = f"""
WITH l AS ({_RFM_LONG_SQL}),
r AS (SELECT variable, min(x) AS lo, max(x) AS hi FROM l GROUP BY variable),
b AS (SELECT l.variable, CASE WHEN hi = lo THEN 1
                              ELSE least(CAST(floor(30 * (x - lo) / (hi - lo)) AS INTEGER) + 1, 30) END AS bin
      FROM l JOIN r USING (variable)),
cnt AS (SELECT variable, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT variable, lo, hi, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM r)
SELECT g.variable, g.bin, lo + (g.bin - 1) * (hi - lo) / 30 AS lower,
       CASE WHEN g.bin = 30 THEN hi ELSE lo + g.bin * (hi - lo) / 30 END AS upper,
       coalesce(n, 0) AS n
FROM g LEFT JOIN cnt USING (variable, bin)"""
