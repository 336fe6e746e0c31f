"""Repeat purchases of customers who started in the same month.

Lines are added up per customer and month before anything else; all later
tables have a row per pair of months at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.cleaning import CLEAN_LINES_SQL as _CLEAN


def cohort_retention(clean: DataFrame) -> DataFrame:
    """One row per month of first order and month since then, up to the latest
    order: customers who bought in it, their sales, and sales so far per
    customer.  Months without orders are listed too."""
    month = F.trunc("order_date", "month").alias("month")
    bought = clean.groupBy("customer_id", month).agg(F.coalesce(F.sum("sales"), F.lit(0.0)).cast("double").alias("sales"))
    cohorts = bought.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    by_month = cohorts.groupBy("cohort_month", "month").agg(F.count("*").alias("n_active"), F.sum("sales").alias("sales"))
    last = clean.agg(F.trunc(F.max("order_date"), "month")).scalar()
    every = by_month.where("month = cohort_month").select(
        "cohort_month", F.col("n_active").alias("n_customers"),
        F.posexplode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month_number", "month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    return every.join(by_month, ["cohort_month", "month"], "left").fillna(0, ["n_active", "sales"]).select(
        "cohort_month", "month_number", "n_customers", "n_active", (F.col("n_active") / F.col("n_customers")).alias("retention"),
        "sales", (F.sum("sales").over(so_far) / F.col("n_customers")).alias("lifetime_value"))


# Reference SQL (DuckDB), over the order_lines table.
COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, sales FROM ({_CLEAN}) l),
f AS (SELECT customer_id, min(m) AS cohort_month FROM c GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS n_customers FROM f GROUP BY cohort_month),
g AS (SELECT cohort_month, n_customers, CAST(unnest(generate_series(cohort_month, (SELECT max(m) FROM c), INTERVAL 1 MONTH)) AS DATE) AS m
      FROM n),
s AS (SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.m) AS INTEGER) AS month_number, any_value(n_customers) AS n_customers,
             count(DISTINCT b.customer_id) AS n_active, coalesce(sum(b.sales), 0) AS sales
      FROM g LEFT JOIN (SELECT * FROM c JOIN f USING (customer_id)) b ON b.cohort_month = g.cohort_month AND b.m = g.m
      GROUP BY g.cohort_month, g.m)
SELECT a.cohort_month, a.month_number, a.n_customers, a.n_active, a.n_active / a.n_customers AS retention, a.sales,
       (SELECT sum(b.sales) FROM s b WHERE b.cohort_month = a.cohort_month AND b.month_number <= a.month_number) / a.n_customers AS lifetime_value
FROM s a"""
