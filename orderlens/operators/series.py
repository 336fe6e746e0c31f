"""Sales time series: monthly panels, weekly and daily series, restatements,
splits and seasonal profiles.

Lines are always aggregated to one row per (series, period) before any
window runs, so windows see a few hundred rows per series however many lines
there are.  Gaps are filled from a generated calendar (``sequence`` +
``explode``) joined to the aggregate, both of which are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import month_start, week_start
from orderlens.operators.features import FORECASTER_FEATURES_SQL
from orderlens.sources.cleaning import CLEAN_LINES_SQL as _CLEAN
from orderlens.sources.cleaning import CLEAN_LINES_WITH_LOAD_TIME_SQL as _CLEAN_LOADED

PANEL_COLUMNS = ["series_id", "year_month", "sales", "profit", "quantity", "n_orders"]


def monthly_sales_panel(clean: DataFrame) -> DataFrame:
    """Long monthly panel: ``total``, ``region:<r>`` and ``category:<c>`` series.

    Lines are first reduced to one row per (month, region, category, order), a
    distributive pre-aggregation, and only those rows are fanned out to the
    three series families.  Months without lines inside a series' range are
    present with zero sums."""
    pre = clean.groupBy(month_start("order_date").alias("year_month"), "region", "category",
                        "order_id").agg(F.sum("sales").alias("sales"),
                                        F.sum("profit").alias("profit"),
                                        F.sum("quantity").alias("quantity"))
    fanned = pre.select(
        F.explode(F.array(
            F.lit("total"),
            F.when(F.col("region").isNotNull(), F.concat(F.lit("region:"), "region")),
            F.when(F.col("category").isNotNull(), F.concat(F.lit("category:"), "category")),
        )).alias("series_id"), "year_month", "order_id", "sales", "profit", "quantity",
    ).filter(F.col("series_id").isNotNull())
    agg = fanned.groupBy("series_id", "year_month").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.sum("quantity").alias("quantity"), F.countDistinct("order_id").alias("n_orders"))
    return fill_months(agg, "series_id")


def fill_months(agg: DataFrame, key: str) -> DataFrame:
    """Give every series a row for each month between its first and last."""
    bounds = agg.groupBy(key).agg(F.min("year_month").alias("lo"), F.max("year_month").alias("hi"))
    grid = bounds.select(key, F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                         .alias("year_month"))
    return (grid.join(agg, [key, "year_month"], "left")
            .select(key, "year_month",
                    F.coalesce("sales", F.lit(0.0)).alias("sales"),
                    F.coalesce("profit", F.lit(0.0)).alias("profit"),
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                    F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders")))


def daily_sales(clean: DataFrame) -> DataFrame:
    return clean.groupBy("order_date").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.countDistinct("order_id").alias("n_orders"), F.count("*").alias("n_lines"),
        F.countDistinct("customer_id").alias("n_customers"))


def weekly_sales(clean: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks, gaps filled, with lags 1/2/4/52 and rolling
    means of the 4 and 12 previous weeks (null unless the window is full)."""
    agg = clean.groupBy(week_start("order_date").alias("week_start")).agg(
        F.sum("sales").alias("sales"), F.countDistinct("order_id").alias("n_orders"))
    bounds = agg.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week_start"))
    weeks = grid.join(agg, "week_start", "left").select(
        "week_start", F.weekofyear("week_start").alias("week_of_year"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"))
    return add_weekly_lags(weeks)


def add_weekly_lags(weeks: DataFrame) -> DataFrame:
    # One row per week of a single series: the window holds a few hundred rows.
    w = Window.orderBy("week_start")
    r4, r12 = w.rowsBetween(-4, -1), w.rowsBetween(-12, -1)
    return weeks.withColumns({
        "sales_lag_1": F.lag("sales", 1).over(w),
        "sales_lag_2": F.lag("sales", 2).over(w),
        "sales_lag_4": F.lag("sales", 4).over(w),
        "sales_lag_52": F.lag("sales", 52).over(w),
        "rolling_mean_4": F.when(F.count("sales").over(r4) == 4, F.avg("sales").over(r4)),
        "rolling_mean_12": F.when(F.count("sales").over(r12) == 12, F.avg("sales").over(r12)),
    })


BIWEEK_ANCHOR = dt.date(2014, 1, 6)


def sales_granularity_cv(clean: DataFrame, biweek_anchor: dt.date = BIWEEK_ANCHOR) -> DataFrame:
    """Coefficient of variation of total sales per day, week, two-week block
    (counted from a Monday anchor) and month, empty periods counted as 0."""
    d = F.col("order_date")
    anchor = F.lit(biweek_anchor)
    idx = {
        "daily": F.datediff(d, anchor),
        "weekly": F.floor(F.datediff(d, anchor) / 7),
        "biweekly": F.floor(F.datediff(d, anchor) / 14),
        "monthly": F.year(d) * 12 + F.month(d),
    }
    per_line = clean.select("sales", F.explode(F.array(*[
        F.struct(F.lit(g).alias("granularity"), e.cast("bigint").alias("period"))
        for g, e in idx.items()])).alias("p")).select("p.*", "sales")
    agg = per_line.groupBy("granularity", "period").agg(F.sum("sales").alias("sales"))
    bounds = agg.groupBy("granularity").agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    grid = bounds.select("granularity", F.explode(F.sequence("lo", "hi")).alias("period"))
    full = grid.join(agg, ["granularity", "period"], "left") \
               .select("granularity", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    return full.groupBy("granularity").agg(
        F.count("*").alias("n_periods"), F.avg("sales").alias("mean"),
        F.stddev_samp("sales").alias("std")).withColumn("cv", F.col("std") / F.col("mean"))


def monthly_sales_as_of(lines: DataFrame) -> DataFrame:
    """Monthly sales as known at the end of each load month.

    Lines are reduced to (order month, load month) totals; a small calendar of
    (order month, as-of month) pairs then takes running sums, so restatements
    by late lines show as revisions."""
    pre = lines.select(month_start("order_date").alias("year_month"),
                       month_start(F.to_date("loaded_at")).alias("load_month"), "sales")
    pre = pre.withColumn("load_month", F.greatest("load_month", "year_month"))
    per_load = pre.groupBy("year_month", "load_month").agg(
        F.sum("sales").alias("sales"), F.count("*").alias("n_lines"))
    first_load = lines.agg(F.min(month_start(F.to_date("loaded_at")))).scalar()
    last_load = lines.agg(F.max(month_start(F.to_date("loaded_at")))).scalar()
    starts = per_load.groupBy("year_month").agg(F.min("load_month").alias("start")).where(F.col("start") <= last_load)
    grid = starts.select("year_month", F.explode(
        F.sequence("start", F.greatest(F.col("start"), last_load), F.expr("interval 1 month"))
    ).alias("as_of_month"))
    joined = grid.join(per_load.withColumnRenamed("load_month", "as_of_month"),
                       ["year_month", "as_of_month"], "left")
    w = Window.partitionBy("year_month").orderBy("as_of_month")
    running = joined.select(
        "as_of_month", "year_month",
        F.sum(F.coalesce("sales", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("sales"),
        F.sum(F.coalesce("n_lines", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
         .cast("bigint").alias("n_lines"),
    )
    prev = F.lag("sales").over(w)
    return running.withColumn(
        "revision",
        F.when(F.col("as_of_month") == first_load, F.lit(None).cast("double"))
         .otherwise(F.col("sales") - F.coalesce(prev, F.lit(0.0))))


def holdout_tail_split(panel: DataFrame, h: int = 6) -> DataFrame:
    """Mark the h latest months of each series as test, the rest as train."""
    w = Window.partitionBy("series_id").orderBy(F.col("year_month").desc())
    return panel.withColumn("split", F.when(F.row_number().over(w) <= h, "test").otherwise("train"))


def expanding_window_folds(features: DataFrame, n_folds: int = 3) -> DataFrame:
    """Time-ordered folds: t = floor(n / (folds + 1)); fold k tests the k-th
    block of t rows after the first n - folds * t rows and trains on all
    earlier rows.  Input rows with a null lag or rolling value are dropped."""
    feats = [c for c in features.columns if "_lag_" in c or "_rolling_" in c]
    usable = features.na.drop(subset=feats).select("year_month")
    w = Window.orderBy("year_month")  # monthly rows of one series: small
    numbered = usable.withColumn("rn", F.row_number().over(w)) \
                     .withColumn("n", F.count("*").over(Window.partitionBy()))
    t = F.floor(F.col("n") / (n_folds + 1))
    folds = F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias("fold")
    rows = numbered.select("year_month", "rn", "n", folds)
    test_lo = F.col("n") - (n_folds + 1 - F.col("fold")) * t
    test_hi = F.col("n") - (n_folds - F.col("fold")) * t
    return rows.select(
        F.col("fold").cast("int").alias("fold"), "year_month",
        F.when((F.col("rn") > test_lo) & (F.col("rn") <= test_hi), "test")
         .when(F.col("rn") <= test_lo, "train").alias("role"),
    ).filter(F.col("role").isNotNull())


def same_month_zscore(monthly: DataFrame, limit: float = 3.0) -> DataFrame:
    """z of each month against the same calendar month of earlier years
    (population std of the earlier values)."""
    w = Window.partitionBy(F.month("year_month")).orderBy("year_month") \
              .rowsBetween(Window.unboundedPreceding, -1)
    out = monthly.select(
        "year_month", "sales",
        F.count("sales").over(w).cast("int").alias("n_prior"),
        F.avg("sales").over(w).alias("prior_mean"),
        F.stddev_pop("sales").over(w).alias("prior_std"))
    z = F.when((F.col("prior_std").isNotNull()) & (F.col("prior_std") != 0),
               (F.col("sales") - F.col("prior_mean")) / F.col("prior_std"))
    return out.withColumn("z", z).withColumn("is_outlier", F.coalesce(F.abs("z") > limit, F.lit(False)))


def seasonal_decomposition(panel: DataFrame, period: int = 12) -> DataFrame:
    """Multiplicative decomposition per series: centred 2x12 moving-average
    trend, normalised monthly seasonal index, residual."""
    half = period // 2
    w = Window.partitionBy("series_id").orderBy("year_month")
    y = F.col("sales")
    terms = [0.5 * F.lag(y, half).over(w), 0.5 * F.lead(y, half).over(w)]
    terms += [F.lag(y, k).over(w) for k in range(1, half)]
    terms += [F.lead(y, k).over(w) for k in range(1, half)]
    total = y
    for t in terms:
        total = total + t
    with_trend = panel.select("series_id", "year_month", "sales",
                              (total / period).alias("trend"))
    with_trend = with_trend.withColumn(
        "ratio", F.when(F.col("trend").isNotNull() & (F.col("trend") != 0), y / F.col("trend")))
    month_means = with_trend.groupBy("series_id", F.month("year_month").alias("cal_month")) \
                            .agg(F.avg("ratio").alias("mean_ratio"))
    norm = month_means.groupBy("series_id").agg(
        F.avg("mean_ratio").alias("avg_ratio"), F.count("mean_ratio").alias("n_months"))
    seasonal = month_means.join(norm, "series_id").select(
        "series_id", "cal_month",
        F.when(F.col("n_months") == period, F.col("mean_ratio") / F.col("avg_ratio")).alias("seasonal"))
    out = with_trend.withColumn("cal_month", F.month("year_month")) \
                    .join(seasonal, ["series_id", "cal_month"], "left") \
                    .select("series_id", "year_month", "sales", "trend", "seasonal")
    return out.withColumn("residual", F.try_divide("sales", F.col("trend") * F.col("seasonal")))


# Reference SQL (DuckDB) of the series queries, over the order_lines table.
MONTHLY_SALES_PANEL_SQL = f"""
WITH c AS ({_CLEAN}),
s AS (SELECT 'total' AS series_id, date_trunc('month', order_date)::DATE AS ym, order_id, sales, profit, quantity FROM c
      UNION ALL
      SELECT 'region:' || region, date_trunc('month', order_date)::DATE, order_id, sales, profit, quantity
      FROM c WHERE region IS NOT NULL
      UNION ALL
      SELECT 'category:' || category, date_trunc('month', order_date)::DATE, order_id, sales, profit, quantity
      FROM c WHERE category IS NOT NULL),
agg AS (SELECT series_id, ym, sum(sales) AS sales, sum(profit) AS profit, sum(quantity) AS quantity,
               count(DISTINCT order_id) AS n_orders FROM s GROUP BY ALL),
g AS (SELECT series_id, CAST(unnest(generate_series(min(ym), max(ym), INTERVAL 1 MONTH)) AS DATE) AS ym
      FROM agg GROUP BY series_id)
SELECT g.series_id, g.ym AS year_month, coalesce(sales, 0.0) AS sales, coalesce(profit, 0.0) AS profit,
       coalesce(quantity, 0) AS quantity, coalesce(n_orders, 0) AS n_orders
FROM g LEFT JOIN agg USING (series_id, ym)"""

DAILY_SALES_SQL = f"""
SELECT order_date, sum(sales) AS sales, sum(profit) AS profit, count(DISTINCT order_id) AS n_orders,
       count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers
FROM ({_CLEAN}) c GROUP BY order_date"""

WEEKLY_SALES_SQL = f"""
WITH c AS ({_CLEAN}),
agg AS (SELECT date_trunc('week', order_date)::DATE AS wk, sum(sales) AS sales,
               count(DISTINCT order_id) AS n_orders FROM c GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(wk), max(wk), INTERVAL 7 DAY)) AS DATE) AS wk FROM agg),
f AS (SELECT g.wk AS week_start, CAST(week(g.wk) AS INTEGER) AS week_of_year,
             coalesce(sales, 0.0) AS sales, coalesce(n_orders, 0) AS n_orders
      FROM g LEFT JOIN agg USING (wk))
SELECT *, lag(sales, 1) OVER w AS sales_lag_1, lag(sales, 2) OVER w AS sales_lag_2,
       lag(sales, 4) OVER w AS sales_lag_4, lag(sales, 52) OVER w AS sales_lag_52,
       CASE WHEN count(sales) OVER w4 = 4 THEN avg(sales) OVER w4 END AS rolling_mean_4,
       CASE WHEN count(sales) OVER w12 = 12 THEN avg(sales) OVER w12 END AS rolling_mean_12
FROM f WINDOW w AS (ORDER BY week_start),
              w4 AS (ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
              w12 AS (ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)"""

SALES_GRANULARITY_CV_SQL = f"""
WITH c AS ({_CLEAN}),
p AS (SELECT 'daily' AS granularity, CAST(order_date - DATE '2014-01-06' AS BIGINT) AS period, sales FROM c
      UNION ALL SELECT 'weekly', CAST(floor((order_date - DATE '2014-01-06') / 7) AS BIGINT), sales FROM c
      UNION ALL SELECT 'biweekly', CAST(floor((order_date - DATE '2014-01-06') / 14) AS BIGINT), sales FROM c
      UNION ALL SELECT 'monthly', year(order_date) * 12 + month(order_date), sales FROM c),
agg AS (SELECT granularity, period, sum(sales) AS sales FROM p GROUP BY ALL),
g AS (SELECT granularity, unnest(range(min(period), max(period) + 1)) AS period FROM agg GROUP BY granularity),
f AS (SELECT g.granularity, coalesce(sales, 0.0) AS sales FROM g LEFT JOIN agg USING (granularity, period))
SELECT granularity, count(*) AS n_periods, avg(sales) AS mean, stddev_samp(sales) AS std,
       stddev_samp(sales) / avg(sales) AS cv FROM f GROUP BY granularity"""

MONTHLY_SALES_AS_OF_SQL = f"""
WITH c AS ({_CLEAN_LOADED}),
l AS (SELECT date_trunc('month', order_date)::DATE AS ym, loaded_at, sales FROM c),
b AS (SELECT date_trunc('month', min(loaded_at))::DATE AS lo, date_trunc('month', max(loaded_at))::DATE AS hi FROM c),
a AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS as_of_month FROM b),
j AS (SELECT as_of_month, ym AS year_month, sum(sales) AS sales, count(*) AS n_lines
      FROM a JOIN l ON l.ym <= a.as_of_month AND l.loaded_at < a.as_of_month + INTERVAL 1 MONTH
      GROUP BY ALL)
SELECT as_of_month, year_month, sales, n_lines,
       CASE WHEN as_of_month = (SELECT lo FROM b) THEN NULL
            ELSE sales - coalesce(lag(sales) OVER (PARTITION BY year_month ORDER BY as_of_month), 0.0) END AS revision
FROM j"""

HOLDOUT_TAIL_SPLIT_SQL = f"""
SELECT series_id, year_month,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY year_month DESC) <= 6
            THEN 'test' ELSE 'train' END AS split
FROM ({MONTHLY_SALES_PANEL_SQL}) p"""

EXPANDING_WINDOW_FOLDS_SQL = f"""
WITH u AS (SELECT year_month, row_number() OVER (ORDER BY year_month) AS rn, count(*) OVER () AS n
           FROM ({FORECASTER_FEATURES_SQL}) f
           WHERE sales_lag_1 IS NOT NULL AND sales_lag_2 IS NOT NULL AND sales_lag_3 IS NOT NULL
             AND sales_rolling_mean_3 IS NOT NULL AND sales_rolling_mean_6 IS NOT NULL
             AND sales_rolling_std_3 IS NOT NULL),
k AS (SELECT * FROM u, (VALUES (1), (2), (3)) t(fold))
SELECT CAST(fold AS INTEGER) AS fold, year_month,
       CASE WHEN rn > n - (4 - fold) * (n // 4) AND rn <= n - (3 - fold) * (n // 4) THEN 'test'
            ELSE 'train' END AS role
FROM k WHERE rn <= n - (3 - fold) * (n // 4)"""

SAME_MONTH_ZSCORE_SQL = f"""
WITH f AS (SELECT year_month, sales FROM ({FORECASTER_FEATURES_SQL}) x),
s AS (SELECT year_month, sales, CAST(count(sales) OVER w AS INTEGER) AS n_prior, avg(sales) OVER w AS prior_mean,
             stddev_pop(sales) OVER w AS prior_std
      FROM f WINDOW w AS (PARTITION BY month(year_month) ORDER BY year_month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN prior_std <> 0 THEN (sales - prior_mean) / prior_std END AS z,
       coalesce(abs(CASE WHEN prior_std <> 0 THEN (sales - prior_mean) / prior_std END) > 3, false) AS is_outlier
FROM s"""

SEASONAL_DECOMPOSITION_SQL = f"""
WITH p AS (SELECT series_id, year_month, sales FROM ({MONTHLY_SALES_PANEL_SQL}) x),
t AS (SELECT *, (0.5 * lag(sales, 6) OVER w + lag(sales, 5) OVER w + lag(sales, 4) OVER w
                 + lag(sales, 3) OVER w + lag(sales, 2) OVER w + lag(sales, 1) OVER w + sales
                 + lead(sales, 1) OVER w + lead(sales, 2) OVER w + lead(sales, 3) OVER w
                 + lead(sales, 4) OVER w + lead(sales, 5) OVER w + 0.5 * lead(sales, 6) OVER w) / 12 AS trend
      FROM p WINDOW w AS (PARTITION BY series_id ORDER BY year_month)),
r AS (SELECT *, CASE WHEN trend <> 0 THEN sales / trend END AS ratio FROM t),
mm AS (SELECT series_id, month(year_month) AS cm, avg(ratio) AS mr FROM r GROUP BY ALL),
nm AS (SELECT series_id, avg(mr) AS am, count(mr) AS k FROM mm GROUP BY series_id),
se AS (SELECT mm.series_id, cm, CASE WHEN k = 12 THEN mr / am END AS seasonal FROM mm JOIN nm USING (series_id))
SELECT r.series_id, year_month, sales, trend, seasonal, sales / (trend * seasonal) AS residual
FROM r LEFT JOIN se ON se.series_id = r.series_id AND se.cm = month(r.year_month)"""
