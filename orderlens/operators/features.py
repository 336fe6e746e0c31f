"""Feature tables built from clean lines.

* base: shipping time and calendar fields of the order date on every line;
* regressor: profit-regression table (identifiers, names and dates left out);
* classifier: profitability label and flags (profit left out);
* forecaster: monthly sales with lags and rolling statistics;
* regressor v2: interactions, squared terms, bands and the leaky unit price.

Line-level tables are narrow projections (no shuffle).  The monthly table
aggregates first, so its windows run over one row per month, never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import month_start, safe_ratio, weekday_monday0
from orderlens.sources.cleaning import CLEAN_LINES_SQL as _CLEAN

CALENDAR_COLUMNS = ["ship_days", "order_month", "order_quarter", "order_dayofweek",
                    "order_year", "order_day"]

REGRESSOR_COLUMNS = ["row_id", "ship_mode", "segment", "city", "state", "postal_code",
                     "region", "category", "sub_category", "sales", "quantity", "discount",
                     "profit", *CALENDAR_COLUMNS, "margin_potential"]

CLASSIFIER_COLUMNS = ["row_id", "ship_mode", "segment", "city", "state", "postal_code",
                      "region", "category", "sub_category", "sales", "quantity", "discount",
                      *CALENDAR_COLUMNS, "is_profitable", "high_discount", "is_standard_shipping"]


def base_features(clean: DataFrame) -> DataFrame:
    """All clean-line columns plus ship_days and calendar fields of order_date."""
    return clean.withColumns({
        "ship_days": F.datediff("ship_date", "order_date"),
        "order_month": F.month("order_date"),
        "order_quarter": F.quarter("order_date"),
        "order_dayofweek": weekday_monday0("order_date"),
        "order_year": F.year("order_date"),
        "order_day": F.dayofmonth("order_date"),
    })


def regressor_features(base: DataFrame) -> DataFrame:
    """Base features plus margin_potential = sales * (1 - discount)."""
    return base.withColumn("margin_potential", F.col("sales") * (1 - F.col("discount"))) \
               .select(*REGRESSOR_COLUMNS)


def classifier_features(base: DataFrame, discount_limit: float = 0.2,
                        standard_mode: str = "Standard Class", keep: list[str] | None = None) -> DataFrame:
    """Base features plus is_profitable (profit > 0), high_discount
    (discount > limit) and is_standard_shipping; profit itself is left out."""
    return base.withColumns({
        "is_profitable": (F.col("profit") > 0).cast("int"),
        "high_discount": (F.col("discount") > discount_limit).cast("int"),
        "is_standard_shipping": F.coalesce(F.col("ship_mode") == standard_mode,
                                           F.lit(False)).cast("int"),
    }).select(*CLASSIFIER_COLUMNS, *(keep or []))


def monthly_totals(clean: DataFrame) -> DataFrame:
    """One row per month with lines: sales, profit, quantity sums, distinct orders."""
    return (clean.groupBy(month_start("order_date").alias("year_month"))
            .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                 F.sum("quantity").alias("quantity"),
                 F.countDistinct("order_id").alias("n_orders")))


def add_lag_features(monthly: DataFrame, order_col: str = "year_month",
                     partition_cols: list[str] | None = None, value: str = "sales") -> DataFrame:
    """Lags 1-3, rolling mean of the 3 and 6 previous rows and the sample std of
    the 3 previous rows.  Rolling values are null unless the whole window
    exists; the current row never enters its own features.

    The input must be aggregated (one row per period and series), so a
    window over one series stays small."""
    w = Window.partitionBy(*(partition_cols or [])).orderBy(order_col)
    prev3 = w.rowsBetween(-3, -1)
    prev6 = w.rowsBetween(-6, -1)
    return monthly.withColumns({
        f"{value}_lag_1": F.lag(value, 1).over(w),
        f"{value}_lag_2": F.lag(value, 2).over(w),
        f"{value}_lag_3": F.lag(value, 3).over(w),
        f"{value}_rolling_mean_3": F.when(F.count(value).over(prev3) == 3, F.avg(value).over(prev3)),
        f"{value}_rolling_mean_6": F.when(F.count(value).over(prev6) == 6, F.avg(value).over(prev6)),
        f"{value}_rolling_std_3": F.when(F.count(value).over(prev3) == 3,
                                         F.stddev_samp(value).over(prev3)),
    })


FORECASTER_COLUMNS = ["year_month", "sales", "profit", "quantity", "n_orders", "month",
                      "quarter", "year", "sales_lag_1", "sales_lag_2", "sales_lag_3",
                      "sales_rolling_mean_3", "sales_rolling_mean_6", "sales_rolling_std_3"]


def forecaster_features(clean: DataFrame) -> DataFrame:
    """Monthly sales of the whole business with calendar fields and lag features."""
    monthly = monthly_totals(clean).withColumns({
        "month": F.month("year_month"), "quarter": F.quarter("year_month"),
        "year": F.year("year_month"),
    })
    return add_lag_features(monthly).select(*FORECASTER_COLUMNS)


def regressor_features_v2(reg: DataFrame) -> DataFrame:
    """Second-version profit features; any null input gives null.

    discount_level: none (0), low (up to 0.2), medium (over 0.2 to 0.5), high
    (over 0.5).  shipping_speed: express (Same Day, First Class), standard
    (Second Class), economy (Standard Class).  price_per_unit = sales /
    quantity is kept apart because with quantity it rebuilds sales."""
    d, q = F.col("discount"), F.col("quantity")
    level = (F.when(d == 0, "none").when(d <= 0.2, "low").when(d <= 0.5, "medium")
             .when(d > 0.5, "high"))
    speed = (F.when(F.col("ship_mode").isin("Same Day", "First Class"), "express")
             .when(F.col("ship_mode") == "Second Class", "standard")
             .when(F.col("ship_mode") == "Standard Class", "economy"))
    return reg.select(
        "row_id",
        (d * q).alias("discount_x_quantity"),
        (q * q).alias("quantity_squared"),
        (d * d).alias("discount_squared"),
        (q > 5).alias("is_high_quantity"),
        (d > 0).alias("is_discounted"),
        F.concat(F.col("segment"), F.lit("_"), F.col("region")).alias("segment_region"),
        level.alias("discount_level"),
        F.concat(F.col("sub_category"), F.lit("_"), level).alias("subcategory_discount"),
        speed.alias("shipping_speed"),
        safe_ratio("sales", "quantity").alias("price_per_unit"),
    )


# Reference SQL (DuckDB) of the feature tables, over the order_lines table.

BASE_FEATURES_SQL = f"""
SELECT *, CAST(ship_date - order_date AS INTEGER) AS ship_days,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       CAST(isodow(order_date) - 1 AS INTEGER) AS order_dayofweek,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(day(order_date) AS INTEGER) AS order_day
FROM ({_CLEAN}) c"""

REGRESSOR_FEATURES_SQL = f"""
SELECT row_id, ship_mode, segment, city, state, postal_code, region, category, sub_category,
       sales, quantity, discount, profit, ship_days, order_month, order_quarter, order_dayofweek,
       order_year, order_day, sales * (1 - discount) AS margin_potential
FROM ({BASE_FEATURES_SQL}) b"""

CLASSIFIER_FEATURES_SQL = f"""
SELECT row_id, ship_mode, segment, city, state, postal_code, region, category, sub_category,
       sales, quantity, discount, ship_days, order_month, order_quarter, order_dayofweek,
       order_year, order_day,
       CASE WHEN profit > 0 THEN 1 ELSE 0 END AS is_profitable,
       CASE WHEN discount > 0.2 THEN 1 ELSE 0 END AS high_discount,
       CASE WHEN ship_mode = 'Standard Class' THEN 1 ELSE 0 END AS is_standard_shipping
FROM ({BASE_FEATURES_SQL}) b"""

MONTHLY_TOTALS_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS year_month, sum(sales) AS sales,
       sum(profit) AS profit, sum(quantity) AS quantity, count(DISTINCT order_id) AS n_orders
FROM ({_CLEAN}) c GROUP BY 1"""

FORECASTER_FEATURES_SQL = f"""
SELECT year_month, sales, profit, quantity, n_orders,
       CAST(month(year_month) AS INTEGER) AS month, CAST(quarter(year_month) AS INTEGER) AS quarter,
       CAST(year(year_month) AS INTEGER) AS year,
       lag(sales, 1) OVER w AS sales_lag_1, lag(sales, 2) OVER w AS sales_lag_2,
       lag(sales, 3) OVER w AS sales_lag_3,
       CASE WHEN count(sales) OVER w3 = 3 THEN avg(sales) OVER w3 END AS sales_rolling_mean_3,
       CASE WHEN count(sales) OVER w6 = 6 THEN avg(sales) OVER w6 END AS sales_rolling_mean_6,
       CASE WHEN count(sales) OVER w3 = 3 THEN stddev_samp(sales) OVER w3 END AS sales_rolling_std_3
FROM ({MONTHLY_TOTALS_SQL}) m
WINDOW w AS (ORDER BY year_month),
       w3 AS (ORDER BY year_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w6 AS (ORDER BY year_month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)"""

REGRESSOR_FEATURES_V2_SQL = f"""
SELECT row_id, discount * quantity AS discount_x_quantity, quantity * quantity AS quantity_squared,
       discount * discount AS discount_squared, quantity > 5 AS is_high_quantity,
       discount > 0 AS is_discounted, segment || '_' || region AS segment_region, lvl AS discount_level,
       sub_category || '_' || lvl AS subcategory_discount,
       CASE WHEN ship_mode IN ('Same Day', 'First Class') THEN 'express'
            WHEN ship_mode = 'Second Class' THEN 'standard'
            WHEN ship_mode = 'Standard Class' THEN 'economy' END AS shipping_speed,
       CASE WHEN quantity <> 0 THEN sales / quantity END AS price_per_unit
FROM (SELECT *, CASE WHEN discount = 0 THEN 'none' WHEN discount <= 0.2 THEN 'low'
                     WHEN discount <= 0.5 THEN 'medium' WHEN discount > 0.5 THEN 'high' END AS lvl
      FROM ({REGRESSOR_FEATURES_SQL}) r) x"""
