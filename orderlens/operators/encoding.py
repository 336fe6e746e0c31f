"""Training-set statistics: class balance, winsor bounds, target and label
encodings, scaler statistics, leakage screening and cross-validation folds.

Every statistic is an aggregate over the whole table (or the training folds
when used inside cross-validation); lookups are small tables joined back by
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.features import (CLASSIFIER_FEATURES_SQL, REGRESSOR_FEATURES_SQL,
                                          REGRESSOR_FEATURES_V2_SQL)
from orderlens.operators.ranks import quantiles
from orderlens.operators.rfm import CLUSTER_FEATURES, RFM_FEATURES_SQL, raw_cluster_features
from orderlens.sources.cleaning import CLEAN_LINES_SQL as _CLEAN

LABEL_COLUMNS = ["ship_mode", "segment", "city", "state", "region", "category", "sub_category"]
SCALER_COLUMNS = ["postal_code", "sales", "quantity", "discount", "ship_days", "order_month",
                  "order_quarter", "order_dayofweek", "order_year", "order_day",
                  "high_discount", "is_standard_shipping"]
TARGET_ENCODED_COLUMNS = ["city", "state", "sub_category"]


def class_balance(clf: DataFrame, label: str = "is_profitable") -> DataFrame:
    """Counts, shares and balancing weights n / (2 n_c) of the two classes."""
    counts = clf.groupBy(label).agg(F.count("*").alias("n"))
    stats = clf.agg(F.count("*").alias("total"),
                    F.sum((F.col(label) == 0).cast("bigint")).alias("n0"),
                    F.sum((F.col(label) == 1).cast("bigint")).alias("n1"))
    total = stats.select("total").scalar()
    spw = stats.select(F.col("n0") / F.col("n1")).scalar()
    return counts.select(label, "n", (F.col("n") / total).alias("share"),
                         (total / (2.0 * F.col("n"))).alias("weight"),
                         spw.alias("scale_pos_weight"))


def winsor_bounds(rfm: DataFrame, clean: DataFrame) -> DataFrame:
    """Exact 1st / 99th percentiles (linear interpolation) of the clustering
    features over customers and of profit over lines, with clipped counts."""
    feats = raw_cluster_features(rfm)
    long = feats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).alias("x")) for c in CLUSTER_FEATURES]))
        .alias("v")).select("v.*")
    long = long.unionByName(clean.select(F.lit("profit").alias("variable"),
                                         F.col("profit").cast("double").alias("x")))
    bounds = quantiles(long, ["variable"], "x", [0.01, 0.99], "b") \
        .select("variable", F.col("b")[0].alias("lower"), F.col("b")[1].alias("upper"))
    # bounds has one row per variable (six): broadcasting it is bounded.
    counts = long.join(F.broadcast(bounds), "variable").groupBy("variable").agg(
        F.sum((F.col("x") < F.col("lower")).cast("bigint")).alias("n_below"),
        F.sum((F.col("x") > F.col("upper")).cast("bigint")).alias("n_above"))
    return bounds.join(counts, "variable")


def target_encoding(reg: DataFrame, columns: list[str] = TARGET_ENCODED_COLUMNS,
                    target: str = "profit", smoothing: float = 10.0) -> DataFrame:
    """Smoothed target mean per value: (n * mean + s * g) / (n + s).

    All columns are encoded in one aggregation over (column_name, value)."""
    g = reg.agg(F.avg(target)).scalar()
    long = reg.select(F.col(target).alias("y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("v")).select("v.*", "y")
    agg = long.groupBy("column_name", "value").agg(F.count("*").alias("n"),
                                                   F.avg("y").alias("mean_profit"))
    return agg.withColumn(
        "encoded", (F.col("n") * F.col("mean_profit") + smoothing * g) / (F.col("n") + smoothing))


def out_of_fold_encoding(rows: DataFrame, columns: list[str] = TARGET_ENCODED_COLUMNS, target: str = "profit",
                         smoothing: float = 10.0, k: int = 5) -> DataFrame:
    """``rows``, which have a fold from 0 to ``k`` - 1, with ``<column>_encoded``
    for each column: the smoothed target mean of its value over the lines of
    all other folds, so that no line's own target is in its features.

    The means add up what the other folds hold; taking a fold's sum off a total
    would leak its targets through rounding.  A value that no other fold has
    encodes as the other folds' mean.  The lookup tables have a row per value;
    those that turn out small are broadcast by Spark."""
    def others(*by: str) -> DataFrame:
        """Sum and count over the other folds, by the fold left out."""
        sums = rows.groupBy("fold", *by).agg(F.sum(target).alias("total"), F.count(target).alias("n"))
        rest = lambda fold, c: F.coalesce(F.sum(F.when(F.col("fold") != fold, F.col(c))), F.lit(0))
        return sums.groupBy(*by).agg(F.array(*[
            F.struct(rest(f, "total").alias("total"), rest(f, "n").alias("n")) for f in range(k)]).alias("_others"))

    means = [r["total"] / r["n"] if r["n"] else None for r in others().first()["_others"]]
    mean, other = F.get(F.array(*map(F.lit, means)), F.col("fold")), F.get("_others", F.col("fold"))
    out = rows
    for c in columns:
        lookup = others(c).withColumnRenamed(c, "_value")
        out = out.join(lookup, F.col(c).eqNullSafe(F.col("_value"))).withColumn(
            f"{c}_encoded", F.when(other["n"] == 0, mean).otherwise(
                (other["total"] + smoothing * mean) / (other["n"] + smoothing))).drop("_value", "_others")
    return out


def label_encoding(clf: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """0-based code-point rank of each distinct non-null value per column.

    Distinct values are few per column; the rank window is partitioned by
    column, over already de-duplicated values."""
    long = clf.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        .alias("v")).select("v.*").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def scaler_fit(clf: DataFrame, columns: list[str] = SCALER_COLUMNS) -> DataFrame:
    """Mean and population standard deviation of each numeric feature."""
    long = clf.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
        for c in columns])).alias("v")).select("v.*")
    return long.groupBy("column_name").agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                                           F.stddev_pop("x").alias("std"))


LEAKAGE_FEATURES = ["sales", "quantity", "discount", "margin_potential", "ship_days",
                    "discount_x_quantity", "price_per_unit"]


def leakage_check(reg: DataFrame, reg_v2: DataFrame) -> DataFrame:
    """Correlation of candidate features with profit; for price_per_unit also
    the share of rows where price_per_unit * quantity rebuilds sales."""
    joined = reg.join(reg_v2.select("row_id", "discount_x_quantity", "price_per_unit"), "row_id")
    long = joined.select("profit", "quantity", "sales", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
        for c in LEAKAGE_FEATURES])).alias("v")).select("v.*", "profit", "quantity", "sales")
    both = F.col("x").isNotNull() & F.col("profit").isNotNull()
    rebuilt = F.abs(F.col("x") * F.col("quantity") - F.col("sales")) <= 1e-9 * F.abs(F.col("sales"))
    agg = long.groupBy("feature").agg(
        F.sum(both.cast("bigint")).alias("n"),
        F.corr("x", "profit").alias("corr"),
        F.avg(F.when(F.col("x").isNotNull(),
                     F.coalesce(rebuilt, F.lit(False)).cast("double"))).alias("_share"))
    return agg.select("feature", "n", "corr",
                      F.when(F.col("feature") == "price_per_unit", F.col("_share")).alias("rebuild_share"))


def shuffled_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Assign rows to k folds of sizes differing by at most one.

    Rows are ordered by a seeded hash of the key (independent of row order);
    the fold is the rank modulo k.  The rank is computed without a global sort
    in one task: rows are range-partitioned by the hash, ranked inside each
    partition, and offset by the counts of earlier partitions."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    ranked = global_rank(df.select(key).withColumn("_h", h), ["_h", key])
    return df.join(ranked.select(key, (F.pmod(F.col("_rank"), F.lit(k))).cast("int").alias("fold")), key)


def stratified_folds(df: DataFrame, label: str = "is_profitable", k: int = 5, seed: int = 42,
                     key: str = "row_id") -> DataFrame:
    """Like ``shuffled_folds`` but ranked within each label, so every fold
    keeps the class shares (fold counts per label differ by at most one)."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    ranked = global_rank(df.select(key, label).withColumn("_h", h), ["_h", key], by=[label])
    return df.join(ranked.select(key, F.pmod(F.col("_rank"), F.lit(k)).cast("int").alias("fold")), key)


def global_rank(df: DataFrame, order: list[str], by: list[str] | None = None) -> DataFrame:
    """0-based rank of each row by ``order`` within groups ``by``, computed in a
    distributed way (no single-partition window even when one group holds
    most rows).

    1. range-partition on (by, order) and sort inside partitions;
    2. number rows inside each partition and count rows per (partition, group);
    3. a small table of per-partition offsets (partitions x groups rows) is
       joined back, giving global ranks."""
    by = by or []
    parted = df.repartitionByRange(*[F.col(c) for c in by + order]) \
               .sortWithinPartitions(*[F.col(c) for c in by + order])
    numbered = parted.withColumn("_pid", F.spark_partition_id()) \
                     .withColumn("_mid", F.monotonically_increasing_id())
    numbered = _materialize(numbered)
    wg = Window.partitionBy("_pid", *by).orderBy("_mid")
    local = numbered.withColumn("_local", F.row_number().over(wg) - 1)
    counts = numbered.groupBy("_pid", *by).agg(F.count("*").alias("_cnt"))
    wo = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(wo), F.lit(0))).drop("_cnt")
    return local.join(offsets, ["_pid", *by]).withColumn("_rank", F.col("_local") + F.col("_off")) \
                .drop("_pid", "_mid", "_local", "_off")


def _materialize(df: DataFrame) -> DataFrame:
    """Pin partition ids and row numbers with a reliable checkpoint so that the
    two passes over them (counts and ranks) see the same assignment."""
    from orderlens.session import cut_lineage
    return cut_lineage(df)


# Reference SQL (DuckDB) of the statistics, over the order_lines table.
CLASS_BALANCE_SQL = f"""
WITH f AS ({CLASSIFIER_FEATURES_SQL}), t AS (SELECT count(*) AS total,
       count(*) FILTER (WHERE is_profitable = 0) AS n0, count(*) FILTER (WHERE is_profitable = 1) AS n1 FROM f)
SELECT is_profitable, count(*) AS n, count(*) / any_value(total) AS share,
       any_value(total) / (2.0 * count(*)) AS weight, any_value(n0) / any_value(n1) AS scale_pos_weight
FROM f, t GROUP BY is_profitable"""

RFM_CLUSTER_INPUTS_SQL = f"""
SELECT customer_id, CAST(recency AS DOUBLE) AS recency,
       sign(frequency) * ln(1 + abs(frequency)) AS frequency_log,
       sign(monetary) * ln(1 + abs(monetary)) AS monetary_log,
       sign(avg_order_value) * ln(1 + abs(avg_order_value)) AS aov_log, avg_profit
FROM ({RFM_FEATURES_SQL}) r"""

WINSOR_BOUNDS_SQL = f"""
WITH r AS ({RFM_CLUSTER_INPUTS_SQL}),
l AS (SELECT 'recency' AS variable, recency AS x FROM r UNION ALL SELECT 'frequency_log', frequency_log FROM r
      UNION ALL SELECT 'monetary_log', monetary_log FROM r UNION ALL SELECT 'aov_log', aov_log FROM r
      UNION ALL SELECT 'avg_profit', avg_profit FROM r
      UNION ALL SELECT 'profit', profit FROM ({_CLEAN}) c),
b AS (SELECT variable, quantile_cont(x, 0.01) AS lower, quantile_cont(x, 0.99) AS upper FROM l GROUP BY variable)
SELECT b.variable, lower, upper, count(*) FILTER (WHERE x < lower) AS n_below,
       count(*) FILTER (WHERE x > upper) AS n_above
FROM b JOIN l USING (variable) GROUP BY ALL"""

TARGET_ENCODING_SQL = f"""
WITH r AS ({REGRESSOR_FEATURES_SQL}), g AS (SELECT avg(profit) AS g FROM r),
l AS (SELECT 'city' AS column_name, city AS value, profit FROM r
      UNION ALL SELECT 'state', state, profit FROM r UNION ALL SELECT 'sub_category', sub_category, profit FROM r)
SELECT column_name, value, count(*) AS n, avg(profit) AS mean_profit,
       (count(*) * avg(profit) + 10 * any_value(g.g)) / (count(*) + 10) AS encoded
FROM l, g GROUP BY column_name, value"""

LABEL_ENCODING_SQL = f"""
WITH f AS ({CLASSIFIER_FEATURES_SQL}),
l AS (SELECT DISTINCT * FROM ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM f" for c in LABEL_COLUMNS)}) u
      WHERE value IS NOT NULL)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM l"""

SCALER_FIT_SQL = f"""
WITH f AS ({CLASSIFIER_FEATURES_SQL})
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, stddev_pop(CAST({c} AS DOUBLE)) AS std FROM f" for c in SCALER_COLUMNS)}"""

LEAKAGE_CHECK_SQL = f"""
WITH j AS (SELECT r.*, v.discount_x_quantity, v.price_per_unit
           FROM ({REGRESSOR_FEATURES_SQL}) r JOIN ({REGRESSOR_FEATURES_V2_SQL}) v USING (row_id))
{' UNION ALL '.join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NOT NULL AND profit IS NOT NULL) AS n, "
    f"corr(CAST({c} AS DOUBLE), profit) AS r_, "
    + ("avg(CASE WHEN abs(price_per_unit * quantity - sales) <= 1e-9 * abs(sales) THEN 1.0 ELSE 0.0 END) "
       "FILTER (WHERE price_per_unit IS NOT NULL)" if c == "price_per_unit" else "CAST(NULL AS DOUBLE)")
    + " AS rebuild_share FROM j" for c in LEAKAGE_FEATURES)}"""
LEAKAGE_CHECK_SQL = f"SELECT feature, n, r_ AS corr, rebuild_share FROM ({LEAKAGE_CHECK_SQL}) x"
