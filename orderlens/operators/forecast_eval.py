"""Evaluation of logged forecasts ``(version, series_id, model, origin, step,
target_month, actual, predicted, lower, upper)``.

Everything is grouped aggregation over the log.  The ensemble-weight search
scores a bounded simplex grid (its size depends only on the number of models
and the grid step) against validation rows with a partition-local numpy
kernel that emits one partial sum per grid point and task; Spark then adds
the partial sums.  No row is paired with every grid point in a join.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.ranks import quantiles
from orderlens.session import ship_code

LOG_KEYS = ["version", "series_id", "model", "origin", "step"]


def dedupe_log(log: DataFrame) -> DataFrame:
    """Exact repeats once; rows equal in the log keys are copies."""
    return log.dropDuplicates(LOG_KEYS)


def _error_aggs(a: F.Column, p: F.Column) -> list[F.Column]:
    e = a - p
    return [F.count("*").alias("n"),
            (100 * F.avg(F.when(a != 0, F.abs(e) / F.abs(a)))).alias("mape"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.avg(F.abs(e)).alias("mae")]


def backtest(log: DataFrame) -> DataFrame:
    """Pooled error of every forecaster at every origin."""
    used = dedupe_log(log).filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    aggs = _error_aggs(F.col("actual"), F.col("predicted"))
    return used.groupBy("version", "model", "origin").agg(
        aggs[0], F.countDistinct("series_id").alias("n_series"), *aggs[1:])


def version_compare(bt: DataFrame) -> DataFrame:
    """Best v1 against best v2 MAPE per origin (ties: smallest model name)."""
    best = bt.groupBy("origin", "version").agg(
        F.min(F.when(F.col("mape").isNotNull(), F.struct("mape", "model"))).alias("b"))
    v1 = best.filter(F.col("version") == "v1").select(
        "origin", F.col("b.model").alias("best_v1_model"), F.col("b.mape").alias("best_v1_mape"))
    v2 = best.filter(F.col("version") == "v2").select(
        "origin", F.col("b.model").alias("best_v2_model"), F.col("b.mape").alias("best_v2_mape"))
    j = v1.join(v2, "origin")
    change = F.col("best_v2_mape") - F.col("best_v1_mape")
    return j.withColumn("change", change).withColumn(
        "change_pct", F.when(F.col("best_v1_mape") != 0, 100 * change / F.col("best_v1_mape")))


def intervals(log: DataFrame, lo: float = 0.1, hi: float = 0.9) -> DataFrame:
    """Empirical residual band per (version, model, step) applied to the
    future rows of the log."""
    d = dedupe_log(log)
    res = d.filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull()) \
        .withColumn("residual", F.col("actual") - F.col("predicted"))
    res = quantiles(res, ["version", "model", "step"], "residual", [lo, hi])
    fut = d.filter(F.col("actual").isNull() & F.col("predicted").isNotNull())
    return fut.join(res, ["version", "model", "step"], "left").select(
        "version", "series_id", "model", "origin", "step", "predicted",
        (F.col("predicted") + F.col("q")[0]).alias("lower"),
        (F.col("predicted") + F.col("q")[1]).alias("upper"))


def band_coverage(log: DataFrame) -> DataFrame:
    d = dedupe_log(log).filter(F.col("actual").isNotNull() & F.col("lower").isNotNull()
                               & F.col("upper").isNotNull())
    inside = (F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))
    width = F.when(F.col("predicted") != 0, (F.col("upper") - F.col("lower")) / F.col("predicted"))
    return d.groupBy("version", "model", "step").agg(
        F.count("*").alias("n"), F.sum(inside.cast("bigint")).alias("n_inside"),
        F.avg(width).alias("mean_width")).withColumn("coverage", F.col("n_inside") / F.col("n"))


def monitor(log: DataFrame, limit: float = 0.2) -> DataFrame:
    d = dedupe_log(log).filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    agg = d.groupBy("version", "series_id", "model", "origin").agg(
        F.count("*").cast("int").alias("n"), F.sum("actual").alias("actual_total"),
        F.sum("predicted").alias("predicted_total"))
    bias = F.when(F.col("actual_total") != 0,
                  (F.col("predicted_total") - F.col("actual_total")) / F.col("actual_total"))
    return agg.withColumn("bias", bias).withColumn(
        "drift", F.coalesce(F.abs(F.col("bias")) > limit, F.lit(False)))


def horizon_totals(log: DataFrame) -> DataFrame:
    fut = dedupe_log(log).filter(F.col("actual").isNull())
    both = F.col("lower").isNotNull() & F.col("upper").isNotNull()
    return fut.groupBy("version", "model", "origin").agg(
        F.countDistinct("series_id").alias("n_series"),
        F.sum("predicted").alias("predicted_total"),
        F.sum(F.when(both, F.col("lower"))).alias("lower_total"),
        F.sum(F.when(both, F.col("upper"))).alias("upper_total"),
        F.sum(F.col("predicted").isNull().cast("bigint")).alias("n_failed"))


def simplex_grid(n_models: int, step: float = 0.05) -> np.ndarray:
    """All weight vectors of non-negative multiples of ``step`` summing to 1."""
    units = int(round(1 / step))
    rows = [c for c in itertools.product(range(units + 1), repeat=n_models - 1) if sum(c) <= units]
    grid = np.array([list(c) + [units - sum(c)] for c in rows], dtype=np.int64)
    return grid


def ensemble_weights(log: DataFrame, step: float = 0.05) -> DataFrame:
    """Per version, convex weights on a ``step`` grid minimising pooled MAPE on
    the earliest origin; ties go to the vector largest in model-name order.
    The chosen ensemble is then scored on the later origins."""
    spark = log.sparkSession
    d = dedupe_log(log).filter(F.col("model") != "ensemble")
    models = (d.select("version", "model").distinct()
              .groupBy("version").agg(F.sort_array(F.collect_list("model")).alias("models")))
    first_origin = d.groupBy("version").agg(F.min("origin").alias("first_origin"))
    # Model lists are tiny (a handful of names per version).
    model_lists = {r["version"]: r["models"] for r in models.collect()}

    # One row per (version, origin, series, month) with a prediction per model.
    wide = d.groupBy("version", "origin", "series_id", "target_month").agg(
        F.first("actual", ignorenulls=True).alias("actual"),
        F.map_from_entries(F.collect_list(F.when(F.col("predicted").isNotNull(),
                                                 F.struct("model", "predicted")))).alias("preds"))
    wide = wide.filter(F.col("actual").isNotNull() & (F.col("actual") != 0))
    wide = wide.join(F.broadcast(first_origin), "version")

    results = []
    for version, names in sorted(model_lists.items()):
        vec = F.array(*[F.col("preds")[m] for m in names])
        rows = wide.filter(F.col("version") == version) \
                   .withColumn("p", vec).filter(F.forall("p", lambda x: x.isNotNull()))
        val = rows.filter(F.col("origin") == F.col("first_origin")).select("actual", "p")
        test = rows.filter(F.col("origin") > F.col("first_origin")).select("actual", "p")
        grid = simplex_grid(len(names), step)
        sums = _grid_ape_sums(val, grid, len(names))
        best = sums.select(
            "g", (100 * F.col("ape") / F.col("n")).alias("mape")).collect()
        if not best:
            continue
        units = int(round(1 / step))
        # Ties within rounding noise go to the lexicographically largest vector.
        ranked = sorted(((round(r["mape"], 9), tuple(-int(x) for x in grid[r["g"]]), r["g"], r["mape"])
                         for r in best))
        g = ranked[0][2]
        val_mape = ranked[0][3]
        weights = grid[g] / units
        test_mape = _weighted_mape(test, weights)
        for name, w in zip(names, weights):
            results.append((version, name, float(w), float(val_mape),
                            None if test_mape is None else float(test_mape)))
    schema = "version string, model string, weight double, val_mape double, test_mape double"
    return spark.createDataFrame(results, schema)


def _add_errors(total: np.ndarray, actual: np.ndarray, predicted: np.ndarray, weights: np.ndarray) -> None:
    """Add |a - w . p| / |a| of all rows to the total of every weight vector,
    for so few rows and vectors at a time that memory doesn't grow with either."""
    for row in range(0, len(actual), 256):
        a, p = actual[row:row + 256, None], predicted[row:row + 256]
        for start in range(0, len(weights), 2048):
            errors = p @ weights[start:start + 2048].T
            np.abs(np.subtract(errors, a, out=errors), out=errors)
            total[start:start + 2048] += np.divide(errors, np.abs(a), out=errors).sum(axis=0)


def _grid_ape_sums(rows: DataFrame, grid: np.ndarray, n_models: int) -> DataFrame:
    """Sum over rows of |a - grid_w . p| / |a| for every grid vector.

    Each task multiplies its batch of rows with the whole grid in numpy and
    emits one partial sum per grid vector; Spark adds the partials."""
    weights = grid.astype(np.float64) / grid.sum(axis=1, keepdims=True)
    schema = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("ape", T.DoubleType()),
                           T.StructField("n", T.LongType())])

    def kernel(batches):
        acc = np.zeros(len(weights))
        n = 0
        for b in batches:
            if len(b) == 0:
                continue
            a = b["actual"].to_numpy(dtype=np.float64)
            p = np.stack(b["p"].to_numpy()).astype(np.float64).reshape(len(b), n_models)
            _add_errors(acc, a, p, weights)
            n += len(b)
        if n:
            yield pd.DataFrame({"g": np.arange(len(weights), dtype=np.int32), "ape": acc,
                                "n": np.full(len(weights), n, dtype=np.int64)})

    ship_code(rows.sparkSession)
    partial = rows.mapInPandas(kernel, schema)
    return partial.groupBy("g").agg(F.sum("ape").alias("ape"), F.sum("n").alias("n"))


def _weighted_mape(rows: DataFrame, weights: np.ndarray):
    ens = F.aggregate(F.zip_with("p", F.array(*[F.lit(float(w)) for w in weights]),
                                 lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    return rows.agg(100 * F.avg(F.abs(F.col("actual") - ens) / F.abs("actual"))).collect()[0][0]


def mape_without_outliers(log: DataFrame, zscores: DataFrame) -> DataFrame:
    """Pooled MAPE per (version, model, origin) with and without target months
    flagged as same-month outliers of the total sales series."""
    flagged = zscores.filter("is_outlier").select(F.col("year_month").alias("target_month"),
                                                  F.lit(True).alias("flag"))
    d = dedupe_log(log).filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull()
                               & (F.col("actual") != 0))
    # The outlier months are at most one per month of history: a bounded broadcast.
    d = d.join(F.broadcast(flagged), "target_month", "left")
    ape = F.abs(F.col("actual") - F.col("predicted")) / F.abs("actual")
    keep = F.col("flag").isNull()
    return d.groupBy("version", "model", "origin").agg(
        F.count("*").alias("n"),
        (100 * F.avg(ape)).alias("mape"),
        F.sum(keep.cast("bigint")).alias("n_kept"),
        (100 * F.avg(F.when(keep, ape))).alias("mape_without_outliers"),
        F.countDistinct(F.when(~keep, F.col("target_month"))).alias("n_outlier_months"))


# Reference SQL (DuckDB) of the forecast-log queries.
_LOG = "SELECT DISTINCT * FROM forecast_log"

FORECAST_BACKTEST_SQL = f"""
SELECT version, model, origin, count(*) AS n, count(DISTINCT series_id) AS n_series,
       100 * avg(abs(actual - predicted) / abs(actual)) FILTER (WHERE actual <> 0) AS mape,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse, avg(abs(actual - predicted)) AS mae
FROM ({_LOG}) l WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL"""

FORECAST_VERSION_COMPARE_SQL = f"""
WITH b AS ({FORECAST_BACKTEST_SQL}),
r AS (SELECT origin, version, model, mape,
             row_number() OVER (PARTITION BY origin, version ORDER BY mape NULLS LAST, model) AS rn
      FROM b),
v1 AS (SELECT origin, CASE WHEN mape IS NOT NULL THEN model END AS m, mape FROM r WHERE version = 'v1' AND rn = 1),
v2 AS (SELECT origin, CASE WHEN mape IS NOT NULL THEN model END AS m, mape FROM r WHERE version = 'v2' AND rn = 1)
SELECT origin, v1.m AS best_v1_model, v1.mape AS best_v1_mape, v2.m AS best_v2_model, v2.mape AS best_v2_mape,
       v2.mape - v1.mape AS change,
       CASE WHEN v1.mape <> 0 THEN 100 * (v2.mape - v1.mape) / v1.mape END AS change_pct
FROM v1 JOIN v2 USING (origin)"""

FORECAST_INTERVALS_SQL = f"""
WITH l AS ({_LOG}),
q AS (SELECT version, model, step, quantile_cont(actual - predicted, 0.1) AS q10,
             quantile_cont(actual - predicted, 0.9) AS q90
      FROM l WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL)
SELECT version, series_id, model, origin, step, predicted, predicted + q10 AS lower, predicted + q90 AS upper
FROM l LEFT JOIN q USING (version, model, step) WHERE actual IS NULL AND predicted IS NOT NULL"""

FORECAST_BAND_COVERAGE_SQL = f"""
SELECT version, model, step, count(*) AS n,
       count(*) FILTER (WHERE lower <= actual AND actual <= upper) AS n_inside,
       count(*) FILTER (WHERE lower <= actual AND actual <= upper) / count(*) AS coverage,
       avg((upper - lower) / predicted) FILTER (WHERE predicted <> 0) AS mean_width
FROM ({_LOG}) l WHERE actual IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL GROUP BY ALL"""

FORECAST_MONITOR_SQL = f"""
SELECT version, series_id, model, origin, CAST(count(*) AS INTEGER) AS n, sum(actual) AS actual_total,
       sum(predicted) AS predicted_total,
       CASE WHEN sum(actual) <> 0 THEN (sum(predicted) - sum(actual)) / sum(actual) END AS bias,
       coalesce(abs(CASE WHEN sum(actual) <> 0 THEN (sum(predicted) - sum(actual)) / sum(actual) END) > 0.2,
                false) AS drift
FROM ({_LOG}) l WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL"""

FORECAST_HORIZON_TOTALS_SQL = f"""
SELECT version, model, origin, count(DISTINCT series_id) AS n_series, sum(predicted) AS predicted_total,
       sum(lower) FILTER (WHERE lower IS NOT NULL AND upper IS NOT NULL) AS lower_total,
       sum(upper) FILTER (WHERE lower IS NOT NULL AND upper IS NOT NULL) AS upper_total,
       count(*) FILTER (WHERE predicted IS NULL) AS n_failed
FROM ({_LOG}) l WHERE actual IS NULL GROUP BY ALL"""
