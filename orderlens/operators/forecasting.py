"""Forecasters for panels of monthly sales series.

* naive / seasonal naive: pure DataFrame aggregation (``max_by`` per series
  and calendar month, joined back to the test months);
* seasonal AR, trend + Fourier, damped Holt-Winters, theta, Box-Cox: one fit
  per series in a grouped map (``applyInPandas``) -- Spark spreads the series
  over tasks, each fit sees only its own few dozen months;
* boosted trees on lag features: one Spark ML model pooled over all series,
  tuned on expanding time folds, with a recursive multi-step loop in which
  each step is a narrow projection of the per-series state (no shuffle).
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import seriesmath as sm
from orderlens.operators.series import holdout_tail_split
from orderlens.session import cut_lineage, ship_code

H = 6


def _months(s: pd.Series) -> np.ndarray:
    return pd.to_datetime(s).dt.month.to_numpy()


def _split_frames(pdf: pd.DataFrame):
    pdf = pdf.sort_values("year_month")
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    return train, test


# ---------------------------------------------------------------- naive

def naive_forecast(split_panel: DataFrame) -> DataFrame:
    """Last training value and same calendar month of the latest earlier year
    (else the last value); per series keep seasonal when its test MAPE is
    strictly lower."""
    train = split_panel.filter(F.col("split") == "train")
    test = split_panel.filter(F.col("split") == "test")
    last = train.groupBy("series_id").agg(F.max_by("sales", "year_month").alias("naive_last"))
    same = train.groupBy("series_id", F.month("year_month").alias("m")) \
                .agg(F.max_by("sales", "year_month").alias("same_month"))
    t = test.withColumn("m", F.month("year_month")).join(last, "series_id") \
            .join(same, ["series_id", "m"], "left") \
            .select("series_id", "year_month", F.col("sales").alias("actual"), "naive_last",
                    F.coalesce("same_month", "naive_last").alias("seasonal_naive"))
    ape = lambda c: F.when(F.col("actual") != 0, F.abs(F.col("actual") - F.col(c)) / F.abs("actual"))
    choice = t.groupBy("series_id").agg(F.avg(ape("naive_last")).alias("m_last"),
                                        F.avg(ape("seasonal_naive")).alias("m_seas"))
    chosen = F.when(F.col("m_seas") < F.col("m_last"), "seasonal").otherwise("last")
    return t.join(choice, "series_id").withColumn("chosen", chosen).select(
        "series_id", "year_month", "actual", "naive_last", "seasonal_naive", "chosen",
        F.when(F.col("chosen") == "seasonal", F.col("seasonal_naive"))
         .otherwise(F.col("naive_last")).alias("predicted"))


# ---------------------------------------------------------------- per-series fits

POINT_SCHEMA = T.StructType([T.StructField("series_id", T.StringType()),
                             T.StructField("year_month", T.DateType()),
                             T.StructField("actual", T.DoubleType()),
                             T.StructField("predicted", T.DoubleType())])
BAND_SCHEMA = T.StructType(POINT_SCHEMA.fields + [T.StructField("lower", T.DoubleType()),
                                                  T.StructField("upper", T.DoubleType())])


def _point_frame(test: pd.DataFrame, pred: np.ndarray, **extra) -> pd.DataFrame:
    out = pd.DataFrame({"series_id": test["series_id"].to_numpy(),
                        "year_month": test["year_month"].to_numpy(),
                        "actual": test["sales"].to_numpy(dtype=float),
                        "predicted": np.asarray(pred, dtype=float)})
    for k, v in extra.items():
        out[k] = np.asarray(v, dtype=float)
    return out


def _seasonal_ar_group(pdf: pd.DataFrame) -> pd.DataFrame:
    train, test = _split_frames(pdf)
    if len(train) < 13 or test.empty:
        return pd.DataFrame(columns=[f.name for f in POINT_SCHEMA.fields])
    pred, _ = sm.seasonal_ar(train["sales"].to_numpy(float), len(test))
    return _point_frame(test, pred)


def seasonal_ar_forecast(split_panel: DataFrame) -> DataFrame:
    """Regression on lag 1 and lag 12 (order chosen on a validation tail of the
    training months), forecasting the test months recursively."""
    ship_code(split_panel.sparkSession)
    return split_panel.select("series_id", "year_month", "sales", "split") \
        .groupBy("series_id").applyInPandas(_seasonal_ar_group, POINT_SCHEMA)


def _last_value(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Forecast of a series too short for a model: its last month, or 0."""
    return np.full(len(test), train["sales"].iloc[-1] if len(train) else 0.0, float)


def _trend_fourier_group(pdf: pd.DataFrame) -> pd.DataFrame:
    train, test = _split_frames(pdf)
    if test.empty:
        return pd.DataFrame(columns=[f.name for f in BAND_SCHEMA.fields])
    if len(train) < 2:
        last = _last_value(train, test)
        return _point_frame(test, last, lower=last, upper=last)
    pred, lo, hi, _ = sm.trend_fourier(train["sales"].to_numpy(float), _months(train["year_month"]),
                                       _months(test["year_month"]))
    return _point_frame(test, pred, lower=lo, upper=hi)


def trend_fourier_forecast(split_panel: DataFrame) -> DataFrame:
    ship_code(split_panel.sparkSession)
    return split_panel.select("series_id", "year_month", "sales", "split") \
        .groupBy("series_id").applyInPandas(_trend_fourier_group, BAND_SCHEMA)


def _ets_group(pdf: pd.DataFrame) -> pd.DataFrame:
    train, test = _split_frames(pdf)
    if test.empty:
        return pd.DataFrame(columns=[f.name for f in POINT_SCHEMA.fields])
    if len(train) < 2:
        return _point_frame(test, _last_value(train, test))
    return _point_frame(test, sm.ets(train["sales"].to_numpy(float), len(test)))


def ets_forecast(split_panel: DataFrame) -> DataFrame:
    """Damped additive Holt-Winters (season 12) per series."""
    ship_code(split_panel.sparkSession)
    return split_panel.select("series_id", "year_month", "sales", "split") \
        .groupBy("series_id").applyInPandas(_ets_group, POINT_SCHEMA)


def _theta_group(pdf: pd.DataFrame) -> pd.DataFrame:
    train, test = _split_frames(pdf)
    if test.empty:
        return pd.DataFrame(columns=[f.name for f in POINT_SCHEMA.fields])
    if len(train) < 2:
        return _point_frame(test, _last_value(train, test))
    pred = sm.theta(train["sales"].to_numpy(float), _months(train["year_month"]),
                    _months(test["year_month"]))
    return _point_frame(test, pred)


def theta_forecast(split_panel: DataFrame) -> DataFrame:
    """Theta method per series, seasonally adjusted."""
    ship_code(split_panel.sparkSession)
    return split_panel.select("series_id", "year_month", "sales", "split") \
        .groupBy("series_id").applyInPandas(_theta_group, POINT_SCHEMA)


BOXCOX_SCHEMA = T.StructType([T.StructField("series_id", T.StringType()),
                              T.StructField("n", T.IntegerType()),
                              T.StructField("lambda", T.DoubleType()),
                              T.StructField("loglik", T.DoubleType())])


def _boxcox_group(pdf: pd.DataFrame) -> pd.DataFrame:
    train, _ = _split_frames(pdf)
    y = train["sales"].to_numpy(float)
    lam = ll = None
    if len(y) >= 3 and (y > 0).all():
        lam, ll = sm.boxcox_lambda(y)
    return pd.DataFrame({"series_id": [pdf["series_id"].iloc[0]], "n": [len(y)],
                         "lambda": [lam], "loglik": [ll]})


def boxcox_lambda(split_panel: DataFrame) -> DataFrame:
    """Box-Cox power per series by profile likelihood on its training months."""
    ship_code(split_panel.sparkSession)
    return split_panel.select("series_id", "year_month", "sales", "split") \
        .groupBy("series_id").applyInPandas(_boxcox_group, BOXCOX_SCHEMA)


# ---------------------------------------------------------------- pooled lag model

LAG_FEATURES = ["sales_lag_1", "sales_lag_2", "sales_lag_3", "sales_rolling_mean_3",
                "sales_rolling_mean_6", "sales_rolling_std_3"]
CAL_FEATURES = ["month", "quarter", "year"]
SCALED = [f"r_{c}" for c in LAG_FEATURES]
GBT_GRID = [dict(maxDepth=d, maxIter=i, stepSize=s)
            for d, i, s in itertools.product((2, 3, 4), (10, 25), (0.1, 0.3))]


def lag_features(panel: DataFrame) -> DataFrame:
    """Per series: lag and rolling features of earlier months (as the monthly
    feature table defines them) plus calendar fields.  The model sees them
    divided by the 6-month rolling mean, so one pooled model fits series of
    any size; the target is scaled the same way."""
    w = Window.partitionBy("series_id").orderBy("year_month")
    prev3, prev6 = w.rowsBetween(-3, -1), w.rowsBetween(-6, -1)
    y = F.col("sales")
    df = panel.withColumns({
        "sales_lag_1": F.lag(y, 1).over(w), "sales_lag_2": F.lag(y, 2).over(w),
        "sales_lag_3": F.lag(y, 3).over(w),
        "sales_rolling_mean_3": F.when(F.count(y).over(prev3) == 3, F.avg(y).over(prev3)),
        "sales_rolling_mean_6": F.when(F.count(y).over(prev6) == 6, F.avg(y).over(prev6)),
        "sales_rolling_std_3": F.when(F.count(y).over(prev3) == 3, F.stddev_samp(y).over(prev3)),
        "month": F.month("year_month"), "quarter": F.quarter("year_month"),
        "year": F.year("year_month"),
    })
    return _scale(df)


def _scale(df: DataFrame) -> DataFrame:
    base = F.when(F.abs(F.col("sales_rolling_mean_6")) > 1e-9, F.col("sales_rolling_mean_6")).otherwise(F.lit(1.0))
    return df.withColumn("_base", base).withColumns(
        {f"r_{c}": F.col(c) / F.col("_base") for c in LAG_FEATURES})


def _pipeline(params: dict, seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=SCALED + CAL_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="ratio", seed=seed, **params)
    return Pipeline(stages=[assembler, gbt])


def _training_rows(feats: DataFrame) -> DataFrame:
    return feats.na.drop(subset=LAG_FEATURES).withColumn("ratio", F.col("sales") / F.col("_base"))


def tune_lag_model(train_feats: DataFrame, grid: list[dict] = GBT_GRID, n_folds: int = 3,
                   parallelism: int = 8):
    """Pick GBT settings by three expanding folds over the training months
    (each fold trains on earlier months and tests the next block) by pooled MAPE."""
    # One row per (series, month): small, and read by every fit of the grid.
    rows = cut_lineage(_training_rows(train_feats))
    months = sorted(r[0] for r in rows.select("year_month").distinct().collect())
    n = len(months)
    t = n // (n_folds + 1)

    folds = [(n - (n_folds + 1 - k) * t, n - (n_folds - k) * t) for k in range(1, n_folds + 1)]
    folds = [(lo, hi) for lo, hi in folds if lo >= 1 and t > 0]

    def fold_mape(task):
        params, (lo, hi) = task
        tr = rows.filter(F.col("year_month") <= F.lit(months[lo - 1]))
        te = rows.filter((F.col("year_month") > F.lit(months[lo - 1]))
                         & (F.col("year_month") <= F.lit(months[hi - 1])))
        model = _pipeline(params).fit(tr)
        return model.transform(te).select(
            F.avg(F.when(F.col("sales") != 0,
                         F.abs(F.col("sales") - F.col("prediction") * F.col("_base"))
                         / F.abs("sales"))).alias("m")).first()["m"]

    # Every (grid point, fold) fit is an independent Spark job: submit several
    # at once, as CrossValidator(parallelism=...) does.
    tasks = [(params, fold) for params in grid for fold in folds]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        mapes = list(pool.map(fold_mape, tasks))
    scores = []
    for i in range(len(grid)):
        errs = [m for m in mapes[i * len(folds):(i + 1) * len(folds)] if m is not None]
        scores.append(float(np.mean(errs)) if errs else float("inf"))
    best = min(range(len(grid)), key=lambda i: (scores[i], i))
    return grid[best]


def recursive_lag_forecast(model, history: DataFrame, h: int = H) -> DataFrame:
    """Forecast h months after each series' last history month, feeding each
    prediction back as the lag of the next step.

    The per-series state is the last six values (a fixed-size array), so each
    step is a projection of one row per series followed by the model; the
    state is checkpointed between steps to keep the lineage short."""
    w = Window.partitionBy("series_id").orderBy(F.col("year_month").desc())
    tail = history.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 6)
    state = tail.groupBy("series_id").agg(
        F.max("year_month").alias("last_month"),
        F.transform(F.array_sort(F.collect_list(F.struct("year_month", "sales"))),
                    lambda s: s["sales"]).alias("hist"))
    outputs = []
    for step in range(1, h + 1):
        hist = F.col("hist")
        n = F.size(hist)
        at = lambda k: F.when(n >= k, F.element_at(hist, -k))
        last_k = lambda k: F.slice(hist, F.greatest(n - k + 1, F.lit(1)), F.least(n, F.lit(k)))
        mean_k = lambda k: F.when(n >= k, F.aggregate(last_k(k), F.lit(0.0), lambda a, x: a + x) / k)
        sq3 = F.aggregate(last_k(3), F.lit(0.0), lambda a, x: a + (x - mean_k(3)) * (x - mean_k(3)))
        target = F.add_months("last_month", step)
        feats = state.select(
            "series_id", "hist", "last_month", target.alias("year_month"),
            at(1).alias("sales_lag_1"), at(2).alias("sales_lag_2"), at(3).alias("sales_lag_3"),
            mean_k(3).alias("sales_rolling_mean_3"), mean_k(6).alias("sales_rolling_mean_6"),
            F.when(n >= 3, F.sqrt(sq3 / 2)).alias("sales_rolling_std_3"),
            F.month(target).alias("month"), F.quarter(target).alias("quarter"),
            F.year(target).alias("year"))
        scored = model.transform(_scale(feats).na.fill(0.0, subset=SCALED))
        scored = scored.withColumn("predicted", F.col("prediction") * F.col("_base"))
        step_out = cut_lineage(scored.select("series_id", "year_month", F.lit(step).alias("step"),
                                             "predicted", "hist", "last_month"))
        outputs.append(step_out.select("series_id", "year_month", "step", "predicted"))
        state = step_out.select("series_id", "last_month",
                                F.concat("hist", F.array("predicted")).alias("hist")) \
            .withColumn("hist", F.slice("hist", F.greatest(F.size("hist") - 5, F.lit(1)), F.lit(6)))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def gbt_lag_forecast(split_panel: DataFrame) -> DataFrame:
    """Pooled boosted-tree forecaster tuned on expanding folds of the training
    months; the test months are forecast recursively from training actuals."""
    train = cut_lineage(split_panel.filter(F.col("split") == "train")
                        .select("series_id", "year_month", "sales"))
    feats = cut_lineage(lag_features(train))
    params = tune_lag_model(feats)
    model = _pipeline(params).fit(_training_rows(feats))
    test = split_panel.filter(F.col("split") == "test").select("series_id", "year_month",
                                                                F.col("sales").alias("actual"))
    h = int(split_panel.filter(F.col("split") == "test").groupBy("series_id").count()
            .agg(F.max("count")).first()[0] or 0)
    fc = recursive_lag_forecast(model, train, max(h, 1))
    return test.join(fc.select("series_id", "year_month", "predicted"), ["series_id", "year_month"], "left") \
               .select("series_id", "year_month", "actual", F.coalesce("predicted", F.lit(0.0)).alias("predicted"))


def fit_lag_model(panel: DataFrame, tune: bool = True):
    feats = cut_lineage(lag_features(panel))
    params = tune_lag_model(feats) if tune else GBT_GRID[0]
    return _pipeline(params).fit(_training_rows(feats))


def recursive_forecast(panel: DataFrame, h: int = H) -> DataFrame:
    """Lag model fitted on all months; h months after each series' last month."""
    panel = cut_lineage(panel.select("series_id", "year_month", "sales"))
    model = fit_lag_model(panel)
    return recursive_lag_forecast(model, panel, h)


def hierarchical_forecast(panel: DataFrame, h: int = H) -> DataFrame:
    """Category series forecast h months after the panel's last month and summed
    bottom-up into the total, so the total equals the sum of its parts."""
    cats = panel.filter(F.col("series_id").startswith("category:"))
    last = panel.agg(F.max("year_month")).first()[0]
    # A category without sales of late had months of zero sales, not an earlier end.
    months = cats.groupBy("series_id").agg(F.min("year_month").alias("start")).select(
        "series_id", F.explode(F.sequence("start", F.lit(last), F.expr("interval 1 month"))).alias("year_month"))
    cats = months.join(cats, ["series_id", "year_month"], "left").select(
        "series_id", "year_month", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    fc = recursive_forecast(cats, h)
    fc = fc.withColumn("predicted", F.greatest(F.col("predicted"), F.lit(0.0)))
    end = F.add_months(F.lit(last), h)
    fc = fc.filter(F.col("year_month") > F.lit(last)).filter(F.col("year_month") <= end)
    total = fc.groupBy("year_month").agg(F.sum("predicted").alias("predicted")) \
              .withColumn("series_id", F.lit("total"))
    return fc.select("series_id", "year_month", "predicted").unionByName(
        total.select("series_id", "year_month", "predicted"))


# ---------------------------------------------------------------- weekly

WEEKLY_SCHEMA = T.StructType([T.StructField("week_start", T.DateType()),
                              T.StructField("actual", T.DoubleType()),
                              T.StructField("predicted", T.DoubleType())])


def _weekly_group(pdf: pd.DataFrame, h: int) -> pd.DataFrame:
    pdf = pdf.sort_values("week_start")
    y = pdf["sales"].to_numpy(float)
    woy = pdf["week_of_year"].to_numpy(int)
    n = len(y)
    n_train = n - h
    scale = np.mean(np.abs(y[:n_train])) or 1.0
    z = y / scale

    def row(hist, t):
        lag = lambda k: hist[t - k] if t - k >= 0 else np.nan
        rm = lambda k: np.mean(hist[t - k:t]) if t - k >= 0 else np.nan
        ang = 2 * np.pi * woy[t] / 52.0
        return [1.0, lag(1), lag(2), lag(4), lag(52), rm(4), rm(12), np.sin(ang), np.cos(ang)]

    X = np.array([row(z, t) for t in range(n_train)])
    ok = ~np.isnan(X).any(axis=1)
    coef = sm.ridge(X[ok], z[:n_train][ok], 1.0)
    hist = list(z[:n_train])
    preds = []
    for t in range(n_train, n):
        r = np.array(row(np.array(hist + [0.0]), t))
        r = np.where(np.isnan(r), np.nanmean(hist[-12:]), r)
        p = float(r @ coef)
        preds.append(p)
        hist.append(p)
    return pd.DataFrame({"week_start": pdf["week_start"].to_numpy()[n_train:],
                         "actual": y[n_train:], "predicted": np.array(preds) * scale})


def weekly_forecast(weeks: DataFrame, h: int = 12) -> DataFrame:
    """Ridge regression on week-of-year terms, lags 1/2/4/52 and rolling means,
    fitted on all but the last h weeks and run recursively over them.  The
    weekly total series is one group of a few hundred rows."""
    ship_code(weeks.sparkSession)
    return weeks.select(F.lit("total").alias("series_id"), "week_start", "week_of_year", "sales") \
        .groupBy("series_id").applyInPandas(lambda p: _weekly_group(p, h), WEEKLY_SCHEMA)


def monthly_panel_split(panel: DataFrame, h: int = H) -> DataFrame:
    return holdout_tail_split(panel, h)
