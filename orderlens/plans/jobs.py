"""Whole forecasting and segmentation jobs.

Each job takes its input DataFrames and an output folder, writes its side
tables (predictions, comparisons, profiles, saved models) there and returns
its headline table.  Candidate models run as Spark jobs; only small summary
rows (one per model, per k or per grid setting) come back to the driver to
pick the winner.
"""

from __future__ import annotations

import os
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import seriesmath as sm
from orderlens.operators import clustering, evaluation, forecasting, segments, series
from orderlens.operators.supervised import parallel_map
from orderlens.session import cut_lineage, ship_code

H = 6
Z80 = 1.2815515655446004  # two-sided 80% normal quantile


# ---------------------------------------------------------------- forecasting job

def _point_metrics(pred: DataFrame) -> DataFrame:
    """mape (percent, months with actual 0 skipped), rmse and mae per model."""
    e = F.col("actual") - F.col("predicted")
    return pred.groupBy("model").agg(
        (100 * F.avg(F.when(F.col("actual") != 0, F.abs(e) / F.abs("actual")))).alias("mape"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"))


def _future_panel(panel: DataFrame, h: int) -> DataFrame:
    """All months as training rows plus h empty months after each series' last
    month as test rows, so the per-series forecasters forecast the future."""
    last = panel.groupBy("series_id").agg(F.max("year_month").alias("_last"))
    fut = last.select("series_id", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("_s"), "_last") \
              .select("series_id", F.add_months("_last", F.col("_s")).alias("year_month"),
                      F.lit(None).cast("double").alias("sales"), F.lit("test").alias("split"))
    return panel.select("series_id", "year_month", F.col("sales").cast("double"),
                        F.lit("train").alias("split")).unionByName(fut)


def sales_forecaster_job(monthly: DataFrame, out_dir: str, targets: DataFrame | None = None,
                         h: int = H) -> DataFrame:
    """Hold out the last ``h`` months of the monthly total series, score naive,
    seasonal AR, trend + Fourier and pooled boosted trees on them (each fitted
    on the training months only), pick the lowest MAPE, refit it on all months
    and write an ``h``-month forecast with an 80% band."""
    spark = monthly.sparkSession
    panel = cut_lineage(monthly.select(F.lit("total").alias("series_id"), "year_month",
                                       F.col("sales").cast("double").alias("sales")))
    split = cut_lineage(series.holdout_tail_split(panel, h))
    candidates = {
        "naive": lambda: forecasting.naive_forecast(split),
        "seasonal_ar": lambda: forecasting.seasonal_ar_forecast(split),
        "trend_fourier": lambda: forecasting.trend_fourier_forecast(split),
        "gbt_lags": lambda: forecasting.gbt_lag_forecast(split),
    }

    def score(item):
        name, run = item
        try:
            p = run().select("series_id", "year_month", "actual", "predicted")
            return cut_lineage(p.withColumn("model", F.lit(name))), None
        except Exception as exc:  # a failing candidate is reported and skipped
            return None, (name, f"{type(exc).__name__}: {str(exc)[:500]}")
    # The candidates are independent fits, submitted together.
    scored = parallel_map(score, candidates.items())
    preds = [p for p, _ in scored if p is not None]
    failures = [e for _, e in scored if e is not None]
    if failures:
        spark.createDataFrame(failures, "model string, error string") \
             .write.mode("overwrite").parquet(os.path.join(out_dir, "failures"))
    test_preds = reduce(DataFrame.unionByName, preds)
    test_preds.write.mode("overwrite").parquet(os.path.join(out_dir, "test_predictions"))
    metrics = _point_metrics(spark.read.parquet(os.path.join(out_dir, "test_predictions")))
    # One row per candidate model: four rows.
    rows = sorted(metrics.collect(), key=lambda r: (r["mape"] if r["mape"] is not None else float("inf"),
                                                    r["model"]))
    best = rows[0]
    comparison = spark.createDataFrame(
        [(r["model"], r["mape"], r["rmse"], r["mae"], r["model"] == best["model"]) for r in rows],
        "model string, mape double, rmse double, mae double, is_best boolean")
    comparison.write.mode("overwrite").parquet(os.path.join(out_dir, "comparison"))

    # Refit the winner on every month and forecast h months ahead.
    fut = cut_lineage(_future_panel(panel, h))
    name = best["model"]
    if name == "naive":
        chosen = forecasting.naive_forecast(split).select("chosen").first()["chosen"]
        f = forecasting.naive_forecast(fut).select(
            "series_id", "year_month",
            (F.col("seasonal_naive") if chosen == "seasonal" else F.col("naive_last")).alias("predicted"))
    elif name == "seasonal_ar":
        f = forecasting.seasonal_ar_forecast(fut)
    elif name == "trend_fourier":
        f = forecasting.trend_fourier_forecast(fut)
    else:
        f = forecasting.recursive_forecast(panel, h)
    band = Z80 * float(best["rmse"] or 0.0)
    future = f.select("series_id", "year_month", "predicted").withColumns({
        "lower": F.col("predicted") - F.lit(band), "upper": F.col("predicted") + F.lit(band),
        "model": F.lit(name)})
    if name == "trend_fourier":
        future = f.select("series_id", "year_month", "predicted", "lower", "upper", F.lit(name).alias("model"))
    future.write.mode("overwrite").parquet(os.path.join(out_dir, "future_forecast"))
    evaluation.check_targets(spark, targets, "sales_forecaster", {"mape": best["mape"]}) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "target_check"))
    return spark.read.parquet(os.path.join(out_dir, "comparison"))


# ---------------------------------------------------------------- second forecasting job

V2_MODELS = ("ets", "theta", "seasonal_ar", "trend_fourier")
V2_SCHEMA = T.StructType([T.StructField("series_id", T.StringType()),
                          T.StructField("year_month", T.DateType()),
                          T.StructField("model", T.StringType()),
                          T.StructField("predicted", T.DoubleType()),
                          T.StructField("actual", T.DoubleType()),
                          T.StructField("weight", T.DoubleType()),
                          T.StructField("validation_mape", T.DoubleType()),
                          T.StructField("lambda", T.DoubleType())])


def _v2_models(y: np.ndarray, months: np.ndarray, future_months: np.ndarray, lam: float | None) -> dict:
    """The four forecasts of ``len(future_months)`` months from ``y``; the
    smoothing models run on the Box-Cox scale when a power was found."""
    h = len(future_months)
    z = sm.boxcox(y, lam) if lam is not None else y
    back = (lambda v: sm.inv_boxcox(np.asarray(v, float), lam)) if lam is not None else (lambda v: v)
    out = {"ets": back(sm.ets(z, h)), "theta": back(sm.theta(z, months, future_months))}
    out["seasonal_ar"] = back(sm.seasonal_ar(z, h)[0]) if len(z) >= 13 else back(sm.damped_trend(z, h))
    out["trend_fourier"] = sm.trend_fourier(y, months, future_months)[0]
    return out


def _v2_group(pdf: pd.DataFrame, h: int) -> pd.DataFrame:
    pdf = pdf.sort_values("year_month")
    sid = pdf["series_id"].iloc[0]
    y = pdf["sales"].to_numpy(float)
    ym = pd.to_datetime(pdf["year_month"])
    months = ym.dt.month.to_numpy()
    if len(y) < 2 * h:
        # Too short to validate on: every model repeats the last month.
        dates = pd.date_range(ym.iloc[-1] + pd.offsets.MonthBegin(1), periods=h, freq="MS").date
        return pd.concat([pd.DataFrame({"series_id": sid, "year_month": dates, "model": m, "predicted": y[-1], "actual": np.nan,
                                        "weight": 1.0 if m == "ensemble" else 1.0 / len(V2_MODELS), "validation_mape": np.nan,
                                        "lambda": np.nan}) for m in (*V2_MODELS, "ensemble")], ignore_index=True)
    lam = sm.boxcox_lambda(y[:-h])[0] if (y > 0).all() else None
    # Validation origin: fit on all but the last h months, score those months.
    val = _v2_models(y[:-h], months[:-h], months[-h:], lam)
    err = {m: sm.mape(y[-h:], p) for m, p in val.items()}
    inv = {m: (1.0 / e if np.isfinite(e) and e > 0 else 0.0) for m, e in err.items()}
    total = sum(inv.values())
    weights = {m: (v / total if total > 0 else 1.0 / len(inv)) for m, v in inv.items()}
    # Future: refit on every month, h months past the last one.
    fut_dates = pd.date_range(ym.iloc[-1] + pd.offsets.MonthBegin(1), periods=h, freq="MS")
    lam_all = sm.boxcox_lambda(y)[0] if (y > 0).all() else None
    fut = _v2_models(y, months, fut_dates.month.to_numpy(), lam_all)
    frames = []
    for m in V2_MODELS:
        frames.append(pd.DataFrame({"series_id": sid, "year_month": fut_dates.date, "model": m,
                                    "predicted": np.asarray(fut[m], float), "actual": np.nan,
                                    "weight": weights[m], "validation_mape": err[m], "lambda": lam_all}))
    ens = sum(weights[m] * np.asarray(fut[m], float) for m in V2_MODELS)
    ens_val = sum(weights[m] * np.asarray(val[m], float) for m in V2_MODELS)
    frames.append(pd.DataFrame({"series_id": sid, "year_month": fut_dates.date, "model": "ensemble",
                                "predicted": ens, "actual": np.nan, "weight": 1.0,
                                "validation_mape": sm.mape(y[-h:], ens_val), "lambda": lam_all}))
    return pd.concat(frames, ignore_index=True)


def sales_forecast_job_v2(panel: DataFrame, out_dir: str, h: int = H) -> DataFrame:
    """Per series (one grouped-map task each): Box-Cox power from the training
    months, damped Holt-Winters, theta and seasonal AR on the transformed
    scale, trend + Fourier on log sales; inverse-MAPE ensemble weights from a
    validation origin ``h`` months before the end; all refitted on every
    month for an ``h``-month forecast.  Writes the forecasts and the weights."""
    spark = panel.sparkSession
    ship_code(spark)
    out = panel.select("series_id", "year_month", F.col("sales").cast("double")) \
               .groupBy("series_id").applyInPandas(lambda p: _v2_group(p, h), V2_SCHEMA)
    out.write.mode("overwrite").parquet(os.path.join(out_dir, "forecasts"))
    res = spark.read.parquet(os.path.join(out_dir, "forecasts"))
    res.select("series_id", "model", "weight", "validation_mape", "lambda").dropDuplicates(["series_id", "model"]) \
       .write.mode("overwrite").parquet(os.path.join(out_dir, "weights"))
    return res.select("series_id", "year_month", "model", "predicted", "weight", "validation_mape")


# ---------------------------------------------------------------- segmentation job

def _validity(labels: DataFrame, prep: DataFrame) -> DataFrame:
    """Silhouette, Davies-Bouldin and Calinski-Harabasz per candidate ``run``
    over its non-noise members, and the smallest cluster's share of them."""
    members = labels.filter(F.col("cluster") >= 0)
    points = members.join(prep, "customer_id")
    sil = segments.shared_silhouette(members, prep)
    db = segments.davies_bouldin(points, group="run", dim=clustering.DIM)
    ch = segments.calinski_harabasz(points, group="run", dim=clustering.DIM)
    noise = labels.groupBy("run").agg(F.sum((F.col("cluster") < 0).cast("bigint")).alias("n_noise"))
    smallest = members.groupBy("run", "cluster").count().groupBy("run").agg(
        (F.min("count") / F.sum("count")).alias("smallest_share"))
    return reduce(lambda x, y: x.join(y, "run", "left"), (sil, db, ch, noise, smallest))


def _kmeans_candidate(prep: DataFrame, k: int) -> tuple[str, DataFrame, dict]:
    model, data = clustering.kmeans_fit(prep, k)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    return f"kmeans-k{k}", clustering.assign_to_centres(data, centres), {"kind": "centres", "centres": centres}


def _finish_segments(rfm: DataFrame, prep: DataFrame, labels: DataFrame, run: str, model: dict, names, out_dir: str) -> DataFrame:
    """Profile and name the clusters of the chosen ``run``, save its model with
    the names, and return (model_id, customer_id, cluster, segment_name)."""
    spark = rfm.sparkSession
    assigned = labels.filter(F.col("run") == run).select(F.col("run").alias("model_id"), "customer_id", F.col("cluster").cast("int"))
    segments.cluster_profile(assigned.filter(F.col("cluster") >= 0), rfm).write.mode("overwrite").parquet(os.path.join(out_dir, "profiles"))
    named = names(spark.read.parquet(os.path.join(out_dir, "profiles"))).select("model_id", "cluster", "segment_name")
    named.write.mode("overwrite").parquet(os.path.join(out_dir, "model", "names"))
    core = labels.filter((F.col("run") == run) & F.col("is_core")).join(prep, "customer_id") if model["kind"] == "density" else None
    clustering.save_model(model, core, os.path.join(out_dir, "model"), spark)
    # One row per cluster.
    return assigned.join(F.broadcast(spark.read.parquet(os.path.join(out_dir, "model", "names"))), ["model_id", "cluster"], "left")


def _recommend(assigned: DataFrame, playbook: DataFrame, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "recommendations")
    segments.segment_recommendations(segments.segment_shares(assigned.na.fill({"segment_name": "Noise"})), playbook) \
        .write.mode("overwrite").parquet(path)
    return assigned.sparkSession.read.parquet(path)


def customer_segmenter_job(rfm: DataFrame, out_dir: str, playbook: DataFrame | None = None,
                           targets: DataFrame | None = None) -> DataFrame:
    """Prepare the RFM features, cluster them with k-means (k = 3..8), the
    density grid, divisive k-means and a Gaussian mixture, keep the candidate
    with the highest silhouette among those with 2 to 10 clusters, then
    profile and name its segments and save its model for ``score_customers``.
    Returns one row per customer."""
    spark = rfm.sparkSession
    rfm = cut_lineage(rfm)
    prep = cut_lineage(segments.cluster_prep(rfm, stats_path=os.path.join(out_dir, "model", "scaler")))

    def density(_):
        best = clustering.dbscan_grid(prep).filter("chosen").first()
        if best is None:
            return None
        return f"dbscan-eps{best['eps']}-m{best['min_samples']}", clustering.dbscan_segments(prep, best["eps"], best["min_samples"]), \
            {"kind": "density", "radius": best["eps"]}

    def bisecting(k):
        splits = clustering.bisecting_splits(prep, k)
        return f"bisecting-k{k}", clustering.apply_splits(prep, splits), {"kind": "splits", "splits": splits}

    def mixture(k):
        data = clustering.packed(clustering.vectors(prep))
        fitted = clustering.gmm_fit(data, k)
        return f"gmm-k{k}", fitted.transform(data).withColumnRenamed("prediction", "cluster"), {"kind": "mixture", "fitted": fitted}

    # Every candidate is an independent fit; they are submitted together.
    tasks = [(density, None)] + [(partial(_kmeans_candidate, prep), k) for k in range(3, 9)] + [(fn, k) for k in (4, 5) for fn in (bisecting, mixture)]
    found = [r for r in parallel_map(lambda t: t[0](t[1]), tasks, parallelism=4) if r is not None]
    labels = cut_lineage(reduce(DataFrame.unionByName, (rows.select(
        F.lit(run).alias("run"), "customer_id", F.col("cluster").cast("int").alias("cluster"),
        (F.col("is_core") if "is_core" in rows.columns else F.lit(None).cast("boolean")).alias("is_core")) for run, rows, _ in found)))
    comparison = cut_lineage(_validity(labels, prep))
    comparison.write.mode("overwrite").parquet(os.path.join(out_dir, "comparison"))
    best = comparison.filter(F.col("n_clusters").between(2, 10) & F.col("silhouette").isNotNull()) \
        .orderBy(F.col("silhouette").desc(), "run").first()
    model = {run: model for run, _, model in found}[best["run"]]
    assigned = _finish_segments(rfm, prep, labels, best["run"], model, segments.segment_names_v1, out_dir)
    assigned.select("customer_id", "cluster", "segment_name").write.mode("overwrite").parquet(os.path.join(out_dir, "segments"))
    if playbook is not None:
        _recommend(assigned, playbook, out_dir)
    evaluation.check_targets(spark, targets, "customer_segmenter", {"silhouette": best["silhouette"]}) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "target_check"))
    return spark.read.parquet(os.path.join(out_dir, "segments"))


def score_customers(rfm: DataFrame, model_dir: str) -> DataFrame:
    """(customer_id, cluster, segment_name) under the model that a segmentation
    job saved, with its bounds and scaling; nothing is fitted."""
    read = rfm.sparkSession.read.parquet
    clusters = clustering.apply_model(segments.scaled_features(rfm, read(f"{model_dir}/scaler")), model_dir)
    # One row per cluster.
    names = F.broadcast(read(f"{model_dir}/names").select("cluster", "segment_name"))
    return clusters.withColumn("cluster", F.col("cluster").cast("int")).join(names, "cluster", "left") \
        .select("customer_id", "cluster", "segment_name")


def marketing_segments_job(rfm: DataFrame, out_dir: str, playbook: DataFrame, min_silhouette: float = 0.25,
                           min_share: float = 0.05) -> DataFrame:
    """Four or five customer segments that marketing can use.  K-means with five
    clusters is taken if it separates them well enough and none is too small,
    else that with four, else the better separated.  Writes the comparison,
    the profiles, the model, and the playbook's advice per segment."""
    spark = rfm.sparkSession
    rfm = cut_lineage(rfm)
    prep = cut_lineage(segments.cluster_prep(rfm, stats_path=os.path.join(out_dir, "model", "scaler")))
    found = parallel_map(partial(_kmeans_candidate, prep), (4, 5))
    labels = cut_lineage(reduce(DataFrame.unionByName, (rows.select(F.lit(run).alias("run"), "customer_id", "cluster") for run, rows, _ in found)))
    usable = (F.col("silhouette") >= min_silhouette) & (F.col("smallest_share") >= min_share)
    comparison = cut_lineage(_validity(labels, prep).withColumn("usable", F.coalesce(usable, F.lit(False))))
    comparison.write.mode("overwrite").parquet(os.path.join(out_dir, "comparison"))
    best = comparison.orderBy(F.desc("usable"), F.when(F.col("usable"), F.col("n_clusters")).desc(), F.col("silhouette").desc_nulls_last(), "run").first()
    model = {run: model for run, _, model in found}[best["run"]]
    assigned = _finish_segments(rfm, prep, labels, best["run"], model, segments.segment_names_v2, out_dir)
    # One row per segment.
    advice = F.broadcast(_recommend(assigned, playbook, out_dir).select("segment_name", "priority", "contact_frequency"))
    assigned.join(advice, "segment_name", "left").join(rfm.select("customer_id", "recency", "frequency", "monetary"), "customer_id").select(
        "customer_id", "cluster", "segment_name", "recency", "frequency", "monetary", "priority", "contact_frequency") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "segments"))
    return spark.read.parquet(os.path.join(out_dir, "segments"))
