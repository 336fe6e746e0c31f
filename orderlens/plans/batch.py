"""Directory-level entry points: each function takes a session and the folder
holding the input tables and returns the result DataFrame (lazy; nothing is
collected).  They compose the readers, cleaning rules and operators.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import (clustering, cohorts, encoding, eda, evaluation, features, forecast_eval, forecasting, rfm,
                                 segments, series)
from orderlens.session import ensure_checkpoint_dir, input_digest, read_records, scratch_path, write_record
from orderlens.sources import cleaning
from orderlens.sources.tables import (read_forecast_log, read_model_predictions, read_order_lines,
                                      read_table, table_path)


# ------------------------------------------------------------------ inputs

def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(read_order_lines(spark, data_dir))


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load job: write the clean lines (fixed schema, parsed dates, canonical
    ship modes, repeats dropped), the quarantined rows with their reason and
    the counts; return the clean table as written."""
    from orderlens.plans import load_jobs
    out = scratch_path(spark, "load")
    load_jobs.load_job(read_order_lines(spark, data_dir), out)
    return spark.read.parquet(f"{out}/clean_lines")


def base_features(spark, data_dir):
    return features.base_features(clean(spark, data_dir))


def regressor_features(spark, data_dir):
    return features.regressor_features(base_features(spark, data_dir))


def classifier_features(spark, data_dir):
    return features.classifier_features(base_features(spark, data_dir))


def forecaster_features(spark, data_dir):
    return features.forecaster_features(clean(spark, data_dir))


def segmenter_features(spark, data_dir):
    return rfm.segmenter_features(clean(spark, data_dir))


def rfm_features(spark, data_dir):
    return rfm.rfm_features(clean(spark, data_dir))


def regressor_features_v2(spark, data_dir):
    return features.regressor_features_v2(regressor_features(spark, data_dir))


# ------------------------------------------------------------------ series

def monthly_sales_panel(spark, data_dir):
    return series.monthly_sales_panel(clean(spark, data_dir))


def weekly_sales(spark, data_dir):
    return series.weekly_sales(clean(spark, data_dir))


def sales_granularity_cv(spark, data_dir):
    return series.sales_granularity_cv(clean(spark, data_dir))


def daily_sales(spark, data_dir):
    return series.daily_sales(clean(spark, data_dir))


def monthly_sales_as_of(spark, data_dir):
    lines = cleaning.clean_lines(read_order_lines(spark, data_dir), keep_loaded_at=True)
    return series.monthly_sales_as_of(lines)


def holdout_tail_split(spark, data_dir):
    return series.holdout_tail_split(monthly_sales_panel(spark, data_dir)) \
                 .select("series_id", "year_month", "split")


def expanding_window_folds(spark, data_dir):
    return series.expanding_window_folds(forecaster_features(spark, data_dir))


def same_month_zscore(spark, data_dir):
    return series.same_month_zscore(forecaster_features(spark, data_dir))


def seasonal_decomposition(spark, data_dir):
    return series.seasonal_decomposition(monthly_sales_panel(spark, data_dir))


# ------------------------------------------------------------------ profiles

def eda_overview(spark, data_dir):
    return eda.overview(read_order_lines(spark, data_dir))


def eda_cardinality(spark, data_dir):
    return eda.cardinality(read_order_lines(spark, data_dir))


def eda_category_shares(spark, data_dir):
    return eda.category_shares(clean(spark, data_dir))


def eda_numeric_profile(spark, data_dir):
    return eda.numeric_profile(clean(spark, data_dir))


def eda_correlation(spark, data_dir):
    return eda.correlation_matrix(clean(spark, data_dir))


def eda_orders_by_year(spark, data_dir):
    return eda.orders_by_year(clean(spark, data_dir))


def product_performance(spark, data_dir):
    return eda.product_performance(clean(spark, data_dir))


def cohort_retention(spark, data_dir):
    return cohorts.cohort_retention(clean(spark, data_dir))


def profit_tiers(spark, data_dir):
    return eda.profit_tiers(clean(spark, data_dir))


def approx_monthly_customers(spark, data_dir):
    return eda.approx_monthly_customers(clean(spark, data_dir))


def approx_profit_quantiles(spark, data_dir):
    return eda.approx_profit_quantiles(clean(spark, data_dir))


def discount_review(spark, data_dir):
    return eda.discount_review(clean(spark, data_dir))


def rfm_distribution_stats(spark, data_dir):
    return rfm.distribution_stats(rfm_features(spark, data_dir))


def rfm_histogram(spark, data_dir):
    return rfm.histogram(rfm_features(spark, data_dir))


# ------------------------------------------------------------------ encodings

def class_balance(spark, data_dir):
    return encoding.class_balance(classifier_features(spark, data_dir))


def winsor_bounds(spark, data_dir):
    c = clean(spark, data_dir)
    return encoding.winsor_bounds(rfm.rfm_features(c), c)


def target_encoding(spark, data_dir):
    return encoding.target_encoding(regressor_features(spark, data_dir))


def label_encoding(spark, data_dir):
    return encoding.label_encoding(classifier_features(spark, data_dir))


def scaler_fit(spark, data_dir):
    return encoding.scaler_fit(classifier_features(spark, data_dir))


def leakage_check(spark, data_dir):
    reg = regressor_features(spark, data_dir)
    return encoding.leakage_check(reg, features.regressor_features_v2(reg))


def stratified_folds(spark, data_dir, seed: int = 42):
    clf = classifier_features(spark, data_dir).select("row_id", "is_profitable")
    return encoding.stratified_folds(clf, seed=seed)


def shuffled_folds(spark, data_dir, seed: int = 42):
    return encoding.shuffled_folds(regressor_features(spark, data_dir).select("row_id"), seed=seed)


def target_encoded_rows(spark, data_dir, seed: int = 42):
    """Leak-free encodings of city, state and sub-category for every line."""
    folded = encoding.shuffled_folds(regressor_features(spark, data_dir), seed=seed)
    return encoding.out_of_fold_encoding(folded).select(
        "row_id", "fold", *(f"{c}_encoded" for c in encoding.TARGET_ENCODED_COLUMNS))


# ------------------------------------------------------------------ model logs

def _preds(spark, data_dir):
    return read_model_predictions(spark, data_dir)


def confusion_matrix(spark, data_dir):
    return evaluation.confusion_matrix(_preds(spark, data_dir))


def classification_metrics(spark, data_dir):
    return evaluation.classification_metrics(_preds(spark, data_dir))


def roc_curve(spark, data_dir):
    return evaluation.roc_curve(_preds(spark, data_dir))


def roc_auc(spark, data_dir):
    return evaluation.roc_auc(_preds(spark, data_dir))


def threshold_sweep(spark, data_dir):
    return evaluation.threshold_sweep(_preds(spark, data_dir))


def regression_metrics(spark, data_dir):
    return evaluation.regression_metrics(_preds(spark, data_dir))


def fold_metric_summary(spark, data_dir):
    return evaluation.fold_metric_summary(_preds(spark, data_dir))


def train_val_gap(spark, data_dir):
    return evaluation.train_val_gap(_preds(spark, data_dir))


def metric_target_check(spark, data_dir):
    return evaluation.metric_target_check(_preds(spark, data_dir),
                                          read_table(spark, data_dir, "metric_targets"))


def model_leaderboard(spark, data_dir):
    return evaluation.model_leaderboard(_preds(spark, data_dir))


# ------------------------------------------------------------------ forecast logs

def forecast_backtest(spark, data_dir):
    return forecast_eval.backtest(read_forecast_log(spark, data_dir))


def forecast_version_compare(spark, data_dir):
    return forecast_eval.version_compare(forecast_backtest(spark, data_dir))


def forecast_intervals(spark, data_dir):
    return forecast_eval.intervals(read_forecast_log(spark, data_dir))


def forecast_band_coverage(spark, data_dir):
    return forecast_eval.band_coverage(read_forecast_log(spark, data_dir))


def forecast_monitor(spark, data_dir):
    return forecast_eval.monitor(read_forecast_log(spark, data_dir))


def forecast_horizon_totals(spark, data_dir):
    return forecast_eval.horizon_totals(read_forecast_log(spark, data_dir))


def forecast_ensemble_weights(spark, data_dir):
    return forecast_eval.ensemble_weights(read_forecast_log(spark, data_dir))


def mape_without_outliers(spark, data_dir):
    z = series.same_month_zscore(forecaster_features(spark, data_dir))
    return forecast_eval.mape_without_outliers(read_forecast_log(spark, data_dir), z)


# ------------------------------------------------------------------ stored segment models

def _assigned(spark, data_dir, keep_vector=False):
    r = rfm_features(spark, data_dir)
    a = segments.cluster_assign(r, read_table(spark, data_dir, "scaler_stats"),
                                read_table(spark, data_dir, "cluster_centers"), keep_vector=keep_vector)
    return a, r


def cluster_prep(spark, data_dir):
    return segments.cluster_prep(rfm_features(spark, data_dir))


def cluster_assign(spark, data_dir):
    return _assigned(spark, data_dir)[0]


def silhouette_score(spark, data_dir):
    a, _ = _assigned(spark, data_dir, keep_vector=True)
    return segments.exact_silhouette(a)


def davies_bouldin(spark, data_dir):
    a, _ = _assigned(spark, data_dir, keep_vector=True)
    return segments.davies_bouldin(a)


def calinski_harabasz(spark, data_dir):
    a, _ = _assigned(spark, data_dir, keep_vector=True)
    return segments.calinski_harabasz(a)


def cluster_profile(spark, data_dir):
    a, r = _assigned(spark, data_dir)
    return segments.cluster_profile(a, r)


def segment_names_v1(spark, data_dir):
    return segments.segment_names_v1(cluster_profile(spark, data_dir))


def cluster_profile_scaled(spark, data_dir):
    return segments.cluster_profile_scaled(cluster_profile(spark, data_dir))


def segment_names_v2(spark, data_dir):
    return segments.segment_names_v2(cluster_profile(spark, data_dir))


def segment_shares(spark, data_dir):
    return segments.segment_shares(cluster_assign(spark, data_dir))


def segment_recommendations(spark, data_dir):
    return segments.segment_recommendations(segment_shares(spark, data_dir),
                                            read_table(spark, data_dir, "segment_playbook"))


def actionable_model_choice(spark, data_dir):
    a, _ = _assigned(spark, data_dir, keep_vector=True)
    return segments.actionable_model_choice(a, segments.exact_silhouette(a))


def cluster_monetary_summary(spark, data_dir):
    a, r = _assigned(spark, data_dir)
    return segments.cluster_monetary_summary(a, r)


def segment_migration(spark, data_dir, model_id: str = "kmeans-k5",
                      cutoffs: tuple[str, str] = ("2016-12-31", "2017-12-31")):
    c = clean(spark, data_dir)
    ss = read_table(spark, data_dir, "scaler_stats").filter(F.col("model_id") == model_id)
    cc = read_table(spark, data_dir, "cluster_centers").filter(F.col("model_id") == model_id)
    snaps = [segments.cluster_assign(rfm.rfm_features(c, cutoff=cut), ss, cc) for cut in cutoffs]
    return segments.segment_migration(*snaps)


# ------------------------------------------------------------------ forecasting

def _split_panel(spark, data_dir, h: int = 6):
    return series.holdout_tail_split(monthly_sales_panel(spark, data_dir), h)


def naive_forecast(spark, data_dir):
    return forecasting.naive_forecast(_split_panel(spark, data_dir))


def seasonal_ar_forecast(spark, data_dir):
    return forecasting.seasonal_ar_forecast(_split_panel(spark, data_dir))


def trend_fourier_forecast(spark, data_dir):
    return forecasting.trend_fourier_forecast(_split_panel(spark, data_dir))


def ets_forecast(spark, data_dir):
    return forecasting.ets_forecast(_split_panel(spark, data_dir))


def theta_forecast(spark, data_dir):
    return forecasting.theta_forecast(_split_panel(spark, data_dir))


def boxcox_lambda(spark, data_dir):
    return forecasting.boxcox_lambda(_split_panel(spark, data_dir))


def gbt_lag_forecast(spark, data_dir):
    return forecasting.gbt_lag_forecast(_split_panel(spark, data_dir))


def recursive_forecast(spark, data_dir):
    return forecasting.recursive_forecast(monthly_sales_panel(spark, data_dir))


def hierarchical_forecast(spark, data_dir):
    return forecasting.hierarchical_forecast(monthly_sales_panel(spark, data_dir))


def weekly_forecast(spark, data_dir):
    return forecasting.weekly_forecast(weekly_sales(spark, data_dir))


# ------------------------------------------------------------------ clustering

def kmeans_segments(spark, data_dir, k: int = 5):
    return clustering.kmeans_segments(cluster_prep(spark, data_dir), k)


def choose_k(spark, data_dir):
    return clustering.choose_k(cluster_prep(spark, data_dir))


def dbscan_segments(spark, data_dir, eps: float = 0.5, min_samples: int = 5):
    return clustering.dbscan_segments(cluster_prep(spark, data_dir), eps, min_samples)


def dbscan_grid(spark, data_dir):
    return clustering.dbscan_grid(cluster_prep(spark, data_dir))


def gmm_segments(spark, data_dir, k: int = 5):
    return clustering.gmm_segments(cluster_prep(spark, data_dir), k)


def bisecting_segments(spark, data_dir, k: int = 5):
    return clustering.bisecting_segments(cluster_prep(spark, data_dir), k)


def pca_components(spark, data_dir):
    return clustering.pca_components(cluster_prep(spark, data_dir))


def kmeans_pca_segments(spark, data_dir, k: int = 5):
    return clustering.kmeans_pca_segments(cluster_prep(spark, data_dir), k)


# ------------------------------------------------------------------ supervised jobs

# Output folders of the jobs run in this process, by (job, input folder).
_SAVED: dict[tuple[str, str], str] = {}


def _job_dir(spark, job: str, data_dir: str) -> str:
    key = (job, data_dir)
    if key not in _SAVED:
        _SAVED[key] = scratch_path(spark, job)
    return _SAVED[key]


def _finished(spark, job: str, data_dir: str) -> str:
    """Folder of records that name the outputs of finished runs of a model job
    over these input files, for this and later sessions."""
    return f"{ensure_checkpoint_dir(spark)}/finished/{job}-{input_digest(spark, table_path(data_dir, 'order_lines'))}"


def _run_model_job(spark, job: str, data_dir: str, run) -> DataFrame:
    """Run a job with a fresh output folder and note that it has finished."""
    out = scratch_path(spark, job)
    result = run(out)
    write_record(spark, f"{_finished(spark, job, data_dir)}/{uuid.uuid4().hex}", {"path": out, "at": time.time()})
    return result


def profitability_classifier_job(spark, data_dir):
    from orderlens.plans import ml_jobs
    return _run_model_job(spark, "profitability_classifier", data_dir, lambda out: ml_jobs.profitability_classifier_job(
        classifier_features(spark, data_dir), out, read_table(spark, data_dir, "metric_targets")))


def profit_regressor_job(spark, data_dir):
    from orderlens.plans import ml_jobs
    return _run_model_job(spark, "profit_regressor", data_dir, lambda out: ml_jobs.profit_regressor_job(
        regressor_features(spark, data_dir), out, read_table(spark, data_dir, "metric_targets")))


def _trained(spark, data_dir, job: str) -> str:
    """Outputs of the latest finished run of a model job; runs it if there is none."""
    records = read_records(spark, f"{_finished(spark, job, data_dir)}/*")
    if not records:
        {"profitability_classifier": profitability_classifier_job, "profit_regressor": profit_regressor_job,
         "customer_segmenter": customer_segmenter_job}[job](spark, data_dir)
        records = read_records(spark, f"{_finished(spark, job, data_dir)}/*")
    return max(records, key=lambda r: r["at"])["path"]


def feature_importance(spark, data_dir):
    from orderlens.plans import ml_jobs
    return ml_jobs.feature_importance(_trained(spark, data_dir, "profitability_classifier"),
                                      _trained(spark, data_dir, "profit_regressor"), spark)


def tuning_results(spark, data_dir):
    from orderlens.plans import ml_jobs
    return ml_jobs.tuning_results(_trained(spark, data_dir, "profitability_classifier"),
                                  _trained(spark, data_dir, "profit_regressor"), spark)


def score_orders_batch(spark, data_dir):
    import os

    from orderlens.plans import ml_jobs
    model = os.path.join(_trained(spark, data_dir, "profitability_classifier"), "model")
    out = scratch_path(spark, "scored_lines")
    ml_jobs.score_orders(classifier_features(spark, data_dir), model).write.parquet(out)
    return spark.read.parquet(out)


def per_category_regressor(spark, data_dir):
    from orderlens.plans import ml_jobs
    return ml_jobs.per_category_regressor(regressor_features(spark, data_dir))


def stacked_regressor(spark, data_dir):
    from orderlens.plans import ml_jobs
    return ml_jobs.stacked_regressor(regressor_features(spark, data_dir))


def native_categorical_regressor(spark, data_dir):
    from orderlens.plans import ml_jobs
    return ml_jobs.native_categorical_regressor(regressor_features(spark, data_dir))


# ------------------------------------------------------------------ table-writing jobs

def build_feature_tables(spark, data_dir):
    from orderlens.plans import load_jobs
    return load_jobs.build_feature_tables(clean(spark, data_dir), _job_dir(spark, "feature_tables", data_dir))


def merge_order_lines(spark, data_dir):
    """Upsert every load batch of the order lines into a fresh target folder."""
    from orderlens.plans import load_jobs
    target = _job_dir(spark, "merged_lines", data_dir)
    return load_jobs.merge_job(read_order_lines(spark, data_dir), target)


# ------------------------------------------------------------------ forecasting and segmentation jobs

def sales_forecaster_job(spark, data_dir):
    from orderlens.plans import jobs
    return jobs.sales_forecaster_job(forecaster_features(spark, data_dir),
                                     _job_dir(spark, "sales_forecaster", data_dir),
                                     read_table(spark, data_dir, "metric_targets"))


def sales_forecast_job_v2(spark, data_dir):
    from orderlens.plans import jobs
    return jobs.sales_forecast_job_v2(monthly_sales_panel(spark, data_dir),
                                      _job_dir(spark, "sales_forecast_v2", data_dir))


def customer_segmenter_job(spark, data_dir):
    from orderlens.plans import jobs
    return _run_model_job(spark, "customer_segmenter", data_dir, lambda out: jobs.customer_segmenter_job(
        rfm_features(spark, data_dir), out, read_table(spark, data_dir, "segment_playbook"),
        read_table(spark, data_dir, "metric_targets")))


def score_customers_batch(spark, data_dir):
    """Put customers into the segments of the saved model and write them."""
    from orderlens.plans import jobs
    model, out = f"{_trained(spark, data_dir, 'customer_segmenter')}/model", scratch_path(spark, "scored-customers")
    jobs.score_customers(rfm_features(spark, data_dir), model).write.parquet(out)
    return spark.read.parquet(out)


def marketing_segments_job(spark, data_dir):
    from orderlens.plans import jobs
    return jobs.marketing_segments_job(rfm_features(spark, data_dir), scratch_path(spark, "marketing-segments"),
                                       read_table(spark, data_dir, "segment_playbook"))
