"""Every query with a reference SQL statement returns the same rows as DuckDB
running that statement over the same Parquet tables (sf0.01 and the odd copy
with nulls, repeats and dirty values)."""

import importlib
import os

import pytest

from oracle import compare
from orderlens.plans import batch

CASES = [
    ("load_order_lines", "sources.cleaning", "CLEAN_LINES_SQL", ["row_id"]),
    ("base_features", "operators.features", "BASE_FEATURES_SQL", ["row_id"]),
    ("regressor_features", "operators.features", "REGRESSOR_FEATURES_SQL", ["row_id"]),
    ("classifier_features", "operators.features", "CLASSIFIER_FEATURES_SQL", ["row_id"]),
    ("forecaster_features", "operators.features", "FORECASTER_FEATURES_SQL", ["year_month"]),
    ("regressor_features_v2", "operators.features", "REGRESSOR_FEATURES_V2_SQL", ["row_id"]),
    ("segmenter_features", "operators.rfm", "SEGMENTER_FEATURES_SQL", ["customer_id"]),
    ("rfm_features", "operators.rfm", "RFM_FEATURES_SQL", ["customer_id"]),
    ("rfm_distribution_stats", "operators.rfm", "RFM_DISTRIBUTION_STATS_SQL", ["variable"]),
    ("rfm_histogram", "operators.rfm", "RFM_HISTOGRAM_SQL", ["variable", "bin"]),
    ("monthly_sales_panel", "operators.series", "MONTHLY_SALES_PANEL_SQL", ["series_id", "year_month"]),
    ("daily_sales", "operators.series", "DAILY_SALES_SQL", ["order_date"]),
    ("weekly_sales", "operators.series", "WEEKLY_SALES_SQL", ["week_start"]),
    ("sales_granularity_cv", "operators.series", "SALES_GRANULARITY_CV_SQL", ["granularity"]),
    ("monthly_sales_as_of", "operators.series", "MONTHLY_SALES_AS_OF_SQL", ["as_of_month", "year_month"]),
    ("holdout_tail_split", "operators.series", "HOLDOUT_TAIL_SPLIT_SQL", ["series_id", "year_month"]),
    ("expanding_window_folds", "operators.series", "EXPANDING_WINDOW_FOLDS_SQL", ["fold", "year_month"]),
    ("same_month_zscore", "operators.series", "SAME_MONTH_ZSCORE_SQL", ["year_month"]),
    ("seasonal_decomposition", "operators.series", "SEASONAL_DECOMPOSITION_SQL", ["series_id", "year_month"]),
    ("eda_overview", "operators.eda", "EDA_OVERVIEW_SQL", ["n_rows"]),
    ("eda_cardinality", "operators.eda", "EDA_CARDINALITY_SQL", ["column_name"]),
    ("eda_category_shares", "operators.eda", "EDA_CATEGORY_SHARES_SQL", ["column_name", "value"]),
    ("eda_numeric_profile", "operators.eda", "EDA_NUMERIC_PROFILE_SQL", ["column_name"]),
    ("eda_correlation", "operators.eda", "EDA_CORRELATION_SQL", ["col_a", "col_b"]),
    ("eda_orders_by_year", "operators.eda", "EDA_ORDERS_BY_YEAR_SQL", ["order_year"]),
    ("product_performance", "operators.eda", "PRODUCT_PERFORMANCE_SQL", ["product_id"]),
    ("cohort_retention", "operators.cohorts", "COHORT_RETENTION_SQL", ["cohort_month", "month_number"]),
    ("profit_tiers", "operators.eda", "PROFIT_TIERS_SQL", ["row_id"]),
    ("discount_review", "operators.eda", "DISCOUNT_REVIEW_SQL", ["order_id"]),
    ("class_balance", "operators.encoding", "CLASS_BALANCE_SQL", ["is_profitable"]),
    ("winsor_bounds", "operators.encoding", "WINSOR_BOUNDS_SQL", ["variable"]),
    ("target_encoding", "operators.encoding", "TARGET_ENCODING_SQL", ["column_name", "value"]),
    ("label_encoding", "operators.encoding", "LABEL_ENCODING_SQL", ["column_name", "value"]),
    ("scaler_fit", "operators.encoding", "SCALER_FIT_SQL", ["column_name"]),
    ("leakage_check", "operators.encoding", "LEAKAGE_CHECK_SQL", ["feature"]),
    ("confusion_matrix", "operators.evaluation", "CONFUSION_MATRIX_SQL",
     ["run_id", "model", "split", "actual", "predicted"]),
    ("classification_metrics", "operators.evaluation", "CLASSIFICATION_METRICS_SQL",
     ["run_id", "model", "split", "class"]),
    ("roc_curve", "operators.evaluation", "ROC_CURVE_SQL", ["run_id", "model", "split", "threshold"]),
    ("roc_auc", "operators.evaluation", "ROC_AUC_SQL", ["run_id", "model", "split"]),
    ("threshold_sweep", "operators.evaluation", "THRESHOLD_SWEEP_SQL", ["run_id", "model", "split", "threshold"]),
    ("regression_metrics", "operators.evaluation", "REGRESSION_METRICS_SQL", ["run_id", "model", "split"]),
    ("fold_metric_summary", "operators.evaluation", "FOLD_METRIC_SUMMARY_SQL", ["run_id", "model", "split", "metric"]),
    ("train_val_gap", "operators.evaluation", "TRAIN_VAL_GAP_SQL", ["run_id", "model"]),
    ("model_leaderboard", "operators.evaluation", "MODEL_LEADERBOARD_SQL", ["run_id", "model"]),
    ("metric_target_check", "operators.evaluation", "METRIC_TARGET_CHECK_SQL", ["run_id", "model", "metric"]),
    ("forecast_backtest", "operators.forecast_eval", "FORECAST_BACKTEST_SQL", ["version", "model", "origin"]),
    ("forecast_version_compare", "operators.forecast_eval", "FORECAST_VERSION_COMPARE_SQL", ["origin"]),
    ("forecast_intervals", "operators.forecast_eval", "FORECAST_INTERVALS_SQL",
     ["version", "series_id", "model", "origin", "step"]),
    ("forecast_band_coverage", "operators.forecast_eval", "FORECAST_BAND_COVERAGE_SQL", ["version", "model", "step"]),
    ("forecast_monitor", "operators.forecast_eval", "FORECAST_MONITOR_SQL", ["version", "series_id", "model", "origin"]),
    ("forecast_horizon_totals", "operators.forecast_eval", "FORECAST_HORIZON_TOTALS_SQL", ["version", "model", "origin"]),
    ("cluster_prep", "operators.segments", "CLUSTER_PREP_SQL", ["customer_id"]),
    ("cluster_assign", "operators.segments", "CLUSTER_ASSIGN_SQL", ["model_id", "customer_id"]),
    ("silhouette_score", "operators.segments", "SILHOUETTE_SCORE_SQL", ["model_id"]),
    ("davies_bouldin", "operators.segments", "DAVIES_BOULDIN_SQL", ["model_id"]),
    ("calinski_harabasz", "operators.segments", "CALINSKI_HARABASZ_SQL", ["model_id"]),
    ("cluster_profile", "operators.segments", "CLUSTER_PROFILE_SQL", ["model_id", "cluster", "metric"]),
    ("cluster_profile_scaled", "operators.segments", "CLUSTER_PROFILE_SCALED_SQL", ["model_id", "cluster", "metric"]),
    ("segment_names_v1", "operators.segments", "SEGMENT_NAMES_V1_SQL", ["model_id", "cluster"]),
    ("segment_shares", "operators.segments", "SEGMENT_SHARES_SQL", ["model_id", "segment_name"]),
    ("segment_recommendations", "operators.segments", "SEGMENT_RECOMMENDATIONS_SQL", ["model_id", "segment_name"]),
    ("cluster_monetary_summary", "operators.segments", "CLUSTER_MONETARY_SUMMARY_SQL", ["model_id", "cluster"]),
    ("actionable_model_choice", "operators.segments", "ACTIONABLE_MODEL_CHOICE_SQL", ["model_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,module,const,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, module, const, keys):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    sql = getattr(importlib.import_module(f"orderlens.{module}"), const)
    errs = compare(getattr(batch, name)(spark, data_dir), sql, data_dir, keys, rel=1e-7, abs_=1e-7)
    assert not errs, errs[:10]
