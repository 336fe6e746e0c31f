"""Declared schemas and readers of the input tables.

Every reader takes the folder that holds the tables and reads with a fixed
schema, so a drifting file fails loudly instead of silently changing types,
and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MODEL_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])

FORECAST_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("origin", T.DateType()),
    T.StructField("target_month", T.DateType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])

SCALER_STATS_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])

CLUSTER_CENTERS_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])

SEGMENT_PLAYBOOK_SCHEMA = T.StructType([
    T.StructField("segment_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("strategies", T.ArrayType(T.StringType())),
    T.StructField("channels", T.ArrayType(T.StringType())),
    T.StructField("contact_frequency", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

METRIC_TARGETS_SCHEMA = T.StructType([
    T.StructField("analysis", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("minimum", T.DoubleType()),
    T.StructField("optimal", T.DoubleType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "model_predictions": MODEL_PREDICTIONS_SCHEMA,
    "forecast_log": FORECAST_LOG_SCHEMA,
    "scaler_stats": SCALER_STATS_SCHEMA,
    "cluster_centers": CLUSTER_CENTERS_SCHEMA,
    "segment_playbook": SEGMENT_PLAYBOOK_SCHEMA,
    "metric_targets": METRIC_TARGETS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")
