"""Batch jobs that write tables: the clean-line load, the restartable upsert
merge of load batches, and the whole feature job.

Outputs go to folders passed in by the caller; every write is an overwrite of
a folder the job owns (or a new versioned folder), so a job stopped half-way
can simply be run again.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import features, rfm
from orderlens.session import read_records, scratch_path, write_record
from orderlens.sources import cleaning


# ---------------------------------------------------------------- load

def load_job(raw: DataFrame, out_dir: str) -> dict:
    """Write the clean line table and the quarantine table (with the first
    failing rule as reason); return counts read, repeated, quarantined and
    written."""
    checked = cleaning.with_reason(raw)
    counts = checked.agg(
        F.count("*").alias("read"),
        F.countDistinct("row_id").alias("distinct_rows"),
        F.countDistinct(F.when(F.col("reason").isNotNull(), F.col("row_id"))).alias("quarantined")).first()
    clean = cleaning.drop_repeats(checked.filter(F.col("reason").isNull()).select(*cleaning.CLEAN_COLUMNS))
    clean.write.mode("overwrite").parquet(os.path.join(out_dir, "clean_lines"))
    cleaning.drop_repeats(checked.filter(F.col("reason").isNotNull())) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    written = raw.sparkSession.read.parquet(os.path.join(out_dir, "clean_lines")).count()
    report = {"read": counts["read"], "repeated": counts["read"] - counts["distinct_rows"],
              "quarantined": counts["quarantined"], "written": written}
    write_record(raw.sparkSession, os.path.join(out_dir, "load_report"), report)
    return report


# ---------------------------------------------------------------- merge

def _commit_dir(target_dir: str, version: int) -> str:
    return os.path.join(target_dir, "commits", f"v{version:06d}")


def read_merge_state(target_dir: str, spark: SparkSession | None = None) -> dict:
    """State of the newest commit: version, last applied loaded_at and the
    version of the compacted base (one small record per commit)."""
    spark = spark or SparkSession.getActiveSession()
    commits = read_records(spark, os.path.join(target_dir, "commits", "v*"))
    if not commits:
        return {"version": 0, "last_loaded_at": None, "base_version": 0}
    return max(commits, key=lambda c: c["version"])


def _commit(spark: SparkSession, target_dir: str, state: dict) -> None:
    write_record(spark, _commit_dir(target_dir, state["version"]), state)


def _instant(micros: int) -> F.Column:
    """Timestamp literal from epoch microseconds (folded to a constant, so
    comparisons with it reach the parquet scan)."""
    return F.timestamp_micros(F.lit(micros))


def _version_dir(target_dir: str, kind: str, version: int) -> str:
    return os.path.join(target_dir, kind, f"v{version:06d}")


def merge_job(raw: DataFrame, target_dir: str, chunk: str = "month", max_chunks: int | None = None,
              compact_every: int = 16) -> DataFrame:
    """Apply load batches (rows of equal loaded_at) oldest first as upserts by
    row_id into a persistent clean table.

    The table is merge-on-read: each applied chunk of consecutive batches (by
    load ``chunk``) writes only its own rows, the latest version of each
    row_id within the chunk, as a numbered delta folder; the state file then
    records that version and the last applied loaded_at.  Reading the table
    keeps, per row_id, the row of the newest delta.  Every ``compact_every``
    deltas the current table is written as a compacted base, so reads stay
    one scan of a base plus a few small deltas.  A run stopped at any point
    resumes after the last recorded chunk: an unrecorded delta is simply
    rewritten, so no batch is applied twice.  ``max_chunks`` stops early
    (to test restarts)."""
    spark = raw.sparkSession
    state = read_merge_state(target_dir, spark)
    pending = cleaning.with_reason(raw)
    if state["last_loaded_at"] is not None:
        pending = pending.filter(F.col("loaded_at") > _instant(state["last_loaded_at"]))
    # The lines are dealt by chunk in one pass, so that each chunk reads its own and not all of them.
    dealt = scratch_path(spark, "pending-lines")
    pending.withColumn("chunk", F.unix_micros(F.date_trunc(chunk, "loaded_at"))).write.partitionBy("chunk").parquet(dealt)
    pending = spark.read.schema(T.StructType([*pending.schema, T.StructField("chunk", T.LongType())])).parquet(dealt)
    # One row per load month (its start and last load time): a short list that
    # drives the loop.  Load times travel as epoch microseconds, so no time
    # zone is involved.
    chunks = [(r["chunk"], r["last"]) for r in pending.groupBy("chunk")
              .agg(F.unix_micros(F.max("loaded_at")).alias("last")).orderBy("chunk").collect()]
    latest_first = Window.partitionBy("row_id").orderBy(F.col("loaded_at").desc())
    for done, (start, last) in enumerate(chunks):
        if max_chunks is not None and done >= max_chunks:
            break
        part = pending.filter(F.col("chunk") == start).drop("chunk")
        good = part.filter(F.col("reason").isNull()).select(*cleaning.CLEAN_COLUMNS, "loaded_at")
        latest = good.withColumn("_r", F.row_number().over(latest_first)).filter("_r = 1").drop("_r")
        version = state["version"] + 1
        latest.write.mode("overwrite").parquet(_version_dir(target_dir, "deltas", version))
        part.filter(F.col("reason").isNotNull()).dropDuplicates(["row_id", "loaded_at"]) \
            .write.mode("overwrite").parquet(_version_dir(target_dir, "quarantine", version))
        state = dict(state, version=version, last_loaded_at=last)
        _commit(spark, target_dir, state)
        if version - state.get("base_version", 0) >= compact_every:
            state = compact(spark, target_dir)
    return current_target(spark, target_dir)


def _resolved(spark: SparkSession, target_dir: str, state: dict) -> DataFrame:
    """Base plus later deltas, the newest version of each row_id kept (one
    shuffle on row_id)."""
    base_v = state.get("base_version", 0)
    parts = []
    if base_v:
        parts.append(spark.read.parquet(_version_dir(target_dir, "base", base_v)).withColumn("_v", F.lit(base_v)))
    for v in range(base_v + 1, state["version"] + 1):
        parts.append(spark.read.parquet(_version_dir(target_dir, "deltas", v)).withColumn("_v", F.lit(v)))
    if not parts:
        from orderlens.sources.tables import ORDER_LINES_SCHEMA
        return spark.createDataFrame([], ORDER_LINES_SCHEMA).select(*cleaning.CLEAN_COLUMNS, "loaded_at")
    allv = reduce(DataFrame.unionByName, parts)
    if len(parts) == 1:
        return allv.drop("_v")
    newest = Window.partitionBy("row_id").orderBy(F.col("_v").desc())
    return allv.withColumn("_r", F.row_number().over(newest)).filter("_r = 1").drop("_r", "_v")


def compact(spark: SparkSession, target_dir: str) -> dict:
    """Write the current table as a new base and record it in the state."""
    state = read_merge_state(target_dir, spark)
    if state["version"] == state.get("base_version", 0):
        return state
    _resolved(spark, target_dir, state).write.mode("overwrite") \
        .parquet(_version_dir(target_dir, "base", state["version"]))
    state = dict(state, base_version=state["version"])
    _commit(spark, target_dir, state)
    return state


def current_target(spark: SparkSession, target_dir: str) -> DataFrame:
    return _resolved(spark, target_dir, read_merge_state(target_dir, spark))


# ---------------------------------------------------------------- feature tables

def _role(dataset: str, name: str, dtype: str) -> str:
    if (dataset, name) in {("regressor", "profit"), ("classifier", "is_profitable")}:
        return "target"
    if dtype == "string":
        return "categorical"
    if dtype == "date":
        return "date"
    return "numerical"


def build_feature_tables(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write base, regressor, classifier, forecaster and segmenter tables
    (overwriting earlier outputs) and a metadata table with one row per
    (dataset, column): role, row count and column count."""
    spark = clean.sparkSession
    base = features.base_features(clean)
    tables = {
        "base": base,
        "regressor": features.regressor_features(base),
        "classifier": features.classifier_features(base),
        "forecaster": features.forecaster_features(clean),
        "segmenter": rfm.segmenter_features(clean),
    }
    rows = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        n = written.count()
        for f in df.schema.fields:
            rows.append((name, f.name, _role(name, f.name, f.dataType.simpleString()), n, len(df.columns)))
    meta = spark.createDataFrame(rows, "dataset string, column_name string, role string, n_rows bigint, "
                                       "n_columns int")
    meta.write.mode("overwrite").parquet(os.path.join(out_dir, "metadata"))
    return spark.read.parquet(os.path.join(out_dir, "metadata"))
