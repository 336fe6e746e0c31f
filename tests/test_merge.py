"""The restartable upsert merge: stopped and resumed runs, with compaction in
between, give the same table as applying every batch at once."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlens.plans import load_jobs
from orderlens.sources import cleaning
from orderlens.sources.tables import ORDER_LINES_SCHEMA


def _line(row_id, loaded_at, sales=10.0, quantity=1, order_date="3-Jan-21"):
    return (row_id, f"O-{row_id}", order_date, "5-Jan-21", "standard class", "C1", "Ann Example",
            "Consumer", "United States", "Austin", "Texas", 73301, "Central", "P1", "Furniture",
            "Chairs", "Chair", sales, quantity, 0.1, 1.0, loaded_at)


def _expected(raw):
    """Latest clean version of every row_id, straight from the definition."""
    good = cleaning.with_reason(raw).filter(F.col("reason").isNull()) \
        .select(*cleaning.CLEAN_COLUMNS, "loaded_at")
    w = Window.partitionBy("row_id").orderBy(F.col("loaded_at").desc())
    return good.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*cleaning.CLEAN_COLUMNS, "loaded_at").collect())


def test_small_batches_update_keep_and_skip_bad(spark, tmp_path):
    jan, feb, mar = (dt.datetime(2021, m, 1) for m in (1, 2, 3))
    raw = spark.createDataFrame([
        _line(1, jan), _line(1, jan),            # exact copy inside one batch
        _line(2, jan), _line(2, feb, sales=20.0),  # updated later
        _line(3, jan), _line(3, mar, quantity=0),  # later version fails a rule
        _line(4, feb, order_date="31-Feb-21"),    # never valid
        _line(5, mar),
    ], ORDER_LINES_SCHEMA)
    target = str(tmp_path / "merged")
    load_jobs.merge_job(raw, target, max_chunks=1, compact_every=2)
    assert load_jobs.read_merge_state(target)["version"] == 1
    out = load_jobs.merge_job(raw, target, compact_every=2)
    state = load_jobs.read_merge_state(target)
    assert state["version"] == 3 and state["base_version"] == 2
    got = {r["row_id"]: r for r in out.collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[2]["sales"] == 20.0
    assert got[3]["quantity"] == 1
    assert _rows(out) == _rows(_expected(raw))
    # A further run with nothing new changes nothing.
    again = load_jobs.merge_job(raw, target, compact_every=2)
    assert load_jobs.read_merge_state(target)["version"] == 3
    assert _rows(again) == _rows(out)


def test_resumed_merge_matches_definition_on_table(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    target = str(tmp_path / "merged")
    load_jobs.merge_job(raw, target, max_chunks=2, compact_every=3)
    out = load_jobs.merge_job(raw, target, compact_every=3)
    assert out.count() == out.select("row_id").distinct().count()
    assert _rows(out) == _rows(_expected(raw))


def test_merge_on_odd_rows(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet"))
    out = load_jobs.merge_job(raw, str(tmp_path / "merged"), compact_every=2)
    assert _rows(out) == _rows(_expected(raw))


def test_merge_reads_the_lines_once(spark, tmp_path):
    """However many load months there are."""
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row
    lines = [_line(m, dt.datetime(2021, m, 1)) for m in range(1, 7)]
    raw = spark.createDataFrame(spark.sparkContext.parallelize(lines, 2).map(count), ORDER_LINES_SCHEMA)
    assert load_jobs.merge_job(raw, str(tmp_path / "merged")).count() == 6
    assert seen.value == 6
