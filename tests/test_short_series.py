"""Forecasts, clusterings and graphs on small tables made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators import clustering, forecasting, segments, series
from orderlens.operators.graph import components


def _months(n, start=(2016, 1)):
    return [dt.date(start[0] + (start[1] - 1 + i) // 12, (start[1] - 1 + i) % 12 + 1, 1) for i in range(n)]


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("seed", range(4))
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(a, b) for a, b in ((rng.randrange(120), rng.randrange(120)) for _ in range(75)) if a != b]
    got = components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == _brute_components(edges)


def test_components_of_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def _prepared(spark):
    rng = random.Random(5)
    rows = [(f"C{i:03d}", [rng.gauss(4 * (i % 3), 1) for _ in range(clustering.DIM)]) for i in range(60)]
    return spark.createDataFrame(rows, "customer_id string, features array<double>")


@pytest.mark.parametrize("eps,least", [(1.5, 3), (2.5, 4)])
def test_density_clusters_match_brute_force(spark, eps, least):
    rows = {r.customer_id: r.features for r in _prepared(spark).collect()}
    near = {a: [b for b, y in rows.items() if sum((p - q) ** 2 for p, q in zip(x, y)) ** 0.5 <= eps] for a, x in rows.items()}
    core = {a for a in rows if len(near[a]) >= least}
    expected = _brute_components([(a, b) for a in core for b in near[a] if b in core])
    got = {r.customer_id: r for r in clustering.dbscan_segments(_prepared(spark), eps, least).collect()}
    assert {a for a, r in got.items() if r.is_core} == core
    names = sorted(set(expected.values()))
    assert {a: got[a].cluster for a in core} == {a: names.index(expected[a]) for a in core}


@pytest.mark.parametrize("k", [2, 4])
def test_divisive_clustering_gives_k_clusters(spark, k):
    out = clustering.bisecting_segments(_prepared(spark), k)
    assert out.count() == 60 and out.select("cluster").distinct().count() == k


@pytest.mark.parametrize("forecast", [forecasting.trend_fourier_forecast, forecasting.ets_forecast, forecasting.theta_forecast])
def test_series_without_enough_training_months_keep_their_rows(spark, forecast):
    rows = [("one", _months(1)[0], 5.0, "train")] + [("one", m, 6.0, "test") for m in _months(3, (2016, 2))]
    rows += [("none", m, 7.0, "test") for m in _months(2)]
    out = forecast(spark.createDataFrame(rows, "series_id string, year_month date, sales double, split string")).collect()
    assert sorted((r.series_id, r.predicted) for r in out) == [("none", 0.0)] * 2 + [("one", 5.0)] * 3


def test_decomposition_of_months_without_sales(spark):
    rows = [("s", m, 0.0 if i < 16 else 10.0 + i) for i, m in enumerate(_months(48))]
    out = series.seasonal_decomposition(spark.createDataFrame(rows, "series_id string, year_month date, sales double"))
    assert out.count() == 48


def test_playbook_names_match_after_trimming_only(spark):
    shares = spark.createDataFrame([("m", "Big Spenders", 1, 50.0), ("m", "Big  Spenders", 1, 50.0)],
                                   "model_id string, segment_name string, n long, pct double")
    book = spark.createDataFrame([(" big spenders ", "d", ["s"], ["c"], "weekly", 1)],
                                 "segment_name string, description string, strategies array<string>, channels array<string>, "
                                 "contact_frequency string, priority int")
    found = {r.segment_name: r.description for r in segments.segment_recommendations(shares, book).collect()}
    assert found == {"Big Spenders": "d", "Big  Spenders": None}


def test_unseen_category_encodes_as_zeros(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    from orderlens.operators import supervised
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "c string, x double")
    model = Pipeline(stages=supervised.preprocessing(["x"], ["c"])).fit(train)
    rows = model.transform(spark.createDataFrame([("new", 1.0), ("b", 1.0)], "c string, x double")) \
        .select(vector_to_array(F.col("features")).alias("v")).collect()
    assert supervised.feature_names(model) == ["x", "c=a", "c=b"]
    assert [r.v for r in rows] == [[1.0, 0.0, 0.0], [1.0, 0.0, 1.0]]
