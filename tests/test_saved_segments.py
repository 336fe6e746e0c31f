"""Saved segmentation models of every kind give the clusters they were saved
with, on customers made up here."""

import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators import clustering
from orderlens.session import scratch_path


@pytest.fixture(scope="module")
def prep(spark):
    rng = random.Random(8)
    rows = [(f"c{i:03}", [centre + rng.gauss(0, 0.2) for _ in range(5)]) for i, centre in enumerate((-2, 0, 1) * 40)]
    return spark.createDataFrame(rows + [("far", [9.0] * 5)], "customer_id string, features array<double>").repartition(3)


def _fit(prep, kind):
    if kind == "centres":
        model, _ = clustering.kmeans_fit(prep, 3, restarts=2)
        centres = [[float(x) for x in c] for c in model.clusterCenters()]
        return clustering.assign_to_centres(prep, centres), {"kind": kind, "centres": centres}, None
    if kind == "splits":
        splits = clustering.bisecting_splits(prep, 4)
        return clustering.bisecting_segments(prep, 4), {"kind": kind, "splits": splits}, None
    if kind == "mixture":
        fitted = clustering.gmm_fit(clustering.vectors(prep), 2, seeds=(42,))
        return fitted.transform(clustering.vectors(prep)).withColumnRenamed("prediction", "cluster"), {"kind": kind, "fitted": fitted}, None
    labels = clustering.dbscan_segments(prep, 0.8, 5)
    return labels, {"kind": kind, "radius": 0.8}, labels.where("is_core").join(prep, "customer_id")


@pytest.mark.parametrize("kind", ["centres", "splits", "mixture", "density"])
def test_saved_model_gives_the_same_clusters(spark, prep, kind):
    labels, model, core = _fit(prep, kind)
    path = scratch_path(spark, "model-test")
    clustering.save_model(model, core, path, spark)
    want = {r.customer_id: r.cluster for r in labels.collect()}
    assert len(set(want.values())) > 1
    assert {r.customer_id: r.cluster for r in clustering.apply_model(prep, path).collect()} == want
    alone = clustering.apply_model(prep.where(F.col("customer_id") == "c007"), path).collect()
    assert [(r.customer_id, r.cluster) for r in alone] == [("c007", want["c007"])]
