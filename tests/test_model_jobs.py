"""Feature encoding, target checks and reuse of finished jobs, on small made-up tables."""

import random
import time

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from orderlens.operators import evaluation, supervised


def _rows(spark, n=200):
    """Lines whose label depends on one sub-category alone."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        kind = rng.choice(["Paper", "Phones", "Tables"])
        rows.append((i, kind, rng.choice("ab"), rng.random(), 100.0 if kind == "Phones" else 0.0))
    return spark.createDataFrame(rows, "row_id long, sub_category string, region string, quantity double, label double")


def _prepared(model, rows):
    return [r.features.toArray().tolist() for r in model.transform(rows).select("features").collect()]


def test_unseen_and_missing_categories_are_all_zeros(spark):
    train = _rows(spark)
    model = Pipeline(stages=supervised.preprocessing(["quantity"], ["sub_category", "region"])).fit(train)
    names = supervised.feature_names(model)
    assert names == ["quantity", "sub_category=Paper", "sub_category=Phones", "sub_category=Tables", "region=a", "region=b"]
    odd = train.limit(1).select("row_id", F.lit("Robots").alias("sub_category"), F.lit(None).cast("string").alias("region"),
                                F.lit(2.0).alias("quantity"), "label")
    assert _prepared(model, odd) == [[2.0, 0, 0, 0, 0, 0]]
    assert all(len(x) == len(names) and sum(x[1:]) == 2 for x in _prepared(model, train))


def test_effects_come_from_other_folds(spark):
    """Held against the formula, row by row."""
    rng = random.Random(5)
    made = [(i, rng.choice(["Lima", "Oslo", None]), "Tables" if i else "Robots", i % 3, rng.uniform(-50, 50)) for i in range(60)]
    rows = spark.createDataFrame(made, "row_id long, city string, sub_category string, fold int, label double").withColumn("state", F.lit("x"))
    got = {r.row_id: r for r in supervised.with_effects(rows).collect()}
    assert len(got) == 60 and got[0].sub_category__effect == 0
    for i, city, _, fold, _ in made:
        others = [r for r in made if r[3] != fold]
        mean, same = sum(r[4] for r in others) / len(others), [r[4] for r in others if r[1] == city]
        expected = (sum(same) + 10 * mean) / (len(same) + 10) - mean if city else 0
        assert got[i].city__effect == pytest.approx(expected, abs=1e-9)

    data = rows.select("*", F.col("label").alias("quantity"), *[F.lit("y").alias(c) for c in supervised.FEW_VALUES])
    model = supervised.fit_with_effects(data, supervised.with_effects(data), ["quantity"], supervised.regressor("gbt", {"maxIter": 2}))
    assert {"quantity", "city", "state", "sub_category", "region=y"} <= set(supervised.feature_names(model))
    for city in ("Atlantis", None):
        odd = model.transform(data.limit(1).withColumn("city", F.lit(city).cast("string"))).first()
        assert odd.city__effect == pytest.approx(0, abs=1e-9)
    known = model.transform(data.where("city = 'Oslo'")).first().city__effect
    mean, oslo = sum(r[4] for r in made) / 60, [r[4] for r in made if r[1] == "Oslo"]
    assert known == pytest.approx((sum(oslo) + 10 * mean) / (len(oslo) + 10) - mean)


def test_a_decisive_category_ranks_first_under_its_name(spark):
    """Boosted trees look at every feature for each split; a forest's random
    choice could also find the category as what the two others leave."""
    stages = supervised.preprocessing(["quantity"], ["sub_category", "region"])
    model = Pipeline(stages=stages + [supervised.regressor("gbt", {"maxIter": 3, "maxDepth": 3})]).fit(_rows(spark))
    assert max(supervised.importances(model), key=lambda x: x[1])[0] == "sub_category=Phones"


def test_search_scores_every_setting_on_all_folds(spark):
    rows = _rows(spark).withColumn("fold", (F.col("row_id") % 5).cast("int"))
    others = [F.col("region").alias(c) for c in supervised.CATEGORICAL if c not in rows.columns]
    prepared = supervised.prepare_folds(rows.select("*", *others), ["quantity"], [0, 1, 2, 3, 4])
    assert sorted(r.row_id for _, hold in prepared.values() for r in hold.collect()) == list(range(200))
    held = []

    def score(pred):
        held.append(pred.agg(F.min(F.col("row_id") % 5)).first()[0])
        return float(held[-1])
    settings = [{"alpha": 1.0}, {"alpha": 2.0}]
    scores = supervised.search(settings, lambda p: supervised.regressor("ridge", p), prepared, score)
    assert scores == [[0, 1, 2, 3, 4]] * 2 and sorted(held) == sorted([0, 1, 2, 3, 4] * 2)
    table, best = supervised.trials(spark, "ridge", settings, [[1.0, 3.0], [2.0, 0.0]], highest=False)
    assert [(r.setting, r.score_mean, r.score_std, r.is_best) for r in table.orderBy("setting").collect()] == [(1, 2.0, 1.0, False), (2, 1.0, 1.0, True)]
    assert best == settings[1]


@pytest.mark.parametrize("family, model, score", [
    ("gbt", supervised.regressor, supervised.rmse), ("gbt", supervised.prepared_classifier, supervised.f1_score),
    ("random_forest", supervised.regressor, supervised.rmse), ("random_forest", supervised.prepared_classifier, supervised.f1_score)])
def test_settings_share_their_longest_fit(spark, family, model, score):
    """Boosted models cut short score as if fitted so; a whole forest as itself."""
    rows = _rows(spark).withColumn("label", F.when(F.rand(1) < 0.2, 1.0).otherwise((F.col("label") > 0).cast("double"))).withColumn("w", F.lit(1.0))
    stages = Pipeline(stages=supervised.preprocessing(["quantity"], ["sub_category", "region"])).fit(rows)
    prepared = {0: tuple(supervised.packed(stages.transform(rows.where(F.col("row_id") % 4 == 0 if hold else F.col("row_id") % 4 > 0)))
                         for hold in (False, True))}
    name, lengths = ("maxIter", (2, 6, 4)) if family == "gbt" else ("numTrees", (6,))
    settings = [{name: n, "maxDepth": 3} for n in lengths]
    shared = supervised.search(settings, lambda p: model(family, p), prepared, score)
    train, hold = prepared[0]
    alone = [score(model(family, p).fit(train).transform(hold)) for p in settings]
    assert [x for s in shared for x in s] == pytest.approx(alone)


def test_forest_is_scored_in_one_pass(spark, monkeypatch):
    """Its trees are not applied one after another, which takes longer than fitting them."""
    rows = supervised.packed(Pipeline(stages=supervised.preprocessing(["quantity"], ["sub_category", "region"])).fit(_rows(spark)).transform(
        _rows(spark).withColumn("label", (F.col("label") > 0).cast("double")).withColumn("w", F.lit(1.0))))
    forest = supervised.classifier("random_forest", {"numTrees": 5, "maxDepth": 3}).fit(rows)
    monkeypatch.setattr("pyspark.ml.classification.DecisionTreeClassificationModel.transform", None)
    assert supervised.score_lengths(forest, rows, [5], supervised.f1_score) == [pytest.approx(supervised.f1_score(forest.transform(rows)))]


def test_forests_leave_memory_to_other_fits():
    """Every task of a fit may fill this much, and several fits run at once."""
    for forest in (supervised.classifier("random_forest"), supervised.regressor("random_forest")):
        assert forest.getMaxMemoryInMB() <= 256


def test_large_fits_do_not_crowd_memory(spark):
    """Eight fits at once would each hold all of their rows."""
    running, most = [], []

    class Model:
        def fit(self, rows):
            running.append(self)
            time.sleep(0.2)
            most.append(len(running))
            running.remove(self)
            return self

        def transform(self, rows):
            return rows
    cores = spark.sparkContext.defaultParallelism
    for parts, expected in ((1, min(supervised.PARALLELISM, max(2, 2 * cores))), (4 * cores, 2)):
        rows = spark.range(0, 8, 1, parts)
        most.clear()
        supervised.search([{}], lambda _: Model(), {fold: (rows, rows) for fold in range(8)}, lambda _: 0.0)
        assert max(most) == expected


def test_each_family_has_twenty_settings():
    for space in (*supervised.CLF_SEARCH.values(), supervised.REG_SEARCH["gbt"], supervised.REG_SEARCH["random_forest"]):
        assert len({str(s) for s in supervised.sample_settings(space, 20)}) == 20


def test_target_check(spark):
    targets = spark.createDataFrame(
        [("job", "f1", "max", 0.7, 0.8), ("job", "rmse", "min", 10.0, 5.0), ("job", "auc", "max", 0.7, 0.8)],
        "analysis string, metric string, direction string, minimum double, optimal double")
    got = evaluation.check_targets(spark, targets, "job", {"f1": 0.75, "rmse": 4.0, "auc": 0.1, "r2": None})
    assert {r.metric: r.status for r in got.collect()} == {"f1": "MINIMUM", "rmse": "OPTIMAL", "auc": "BELOW"}
    assert evaluation.check_targets(spark, None, "job", {"f1": 0.75}).columns == ["analysis", "metric", "value"]
