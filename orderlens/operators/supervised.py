"""Supervised profit models with Spark ML.

Preprocessing (imputation, string indexing, one-hot encoding, scaling) lives
inside the ``Pipeline`` so that cross-validation refits it on the training
folds only.  Folds come from a fold column (stratified or shuffled), every
fit is a distributed Spark ML job, and fold metrics are aggregates over the
out-of-fold prediction table.
"""

from __future__ import annotations

import json
import math
import random
import statistics
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.encoding import TARGET_ENCODED_COLUMNS, out_of_fold_encoding
from orderlens.operators.evaluation import _class_counts, _prf, auc_from_counts, score_counts
from orderlens.session import cut_lineage, scratch_path

CATEGORICAL = ["ship_mode", "segment", "city", "state", "region", "category", "sub_category"]
CLF_NUMERIC = ["postal_code", "sales", "quantity", "discount", "ship_days", "order_month",
               "order_quarter", "order_dayofweek", "order_year", "order_day", "high_discount",
               "is_standard_shipping"]
REG_NUMERIC = ["postal_code", "quantity", "discount", "ship_days", "order_month", "order_quarter",
               "order_dayofweek", "order_year", "order_day"]
SEED = 42
# Independent fits (folds, search settings) submitted to the cluster at once,
# as Spark ML's CrossValidator does with its ``parallelism`` parameter.
PARALLELISM = 8


def parallel_map(fn, items, parallelism: int = PARALLELISM) -> list:
    """Run ``fn`` over ``items`` from driver threads; each call launches its
    own Spark jobs, so small fits overlap instead of queueing."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def at_once(rows: DataFrame) -> int:
    """Fits on such rows to run at a time.  Each keeps its rows in memory while it
    lasts, so of those that fill all cores only two run, one in the other's pauses."""
    return max(2, min(PARALLELISM, 2 * rows.sparkSession.sparkContext.defaultParallelism // rows.rdd.getNumPartitions()))


def preprocessing(numeric: list[str], categorical: list[str] = CATEGORICAL, one_hot: bool = True,
                  scale: bool = False, effects: list[str] = []) -> list:
    """Stages: impute numeric nulls (median of the training rows), index strings
    (unseen / null -> an extra index), one-hot with the extra index dropped so
    unseen values encode as all zeros, assemble, optionally standardise.
    ``effects`` names columns that have been encoded as ``<column>__effect``."""
    imputed = [f"{c}__imp" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="median")]
    idx = [f"{c}__idx" for c in categorical]
    stages.append(StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep",
                                stringOrderType="alphabetAsc"))
    if one_hot:
        vec = [f"{c}__ohe" for c in categorical]
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True))
    else:
        vec = idx
    stages.append(VectorAssembler(inputCols=imputed + [f"{c}__effect" for c in effects] + vec, outputCol="raw_features", handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                                     withStd=True))
    else:
        stages[-1].setOutputCol("features")
    return stages


def packed(data: DataFrame, rows: int = 50_000) -> DataFrame:
    """Written rows in as few partitions as hold ``rows`` each: fits start a job
    per level of every tree, whose cost is that of its tasks."""
    return cut_lineage(data.coalesce(max(1, math.ceil(data.count() / rows))))


def prepare_folds(data: DataFrame, numeric: list[str], folds: list[int],
                  weigh=lambda train: train) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Training and held-out rows of each fold with their ``features``, which
    all models and settings share; fitted on the training rows alone."""
    def prepare(k):
        train, hold = weigh(data.filter(F.col("fold") != k)), data.filter(F.col("fold") == k)
        model = Pipeline(stages=preprocessing(numeric)).fit(train)
        return tuple(packed(model.transform(part).select(
            *(c for c in ("row_id", "label", "w") if c in part.columns), "features")) for part in (train, hold))
    return dict(zip(folds, parallel_map(prepare, folds)))


#: Columns with few values, which are one-hot encoded beside target-encoded ones.
FEW_VALUES = [c for c in CATEGORICAL if c not in TARGET_ENCODED_COLUMNS]
SMOOTHING = 10.0


def with_effects(rows: DataFrame) -> DataFrame:
    """``<column>__effect`` for each column with many values: how far the
    smoothed mean label of a row's value lies from the mean of all, learned
    from the rows of other folds.  Missing values and those that the other
    folds don't have get 0."""
    sums = [(r["fold"], r["total"], r["n"]) for r in
            rows.groupBy("fold").agg(F.sum("label").alias("total"), F.count("label").alias("n")).collect()]
    size = max(fold for fold, _, _ in sums) + 1

    def mean_without(fold):
        n = sum(n for f, _, n in sums if f != fold)
        return sum(total for f, total, _ in sums if f != fold) / n if n else None
    mean = F.get(F.array(*[F.lit(mean_without(f)) for f in range(size)]), F.col("fold"))
    encoded = out_of_fold_encoding(rows, TARGET_ENCODED_COLUMNS, "label", SMOOTHING, size)
    return encoded.withColumns({f"{c}__effect": F.when(F.col(c).isNull(), 0.0).otherwise(F.coalesce(F.col(f"{c}_encoded") - mean, F.lit(0.0)))
                                 for c in TARGET_ENCODED_COLUMNS}) \
                  .drop(*[f"{c}_encoded" for c in TARGET_ENCODED_COLUMNS])


def prepare_effect_folds(data: DataFrame, crossed: DataFrame, numeric: list[str], folds: list[int],
                         weigh=lambda train: train) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Like ``prepare_folds``, with effects in place of one-hot columns for
    each city, state and sub-category.  ``crossed`` is ``with_effects(data)``,
    in which a fold's rows are encoded from all others, as held-out rows are."""
    def prepare(k):
        train = cut_lineage(weigh(with_effects(data.filter(F.col("fold") != k))))
        model = Pipeline(stages=preprocessing(numeric, FEW_VALUES, effects=TARGET_ENCODED_COLUMNS)).fit(train)
        return tuple(packed(model.transform(part).select(*(c for c in ("row_id", "label", "w") if c in part.columns), "features"))
                     for part in (train, crossed.filter(F.col("fold") == k)))
    return dict(zip(folds, parallel_map(prepare, folds)))


def fit_with_effects(data: DataFrame, crossed: DataFrame, numeric: list[str], *model) -> PipelineModel:
    """Model for new rows: trained on effects learned from other folds, so that
    no row's own label is among its features, and applied to those of all rows."""
    index = StringIndexer(inputCols=TARGET_ENCODED_COLUMNS, outputCols=[f"{c}__idx" for c in TARGET_ENCODED_COLUMNS],
                          handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = TargetEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}__effect" for c in TARGET_ENCODED_COLUMNS],
                            labelCol="deviation", targetType="continuous", smoothing=SMOOTHING, handleInvalid="keep")
    mean = data.agg(F.avg("label")).first()[0]
    # Rows to be scored have missing and unseen values under one index, which must stay without an effect.
    effects = Pipeline(stages=[index, encoder]).fit(
        data.fillna("", TARGET_ENCODED_COLUMNS).withColumn("deviation", F.col("label") - mean))
    rest = Pipeline(stages=preprocessing(numeric, FEW_VALUES, effects=TARGET_ENCODED_COLUMNS) + [*model]).fit(crossed)
    return PipelineModel([*effects.stages, *rest.stages])


#: Parameters that say how many trees a model has.
LENGTHS = ("maxIter", "numTrees")


def search(settings: list[dict], fit_for, prepared: dict[int, tuple[DataFrame, DataFrame]], score) -> list[list[float]]:
    """Score over the held-out rows of every fold, for each setting.

    The first trees of a boosted model, and any trees of a forest, are a model
    of their own.  Settings that differ only in the number of trees are
    therefore all scored from one fit, the longest."""
    alike: dict = {}
    for i, params in enumerate(settings):
        alike.setdefault(str(sorted((k, v) for k, v in params.items() if k not in LENGTHS)), []).append(i)

    def trial(pair):
        group, (train, hold) = pair
        lengths = [next((settings[i][k] for k in LENGTHS if k in settings[i]), None) for i in group]
        if None in lengths:
            return [score(fit_for(settings[i]).fit(train).transform(hold)) for i in group]
        return score_lengths(fit_for(settings[group[lengths.index(max(lengths))]]).fit(train), hold, lengths, score)

    pairs = [(group, fold) for group in alike.values() for fold in prepared.values()]
    scores: list[list[float]] = [[] for _ in settings]
    for (group, _), found in zip(pairs, parallel_map(trial, pairs, min((at_once(train) for train, _ in prepared.values()), default=1))):
        for i, value in zip(group, found):
            scores[i].append(value)
    return scores


def leaf_votes(model) -> list[np.ndarray]:
    """What each leaf of every tree adds to the model's answer, by the number
    that ``leafCol`` gives the leaf: its value times the tree's weight, or, in a
    forest of classes, its share of class 1.  Read from the saved model."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    path = scratch_path(spark, "trees")
    model.write().save(path)
    node = F.col("nodeData")
    shares = hasattr(model, "numClasses") and not hasattr(model, "evaluateEachIteration")
    vote = node["impurityStats"][1] / F.aggregate(node["impurityStats"], F.lit(0.0), lambda a, b: a + b) if shares else node["prediction"]
    leaves = spark.read.parquet(f"{path}/data").where(node["leftChild"] < 0).groupBy("treeID").agg(
        F.sort_array(F.collect_list(F.struct(node["id"].alias("id"), vote.alias("vote"))))["vote"].alias("votes"))
    # One row per tree.
    votes = dict(map(tuple, leaves.collect()))
    return [np.array(votes[i]) * weight for i, weight in enumerate(model.treeWeights)]


def score_lengths(model, rows: DataFrame, lengths: list[int], score) -> list[float]:
    """Score of a tree model cut to its first trees, for each length."""
    model = model.stages[-1] if isinstance(model, PipelineModel) else model
    boosted, classes = hasattr(model, "evaluateEachIteration"), hasattr(model, "numClasses")
    if boosted and not classes:
        # Spark ML has the squared errors at hand.
        return [math.sqrt(model.evaluateEachIteration(rows, "squared")[n - 1]) for n in lengths]
    trees = rows.sparkSession.sparkContext.broadcast(leaf_votes(model))

    def said(leaves: pd.Series) -> pd.Series:
        at = np.stack(leaves.to_numpy()).astype(int)
        total = np.cumsum(np.column_stack([votes[at[:, i]] for i, votes in enumerate(trees.value)]), axis=1)
        return pd.Series([[float(t[n - 1] > (0.0 if boosted else n / 2)) if classes else t[n - 1] / n for n in lengths] for t in total])

    leaves = model.setLeafCol("leaves").transform(rows).select("label", vector_to_array("leaves").alias("leaves"))
    answers = cut_lineage(leaves.select("label", F.pandas_udf(said, "array<double>")("leaves").alias("said")))
    return [score(answers.select("label", F.col("said")[i].alias("prediction"))) for i in range(len(lengths))]


def trials(spark: SparkSession, model: str, settings: list[dict], scores: list[list[float]], highest: bool) -> tuple[DataFrame, dict]:
    """Table of all settings tried, and the best one (the earlier on ties)."""
    means = [statistics.fmean(s) for s in scores]
    best = means.index((max if highest else min)(means)) if means else None
    rows = [(i + 1, model, json.dumps(p, sort_keys=True), means[i], statistics.pstdev(scores[i]), i == best) for i, p in enumerate(settings)]
    table = spark.createDataFrame(rows, "setting int, model string, parameters string, score_mean double, score_std double, is_best boolean")
    return table, settings[best] if means else {}


# ---------------------------------------------------------------- classification

def classifier(name: str, params: dict | None = None):
    params = params or {}
    if name == "logistic":
        return LogisticRegression(labelCol="label", weightCol="w", maxIter=200, **params)
    if name == "random_forest":
        base = dict(numTrees=60, maxDepth=10, minInstancesPerNode=2)
        base.update(params)
        return RandomForestClassifier(labelCol="label", weightCol="w", seed=SEED, **base)
    if name == "gbt":
        base = dict(maxIter=40, maxDepth=5, stepSize=0.1)
        base.update(params)
        return GBTClassifier(labelCol="label", weightCol="w", seed=SEED, **base)
    raise ValueError(name)


CLF_SEARCH = {
    "logistic": {"regParam": [1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 0.1, 1.0], "elasticNetParam": [0.0, 0.25, 0.5, 0.75, 1.0]},
    "random_forest": {"numTrees": [40, 60, 80, 100], "maxDepth": [6, 10, 14],
                      "minInstancesPerNode": [1, 2, 5], "featureSubsetStrategy": ["sqrt", "onethird"]},
    "gbt": {"maxIter": [20, 30, 40, 50], "maxDepth": [3, 5, 7], "stepSize": [0.05, 0.1, 0.2],
            "subsamplingRate": [0.8, 1.0]},
}


def prepared_classifier(name: str, params: dict | None = None) -> Pipeline:
    """Classifier for rows that have their features already."""
    model = classifier(name, params)
    if name != "logistic":
        return Pipeline(stages=[model])
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    return Pipeline(stages=[scaler, model.setFeaturesCol("scaled")])


def f1_score(pred: DataFrame) -> float:
    """F1 of class 1; 0 without a hit."""
    hit, said, real = (F.col("label") == 1) & (F.col("prediction") == 1), F.col("prediction") == 1, F.col("label") == 1
    c = pred.agg(*[F.count_if(x).alias(n) for n, x in (("tp", hit), ("said", said), ("real", real))]).first()
    return 2 * c["tp"] / (c["said"] + c["real"]) if c["tp"] else 0.0


def with_class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Weight n / (2 n_c) from the training rows' class counts."""
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = F.lit(1.0)
    for cls, c in counts.items():
        w = F.when(F.col(label) == cls, F.lit(n / (2.0 * c))).otherwise(w)
    return train.withColumn("w", w)


def oof_classification(prepared: dict[int, tuple[DataFrame, DataFrame]], pipeline_for) -> DataFrame:
    """Out-of-fold predictions (row_id, fold, actual, predicted, score) plus
    in-sample training predictions (split = train), over prepared folds."""
    def fold(k):
        train, hold = prepared[k]
        model = pipeline_for().fit(train)
        return [model.transform(part).select(
                    "row_id", F.lit(k).alias("fold"), F.lit(split).alias("split"),
                    F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
                    vector_to_array("probability")[1].alias("score"))
                for split, part in (("validation", hold), ("train", train))]
    outs = [p for parts in parallel_map(fold, prepared, min(at_once(train) for train, _ in prepared.values())) for p in parts]
    return reduce(DataFrame.unionByName, outs)


def classification_fold_metrics(oof: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 of class 1 and AUC per (split, fold)."""
    keys = ["split", "fold"]
    c = _class_counts(oof, keys)
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    m = c.select(*keys, ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
                 p.alias("precision"), r.alias("recall"), f1.alias("f1"))
    auc = auc_from_counts(score_counts(oof, keys), keys).select(*keys, F.col("auc").alias("roc_auc"))
    return m.join(auc, keys)


def summarise_classifier(fm: DataFrame, model: str) -> DataFrame:
    v = fm.filter(F.col("split") == "validation")
    return v.agg(*[F.avg(c).alias(f"{c}_mean") for c in ("accuracy", "precision", "recall", "f1", "roc_auc")],
                 F.stddev_pop("f1").alias("f1_std"), F.stddev_pop("roc_auc").alias("roc_auc_std")) \
            .withColumn("model", F.lit(model))


def sample_settings(space: dict, n: int = 20, seed: int = SEED) -> list[dict]:
    """n distinct random draws from a grid (all of it when smaller).  Tree models
    are drawn with every number of trees, which one fit serves."""
    lengths = next(([{k: v} for v in space[k]] for k in LENGTHS if k in space), [{}])
    keys = sorted(k for k in space if k not in LENGTHS)
    grid = [dict(zip(keys, vals)) for vals in _product([space[k] for k in keys])]
    draws = math.ceil(n / len(lengths))
    drawn = grid if len(grid) <= draws else random.Random(seed).sample(grid, draws)
    return [params | length for params in drawn for length in lengths][:n]


def _product(lists):
    out = [[]]
    for values in lists:
        out = [o + [v] for o in out for v in values]
    return out


# ---------------------------------------------------------------- regression

def regressor(name: str, params: dict | None = None, n_rows: int = 1):
    params = params or {}
    if name == "linear":
        return LinearRegression(labelCol="label", regParam=0.0, elasticNetParam=0.0,
                                standardization=False)
    if name == "ridge":
        return LinearRegression(labelCol="label", regParam=params.get("alpha", 1.0) / max(n_rows, 1),
                                elasticNetParam=0.0, standardization=False)
    if name == "random_forest":
        base = dict(numTrees=60, maxDepth=10)
        base.update(params)
        return RandomForestRegressor(labelCol="label", seed=SEED, **base)
    if name == "gbt":
        base = dict(maxIter=50, maxDepth=5, stepSize=0.1)
        base.update(params)
        return GBTRegressor(labelCol="label", seed=SEED, **base)
    raise ValueError(name)


REG_SEARCH = {
    "ridge": {"alpha": [0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]},
    "random_forest": {"numTrees": [40, 60, 80, 100], "maxDepth": [6, 8, 10, 12],
                      "minInstancesPerNode": [1, 5, 10]},
    "gbt": {"maxIter": [20, 40, 60, 80], "maxDepth": [3, 4, 5, 6], "stepSize": [0.05, 0.1, 0.2]},
}


def regressor_pipeline(name: str, params: dict | None = None, n_rows: int = 1,
                       one_hot: bool = True, max_bins: int = 64) -> Pipeline:
    stages = preprocessing(REG_NUMERIC, one_hot=one_hot)
    model = regressor(name, params, n_rows)
    if not one_hot and hasattr(model, "setMaxBins"):
        model.setMaxBins(max_bins)
    return Pipeline(stages=stages + [model])


def rmse(pred: DataFrame) -> float:
    return pred.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]


def oof_regression(data: DataFrame, pipeline_for, folds: list[int], with_train: bool = True,
                   prepared: dict[int, tuple[DataFrame, DataFrame]] | None = None) -> DataFrame:
    """Out-of-fold predictions; with ``prepared`` folds, of a bare model."""
    def fold(k):
        train, hold = prepared[k] if prepared else (data.filter(F.col("fold") != k), data.filter(F.col("fold") == k))
        model = pipeline_for().fit(train)
        parts = [("validation", hold)]
        if with_train:
            parts.append(("train", train))
        return [model.transform(part).select(
                    "row_id", F.lit(k).alias("fold"), F.lit(split).alias("split"),
                    F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
                for split, part in parts]
    together = min(at_once(train) for train, _ in prepared.values()) if prepared else PARALLELISM
    outs = [p for parts in parallel_map(fold, folds, together) for p in parts]
    return reduce(DataFrame.unionByName, outs)


def regression_fold_metrics(oof: DataFrame) -> DataFrame:
    e = F.col("actual") - F.col("predicted")
    return oof.groupBy("split", "fold").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (1 - F.sum(e * e) / (F.var_pop("actual") * F.count("*"))).alias("r2"))


def pooled_regression(oof: DataFrame) -> dict:
    e = F.col("actual") - F.col("predicted")
    r = oof.agg(F.sqrt(F.avg(e * e)).alias("rmse"),
                (1 - F.sum(e * e) / (F.var_pop("actual") * F.count("*"))).alias("r2")).first()
    return {"rmse": r["rmse"], "r2": r["r2"]}


def feature_names(model: PipelineModel) -> list[str]:
    """Readable names of the assembled feature vector (``column=value`` for
    one-hot slots, the column name for numeric ones)."""
    assembler = [s for s in model.stages if s.__class__.__name__ == "VectorAssembler"][0]
    labels = {c: values for s in model.stages if s.__class__.__name__ == "StringIndexerModel"
              for c, values in zip(s.getInputCols(), s.labelsArray)}
    names = []
    for col in assembler.getInputCols():
        if col.endswith("__imp"):
            names.append(col[:-5])
        elif col.endswith("__ohe"):
            base = col[:-5]
            names.extend(f"{base}={v}" for v in labels[base])
        elif col.endswith(("__idx", "__effect")):
            names.append(col.rsplit("__", 1)[0])
    return names


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    last = model.stages[-1]
    names = feature_names(model)
    if hasattr(last, "featureImportances"):
        vals = last.featureImportances.toArray()
    else:
        vals = [abs(x) for x in last.coefficients.toArray()]
    return [(names[i] if i < len(names) else f"f{i}", float(v)) for i, v in enumerate(vals)]
