"""Evaluation metrics over logged predictions ``(run_id, model, split, fold,
row_id, actual, predicted, score)``.

All metrics are aggregates of conditional sums, grouped by the evaluation
keys, so they scale with the prediction log.  AUC uses the rank-sum form
with mid-ranks for tied scores, computed from counts per distinct score (one
row per group and distinct score after a partial aggregation), never from
pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import harmonic
from orderlens.operators.ranks import running_totals

KEYS = ["run_id", "model", "split"]


def usable(preds: DataFrame, task: str, need: tuple[str, ...] = ("actual", "predicted")) -> DataFrame:
    """Rows of one task, exact repeats once, rows with a needed null skipped.

    The prediction log promises that rows equal in (run, model, split, row)
    are copies, so the de-duplication shuffles on those keys."""
    df = preds.filter(F.col("task") == task)
    for c in need:
        df = df.filter(F.col(c).isNotNull())
    return df.dropDuplicates(["run_id", "model", "split", "row_id"])


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """All four (actual, predicted) cells per group, zero counts included."""
    df = usable(preds, "classify")
    agg = df.groupBy(*KEYS).agg(*[
        F.sum(((F.col("actual") == a) & (F.col("predicted") == p)).cast("bigint")).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    return agg.select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("n"))
        for a in (0, 1) for p in (0, 1)])).alias("c")).select(*KEYS, "c.*")


def _class_counts(df: DataFrame, keys: list[str], pred: F.Column | None = None) -> DataFrame:
    pred = F.col("predicted") if pred is None else pred
    a = F.col("actual")
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum(((a == 1) & (pred == 1)).cast("bigint")).alias("tp"),
        F.sum(((a == 0) & (pred == 1)).cast("bigint")).alias("fp"),
        F.sum(((a == 1) & (pred == 0)).cast("bigint")).alias("fn"),
        F.sum(((a == 0) & (pred == 0)).cast("bigint")).alias("tn"))


def _prf(tp: F.Column, fp: F.Column, fn: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    p = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    r = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    return p, r, harmonic(p, r)


def classification_metrics(preds: DataFrame) -> DataFrame:
    """Precision, recall, F1, support of both classes plus accuracy."""
    c = _class_counts(usable(preds, "classify"), KEYS)
    acc = (F.col("tp") + F.col("tn")) / F.col("n")
    rows = []
    for cls, tp, fp, fn in ((1, "tp", "fp", "fn"), (0, "tn", "fn", "fp")):
        p, r, f1 = _prf(F.col(tp), F.col(fp), F.col(fn))
        rows.append(F.struct(F.lit(cls).alias("class"), p.alias("precision"), r.alias("recall"),
                             f1.alias("f1"), (F.col(tp) + F.col(fn)).alias("support"),
                             acc.alias("accuracy")))
    return c.select(*KEYS, F.explode(F.array(*rows)).alias("m")).select(*KEYS, "m.*")


def score_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Positives and negatives per distinct score within each group."""
    return df.groupBy(*keys, F.col("score")).agg(
        F.sum((F.col("actual") == 1).cast("bigint")).alias("pos"),
        F.sum((F.col("actual") == 0).cast("bigint")).alias("neg"))


def roc_curve(preds: DataFrame) -> DataFrame:
    """(fpr, tpr) at every distinct score; ties move together."""
    sc = score_counts(usable(preds, "classify", ("actual", "score")), KEYS)
    below = running_totals(sc, KEYS, "score", ["pos", "neg"])
    # One row per run, model and split.
    totals = F.broadcast(sc.groupBy(*KEYS).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")))
    out = below.join(totals, KEYS).select(*KEYS, F.col("score").alias("threshold"), "P", "N",
                                          (F.col("P") - F.col("pos_before")).alias("cp"), (F.col("N") - F.col("neg_before")).alias("cn"))
    return out.filter((F.col("P") > 0) & (F.col("N") > 0)).select(
        *KEYS, "threshold", (F.col("cn") / F.col("N")).alias("fpr"),
        (F.col("cp") / F.col("P")).alias("tpr"))


def auc_from_counts(sc: DataFrame, keys: list[str]) -> DataFrame:
    """Mann-Whitney AUC from per-score counts: for each score, positives there
    beat all negatives with a lower score and tie half with negatives at it."""
    with_below = running_totals(sc, keys, "score", ["neg"]).withColumnRenamed("neg_before", "neg_below")
    agg = with_below.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return agg.select(*keys, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                    F.col("u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
                      F.col("n_pos").cast("bigint").alias("n_pos"),
                      F.col("n_neg").cast("bigint").alias("n_neg"))


def roc_auc(preds: DataFrame) -> DataFrame:
    return auc_from_counts(score_counts(usable(preds, "classify", ("actual", "score")), KEYS), KEYS)


SWEEP = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(preds: DataFrame, thresholds: list[float] = SWEEP) -> DataFrame:
    """Class-1 metrics when a row counts as profitable at score >= t.

    Built from per-score counts with cumulative sums, so every threshold is
    answered from the same small aggregate."""
    sc = score_counts(usable(preds, "classify", ("actual", "score")), KEYS)
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    per_t = sc.select(*KEYS, "score", "pos", "neg", F.explode(ts).alias("threshold")) \
              .groupBy(*KEYS, "threshold").agg(
                  F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("pos")).otherwise(0)).alias("tp"),
                  F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("neg")).otherwise(0)).alias("fp"),
                  F.sum(F.when(F.col("score") < F.col("threshold"), F.col("pos")).otherwise(0)).alias("fn"),
                  F.sum(F.when(F.col("score") < F.col("threshold"), F.col("neg")).otherwise(0)).alias("tn"))
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return per_t.select(*KEYS, "threshold", p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                        ((F.col("tp") + F.col("tn")) / n).alias("accuracy"),
                        (F.col("fn") + F.col("tn")).cast("bigint").alias("n_flagged"))


def _regression_aggs(keys: list[str], df: DataFrame) -> DataFrame:
    e = F.col("actual") - F.col("predicted")
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        F.var_pop("actual").alias("var"),
        F.avg(F.when(F.col("actual") != 0, F.abs(e) / F.abs(F.col("actual")))).alias("ape"))


def _r2(sse: F.Column, var: F.Column, n: F.Column) -> F.Column:
    sst = var * n
    return F.when(sst > 0, 1 - sse / sst)


def regression_metrics(preds: DataFrame) -> DataFrame:
    a = _regression_aggs(KEYS, usable(preds, "regress"))
    return a.select(*KEYS, "n", "rmse", "mae", _r2(F.col("sse"), F.col("var"), F.col("n")).alias("r2"),
                    (100 * F.col("ape")).alias("mape"))


def per_fold_metrics(preds: DataFrame) -> DataFrame:
    """Long table (run_id, model, split, fold, metric, value): f1 and auc for
    classification runs, rmse and r2 for regression runs."""
    fk = KEYS + ["fold"]
    clf = usable(preds, "classify")
    c = _class_counts(clf, fk)
    _, _, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    f1_rows = c.select(*fk, F.lit("f1").alias("metric"), f1.alias("value"))
    auc = auc_from_counts(score_counts(clf.filter(F.col("score").isNotNull()), fk), fk) \
        .select(*fk, F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    reg = _regression_aggs(fk, usable(preds, "regress"))
    reg_rows = reg.select(*fk, F.explode(F.array(
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
        F.struct(F.lit("r2").alias("metric"), _r2(F.col("sse"), F.col("var"), F.col("n")).alias("value"))
    )).alias("m")).select(*fk, "m.*")
    return f1_rows.unionByName(auc).unionByName(reg_rows)


def fold_metric_summary(preds: DataFrame) -> DataFrame:
    pf = per_fold_metrics(preds).filter(F.col("value").isNotNull())
    return pf.groupBy(*KEYS, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.count("value").cast("int").alias("n_folds"))


def pooled_main_metric(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Pooled f1 of class 1 (classify) or r2 / rmse (regress) per ``keys``."""
    c = _class_counts(usable(preds, "classify"), keys)
    _, _, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    clf = c.select(*keys, F.lit("classify").alias("task"), f1.alias("f1"),
                   F.lit(None).cast("double").alias("r2"), F.lit(None).cast("double").alias("rmse"))
    r = _regression_aggs(keys, usable(preds, "regress"))
    reg = r.select(*keys, F.lit("regress").alias("task"), F.lit(None).cast("double").alias("f1"),
                   _r2(F.col("sse"), F.col("var"), F.col("n")).alias("r2"), "rmse")
    return clf.unionByName(reg)


def train_val_gap(preds: DataFrame, limit: float = 0.1) -> DataFrame:
    m = pooled_main_metric(preds, KEYS).withColumn(
        "value", F.when(F.col("task") == "classify", F.col("f1")).otherwise(F.col("r2")))
    tr = m.filter(F.col("split") == "train").select("run_id", "model", "task", F.col("value").alias("train_value"))
    va = m.filter(F.col("split") == "validation").select("run_id", "model", F.col("value").alias("val_value"))
    j = tr.join(va, ["run_id", "model"])
    return j.select("run_id", "model",
                    F.when(F.col("task") == "classify", "f1").otherwise("r2").alias("metric"),
                    "train_value", "val_value",
                    (F.col("train_value") - F.col("val_value")).alias("gap")) \
            .withColumn("overfit", F.coalesce(F.col("gap") > limit, F.lit(False)))


def model_leaderboard(preds: DataFrame) -> DataFrame:
    m = pooled_main_metric(preds.filter(F.col("split") == "validation"), ["run_id", "model"])
    m = m.select("run_id", "model",
                 F.when(F.col("task") == "classify", "f1").otherwise("rmse").alias("metric"),
                 F.when(F.col("task") == "classify", F.col("f1")).otherwise(F.col("rmse")).alias("value"),
                 "task")
    # Ordering key: higher f1 is better, lower rmse is better; nulls last.
    key = F.when(F.col("task") == "classify", -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("run_id").orderBy(key.asc_nulls_last(), F.col("model"))
    return m.withColumn("rank", F.row_number().over(w).cast("int")) \
            .withColumn("is_best", F.col("rank") == 1).drop("task")


TARGET_ANALYSIS = {"classify": "profitability_classifier", "regress": "profit_regressor"}


def metric_target_check(preds: DataFrame, targets: DataFrame) -> DataFrame:
    """Validation fold means against the stored minimum / optimal targets."""
    summary = fold_metric_summary(preds.filter(F.col("split") == "validation"))
    tasks = preds.select("run_id", "task").distinct()
    s = summary.join(tasks, "run_id").select(
        "run_id", "model", "metric", F.col("mean").alias("value"),
        F.when(F.col("task") == "classify", F.lit(TARGET_ANALYSIS["classify"]))
         .otherwise(F.lit(TARGET_ANALYSIS["regress"])).alias("analysis"),
        F.when(F.col("metric") == "auc", F.lit("roc_auc")).otherwise(F.col("metric")).alias("target_metric"))
    t = targets.dropDuplicates(["analysis", "metric"]).withColumnRenamed("metric", "target_metric")
    j = s.join(F.broadcast(t), ["analysis", "target_metric"])
    is_max = F.col("direction") == "max"
    better_opt = F.when(is_max, F.col("value") > F.col("optimal")).otherwise(F.col("value") < F.col("optimal"))
    better_min = F.when(is_max, F.col("value") > F.col("minimum")).otherwise(F.col("value") < F.col("minimum"))
    return j.select("run_id", "model", "metric", "value", "minimum", "optimal",
                    F.when(better_opt, "OPTIMAL").when(better_min, "MINIMUM").otherwise("BELOW").alias("status"))


def check_targets(spark: SparkSession, targets: DataFrame | None, analysis: str,
                  values: dict[str, float]) -> DataFrame:
    """A job's own metric values against the stored minimum / optimal targets;
    the values alone without a target table."""
    rows = spark.createDataFrame([(analysis, k, float(v)) for k, v in values.items() if v is not None],
                                 "analysis string, metric string, value double")
    if targets is None:
        return rows
    t = targets.dropDuplicates(["analysis", "metric"])
    j = rows.join(t, ["analysis", "metric"], "left")
    is_max = F.col("direction") == "max"
    opt = F.when(is_max, F.col("value") > F.col("optimal")).otherwise(F.col("value") < F.col("optimal"))
    mn = F.when(is_max, F.col("value") > F.col("minimum")).otherwise(F.col("value") < F.col("minimum"))
    return j.withColumn("status", F.when(opt, "OPTIMAL").when(mn, "MINIMUM").otherwise("BELOW"))


# Reference SQL (DuckDB) of the metrics, over the model_predictions table.
_CLF = ("SELECT DISTINCT * FROM model_predictions WHERE task = 'classify' "
        "AND actual IS NOT NULL AND predicted IS NOT NULL")
_CLF_SCORED = ("SELECT DISTINCT * FROM model_predictions WHERE task = 'classify' "
               "AND actual IS NOT NULL AND score IS NOT NULL")
_REG = ("SELECT DISTINCT * FROM model_predictions WHERE task = 'regress' "
        "AND actual IS NOT NULL AND predicted IS NOT NULL")

CONFUSION_MATRIX_SQL = f"""
WITH u AS ({_CLF}), g AS (SELECT DISTINCT run_id, model, split FROM u),
c AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT g.run_id, g.model, g.split, c.actual, c.predicted, count(u.row_id) AS n
FROM g CROSS JOIN c LEFT JOIN u ON u.run_id = g.run_id AND u.model = g.model AND u.split = g.split
     AND u.actual = c.actual AND u.predicted = c.predicted
GROUP BY ALL"""

_COUNTS = """SELECT {keys}, count(*) AS n,
       count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
       count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
       count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
FROM u GROUP BY {keys}"""

CLASSIFICATION_METRICS_SQL = f"""
WITH u AS ({_CLF}), k AS ({_COUNTS.format(keys='run_id, model, split')}),
m AS (SELECT run_id, model, split, 1 AS class, tp AS a, fp AS b, fn AS c, n, tp + tn AS ok FROM k
      UNION ALL SELECT run_id, model, split, 0, tn, fn, fp, n, tp + tn FROM k),
p AS (SELECT *, CASE WHEN a + b > 0 THEN a / (a + b) ELSE 0.0 END AS precision,
             CASE WHEN a + c > 0 THEN a / (a + c) ELSE 0.0 END AS recall FROM m)
SELECT run_id, model, split, class, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       a + c AS support, ok / n AS accuracy
FROM p"""

ROC_CURVE_SQL = f"""
WITH u AS ({_CLF_SCORED}),
s AS (SELECT run_id, model, split, score, count(*) FILTER (WHERE actual = 1) AS pos,
             count(*) FILTER (WHERE actual = 0) AS neg FROM u GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
             sum(pos) OVER (PARTITION BY run_id, model, split) AS P,
             sum(neg) OVER (PARTITION BY run_id, model, split) AS N
      FROM s WINDOW w AS (PARTITION BY run_id, model, split ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, model, split, score AS threshold, cn / N AS fpr, cp / P AS tpr FROM c WHERE P > 0 AND N > 0"""

_AUC_PAIRS = """SELECT {keys}, sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS u
FROM (SELECT * FROM s WHERE actual = 1) p JOIN (SELECT * FROM s WHERE actual = 0) q USING ({keys})
GROUP BY {keys}"""

ROC_AUC_SQL = f"""
WITH s AS ({_CLF_SCORED}),
n AS (SELECT run_id, model, split, count(*) FILTER (WHERE actual = 1) AS n_pos,
             count(*) FILTER (WHERE actual = 0) AS n_neg FROM s GROUP BY ALL),
pr AS ({_AUC_PAIRS.format(keys='run_id, model, split')})
SELECT n.run_id, n.model, n.split,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN pr.u / (n_pos * n_neg) END AS auc, n_pos, n_neg
FROM n LEFT JOIN pr USING (run_id, model, split)"""

THRESHOLD_SWEEP_SQL = f"""
WITH u AS ({_CLF_SCORED}), t AS (SELECT CAST(i AS DOUBLE) / 20 AS threshold FROM range(1, 20) r(i)),
k AS (SELECT run_id, model, split, threshold,
             count(*) FILTER (WHERE actual = 1 AND score >= threshold) AS tp,
             count(*) FILTER (WHERE actual = 0 AND score >= threshold) AS fp,
             count(*) FILTER (WHERE actual = 1 AND score < threshold) AS fn,
             count(*) FILTER (WHERE actual = 0 AND score < threshold) AS tn
      FROM u CROSS JOIN t GROUP BY ALL),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM k)
SELECT run_id, model, split, threshold, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy, fn + tn AS n_flagged
FROM p"""

_REG_AGG = """SELECT {keys}, count(*) AS n, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       avg(abs(actual - predicted)) AS mae,
       CASE WHEN sum((actual - m) ^ 2) > 0 THEN 1 - sum((actual - predicted) ^ 2) / sum((actual - m) ^ 2) END AS r2,
       100 * avg(abs(actual - predicted) / abs(actual)) FILTER (WHERE actual <> 0) AS mape
FROM (SELECT *, avg(actual) OVER (PARTITION BY {keys}) AS m FROM u) x GROUP BY {keys}"""

REGRESSION_METRICS_SQL = f"""
WITH u AS ({_REG}) {_REG_AGG.format(keys='run_id, model, split')}"""

_F1 = """SELECT {keys}, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM ({counts}) k"""

FOLD_METRIC_SUMMARY_SQL = f"""
WITH u AS ({_CLF}), s AS (SELECT * FROM u WHERE score IS NOT NULL),
f1 AS ({_F1.format(keys='run_id, model, split, fold', counts=_COUNTS.format(keys='run_id, model, split, fold'))}),
n AS (SELECT run_id, model, split, fold, count(*) FILTER (WHERE actual = 1) AS n_pos,
             count(*) FILTER (WHERE actual = 0) AS n_neg FROM s GROUP BY ALL),
pr AS ({_AUC_PAIRS.format(keys='run_id, model, split, fold')}),
auc AS (SELECT n.run_id, n.model, n.split, n.fold, CASE WHEN n_pos > 0 AND n_neg > 0 THEN pr.u / (n_pos * n_neg) END AS v
        FROM n LEFT JOIN pr USING (run_id, model, split, fold)),
r AS (SELECT * FROM ({_REG}) q),
reg AS (SELECT * FROM (WITH u AS (SELECT * FROM r) {_REG_AGG.format(keys='run_id, model, split, fold')}) z),
l AS (SELECT run_id, model, split, fold, 'f1' AS metric, f1 AS v FROM f1
      UNION ALL SELECT run_id, model, split, fold, 'auc', v FROM auc
      UNION ALL SELECT run_id, model, split, fold, 'rmse', rmse FROM reg
      UNION ALL SELECT run_id, model, split, fold, 'r2', r2 FROM reg)
SELECT run_id, model, split, metric, avg(v) AS mean, stddev_pop(v) AS std, CAST(count(v) AS INTEGER) AS n_folds
FROM l WHERE v IS NOT NULL GROUP BY ALL"""

_POOLED = f"""
f1 AS ({_F1.format(keys='run_id, model, split', counts=_COUNTS.format(keys='run_id, model, split'))}),
reg AS (SELECT * FROM (WITH u AS ({_REG}) {_REG_AGG.format(keys='run_id, model, split')}) z),
pooled AS (SELECT run_id, model, split, 'f1' AS metric, f1 AS value FROM f1
           UNION ALL SELECT run_id, model, split, 'r2', r2 FROM reg)"""

TRAIN_VAL_GAP_SQL = f"""
WITH u AS ({_CLF}), {_POOLED}
SELECT t.run_id, t.model, t.metric, t.value AS train_value, v.value AS val_value, t.value - v.value AS gap,
       coalesce(t.value - v.value > 0.1, false) AS overfit
FROM pooled t JOIN pooled v ON t.run_id = v.run_id AND t.model = v.model AND t.metric = v.metric
WHERE t.split = 'train' AND v.split = 'validation'"""

MODEL_LEADERBOARD_SQL = f"""
WITH u AS (SELECT * FROM ({_CLF}) a WHERE split = 'validation'),
f1 AS ({_F1.format(keys='run_id, model', counts=_COUNTS.format(keys='run_id, model'))}),
reg AS (SELECT * FROM (WITH u AS (SELECT * FROM ({_REG}) b WHERE split = 'validation')
                       {_REG_AGG.format(keys='run_id, model')}) z),
m AS (SELECT run_id, model, 'f1' AS metric, f1 AS value, -f1 AS k FROM f1
      UNION ALL SELECT run_id, model, 'rmse', rmse, rmse FROM reg)
SELECT run_id, model, metric, value,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY k NULLS LAST, model) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY run_id ORDER BY k NULLS LAST, model) = 1 AS is_best
FROM m"""

METRIC_TARGET_CHECK_SQL = f"""
WITH s AS ({FOLD_METRIC_SUMMARY_SQL}),
t AS (SELECT DISTINCT run_id, task FROM model_predictions),
j AS (SELECT s.run_id, s.model, s.metric, s.mean AS value, x.minimum, x.optimal, x.direction
      FROM s JOIN t USING (run_id)
      JOIN (SELECT DISTINCT * FROM metric_targets) x
        ON x.analysis = CASE WHEN t.task = 'classify' THEN 'profitability_classifier' ELSE 'profit_regressor' END
       AND x.metric = CASE WHEN s.metric = 'auc' THEN 'roc_auc' ELSE s.metric END
      WHERE s.split = 'validation')
SELECT run_id, model, metric, value, minimum, optimal,
       CASE WHEN (direction = 'max' AND value > optimal) OR (direction <> 'max' AND value < optimal) THEN 'OPTIMAL'
            WHEN (direction = 'max' AND value > minimum) OR (direction <> 'max' AND value < minimum) THEN 'MINIMUM'
            ELSE 'BELOW' END AS status
FROM j"""
