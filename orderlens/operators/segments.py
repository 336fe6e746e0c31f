"""Customer segments: clustering inputs, scoring with stored models, cluster
validity indices, profiles, names and marketing playbooks.

Stored segmentation models (scaler rows and centres) have a handful of rows
per model; they are read once on the driver and compiled into column
expressions, so scoring a customer is a projection with no join or shuffle.
Exact silhouette needs every pair distance; all labelings of the same points
share one pass over the distances, and no pair is ever written as a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.encoding import RFM_CLUSTER_INPUTS_SQL
from orderlens.operators.pairwise import against_all, summed_distances
from orderlens.operators.ranks import percentiles, quantiles
from orderlens.operators.rfm import CLUSTER_FEATURES, RFM_FEATURES_SQL, raw_cluster_features
from orderlens.session import cut_lineage

PROFILE_METRICS = ["recency", "frequency", "monetary", "avg_order_value", "avg_profit",
                   "days_as_customer"]


def cluster_prep(rfm: DataFrame, stats_path: str | None = None) -> DataFrame:
    """Signed-log, clip to exact [1st, 99th] percentiles, standardise with the
    population std of the clipped values (0 when that std is 0).  With
    ``stats_path`` the fitted bounds and scaling (one row per feature, the
    layout of stored scaler statistics) are written there for scoring.

    The raw features are written once: bounds, scaling and every later pass of a
    clustering read them, not the order lines."""
    raw = cut_lineage(raw_cluster_features(rfm))
    b = percentiles(raw, CLUSTER_FEATURES, [0.01, 0.99])
    clipped = [F.least(F.greatest(F.col(c), F.lit(b[c][0])), F.lit(b[c][1])) for c in CLUSTER_FEATURES]
    # A single-row aggregate: ten numbers reach the driver.
    mo = raw.agg(*[F.struct(F.avg(x).alias("m"), F.stddev_pop(x).alias("s")).alias(c)
                   for c, x in zip(CLUSTER_FEATURES, clipped)]).first()
    stats = rfm.sparkSession.createDataFrame(
        [(i, c, *map(_number, (*b[c], mo[c]["m"], mo[c]["s"] or 0.0))) for i, c in enumerate(CLUSTER_FEATURES)],
        "position int, feature string, lower double, upper double, center double, scale double")
    if stats_path:
        stats.write.mode("overwrite").parquet(stats_path)
    return _scaled(raw, stats)


def _number(x) -> float | None:
    return None if x is None else float(x)


def scaled_features(rfm: DataFrame, stats: DataFrame) -> DataFrame:
    """(customer_id, features) under stored bounds and scaling."""
    return _scaled(raw_cluster_features(rfm), stats)


def _scaled(raw: DataFrame, stats: DataFrame) -> DataFrame:
    # One row per feature.
    scaled = [F.when(F.lit(s["scale"]) == 0, 0.0).otherwise(
        (F.least(F.greatest(F.col(s["feature"]), F.lit(s["lower"])), F.lit(s["upper"])) - F.lit(s["center"])) / F.lit(s["scale"]))
        for s in stats.orderBy("position").collect()]
    return raw.select("customer_id", F.array(*scaled).alias("features"))


def load_models(scaler_stats: DataFrame, centers: DataFrame) -> dict:
    """Stored models as plain Python: {model_id: {"features": [...], "centers": [...]}}.

    Both tables hold one row per (model, feature) and (model, cluster): a few
    rows per model, independent of the data size."""
    scalers = scaler_stats.dropDuplicates(["model_id", "feature"]).collect()
    cents = centers.dropDuplicates(["model_id", "cluster"]).collect()
    models: dict = {}
    for r in sorted(scalers, key=lambda r: (r["model_id"], r["position"])):
        models.setdefault(r["model_id"], {"features": [], "centers": []})["features"].append(
            (r["feature"], r["center"], r["scale"], r["lower"], r["upper"]))
    for r in sorted(cents, key=lambda r: (r["model_id"], r["cluster"])):
        if r["model_id"] in models:
            models[r["model_id"]]["centers"].append((r["cluster"], r["segment_name"], list(r["center"])))
    return models


def cluster_assign(rfm: DataFrame, scaler_stats: DataFrame, centers: DataFrame,
                   keep_vector: bool = False) -> DataFrame:
    """Score every customer with every stored model: clip, scale, nearest
    centre (ties to the smaller cluster number)."""
    raw = raw_cluster_features(rfm)
    models = load_models(scaler_stats, centers)
    per_model = []
    for model_id, m in sorted(models.items()):
        z = [((F.least(F.greatest(F.col(f), F.lit(lo)), F.lit(hi)) - F.lit(c)) / F.lit(s or 1.0))
             for f, c, s, lo, hi in m["features"]]
        cands = []
        for cluster, name, center in m["centers"]:
            sq = None
            for zi, ci in zip(z, center):
                term = (zi - F.lit(float(ci))) * (zi - F.lit(float(ci)))
                sq = term if sq is None else sq + term
            cands.append(F.struct(F.sqrt(sq).alias("distance"), F.lit(cluster).alias("cluster"),
                                  F.lit(name).alias("segment_name")))
        best = F.array_min(F.array(*cands))
        fields = [F.lit(model_id).alias("model_id"), best.alias("best")]
        if keep_vector:
            fields.append(F.array(*z).alias("features"))
        per_model.append(F.struct(*fields))
    out = raw.select("customer_id", F.explode(F.array(*per_model)).alias("m"))
    cols = ["m.model_id", "customer_id", F.col("m.best.cluster").cast("int").alias("cluster"),
            F.col("m.best.segment_name").alias("segment_name"),
            F.col("m.best.distance").alias("distance")]
    if keep_vector:
        cols.append(F.col("m.features").alias("features"))
    return out.select(*cols)


# ---------------------------------------------------------------- validity

class _Silhouettes:
    """Silhouettes of a block of points under several labelings at once:
    distances times cluster membership are the sums of distances by cluster."""

    def __init__(self, block: pd.DataFrame, key: str, sizes: dict[str, dict[int, dict[int, int]]]) -> None:
        self.ids, self.space = block[key], block["space"].iloc[0]
        self.sizes = sizes[self.space]
        self.column = {(run, c): i for i, (run, c) in enumerate((run, c) for run in self.sizes for c in self.sizes[run])}
        self.features, self.labels = np.stack(block["features"]), self._labels(block)
        self.sums = np.zeros((len(block), len(self.column)))

    def _labels(self, points: pd.DataFrame) -> np.ndarray:
        """Column of each point's cluster per labeling, -1 where it has none."""
        labels = np.array(points["labels"].map(list).tolist(), float)
        columns = np.full(labels.shape, -1)
        for (run, cluster), column in self.column.items():
            columns[labels[:, run] == cluster, run] = column
        return columns

    def add(self, others: pd.DataFrame) -> None:
        member = np.zeros((len(others), len(self.column) + 1))
        np.put_along_axis(member, self._labels(others), 1.0, axis=1)
        self.sums += summed_distances(self.features, np.stack(others["features"]), member[:, :-1])

    def finish(self) -> pd.DataFrame:
        out = []
        for run, sizes in self.sizes.items():
            columns = [self.column[run, c] for c in sizes]
            n, own = np.array(list(sizes.values())), self.labels[:, run]
            inside = own >= 0
            own = own[inside] - columns[0]
            sums, rows = self.sums[inside][:, columns], np.arange(inside.sum())
            a = sums[rows, own] / np.maximum(n[own] - 1, 1)
            mean = sums / n
            mean[rows, own] = np.inf
            b = mean.min(axis=1, initial=np.inf)
            larger = np.maximum(a, b)
            s = np.where((n[own] > 1) & (larger > 0) & np.isfinite(b), (b - a) / np.where(larger > 0, larger, 1), 0.0)
            out.append(pd.DataFrame({"space": self.space, "run": run, "s": s.sum(), "n": len(s)}, index=[0]))
        return pd.concat(out, ignore_index=True)


def _silhouettes(points: DataFrame, key: str) -> DataFrame:
    """(space, run, silhouette, n_clusters) for points with features and an
    array of labels, one per run; points without a label don't count in it."""
    points = cut_lineage(points.where(F.exists("labels", lambda c: c.isNotNull())))
    # One row per cluster of each labeling.
    clusters = points.select("space", F.posexplode("labels").alias("run", "cluster")).where("cluster is not null") \
        .groupBy("space", "run", "cluster").count().orderBy("space", "run", "cluster").collect()
    sizes: dict = {}
    for space, run, cluster, n in clusters:
        sizes.setdefault(space, {}).setdefault(run, {})[cluster] = n
    sums = against_all(points, lambda block: _Silhouettes(block, key, sizes), "space string, run int, s double, n long", key, by="space")
    counts = points.sparkSession.createDataFrame([(space, run, len(c)) for space, runs in sizes.items() for run, c in runs.items()],
                                                 "space string, run int, n_clusters int")
    return counts.join(sums.groupBy("space", "run").agg((F.sum("s") / F.sum("n")).alias("s")), ["space", "run"]).select(
        "space", "run", F.when(F.col("n_clusters") >= 2, F.col("s")).alias("silhouette"), "n_clusters")


def exact_silhouette(points: DataFrame, group: str = "model_id", key: str = "customer_id") -> DataFrame:
    """Exact Euclidean silhouette per ``group`` of (key, cluster, features),
    where every group has features of its own."""
    return _silhouettes(points.select(F.col(group).alias("space"), key, "features", F.array("cluster").alias("labels")), key) \
        .select(F.col("space").alias(group), "silhouette", "n_clusters")


def shared_silhouette(labels: DataFrame, features: DataFrame, group: str = "run", key: str = "customer_id") -> DataFrame:
    """The same for many labelings (group, key, cluster) of the same points
    (key, features): all of them share one pass over the distances."""
    # One row per labeling.
    runs = [r[0] for r in labels.select(group).distinct().orderBy(group).collect()]
    by_run = F.map_from_entries(F.collect_list(F.struct(group, "cluster")))
    points = labels.groupBy(key).agg(by_run.alias("of")).join(features, key).select(
        F.lit("").alias("space"), key, "features",
        F.array(*[F.try_element_at("of", F.lit(r)).cast("int") for r in runs]).cast("array<int>").alias("labels"))
    named = F.get(F.array(*map(F.lit, runs)).cast("array<string>"), F.col("run"))
    return _silhouettes(points, key).select(named.alias(group), "silhouette", "n_clusters")


def _centroids(points: DataFrame, group: str, dim: int) -> DataFrame:
    return points.groupBy(group, "cluster").agg(
        F.count("*").alias("size"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(dim)]).alias("centroid"))


def _dist(a: F.Column, b: F.Column) -> F.Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                              F.lit(0.0), lambda acc, v: acc + v))


def davies_bouldin(points: DataFrame, group: str = "model_id", dim: int = 5) -> DataFrame:
    """Mean over clusters of max_j (s_i + s_j) / d(c_i, c_j) with members' means as centroids."""
    cents = _centroids(points, group, dim)
    # One row per (group, cluster): bounded by the number of clusters.
    scat = points.join(F.broadcast(cents), [group, "cluster"]) \
        .groupBy(group, "cluster").agg(F.avg(_dist(F.col("features"), F.col("centroid"))).alias("s"))
    c = cents.join(scat, [group, "cluster"])
    other = c.select(group, F.col("cluster").alias("cj"), F.col("centroid").alias("cen_j"),
                     F.col("s").alias("s_j"))
    pairs = c.join(other, group).filter(F.col("cluster") != F.col("cj"))
    r = pairs.groupBy(group, "cluster").agg(
        F.max(F.try_divide(F.col("s") + F.col("s_j"), _dist(F.col("centroid"), F.col("cen_j")))).alias("R"))
    k = cents.groupBy(group).agg(F.count("*").alias("k"))
    out = k.join(r.groupBy(group).agg(F.avg("R").alias("db")), group, "left")
    return out.select(group, F.when(F.col("k") >= 2, F.col("db")).alias("davies_bouldin"))


def calinski_harabasz(points: DataFrame, group: str = "model_id", dim: int = 5) -> DataFrame:
    """(B / (k - 1)) / (W / (n - k)); 1 when W = 0; null for k < 2."""
    cents = _centroids(points, group, dim)
    overall = points.groupBy(group).agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(F.col("features")[i]) for i in range(dim)]).alias("mean"))
    sq = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                                  F.lit(0.0), lambda acc, v: acc + v)
    between = cents.join(overall, group).groupBy(group).agg(
        F.sum(F.col("size") * sq(F.col("centroid"), F.col("mean"))).alias("B"),
        F.count("*").alias("k"), F.first("n").alias("n"))
    within = points.join(F.broadcast(cents), [group, "cluster"]).groupBy(group).agg(
        F.sum(sq(F.col("features"), F.col("centroid"))).alias("W"))
    j = between.join(within, group)
    ch = F.when(F.col("k") < 2, F.lit(None).cast("double")) \
          .when(F.col("W") == 0, F.lit(1.0)) \
          .otherwise((F.col("B") / (F.col("k") - 1)) / (F.col("W") / (F.col("n") - F.col("k"))))
    return j.select(group, ch.alias("calinski_harabasz"))


# ---------------------------------------------------------------- profiles

def cluster_profile(assigned: DataFrame, rfm: DataFrame) -> DataFrame:
    """Size, mean, median and sample std of raw RFM metrics per cluster."""
    j = assigned.select("model_id", "customer_id", "cluster").join(rfm, "customer_id")
    long = j.select("model_id", "cluster", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x"))
        for m in PROFILE_METRICS])).alias("v")).select("model_id", "cluster", "v.*")
    agg = long.groupBy("model_id", "cluster", "metric").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    keys = ["model_id", "cluster", "metric"]
    agg = agg.join(quantiles(long, keys, "x", [0.5]), keys, "left").select(
        *keys, "n", "mean", F.col("q")[0].alias("median"), "std")
    totals = assigned.groupBy("model_id").agg(F.count("*").alias("_total"))
    return agg.join(totals, "model_id").withColumn("share", F.col("n") / F.col("_total")).drop("_total")


def segment_names_v1(profile: DataFrame) -> DataFrame:
    """Name clusters from whether mean recency, frequency and monetary beat the
    median across the model's clusters."""
    means = profile.groupBy("model_id", "cluster").agg(*[
        F.max(F.when(F.col("metric") == m, F.col("mean"))).alias(m)
        for m in ("recency", "frequency", "monetary")])
    w = Window.partitionBy("model_id")
    med = {m: F.percentile(m, 0.5).over(w) for m in ("recency", "frequency", "monetary")}
    flags = means.select("model_id", "cluster",
                         (F.col("recency") < med["recency"]).alias("r_score"),
                         (F.col("frequency") > med["frequency"]).alias("f_score"),
                         (F.col("monetary") > med["monetary"]).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    name = (F.when(r & f & m, "Champions").when(r & f, "Loyal Customers").when(r & m, "Big Spenders")
            .when(~r & f & m, "At Risk - High Value").when(~r & ~f, "Lost/Inactive")
            .when(r, "Recent Customers").otherwise(F.concat(F.lit("Segment "), F.col("cluster").cast("string"))))
    return flags.withColumn("segment_name", name)


def cluster_profile_scaled(profile: DataFrame) -> DataFrame:
    """Means of a profile scaled to 0 to 1 over the clusters of a model, per
    metric; 0.5 where all clusters have the same mean.  A high value isn't
    always good: recency is not reversed."""
    w = Window.partitionBy("model_id", "metric")
    low, high = F.min("mean").over(w), F.max("mean").over(w)
    return profile.select("model_id", "cluster", "metric", "mean",
                          F.when(high == low, 0.5).otherwise((F.col("mean") - low) / (high - low)).alias("scaled"))


#: Names given out one after another, each to the cluster with the highest mean
#: among those without a name; the last only if two or more are left.
NAMES_V2 = [("Lost", "recency"), ("Big Spenders", "monetary"), ("Loyal Customers", "frequency"), ("Hibernating", "recency")]


def segment_names_v2(profile: DataFrame) -> DataFrame:
    """Name the clusters of each model by ``NAMES_V2``; the rest are Low Value.
    Ties go to the smaller cluster number."""
    metrics = ("recency", "frequency", "monetary")
    named = profile.groupBy("model_id", "cluster").agg(*[
        F.max(F.when(F.col("metric") == m, F.col("mean"))).alias(m) for m in metrics]) \
        .withColumn("segment_name", F.lit(None).cast("string"))
    for name, metric in NAMES_V2:
        free = F.col("segment_name").isNull()
        best = F.max(F.when(free, F.struct(metric, -F.col("cluster")))).over(Window.partitionBy("model_id"))
        left = F.count(F.when(free, 1)).over(Window.partitionBy("model_id"))
        named = named.withColumns({"_best": best, "_left": left}).withColumn("segment_name", F.when(
            free & (F.col("cluster") == -F.col("_best")["col2"]) & (F.col("_left") >= (2 if name == "Hibernating" else 1)),
            name).otherwise(F.col("segment_name"))).drop("_best", "_left")
    return named.fillna("Low Value", ["segment_name"]).select("model_id", "cluster", *metrics, "segment_name")


def segment_shares(assigned: DataFrame) -> DataFrame:
    counts = assigned.groupBy("model_id", "segment_name").agg(F.count("*").alias("n"))
    totals = assigned.groupBy("model_id").agg(F.count("*").alias("_total"))
    return counts.join(totals, "model_id").withColumn("pct", 100.0 * F.col("n") / F.col("_total")) \
                 .drop("_total")


def segment_recommendations(shares: DataFrame, playbook: DataFrame) -> DataFrame:
    """Attach the playbook entry whose name matches after trimming and case
    folding; with several matches the smallest priority, then the shortest
    description wins."""
    norm = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    pb = playbook.withColumn("_k", norm(F.col("segment_name")))
    w = Window.partitionBy("_k").orderBy("priority", F.length("description"), "description")
    pb = pb.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "segment_name")
    # The playbook is one row per segment name: a bounded broadcast.
    j = shares.withColumn("_k", norm(F.col("segment_name"))).join(F.broadcast(pb), "_k", "left")
    return j.select("model_id", "segment_name", "n", "pct", "description", "strategies", "channels",
                    "contact_frequency", "priority")


def actionable_model_choice(assigned: DataFrame, silhouette: DataFrame, min_k: int = 4,
                            max_k: int = 5, min_sil: float = 0.25, min_share: float = 5.0) -> DataFrame:
    sizes = assigned.groupBy("model_id", "cluster").agg(F.count("*").alias("size"))
    stats = sizes.groupBy("model_id").agg(F.count("*").cast("int").alias("k"),
                                          F.min("size").alias("_min"), F.sum("size").alias("_n"))
    j = stats.join(silhouette.select("model_id", "silhouette"), "model_id", "left")
    j = j.withColumn("min_share_pct", 100.0 * F.col("_min") / F.col("_n"))
    elig = (F.col("k").between(min_k, max_k) & (F.col("silhouette") >= min_sil)
            & (F.col("min_share_pct") >= min_share))
    j = j.withColumn("eligible", F.coalesce(elig, F.lit(False)))
    w = Window.partitionBy().orderBy(F.col("eligible").desc(), F.col("k").desc(),
                                     F.col("silhouette").desc_nulls_last(), "model_id")
    return j.withColumn("chosen", F.col("eligible") & (F.row_number().over(w) == 1)) \
            .select("model_id", "k", "silhouette", "min_share_pct", "eligible", "chosen")


def cluster_monetary_summary(assigned: DataFrame, rfm: DataFrame) -> DataFrame:
    j = assigned.select("model_id", "customer_id", "cluster").join(rfm.select("customer_id", "monetary"),
                                                                    "customer_id")
    q = quantiles(j, ["model_id", "cluster"], "monetary", [0.0, 0.25, 0.5, 0.75, 1.0])
    return q.select("model_id", "cluster", F.col("q")[0].alias("minimum"), F.col("q")[1].alias("q1"),
                    F.col("q")[2].alias("median"), F.col("q")[3].alias("q3"),
                    F.col("q")[4].alias("maximum"))


def segment_migration(first: DataFrame, second: DataFrame) -> DataFrame:
    """Transition counts between two snapshots' segments; customers absent from
    the first snapshot come from ``new``."""
    a = first.select("customer_id", F.col("segment_name").alias("from_segment"))
    b = second.select("customer_id", F.col("segment_name").alias("to_segment"))
    j = b.join(a, "customer_id", "left").withColumn("from_segment",
                                                     F.coalesce("from_segment", F.lit("new")))
    return j.groupBy("from_segment", "to_segment").agg(F.count("*").alias("n"))


# Reference SQL (DuckDB) of the segment queries, over the input tables.
_INPUT_LONG = f"""
SELECT customer_id, v.feature, v.x FROM ({RFM_CLUSTER_INPUTS_SQL}) r,
LATERAL (VALUES ('recency', recency), ('frequency_log', frequency_log), ('monetary_log', monetary_log),
                ('aov_log', aov_log), ('avg_profit', avg_profit)) v(feature, x)"""

CLUSTER_PREP_SQL = f"""
WITH l AS ({_INPUT_LONG}),
b AS (SELECT feature, quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi FROM l GROUP BY feature),
c AS (SELECT customer_id, feature, least(greatest(x, lo), hi) AS x FROM l JOIN b USING (feature)),
m AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd FROM c GROUP BY feature),
z AS (SELECT customer_id, feature, CASE WHEN sd > 0 THEN (x - mu) / sd ELSE 0.0 END AS z FROM c JOIN m USING (feature))
SELECT customer_id, list(z ORDER BY CASE feature WHEN 'recency' THEN 0 WHEN 'frequency_log' THEN 1
       WHEN 'monetary_log' THEN 2 WHEN 'aov_log' THEN 3 ELSE 4 END) AS features
FROM z GROUP BY customer_id"""

_Z_SQL = f"""
SELECT s.model_id, l.customer_id, s.position, (least(greatest(l.x, s.lower), s.upper) - s.center) / s.scale AS z
FROM ({_INPUT_LONG}) l JOIN (SELECT DISTINCT * FROM scaler_stats) s ON s.feature = l.feature"""

_ASSIGN_SQL = f"""
WITH z AS ({_Z_SQL}),
c AS (SELECT DISTINCT model_id, cluster, segment_name, center FROM cluster_centers),
d AS (SELECT z.model_id, z.customer_id, c.cluster, c.segment_name,
             sqrt(sum((z.z - c.center[z.position + 1]) ^ 2)) AS distance
      FROM z JOIN c USING (model_id) GROUP BY ALL),
v AS (SELECT model_id, customer_id, list(z ORDER BY position) AS vec FROM z GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, customer_id
                                                     ORDER BY distance, cluster) AS rn FROM d) x WHERE rn = 1)
SELECT best.model_id, best.customer_id, best.cluster, best.segment_name, best.distance, v.vec
FROM best JOIN v USING (model_id, customer_id)"""

CLUSTER_ASSIGN_SQL = f"SELECT * EXCLUDE (vec) FROM ({_ASSIGN_SQL}) a"

SILHOUETTE_SCORE_SQL = f"""
WITH a AS ({_ASSIGN_SQL}),
pd AS (SELECT x.model_id, x.customer_id, x.cluster, y.cluster AS oc,
              sum(list_distance(x.vec, y.vec)) AS ds, count(*) AS cnt
       FROM a x JOIN a y ON x.model_id = y.model_id AND x.customer_id <> y.customer_id GROUP BY ALL),
pt AS (SELECT a.model_id, a.customer_id,
              max(ds / cnt) FILTER (WHERE oc = a.cluster) AS ai,
              min(ds / cnt) FILTER (WHERE oc <> a.cluster) AS bi
       FROM a LEFT JOIN pd USING (model_id, customer_id) GROUP BY ALL),
sc AS (SELECT model_id, CASE WHEN ai IS NULL THEN 0.0 WHEN greatest(ai, bi) > 0
                             THEN (bi - ai) / greatest(ai, bi) ELSE 0.0 END AS s FROM pt),
k AS (SELECT model_id, CAST(count(DISTINCT cluster) AS INTEGER) AS n_clusters FROM a GROUP BY model_id)
SELECT model_id, CASE WHEN n_clusters >= 2 THEN avg(s) END AS silhouette, n_clusters
FROM sc JOIN k USING (model_id) GROUP BY model_id, n_clusters"""

_CENTROIDS_SQL = f"""
a AS ({_ASSIGN_SQL}),
z AS (SELECT a.model_id, a.customer_id, a.cluster, i AS pos, a.vec[i] AS z FROM a, range(1, 6) r(i)),
c AS (SELECT model_id, cluster, pos, avg(z) AS c FROM z GROUP BY ALL),
sz AS (SELECT model_id, cluster, count(*) AS size FROM a GROUP BY ALL)"""

DAVIES_BOULDIN_SQL = f"""
WITH {_CENTROIDS_SQL},
pdist AS (SELECT z.model_id, z.cluster, z.customer_id, sqrt(sum((z.z - c.c) ^ 2)) AS d
          FROM z JOIN c USING (model_id, cluster, pos) GROUP BY ALL),
s AS (SELECT model_id, cluster, avg(d) AS s FROM pdist GROUP BY ALL),
cc AS (SELECT x.model_id, x.cluster AS ci, y.cluster AS cj, sqrt(sum((x.c - y.c) ^ 2)) AS d
       FROM c x JOIN c y ON x.model_id = y.model_id AND x.pos = y.pos AND x.cluster <> y.cluster GROUP BY ALL),
r AS (SELECT cc.model_id, ci, max((si.s + sj.s) / cc.d) AS r
      FROM cc JOIN s si ON si.model_id = cc.model_id AND si.cluster = ci
              JOIN s sj ON sj.model_id = cc.model_id AND sj.cluster = cj GROUP BY ALL),
k AS (SELECT model_id, count(*) AS k FROM sz GROUP BY model_id)
SELECT k.model_id, CASE WHEN k >= 2 THEN (SELECT avg(r) FROM r WHERE r.model_id = k.model_id) END AS davies_bouldin
FROM k"""

CALINSKI_HARABASZ_SQL = f"""
WITH {_CENTROIDS_SQL},
o AS (SELECT model_id, pos, avg(z) AS m FROM z GROUP BY ALL),
n AS (SELECT model_id, count(*) AS n, count(DISTINCT cluster) AS k FROM a GROUP BY ALL),
bb AS (SELECT c.model_id, sum(sz.size * (c.c - o.m) ^ 2) AS b
       FROM c JOIN o USING (model_id, pos) JOIN sz USING (model_id, cluster) GROUP BY ALL),
ww AS (SELECT z.model_id, sum((z.z - c.c) ^ 2) AS w FROM z JOIN c USING (model_id, cluster, pos) GROUP BY ALL)
SELECT n.model_id, CASE WHEN k < 2 THEN NULL WHEN w = 0 THEN 1.0
                        ELSE (b / (k - 1)) / (w / (n - k)) END AS calinski_harabasz
FROM n JOIN bb USING (model_id) JOIN ww USING (model_id)"""

CLUSTER_PROFILE_SQL = f"""
WITH a AS ({CLUSTER_ASSIGN_SQL}), r AS ({RFM_FEATURES_SQL}),
l AS (SELECT a.model_id, a.cluster, v.metric, v.x FROM a JOIN r USING (customer_id),
      LATERAL (VALUES ('recency', CAST(recency AS DOUBLE)), ('frequency', CAST(frequency AS DOUBLE)),
                      ('monetary', monetary), ('avg_order_value', avg_order_value), ('avg_profit', avg_profit),
                      ('days_as_customer', CAST(days_as_customer AS DOUBLE))) v(metric, x)),
t AS (SELECT model_id, count(*) AS total FROM a GROUP BY model_id)
SELECT l.model_id, cluster, metric, count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
       stddev_samp(x) AS std, count(x) / any_value(total) AS share
FROM l JOIN t USING (model_id) GROUP BY l.model_id, cluster, metric"""

SEGMENT_NAMES_V1_SQL = f"""
WITH p AS ({CLUSTER_PROFILE_SQL}),
m AS (SELECT model_id, cluster, max(mean) FILTER (WHERE metric = 'recency') AS r,
             max(mean) FILTER (WHERE metric = 'frequency') AS f, max(mean) FILTER (WHERE metric = 'monetary') AS mo
      FROM p GROUP BY ALL),
med AS (SELECT model_id, quantile_cont(r, 0.5) AS mr, quantile_cont(f, 0.5) AS mf, quantile_cont(mo, 0.5) AS mm
        FROM m GROUP BY model_id),
fl AS (SELECT model_id, cluster, r < mr AS r_score, f > mf AS f_score, mo > mm AS m_score FROM m JOIN med USING (model_id))
SELECT *, CASE WHEN r_score AND f_score AND m_score THEN 'Champions'
               WHEN r_score AND f_score THEN 'Loyal Customers'
               WHEN r_score AND m_score THEN 'Big Spenders'
               WHEN NOT r_score AND f_score AND m_score THEN 'At Risk - High Value'
               WHEN NOT r_score AND NOT f_score THEN 'Lost/Inactive'
               WHEN r_score THEN 'Recent Customers'
               ELSE 'Segment ' || cluster END AS segment_name
FROM fl"""

CLUSTER_PROFILE_SCALED_SQL = f"""
SELECT model_id, cluster, metric, mean, CASE WHEN high = low THEN 0.5 ELSE (mean - low) / (high - low) END AS scaled
FROM (SELECT *, min(mean) OVER w AS low, max(mean) OVER w AS high FROM ({CLUSTER_PROFILE_SQL}) p
      WINDOW w AS (PARTITION BY model_id, metric)) s"""

SEGMENT_SHARES_SQL = f"""
WITH a AS ({CLUSTER_ASSIGN_SQL})
SELECT model_id, segment_name, count(*) AS n,
       100.0 * count(*) / any_value(t.total) AS pct
FROM a JOIN (SELECT model_id, count(*) AS total FROM a GROUP BY model_id) t USING (model_id)
GROUP BY model_id, segment_name"""

SEGMENT_RECOMMENDATIONS_SQL = f"""
WITH s AS ({SEGMENT_SHARES_SQL}),
p AS (SELECT *, lower(trim(segment_name)) AS k FROM segment_playbook),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY priority, length(description),
                                                   description) AS rn FROM p) x WHERE rn = 1)
SELECT s.model_id, s.segment_name, s.n, s.pct, b.description, b.strategies, b.channels, b.contact_frequency,
       b.priority
FROM s LEFT JOIN b ON b.k = lower(trim(s.segment_name))"""

CLUSTER_MONETARY_SUMMARY_SQL = f"""
WITH a AS ({CLUSTER_ASSIGN_SQL}), r AS ({RFM_FEATURES_SQL})
SELECT model_id, cluster, min(monetary) AS minimum, quantile_cont(monetary, 0.25) AS q1,
       quantile_cont(monetary, 0.5) AS median, quantile_cont(monetary, 0.75) AS q3, max(monetary) AS maximum
FROM a JOIN r USING (customer_id) GROUP BY ALL"""

ACTIONABLE_MODEL_CHOICE_SQL = f"""
WITH a AS ({CLUSTER_ASSIGN_SQL}), s AS ({SILHOUETTE_SCORE_SQL}),
z AS (SELECT model_id, cluster, count(*) AS size FROM a GROUP BY ALL),
k AS (SELECT model_id, CAST(count(*) AS INTEGER) AS k, 100.0 * min(size) / sum(size) AS min_share_pct
      FROM z GROUP BY model_id),
e AS (SELECT k.model_id, k, s.silhouette, min_share_pct,
             coalesce(k BETWEEN 4 AND 5 AND s.silhouette >= 0.25 AND min_share_pct >= 5, false) AS eligible
      FROM k LEFT JOIN s USING (model_id))
SELECT *, eligible AND row_number() OVER (ORDER BY eligible DESC, k DESC, silhouette DESC NULLS LAST,
                                          model_id) = 1 AS chosen
FROM e"""
