"""Clustering of prepared customer features (``customer_id, features array``).

* k-means: Spark ML KMeans (k-means|| seeding, the parallel form of
  k-means++) restarted with ten seeds, keeping the lowest cost;
* divisive k-means: repeatedly split the cluster with the largest
  within-cluster cost with a 2-means fit on its members only;
* Gaussian mixture, PCA: Spark ML;
* density clustering: points pass in Z-order, and distances are taken only to
  points that may be near enough and can still change the answer.  Core points
  next to each other are joined first; connected components come from a graph of
  those groups.  All settings of a grid share both passes over the points.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.graph import components
from orderlens.operators.pairwise import LARGEST, STREAMED, against_all, distances
from orderlens.operators.segments import calinski_harabasz, davies_bouldin, shared_silhouette
from orderlens.operators.supervised import parallel_map
from orderlens.session import cut_lineage, read_records, write_record

DIM = 5


def vectors(prep: DataFrame) -> DataFrame:
    return prep.select("customer_id", "features", array_to_vector("features").alias("vec"))


def packed(data: DataFrame, rows: int = 20_000) -> DataFrame:
    """Written rows in as few partitions as hold ``rows`` each: an iterative fit
    starts a job per step, whose cost is that of its tasks."""
    return cut_lineage(data.coalesce(max(1, math.ceil(data.count() / rows))))


def _dist_expr(a, b):
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                              F.lit(0.0), lambda acc, v: acc + v))


def kmeans_fit(prep: DataFrame, k: int, restarts: int = 10, seed: int = 42, max_iter: int = 1000):
    """Best of ``restarts`` k-means runs (lowest within-cluster squared distance)
    that leaves no cluster empty.  A run ends when its centres stand still."""
    data = packed(vectors(prep))

    def run(r):
        km = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=1e-9, featuresCol="vec",
                    initMode="k-means||")
        model = km.fit(data)
        sizes = model.summary.clusterSizes
        if len(sizes) < k or min(sizes) == 0:
            return None
        return model.summary.trainingCost, r, model

    # The restarts are independent fits, submitted together.
    fits = [f for f in parallel_map(run, range(restarts)) if f is not None]
    best = min(fits, key=lambda f: f[:2])[::2] if fits else None
    if best is None:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="vec").fit(data)
        best = (model.summary.trainingCost, model)
    return best[1], data


class _NearestCore:
    """Cluster of the nearest core point within a radius, or -1."""

    def __init__(self, block: pd.DataFrame, radius: float) -> None:
        self.ids, self.features = block["customer_id"], np.stack(block["features"])
        self.distance, self.cluster = np.full(len(block), radius), np.full(len(block), -1)

    def add(self, others: pd.DataFrame) -> None:
        d, clusters = distances(self.features, np.stack(others["features"])), others["cluster"].to_numpy().astype(int)
        least = d.min(axis=1)
        found = np.where(d == least[:, None], clusters, np.iinfo(int).max).min(axis=1)
        tie = (least == self.distance) & ((self.cluster < 0) | (found < self.cluster))
        closer = (least < self.distance) | tie
        self.distance[closer], self.cluster[closer] = least[closer], found[closer]

    def finish(self) -> pd.DataFrame:
        return pd.DataFrame({"customer_id": self.ids, "cluster": self.cluster})


def save_model(model: dict, core: DataFrame | None, path: str, spark: SparkSession) -> None:
    """Write what ``apply_model`` needs: centres, splits, the mixture, or the
    radius and the core points (features, cluster) of a density clustering."""
    if model["kind"] == "mixture":
        model["fitted"].write().save(f"{path}/mixture")
    if core is not None:
        core.select("features", "cluster").write.parquet(f"{path}/core")
    write_record(spark, f"{path}/record", {k: v for k, v in model.items() if k != "fitted"})


def apply_model(prep: DataFrame, path: str) -> DataFrame:
    """(customer_id, cluster) of prepared customers under a saved model of any
    kind.  Customers that a density clustering hasn't seen join the nearest core
    customer within its radius, or are noise."""
    spark = prep.sparkSession
    model = read_records(spark, f"{path}/record")[0]
    if model["kind"] == "centres":
        return assign_to_centres(prep, model["centres"]).select("customer_id", "cluster")
    if model["kind"] == "splits":
        return apply_splits(prep, model["splits"]).select("customer_id", "cluster")
    if model["kind"] == "mixture":
        return GaussianMixtureModel.load(f"{path}/mixture").transform(vectors(prep)).select(
            "customer_id", F.col("prediction").alias("cluster"))
    return against_all(cut_lineage(prep), lambda block: _NearestCore(block, model["radius"]), "customer_id string, cluster int", "customer_id",
                       others=spark.read.parquet(f"{path}/core"))


def apply_splits(data: DataFrame, splits: list) -> DataFrame:
    """Send every customer down the splits (cluster, new cluster, centre of
    those who stay, centre of those who leave), in order."""
    cluster = F.lit(0)
    for target, new, stay, leave in splits:
        to = [_dist_expr(F.col("features"), F.array(*map(F.lit, c))) for c in (stay, leave)]
        data = data.withColumn("cluster", F.when((cluster == target) & (to[1] < to[0]), new).otherwise(cluster))
        cluster = F.col("cluster")
    return data.withColumn("cluster", cluster)


def assign_to_centres(data: DataFrame, centres: list) -> DataFrame:
    """Nearest centre (ties to the smaller number) and the distance to it.
    The centres are k short vectors compiled into the expression."""
    cands = [F.struct(_dist_expr(F.col("features"), F.array(*[F.lit(float(v)) for v in c])).alias("d"),
                      F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    best = F.array_min(F.array(*cands))
    return data.select("customer_id", "features", best["cluster"].cast("int").alias("cluster"),
                       best["d"].alias("distance"))


def kmeans_segments(prep: DataFrame, k: int = 5, restarts: int = 10, seed: int = 42) -> DataFrame:
    model, data = kmeans_fit(prep, k, restarts, seed)
    centres = [list(c) for c in model.clusterCenters()]
    return assign_to_centres(data, centres).select("customer_id", "cluster", "distance")


def choose_k(prep: DataFrame, ks: range = range(3, 9), restarts: int = 10, seed: int = 42) -> DataFrame:
    """Inertia and validity indices of k-means for each k; chosen = highest
    silhouette (ties: smaller k)."""
    runs = []
    for k in ks:
        model, data = kmeans_fit(prep, k, restarts, seed)
        lab = assign_to_centres(data, [list(c) for c in model.clusterCenters()])
        runs.append(lab.select(F.lit(str(k)).alias("run"), "customer_id", "features", "cluster",
                               "distance"))
    allruns = runs[0]
    for r in runs[1:]:
        allruns = allruns.unionByName(r)
    allruns = cut_lineage(allruns)
    inertia = allruns.groupBy("run").agg(F.sum(F.col("distance") * F.col("distance")).alias("inertia"))
    sil = shared_silhouette(allruns, prep)
    db = davies_bouldin(allruns, group="run", dim=DIM)
    ch = calinski_harabasz(allruns, group="run", dim=DIM)
    out = inertia.join(sil.select("run", "silhouette"), "run").join(db, "run").join(ch, "run") \
                 .select(F.col("run").cast("int").alias("k"), "inertia", "silhouette", "davies_bouldin",
                         "calinski_harabasz")
    w = Window.orderBy(F.col("silhouette").desc_nulls_last(), "k")
    return out.withColumn("chosen", F.row_number().over(w) == 1)


# ---------------------------------------------------------------- density clustering

def in_space_order(points: DataFrame) -> DataFrame:
    """Points in Z-order, where those next to each other are mostly close, with
    their ``number`` in that order."""
    x = [F.col("features")[i] for i in range(DIM)]
    # One row: the range of each feature.
    ends = points.agg(*[f(c) for c in x for f in (F.min, F.max)]).first()
    bits, place = 10, F.lit(0).cast("long")
    for i, c in enumerate(x):
        low, high = ends[2 * i], ends[2 * i + 1]
        step = F.least(F.floor((c - low) * (2 ** bits / (high - low))), F.lit(2 ** bits - 1)) if low is not None and high > low else F.lit(0)
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(step.cast("long"), bit).bitwiseAND(1), bit * DIM + i)
    return cut_lineage(points.orderBy(place).withColumn("number", F.monotonically_increasing_id()))


def _gaps(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each point to the box around the others: none of them is closer."""
    outside = np.maximum(np.maximum(others.min(axis=0) - points, points - others.max(axis=0)), 0)
    return np.sqrt(np.square(outside).sum(axis=1)) * (1 - 1e-9)


class _Neighbours:
    """Number of points within each radius of the points of a block.  Counting
    ends at ``enough``, and leaves out points that are too far off as a whole."""

    def __init__(self, block: pd.DataFrame, radii: list[float], enough: int) -> None:
        self.block, self.features = block[["number", "customer_id", "features"]], np.stack(block["features"])
        self.radii, self.enough, self.counts = np.array(radii), enough, np.zeros((len(block), len(radii)), np.int64)

    def add(self, others: pd.DataFrame) -> None:
        other = np.stack(others["features"])
        wanted = (self.counts < self.enough) & (_gaps(self.features, other)[:, None] <= self.radii)
        rows = np.flatnonzero(wanted.any(axis=1))
        for first in range(0, len(rows), ROWS):
            some = rows[first:first + ROWS]
            d = distances(self.features[some], other)
            for i in np.flatnonzero(wanted[some].any(axis=0)):
                self.counts[some, i] += np.count_nonzero(d <= self.radii[i], axis=1)

    def finish(self) -> pd.DataFrame:
        return self.block.assign(counts=list(self.counts))


def _linked(close: np.ndarray) -> np.ndarray:
    """First member of each point's connected group, given which pairs are close."""
    group = np.full(len(close), -1)
    for first in range(len(close)):
        if group[first] < 0:
            reached = close[first].copy()
            edge = reached.copy()
            while edge.any():
                edge = close[edge].any(axis=0) & ~reached
                reached |= edge
            group[reached] = first
    return group


class _Links:
    """Links between groups of core points within the radius, and the nearest
    core points of the others.  ``groups`` holds the number of a point's group for
    each setting, -1 for a point that is no core point there.

    Groups found to be linked count as one from then on, so that only points of
    different groups are compared."""

    def __init__(self, block: pd.DataFrame, radii: list[float]) -> None:
        self.ids, self.features, self.radii = block["number"].to_numpy(), np.stack(block["features"]), radii
        groups = np.stack(block["groups"])
        self.core = groups >= 0
        # Group numbers, the place of each point's group among them, and the place of the group that it is one with.
        self.known = [np.unique(g) for g in groups.T]
        self.own = [np.searchsorted(known, g) for known, g in zip(self.known, groups.T)]
        self.one = [np.arange(len(known)) for known in self.known]
        self.least = [np.full(len(block), float(r)) for r in radii]
        self.edges: list[tuple] = []
        self.nearest: list[tuple] = []

    def add(self, others: pd.DataFrame) -> None:
        other, groups = np.stack(others["features"]), np.stack(others["groups"])
        gaps = _gaps(self.features, other)
        for i in range(len(self.radii)):
            core = np.flatnonzero(groups[:, i] >= 0)
            if len(core):
                self._link(i, other[core], groups[core, i], gaps)
                self._reach(i, other[core], groups[core, i], gaps)

    def _link(self, i: int, other: np.ndarray, groups: np.ndarray, gaps: np.ndarray) -> None:
        # Groups without a member in this block are known for as long as these points pass.
        known = self.known[i]
        new = np.setdiff1d(groups, known)
        names, one = np.concatenate([known, new]), np.concatenate([self.one[i], len(known) + np.arange(len(new))])
        order = np.argsort(names, kind="stable")
        at = order[np.searchsorted(names, groups, sorter=order)]
        near = np.flatnonzero(self.core[:, i] & (gaps <= self.radii[i]))
        most = np.bincount(one[at]).argmax()
        for chosen in (one[at] == most, one[at] != most):
            points, of = other[chosen], at[chosen]
            if not len(points):
                continue
            rows = near[_gaps(self.features[near], points) <= self.radii[i]]
            size = FEW
            while len(rows):
                passing = one[of]
                if (passing == passing[0]).all():
                    rows = rows[one[self.own[i][rows]] != passing[0]]
                some, rows = rows[:size], rows[size:]
                size = min(2 * size, ROWS)
                if not len(some):
                    break
                columns = np.argsort(passing, kind="stable")
                right, starts = np.unique(passing[columns], return_index=True)
                close = np.logical_or.reduceat(distances(self.features[some], points[columns]) <= self.radii[i], starts, axis=1)
                row, column = np.nonzero(close)
                pairs = np.unique(one[self.own[i][some[row]]] * len(one) + right[column])
                for a, b in zip(*(x.tolist() for x in np.divmod(pairs, len(one)))):
                    while one[a] != a:
                        a = one[a]
                    while one[b] != b:
                        b = one[b]
                    if a != b:
                        one[max(a, b)] = min(a, b)
                        self.edges.append((i, names[a], names[b]))
                while (one[one] != one).any():
                    one = one[one]
        self.one[i] = one[:len(known)]

    def _reach(self, i: int, other: np.ndarray, groups: np.ndarray, gaps: np.ndarray) -> None:
        away = np.flatnonzero(~self.core[:, i] & (gaps <= self.least[i]))
        for first in range(0, len(away), ROWS):
            some = away[first:first + ROWS]
            d = distances(self.features[some], other)
            least = np.minimum(d.min(axis=1), self.least[i][some])
            row, column = np.nonzero((d == least[:, None]))
            self.least[i][some] = least
            self.nearest.append((np.full(len(row), i), some[row], groups[column], least[row]))

    def finish(self) -> pd.DataFrame:
        edges = pd.DataFrame(self.edges, columns=["setting", "a", "b"]).assign(d=np.nan)
        found = [np.concatenate(x) for x in zip(*self.nearest)] if self.nearest else [np.empty(0, int)] * 4
        near = pd.DataFrame(dict(zip(("setting", "a", "b", "d"), found)))
        near = near[near["d"] == np.stack(self.least)[near["setting"], near["a"]]].drop_duplicates()
        return pd.concat([edges, near.assign(a=self.ids[near["a"]])]).astype({"setting": int, "a": int, "b": int, "d": float})


#: Points whose distances are worked on at a time, at most and at first.
ROWS, FEW = 4096, 256


def dbscan_many(prep: DataFrame, settings: list[tuple[float, int]]) -> DataFrame:
    """Density clustering for several (eps, min_samples) settings at once.

    Returns (setting, customer_id, cluster, is_core) with clusters numbered
    0, 1, ... by their smallest customer_id and noise = -1."""
    radii, enough = sorted({float(e) for e, _ in settings}), max(m for _, m in settings)
    eps = [float(e) for e, _ in settings]
    row = "number long, customer_id string, features array<double>"
    counts = against_all(in_space_order(prep.select("customer_id", "features")), lambda block: _Neighbours(block, radii, enough),
                         f"{row}, counts array<long>", "number", part=LARGEST)

    def group(batches):
        """Core points next to each other are joined first, which leaves few groups to compare."""
        for batch in batches:
            for first in range(0, len(batch), STREAMED):
                points = batch.iloc[first:first + STREAMED]
                x, number, near = np.stack(points["features"]), points["number"].to_numpy(), np.stack(points["counts"])
                d, groups = distances(x, x), np.full((len(points), len(settings)), -1)
                for i, (e, m) in enumerate(settings):
                    core = np.flatnonzero(near[:, radii.index(float(e))] >= m)
                    groups[core, i] = number[core[_linked(d[np.ix_(core, core)] <= e)]]
                yield points[["number", "customer_id", "features"]].assign(groups=list(groups))

    groups = cut_lineage(counts.orderBy("number").mapInPandas(group, f"{row}, groups array<long>"))
    links = cut_lineage(against_all(groups, lambda block: _Links(block, eps), "setting int, a long, b long, d double", "number", part=LARGEST))
    points = groups.select("number", "customer_id", F.posexplode("groups").alias("setting", "group"))
    core = points.where("group >= 0")
    edges = links.where("d is null").select("setting", "a", "b")
    labels = connected_components(core.select("setting", F.col("group").alias("v")).distinct(), edges).withColumnRenamed("v", "group")
    # Numbers are given to clusters, not to their members.
    firsts = core.groupBy("setting", "group").agg(F.min("customer_id").alias("first")).join(labels, ["setting", "group"]) \
        .groupBy("setting", "label").agg(F.min("first").alias("first"))
    numbers = firsts.withColumn("cluster", (F.row_number().over(Window.partitionBy("setting").orderBy("first")) - 1).cast("int"))
    labels = cut_lineage(labels.join(numbers, ["setting", "label"]).select("setting", "group", "cluster"))
    # Other points go to their nearest core point, ties to the smaller cluster.
    border = links.where("d is not null").select("setting", F.col("a").alias("number"), F.col("b").alias("group")) \
        .join(labels, ["setting", "group"]).groupBy("setting", "number").agg(F.min("cluster").alias("border"))
    return points.join(labels, ["setting", "group"], "left").join(border, ["setting", "number"], "left").select(
        "setting", "customer_id", F.coalesce("cluster", "border", F.lit(-1)).alias("cluster"), (F.col("group") >= 0).alias("is_core"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(setting, v, label) of every vertex: label is the smallest vertex that
    edges (setting, a, b) connect it with."""
    found = components(edges, by=["setting"]).select("setting", F.col("node").alias("v"), F.col("component").alias("label"))
    return vertices.join(found, ["setting", "v"], "left").select("setting", "v", F.coalesce("label", "v").alias("label"))


def dbscan_segments(prep: DataFrame, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    return dbscan_many(prep, [(eps, min_samples)]).drop("setting")


DBSCAN_GRID = [(e, m) for e in (0.3, 0.5, 0.7, 1.0, 1.5) for m in (3, 5, 10)]


def dbscan_grid(prep: DataFrame, grid: list[tuple[float, int]] = DBSCAN_GRID) -> DataFrame:
    """Every grid setting, its cluster and noise counts and the silhouette over
    non-noise customers (null unless 2..10 clusters and more points than
    clusters); chosen = best silhouette, ties to smaller eps then min_samples."""
    labs = cut_lineage(dbscan_many(prep, grid))
    stats = labs.groupBy("setting").agg(
        F.countDistinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).cast("int").alias("n_clusters"),
        F.sum((F.col("cluster") < 0).cast("bigint")).alias("n_noise"),
        F.sum((F.col("cluster") >= 0).cast("bigint")).alias("n_members"))
    eligible = stats.filter((F.col("n_clusters") >= 2) & (F.col("n_clusters") <= 10)
                            & (F.col("n_members") > F.col("n_clusters"))).select("setting")
    members = labs.filter(F.col("cluster") >= 0).join(eligible, "setting")
    sil = shared_silhouette(members, prep, group="setting").select(F.col("setting").cast("int").alias("setting"), "silhouette")
    sets = prep.sparkSession.createDataFrame(
        [(i, float(e), int(m)) for i, (e, m) in enumerate(grid)], "setting int, eps double, min_samples int")
    out = sets.join(stats, "setting", "left").join(sil, "setting", "left")
    w = Window.orderBy(F.col("silhouette").desc_nulls_last(), "eps", "min_samples")
    return out.select("eps", "min_samples", F.coalesce("n_clusters", F.lit(0)).alias("n_clusters"),
                      F.coalesce("n_noise", F.lit(0)).cast("bigint").alias("n_noise"), "silhouette") \
              .withColumn("chosen", F.col("silhouette").isNotNull() & (F.row_number().over(w) == 1))


# ---------------------------------------------------------------- mixture, divisive, PCA

def gmm_fit(data: DataFrame, k: int, seeds: tuple[int, ...] = (42, 43, 44)):
    """Mixture with the best log-likelihood over a few seeds."""
    fits = parallel_map(lambda s: GaussianMixture(k=k, seed=s, featuresCol="vec", maxIter=200, tol=1e-6).fit(data), seeds)
    # The earlier seed on ties.
    return max(fits, key=lambda model: model.summary.logLikelihood)


def gmm_segments(prep: DataFrame, k: int = 5, seeds: tuple[int, ...] = (42, 43, 44)) -> DataFrame:
    """Gaussian mixture with full covariances; BIC and AIC with
    p = k - 1 + k d + k d (d + 1) / 2."""
    data = packed(vectors(prep))
    model = gmm_fit(data, k, seeds)
    ll, n = model.summary.logLikelihood, data.count()
    p = k - 1 + k * DIM + k * DIM * (DIM + 1) / 2
    out = model.transform(data)
    return out.select("customer_id", F.col("prediction").cast("int").alias("cluster"),
                      F.array_max(vector_to_array("probability")).alias("probability"),
                      F.lit(float(ll)).alias("loglik"),
                      F.lit(float(-2 * ll + p * math.log(n))).alias("bic"),
                      F.lit(float(-2 * ll + 2 * p)).alias("aic"))


def bisecting_splits(prep: DataFrame, k: int = 5, seed: int = 42) -> list:
    """Splits of a divisive k-means, for ``apply_splits``: start with one
    cluster; repeatedly split the cluster with the largest within-cluster
    squared distance by a 2-means fit on its members, until k clusters."""
    data, splits = packed(vectors(prep)), []
    while len(splits) < k - 1:
        current = apply_splits(data, splits)
        cents = current.groupBy("cluster").agg(
            F.array(*[F.avg(F.col("features")[i]) for i in range(DIM)]).alias("c"),
            F.count("*").alias("n"))
        # One row per cluster.
        cost = current.join(F.broadcast(cents), "cluster").groupBy("cluster", "n").agg(
            F.sum(F.pow(_dist_expr(F.col("features"), F.col("c")), 2)).alias("sse"))
        widest = cost.filter(F.col("n") >= 2).orderBy(F.col("sse").desc(), "cluster").first()
        if widest is None or widest["sse"] <= 0:
            break
        members = current.filter(F.col("cluster") == widest["cluster"])
        centres = [[float(x) for x in c] for c in KMeans(k=2, seed=seed, featuresCol="vec").fit(members).clusterCenters()]
        if len(centres) < 2:
            break
        splits.append([widest["cluster"], len(splits) + 1, *centres])
    return splits


def bisecting_segments(prep: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Divisive k-means into k clusters."""
    return apply_splits(prep, bisecting_splits(prep, k, seed)).select("customer_id", F.col("cluster").cast("int").alias("cluster"))


def pca_components(prep: DataFrame, target: float = 0.95) -> DataFrame:
    """Eigenvalue shares of the feature covariance, cumulative share and the
    smallest number of components reaching ``target``."""
    data = vectors(prep)
    model = PCA(k=DIM, inputCol="vec", outputCol="pc").fit(data)
    ratios = [float(x) for x in model.explainedVariance]
    total = sum(ratios) or 1.0
    ratios = [r / total for r in ratios]
    cum, rows, kept = 0.0, [], None
    for i, r in enumerate(ratios, start=1):
        cum += r
        if kept is None and cum >= target - 1e-12:
            kept = i
        rows.append((i, r, cum))
    kept = kept or DIM
    return prep.sparkSession.createDataFrame(
        [(i, r, c, i <= kept) for i, r, c in rows],
        "component int, explained_ratio double, cumulative double, kept boolean")


def kmeans_pca_segments(prep: DataFrame, k: int = 5, target: float = 0.95) -> DataFrame:
    comps = pca_components(prep, target)
    m = comps.filter("kept").count()
    data = vectors(prep)
    pca = PCA(k=m, inputCol="vec", outputCol="pc").fit(data)
    projected = pca.transform(data).select("customer_id", vector_to_array("pc").alias("features"))
    model, pdata = kmeans_fit(projected, k)
    return assign_to_centres(pdata, [list(c) for c in model.clusterCenters()]) \
        .select("customer_id", "cluster")
