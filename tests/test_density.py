"""Density clustering and silhouettes against plain loops over all pairs, on
points made up here."""

import math
import random

import pandas as pd
import pytest

from orderlens.operators import clustering, segments


def _points(seed=1):
    rng = random.Random(seed)
    centres = [[rng.uniform(-3, 3) for _ in range(5)] for _ in range(4)]
    points = [[c + rng.gauss(0, 0.3) for c in rng.choice(centres)] for _ in range(260)]
    points += [[rng.uniform(-5, 5) for _ in range(5)] for _ in range(30)] + [points[0]] * 4
    # On a grid, so that ties and distances of exactly eps occur.
    return {f"c{rng.randrange(10**6):06}-{i}": [round(x * 4) / 4 for x in p] if i % 2 else p for i, p in enumerate(points)}


def _plain_clusters(points, eps, least):
    ids = sorted(points)
    d = lambda a, b: math.sqrt(sum((x - y) ** 2 for x, y in zip(points[a], points[b])))
    near = {a: [b for b in ids if d(a, b) <= eps] for a in ids}
    core = {a for a in ids if len(near[a]) >= least}
    cluster, count = {}, 0
    for a in ids:
        if a in core and a not in cluster:
            todo = [a]
            while todo:
                x = todo.pop()
                if x not in cluster:
                    cluster[x] = count
                    todo += [b for b in near[x] if b in core]
            count += 1
    for a in ids:
        if a not in core:
            cluster[a] = min(((d(a, b), cluster[b]) for b in near[a] if b in core), default=(0, -1))[1]
    return {a: (cluster[a], a in core) for a in ids}


def test_density_clusters(spark):
    points = _points()
    prep = spark.createDataFrame(list(points.items()), "customer_id string, features array<double>").repartition(3)
    grid = [(0.5, 3), (0.5, 5), (0.75, 5), (1.5, 10), (0.01, 2)]
    got = {}
    for r in clustering.dbscan_many(prep, grid).collect():
        got.setdefault(r.setting, {})[r.customer_id] = r.cluster, r.is_core
    assert got == {i: _plain_clusters(points, *setting) for i, setting in enumerate(grid)}


def test_silhouettes_share_one_pass(spark):
    points, rng = _points(2), random.Random(3)
    ids = sorted(points)
    runs = {"a": {i: rng.randrange(3) for i in ids}, "b": {i: rng.randrange(5) for i in ids[20:]},
            "one": dict.fromkeys(ids, 4), "single": {i: n == 7 for n, i in enumerate(ids)}}
    labels = spark.createDataFrame([(r, i, int(c)) for r, of in runs.items() for i, c in of.items()], "run string, customer_id string, cluster int")
    features = spark.createDataFrame(list(points.items()), "customer_id string, features array<double>")
    got = {r.run: (r.silhouette, r.n_clusters) for r in segments.shared_silhouette(labels, features).collect()}
    for run, of in runs.items():
        total = 0
        for i in of:
            sums = {}
            for j in of:
                if i != j:
                    sums.setdefault(of[j], []).append(math.dist(points[i], points[j]))
            means = {c: sum(d) / len(d) for c, d in sums.items()}
            own = means.pop(of[i], None)
            if own is not None and means:
                total += (min(means.values()) - own) / (max(own, min(means.values())) or 1)
        want = total / len(of) if len(set(of.values())) > 1 else None
        assert got[run] == (pytest.approx(want) if want is not None else None, len(set(of.values())))


def test_only_points_that_matter_are_compared(monkeypatch):
    compared = []
    plain = clustering.distances
    monkeypatch.setattr(clustering, "distances", lambda a, b: compared.append(len(a)) or plain(a, b))
    table = lambda x: pd.DataFrame({"number": range(4), "customer_id": list("abcd"), "features": [[x + i / 100] * 5 for i in range(4)]})
    block = clustering._Neighbours(table(0), [0.5], enough=3)
    block.add(table(100))
    assert compared == []
    block.add(table(0))
    block.add(table(0))
    assert compared == [4] and [c[0] for c in block.finish()["counts"]] == [4] * 4
