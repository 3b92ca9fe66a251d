"""Clusters and whitening of small tables of vectors against plain NumPy."""

import hashlib
import math

import numpy as np
import pytest

from fundlake.llm import clusters, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, id string"


def table(spark, rows):
    return spark.createDataFrame([(k, v, 1, "x", "y") for k, v in rows], SCHEMA).repartition(3)


def vectors(seed, n=150, width=64):
    """Vectors around a few centres, with copies and rows that can't be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width)) * np.linspace(1, 0.1, width)
    good = (centres[rng.integers(0, 6, n)] + rng.normal(size=(n, width)) * 0.2).astype(np.float32)
    good[n // 3 : n // 2] = good[0]
    rows = [(k, v.tolist()) for k, v in enumerate(good)]
    broken = good[0].tolist()
    odd = [(900, None), (901, []), (902, broken[:-1]), (903, [None, *broken[1:]]), (904, [math.nan, *broken[1:]]), (905, [math.inf, *broken[1:]])]
    return rows + rows[5:8] + [(None, good[1].tolist())], odd


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-3, 4, (25, 4))
    centroids[7] = centroids[20]
    x = rng.integers(-5, 6, (2000, 4))
    apart = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    found, distance = clusters.CentroidSearch(centroids).nearest(x)
    assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_match_plain_rounds(spark):
    rows, odd = vectors(2)
    got = clusters.cluster_vectors(table(spark, rows + odd), clusters=12).collect()
    x = np.floor(np.array([v for _, v in rows], np.float64) * 256).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest()))
    centroids = x[order[:12]].copy()
    for step in range(6):
        apart = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        for c in set(nearest.tolist()) if step < 5 else ():
            centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = apart.min(axis=1)
    inertia = np.bincount(nearest, least, 12).astype(int).tolist()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(k, c, d, inertia[c], int(least.sum()), digests[c]) for (k, _), c, d in zip(rows, nearest.tolist(), least.tolist())]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_whitening_matches_plain_eigenvectors(spark):
    rows, odd = vectors(3, width=20)
    got = whitening.whiten_vectors(table(spark, rows + [r for r in odd if r[0] != 902]), components=5).collect()
    x = np.floor(np.array([v for _, v in rows], np.float64) * 64).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :5] / np.sqrt(variances[:5])
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == 5 * len(rows) and {r.n for r in got} == {n}
    by_id = {k: i for i, (k, _) in enumerate(rows)}
    signs = {}
    for r in got:
        i, c = by_id[r.id], r.component - 1
        assert int(r.deviation) == deviation[i] and abs(r.explained - variances[c] / variances.sum()) < 1e-9 and r.identity_error < 1e-9
        sign = signs.setdefault(c, np.sign(r.whitened * white[i, c]))
        assert abs(r.whitened - sign * white[i, c]) < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, [0.5] * 64)], [(1, [0.5] * 64), (2, [0.5] * 64)]])
def test_few_or_equal_vectors(spark, rows):
    usable = [k for k, v in rows if v]
    got = clusters.cluster_vectors(table(spark, rows)).collect()
    assert [(r.id, r.cluster, r.distance) for r in sorted(got, key=str)] == [(k, 0, 0) for k in usable]
    assert whitening.whiten_vectors(table(spark, rows)).collect() == []


def test_too_large_components_fail(spark):
    with pytest.raises(Exception, match="too large"):
        clusters.cluster_vectors(table(spark, [(1, [1e30] * 64)])).collect()
