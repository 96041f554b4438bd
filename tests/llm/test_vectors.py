"""Vector compression and top-k search against direct computations on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import codes, neighbours

FIELDS = "vec_id long, embedding array<float>, label int, code string, v int, rank string"


def made_up(clusters: int, n: int = 400, width: int = 8, seed: int = 1) -> list[tuple]:
    """Random vectors, some repeated, some not usable."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 2, (clusters, width))
    points = (centres[rng.integers(0, clusters, n)] + rng.normal(0, 0.1, (n, width))).astype("f4")
    points[n // 2: n // 2 + n // 8] = points[3]
    rows = [(i, p.tolist(), None if i % 7 == 0 else i % 3) for i, p in enumerate(points)]
    odd = [None, [float("nan")] * width, [float("inf"), *[0.0] * (width - 1)],
           [None, *[1.0] * (width - 1)], []]
    return [*rows, *((n + i, v, 1) for i, v in enumerate(odd))]


def usable(rows: list[tuple], scale: int) -> dict[int, np.ndarray]:
    good = {i: np.array(v, float) for i, v, *_ in rows if v and None not in v}
    return {i: np.floor(scale * v).astype(np.int64) for i, v in good.items() if np.isfinite(v).all()}


def frame(spark, rows, partitions=3):
    return spark.createDataFrame([(*r, "x", 1, "x") for r in rows], FIELDS).repartition(partitions)


@pytest.mark.parametrize("clusters", [1, 20])
@pytest.mark.parametrize("points, entries", [(1, 1), (5, 3), (900, 100), (3000, 256)])
def test_tree_assignment(clusters, points, entries):
    rng = np.random.default_rng(points)
    centres = rng.integers(-900, 900, (clusters, 6))
    data = centres[rng.integers(0, clusters, points)] + rng.integers(-9, 9, (points, 6))
    book = np.concatenate([data[:entries - 1], data[:1]])  # the last entry repeats the first
    tree = codes.Tree.from_bytes(codes.Tree.build(data, leaf=16).to_bytes())
    got = codes.assign(tree, book)
    nearest = ((data[:, None] - book[None]) ** 2).sum(2).argmin(1)
    assert got.codes.tolist() == nearest[tree.order].tolist()
    sums = np.zeros_like(book)
    np.add.at(sums, nearest, data)
    assert got.sums.tolist() == sums.tolist()
    assert got.counts.tolist() == np.bincount(nearest, minlength=len(book)).tolist()


@pytest.mark.parametrize("clusters", [1, 12])
def test_compression(spark, clusters):
    rows = made_up(clusters)
    labels = {r[0]: r[2] for r in rows}
    vectors = usable(rows, 1024)
    ids, data = sorted(vectors), np.array([vectors[i] for i in sorted(vectors)])
    code, error, books = [], np.zeros(len(ids), np.int64), []
    for part in range(4):
        x = data[:, 2 * part:2 * part + 2]
        book = x[:16].copy()
        for turn in range(5):
            gaps = ((x[:, None] - book[None]) ** 2).sum(2)
            near = gaps.argmin(1)
            for e in set(near.tolist()) if turn < 4 else ():
                book[e] = x[near == e].sum(0) // (near == e).sum()
        code.append(near)
        error += gaps.min(1)
        books += book.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    totals = {}
    for i, e in zip(ids, error.tolist()):
        totals[labels[i]] = totals.get(labels[i], 0) + e
    expected = [(i, "".join(f"{c[n]:02x}" for c in code), error[n], totals[labels[i]], digest)
                for n, i in enumerate(ids)]
    assert sorted(codes.compress(frame(spark, rows), entries=16).collect()) == expected


@pytest.mark.parametrize("clusters, limits", [
    (1, {}), (15, {}), (15, {"query_components": 40, "vector_components": 400})])
def test_top_neighbours(spark, clusters, limits):
    rows = made_up(clusters, seed=5)
    vectors = usable(rows, 64)
    expected = []
    for q in (i for i in vectors if i % 5 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:7]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    twice = frame(spark, rows + rows[:30])
    got = neighbours.top_neighbours(twice, F.col("vec_id") % 5 == 0, k=7, pivots=10, **limits)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_bounds_leave_out_distant_cells():
    """Queries of a tight cell need its own vectors only."""
    pivots = np.array([[100.0, 0.0], [0.0, 100.0]])
    space = neighbours.Space(pivots, 10_000.0)
    low, high = neighbours.needed_ranges(space, np.array([2.0, 2.0]),
                                         [np.array([0.0, 1.0]), np.array([0.0, 1.0])], 2)
    assert low[0, 0] <= 0 <= high[0, 0] and low[0, 1] > 100
    needs = np.eye(2, dtype=bool)
    many = np.array([10, 10])
    assert neighbours.group_cells(needs, many, many, 100) == [[0], [1]]
    assert neighbours.group_cells(np.ones((2, 2), bool), many, many, 100) == [[0, 1]]


def test_few_or_no_vectors(spark):
    none = frame(spark, made_up(1)).limit(0)
    assert codes.compress(none).count() == 0
    assert neighbours.top_neighbours(none, F.col("vec_id") >= 0).count() == 0
    three = frame(spark, made_up(1)[:3])
    assert neighbours.top_neighbours(three, F.col("vec_id") >= 0).count() == 6
    assert {r.error for r in codes.compress(three).collect()} == {0}
    missing = spark.createDataFrame([(None, [1.0], None)], "vec_id long, embedding array<float>, label int")
    assert codes.compress(missing).count() == 1
    assert neighbours.top_neighbours(missing, F.lit(True)).count() == 0
