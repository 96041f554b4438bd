"""Exact top-k search for many queries by a Voronoi join.

The highest inner products with a query belong to its nearest vectors, once
every vector gets one more component that makes all their lengths equal.  So
distances bound what a query can need ("Efficient Processing of k Nearest
Neighbor Joins using MapReduce", Lu et al., 2012):

1. Some vectors serve as pivots; queries and vectors form cells by their
   nearest pivot.
2. Each cell's summary (its queries' largest distance from the pivot, its
   vectors' smallest ones) bounds how far away the k-th neighbour of any of its
   queries can be.  The triangle inequality turns that into the range of pivot
   distances that a neighbour in another cell can have.
3. Cells that need much the same vectors are searched together.  A vector is
   copied to those groups only whose range it lies in, and each group is solved
   in blocks of bounded size, whose best scores are merged.

Where vectors have no clusters, as random ones do, the bounds leave nothing
out; then the cells form few groups, and hardly any vector is copied.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.staging import stage_table
from ..session import ship_package
from .vectors import finite_vectors, matrix, product_type

SCALE = 64
PIVOTS = 64
TOP = 20

# Components in one block of queries and of vectors, and scores held at once.
QUERY_COMPONENTS = 1 << 23
VECTOR_COMPONENTS = 1 << 24
SCORES = 1 << 22

# Share by which joint groups may raise the number of comparisons.
EXTRA_WORK = 0.1


@dataclass
class Space:
    """The pivots, and the squared length that all vectors are brought to."""

    pivots: np.ndarray
    length: float

    def missing(self, points: np.ndarray) -> np.ndarray:
        """The component that brings each point to the common length."""
        return np.sqrt(np.maximum(self.length - (points ** 2).sum(1), 0))

    def distances(self, points: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Distances of points with the last component ``extra`` to all pivots."""
        product = points @ self.pivots.T + np.outer(extra, self.missing(self.pivots))
        lengths = (points ** 2).sum(1) + extra ** 2
        return np.sqrt(np.maximum(lengths[:, None] + self.length - 2 * product, 0))

    @property
    def slack(self) -> float:
        """More than rounding can change a distance by."""
        return 1e-5 * self.length ** 0.5 + 1e-9


def place(vectors: DataFrame, space: Space, is_query: Column) -> DataFrame:
    """``vectors(vec_id, v)`` with their ``cell`` and their distance ``gap``
    from its pivot, and the same as a query (``query_cell``, ``query_gap``;
    NULL for rows that are none)."""
    width = space.pivots.shape[1]

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1), width).astype(float)
            columns = []
            for extra in (space.missing(points), np.zeros(len(points))):
                gaps = space.distances(points, extra)
                columns += [pa.array(gaps.argmin(1)), pa.array(gaps.min(1))]
            yield pa.record_batch([*batch.columns, *columns], [
                "vec_id", "v", "is_query", "cell", "gap", "query_cell", "query_gap"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    placed = vectors.select("vec_id", "v", is_query.alias("is_query")).mapInArrow(
        cells, f"vec_id {kind}, v array<int>, is_query boolean, cell long, gap double, "
               "query_cell long, query_gap double")
    return placed.select("vec_id", "v", "cell", "gap", *[
        F.when(F.col("is_query"), F.col(c)).alias(c) for c in ("query_cell", "query_gap")])


def needed_ranges(space: Space, reach: np.ndarray, nearest: list[np.ndarray], k: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """``low[i, j]`` and ``high[i, j]``: the distances from pivot ``j`` at which
    a vector of its cell can be among the ``k`` nearest of a query in cell
    ``i``.  ``reach`` is each cell's largest query distance, ``nearest`` its
    vectors' smallest distances."""
    between = space.distances(space.pivots, space.missing(space.pivots))
    low, high = np.zeros_like(between), np.zeros_like(between)
    for i, far in enumerate(reach):
        at_most = np.concatenate([far + between[i, j] + gaps for j, gaps in enumerate(nearest)])
        bound = np.partition(at_most, k - 1)[k - 1] if len(at_most) >= k else np.inf
        low[i] = between[i] - far - bound - space.slack
        high[i] = between[i] + far + bound + space.slack
    return low, high


def group_cells(needs: np.ndarray, queries: np.ndarray, vectors: np.ndarray,
                most_queries: int) -> list[list[int]]:
    """Cells to search together: ``needs[i, j]`` says whether queries of cell
    ``i`` need vectors of cell ``j``.  A cell joins the group with which it
    shares most, unless that adds many comparisons or queries."""
    groups: list[list[int]] = []
    for cell in np.argsort(-queries, kind="stable").tolist():
        if not queries[cell]:
            continue
        best, least = None, np.inf
        for group in groups:
            members = [*group, cell]
            n = queries[members].sum()
            together = n * vectors[needs[members].any(0)].sum()
            apart = (queries[group].sum() * vectors[needs[group].any(0)].sum()
                     + queries[cell] * vectors[needs[cell]].sum())
            if n <= most_queries and together <= (1 + EXTRA_WORK) * apart and together / n < least:
                best, least = group, together / n
        if best is None:
            groups.append([cell])
        else:
            best.append(cell)
    return groups


def best_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of each query with the ``vectors`` of
    other ids, ties to the smaller id: places of the queries, ids and scores."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    largest = max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0))
    kind = product_type(int(largest), queries.shape[1])
    vectors, own = vectors.astype(kind).T, np.searchsorted(ids, query_ids)
    found = []
    step = max(SCORES // max(len(ids), 1), 1)
    for first in range(0, len(queries), step):
        scores = queries[first:first + step].astype(kind) @ vectors
        at = own[first:first + step]
        rows = np.flatnonzero(ids[np.minimum(at, len(ids) - 1)] == query_ids[first:first + step])
        allowed = np.ones(scores.shape, bool)
        allowed[rows, at[rows]] = False
        if len(ids) > k + 1:
            # One more than asked for, in case the query itself is among them.
            least = np.partition(scores, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1]
            allowed &= scores >= least[:, None]
        rows, columns = np.nonzero(allowed)
        values = scores[rows, columns]
        order = np.lexsort((columns, -values, rows))
        rows, columns, values = rows[order], columns[order], values[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = rank < k
        found.append((rows[keep] + first, ids[columns[keep]], values[keep].astype(np.int64)))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _highest(rows: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key.  Spark keeps that many per partition
    before it shuffles, so a large group does not meet in one task."""
    return rows.withColumn("rank", F.row_number().over(
        Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = TOP, pivots: int = PIVOTS,
                   query_components: int = QUERY_COMPONENTS,
                   vector_components: int = VECTOR_COMPONENTS) -> DataFrame:
    """For each of the ``vectors(vec_id, embedding)`` that ``is_query`` (a
    condition on ``vec_id``) picks, the ``k`` others with the highest inner
    product of integer components: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``.  Ties go to the smaller id; with fewer others all are returned.

    Vectors that are NULL, empty or hold NULL or non-finite components take no
    part, nor do NULL ids, nor vectors whose length differs from that of the
    smallest id.  Of rows with equal ids, the smallest vector counts.  Other
    columns are ignored.  Ids are integers."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable = stage_table(spark, finite_vectors(vectors.select("vec_id", "embedding"), SCALE)
                         .where(F.col("vec_id").isNotNull()).groupBy("vec_id")
                         .agg(F.min("v").alias("v")), "join-vectors")
    first = usable.orderBy("vec_id").limit(1).collect()
    if not first:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                             F.lit(0).cast("long").alias("score"))
    width = len(first[0]["v"])
    usable = usable.where(F.size("v") == width)
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").collect()
    space = Space(np.array([r["v"] for r in chosen], float), usable.agg(F.max(length)).first()[0])
    placed = stage_table(spark, place(usable, space, is_query), "join-cells")

    # Summaries: at most k + 1 rows per cell.
    n = len(space.pivots)
    queries, reach, rows = np.zeros(n, np.int64), np.zeros(n), np.zeros(n, np.int64)
    for r in placed.where(F.col("query_cell").isNotNull()).groupBy("query_cell").agg(
            F.count(F.lit(1)).alias("n"), F.max("query_gap").alias("far")).collect():
        queries[r["query_cell"]], reach[r["query_cell"]] = r["n"], r["far"]
    span = np.full((2, n), np.inf)
    for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("gap").alias("near"),
                                        F.max("gap").alias("far")).collect():
        rows[r["cell"]], span[:, r["cell"]] = r["n"], (r["near"], r["far"])
    gaps: list[list[float]] = [[] for _ in range(n)]
    for r in _highest(placed.select("cell", "gap"), "cell", [F.col("gap")], k + 1).collect():
        gaps[r["cell"]].append(r["gap"])
    low, high = needed_ranges(space, reach, [np.array(g) for g in gaps], k + 1)
    needs = (low <= span[1]) & (high >= span[0]) & (rows > 0)

    # Groups of cells, each in splits of its queries and parts of its vectors.
    most_queries = max(query_components // width, 1)
    groups = group_cells(needs, queries, rows, most_queries)
    tasks = -(-2 * spark.sparkContext.defaultParallelism // max(len(groups), 1))
    members, ranges = [], []
    for number, cells in enumerate(groups):
        splits = -(-int(queries[cells].sum()) // most_queries)
        wanted = needs[cells].any(0)
        parts = max(-(-int(rows[wanted].sum()) * width // vector_components), -(-tasks // splits))
        members += [(cell, number, splits, parts) for cell in cells]
        ranges += [(int(j), number, splits, parts, float(low[cells, j].min()),
                    float(high[cells, j].max())) for j in np.flatnonzero(wanted)]
    # At most one row per pair of pivots.
    shape = "cell long, grp int, splits int, parts int"
    members = F.broadcast(spark.createDataFrame(members, shape))
    ranges = F.broadcast(spark.createDataFrame(ranges, f"{shape}, low double, high double"))

    def share(of: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    asked = placed.where(F.col("query_cell").isNotNull()).select(
        "vec_id", "v", F.col("query_cell").alias("cell")).join(members, "cell").select(
        "grp", share("splits").alias("split"), every("parts").alias("part"), "vec_id", "v")
    offered = placed.join(ranges, "cell").where(F.col("gap").between(F.col("low"), F.col("high")))
    offered = offered.select("grp", every("splits").alias("split"), share("parts").alias("part"),
                             *[F.col(c).alias(c) for c in ("vec_id", "v")])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [(t["vec_id"].to_numpy(), matrix(t["v"].combine_chunks(), width))
                 for t in (left, right)]
        if not left.num_rows or not right.num_rows:
            at, ids, scores = np.zeros((3, 0), np.int64)
        else:
            at, ids, scores = best_scores(*sides[0], *sides[1], k)
        return pa.table({"query_id": sides[0][0][at], "vec_id": ids, "score": scores}).cast(
            pa.schema([("query_id", kind), ("vec_id", kind), ("score", pa.int64())]))

    name = placed.schema["vec_id"].dataType.simpleString()
    kind = pa.int64() if name == "bigint" else pa.int32()
    keys = ["grp", "split", "part"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        solve, f"query_id {name}, vec_id {name}, score long")
    return _highest(found, "query_id", [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")
