"""Vector compression to one code per part, with codebooks fitted by Lloyd's method.

Vectors are scaled to integers and cut into equal parts.  Each part position
has a codebook; a part's code is the index of its nearest entry.  Each round
replaces every entry by the floored mean of the parts assigned to it.

Rounds work on pairs of tree nodes ("Accelerating exact k-means algorithms with
geometric reasoning", Pelleg and Moore, 1999, with a second tree over the
entries).  The parts of a block of vectors are sorted once into a balanced tree
whose nodes keep their bounding box and the sum of their parts, and the blocks
are stored.  A node drops all entry nodes that lie farther away than the
farthest that its best entry node can be.  If one entry is left, the whole node
goes to it by its stored sum; leaves with several entries left compare integer
distances.  Ties go to the lower index, so the result does not depend on blocks.

Only codebooks (``entries`` rows a part) travel between the driver and tasks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.totals import with_group_total
from ..plans.staging import stage_table
from ..session import ship_package
from .vectors import finite_vectors, matrix, product_type

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

# Parts in a leaf of a block's tree, and components in a block of vectors.
LEAF = 512
BLOCK_COMPONENTS = 2_000_000


def borders(n: int, level: int) -> np.ndarray:
    """Where the ``2 ** level`` nodes of a tree level start, and the end.  Node
    ``i`` has the children ``2 * i`` and ``2 * i + 1``."""
    return (np.arange((1 << level) + 1, dtype=np.int64) * n) >> level


@dataclass
class Tree:
    """A balanced tree over ``points``, which are sorted so that every node is
    a run of them; ``order`` gives their places before that.  ``low``,
    ``high`` and ``sums`` have one array per level."""

    points: np.ndarray
    order: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> Tree:
        """Halve every node at the median of its widest component until nodes
        have at most ``leaf`` points."""
        order, tree = np.arange(len(points)), cls(points, points, [], [], [])
        for level in range(64):
            edges = borders(len(points), level)
            tree.low.append(np.minimum.reduceat(points[order], edges[:-1]))
            tree.high.append(np.maximum.reduceat(points[order], edges[:-1]))
            if len(points) <= leaf << level:
                break
            node = np.repeat(np.arange(1 << level), np.diff(edges))
            widest = (tree.high[-1] - tree.low[-1]).argmax(1)
            order = order[np.lexsort((points[order, widest[node]], node))]
        tree.points, tree.order = points[order], order
        tree.sums = [np.add.reduceat(tree.points, borders(len(points), level)[:-1])
                     for level in range(len(tree.low))]
        return tree

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, points=self.points, order=self.order, low=np.concatenate(self.low),
                 high=np.concatenate(self.high), sums=np.concatenate(self.sums))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        a = np.load(io.BytesIO(data))
        low = a["low"]
        cuts = [(1 << level) - 1 for level in range(1, len(low).bit_length())]
        return cls(a["points"], a["order"], *(np.split(a[k], cuts) for k in ("low", "high", "sums")))


@dataclass
class Assignment:
    """Entry of every point (in the order of the tree's points), and the count
    and sum of the points of every entry."""

    codes: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def squared_gaps(low, high, other_low, other_high) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest squared distance between points of two boxes."""
    apart = np.maximum(np.maximum(other_low - high, low - other_high), 0)
    across = np.maximum(other_high - low, high - other_low)
    return (apart ** 2).sum(1), (across ** 2).sum(1)


def assign(tree: Tree, entries: np.ndarray) -> Assignment:
    """The nearest of ``entries`` for every point of ``tree``."""
    n, width = tree.points.shape
    out = Assignment(np.zeros(n, np.int64), np.zeros(len(entries), np.int64),
                     np.zeros((len(entries), width), np.int64))
    book = Tree.build(entries, 1)
    last, last_entry = len(tree.low) - 1, len(book.low) - 1
    nodes, others = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(last, last_entry) + 1):
        level, entry_level = min(step, last), min(step, last_entry)
        if step:
            if step <= last:
                nodes, others = np.repeat(2 * nodes, 2), np.repeat(others, 2)
                nodes[1::2] += 1
            if step <= last_entry:
                nodes, others = np.repeat(nodes, 2), np.repeat(2 * others, 2)
                others[1::2] += 1
        least, most = squared_gaps(tree.low[level][nodes], tree.high[level][nodes],
                                   book.low[entry_level][others], book.high[entry_level][others])
        bound = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(bound, nodes, most)
        near = least <= bound[nodes]
        nodes, others = nodes[near], others[near]
        # Nodes with a single entry left take it as a whole.
        edges, entry_edges = borders(n, level), borders(len(entries), entry_level)
        alone = ((np.bincount(nodes, minlength=1 << level)[nodes] == 1)
                 & (np.diff(entry_edges)[others] == 1))
        for node, other in zip(nodes[alone].tolist(), others[alone].tolist()):
            entry = book.order[entry_edges[other]]
            out.codes[edges[node]:edges[node + 1]] = entry
            out.counts[entry] += edges[node + 1] - edges[node]
            out.sums[entry] += tree.sums[level][node]
        nodes, others = nodes[~alone], others[~alone]
    _assign_leaves(tree, entries, book, nodes, others, out)
    return out


def _assign_leaves(tree: Tree, entries: np.ndarray, book: Tree, nodes: np.ndarray,
                   others: np.ndarray, out: Assignment) -> None:
    """Compare every point of the leaves ``nodes`` with the entries left."""
    edges = borders(len(tree.points), len(tree.low) - 1)
    entry_edges = borders(len(entries), len(book.low) - 1)
    largest = max(np.abs(tree.points).max(initial=0), np.abs(entries).max(initial=0))
    kind = product_type(int(largest), entries.shape[1])
    points, book_points = tree.points.astype(kind), entries.astype(kind)
    squares = (book_points ** 2).sum(1)
    by_node = np.argsort(nodes, kind="stable")
    nodes, others = nodes[by_node], others[by_node]
    for run in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(nodes)) + 1):
        if not len(run):
            continue
        start, end = edges[nodes[run[0]]], edges[nodes[run[0]] + 1]
        left = np.sort(np.concatenate(
            [book.order[entry_edges[o]:entry_edges[o + 1]] for o in others[run].tolist()]))
        gaps = squares[left] - 2 * points[start:end] @ book_points[left].T
        codes = left[gaps.argmin(1)]
        out.codes[start:end] = codes
        np.add.at(out.counts, codes, 1)
        np.add.at(out.sums, codes, tree.points[start:end])


def part_borders(width: int, parts: int) -> list[tuple[int, int]]:
    """First component of each part and of the next."""
    return [(i * width // parts, (i + 1) * width // parts) for i in range(parts)]


def _stored_trees(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """Blocks of vectors: their ids, labels and one tree per part."""
    rows = max(BLOCK_COMPONENTS // width, 1)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                block = batch.slice(first, rows)
                points = matrix(block.column(2), width)
                trees = [Tree.build(points[:, a:b], LEAF).to_bytes()
                         for a, b in part_borders(width, parts)]
                offsets = pa.array([0, block.num_rows], pa.int32())
                yield pa.record_batch(
                    [pa.ListArray.from_arrays(offsets, block.column(0)),
                     pa.ListArray.from_arrays(offsets, block.column(1)),
                     pa.array([trees], pa.list_(pa.binary()))], ["ids", "labels", "trees"])

    kinds = [vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    blocks = vectors.select("vec_id", "label", "v").mapInArrow(
        build, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, trees array<binary>")
    return stage_table(vectors.sparkSession, blocks, "vector-trees")


def _new_entries(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round over all blocks."""
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for trees in batch.column(0):
                for total, book, tree in zip(totals, books, trees):
                    found = assign(Tree.from_bytes(tree.as_py()), book)
                    total += np.column_stack([found.counts, found.sums])
        for part, total in enumerate(totals):
            used = np.flatnonzero(total[:, 0])
            entry, place = np.repeat(used, total.shape[1]), np.tile(np.arange(total.shape[1]), len(used))
            yield pa.record_batch([pa.array(np.full(len(entry), part)), pa.array(entry),
                                   pa.array(place), pa.array(total[used].ravel())],
                                  ["part", "entry", "place", "total"])

    totals = (blocks.select("trees")
              .mapInArrow(sums, "part long, entry long, place long, total long")
              .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")))
    out = [np.column_stack([np.zeros(len(b), np.int64), b]) for b in books]
    for row in totals.collect():  # one row per component of the codebooks
        out[row["part"]][row["entry"], row["place"]] = row["total"]
    return [np.where(b[:, :1] > 0, b[:, 1:] // np.maximum(b[:, :1], 1), b[:, 1:]) for b in out]


def encode(blocks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error``
    (squared distances to the entries, summed over the parts)."""
    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                code = np.zeros((len(ids), len(books)), np.uint8)
                error = np.zeros(len(ids), np.int64)
                for part, (book, data) in enumerate(zip(books, trees)):
                    tree = Tree.from_bytes(data.as_py())
                    found = assign(tree, book).codes
                    code[tree.order, part] = found
                    error[tree.order] += ((tree.points - book[found]) ** 2).sum(1)
                yield pa.record_batch([ids.values, labels.values,
                                       pa.array([c.tobytes().hex() for c in code], pa.string()),
                                       pa.array(error)], ["vec_id", "label", "code", "error"])

    kinds = [blocks.schema[c].dataType.elementType.simpleString() for c in ("ids", "labels")]
    return blocks.select("ids", "labels", "trees").mapInArrow(
        codes, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long")


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components as decimal text."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> DataFrame:
    """Fit codebooks to all ``vectors(vec_id, embedding, label)`` and encode
    them: ``vec_id``, ``code``, ``error``, ``label_error`` (the errors summed
    over all vectors of the label, NULL being one) and ``codebooks_sha256``.

    ``entries`` is at most 256.  Codebooks start as the parts of the vectors
    with the smallest ids (NULL last).  Vectors that are NULL, empty or hold
    NULL or non-finite components are left out, as are those whose length
    differs from that of the first.  Repeated rows count each time.  Other
    columns are ignored."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable = finite_vectors(vectors.select("vec_id", "label", "embedding"), SCALE)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "v").limit(1).collect()
    width = len(first[0]["v"]) if first else 1
    usable = usable.where(F.size("v") == width)
    start = np.array([r["v"] for r in usable.orderBy(F.asc_nulls_last("vec_id"), "v")
                      .limit(entries).select("v").collect()], np.int64).reshape(-1, width)
    books = [start[:, a:b] for a, b in part_borders(width, parts)]
    blocks = _stored_trees(usable, width, parts)
    for _ in range(rounds):
        books = _new_entries(blocks, books)
    coded = stage_table(spark, encode(blocks, books), "vector-codes")
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"))
