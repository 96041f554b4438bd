"""Ordered-sequence steps that stay balanced when one key is hot.

Many jobs need, for each row, something about the rows before or after it
within the same key (a sensor, a topic partition): the previous zone, the
next event, the largest timestamp or the sum so far.  A window over
``partitionBy(key)`` puts all rows of one key in one task; when one key holds
a third of all rows that task becomes the whole job.

Here a hot key (more than ``rows_per_chunk`` rows) is cut into chunks at
approximate quantiles of its ordering column, so every chunk holds about the
same number of rows however the values are spread.  The window runs per
``(key, chunk)``; a small per-chunk summary, ordered by chunk, carries values
across chunk borders.  Results do not depend on the chunking.

The hot-key list has at most ``rows / rows_per_chunk`` rows and the per-chunk
table at most that many again; each is broadcast only when its own size is
under ``broadcast_limit`` and otherwise joined with a shuffle that adaptive
execution can split.

Counting the hot list is a job of its own, so callers pass inputs that are
cheap to scan more than once (stored tables or staged intermediates).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per window group for hot keys; bounds the slowest task.
ROWS_PER_CHUNK = 2_000_000

# Hot-key lists and per-chunk tables with at most this many rows are broadcast.
BROADCAST_LIMIT = 100_000

# Most chunks that one key is cut into; beyond it the chunks grow.
MAX_CHUNKS = 100_000


def chunk_of(edges: Column, value: Column) -> Column:
    """How many of the ascending ``edges`` are at most ``value`` (binary
    search); 0 for a NULL value, which also sorts first."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(MAX_CHUNKS.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(edges, at + step - F.lit(1)) <= value, at + step).otherwise(at))


def with_chunks(df: DataFrame, key: str, chunk_by: str,
                rows_per_chunk: int = ROWS_PER_CHUNK,
                broadcast_limit: int = BROADCAST_LIMIT,
                known_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Add ``chunk`` (int) and ``hot`` (bool); also say whether the per-chunk
    tables of the hot keys are small enough to broadcast.

    ``chunk`` is 0 for ordinary keys; a hot key is cut at quantiles of
    ``chunk_by`` into chunks of about ``rows_per_chunk`` rows or fewer, and
    ``chunk`` never decreases as ``chunk_by`` grows.  Rows with equal
    ``chunk_by`` share a chunk.  When ``known_rows`` (the row count of
    ``df``) is at most ``rows_per_chunk`` no key can be hot and the counting
    job is skipped.
    """
    plain = df.withColumn("chunk", F.lit(0)).withColumn("hot", F.lit(False))
    if known_rows is not None and known_rows <= rows_per_chunk:
        return plain, True
    hot = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > F.lit(rows_per_chunk)))
    n_hot, most = hot.agg(F.count(F.lit(1)), F.max("_n")).first()
    if not n_hot:
        return plain, True
    n_chunks = min(-(-most // rows_per_chunk), MAX_CHUNKS)
    keys = hot.select(key)
    rows = df.join(F.broadcast(keys) if n_hot <= broadcast_limit else keys, key, "left_semi")
    edges = rows.groupBy(key).agg(F.percentile_approx(
        chunk_by, [i / n_chunks for i in range(1, n_chunks)],
        max(10_000, 10 * n_chunks)).alias("_edges"))
    if n_hot * n_chunks <= broadcast_limit:
        edges = F.broadcast(edges)
    out = (df.join(edges, key, "left")
           .withColumn("hot", F.col("_edges").isNotNull())
           .withColumn("chunk", F.when(F.col("hot"), chunk_of(F.col("_edges"), F.col(chunk_by)))
                       .otherwise(F.lit(0)))
           .drop("_edges"))
    return out, n_hot * n_chunks <= broadcast_limit


def _carry_join(x: DataFrame, carry: DataFrame, key: str, small: bool) -> DataFrame:
    """Attach the per-chunk carry to every row.  ``x`` is already partitioned
    by ``(key, chunk)`` by its window, so a non-broadcast join only moves the
    carry table."""
    return x.join(F.broadcast(carry) if small else carry, [key, "chunk"], "left")


def neighbour(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
              direction: int = -1, prefix: str | None = None,
              chunk_by: str | None = None,
              rows_per_chunk: int = ROWS_PER_CHUNK,
              broadcast_limit: int = BROADCAST_LIMIT,
              known_rows: int | None = None, large_values: bool = False,
              matching: str | None = None) -> DataFrame:
    """Add ``<prefix><value>`` columns holding the values of the previous
    (``direction=-1``) or next (``direction=+1``) row of the same key in
    ``order``; NULL where there is none.  Also adds ``<prefix>exists``.

    ``chunk_by`` (default: the first ``order`` column) must be numeric and
    must not decrease along ``order``.  With ``large_values`` (whole texts, say)
    the rows at chunk borders are never broadcast for their small number alone.
    ``matching`` names a boolean column: ``<prefix>matching`` then holds the values,
    as a struct, of the nearest such row on which that column is true.
    """
    if direction not in (-1, 1):
        raise ValueError("direction is -1 (previous row) or +1 (next row)")
    prefix = prefix or ("prev_" if direction < 0 else "next_")
    chunked, small = with_chunks(df, key, chunk_by or order[0], rows_per_chunk, broadcast_limit,
                                 known_rows)
    w = Window.partitionBy(key, "chunk").orderBy(*order)
    shift = F.lag if direction < 0 else F.lead
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    x = chunked.withColumn("_nb", shift(packed, 1).over(w))
    nearest = F.last if direction < 0 else F.first
    beyond = (Window.unboundedPreceding, -1) if direction < 0 else (1, Window.unboundedFollowing)
    if matching:
        x = x.withColumn("_match", nearest(F.when(F.col(matching), packed), True)
                         .over(w.rowsBetween(*beyond)))

    # Per hot chunk: its last row (for a previous-row lookup) or first row
    # (for a next-row lookup), handed to the neighbouring non-empty chunk.
    edge = F.max_by if direction < 0 else F.min_by
    place, chunks = F.struct(*order), Window.partitionBy(key).orderBy("chunk")
    ends = [edge(packed, place).alias("_end")]
    carried = [shift("_end", 1).over(chunks).alias("_carry")]
    if matching:
        ends.append(edge(packed, F.when(F.col(matching), place)).alias("_match_end"))
        carried.append(nearest("_match_end", True).over(chunks.rowsBetween(*beyond)).alias("_match_carry"))
    carry = (chunked.where(F.col("hot")).groupBy(key, "chunk").agg(*ends)
             .select(key, "chunk", *carried))
    out = _carry_join(x, carry, key, small and not large_values).withColumn(
        "_nb", F.coalesce(F.col("_nb"), F.col("_carry")))
    cols = [F.col(c) for c in df.columns]
    cols += [F.col("_nb")[v].alias(prefix + v) for v in values]
    if matching:
        cols.append(F.coalesce("_match", "_match_carry").alias(prefix + "matching"))
    cols.append(F.col("_nb").isNotNull().alias(prefix + "exists"))
    return out.select(*cols)


def _running_before(df: DataFrame, key: str, order: Sequence[str], value: str, alias: str,
                    fold: Callable, merge: Callable[[Column, Column], Column],
                    chunk_by: str | None, rows_per_chunk: int, broadcast_limit: int,
                    known_rows: int | None) -> DataFrame:
    """``fold`` of ``value`` over the earlier rows of the key, from a fold
    inside the chunk and one over the chunks before it."""
    chunked, small = with_chunks(df, key, chunk_by or order[0], rows_per_chunk, broadcast_limit,
                                 known_rows)
    before = Window.unboundedPreceding, -1
    x = chunked.withColumn("_in", fold(value).over(
        Window.partitionBy(key, "chunk").orderBy(*order).rowsBetween(*before)))
    chunk_fold = chunked.where(F.col("hot")).groupBy(key, "chunk").agg(fold(value).alias("_m"))
    carry = chunk_fold.select(key, "chunk", fold("_m").over(
        Window.partitionBy(key).orderBy("chunk").rowsBetween(*before)).alias("_carry"))
    out = _carry_join(x, carry, key, small).withColumn(
        "_in", merge(F.col("_in"), F.col("_carry")))
    return out.select(*[F.col(c) for c in df.columns], F.col("_in").alias(alias))


def running_max_before(df: DataFrame, key: str, order: Sequence[str], value: str,
                       alias: str, chunk_by: str | None = None,
                       rows_per_chunk: int = ROWS_PER_CHUNK,
                       broadcast_limit: int = BROADCAST_LIMIT,
                       known_rows: int | None = None) -> DataFrame:
    """Add ``alias``: the largest ``value`` among earlier rows of the same key
    in ``order`` (NULL for the first row)."""
    return _running_before(df, key, order, value, alias, F.max, F.greatest, chunk_by,
                           rows_per_chunk, broadcast_limit, known_rows)


def running_sum_before(df: DataFrame, key: str, order: Sequence[str], value: str,
                       alias: str, chunk_by: str | None = None,
                       rows_per_chunk: int = ROWS_PER_CHUNK,
                       broadcast_limit: int = BROADCAST_LIMIT,
                       known_rows: int | None = None) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over earlier rows of the same key in
    ``order`` (0 for the first row)."""
    def merge(inside: Column, earlier: Column) -> Column:
        return F.coalesce(inside, F.lit(0)) + F.coalesce(earlier, F.lit(0))
    return _running_before(df, key, order, value, alias, F.sum, merge, chunk_by,
                           rows_per_chunk, broadcast_limit, known_rows)
