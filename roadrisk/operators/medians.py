"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequences import ROWS_PER_CHUNK, running_sum_before
from .totals import with_group_total


def medians(counted: DataFrame, key: str, value: str, n: str,
            rows_per_chunk: int = ROWS_PER_CHUNK, known_rows: int | None = None) -> DataFrame:
    """``key`` and ``median`` from a stored table of the distinct values of each
    key and how often each occurs (``n``).  With an even number of values it is
    the mean of the middle two.

    The middle is found by running counts, which are kept per chunk of values
    for a key with very many, so no task holds a whole group."""
    ranked = running_sum_before(with_group_total(counted, key, n, "_all"), key, [value], n, "_before",
                                rows_per_chunk=rows_per_chunk, known_rows=known_rows)
    first = F.coalesce("_before", F.lit(0))
    middle = ranked.where((first <= F.floor(F.col("_all") / 2))
                          & (first + F.col(n) > F.floor((F.col("_all") - 1) / 2)))
    return middle.groupBy(key).agg(F.avg(value).alias("median"))
