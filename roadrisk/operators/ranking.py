"""Counting and ranking helpers shared by the reports.

Counts are ``groupBy().agg(count)``, which Spark runs as a partial aggregate
before the shuffle, so a hot group is combined map-side.  A top-k is an
``orderBy(...).limit(k)``, planned as ``TakeOrderedAndProject``: each task
keeps its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "n") -> DataFrame:
    """Rows per group of ``keys`` (a partial aggregate)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def ranking(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending, then the group keys ascending with NULLs last."""
    return [F.desc(measure)] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int | None) -> DataFrame:
    """Rows ranked by ``measure`` descending then ``keys``; the first ``k`` (all when ``k`` is None)."""
    ordered = df.orderBy(*ranking(measure, keys))
    return ordered.limit(k) if k is not None else ordered

