"""Totals of groups next to the groups' rows, whatever the groups' sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with over this share of all rows is large; there are at most 1 / share.
LARGE_SHARE = 0.001


def with_group_total(rows: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over all rows with the same ``key``
    (NULL is a key).  ``rows`` is a stored table.

    The totals of large groups are broadcast, so that their rows stay where
    they are; all other rows meet their totals by a shuffle."""
    totals = rows.groupBy(F.col(key).alias("_key")).agg(
        F.sum(value).alias(alias), F.count(F.lit(1)).alias("_n"))
    least = rows.count() * LARGE_SHARE
    large = F.broadcast(totals.where(F.col("_n") > least).drop("_n"))
    small = totals.where(F.col("_n") <= least).drop("_n")
    same = F.col(key).eqNullSafe(F.col("_key"))
    return rows.join(large, same).drop("_key").unionByName(
        rows.join(large, same, "left_anti").join(small, same).drop("_key"))
