"""Percentage labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs, rounding down, with no doubles."""
    return ((a - a % b) / b).cast("long")


def pct_label(n: Column, total: Column) -> Column:
    """Text of ``100*n/total`` rounded half up to three decimals, plus '%'.

    Computed in integer thousandths of a percent, so no binary rounding
    creeps in: 1 of 2 gives '50.0%', 1 of 2768 gives '0.036%'.  At least one
    digit follows the point and trailing zeros beyond it are dropped.
    """
    n = n.cast("long")
    total = total.cast("long")
    milli = exact_div(n * F.lit(200000) + total, total * F.lit(2))
    whole = exact_div(milli, F.lit(1000))
    frac = F.regexp_replace(F.lpad((milli % F.lit(1000)).cast("string"), 3, "0"), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.when(total > 0, F.concat(whole.cast("string"), F.lit("."), frac, F.lit("%")))
