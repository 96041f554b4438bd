"""Grid cells: the square grid that zone files and pings share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells per degree of latitude and of longitude (cells of 0.0002 degrees).
CELLS_PER_DEGREE = 5000


def grid_cell(lat: Column, lon: Column, per_degree: int = CELLS_PER_DEGREE) -> Column:
    """``floor(lat*k) || ':' || floor(lon*k)`` as plain decimal integers.

    ``floor`` of a double gives a bigint, whose text has no exponent and a
    leading '-' when negative.  Null or NaN coordinates must be filtered by
    the caller (``floor(NaN)`` is 0).
    """
    return F.concat(
        F.floor(lat * F.lit(per_degree)).cast("string"),
        F.lit(":"),
        F.floor(lon * F.lit(per_degree)).cast("string"),
    )


def cell_parts(cell: Column) -> tuple[Column, Column]:
    """The two integers of a cell id, as bigints."""
    return (F.split_part(cell, F.lit(":"), F.lit(1)).cast("bigint"),
            F.split_part(cell, F.lit(":"), F.lit(2)).cast("bigint"))


def is_finite(c: Column) -> Column:
    """Not NULL, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def valid_position(lat: Column, lon: Column) -> Column:
    """Both coordinates finite, latitude in [-90, 90], longitude in [-180, 180]."""
    return (is_finite(lat) & is_finite(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def h3_cell(lat: Column, lon: Column, resolution: int = 12) -> Column:
    """H3 cell address at ``resolution`` through the ``h3`` package, as an
    Arrow-batched pandas UDF.  Zone files written on the H3 grid need this
    indexer instead of ``grid_cell``; it raises when ``h3`` is not installed."""
    try:
        import h3
    except ImportError as err:
        raise RuntimeError("the h3 package is needed for H3 cells") from err
    import pandas as pd

    to_cell = getattr(h3, "latlng_to_cell", None) or getattr(h3, "geo_to_h3")

    @F.pandas_udf("string")
    def cells(la: pd.Series, lo: pd.Series) -> pd.Series:
        return pd.Series([to_cell(a, b, resolution) for a, b in zip(la, lo)])

    return cells(lat, lon)
