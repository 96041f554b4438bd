"""The three accident feeds and their merge into one accident table.

* ``accident_reports``: the national register; times ``yyyy:M:d H:m:s``.
* ``serious_crashes``: a municipal list whose text is UTF-8 that was read as
  Latin-1; it is repaired on the way in.  It has no coordinates.
* ``rescue_callouts``: fire-brigade callouts; times ``yyyy-M-d H:m:s`` and a
  single-quoted JSON point ``{'coordinates': [longitude, latitude]}``.

Each ``conform_*`` function also passes on the ``extra`` columns it is given, such
as the feed's own id.  Each feed is conformed to the seven shared columns and the three are stacked
with ``unionByName``: a narrow, shuffle-free plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import number_at, single_quoted_field
from ..functions.text import clean_street, repair_latin1_utf8
from ..functions.times import parse_datetime

MERGED_COLUMNS = ("source", "occurred_at", "nature", "parish", "street", "latitude", "longitude")
CLEAN_COLUMNS = ("source", "occurred_at", "parish", "street", "latitude", "longitude")


def callout_position(position: F.Column, lon_index: int = 0, lat_index: int = 1):
    """(longitude, latitude) from a callout's single-quoted JSON point; each is
    NULL unless it is a JSON number at its index of ``coordinates``."""
    coords = single_quoted_field(position, "coordinates")
    return number_at(coords, f"$[{lon_index}]"), number_at(coords, f"$[{lat_index}]")


def conform_reports(reports: DataFrame, *extra: Column | str) -> DataFrame:
    """The national register in the shared columns; colon-separated dates."""
    return reports.select(
        F.lit("accident_reports").alias("source"),
        parse_datetime(F.col("occurred_raw"), ":").alias("occurred_at"),
        "nature", "parish", "street", "latitude", "longitude", *extra)


def conform_serious(serious: DataFrame, *extra: Column | str) -> DataFrame:
    """The serious-crash list in the shared columns, text repaired; no coordinates."""
    return serious.select(
        F.lit("serious_crashes").alias("source"),
        parse_datetime(F.col("occurred_raw"), ":").alias("occurred_at"),
        repair_latin1_utf8(F.col("nature")).alias("nature"),
        repair_latin1_utf8(F.col("parish")).alias("parish"),
        repair_latin1_utf8(F.col("street")).alias("street"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), *extra)


def conform_callouts(callouts: DataFrame, *extra: Column | str) -> DataFrame:
    """Fire-brigade callouts in the shared columns; dashed dates, position from the JSON point."""
    lon, lat = callout_position(F.col("position"))
    return callouts.select(
        F.lit("rescue_callouts").alias("source"),
        parse_datetime(F.col("registered_raw"), "-").alias("occurred_at"),
        F.col("category").alias("nature"), "parish", F.col("address").alias("street"),
        lat.alias("latitude"), lon.alias("longitude"), *extra)


def merge_accidents(reports: DataFrame, serious: DataFrame, callouts: DataFrame) -> DataFrame:
    """All rows of the three feeds in the shared columns; repeats are kept."""
    return (conform_reports(reports)
            .unionByName(conform_serious(serious))
            .unionByName(conform_callouts(callouts)))


def clean_accidents(merged: DataFrame, *extra: str) -> DataFrame:
    """The merged table (with ``extra`` columns) with street names cleaned and
    ``nature`` dropped."""
    return merged.select("source", "occurred_at", "parish",
                         clean_street(F.col("street")).alias("street"),
                         "latitude", "longitude", *extra)
