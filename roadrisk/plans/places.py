"""Accidents linked across feeds, put on the map and described by street."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_street
from ..functions.times import ntz_epoch_seconds, parse_datetime
from ..operators.casualties import harm_by_accident
from ..operators.medians import medians
from ..operators.nearest import nearest_in_time
from ..operators.sequences import BROADCAST_LIMIT, ROWS_PER_CHUNK
from ..sources.feeds import (CLEAN_COLUMNS, clean_accidents, conform_callouts, conform_reports,
                             conform_serious)
from ..sources.tables import read_table
from .accidents import clean_table
from .staging import replace_table, stage_table, stage_table_counted


def _filled(name: str) -> Column:
    """Whether a text column is neither NULL nor empty."""
    return F.coalesce(F.col(name) != "", F.lit(False))


# ---------------------------------------------------------------- linking

def accident_link_job(spark: SparkSession, data_dir: str, max_seconds: int = 3600,
                      out_path: str | None = None, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Link each serious crash and rescue callout to the register's accident on
    the same street of the same parish that is nearest in time, at most
    ``max_seconds`` away.  Case is ignored.

    Returns ``source, record_id, accident_id, seconds_apart`` for every crash
    and callout, the last two NULL without a match.  Also writes the accidents
    of all feeds, each counted once, to ``out_path`` (default: ``accidents_once``
    in the shared work folder): the register without repeated rows, and the
    crashes and callouts that are not linked."""
    reports = read_table(spark, data_dir, "accident_reports").distinct()
    register = clean_accidents(conform_reports(reports, "accident_id"), "accident_id")
    records = clean_accidents(
        conform_serious(read_table(spark, data_dir, "serious_crashes"),
                        F.col("case_id").alias("record_id"))
        .unionByName(conform_callouts(read_table(spark, data_dir, "rescue_callouts"),
                                      F.col("callout_id").alias("record_id"))), "record_id")
    no_id = F.lit(None).cast("long")
    both = register.withColumn("record_id", no_id).unionByName(records.withColumn("accident_id", no_id))
    comparable = F.col("occurred_at").isNotNull() & _filled("parish") & _filled("street")
    place = F.when(comparable, F.struct(F.lower("parish").alias("parish"),
                                        F.lower("street").alias("street")))
    line, rows = stage_table_counted(spark, both.select(
        "source", "record_id", "accident_id", place.alias("place"),
        ntz_epoch_seconds(F.col("occurred_at")).cast("long").alias("at")), "link-candidates")
    near = nearest_in_time(line.where(F.col("place").isNotNull()), "place", "at", "accident_id",
                           rows_per_chunk, rows)
    match = F.when(F.col("nearest.apart") <= max_seconds, F.col("nearest"))
    alone = line.where(F.col("place").isNull() & F.col("accident_id").isNull())
    links = stage_table(spark, near.select(
        "source", "record_id", match["target"].alias("accident_id"),
        match["apart"].alias("seconds_apart")).unionByName(alone.select(
            "source", "record_id", "accident_id", F.lit(None).cast("long").alias("seconds_apart"))),
        "accident-links")
    unlinked = links.where(F.col("accident_id").isNull()).select("source", "record_id")
    once = register.select(*CLEAN_COLUMNS).unionByName(
        records.join(unlinked, ["source", "record_id"], "left_semi").select(*CLEAN_COLUMNS))
    replace_table(spark, once, "accidents_once", out_path)
    return links


# ---------------------------------------------------------------- positions

def accident_geocode_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                         rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """The cleaned accidents of all feeds with a position for the map.

    An accident without a valid one gets the median latitude and the median
    longitude of those that have one on the same street of the same parish.
    ``position_from`` says which: ``given``, ``street`` or ``none``.  The table
    is written to ``out_path`` (default: the shared work folder)."""
    known = F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180),
                       F.lit(False))
    accidents = stage_table(spark, clean_table(spark, data_dir).withColumn("known", known),
                            "accidents-to-place")
    axes = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("degrees"))
                     for a in ("latitude", "longitude")])
    counted, rows = stage_table_counted(
        spark, accidents.where(F.col("known") & _filled("parish") & _filled("street"))
        .select("parish", "street", F.inline(axes))
        .groupBy(F.struct("parish", "street", "axis").alias("of"), "degrees")
        .agg(F.count(F.lit(1)).alias("n")), "street-positions")
    middle = medians(counted, "of", "degrees", "n", rows_per_chunk, rows)
    streets = middle.groupBy("of.parish", "of.street").agg(*[
        F.max(F.when(F.col("of.axis") == a, F.col("median"))).alias(f"street_{a}")
        for a in ("latitude", "longitude")])
    if rows <= BROADCAST_LIMIT:
        streets = F.broadcast(streets)
    found = F.col("street_latitude").isNotNull()
    placed = accidents.join(streets, ["parish", "street"], "left").select(
        "source", "occurred_at", "parish", "street",
        *[F.when(F.col("known"), F.col(a)).otherwise(F.col(f"street_{a}")).alias(a)
          for a in ("latitude", "longitude")],
        F.when(F.col("known"), "given").when(found, "street").otherwise("none").alias("position_from"))
    return replace_table(spark, placed, "accidents_placed", out_path)


# ---------------------------------------------------------------- streets

PROFILE_COLUMNS = ("nature", "road_type", "layout_1", "layout_2", "layout_3", "hour")


def street_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parish and cleaned street of the register: accidents, casualties,
    deaths and the most common kind, road type, layouts and hour.

    The most common values come from value counts that Spark merges like sums;
    they hold a row per distinct value, and these columns have few.  Ties go to
    the smallest value."""
    reports = read_table(spark, data_dir, "accident_reports").where(F.col("street").isNotNull())
    harm = harm_by_accident(read_table(spark, data_dir, "accident_drivers"),
                            read_table(spark, data_dir, "accident_passengers"))
    rows = reports.select(
        "accident_id", "parish", clean_street(F.col("street")).alias("street"),
        *[c for c in PROFILE_COLUMNS if c != "hour"],
        F.hour(parse_datetime(F.col("occurred_raw"), ":")).alias("hour")).join(
        harm, "accident_id", "left")
    return rows.groupBy("parish", "street").agg(
        F.count(F.lit(1)).alias("accidents"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("casualties", "fatal")],
        *[F.mode(c, deterministic=True).alias(f"top_{c}") for c in PROFILE_COLUMNS])
