"""Accidents matched to traffic-jam snapshots near them in place and time.

A jam snapshot (``jam_uuid``, ``pub_ts``) carries a line of points.  An
accident matches a jam when one of its snapshots has a point within
``radius_m`` metres of the accident and was published within
``window_minutes`` of it.

The match is an equi-join on buckets, never a cross join: latitude is cut
into bands ``radius_m`` high; each band has its own longitude step, wide
enough for ``radius_m`` at the band's extreme latitude (and its neighbours');
time is cut into ``window_minutes`` slots.  Jam points land in one bucket;
each accident probes the 27 buckets around its own, and an exact haversine
distance and time filter keeps the true matches.  Candidate pairs are
limited to points within a few bucket widths, and adaptive execution splits
a bucket that turns out hot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import is_finite
from ..functions.text import clean_street
from ..functions.times import ntz_epoch_seconds, parse_datetime
from ..sources.tables import read_table

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = math.pi * EARTH_RADIUS_M / 180.0
LINE_SCHEMA = "array<struct<x: double, y: double>>"


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _lat_step(radius_m: float) -> float:
    return radius_m / METRES_PER_DEGREE


def _band(lat: Column, radius_m: float) -> Column:
    return F.floor(lat / F.lit(_lat_step(radius_m)))


def _lon_bucket(lon: Column, band: Column, radius_m: float) -> Column:
    """Longitude bucket on the grid of ``band``: the step covers ``radius_m``
    at the highest latitude of the band and its two neighbours."""
    step = _lat_step(radius_m)
    edge = F.least(F.greatest(F.abs(band - 1), F.abs(band + 2)) * F.lit(step), F.lit(89.0))
    lon_step = F.lit(step) / F.cos(F.radians(edge))
    return F.floor(lon / lon_step)


def jam_points(jams: DataFrame) -> DataFrame:
    """One row per point of each distinct snapshot (copies of a snapshot,
    which share ``jam_uuid`` and ``pub_ts``, count once)."""
    snaps = jams.dropDuplicates(["jam_uuid", "pub_ts"])
    pts = snaps.select("jam_uuid", "pub_ts", "street", "level", "delay_s",
                       F.explode_outer(F.from_json("line", LINE_SCHEMA)).alias("p"))
    return (pts.select("jam_uuid", "pub_ts", "street", "level", "delay_s",
                       F.col("p.y").alias("lat"), F.col("p.x").alias("lon"))
            .where(is_finite(F.col("lat")) & is_finite(F.col("lon"))))


def accident_points(reports: DataFrame) -> DataFrame:
    """National records with a parsed time and finite coordinates."""
    return (reports.select("accident_id",
                           parse_datetime(F.col("occurred_raw"), ":").alias("occurred_at"),
                           "latitude", "longitude")
            .where(F.col("occurred_at").isNotNull() & is_finite(F.col("latitude"))
                   & is_finite(F.col("longitude")))
            .distinct())


def match_accidents_to_jams(accidents: DataFrame, points: DataFrame, radius_m: float = 300.0,
                            window_minutes: float = 60.0) -> DataFrame:
    """Accident and jam pairs within ``radius_m`` and ``window_minutes``, one row per accident record and jam."""
    window_s = window_minutes * 60.0
    pts = points.select(
        "*", F.unix_micros("pub_ts").alias("_t"),
        _band(F.col("lat"), radius_m).alias("band"),
        F.floor(F.unix_micros("pub_ts") / F.lit(window_s * 1e6)).alias("slot"))
    pts = pts.withColumn("lonb", _lon_bucket(F.col("lon"), F.col("band"), radius_m))

    acc = accidents.select("*", (ntz_epoch_seconds(F.col("occurred_at")) * 1e6).alias("_ta"),
                           _band(F.col("latitude"), radius_m).alias("_b0"))
    acc = acc.withColumn("_s0", F.floor(F.col("_ta") / F.lit(window_s * 1e6)))
    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    probes = (acc.select("*", F.explode(near).alias("db"))
              .select("*", F.explode(near).alias("ds"))
              .withColumn("band", F.col("_b0") + F.col("db"))
              .withColumn("slot", F.col("_s0") + F.col("ds"))
              .withColumn("_l0", _lon_bucket(F.col("longitude"), F.col("band"), radius_m))
              .select("*", F.explode(near).alias("dl"))
              .withColumn("lonb", F.col("_l0") + F.col("dl")))
    pairs = probes.join(pts, ["band", "slot", "lonb"])
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    close = (pairs.withColumn("distance_m", dist)
             .where((F.col("distance_m") <= radius_m)
                    & (F.abs(F.col("_t") - F.col("_ta")) <= F.lit(window_s * 1e6))))
    return close.groupBy("accident_id", "occurred_at", "latitude", "longitude", "jam_uuid").agg(
        F.count_distinct("pub_ts").alias("snapshots"),
        F.min("pub_ts").alias("first_pub_ts"), F.max("pub_ts").alias("last_pub_ts"),
        F.min("distance_m").alias("min_distance_m"), F.max("level").alias("max_level"),
        F.max("delay_s").alias("max_delay_s"), F.max("street").alias("jam_street"))


def accident_jam_match(spark: SparkSession, data_dir: str, radius_m: float = 300.0,
                       window_minutes: float = 60.0) -> DataFrame:
    """Accidents with the jams seen near them around the time they happened."""
    return match_accidents_to_jams(accident_points(read_table(spark, data_dir, "accident_reports")),
                                   jam_points(read_table(spark, data_dir, "traffic_jams")),
                                   radius_m, window_minutes)


def street_key(c: Column) -> Column:
    """Street names compared across sources: cleaned, trimmed, lower case."""
    return F.lower(clean_street(c))


def jam_delay_around_accidents(spark: SparkSession, data_dir: str, window_minutes: float = 60.0,
                               radius_m: float = 2_000.0) -> DataFrame:
    """Per timed national record with a street, the jam snapshots on the same
    street in the ``window_minutes`` before and after it: how many, their
    mean known delay (``delay_s`` of -1 is unknown) and their longest length.
    A jam counts when a point of its line is within ``radius_m`` of the accident,
    as many towns have streets of the same name; an accident without a position
    has no jams.

    Snapshots and accidents meet on ``(street, time slot)`` with each accident
    probing its slot and the two next to it, so a busy street never pairs all
    of its accidents with all of its snapshots."""
    window_us = int(window_minutes * 60e6)
    reports = read_table(spark, data_dir, "accident_reports")
    acc = (reports.select("accident_id", "street", "latitude", "longitude",
                          parse_datetime(F.col("occurred_raw"), ":").alias("occurred_at"))
           .where(F.col("occurred_at").isNotNull() & F.col("street").isNotNull())
           .withColumn("skey", street_key(F.col("street")))
           .withColumn("_ta", (ntz_epoch_seconds(F.col("occurred_at")) * 1e6).cast("long"))
           .distinct())
    jams = (read_table(spark, data_dir, "traffic_jams").dropDuplicates(["jam_uuid", "pub_ts"])
            .where(F.col("street").isNotNull())
            .select(street_key(F.col("street")).alias("skey"), F.unix_micros("pub_ts").alias("_t"),
                    "delay_s", "length_m", F.from_json("line", LINE_SCHEMA).alias("line"))
            .withColumn("slot", F.floor(F.col("_t") / F.lit(window_us))))
    probes = (acc.withColumn("_s0", F.floor(F.col("_ta") / F.lit(window_us)))
              .select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_d"))
              .withColumn("slot", F.col("_s0") + F.col("_d")))
    near = (probes.join(jams, ["skey", "slot"])
            .where((F.abs(F.col("_t") - F.col("_ta")) <= F.lit(window_us))
                   & F.exists("line", lambda p: haversine_m(F.col("latitude"), F.col("longitude"),
                                                            p["y"], p["x"]) <= radius_m)))
    before = F.col("_t") < F.col("_ta")
    known = F.col("delay_s") >= 0
    keys = ["accident_id", "occurred_at", "street", "latitude", "longitude"]
    stats = near.groupBy(*keys).agg(
        F.count_if(before).alias("jams_before"),
        F.avg(F.when(before & known, F.col("delay_s"))).alias("mean_delay_before_s"),
        F.max(F.when(before, F.col("length_m"))).alias("max_length_before_m"),
        F.count_if(~before).alias("jams_after"),
        F.avg(F.when(~before & known, F.col("delay_s"))).alias("mean_delay_after_s"),
        F.max(F.when(~before, F.col("length_m"))).alias("max_length_after_m"))
    out = acc.select(*keys).join(stats, keys, "left")
    return out.select(*keys, F.coalesce("jams_before", F.lit(0)).alias("jams_before"),
                      "mean_delay_before_s", "max_length_before_m",
                      F.coalesce("jams_after", F.lit(0)).alias("jams_after"),
                      "mean_delay_after_s", "max_length_after_m")
