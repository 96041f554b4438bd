"""Accident hotspots on the geofence grid, and zones seen through accidents.

* ``hotspot_cells``: grid cells with at least ``min_accidents`` national
  records, grouped into clusters of edge-sharing cells -- a candidate zone
  file (``cell, cluster_id``).
* ``accident_density_hotspots``: density clustering of accident positions
  on a coarser grid (a grid form of DBSCAN): cells with at least
  ``min_points`` records are core cells, touching core cells (8-neighbour)
  form a hotspot, and records in a non-core cell next to core cells join
  the hotspot of the densest of them; the rest is noise.
* ``accidents_in_zones`` / ``zone_risk_profile``: national records that lie
  in geofence zone cells, with their harm and the vehicle traffic entering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import CELLS_PER_DEGREE, grid_cell, is_finite
from ..operators.casualties import harm_by_accident, people_by_accident
from ..operators.components import connected_components, dense_index
from ..sources.tables import read_table
from ..sources.zones import BROADCAST_ZONE_ROWS
from .geofence import geofence_events, load_zone_table
from .severity import severity_index

# Grid integers are packed into one long id: x * SPAN + y, both offset positive.
_OFFSET = 1 << 30
_SPAN = 1 << 31

FOUR_NEIGHBOURS = ((1, 0), (-1, 0), (0, 1), (0, -1))
EIGHT_NEIGHBOURS = FOUR_NEIGHBOURS + ((1, 1), (1, -1), (-1, 1), (-1, -1))


def _pack(x, y):
    return (x + F.lit(_OFFSET)) * F.lit(_SPAN) + (y + F.lit(_OFFSET))


def located_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """National records with finite coordinates."""
    r = read_table(spark, data_dir, "accident_reports")
    return r.where(is_finite(F.col("latitude")) & is_finite(F.col("longitude")))


def grid_components(cells: DataFrame, neighbours=FOUR_NEIGHBOURS) -> DataFrame:
    """``cells(x, y, ...)`` plus ``cluster_id`` (int): cells share a cluster
    exactly when a chain of listed cells, each a neighbour of the next, joins
    them."""
    v = cells.select("x", "y", _pack(F.col("x"), F.col("y")).alias("id"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in neighbours])
    probes = (v.select("id", "x", "y", F.explode(offsets).alias("o"))
              .select(F.col("id").alias("src"),
                      _pack(F.col("x") + F.col("o.dx"), F.col("y") + F.col("o.dy")).alias("dst")))
    edges = probes.join(v.select(F.col("id").alias("dst")), "dst")
    comp = connected_components(v.select("id"), edges)
    numbered = dense_index(comp, "component", "cluster_id")
    out = v.join(numbered, "id").select("x", "y", F.col("cluster_id").cast("int").alias("cluster_id"))
    return cells.join(out, ["x", "y"])


def hotspot_cells(spark: SparkSession, data_dir: str, min_accidents: int = 5) -> DataFrame:
    """Cells with at least ``min_accidents`` records, clustered by shared edges."""
    per_degree = F.lit(CELLS_PER_DEGREE)
    r = located_reports(spark, data_dir).select(
        F.floor(F.col("latitude") * per_degree).alias("x"),
        F.floor(F.col("longitude") * per_degree).alias("y"))
    hot = (r.groupBy("x", "y").agg(F.count(F.lit(1)).alias("accidents"))
           .where(F.col("accidents") >= min_accidents))
    clustered = grid_components(hot)
    return clustered.select(F.concat(F.col("x").cast("string"), F.lit(":"),
                                     F.col("y").cast("string")).alias("cell"),
                            "accidents", "cluster_id")


def accident_density_hotspots(spark: SparkSession, data_dir: str, cell_degrees: float = 0.001,
                              min_points: int = 10) -> DataFrame:
    """Hotspots of accident density: one row per hotspot with its core
    cells, records (core and border), and centre."""
    r = located_reports(spark, data_dir).select(
        "latitude", "longitude",
        F.floor(F.col("latitude") / F.lit(cell_degrees)).alias("x"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).alias("y"))
    per_cell = r.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    core = grid_components(per_cell.where(F.col("n") >= min_points).select("x", "y"),
                           EIGHT_NEIGHBOURS)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in ((0, 0),) + EIGHT_NEIGHBOURS])
    core_cells = core.join(per_cell, ["x", "y"]).select(
        F.col("x").alias("cx"), F.col("y").alias("cy"), "cluster_id", F.col("n").alias("cn"))
    # A cell's hotspot: its own when it is a core cell; otherwise that of its
    # densest core neighbour (ties to the smallest neighbour cell).
    rank = F.struct((F.col("cx") == F.col("x")) & (F.col("cy") == F.col("y")), F.col("cn"),
                    -F.col("cx"), -F.col("cy"))
    reach = (per_cell.select("x", "y", F.explode(offsets).alias("o"))
             .select("x", "y", (F.col("x") + F.col("o.dx")).alias("cx"),
                     (F.col("y") + F.col("o.dy")).alias("cy"))
             .join(core_cells, ["cx", "cy"])
             .groupBy("x", "y")
             .agg(F.max_by("cluster_id", rank).alias("cluster_id"),
                  F.max(((F.col("cx") == F.col("x")) & (F.col("cy") == F.col("y")))
                        .cast("int")).alias("core")))
    members = r.join(reach, ["x", "y"])
    return members.groupBy("cluster_id").agg(
        F.count_distinct(F.when(F.col("core") == 1, F.struct("x", "y"))).alias("core_cells"),
        F.count(F.lit(1)).alias("accidents"),
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = load_zone_table(spark, data_dir)
    return F.broadcast(zones) if zones.count() <= BROADCAST_ZONE_ROWS else zones


def accidents_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """National records lying in each geofence zone cell."""
    cells = located_reports(spark, data_dir).select(
        grid_cell(F.col("latitude"), F.col("longitude")).alias("cell"))
    return (cells.join(_zones(spark, data_dir), "cell")
            .groupBy("cell", "cluster_id").agg(F.count(F.lit(1)).alias("accidents")))


def cluster_harm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone cluster with an accident inside: its accidents and their severity."""
    people = people_by_accident(read_table(spark, data_dir, "accident_drivers"),
                                read_table(spark, data_dir, "accident_passengers"))
    inside = (located_reports(spark, data_dir)
              .select("accident_id", grid_cell(F.col("latitude"), F.col("longitude")).alias("cell"))
              .join(_zones(spark, data_dir), "cell").join(people, "accident_id", "left"))
    injured = {state: F.col(f"driver_{state}") + F.col(f"passenger_{state}")
               for state in ("fatal", "serious", "slight")}
    return inside.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.coalesce(F.sum(severity_index(**injured)), F.lit(0)).alias("severity"))


def zone_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone cluster: cells, accidents inside with their casualties and
    deaths, and vehicle entries with distinct visitors."""
    zones = _zones(spark, data_dir)
    cells = load_zone_table(spark, data_dir).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cells"))
    harm = harm_by_accident(read_table(spark, data_dir, "accident_drivers"),
                            read_table(spark, data_dir, "accident_passengers"))
    inside = (located_reports(spark, data_dir)
              .select("accident_id", grid_cell(F.col("latitude"), F.col("longitude")).alias("cell"))
              .join(zones, "cell")
              .join(harm, "accident_id", "left")
              .groupBy("cluster_id").agg(
                  F.count(F.lit(1)).alias("accidents"),
                  F.coalesce(F.sum("casualties"), F.lit(0)).cast("long").alias("casualties"),
                  F.coalesce(F.sum("fatal"), F.lit(0)).cast("long").alias("fatal")))
    entries = (geofence_events(spark, data_dir).where(F.col("type") == "ENTER")
               .join(zones.withColumnRenamed("cell", "zone_id"), "zone_id")
               .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("entries"),
                                          F.count_distinct("sensor_id").alias("visitors")))
    out = cells.join(inside, "cluster_id", "left").join(entries, "cluster_id", "left")
    return out.select("cluster_id", "cells", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                               for c in ("accidents", "casualties", "fatal",
                                                         "entries", "visitors")])
