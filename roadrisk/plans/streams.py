"""The streaming jobs run to completion over a stored ping table.

Each function streams ``sensor_pings`` from its folder with a declared
schema, drains what has arrived (``availableNow``) with its checkpoint under
the shared work folder, and returns what the job wrote.  The same code runs
as a live job with a Kafka source and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..sources.pings import RECORD_SCHEMA
from ..sources.tables import read_table, read_table_stream
from ..sources.zones import zone_table
from ..streaming.alerts import RefreshedTable, read_alerts
from ..streaming.dashboards import read_active_sensors, start_active_sensors_stream
from ..streaming.geofence_job import (read_events, read_hourly_entries,
                                      start_geofence_stream)
from .hotspots import cluster_harm

# Bounds a micro-batch over a table of many files.
FILES_PER_BATCH = 1_000


def run_geofence_stream(spark: SparkSession, data_dir: str, console_rows: int | None = None,
                        kept_pings: int = 0, by: str = "cell",
                        hotspots: RefreshedTable | None = None):
    """Stream the folder's ping table through the geofence job until drained; return its handle."""
    work = run_dir(spark, "geofence-stream")
    records = read_table_stream(spark, data_dir, "sensor_pings", RECORD_SCHEMA, FILES_PER_BATCH)
    zones = zone_table(read_table(spark, data_dir, "zone_lines"))
    handle = start_geofence_stream(records, zones, f"{work}/out", f"{work}/checkpoints",
                                   console_rows=console_rows, kept_pings=kept_pings,
                                   by=by, hotspots=hotspots)
    handle.await_termination()
    return handle


def geofence_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming geofence job over the ping table; its events once all
    records are processed."""
    return read_events(spark, run_geofence_stream(spark, data_dir))


def zone_hourly_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone entries per zone and UTC hour, kept up to date by the streaming
    geofence job."""
    return read_hourly_entries(spark, run_geofence_stream(spark, data_dir, console_rows=0))


def hotspot_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every sensor that enters a zone cluster, with the accidents
    recorded there and their severity, written while the pings stream in."""
    harm = RefreshedTable(lambda: cluster_harm(spark, data_dir))
    handle = run_geofence_stream(spark, data_dir, console_rows=0, by="cluster", hotspots=harm)
    return read_alerts(spark, handle.alerts_path)


def active_sensors_per_minute_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sensors and exact valid pings per minute, streamed."""
    work = run_dir(spark, "active-sensors")
    records = read_table_stream(spark, data_dir, "sensor_pings", RECORD_SCHEMA, FILES_PER_BATCH)
    q = start_active_sensors_stream(records, f"{work}/out", f"{work}/checkpoints")
    q.awaitTermination()
    return read_active_sensors(spark, f"{work}/out")
