"""Driver warnings: an alert for every entry into an accident hotspot.

The geofence stream hands its event changes to ``write_alerts``, which joins the
zone entries with the harm recorded in each zone and writes one JSON record per
alert.  The harm table is loaded anew while the stream runs, so alerts follow the
accident register.  A late ping can add or cancel an entry; the alert of a cancelled
one gets a record that says so, and ``read_alerts`` gives those that stand.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import event_millis, read_batches, write_batch_once

ALERT_SCHEMA = ("sensorId string, timestamp bigint, clusterId int, accidents bigint, severity bigint, "
                "partition int, offset bigint, micros bigint, revision bigint, cancelled boolean")

# Tables of zones with at most this many rows are broadcast.
BROADCAST_ZONES = 1_000_000


class RefreshedTable:
    """A small table that ``load`` reads and that is read again once it is
    ``seconds`` old."""

    def __init__(self, load: Callable[[], DataFrame], seconds: float = 600):
        self.load, self.seconds = load, seconds
        self.table: DataFrame | None = None
        self.loaded_at = 0.0

    def current(self) -> DataFrame:
        if self.table is None or time.monotonic() - self.loaded_at >= self.seconds:
            old, self.table = self.table, self.load().persist()
            self.loaded_at = time.monotonic()
            if old is not None:
                old.unpersist()
        return self.table


def write_alerts(changes: DataFrame, harm: DataFrame, path: str) -> None:
    """Write the alerts of one micro-batch's event changes (zones being
    clusters) once to ``path``.  ``harm`` has ``cluster_id, accidents, severity``;
    a cluster that it lacks has none."""
    harm = F.broadcast(harm) if harm.count() <= BROADCAST_ZONES else harm
    entries = changes.where(F.col("type") == "ENTER").withColumn(
        "cluster_id", F.col("zone_id").cast("int")).join(harm, "cluster_id", "left")
    record = F.struct(
        F.col("sensor_id").alias("sensorId"), event_millis(F.col("event_ts")).alias("timestamp"),
        F.col("cluster_id").alias("clusterId"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accidents", "severity")],
        F.col("part").alias("partition"), F.col("seq").alias("offset"),
        F.unix_micros("event_ts").alias("micros"), "revision", "cancelled")
    write_batch_once(entries.select(F.to_json(record).alias("value")), path, "text")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that stand, each once: ``sensor_id, seq, event_ts, cluster_id,
    accidents, severity``."""
    record = F.from_json("value", ALERT_SCHEMA).alias("r")
    # One number at a time, Spark groups by hash; for whole records it would sort them.
    last = (read_batches(spark, path, "value string", "text").select(record).select("r.*")
            .groupBy("sensorId", "partition", "offset").agg(*[
                F.max_by(c, "revision").alias(c)
                for c in ("micros", "clusterId", "accidents", "severity", "cancelled")]))
    return last.where(~F.col("cancelled")).select(
        F.col("sensorId").alias("sensor_id"), F.col("offset").alias("seq"),
        F.timestamp_micros("micros").alias("event_ts"), F.col("clusterId").alias("cluster_id"),
        "accidents", "severity")
