"""Incremental geofence runs over newly arrived records.

A run reads only records past the last offset committed for their topic
partition, seeds each sensor with the zone of its last ping from the saved
state, emits the events of the new pings, and saves the next state version:

    <state_dir>/v=<n>-<run>/sensors   sensor_id, zone, seq, part   (last ping)
    <state_dir>/v=<n>-<run>/events    the events of this run
    <state_dir>/v=<n>-<run>/offsets   topic_partition, log_offset  (last read)

A version counts once its offsets are committed (written last).  Versions
are never rewritten or deleted, so a failed run leaves the previous state
intact and can simply be repeated.  Events are stored before the offsets that
commit them; ``committed_events`` gives those of all runs, each once, also to a
caller that failed after a run was committed.  The first run's events plus the
second's equal one run over all records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.transitions import events_from_history, with_previous_zone
from ..sources.pings import valid_pings
from ..sources.sinks import list_names, path_exists
from .geofence import tag_zones
from .staging import stage_table

SENSOR_STATE_SCHEMA = "sensor_id string, zone string, seq bigint, part int"
OFFSET_SCHEMA = "topic_partition int, log_offset bigint"

# Offset tables with at most this many partitions are broadcast.
BROADCAST_PARTITIONS = 100_000


def _complete_versions(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    """(version, folder name) of every state version whose offsets were
    committed; folders are ``v=<n>-<run id>``."""
    out = []
    for name in list_names(spark, state_dir):
        if name.startswith("v=") and path_exists(spark, f"{state_dir}/{name}/offsets/_SUCCESS"):
            out.append((int(name[2:].split("-", 1)[0]), name))
    return sorted(out)


def load_state(spark: SparkSession, state_dir: str):
    """(version, sensors, offsets) of the latest complete state, or empty."""
    versions = _complete_versions(spark, state_dir)
    if not versions:
        return 0, (spark.createDataFrame([], SENSOR_STATE_SCHEMA),
                   spark.createDataFrame([], OFFSET_SCHEMA))
    v, name = versions[-1]
    return v, (spark.read.schema(SENSOR_STATE_SCHEMA).parquet(f"{state_dir}/{name}/sensors"),
               spark.read.schema(OFFSET_SCHEMA).parquet(f"{state_dir}/{name}/offsets"))


def unread_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records past the committed offset of their partition."""
    if offsets.count() <= BROADCAST_PARTITIONS:
        offsets = F.broadcast(offsets)
    committed = offsets.withColumnRenamed("log_offset", "_committed")
    return (records.join(committed, "topic_partition", "left")
            .where(F.col("_committed").isNull() | (F.col("log_offset") > F.col("_committed")))
            .drop("_committed"))


def resume_geofence(spark: SparkSession, records: DataFrame, zones: DataFrame,
                    state_dir: str, by: str = "cell") -> DataFrame:
    """Process newly arrived records from the saved state; save the next
    state; return the events of this run."""
    version, (sensors, offsets) = load_state(spark, state_dir)
    fresh = unread_records(records, offsets)
    tagged = stage_table(spark, tag_zones(valid_pings(fresh).dropDuplicates(["part", "seq"]),
                                          zones, by)
                         .select("sensor_id", "seq", "part", "event_ts", "zone"), "resume-pings")
    seeds = sensors.select("sensor_id", "seq", "part", F.lit(None).cast("timestamp").alias("event_ts"),
                           "zone", F.lit(True).alias("seed"))
    history = with_previous_zone(tagged.withColumn("seed", F.lit(False)).unionByName(seeds))
    nxt = f"{state_dir}/v={version + 1}-{uuid.uuid4().hex[:12]}"
    events_from_history(history.where(~F.col("seed"))).write.mode("errorifexists").parquet(
        f"{nxt}/events")
    last = (tagged.select("sensor_id", "zone", "seq", "part")
            .unionByName(sensors)
            .groupBy("sensor_id")
            .agg(F.max_by(F.struct("zone", "seq", "part"), F.struct("seq", "part")).alias("s"))
            .select("sensor_id", "s.zone", "s.seq", "s.part"))
    last.write.mode("errorifexists").parquet(f"{nxt}/sensors")
    read_to = (fresh.groupBy("topic_partition").agg(F.max("log_offset").alias("log_offset"))
               .unionByName(offsets).groupBy("topic_partition")
               .agg(F.max("log_offset").alias("log_offset")))
    read_to.write.mode("errorifexists").parquet(f"{nxt}/offsets")
    return spark.read.parquet(f"{nxt}/events")


def committed_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """The events of every committed run, each once."""
    runs = [f"{state_dir}/{name}/events" for _, name in _complete_versions(spark, state_dir)]
    if not runs:
        raise FileNotFoundError(f"no committed run under {state_dir}")
    return spark.read.parquet(*runs)
