"""Event encodings and table sinks.

Events leave the geofence as JSON records for the event topic and as
readable lines for a console; derived tables are written as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def event_millis(ts: Column) -> Column:
    """Whole epoch milliseconds of an event time (sub-millisecond part dropped)."""
    return F.unix_millis(ts)


def event_json(sensor_id: str = "sensor_id", event_ts: str = "event_ts",
               type_: str = "type", zone_id: str = "zone_id") -> Column:
    """``{"sensorId":..,"timestamp":..,"type":..,"zoneId":..}``, compact, in this
    field order, writing NULL fields as ``null`` rather than dropping them."""
    payload = F.struct(F.col(sensor_id).alias("sensorId"),
                       event_millis(F.col(event_ts)).alias("timestamp"),
                       F.col(type_).alias("type"), F.col(zone_id).alias("zoneId"))
    return F.to_json(payload, {"ignoreNullFields": "false"})


# Fields of the event topic's records: those of ``event_json``, then the causing
# ping's place in the ping topic and what readers need to apply corrections.
TOPIC_SCHEMA = ("sensorId string, timestamp bigint, type string, zoneId string, partition int, "
                "offset bigint, ordinal int, micros bigint, revision bigint, cancelled boolean")


def topic_record() -> Column:
    """The JSON record of one event change (``TOPIC_SCHEMA``)."""
    return F.to_json(F.struct(
        F.col("sensor_id").alias("sensorId"), event_millis(F.col("event_ts")).alias("timestamp"),
        "type", F.col("zone_id").alias("zoneId"), F.col("part").alias("partition"),
        F.col("seq").alias("offset"), "ordinal", F.unix_micros("event_ts").alias("micros"),
        "revision", "cancelled"))


def event_line(sensor_id: str = "sensor_id", event_ts: str = "event_ts",
               type_: str = "type", zone_id: str = "zone_id") -> Column:
    """``GeofenceEvent{sensorId='..', timestamp=.., type='..', zoneId='..'}``."""
    return F.format_string("GeofenceEvent{sensorId='%s', timestamp=%d, type='%s', zoneId='%s'}",
                           F.col(sensor_id), event_millis(F.col(event_ts)),
                           F.col(type_), F.col(zone_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def save_table(df: DataFrame, path: str, mode: str = "replace",
               partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the Parquet table at ``path``.

    ``mode='replace'`` puts it in the place of an earlier table, which is moved
    aside to a hidden folder next to it, never deleted; ``mode='ignore'`` leaves a
    complete table alone.  The rows are written to a hidden folder first and moved
    to ``path`` when complete, so a reader never sees half a table and an
    interrupted run is made good by the next one.
    """
    if mode not in ("replace", "ignore"):
        raise ValueError("mode is 'replace' or 'ignore'")
    spark = df.sparkSession
    if mode == "ignore" and path_exists(spark, f"{path}/_SUCCESS"):
        return
    folder, name = path.rstrip("/").rsplit("/", 1)
    run = uuid.uuid4().hex[:12]
    fresh = f"{folder}/.{name}-{run}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(fresh)
    if path_exists(spark, path):
        move(spark, path, f"{folder}/.{name}-before-{run}")
    move(spark, fresh, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder on any Hadoop file system."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = new_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(new_path(source), new_path(target)):
        raise OSError(f"cannot move {source} to {target}")


def write_batch_once(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one micro-batch's output under ``path`` unless a committed copy is
    already there.  Every attempt has a folder of its own, so files that a
    failed attempt left behind are never read (``read_batches``) or added to."""
    if not committed_attempts(df.sparkSession, path):
        df.write.format(fmt).save(f"{path}/attempt={uuid.uuid4().hex[:12]}")


def committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """The first committed attempt of each batch folder that ``pattern`` matches."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/attempt=*/_SUCCESS")
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    first: dict[str, str] = {}
    for status in fs.globStatus(found) or []:
        attempt = status.getPath().getParent()
        first.setdefault(attempt.getParent().toString(), attempt.toString())
    return list(first.values())


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                 before: int | None = None, only: int | None = None, since: int = 0) -> DataFrame:
    """What ``write_batch_once`` committed in the folders ``batch_id=<n>`` under
    ``path``, each batch once (no rows when nothing is there yet); optionally just
    the batches ``since`` an id and ``before`` another, or ``only`` one."""
    folders = []
    for folder in committed_attempts(spark, f"{path}/batch_id={'*' if only is None else only}"):
        batch_id = int(folder.rsplit("batch_id=", 1)[1].split("/")[0])
        if since <= batch_id and (before is None or batch_id < before):
            folders.append(folder)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(folders)
