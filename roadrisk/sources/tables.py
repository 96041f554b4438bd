"""Stored source tables.

Each table is one Parquet dataset named after the table inside a data folder.
Reading through ``read_table`` keeps the scan lazy, so Catalyst prunes the
columns and pushes the filters of whatever job consumes it down to Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sensor_pings", "zone_lines", "accident_reports", "accident_drivers",
    "accident_passengers", "serious_crashes", "rescue_callouts", "weather_obs",
    "traffic_jams",
)


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark reaches."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a file stream with a declared schema.

    A table stored as a folder of files streams from that folder (new files
    become new micro-batches); a table stored as one file streams from its
    folder, filtered to that file name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def read_stream_folder(spark: SparkSession, folder: str, schema: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def spread(df: DataFrame, keys: tuple[str, ...] = (), min_fraction: float = 0.5) -> DataFrame:
    """Spread a scan that arrives in fewer splits than half the cluster's
    cores, so the costly per-row work after it (JSON parsing) uses them all.

    With ``keys`` (a near-unique record key) the rows are hash-partitioned on
    them, which needs no sort and lets a later de-duplication on the same key
    reuse the partitioning.  A large table arrives in many splits and is
    returned untouched; only a small table stored as one unsplittable file
    pays the small shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores * min_fraction:
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df


def read_records(spark: SparkSession, data_dir: str, name: str = "sensor_pings") -> DataFrame:
    """The ping records, spread over the cores when stored in too few splits."""
    return spread(read_table(spark, data_dir, name), ("topic_partition", "log_offset"))
