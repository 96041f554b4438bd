"""Intermediate tables written to the shared work folder.

A job that scans an expensive intermediate more than once (for example the
decoded pings, which the geofence reads once to find hot sensors and once to
order them) writes it as Parquet first.  That also cuts the lineage: a lost
executor re-reads the table instead of re-parsing the raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir, shared_dir
from ..sources.sinks import save_table


def stage_table_counted(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``stage_table``, and the table's row count (a scan that reads no columns)."""
    staged = stage_table(spark, df, name)
    return staged, staged.count()


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a fresh folder of the shared work folder, read it back.
    Small files are read several to a task, where a checkpoint keeps one task for
    each partition."""
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` (default: ``tables/<name>`` in the
    shared work folder) in the place of an earlier one.  Returns its rows from a
    copy of their own, which stays readable when a later run replaces the table."""
    staged = stage_table(spark, df, name)
    save_table(staged, path or f"{shared_dir(spark)}/tables/{name}")
    return staged
