"""Revised exports of the national register, taken in as they come.

Injuries are settled thirty days after an accident, so the register is exported
again with corrected rows.  An export stands for all rows of the accidents that it
names, in all three tables.  Nothing stored is rewritten: each export becomes a
revision of its own,

    <store>/rev=<n>-<run>/ids          the accidents it names
    <store>/rev=<n>-<run>/<table>      its rows of each table
    <store>/rev=<n>-<run>/severity     the severity of the streets it touches

and an accident's rows, like a street's severity, are those of the latest revision
that has it.  A revision counts once its severity is complete (written last), so
a failed run leaves the store as it was and can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequences import BROADCAST_LIMIT
from ..sources.ingest import SOURCE_SCHEMAS
from ..sources.sinks import list_names, path_exists
from .severity import STREET_KEYS, severity_by_street

REGISTER_TABLES = ("accident_reports", "accident_drivers", "accident_passengers")


def _revisions(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder of every complete revision, by number."""
    names = [n for n in list_names(spark, store) if n.startswith("rev=")]
    return {int(n[4:].split("-", 1)[0]): f"{store}/{n}" for n in sorted(names)
            if path_exists(spark, f"{store}/{n}/severity/_SUCCESS")}


def _stacked(spark: SparkSession, revisions: dict[int, str], part: str, schema: str) -> DataFrame:
    """One part of all revisions, with the revision's number in ``rev``."""
    out = spark.createDataFrame([], schema).withColumn("rev", F.lit(0))
    for number, folder in revisions.items():
        out = out.unionByName(spark.read.schema(schema).parquet(f"{folder}/{part}")
                              .withColumn("rev", F.lit(number)))
    return out


def current_table(spark: SparkSession, store: str, table: str,
                  revisions: dict[int, str] | None = None) -> DataFrame:
    """The rows of a register table after all revisions."""
    revisions = _revisions(spark, store) if revisions is None else revisions
    latest = _stacked(spark, revisions, "ids", "accident_id bigint").groupBy("accident_id").agg(
        F.max("rev").alias("rev"))
    return _stacked(spark, revisions, table, SOURCE_SCHEMAS[table]).join(
        latest, ["accident_id", "rev"], "left_semi").drop("rev")


def current_severity(spark: SparkSession, store: str) -> DataFrame:
    """The severity of every street after all revisions, as ``street_severity``
    gives it for the current tables."""
    revisions = _revisions(spark, store)
    if not revisions:
        raise FileNotFoundError(f"no revision under {store}")
    schema = spark.read.parquet(f"{list(revisions.values())[-1]}/severity").schema
    rows = _stacked(spark, revisions, "severity", schema)
    values = [f.name for f in schema if f.name not in STREET_KEYS]
    last = rows.groupBy(*STREET_KEYS).agg(F.max_by(F.struct(*values), "rev").alias("s"))
    # A street that has lost its last accident has a row without counts.
    return last.select(*STREET_KEYS, "s.*").where(F.col("casualties").isNotNull())


def apply_revision(spark: SparkSession, export: dict[str, DataFrame], store: str) -> None:
    """Take in one export: a DataFrame for each of ``REGISTER_TABLES``.

    Only the severity of streets that an accident of the export was or is on is
    worked out.  Repeated rows of an export all stay; taking in the same export
    again changes nothing."""
    revisions = _revisions(spark, store)
    number = max(revisions, default=0) + 1
    fresh = f"{store}/rev={number}-{uuid.uuid4().hex[:12]}"
    ids = None
    for table in REGISTER_TABLES:
        names = export[table].select("accident_id")
        ids = names if ids is None else ids.unionByName(names)
        export[table].write.parquet(f"{fresh}/{table}")
    ids.distinct().write.parquet(f"{fresh}/ids")

    ids = _small(spark.read.parquet(f"{fresh}/ids"))
    before = current_table(spark, store, "accident_reports", revisions).join(ids, "accident_id", "left_semi")
    after = spark.read.parquet(f"{fresh}/accident_reports")
    touched = (before.select(*STREET_KEYS).unionByName(after.select(*STREET_KEYS))
               .where(F.col("street").isNotNull()).distinct())
    touched.write.parquet(f"{fresh}/streets")
    touched = _small(spark.read.parquet(f"{fresh}/streets")).toDF("_parish", "_street")

    now = {**revisions, number: fresh}
    reports, drivers, passengers = (current_table(spark, store, t, now) for t in REGISTER_TABLES)
    same = F.col("parish").eqNullSafe(F.col("_parish")) & (F.col("street") == F.col("_street"))
    severity = severity_by_street(reports.join(touched, same, "left_semi"), drivers, passengers)
    touched.join(severity, same, "left").select(
        F.col("_parish").alias("parish"), F.col("_street").alias("street"),
        *[c for c in severity.columns if c not in STREET_KEYS]).write.parquet(f"{fresh}/severity")


def _small(df: DataFrame) -> DataFrame:
    """``df``, a stored table, marked for a broadcast if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_LIMIT else df
