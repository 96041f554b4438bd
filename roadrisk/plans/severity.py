"""Injury severity per street and the rankings built on it.

``street_severity`` sums, per parish and raw street of the national register,
the people of each accident by injury state and weighs them into two
indexes: ``severity = 100*fatal + 10*serious + 3*slight`` and the soft
``severity_soft = 30*fatal + 10*serious + 3*slight``.  The table is cached
and registered as a session view, because the rankings all read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.casualties import COUNT_COLUMNS, harm_by_accident, with_casualties
from ..operators.ranking import top_k
from ..sources.tables import read_table
from ..functions.times import parse_datetime

# Weights of (fatal, serious, slight) in the two indexes.
SEVERITY_WEIGHTS = (100, 10, 3)
SOFT_SEVERITY_WEIGHTS = (30, 10, 3)

STREET_KEYS = ["parish", "street"]
SEVERITY_VIEW = "street_severity"
# Session setting naming the folder the kept severity table was built from.
SEVERITY_SOURCE_CONF = "roadrisk.street_severity.source"


def casualties_on_streets(reports: DataFrame, drivers: DataFrame, passengers: DataFrame) -> DataFrame:
    """Each of ``reports`` with a street and its people by injury state."""
    located = reports.where(F.col("street").isNotNull()).select("accident_id", "parish", "street")
    return with_casualties(located, drivers, passengers).select(
        "accident_id", "parish", "street", *COUNT_COLUMNS, "casualties")


def accident_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each national record with a street and its people by injury state."""
    return casualties_on_streets(*[read_table(spark, data_dir, t) for t in (
        "accident_reports", "accident_drivers", "accident_passengers")])


def severity_index(fatal, serious, slight, weights=SEVERITY_WEIGHTS):
    """Weighted index ``wf*fatal + ws*serious + wl*slight`` as a long."""
    wf, ws, wl = weights
    return (F.lit(wf) * fatal + F.lit(ws) * serious + F.lit(wl) * slight).cast("long")


def street_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties per parish and raw street with the two severity indexes (lazy plan)."""
    return severity_by_street(*[read_table(spark, data_dir, t) for t in (
        "accident_reports", "accident_drivers", "accident_passengers")])


def severity_by_street(reports: DataFrame, drivers: DataFrame, passengers: DataFrame) -> DataFrame:
    """``street_severity`` of the given tables."""
    per_accident = casualties_on_streets(reports, drivers, passengers)
    s = per_accident.groupBy(*STREET_KEYS).agg(
        F.sum("driver_unhurt").alias("unhurt"),
        F.sum(F.col("driver_slight") + F.col("passenger_slight")).alias("slight"),
        F.sum(F.col("driver_serious") + F.col("passenger_serious")).alias("serious"),
        F.sum(F.col("driver_fatal") + F.col("passenger_fatal")).alias("fatal"))
    return (s.withColumn("casualties", F.col("slight") + F.col("serious") + F.col("fatal"))
            .withColumn("severity", severity_index(F.col("fatal"), F.col("serious"),
                                                   F.col("slight")))
            .withColumn("severity_soft", severity_index(F.col("fatal"), F.col("serious"),
                                                        F.col("slight"), SOFT_SEVERITY_WEIGHTS)))


def street_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the street severity table and keep it for the session's rankings
    (cached, and registered as the ``street_severity`` view)."""
    if spark.catalog.tableExists(SEVERITY_VIEW) and spark.catalog.isCached(SEVERITY_VIEW):
        spark.catalog.uncacheTable(SEVERITY_VIEW)
    table = street_severity(spark, data_dir).cache()
    table.createOrReplaceTempView(SEVERITY_VIEW)
    spark.conf.set(SEVERITY_SOURCE_CONF, data_dir)
    return table


def kept_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street severity table of ``data_dir``: the session's kept table
    when ``street_severity_job`` built it from the same folder, else a fresh
    plan."""
    if (spark.conf.get(SEVERITY_SOURCE_CONF, None) == data_dir
            and spark.catalog.tableExists(SEVERITY_VIEW)):
        return spark.table(SEVERITY_VIEW)
    return street_severity(spark, data_dir)


def fatal_streets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Streets with a death, showing deaths, ranked by the severity index."""
    s = kept_severity(spark, data_dir).where(F.col("fatal") > 0)
    return top_k(s, "severity", STREET_KEYS, k).select("parish", "street", "fatal")


def top_casualty_streets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` parish and street groups with the most casualties."""
    s = kept_severity(spark, data_dir)
    return top_k(s, "casualties", STREET_KEYS, k).select("parish", "street", "casualties")


def top_severity_streets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` parish and street groups with the highest severity index."""
    s = kept_severity(spark, data_dir)
    return top_k(s, "severity", STREET_KEYS, k).select("parish", "street", "severity")


def top_soft_severity_streets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` groups with the highest soft index, which weighs deaths less."""
    s = kept_severity(spark, data_dir)
    return top_k(s, "severity_soft", STREET_KEYS, k).select("parish", "street", "severity_soft")


def severity_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten streets by the soft index, showing injuries and the main index."""
    s = kept_severity(spark, data_dir)
    return top_k(s, "severity_soft", STREET_KEYS, k).select(
        "parish", "street", "slight", "serious", "fatal", "casualties", "severity")


def parish_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street severity table rolled up to parishes."""
    s = kept_severity(spark, data_dir)
    sums = [F.sum(c).alias(c) for c in ("unhurt", "slight", "serious", "fatal",
                                        "casualties", "severity", "severity_soft")]
    out = s.groupBy("parish").agg(F.count(F.lit(1)).alias("streets"), *sums)
    return top_k(out, "severity", ["parish"], None)


def layout_casualty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road type and first layout: records, records with a casualty, rate."""
    reports = read_table(spark, data_dir, "accident_reports")
    harm = harm_by_accident(read_table(spark, data_dir, "accident_drivers"),
                            read_table(spark, data_dir, "accident_passengers"))
    rows = reports.select("accident_id", "road_type", "layout_1").join(harm, "accident_id", "left")
    out = rows.groupBy("road_type", "layout_1").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.coalesce(F.col("casualties"), F.lit(0)) > 0).alias("with_casualty"))
    return out.withColumn("rate", F.col("with_casualty") / F.col("accidents"))


def casualties_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, casualties and deaths of the national register by hour of day."""
    reports = read_table(spark, data_dir, "accident_reports")
    timed = (reports.select("accident_id", parse_datetime(F.col("occurred_raw"), ":").alias("t"))
             .where(F.col("t").isNotNull()))
    harm = harm_by_accident(read_table(spark, data_dir, "accident_drivers"),
                            read_table(spark, data_dir, "accident_passengers"))
    rows = timed.join(harm, "accident_id", "left")
    return rows.groupBy(F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.coalesce(F.sum("casualties"), F.lit(0)).cast("long").alias("casualties"),
        F.coalesce(F.sum("fatal"), F.lit(0)).cast("long").alias("fatal"))
