"""Accident jobs and reports: merge, clean, and the count and rank reports.

Reports over the cleaned table are one lazy plan from the three feed scans:
conform, union, clean, partial count, shuffle, final count, top-k.  Only the
columns a report uses are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import pct_label
from ..functions.text import repair_latin1_utf8
from ..functions.times import half_hour_label
from ..operators.ranking import count_by, ranking, top_k
from ..sources.feeds import (callout_position, clean_accidents, merge_accidents)
from ..sources.tables import read_table
from .staging import replace_table

# The shoulder types of the shoulder report and the street of the drill-down,
# as they are written in the data.
SHOULDERS = ("Berma pavimentada", "Sem berma ou impraticável")
DRILLDOWN_STREET = "Rua do Moinho Alto"


def merged_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the three accident feeds in the shared columns (lazy plan)."""
    return merge_accidents(read_table(spark, data_dir, "accident_reports"),
                           read_table(spark, data_dir, "serious_crashes"),
                           read_table(spark, data_dir, "rescue_callouts"))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged feeds with cleaned street names and without ``nature`` (lazy plan)."""
    return clean_accidents(merged_accidents(spark, data_dir))


# ---------------------------------------------------------------- jobs

def accident_merge_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the merged accident table to ``out_path`` (default: the shared
    work folder) in the place of an earlier one, and return its rows."""
    return replace_table(spark, merged_accidents(spark, data_dir), "accidents_merged", out_path)


def accident_clean_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned accident table to ``out_path`` (default: the shared
    work folder) in the place of an earlier one, and return its rows."""
    return replace_table(spark, clean_table(spark, data_dir), "accidents_clean", out_path)


def text_encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serious-crash text repaired from UTF-8 read as Latin-1."""
    s = read_table(spark, data_dir, "serious_crashes")
    return s.select("case_id", *[repair_latin1_utf8(F.col(c)).alias(c)
                                 for c in ("nature", "parish", "street")])


def callout_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude from each callout's single-quoted JSON point."""
    c = read_table(spark, data_dir, "rescue_callouts")
    lon, lat = callout_position(F.col("position"))
    return c.select("callout_id", lon.alias("longitude"), lat.alias("latitude"))


def source_table_census(spark: SparkSession, data_dir: str,
                        tables=("accident_reports", "serious_crashes", "rescue_callouts",
                                "weather_obs", "traffic_jams")) -> DataFrame:
    """Row counts of the loaded source tables, stacked."""
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("cnt"))
             .select(F.lit(t).alias("tbl_name"), "cnt") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merged_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed of the merged table: rows, and rows with a time, a street and
    a position."""
    m = merged_accidents(spark, data_dir)
    return m.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("occurred_at").alias("with_time"),
        F.count("street").alias("with_street"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .alias("with_position"))


# ---------------------------------------------------------------- register reports

def accident_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of national accident records, repeated rows counted each time."""
    return read_table(spark, data_dir, "accident_reports").agg(F.count(F.lit(1)).alias("n"))


def accidents_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """National records per kind of accident (NULL is its own group)."""
    return count_by(read_table(spark, data_dir, "accident_reports"), ["nature"])


def road_type_share(spark: SparkSession, data_dir: str, total: int | None = None) -> DataFrame:
    """Records per road type with its share of all records as a label."""
    reports = read_table(spark, data_dir, "accident_reports")
    total = reports.count() if total is None else total
    counts = count_by(reports, ["road_type"])
    return (counts.withColumn("pct", pct_label(F.col("n"), F.lit(total)))
            .orderBy(*ranking("n", ["road_type"])))


def top_street_share(spark: SparkSession, data_dir: str, k: int = 23,
                     total: int | None = None) -> DataFrame:
    """The k raw parish and street pairs with the most records, with shares."""
    reports = read_table(spark, data_dir, "accident_reports")
    total = reports.count() if total is None else total
    counts = count_by(reports.where(F.col("street").isNotNull()), ["parish", "street"])
    return top_k(counts, "n", ["parish", "street"], k).withColumn(
        "pct", pct_label(F.col("n"), F.lit(total)))


def road_layout_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """National records per first road-layout attribute, most common first."""
    counts = count_by(read_table(spark, data_dir, "accident_reports"), ["layout_1"])
    return top_k(counts, "n", ["layout_1"], None)


def road_layout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """National records per pair of the first two layout attributes, most common first."""
    counts = count_by(read_table(spark, data_dir, "accident_reports"), ["layout_1", "layout_2"])
    return top_k(counts, "n", ["layout_1", "layout_2"], None)


def shoulder_layouts(spark: SparkSession, data_dir: str, shoulders=SHOULDERS,
                     threshold: int = 10) -> DataFrame:
    """Layouts of records on the given shoulder types, seen more than
    ``threshold`` times."""
    keys = ["layout_1", "layout_2", "layout_3"]
    reports = read_table(spark, data_dir, "accident_reports")
    counts = count_by(reports.where(F.col("layout_3").isin(*shoulders)), keys)
    return top_k(counts.where(F.col("n") > threshold), "n", keys, None)


def passenger_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per injury state thirty days on, orphans and repeats included."""
    return count_by(read_table(spark, data_dir, "accident_passengers"), ["injury"])


def driver_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers per whole age (halves round to the even neighbour)."""
    d = read_table(spark, data_dir, "accident_drivers")
    ages = d.where(F.col("age").isNotNull() & ~F.isnan("age")).select(
        F.bround("age", 0).cast("int").alias("age"))
    return ages.groupBy("age").agg(F.count(F.lit(1)).alias("total")).orderBy("age")


def vehicle_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers per vehicle category, most common first."""
    counts = count_by(read_table(spark, data_dir, "accident_drivers"), ["vehicle_category"])
    return top_k(counts, "n", ["vehicle_category"], None)


def driver_age_quantiles_approx(spark: SparkSession, data_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of driver age from mergeable
    quantile summaries (rank error at most n/accuracy)."""
    d = read_table(spark, data_dir, "accident_drivers")
    ages = d.where(F.col("age").isNotNull() & ~F.isnan("age"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return ages.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


# ---------------------------------------------------------------- cleaned-table reports

def top_parishes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` parishes with the most rows in the cleaned, merged table."""
    return top_k(count_by(clean_table(spark, data_dir), ["parish"]), "n", ["parish"], k)


def top_streets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` cleaned street names with the most accidents, across parishes."""
    c = clean_table(spark, data_dir).where(F.col("street").isNotNull())
    return top_k(count_by(c, ["street"]), "n", ["street"], k)


def top_parish_streets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` parish and cleaned-street pairs with the most accidents."""
    c = clean_table(spark, data_dir).where(F.col("street").isNotNull())
    return top_k(count_by(c, ["parish", "street"]), "n", ["parish", "street"], k)


def street_drilldown(spark: SparkSession, data_dir: str,
                     street: str = DRILLDOWN_STREET) -> DataFrame:
    """One cleaned street's accident count in each parish."""
    c = clean_table(spark, data_dir).where(F.col("street") == F.lit(street))
    return top_k(count_by(c, ["parish", "street"]), "n", ["parish"], None)


def accidents_by_half_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per half-hour slot of the day ('HH:00:00' / 'HH:30:00'), all dates."""
    c = clean_table(spark, data_dir).where(F.col("occurred_at").isNotNull())
    return (c.groupBy(half_hour_label(F.col("occurred_at")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("total")).orderBy("bucket"))


def accidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per hour of the day (0-23), all dates."""
    c = clean_table(spark, data_dir).where(F.col("occurred_at").isNotNull())
    return (c.groupBy(F.hour("occurred_at").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("total")).orderBy("bucket"))
