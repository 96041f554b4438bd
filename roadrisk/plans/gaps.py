"""Periods in which a source feed holds no records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import parse_datetime
from ..sources.tables import read_table


def record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tbl_name`` and ``at`` (UTC wall-clock time) of every record with a time."""
    def utc(name: str):
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                  F.col(name).cast("timestamp_ntz"))

    times = {"accident_reports": parse_datetime(F.col("occurred_raw"), ":"),
             "serious_crashes": parse_datetime(F.col("occurred_raw"), ":"),
             "rescue_callouts": parse_datetime(F.col("registered_raw"), "-"),
             "weather_obs": utc("observed_at"), "traffic_jams": utc("pub_ts")}
    parts = [read_table(spark, data_dir, t).select(F.lit(t).alias("tbl_name"), at.alias("at"))
             for t, at in times.items()]
    return reduce(DataFrame.unionByName, parts).where(F.col("at").isNotNull())


def feed_time_gaps(spark: SparkSession, data_dir: str, min_hours: float = 12) -> DataFrame:
    """Stretches of more than ``min_hours`` without a record, per feed:
    ``tbl_name, gap_start, gap_end, gap_hours``.

    Time is cut into slices of ``min_hours``, in which no such gap fits, so the
    first and last time of every slice are enough to find all gaps."""
    width = int(min_hours * 3600e6)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("at"))
    slices = record_times(spark, data_dir).groupBy(
        "tbl_name", F.floor(micros / F.lit(width)).alias("slice")).agg(
        F.min("at").alias("first"), F.max("at").alias("gap_start"))
    following = F.lead("first").over(Window.partitionBy("tbl_name").orderBy("slice"))
    gaps = slices.select("tbl_name", "gap_start", following.alias("gap_end"))
    length = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    return gaps.where(length > width).withColumn("gap_hours", length / F.lit(3600e6))


# The same by comparing every distinct time with the next one.
FEED_TIME_GAPS_SQL = r"""
WITH t AS (
  SELECT 'weather_obs' AS tbl_name, observed_at AT TIME ZONE 'UTC' AS ts FROM weather_obs
  UNION SELECT 'traffic_jams', pub_ts AT TIME ZONE 'UTC' FROM traffic_jams
  UNION SELECT 'accident_reports', try_strptime(occurred_raw, '%Y:%m:%d %H:%M:%S') FROM accident_reports
    WHERE regexp_full_match(occurred_raw, '\d{4}:\d{1,2}:\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
  UNION SELECT 'serious_crashes', try_strptime(occurred_raw, '%Y:%m:%d %H:%M:%S') FROM serious_crashes
    WHERE regexp_full_match(occurred_raw, '\d{4}:\d{1,2}:\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
  UNION SELECT 'rescue_callouts', try_strptime(registered_raw, '%Y-%m-%d %H:%M:%S') FROM rescue_callouts
    WHERE regexp_full_match(registered_raw, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')),
g AS (SELECT tbl_name, ts AS gap_start, lead(ts) OVER (PARTITION BY tbl_name ORDER BY ts) AS gap_end
      FROM t WHERE ts IS NOT NULL)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 12 * 3600e6"""
