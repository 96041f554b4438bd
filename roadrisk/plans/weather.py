"""Weather at the time of each accident, and casualty rates by weather.

Each national record with a readable time is matched to the latest station
observation at or before it (ties to the greatest station code), if that
observation is at most ``max_age_minutes`` old -- an as-of join.  Spark has
no as-of join, so accidents and observations are stacked on one time line
and each row takes the running maximum of the observations before it (a
struct led by the observation time, so the maximum is the latest one).  All
rows share one key; ``operators.sequences`` cuts that single hot key into
time chunks and carries the latest observation across chunk borders, so the
time line is never processed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import ntz_epoch_seconds, parse_datetime
from ..operators.casualties import harm_by_accident
from ..operators.sequences import ROWS_PER_CHUNK, running_max_before
from ..sources.tables import read_table

OBSERVATION_FIELDS = ("station_code", "temperature_c", "precipitation_mm", "wind_kmh", "humidity_pct")
OBSERVATION_TYPE = ("struct<t:bigint,observed_at:timestamp,station_code:string,temperature_c:double,"
                    "precipitation_mm:double,wind_kmh:double,humidity_pct:int>")


def accident_weather(spark: SparkSession, data_dir: str, max_age_minutes: float = 60.0,
                     rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Each timed national record with the latest weather observation at or
    before it, or NULLs when none is recent enough."""
    reports = read_table(spark, data_dir, "accident_reports")
    timed = (reports.select("accident_id", parse_datetime(F.col("occurred_raw"), ":").alias("occurred_at"))
             .where(F.col("occurred_at").isNotNull()))
    obs = read_table(spark, data_dir, "weather_obs")
    accidents = timed.select(
        F.lit(0).alias("line"), (ntz_epoch_seconds(F.col("occurred_at")) * 1e6).cast("long").alias("t"),
        F.lit(1).alias("kind"), "accident_id", "occurred_at",
        F.lit(None).cast(OBSERVATION_TYPE).alias("w"))
    observations = obs.select(
        F.lit(0).alias("line"), F.unix_micros("observed_at").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("accident_id"),
        F.lit(None).cast("timestamp_ntz").alias("occurred_at"), _obs_struct(obs).alias("w"))
    line = accidents.unionByName(observations)
    seen = running_max_before(line, "line", ["t", "kind"], "w", "last", chunk_by="t",
                              rows_per_chunk=rows_per_chunk)
    fresh = F.col("last.t") >= F.col("t") - F.lit(int(max_age_minutes * 60e6))
    out = seen.where(F.col("kind") == 1).select(
        "accident_id", "occurred_at",
        F.when(fresh, F.col("last.observed_at")).alias("observed_at"),
        *[F.when(fresh, F.col(f"last.{c}")).alias(c) for c in OBSERVATION_FIELDS])
    return out


def _obs_struct(obs: DataFrame):
    return F.struct(F.unix_micros("observed_at").alias("t"), "observed_at",
                    *[F.col(c) for c in OBSERVATION_FIELDS])


def weather_casualty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, accidents with a casualty, deaths and the casualty rate
    under wet, dry and unknown weather (rain in the matched observation)."""
    weather = accident_weather(spark, data_dir)
    harm = harm_by_accident(read_table(spark, data_dir, "accident_drivers"),
                            read_table(spark, data_dir, "accident_passengers"))
    condition = (F.when(F.col("precipitation_mm") > 0, "wet")
                 .when(F.col("precipitation_mm").isNotNull(), "dry").otherwise("unknown"))
    rows = weather.join(harm, "accident_id", "left")
    out = rows.groupBy(condition.alias("weather")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.coalesce(F.col("casualties"), F.lit(0)) > 0).alias("with_casualty"),
        F.coalesce(F.sum("fatal"), F.lit(0)).cast("long").alias("fatal"))
    return out.withColumn("rate", F.col("with_casualty") / F.col("accidents"))
