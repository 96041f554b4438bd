"""People of an accident counted by injury state.

Drivers and passengers are stacked and counted per ``accident_id`` with
conditional aggregates *before* any join, so the parent row meets one
pre-aggregated row instead of every driver times every passenger.  The
aggregate is partial, so an accident id with very many people is combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Injury states thirty days on, as written in the data.
UNHURT, SLIGHT, SERIOUS, FATAL = "Ileso", "Ferido leve", "Ferido grave", "Morto"
INJURED = (SLIGHT, SERIOUS, FATAL)

COUNT_COLUMNS = ("driver_unhurt", "driver_slight", "driver_serious", "driver_fatal",
                 "passenger_slight", "passenger_serious", "passenger_fatal")


def people_by_accident(drivers: DataFrame, passengers: DataFrame) -> DataFrame:
    """One row per accident id with the seven counts (exact, case-sensitive
    injury text; other values count nowhere)."""
    people = (drivers.select("accident_id", F.lit("driver").alias("role"), "injury")
              .unionByName(passengers.select("accident_id", F.lit("passenger").alias("role"),
                                             "injury")))

    def n(role: str, injury: str):
        return F.count_if((F.col("role") == role) & (F.col("injury") == injury))

    return people.groupBy("accident_id").agg(
        n("driver", UNHURT).alias("driver_unhurt"), n("driver", SLIGHT).alias("driver_slight"),
        n("driver", SERIOUS).alias("driver_serious"), n("driver", FATAL).alias("driver_fatal"),
        n("passenger", SLIGHT).alias("passenger_slight"),
        n("passenger", SERIOUS).alias("passenger_serious"),
        n("passenger", FATAL).alias("passenger_fatal"))


def with_casualties(accidents: DataFrame, drivers: DataFrame, passengers: DataFrame) -> DataFrame:
    """``accidents`` with the seven counts (0 when nobody matches) and
    ``casualties``, the six injured counts (unhurt drivers left out)."""
    counts = people_by_accident(drivers, passengers)
    out = accidents.join(counts, "accident_id", "left")
    for c in COUNT_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    injured = sum((F.col(c) for c in COUNT_COLUMNS if c != "driver_unhurt"), F.lit(0))
    return out.withColumn("casualties", injured.cast("long"))


def harm_by_accident(drivers: DataFrame, passengers: DataFrame) -> DataFrame:
    """Per accident id: ``casualties`` (injured people) and ``fatal``."""
    people = drivers.select("accident_id", "injury").unionByName(
        passengers.select("accident_id", "injury"))
    return people.groupBy("accident_id").agg(
        F.count_if(F.col("injury").isin(*INJURED)).alias("casualties"),
        F.count_if(F.col("injury") == FATAL).alias("fatal"))
