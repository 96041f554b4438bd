"""Per-sensor zone transitions (ENTER / LEFT events).

A sensor's pings, in ``(seq, part)`` order, each carry a nullable ``zone``.  A
ping whose zone differs from the previous ping's (NULL before the first)
emits ``LEFT`` of the previous zone (ordinal 0) when that is not NULL, then
``ENTER`` of its own zone (ordinal 1) when that is not NULL.  The whole state
machine therefore reduces to comparing each ping with its predecessor, which
``sequences.neighbour`` finds without sending a hot sensor to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequences import BROADCAST_LIMIT, ROWS_PER_CHUNK, neighbour

EVENT_COLUMNS = ("sensor_id", "seq", "ordinal", "event_ts", "type", "zone_id")


def with_previous_zone(tagged: DataFrame, key: str = "sensor_id",
                       rows_per_chunk: int = ROWS_PER_CHUNK,
                       broadcast_limit: int = BROADCAST_LIMIT,
                       known_rows: int | None = None) -> DataFrame:
    """Add ``prev_zone`` (the zone of the key's previous ping, NULL before the
    first) and ``is_copy`` (the row repeats the previous record's
    ``(seq, part)``, as a redelivered record does)."""
    x = neighbour(tagged, key, ["seq", "part"], ["zone", "seq", "part"], -1,
                  rows_per_chunk=rows_per_chunk, broadcast_limit=broadcast_limit,
                  known_rows=known_rows)
    is_copy = F.coalesce((F.col("prev_seq") == F.col("seq"))
                         & (F.col("prev_part") == F.col("part")), F.lit(False))
    return x.withColumn("is_copy", is_copy).drop("prev_seq", "prev_part", "prev_exists")


def events_from_history(x: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Events from rows that carry ``zone`` and ``prev_zone``."""
    changed = x.where(~F.col("zone").eqNullSafe(F.col("prev_zone")))
    left = F.struct(F.lit(0).alias("ordinal"), F.lit("LEFT").alias("type"),
                    F.col("prev_zone").alias("zone_id"))
    enter = F.struct(F.lit(1).alias("ordinal"), F.lit("ENTER").alias("type"),
                     F.col("zone").alias("zone_id"))
    events = F.filter(F.array(left, enter), lambda e: e["zone_id"].isNotNull())
    return (changed.select(F.col(key).alias("sensor_id"), "seq", "event_ts",
                           F.inline(events))
            .select(*EVENT_COLUMNS))


def zone_transitions(tagged: DataFrame, key: str = "sensor_id",
                     rows_per_chunk: int = ROWS_PER_CHUNK,
                     broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """ENTER/LEFT events of every sensor.

    ``tagged`` has ``key, seq, part, event_ts, zone``.  Output columns:
    ``sensor_id, seq, ordinal, event_ts, type, zone_id``; ``(sensor_id, seq,
    ordinal)`` identifies an event.  Redelivered copies emit nothing extra.
    """
    x = with_previous_zone(tagged.select(key, "seq", "part", "event_ts", "zone"),
                           key, rows_per_chunk, broadcast_limit)
    return events_from_history(x, key)
