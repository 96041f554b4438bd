"""The geofence zone file: one ``cell,cluster_id`` text line per row.

A line is valid when it splits on ',' into at least two fields, the first is
non-empty and the second is an optional '-' followed by digits that fit a
32-bit integer.  No trimming: a space in the second field makes the line
invalid.  Fields after the second are ignored.  The first valid line for a
cell wins; repeated and later conflicting lines change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Zone tables above this many rows are joined with a shuffle instead of being
# broadcast to every task.
BROADCAST_ZONE_ROWS = 2_000_000


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Split each ``(line_no, line)`` into ``cell, cluster_id`` with a reason
    for invalid lines (NULL when the line is valid)."""
    fields = F.split(F.col("line"), ",", -1)
    first = F.get(fields, 0)
    second = F.get(fields, 1)
    cluster = F.when(second.rlike(r"^-?[0-9]+\z"), second.try_cast("int"))
    reason = (F.when(F.col("line").isNull(), "null line")
              .when(F.size(fields) < 2, "fewer than two fields")
              .when(first == "", "empty cell")
              .when(~second.rlike(r"^-?[0-9]+\z"), "cluster id is not an integer")
              .when(cluster.isNull(), "cluster id does not fit 32 bits"))
    return lines.select("line_no", "line", first.alias("cell"),
                        cluster.alias("cluster_id"), reason.alias("reason"))


def invalid_zone_lines(lines: DataFrame) -> DataFrame:
    """Lines that were skipped, with their line numbers and why."""
    return parse_zone_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_no", "line", "reason")


def zone_table(lines: DataFrame) -> DataFrame:
    """``cell, cluster_id``: one row per cell, from its lowest-numbered valid line.

    ``min_by`` is a partial aggregate, so the dedupe combines map-side.
    """
    return (parse_zone_lines(lines)
            .where(F.col("reason").isNull())
            .groupBy("cell")
            .agg(F.min_by("cluster_id", "line_no").alias("cluster_id")))


def zone_keys(zones: DataFrame, by: str = "cell") -> DataFrame:
    """Map each zone cell to the zone id events report: the cell itself, or its
    cluster as decimal text when a zone is a whole cluster."""
    if by == "cell":
        zone = F.col("cell")
    elif by == "cluster":
        zone = F.col("cluster_id").cast("string")
    else:
        raise ValueError(f"zones are keyed by 'cell' or 'cluster', not {by!r}")
    return zones.select("cell", "cluster_id", zone.alias("zone"))
