"""The nearest row in time, before or after, within the same place or other key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequences import ROWS_PER_CHUNK, running_max_before


def nearest_in_time(line: DataFrame, key: str, at: str, target: str,
                    rows_per_chunk: int = ROWS_PER_CHUNK,
                    known_rows: int | None = None) -> DataFrame:
    """For each row of ``line`` without a ``target``, the row with one that has
    the same ``key`` and the nearest ``at`` (both integers); ties go to the
    smaller target.  Adds ``nearest``, a struct of ``apart`` and ``target``.

    One pass looks back in time and one ahead, each carrying the last target
    along, so a row never meets all rows of its key.  A key with very many rows
    is cut into chunks (``sequences``)."""
    found, columns = [], line.columns
    for name, sign in (("_earlier", 1), ("_later", -1)):
        line = (line.withColumn("_at", F.lit(sign) * F.col(at))
                .withColumn("_asks", F.col(target).isNull())
                .withColumn("_mark", F.when(~F.col("_asks"), F.struct(
                    F.col("_at").alias("at"), (-F.col(target)).alias("target")))))
        line = running_max_before(line, key, ["_at", "_asks"], "_mark", name, chunk_by="_at",
                                  rows_per_chunk=rows_per_chunk, known_rows=known_rows)
        found.append(F.when(F.col(name).isNotNull(), F.struct(
            (F.lit(sign) * F.col(at) - F.col(f"{name}.at")).alias("apart"),
            (-F.col(f"{name}.target")).alias("target"))))
    return line.where(F.col(target).isNull()).select(
        *columns, F.array_min(F.array(*found)).alias("nearest"))
