"""Archives of CSV files: overlapping exports of one table, and exports without types.

``load_archive`` keeps one table up to date from a growing folder of exports.  A
list of the files it has read lies next to the table, so a later run opens new
files only.  ``load_untyped`` finds each column's type from all of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .ingest import csv_headers, list_files, read_csvs
from .sinks import path_exists, save_table

FILE_SCHEMA = "path string, rows_from boolean, reason string"


def _loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that earlier runs have read or skipped (``FILE_SCHEMA``)."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return spark.createDataFrame([], FILE_SCHEMA)
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def load_archive(spark: SparkSession, folder: str, table_path: str, schema: str,
                 key: list[str]) -> DataFrame:
    """Load every new CSV file at any depth below ``folder`` into the table at
    ``table_path`` (created if missing), one row per ``key`` however many files
    hold it.  Columns are matched by header name.

    Returns the files of this run (``path``, ``rows_from``, ``reason``): those
    that are no CSV files, are empty or lack a key column are skipped with the
    reason.  A run that failed half-way is made good by the next: rows already
    stored are not added again."""
    ledger = f"{table_path.rstrip('/')}_files"
    known = {r["path"] for r in _loaded_files(spark, ledger).select("path").collect()}
    new = [path for path, _ in list_files(spark, folder) if path not in known]
    headers = csv_headers(spark, [p for p in new if p.lower().endswith(".csv")])

    def reason(path: str) -> str | None:
        if path not in headers:
            return "not a CSV file"
        if not headers[path]:
            return "empty"
        missing = [k for k in key if k.lower() not in headers[path]]
        return f"no column {', '.join(missing)}" if missing else None

    files = [(path, why is None, why) for path, why in ((p, reason(p)) for p in new)]
    good = [path for path, usable, _ in files if usable]
    rows = (read_csvs(spark, good, schema, multi_line=True) if good
            else spark.createDataFrame([], schema)).dropDuplicates(key)
    if path_exists(spark, f"{table_path}/_SUCCESS"):
        stored = spark.read.parquet(table_path).select(*[F.col(k).alias(f"_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
        if good:
            rows.join(stored, same, "left_anti").write.mode("append").parquet(table_path)
    else:
        save_table(rows, table_path)
    report = spark.createDataFrame(files, FILE_SCHEMA)
    if files:
        report.coalesce(1).write.mode("append").parquet(ledger)
    return report


# ---------------------------------------------------------------- files without types

WHOLE = r"^-?[0-9]+\z"
DECIMAL = r"^(-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|NaN|-?Infinity)\z"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def typed_readings(text: Column) -> dict[str, Column]:
    """A text value read as each type, narrowest first; NULL where it does not fit."""
    return {"BIGINT": F.when(text.rlike(WHOLE), text.try_cast("bigint")),
            "DOUBLE": F.when(text.rlike(DECIMAL), text.try_cast("double")),
            "TIMESTAMP": F.when(text.rlike(MOMENT),
                                F.concat(text, F.lit("+00:00")).try_cast("timestamp")),
            "STRING": text}


def column_types(rows: DataFrame) -> dict[str, tuple[str, int]]:
    """The narrowest type that fits all values of each text column, and how many
    values it has; one pass over the rows."""
    found = rows.agg(*[F.count(reading).alias(f"{i}_{kind}") for i, c in enumerate(rows.columns)
                       for kind, reading in typed_readings(F.col(f"`{c}`")).items()]).first()
    out = {}
    for i, c in enumerate(rows.columns):
        filled = found[f"{i}_STRING"]
        fits = [k for k in typed_readings(F.lit("")) if found[f"{i}_{k}"] == filled]
        out[c] = (fits[0] if filled else "STRING", filled)
    return out


def load_untyped(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the CSV files below each subfolder of ``folder`` into a table named
    after it, unless the table exists, with the narrowest type for each column
    that fits every file (``BIGINT``, ``DOUBLE``, ``TIMESTAMP`` in UTC, else
    ``STRING``).

    Returns ``tbl_name, column_name, type, filled``.  Columns are matched by
    header name; a column that a file lacks is NULL there."""
    tables: dict[str, list[str]] = {}
    for path, name in list_files(spark, folder):
        if "/" in name and name.lower().endswith(".csv"):
            tables.setdefault(name.split("/")[0], []).append(path)
    report = []
    for table, paths in tables.items():
        names = dict.fromkeys(c for header in csv_headers(spark, paths).values() for c in header)
        rows = read_csvs(spark, paths, StructType([StructField(c, StringType()) for c in names]),
                         multi_line=True)
        types = column_types(rows)
        save_table(rows.select(*[typed_readings(F.col(f"`{c}`"))[kind].alias(c)
                                 for c, (kind, _) in types.items()]), f"{out_dir}/{table}", "ignore")
        report += [(table, c, kind, filled) for c, (kind, filled) in types.items()]
    return spark.createDataFrame(report, "tbl_name string, column_name string, type string, filled bigint")
