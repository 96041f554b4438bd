"""Load every accident, weather and traffic-jam file of a folder into tables.

Files anywhere below the folder are matched to a table by name: a file belongs
to the known table whose name starts its file name (``accident_reports_2019.csv``)
or, failing that, the name of a folder it is in.  In a workbook, each sheet whose
name starts with a table name or is listed in ``SHEET_TABLES`` belongs to that
table; a first sheet of another name belongs to the table of its file name.  CSV columns are
matched to the table by header name, all files with the same header in one scan.
Workbooks are read as binary files and parsed one workbook per task
(``mapInPandas``), the values cast to the table's schema in Spark.  Each table is
created when missing and left alone when it exists; files that belong to no table
are reported.
"""

from __future__ import annotations

import csv
import os
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .sinks import save_table
from .workbook import sheet_names, sheet_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Declared schemas of the source tables, so no file is scanned to guess types.
SOURCE_SCHEMAS = {
    "accident_reports": ("accident_id bigint, occurred_raw string, nature string, parish string, "
                         "street string, latitude double, longitude double, road_type string, "
                         "layout_1 string, layout_2 string, layout_3 string, speed_limit int"),
    "accident_drivers": ("accident_id bigint, vehicle_no int, injury string, age double, "
                         "vehicle_category string"),
    "accident_passengers": "accident_id bigint, vehicle_no int, injury string, age double",
    "serious_crashes": ("case_id bigint, occurred_raw string, nature string, parish string, "
                        "street string, victims int"),
    "rescue_callouts": ("callout_id bigint, registered_raw string, category string, parish string, "
                        "address string, position string"),
    "weather_obs": ("obs_id bigint, station_code string, observed_at timestamp, temperature_c double, "
                    "precipitation_mm double, wind_kmh double, humidity_pct int"),
    "traffic_jams": ("jam_uuid string, pub_ts timestamp, street string, city string, level int, "
                     "speed_kmh double, length_m int, delay_s int, line string"),
}

# Sheets of the register's workbooks, by name in lower case.
SHEET_TABLES = {"veíc-cond": "accident_drivers", "passageiros": "accident_passengers"}

# Rows of a sheet that are passed on at once.
SHEET_ROWS = 10_000

FORMATS = {".csv": "csv", ".xlsx": "xlsx"}


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(path, path relative to ``folder``) of the files below ``folder`` on any
    Hadoop file system; hidden ones are left out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.getFileStatus(path).getPath().toString()
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        file = files.next().getPath().toString()
        found.append((file, file[len(root):].lstrip("/")))
    return sorted(f for f in found if not any(p.startswith(("_", ".")) for p in f[1].split("/")))


def table_of(path: str, tables=tuple(SOURCE_SCHEMAS)) -> str | None:
    """The known table a file belongs to: the longest table name that starts its
    file name, else the name of the nearest folder on its path that has one."""
    for name in reversed(path.lower().split("/")):
        matches = [t for t in tables if name.startswith(t)]
        if matches:
            return max(matches, key=len)
    return None


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to the schema; Excel serial dates become timestamps."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            serial = c.try_cast("double")
            as_serial = F.timestamp_micros(((serial - F.lit(25569.0)) * F.lit(86400e6)).cast("long"))
            cols.append(F.when(serial.isNotNull(), as_serial)
                        .otherwise(F.try_to_timestamp(c)).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def sheet_table(sheet: str, tables=tuple(SOURCE_SCHEMAS)) -> str | None:
    """The known table that a sheet's name stands for."""
    return table_of(sheet, tables) or SHEET_TABLES.get(sheet.casefold())


def workbook_sheets(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The names of every workbook's sheets, in order."""
    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"path": batch["path"],
                                "sheets": [sheet_names(bytes(c)) for c in batch["content"]]})

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return {r["path"]: list(r["sheets"]) for r in files.mapInPandas(
        names, "path string, sheets array<string>").orderBy("path").collect()}


def read_workbooks(spark: SparkSession, sheets: list[tuple[str, str]], schema: str) -> DataFrame:
    """Rows of the given ``(path, sheet name)`` pairs; the first row of each
    sheet is its header, matched to the schema by column name."""
    struct = StructType.fromDDL(schema)
    names = [f.name for f in struct.fields]
    text_schema = ", ".join(f"`{n}` string" for n in names)
    wanted: dict[str, list[str]] = {}
    for path, sheet in sheets:
        wanted.setdefault(path, []).append(sheet)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for sheet in wanted[path]:
                    rows = sheet_rows(bytes(content), sheet)
                    where = {h: i for i, h in enumerate(next(rows, [])) if h is not None}
                    while piece := list(islice(rows, SHEET_ROWS)):
                        out = [[r[where[n]] if n in where and where[n] < len(r) else None
                                for n in names] for r in piece]
                        yield pd.DataFrame(out, columns=names, dtype=object)

    files = spark.read.format("binaryFile").load(list(wanted)).select("path", "content")
    return _typed(files.mapInPandas(parse, text_schema), struct)


# An empty unquoted CSV field is NULL and a quoted "" is the empty string; the
# reader's null marker is set to text no field holds so the two stay apart.
CSV_NULL_MARKER = "\u0000"


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(c.strip().lower() for c in next(csv.reader([(line or "").lstrip("\ufeff")]), []))


def csv_headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """The column names of each CSV file, read for many files at a time."""
    with ThreadPoolExecutor(32) as pool:
        return dict(zip(paths, pool.map(lambda path: csv_header(spark, path), paths)))


def read_csvs(spark: SparkSession, paths: list[str], schema: str | StructType,
              multi_line: bool = False) -> DataFrame:
    """CSV files with a header, whose names say which column is which; a column
    that a file lacks is NULL there and unknown columns are left out.

    ``multi_line`` accepts line breaks inside quoted fields, but then a file can't
    be split over several tasks."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    types = {f.name.lower(): f for f in fields}
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in csv_headers(spark, paths).items():
        by_header.setdefault(header, []).append(path)
    parts = []
    for header, files in by_header.items():
        found = StructType([StructField(h, types[h].dataType) if h in types and h not in header[:i]
                            else StructField(f"_unknown_{i}", StringType())
                            for i, h in enumerate(header)] or [StructField("_unknown", StringType())])
        rows = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
                .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
                .schema(found).csv(files))
        parts.append(rows.select(*[
            (F.col(f.name) if f.name.lower() in header else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in fields]))
    return reduce(DataFrame.unionByName, parts)


def ingest_folder(spark: SparkSession, folder: str, out_dir: str,
                  schemas: dict[str, str] | None = None, multi_line: bool = False) -> DataFrame:
    """Load every CSV and workbook below ``folder`` into ``out_dir/<table>``,
    creating each table only if it is missing.  Returns one row per table (files
    read and rows found) and one per file that belongs to no table, named in
    ``skipped_file``."""
    schemas = schemas or SOURCE_SCHEMAS
    tables = tuple(schemas)
    csvs: dict[str, list[str]] = {}
    books: dict[str, str | None] = {}
    skipped = []
    for path, name in list_files(spark, folder):
        table = table_of(name, tables)
        fmt = FORMATS.get(os.path.splitext(name)[1].lower())
        if fmt == "xlsx":
            books[path] = table
        elif fmt == "csv" and table:
            csvs.setdefault(table, []).append(path)
        else:
            skipped.append(path)
    sheets: dict[str, list[tuple[str, str]]] = {}
    for path, names in (workbook_sheets(spark, list(books)) if books else {}).items():
        of = [sheet_table(name, tables) for name in names]
        of[:1] = [of[0] or books[path]]
        for table, name in zip(of, names):
            if table in schemas:
                sheets.setdefault(table, []).append((path, name))
        if not any(of):
            skipped.append(path)
    census = []
    for table in sorted(csvs.keys() | sheets.keys()):
        parts = []
        if table in csvs:
            parts.append(read_csvs(spark, csvs[table], schemas[table], multi_line))
        if table in sheets:
            parts.append(read_workbooks(spark, sheets[table], schemas[table]))
        save_table(reduce(DataFrame.unionByName, parts), f"{out_dir}/{table}", "ignore")
        files = len(csvs.get(table, [])) + len({path for path, _ in sheets.get(table, [])})
        census.append(spark.read.parquet(f"{out_dir}/{table}").agg(F.count(F.lit(1)).alias("cnt"))
                      .select(F.lit(table).alias("tbl_name"), F.lit(files).alias("files"), "cnt",
                              F.lit(None).cast("string").alias("skipped_file")))
    census.append(spark.createDataFrame([(None, 1, 0, path) for path in skipped],
                                        "tbl_name string, files int, cnt bigint, skipped_file string"))
    return reduce(DataFrame.unionByName, census)


def load_register(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the register's workbooks below ``folder``, whatever their file names:
    accidents from the first sheet of each, drivers and passengers from those
    named in ``SHEET_TABLES``.

    Each kind of sheet becomes the table ``out_dir/<table>``, created only if it
    is missing.  Returns the rows of all three, stacked, with their table's name
    in ``sheet``."""
    paths = [path for path, name in list_files(spark, folder) if name.lower().endswith(".xlsx")]
    sheets: dict[str, list[tuple[str, str]]] = {
        table: [] for table in (*SHEET_TABLES.values(), "accident_reports")}
    for path, names in (workbook_sheets(spark, paths) if paths else {}).items():
        for i, name in enumerate(names):
            table = SHEET_TABLES.get(name.casefold()) if i else "accident_reports"
            if table:
                sheets[table].append((path, name))
    parts = []
    for table, found in sheets.items():
        rows = (read_workbooks(spark, found, SOURCE_SCHEMAS[table]) if found
                else spark.createDataFrame([], SOURCE_SCHEMAS[table]))
        save_table(rows, f"{out_dir}/{table}", "ignore")
        parts.append(spark.read.parquet(f"{out_dir}/{table}").select(F.lit(table).alias("sheet"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
