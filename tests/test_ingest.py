"""Folder ingest: columns by header name, sheets by name, subfolders, and files
that belong to no table.  All file contents are made up for the tests."""

from __future__ import annotations

import os
import tempfile
import zipfile

from roadrisk.sources.csvarchive import load_archive, load_untyped
from roadrisk.sources.ingest import SOURCE_SCHEMAS, ingest_folder, load_register

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def _write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _workbook(path: str, sheets: dict[str, list[list[str]]]) -> None:
    """A workbook with text cells only."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">' + "".join(
            f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            body = "".join("<row>" + "".join(
                f'<c r="{chr(65 + c)}{r + 1}" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in enumerate(row))
                + "</row>" for r, row in enumerate(rows))
            z.writestr(f"xl/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def test_headers_sheets_subfolders_and_unknown_files(spark):
    work = tempfile.mkdtemp(prefix="ingest-test-")
    inbox = f"{work}/inbox"
    _write(inbox, "accident_passengers_a.csv", "accident_id,vehicle_no,injury,age\n1,2,none,30\n")
    _write(inbox, "accident_passengers_b.csv", "age,note,injury,accident_id\n41.5,x,light,7\n")
    _write(inbox, "2020/accident_passengers/part-0.csv", "accident_id,vehicle_no,injury,age\n8,1,,9\n")
    _write(inbox, "notes.txt", "not a table")
    _write(inbox, "unknown.csv", "a,b\n1,2\n")
    _workbook(f"{inbox}/lists.xlsx", {
        "serious_crashes 2020": [["victims", "case_id"], ["3", "11"]],
        "accident_drivers": [["accident_id", "age"], ["5", "60"], ["6", "61"]],
        "remarks": [["text"], ["none"]]})
    _workbook(f"{inbox}/traffic_jams.xlsx", {"Sheet1": [["jam_uuid", "level"], ["j", "4"]]})
    # What an interrupted first write leaves behind: a folder without its success marker.
    _write(f"{work}/tables", "traffic_jams/part-0.parquet", "")

    result = ingest_folder(spark, inbox, f"{work}/tables").collect()
    assert {r.tbl_name: (r.files, r.cnt) for r in result if r.tbl_name} == {
        "accident_passengers": (3, 3), "serious_crashes": (1, 1), "accident_drivers": (1, 2),
        "traffic_jams": (1, 1)}
    assert sorted(os.path.basename(r.skipped_file) for r in result if r.skipped_file) == [
        "notes.txt", "unknown.csv"]
    people = spark.read.parquet(f"{work}/tables/accident_passengers").orderBy("accident_id").collect()
    assert [tuple(r) for r in people] == [(1, 2, "none", 30.0), (7, None, "light", 41.5), (8, 1, None, 9.0)]
    crash = spark.read.parquet(f"{work}/tables/serious_crashes").first()
    assert (crash.case_id, crash.victims, crash.street) == (11, 3, None)


def test_register_workbooks(spark):
    work = tempfile.mkdtemp(prefix="register-test-")
    os.makedirs(f"{work}/inbox/2019")
    _workbook(f"{work}/inbox/2019/a.xlsx", {
        "Acidentes": [["accident_id", "street"], ["12345678901234567", " 2020-01-01 "], ["2", "_x000D_x"]],
        "Veíc-Cond": [["age", "accident_id"], ["40.5", "2"]], "peões": [["accident_id"], ["9"]]})
    _workbook(f"{work}/inbox/b.xlsx", {"Sheet1": [["street", "accident_id"], ["", "3"]],
                                       "passageiros": [["accident_id", "injury"], ["3", "1"]]})
    for _ in range(2):  # the second run finds its tables and leaves them
        rows = load_register(spark, f"{work}/inbox", f"{work}/tables").collect()
        assert sorted((r.sheet, r.accident_id, r.street, r.age, r.injury) for r in rows) == [
            ("accident_drivers", 2, None, 40.5, None), ("accident_passengers", 3, None, None, "1"),
            ("accident_reports", 2, "\rx", None, None), ("accident_reports", 3, "", None, None),
            ("accident_reports", 12345678901234567, " 2020-01-01 ", None, None)]
    assert load_register(spark, f"{work}/inbox/2019", f"{work}/other").count() == 3
    # The general ingest knows these sheets as well, given the first one's table in the file name.
    os.rename(f"{work}/inbox/b.xlsx", f"{work}/inbox/accident_reports_b.xlsx")
    census = ingest_folder(spark, f"{work}/inbox", f"{work}/general").collect()
    assert {r.tbl_name: r.cnt for r in census} == {
        "accident_reports": 1, "accident_drivers": 1, "accident_passengers": 1}


def test_archive_reads_new_files_only(spark):
    work = tempfile.mkdtemp(prefix="archive-test-")
    inbox, table = f"{work}/inbox", f"{work}/jams"

    def load():
        report = load_archive(spark, inbox, table, SOURCE_SCHEMAS["traffic_jams"], ["jam_uuid", "pub_ts"])
        return {os.path.basename(r.path): r.reason for r in report.collect()}

    time = "2021-05-31T23:59:59.123456Z"
    _write(inbox, "2021/05/a.csv", f'jam_uuid,pub_ts,street,city\nj1,{time},"a ""b"",\n c",""\nj2,{time},,\n')
    _write(inbox, "2021/06/b.csv", f'city,street,pub_ts,jam_uuid\n"","a ""b"",\n c",{time},j1\n')
    _write(inbox, "2021/readme.txt", "made up")
    _write(inbox, "2021/07/empty.csv", "")
    _write(inbox, "2021/07/other.csv", "jam_uuid,level\nj9,1\n")
    assert load() == {"a.csv": None, "b.csv": None, "readme.txt": "not a CSV file", "empty.csv": "empty",
                      "other.csv": "no column pub_ts"}
    _write(inbox, "2021/07/c.csv", f"jam_uuid,pub_ts\nj2,{time}\nj3,{time}\nj3,{time}\n")
    assert load() == {"c.csv": None} and load() == {}
    rows = {r.jam_uuid: r for r in spark.read.parquet(table).collect()}
    assert spark.read.parquet(table).count() == 3 and rows["j1"].street == 'a "b",\n c'
    assert (rows["j1"].city, rows["j2"].city, rows["j1"].pub_ts.microsecond) == ("", None, 123456)


def test_types_fit_every_file(spark):
    work = tempfile.mkdtemp(prefix="untyped-test-")
    _write(work, "in/t/a.csv", 'n,d,when,text,none,big,blank,mixed\n1,2.5,2021-02-28 10:00:00.000001,"a,""b""\nc",,'
                               '9223372036854775807,"",1\n')
    _write(work, "in/t/b.csv", "d,n,when,text,big,blank,mixed,spaced\n-1e3,-7,2021-02-28 10:00:00,5,"
                               "9223372036854775808,,x, 1\nNaN,,,,,,,\n")
    _write(work, "in/t/deep/c.csv", "when,n\n2021-02-27 00:00:00,12\n")
    got = load_untyped(spark, f"{work}/in", f"{work}/out").collect()
    assert {r.column_name: (r.type, r.filled) for r in got} == {
        "n": ("BIGINT", 3), "d": ("DOUBLE", 3), "when": ("TIMESTAMP", 3), "text": ("STRING", 2),
        "none": ("STRING", 0), "big": ("DOUBLE", 2), "blank": ("STRING", 1), "mixed": ("STRING", 2),
        "spaced": ("STRING", 1)}
    table = spark.read.parquet(f"{work}/out/t")
    assert table.count() == 4 and dict(table.dtypes)["when"] == "timestamp"
