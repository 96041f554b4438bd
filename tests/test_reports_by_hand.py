"""Reports over small tables made up for the test, with worked-out results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadrisk.functions.jsontext import single_quoted_field
from roadrisk.functions.times import parse_datetime
from roadrisk.plans import accidents, model, severity
from roadrisk.sources.pings import decode_pings
from roadrisk.sources.zones import zone_table

LAYOUTS = ("straight", "level")
PAVED, NONE = "Berma pavimentada", "Sem berma ou impraticável"


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="roadrisk-hand-")
    report = ("accident_id long, occurred_raw string, nature string, parish string, street string, "
              "latitude double, longitude double, road_type string, layout_1 string, "
              "layout_2 string, layout_3 string, speed_limit int")
    rest = (None, None, "road", *LAYOUTS)
    rows = [(1, "2020:01:02 03:04:05", "hit", "P", " Eng.º Sá, 5", *rest, PAVED, 50),
            (1, "2020:01:02 03:04:05", "hit", "P", " Eng.º Sá, 5", *rest, PAVED, 50),
            (2, "2020:1:2 3:40:5", "hit", "P", "Prof. Luz - km 3", *rest, PAVED, 50),
            (3, "2020:01:02 03:04:05\n", None, None, "Eng.º Sá%x", *rest, NONE, 50),
            (4, None, "run", "Q", None, *rest, NONE, 50)]
    rows += [(10 + i, None, "run", "R", "S", *rest, PAVED, None) for i in range(8)]
    people = "accident_id long, vehicle_no int, injury string, age double"
    made = {
        "accident_reports": (rows, report),
        "accident_drivers": ([(1, 1, "Morto", 40.0, "car"), (1, 2, "Ileso", 50.0, "car"),
                              (2, 1, "ferido leve", 30.0, "car"), (2, 2, "Ferido leve", 30.0, "car"),
                              (99, 1, "Morto", 30.0, "car")], people + ", vehicle_category string"),
        "accident_passengers": ([(1, 1, "Ferido grave", 9.0), (1, 1, "Ferido grave", 9.0),
                                 (4, 1, "Morto", 9.0)], people),
        "serious_crashes": ([], "case_id long, occurred_raw string, victims int, nature string, "
                                "parish string, street string"),
        "rescue_callouts": ([], "callout_id long, registered_raw string, category string, "
                                "parish string, address string, position string"),
    }
    for name, (data, schema) in made.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_street_severity(spark, tables):
    # Accident 1 is listed twice, so its people count twice; accident 99 has no report.
    got = {(r.parish, r.street): (r.unhurt, r.slight, r.serious, r.fatal, r.casualties, r.severity,
                                  r.severity_soft)
           for r in severity.street_severity(spark, tables).collect()}
    assert got[("P", " Eng.º Sá, 5")] == (2, 0, 4, 2, 6, 240, 100)
    assert got[("P", "Prof. Luz - km 3")] == (0, 1, 0, 0, 1, 3, 3)
    assert got[(None, "Eng.º Sá%x")] == (0, 0, 0, 0, 0, 0, 0)
    assert ("Q", None) not in got


def test_street_reports(spark, tables):
    assert [tuple(r) for r in accidents.top_streets(spark, tables).collect()] == [
        ("S", 8), ("Engenheiro Sá", 3), ("Professor Luz", 1)]
    assert [tuple(r) for r in accidents.top_parishes(spark, tables).collect()] == [
        ("R", 8), ("P", 3), ("Q", 1), (None, 1)]
    assert [tuple(r) for r in severity.fatal_streets(spark, tables).collect()] == [
        ("P", " Eng.º Sá, 5", 2)]


def test_shoulder_layouts_need_more_than_ten(spark, tables):
    # 11 accidents beside a paved shoulder, 2 without one.
    assert [tuple(r) for r in accidents.shoulder_layouts(spark, tables).collect()] == [
        (*LAYOUTS, PAVED, 11)]


def test_accidents_by_hour(spark, tables):
    # The time that ends in a line feed does not count.
    assert [tuple(r) for r in accidents.accidents_by_hour(spark, tables).collect()] == [(3, 3)]
    assert [tuple(r) for r in accidents.accidents_by_half_hour(spark, tables).collect()] == [
        ("03:00:00", 2), ("03:30:00", 1)]


def test_harm_factors(spark, tables):
    got = {(r.factor, r.value): r for r in model.accident_harm_factors(spark, tables).collect()}
    assert (got[("nature", "hit")].accidents, got[("nature", "hit")].harmful) == (3, 3)
    assert (got[("nature", None)].accidents, got[("nature", None)].harmful) == (1, 0)
    assert got[("nature", "hit")].odds_ratio > 1 > got[("speed_limit", None)].odds_ratio


def test_only_whole_values_are_read(spark):
    good = '{"sensorId":"1","latitude":1.0,"longitude":2.0}'
    bad = [good + " trailing", good + '{"a":1}', good.replace('"', "'"), good + "," + good]
    nested = good[:-1] + ',"more":{"a":{}}}'
    df = spark.createDataFrame([(p,) for p in [good, nested, *bad]], "payload string")
    assert [r.valid for r in decode_pings(df).collect()] == [True, True] + [False] * len(bad)

    places = ["{'coordinates': [-8.4, 40.1]}", "{'coordinates': [-8.4, 40.1]} x"]
    read = spark.createDataFrame([(p,) for p in places], "t string").select(
        single_quoted_field(F.col("t"), "coordinates").isNotNull().alias("ok")).collect()
    assert [r.ok for r in read] == [True, False]

    lines = spark.createDataFrame([(1, "A,2\r"), (2, "B,2\n"), (3, "C,-2")], "line_no long, line string")
    assert [r.cell for r in zone_table(lines).collect()] == ["C"]
    times = spark.createDataFrame([("2020:1:2 3:4:5\n",), ("2020:1:2 3:4:5",)], "t string")
    assert [r.t is None for r in times.select(parse_datetime(F.col("t")).alias("t")).collect()] == [
        True, False]
