"""Scalar functions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadrisk.functions.labels import pct_label
from roadrisk.functions.sql import register_sql_functions
from roadrisk.functions.text import clean_street, repair_latin1_utf8
from roadrisk.functions.times import parse_datetime
from roadrisk.sources.feeds import callout_position
from roadrisk.sources.zones import parse_zone_lines, zone_table

REPAIR = [("SÃ£o", "São"), ("abc", "abc"), ("", ""), (None, None), ("São", None), ("€", None),
          ("ColisÃ£o", "Colisão"), ("Ã", None)]
CLEAN = [("Rua Prof. Alfa, 12", "Rua Professor Alfa"), (" Rua Eng.º Beta % Rua Gama", "Rua Engenheiro Beta"),
         ("Eixo Norte-Sul", "Eixo Norte"), ("-sem nome", ""), ("Rua Profeta", "Rua Profeta"),
         (" Rua X ", "Rua X"), ("RUA PROF. Y", "RUA PROF. Y"), (None, None), ("", "")]


def _one(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_repair(spark):
    assert _one(spark, [a for a, _ in REPAIR], repair_latin1_utf8) == [b for _, b in REPAIR]


def test_clean_street(spark):
    assert _one(spark, [a for a, _ in CLEAN], clean_street) == [b for _, b in CLEAN]


def test_sql_functions_match_columns(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(a,) for a, _ in REPAIR + CLEAN], "v string")
    rows = df.select(F.expr("repair_latin1_utf8(v)"), repair_latin1_utf8(F.col("v")),
                     F.expr("clean_street(v)"), clean_street(F.col("v"))).collect()
    for r in rows:
        assert r[0] == r[1] and r[2] == r[3]


@pytest.mark.parametrize("text,sep,want", [
    ("2020:3:4 5:6:7", ":", dt.datetime(2020, 3, 4, 5, 6, 7)),
    ("2020:03:04 05:06:07", ":", dt.datetime(2020, 3, 4, 5, 6, 7)),
    ("2020-12-31 23:59:59", "-", dt.datetime(2020, 12, 31, 23, 59, 59)),
    ("2021:2:29 10:00:00", ":", None), ("2020:1:1 24:00:00", ":", None),
    ("2020:1:1 10:00:60", ":", None), ("31/12/2020 10:00", ":", None), ("", ":", None),
    (None, ":", None), ("2020-1-1 1:2:3", ":", None), ("20:1:1 1:2:3", ":", None)])
def test_parse_datetime(spark, text, sep, want):
    assert _one(spark, [text], lambda c: parse_datetime(c, sep)) == [want]


@pytest.mark.parametrize("n,total,want", [(1, 2, "50.0%"), (1, 2768, "0.036%"), (2768, 2768, "100.0%"),
                                          (1, 3, "33.333%"), (2, 3, "66.667%"), (1, 8, "12.5%"),
                                          (1, 200000, "0.001%"), (1, 2000000, "0.0%"), (0, 5, "0.0%")])
def test_pct_label(spark, n, total, want):
    df = spark.createDataFrame([(n, total)], "n long, t long")
    assert df.select(pct_label(F.col("n"), F.col("t"))).first()[0] == want


def test_callout_positions(spark):
    texts = ["{'type': 'Point', 'coordinates': [-8.4, 40.1]}", "{'coordinates': [-8, 40], 'type': 'Point'}",
             "None", None, "{'coordinates': []}", "{'coordinates': [-8.4", "{'coordinates': ['-8.4', '40.1']}",
             "{'coordinates': [-8.4]}", "{'type': 'Point'}"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    lon, lat = callout_position(F.col("p"))
    got = [(r[0], r[1]) for r in df.select(lon, lat).collect()]
    assert got == [(-8.4, 40.1), (-8.0, 40.0), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (-8.4, None), (None, None)]


def test_zone_lines(spark):
    # Made-up zone file lines: repeats, conflicts, extra fields, malformed lines.
    lines = ["A,2", "A,2", "A,1", "B,-1,extra", "", "cell,cluster_id", "C, 3", "D,x7", "E",
             ",4", "F,99999999999", "# comment", "G,007"]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")
    assert sorted(map(tuple, zone_table(df).collect())) == [("A", 2), ("B", -1), ("G", 7)]
    bad = {r.line_no for r in parse_zone_lines(df).where(F.col("reason").isNotNull()).collect()}
    assert bad == {5, 6, 7, 8, 9, 10, 11, 12}


def test_repair_can_keep_text_it_cannot_repair(spark):
    got = _one(spark, [a for a, _ in REPAIR], lambda c: repair_latin1_utf8(c, "keep"))
    assert got == [b if b is not None else a for a, b in REPAIR]


def test_ping_payload_shapes(spark):
    from roadrisk.sources.pings import decode_pings
    # Made-up payloads: leading white space, quoted numbers, wrong types, junk.
    payloads = ['\n {"sensorId": "7", "latitude": 40.1, "longitude": -8.4}',
                '{"sensorId":"7","latitude":"40.1","longitude":"-8.4"}',
                '{"sensorId":7,"latitude":40.1,"longitude":-8.4}',
                '{"sensorId":"","latitude":40.1,"longitude":-8.4}',
                '{"sensorId":"7","latitude":true,"longitude":-8.4}',
                '{"sensorId":"7","latitude":91,"longitude":-8.4}',
                '{"sensorId":"7","latitude":0,"longitude":0,"extra":{"a":[1,2]}}',
                '{"sensorId":"7","latitude":40.1', '', '[1,2]', None]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = [(r.sensor_id, r.latitude, r.longitude, r.valid) for r in decode_pings(df).collect()]
    assert got == [("7", 40.1, -8.4, True), ("7", 40.1, -8.4, True), (None, 40.1, -8.4, False),
                   ("", 40.1, -8.4, False), ("7", None, -8.4, False), ("7", 91.0, -8.4, False),
                   ("7", 0.0, 0.0, True), (None, None, None, False), (None, None, None, False),
                   (None, None, None, False), (None, None, None, False)]


def test_plain_payloads_equal_their_general_form(spark):
    from roadrisk.sources.pings import decode_pings
    # Made-up payloads; a further field takes each of them out of the plain form.
    places = [("1.5", "-2.25"), ("-0.0", "179.999999999999"), ("91.5", "2.5"), ("01.5", "2.5"), ("40.20", "-8.0")]
    plain = [f'{{{s}"sensorId"{s}:{s}"{name}",{s}"latitude"{s}:{s}{lat},"longitude"{s}:{lon}{s}}}{s}'
             for lat, lon in places for name in ("7", "a, :} b", "") for s in ("", " ", "\n\t ")]
    general = [p.replace('"longitude"', '"x":1,"longitude"') for p in plain]
    a, b = [[tuple(r)[1:] for r in decode_pings(spark.createDataFrame([(p,) for p in ps], "payload string")).collect()]
            for ps in (plain, general)]
    assert a == b and sum(r[-1] for r in a) == 18
