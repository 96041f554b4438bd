"""Zone transitions: hand-worked sequences, hot-sensor chunking, the
per-sensor streaming step, and the laws every event stream obeys."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadrisk.operators.sequences import neighbour, running_max_before
from roadrisk.operators.transitions import zone_transitions
from roadrisk.plans import geofence as g
from roadrisk.streaming.state import place_pings

T0 = dt.datetime(2022, 10, 3, 6, 0, 0)

# Zones A -> 1, B -> 1, C -> 2; X is outside.  One sensor visits, in order:
VISIT = ["X", "A", "A", "B", "X", "X", "B", "C"]
ZONES = {"A": "1", "B": "1", "C": "2"}


def _tagged(spark, sensors):
    rows = []
    for sensor, cells, by in sensors:
        for i, cell in enumerate(cells):
            zone = cell if cell in ZONES and by == "cell" else ZONES.get(cell)
            rows.append((sensor, 100 + i, 0, T0 + dt.timedelta(seconds=i), zone))
    return spark.createDataFrame(rows, "sensor_id string, seq long, part int, event_ts timestamp, zone string")


def _events(df):
    return [(r.sensor_id, r.seq - 100, r.type, r.zone_id)
            for r in df.orderBy("sensor_id", "seq", "ordinal").collect()]


def test_by_cell(spark):
    ev = _events(zone_transitions(_tagged(spark, [("s", VISIT, "cell")])))
    assert ev == [("s", 1, "ENTER", "A"), ("s", 3, "LEFT", "A"), ("s", 3, "ENTER", "B"),
                  ("s", 4, "LEFT", "B"), ("s", 6, "ENTER", "B"), ("s", 7, "LEFT", "B"),
                  ("s", 7, "ENTER", "C")]


def test_by_cluster(spark):
    ev = _events(zone_transitions(_tagged(spark, [("s", VISIT, "cluster")])))
    assert ev == [("s", 1, "ENTER", "1"), ("s", 4, "LEFT", "1"), ("s", 6, "ENTER", "1"),
                  ("s", 7, "LEFT", "1"), ("s", 7, "ENTER", "2")]


def test_first_ping_inside_and_interleaved_sensors(spark):
    ev = _events(zone_transitions(_tagged(spark, [("a", ["A", "X"], "cell"), ("b", ["C", "C", "A"], "cell")])))
    assert ev == [("a", 0, "ENTER", "A"), ("a", 1, "LEFT", "A"),
                  ("b", 0, "ENTER", "C"), ("b", 2, "LEFT", "C"), ("b", 2, "ENTER", "A")]


def test_no_zones_no_events(spark):
    assert zone_transitions(_tagged(spark, [("s", ["X", "Y"], "cell")])).count() == 0


def test_hot_sensor_chunks_give_the_same_events(spark, sf001):
    whole = g.geofence_events(spark, sf001)
    chunked = g.geofence_events(spark, sf001, rows_per_chunk=50)
    assert whole.count() == chunked.count()
    assert chunked.exceptAll(whole).count() == 0


def test_neighbour_across_chunks(spark):
    rows = [("k", i, i * 10) for i in range(200)] + [("j", i, -i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    prev = neighbour(df, "k", ["o"], ["v"], -1, rows_per_chunk=7)
    nxt = neighbour(df, "k", ["o"], ["v"], +1, rows_per_chunk=7)
    got_prev = {(r.k, r.o): r.prev_v for r in prev.collect()}
    got_next = {(r.k, r.o): r.next_v for r in nxt.collect()}
    for k, o, _ in rows:
        step = 10 if k == "k" else -1
        assert got_prev[(k, o)] == (None if o == 0 else (o - 1) * step)
        last = 199 if k == "k" else 2
        assert got_next[(k, o)] == (None if o == last else (o + 1) * step)


def test_running_max_across_chunks(spark):
    vals = [5, 3, 9, 1, 9, 12, 0, 4, 15, 2, 2, 20, 1]
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(vals)], "k string, o long, v long")
    out = {r.o: r.m for r in running_max_before(df, "k", ["o"], "v", "m", rows_per_chunk=3).collect()}
    for i in range(len(vals)):
        assert out[i] == (max(vals[:i]) if i else None)


@given(st.lists(st.tuples(st.integers(0, 12), st.sampled_from([None, "a", "b"])), max_size=25,
                unique_by=lambda ping: ping[0]),
       st.integers(1, 5), st.integers(1, 30))
def test_late_pings_find_their_place(pings, size, keep):
    """Whatever the arrival order, the zone before each ping ends up right, but
    for pings older than all kept ones, which are marked."""
    arrived = [(seq, 0, seq, zone) for seq, zone in pings]
    kept, full, before, old = [], False, {}, set()
    for first in range(0, len(arrived), size):
        batch = arrived[first:first + size]
        rows, merged = place_pings(batch + arrived[:first][-2:], kept, full)  # with redelivered copies
        for seq, _, _, _, prev_zone, known, then, is_old in rows:
            assert known == (seq in before) or is_old
            if is_old:
                old.add(seq)
            else:
                assert not known or before[seq] == then
                before[seq] = prev_zone
        kept, full = merged[-keep:], full or len(merged) > keep
    if not old:
        ordered = sorted(arrived)
        assert before == {p[0]: q[3] if q else None for p, q in zip(ordered, [None, *ordered])}
    assert kept == sorted(arrived)[-keep:]
    assert keep < len(arrived) or not old


def test_event_laws(spark, sf001):
    ev = g.geofence_events(spark, sf001).orderBy("sensor_id", "seq", "ordinal").collect()
    inside = {}
    for e in ev:
        if e.type == "ENTER":
            assert e.sensor_id not in inside
            inside[e.sensor_id] = e.zone_id
        else:
            assert inside.pop(e.sensor_id) == e.zone_id
    state = g.sensors_inside_by_zone(spark, sf001).agg(F.sum("sensors")).first()[0]
    assert state == len(inside)


def test_chunked_audit_and_visits_match_sql(spark, odd):
    from roadrisk.plans import geofence_sql as q

    from .compare import assert_same_rows
    from .conftest import duck
    con = duck(odd)
    assert_same_rows(g.ping_intake_audit(spark, odd, rows_per_chunk=40), con.sql(q.PING_INTAKE_AUDIT_SQL))
    assert_same_rows(g.zone_visits(spark, odd, rows_per_chunk=40), con.sql(q.ZONE_VISITS_SQL))
    assert_same_rows(g.geofence_events(spark, odd, rows_per_chunk=40), con.sql(q.GEOFENCE_EVENTS_SQL))


@pytest.mark.parametrize("rows_per_chunk", [3, 1_000])
def test_nearest_matching_row_before(spark, rows_per_chunk):
    rows = [("a", i, i % 7 in (0, 3)) for i in range(40)] + [("b", 1, False), ("b", 2, True)]
    df = spark.createDataFrame(rows, "k string, n int, m boolean")
    got = neighbour(df, "k", ["n"], ["n"], rows_per_chunk=rows_per_chunk, matching="m").collect()
    assert len(got) == len(rows)
    for r in got:
        before = [n for k, n, m in rows if k == r.k and n < r.n and m]
        assert (r.prev_matching and r.prev_matching.n) == (max(before) if before else None)
