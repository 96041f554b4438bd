"""Random ping sequences: the chunked Spark transitions equal a plain loop,
for any chunk size, with redelivered copies mixed in."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadrisk.operators.transitions import zone_transitions

T0 = dt.datetime(2022, 10, 3, 6, 0, 0)

sequences = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]),
              st.sampled_from([None, None, "z1", "z2", "z3"]),
              st.booleans()),
    min_size=1, max_size=120)


def _loop(rows):
    """Per sensor, in (seq, part) order, compare each ping with the one before."""
    out, last = [], {}
    for sensor, seq, _, zone in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if sensor in last and last[sensor][0] == seq:
            continue
        prev = last.get(sensor, (None, None))[1]
        if zone != prev:
            if prev is not None:
                out.append((sensor, seq, 0, "LEFT", prev))
            if zone is not None:
                out.append((sensor, seq, 1, "ENTER", zone))
        last[sensor] = (seq, zone)
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=sequences, rows_per_chunk=st.sampled_from([1, 2, 5, 1000]))
def test_chunked_transitions_equal_a_loop(spark, seq, rows_per_chunk):
    rows = []
    for i, (sensor, zone, copy) in enumerate(seq):
        rows.append((sensor, 10 * i, 0, zone))
        if copy:
            rows.append((sensor, 10 * i, 0, zone))
    df = spark.createDataFrame(
        [(s, q, p, T0 + dt.timedelta(seconds=q), z) for s, q, p, z in rows],
        "sensor_id string, seq long, part int, event_ts timestamp, zone string")
    got = sorted((r.sensor_id, r.seq, r.ordinal, r.type, r.zone_id)
                 for r in zone_transitions(df, rows_per_chunk=rows_per_chunk).collect())
    assert got == _loop(rows)
