"""Geofence jobs against the DuckDB statements, on the sf0.01 tables and on
the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from functools import partial

import pytest

from roadrisk.plans import geofence as g
from roadrisk.plans import geofence_sql as q

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    (g.zone_table, q.ZONE_TABLE_SQL),
    (g.ping_decode, q.PING_DECODE_SQL),
    (g.ping_cells, q.PING_CELLS_SQL),
    (g.ping_zone_tags, q.PING_ZONE_TAGS_SQL),
    (g.geofence_events, q.GEOFENCE_EVENTS_SQL),
    (g.geofence_events_by_cluster, q.GEOFENCE_EVENTS_BY_CLUSTER_SQL),
    (g.geofence_event_json, q.GEOFENCE_EVENT_JSON_SQL),
    (g.geofence_event_lines, q.GEOFENCE_EVENT_LINES_SQL),
    (g.sensor_zone_state, q.SENSOR_ZONE_STATE_SQL),
    (g.sensors_inside_by_zone, q.SENSORS_INSIDE_BY_ZONE_SQL),
    (g.sensor_activity, q.SENSOR_ACTIVITY_SQL),
    (g.zone_event_counts, q.ZONE_EVENT_COUNTS_SQL),
    (g.zone_hops, q.ZONE_HOPS_SQL),
    (g.zone_visits, q.ZONE_VISITS_SQL),
    (g.zone_peak_occupancy, q.ZONE_PEAK_OCCUPANCY_SQL),
    (partial(g.zone_peak_occupancy, rows_per_chunk=40), q.ZONE_PEAK_OCCUPANCY_SQL),
    (g.distinct_zone_visitors_approx, q.DISTINCT_ZONE_VISITORS_EXACT_SQL),
    (g.ping_intake_audit, q.PING_INTAKE_AUDIT_SQL),
    (g.traffic_totals, q.TRAFFIC_TOTALS_SQL),
    (g.traffic_rates, q.TRAFFIC_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "__name__", "in_chunks") for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir).sql(sql))
