"""Approximate reports against exact answers within their stated bounds."""

from __future__ import annotations

import math

import pytest

from roadrisk.plans import accidents as a
from roadrisk.plans import geofence as g
from roadrisk.plans import geofence_sql as q

from .conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_age_quantiles_within_rank_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ages = sorted(r[0] for r in duck(data_dir).sql(
        "SELECT age FROM accident_drivers WHERE age IS NOT NULL AND NOT isnan(age)").fetchall())
    got = a.driver_age_quantiles_approx(spark, data_dir).first()
    n = len(ages)
    assert got.n == n
    for p, value in ((0.25, got.q25), (0.5, got.q50), (0.75, got.q75)):
        target = math.ceil(p * n)
        first = ages.index(value) + 1
        last = n - ages[::-1].index(value)
        assert value in ages
        assert first - 0.01 * n <= target <= last + 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_busiest_cells(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = duck(data_dir).sql(q.CELL_PING_COUNTS_SQL).fetchall()
    total = sum(n for _, n in exact)
    exact.sort(key=lambda r: (-r[1], r[0]))
    got = [(r.cell, r.pings) for r in g.busiest_cells_approx(spark, data_dir).collect()]
    counts = dict(exact)
    assert len(got) == min(20, len(exact))
    for cell, n in got:
        assert abs(n - counts[cell]) <= 0.001 * total
    twentieth = exact[min(20, len(exact)) - 1][1]
    must = {c for c, n in exact if n > twentieth + 0.002 * total}
    assert must <= {c for c, _ in got}


def test_zone_dwell_quartiles(spark, sf001):
    con = duck(sf001)
    rows = con.sql(q.ZONE_VISITS_SQL).fetchall()
    zones = dict(con.sql(q.ZONE_TABLE_SQL).fetchall())
    by = {}
    for r in rows:
        by.setdefault(zones[r[2]], []).append(r[6])
    got = {r.cluster_id: r for r in g.zone_dwell_by_cluster(spark, sf001).collect()}
    assert got.keys() == by.keys()
    for cluster, dwell in by.items():
        closed = sorted(d for d in dwell if d is not None)
        r = got[cluster]
        assert (r.visits, r.open_visits) == (len(closed), len(dwell) - len(closed))
        for p, value in ((0.25, r.dwell_q25), (0.5, r.dwell_median), (0.75, r.dwell_q75)):
            if not closed:
                assert value is None
                continue
            target = math.ceil(p * len(closed))
            ranks = [i + 1 for i, d in enumerate(closed) if abs(d - value) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(closed) + 1
