"""Plan shape and hand-worked cases: the zone join is a broadcast, report
plans stay in the JVM, casualties need one join, and a small made-up register
gives the severity table worked out by hand."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadrisk.plans import accidents as a
from roadrisk.plans import geofence as g
from roadrisk.plans import severity as s


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_join_is_broadcast(spark, sf001):
    plan = _plan(g.tagged_pings(spark, sf001, stage=False))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [a.top_parishes, a.top_streets, a.accidents_by_half_hour,
                                 a.road_type_share, s.severity_report, s.accident_casualties,
                                 g.geofence_events])
def test_no_python_in_report_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_casualties_need_one_join(spark, sf001):
    plan = s.accident_casualties(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 2


def _write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


def test_severity_worked_by_hand(spark):
    folder = tempfile.mkdtemp(prefix="severity-case-")
    reports = pa.schema([("accident_id", pa.int64()), ("parish", pa.string()), ("street", pa.string())])
    people = pa.schema([("accident_id", pa.int64()), ("injury", pa.string())])
    _write(folder, "accident_reports", [
        {"accident_id": 1, "parish": "P", "street": "S"}, {"accident_id": 2, "parish": "P", "street": "S"},
        {"accident_id": 3, "parish": "P", "street": "T"}, {"accident_id": 4, "parish": "P", "street": None}],
        reports)
    _write(folder, "accident_drivers", [
        {"accident_id": 1, "injury": "Ileso"}, {"accident_id": 1, "injury": "Ferido leve"},
        {"accident_id": 2, "injury": "Ferido grave"}, {"accident_id": 4, "injury": "Morto"}], people)
    _write(folder, "accident_passengers", [
        {"accident_id": 1, "injury": "Ferido leve"}, {"accident_id": 1, "injury": "Morto"},
        {"accident_id": 1, "injury": "Ileso"}], people)
    got = {(r.parish, r.street): tuple(r)[2:] for r in s.street_severity(spark, folder).collect()}
    assert got == {("P", "S"): (1, 2, 1, 1, 4, 116, 46), ("P", "T"): (0, 0, 0, 0, 0, 0, 0)}
