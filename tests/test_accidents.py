"""Accident and severity jobs against the DuckDB statements."""

from __future__ import annotations

import pytest

from roadrisk.plans import accidents as a
from roadrisk.plans import severity as s


def test_rankings_read_the_kept_table(spark, sf001):
    s.street_severity_job(spark, sf001)
    plan = s.severity_report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "InMemoryRelation" in plan
