"""The command-line runner finds the jobs and writes a result."""

from __future__ import annotations

import os
import tempfile

from roadrisk.__main__ import jobs


def test_jobs_are_discovered():
    names = jobs()
    for job in ("geofence.geofence_events", "accidents.top_parishes", "severity.severity_report",
                "streams.geofence_stream_job", "hotspots.hotspot_cells", "weather.accident_weather"):
        assert job in names


def test_run_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    result = jobs()["accidents.top_parishes"](spark, sf0001)
    result.write.mode("errorifexists").parquet(out)
    assert spark.read.parquet(out).count() == result.count()
