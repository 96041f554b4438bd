"""Incremental runs give every event once, also after a run that stopped
before it was committed."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from roadrisk.plans import geofence_sql as q
from roadrisk.plans.resume import committed_events, resume_geofence
from roadrisk.sources.tables import read_table
from roadrisk.sources.zones import zone_table

from .compare import assert_same_rows
from .conftest import duck


def test_run_stopped_before_its_commit_is_repeated(spark, sf0001):
    state_dir = tempfile.mkdtemp(prefix="resume-")
    records = read_table(spark, sf0001, "sensor_pings")
    zones = zone_table(read_table(spark, sf0001, "zone_lines"))
    cut = records.agg(F.avg("log_offset").cast("long")).first()[0]
    resume_geofence(spark, records.where(F.col("log_offset") < cut), zones, state_dir)
    before = set(os.listdir(state_dir))
    resume_geofence(spark, records, zones, state_dir)
    (stopped,) = set(os.listdir(state_dir)) - before
    # As if the run had stopped after storing its events, before committing its offsets.
    os.remove(os.path.join(state_dir, stopped, "offsets", "_SUCCESS"))
    resume_geofence(spark, records, zones, state_dir)
    assert_same_rows(committed_events(spark, state_dir), duck(sf0001).sql(q.GEOFENCE_EVENTS_SQL))
    assert resume_geofence(spark, records, zones, state_dir).count() == 0
