"""The streaming jobs equal their batch forms, however the records are cut
into micro-batches and across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import roadrisk
from roadrisk.plans import geofence as g
from roadrisk.plans import geofence_sql as q
from roadrisk.plans import streams
from roadrisk.sources.pings import RECORD_SCHEMA
from roadrisk.sources.tables import read_stream_folder, read_table, read_table_stream
from roadrisk.sources.zones import zone_table
from roadrisk.streaming import geofence_job, state
from roadrisk.streaming.alerts import RefreshedTable, read_alerts
from roadrisk.streaming.geofence_job import (read_events, read_hourly_entries, read_quarantine,
                                             read_topic_folder, read_traffic_rates, replay_topic,
                                             start_geofence_stream)

from .compare import assert_same_rows, spark_rows
from .conftest import duck


def _arrivals(data_dir: str, folder: str, pieces: int) -> list[str]:
    """Split the ping table into files by offset, oldest first, as records
    would arrive; copies of a record stay in one file."""
    table = pq.read_table(os.path.join(data_dir, "sensor_pings.parquet")).sort_by("log_offset")
    n = table.num_rows
    bounds = [table["log_offset"][min(n - 1, (n * i) // pieces)].as_py() for i in range(1, pieces)]
    offsets = table["log_offset"].to_pylist()
    paths, start = [], 0
    for i in range(pieces):
        stop = n if i == pieces - 1 else offsets.index(bounds[i])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(start, stop - start), path)
        paths.append(path)
        start = stop
    return paths


def test_stream_equals_batch_across_batches_and_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging = os.path.join(work, "staging")
    inbox = os.path.join(work, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = _arrivals(sf0001, staging, 6)
    zones = zone_table(read_table(spark, sf0001, "zone_lines"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def deliver(paths):
        for p in paths:
            target = os.path.join(inbox, os.path.basename(p))
            os.link(p, target)
            stamp = time.time() + len(os.listdir(inbox))
            os.utime(target, (stamp, stamp))

    for batch in (files[:3], files[3:]):
        deliver(batch)
        records = read_stream_folder(spark, inbox, RECORD_SCHEMA, max_files_per_trigger=1)
        handle = start_geofence_stream(records, zones, out, ckpt, console_rows=0)
        handle.await_termination()

    batch_events = g.geofence_events(spark, sf0001)
    stream_events = read_events(spark, handle)
    assert stream_events.count() == batch_events.count()
    assert stream_events.exceptAll(batch_events).count() == 0
    con = duck(sf0001)
    assert_same_rows(read_hourly_entries(spark, handle), con.sql(q.ZONE_HOURLY_ENTRIES_SQL))
    assert_same_rows(read_traffic_rates(spark, handle), con.sql(q.TRAFFIC_RATES_SQL))
    quarantined = read_quarantine(spark, handle).select("topic_partition", "log_offset")
    assert_same_rows(quarantined, con.sql(q.PING_QUARANTINE_KEYS_SQL),
                     ["topic_partition", "log_offset"])


def test_geofence_stream_job_equals_batch(spark, sf001):
    assert_same_rows(streams.geofence_stream_job(spark, sf001), duck(sf001).sql(q.GEOFENCE_EVENTS_SQL))


def test_active_sensors_per_minute(spark, sf001):
    got = {r[0]: r[1:] for r in spark_rows(streams.active_sensors_per_minute_approx(spark, sf001),
                                           ["minute_start", "sensors", "pings"])}
    rel = duck(sf001).sql(q.ACTIVE_SENSORS_PER_MINUTE_EXACT_SQL)
    exact = {}
    for m, s, p in rel.fetchall():
        exact[m.replace(tzinfo=None).isoformat()] = (s, p)
    assert got.keys() == exact.keys()
    for minute, (sensors, pings) in exact.items():
        est, n = got[minute]
        assert n == pings
        assert est == sensors if sensors < 10 else abs(est - sensors) <= 0.1 * sensors


def test_quarantine_reasons(spark, odd):
    bad = g.ping_quarantine(spark, odd)
    assert_same_rows(bad.select("topic_partition", "log_offset", "created_ts", "record_key", "payload"),
                     duck(odd).sql(q.PING_QUARANTINE_KEYS_SQL))
    assert bad.where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_zone_line_errors_are_reported(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_table(spark, data_dir, "zone_lines").count()
    valid = duck(data_dir).sql("WITH " + q.ZONES_CTE + "SELECT count(*) FROM zv").fetchall()[0][0]
    assert g.zone_line_errors(spark, data_dir).count() == lines - valid


def test_stream_can_fail_on_invalid_records(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-fail-")
    zones = zone_table(read_table(spark, sf0001, "zone_lines"))
    records = read_table_stream(spark, sf0001, "sensor_pings", RECORD_SCHEMA)
    handle = start_geofence_stream(records, zones, f"{work}/out", f"{work}/ckpt", console_rows=0,
                                   on_invalid="fail")
    with pytest.raises(Exception):
        handle.await_termination()


def test_processing_clock_stamps_write_time(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-clock-")
    records = read_table_stream(spark, sf0001, "sensor_pings", RECORD_SCHEMA)
    zones = zone_table(read_table(spark, sf0001, "zone_lines"))
    started = time.time()
    handle = start_geofence_stream(records, zones, f"{work}/out", f"{work}/ckpt", console_rows=0,
                                   clock="processing")
    handle.await_termination()
    stamps = read_events(spark, handle).agg(F.min("event_ts")).first()[0]
    assert stamps.timestamp() >= started - 1


def test_stream_with_no_valid_pings_reads_empty(spark):
    work = tempfile.mkdtemp(prefix="stream-empty-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    # Made-up records whose payloads are all broken.
    table = pa.table({"topic_partition": pa.array([0, 0], pa.int32()), "log_offset": pa.array([1, 2], pa.int64()),
                      "created_ts": pa.array([dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1)], pa.timestamp("us", "UTC")),
                      "record_key": ["s1", "s1"], "payload": ["", '{"sensorId":"1"']})
    pq.write_table(table, os.path.join(inbox, "part-0.parquet"))
    zones = spark.createDataFrame([("1:1", 1)], "cell string, cluster_id int")
    handle = start_geofence_stream(read_stream_folder(spark, inbox, RECORD_SCHEMA), zones,
                                   f"{work}/out", f"{work}/ckpt", console_rows=0)
    handle.await_termination()
    assert read_events(spark, handle).count() == 0
    assert read_hourly_entries(spark, handle).count() == 0
    assert read_quarantine(spark, handle).count() == 2


def test_stream_with_rocksdb_state(spark, sf0001):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        work = tempfile.mkdtemp(prefix="stream-rocksdb-")
        records = read_table_stream(spark, sf0001, "sensor_pings", RECORD_SCHEMA)
        zones = zone_table(read_table(spark, sf0001, "zone_lines"))
        handle = start_geofence_stream(records, zones, f"{work}/out", f"{work}/ckpt", console_rows=0)
        handle.await_termination()
        assert_same_rows(read_events(spark, handle), duck(sf0001).sql(q.GEOFENCE_EVENTS_SQL))
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_observed_record_counts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-observe-")
    records = read_table_stream(spark, sf0001, "sensor_pings", RECORD_SCHEMA)
    zones = zone_table(read_table(spark, sf0001, "zone_lines"))
    handle = start_geofence_stream(records, zones, f"{work}/out", f"{work}/ckpt", console_rows=0)
    handle.await_termination()
    assert handle.records_read() == read_table(spark, sf0001, "sensor_pings").count()


# Made-up pings of two sensors: offsets in order, one in a zone, one out, and so on.
def _pings(offsets):
    start = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for o in offsets:
        lat = 40.0001 if o % 3 else 41.0001
        rows.append((0, o, start + dt.timedelta(minutes=o), "k",
                     f'{{"sensorId":"s{o % 2}","latitude":{lat},"longitude":-8.0001}}'))
    return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate([
        ("topic_partition", pa.int32()), ("log_offset", pa.int64()),
        ("created_ts", pa.timestamp("us", "UTC")), ("record_key", pa.string()),
        ("payload", pa.string())])})


def _folder_table(files) -> str:
    """A data folder whose ping table is a folder with these files, oldest first."""
    data_dir = tempfile.mkdtemp(prefix="stream-folder-")
    os.makedirs(os.path.join(data_dir, "sensor_pings.parquet"))
    for i, offsets in enumerate(files):
        path = os.path.join(data_dir, "sensor_pings.parquet", f"part-{i}.parquet")
        pq.write_table(_pings(offsets), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    pq.write_table(pa.table({"line_no": pa.array([1], pa.int64()), "line": ["200000:-40001,7"]}),
                   os.path.join(data_dir, "zone_lines.parquet"))
    return data_dir


@pytest.mark.parametrize("files", [
    [range(20, 40), range(0, 20)],                                   # newer offsets first
    [range(0, 40, 3), range(1, 40, 3), range(2, 40, 3)],             # interleaved
    [range(0, 30), range(10, 40)],                                   # ten records come twice or more
], ids=["newer-first", "interleaved", "repeated"])
def test_any_order_of_files_gives_the_batch_result(spark, files, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    data_dir = _folder_table(files)
    expected = sorted(spark_rows(g.geofence_events(spark, data_dir)))
    assert len(expected) > 10
    url = f"file://{data_dir}"
    for kept_pings in (2, 100):  # few kept pings: late ones are placed by the stored pings
        handle = streams.run_geofence_stream(spark, url, console_rows=0, kept_pings=kept_pings)
        assert sorted(spark_rows(read_events(spark, handle))) == expected
        topic = read_topic_folder(spark, handle)
        shuffled = topic.unionByName(topic.sample(0.5, seed=1)).orderBy(F.rand(2))
        assert sorted(spark_rows(replay_topic(shuffled))) == expected
    con = duck(data_dir, {"sensor_pings": "sensor_pings.parquet/*.parquet"})
    assert_same_rows(read_hourly_entries(spark, handle), con.sql(q.ZONE_HOURLY_ENTRIES_SQL))
    assert_same_rows(read_traffic_rates(spark, handle), con.sql(q.TRAFFIC_RATES_SQL))
    per_minute = streams.active_sensors_per_minute_approx(spark, url)
    assert_same_rows(per_minute, con.sql(q.ACTIVE_SENSORS_PER_MINUTE_EXACT_SQL))


@pytest.mark.parametrize("files", [
    [range(20, 40), range(0, 20)],
    [range(i, 40, 4) for i in range(4)],
    [range(0, 30), range(10, 40), range(0, 45)],
], ids=["newer-first", "interleaved", "repeated"])
def test_stored_jobs_place_pings_in_windows(spark, files, monkeypatch):
    """No task takes all pings of a sensor, in whatever batches they come."""
    def grouped_by_sensor(*args):
        raise AssertionError("all pings of a sensor meet in one group")

    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(geofence_job, "geofence_step", grouped_by_sensor)
    monkeypatch.setattr(geofence_job, "BATCHES_PER_SENSOR_LIST", 2)
    data_dir = _folder_table(files)
    expected = sorted(spark_rows(g.geofence_events(spark, data_dir)))
    handle = streams.run_geofence_stream(spark, data_dir, console_rows=2)
    assert sorted(spark_rows(read_events(spark, handle))) == expected
    assert sorted(spark_rows(replay_topic(read_topic_folder(spark, handle)))) == expected
    con = duck(data_dir, {"sensor_pings": "sensor_pings.parquet/*.parquet"})
    assert_same_rows(read_hourly_entries(spark, handle), con.sql(q.ZONE_HOURLY_ENTRIES_SQL))
    assert_same_rows(read_traffic_rates(spark, handle), con.sql(q.TRAFFIC_RATES_SQL))


def test_invalid_records_are_set_aside_in_the_same_pass(spark, odd):
    handle = streams.run_geofence_stream(spark, odd, console_rows=0)
    con = duck(odd)
    assert len(handle.queries) == 1
    assert_same_rows(read_quarantine(spark, handle).drop("reason"), con.sql(q.PING_QUARANTINE_KEYS_SQL))
    assert_same_rows(read_events(spark, handle), con.sql(q.GEOFENCE_EVENTS_SQL))


def test_alerts_follow_the_accident_table(spark):
    """Across a stop and restart each entry gives one alert, with the harm known then."""
    data_dir = _folder_table([range(0, 20)])
    zones = zone_table(read_table(spark, data_dir, "zone_lines"))
    work = tempfile.mkdtemp(prefix="stream-alerts-")
    entries = g.geofence_events_by_cluster(spark, data_dir).where(F.col("type") == "ENTER").count()
    counts = []
    for accidents in (1, 2):
        harm = RefreshedTable(lambda: spark.createDataFrame([(7, accidents, 10)],
                                                            "cluster_id int, accidents long, severity long"))
        handle = start_geofence_stream(
            read_table_stream(spark, data_dir, "sensor_pings", RECORD_SCHEMA), zones, f"{work}/out",
            f"{work}/ckpt", console_rows=0, by="cluster", hotspots=harm)
        handle.await_termination()
        alerts = read_alerts(spark, handle.alerts_path).collect()
        assert len({(r.sensor_id, r.seq) for r in alerts}) == len(alerts)
        counts.append(sorted(r.accidents for r in alerts))
        pq.write_table(_pings(range(20, 40)), f"{data_dir}/sensor_pings.parquet/part-1.parquet")
    both = g.geofence_events_by_cluster(spark, data_dir).where(F.col("type") == "ENTER").count()
    assert counts == [[1] * entries, [1] * entries + [2] * (both - entries)] and both > entries


def test_hotspot_alerts_match_sql(spark, sf0001):
    assert_same_rows(streams.hotspot_alert_job(spark, sf0001), duck(sf0001).sql(q.HOTSPOT_ALERTS_SQL))


def test_refreshed_table_loads_again():
    class Table:
        def persist(self):
            return self

        def unpersist(self):
            loads.append("dropped")

    loads = []

    def load():
        loads.append("loaded")
        return Table()

    kept, fresh = RefreshedTable(load, 1000), RefreshedTable(load, 0)
    assert kept.current() is kept.current() and loads == ["loaded"]
    assert fresh.current() is not fresh.current()
    assert loads[1:] == ["loaded", "loaded", "dropped"]


def test_long_group_is_taken_in_pieces(monkeypatch):
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    frames = [pd.DataFrame({"seq": [s], "part": [0], "event_us": [s], "zone": [z]})
              for s, z in ((2, "y"), (1, "z"), (3, None))]
    assert [len(p) for p in state.pieces(iter(frames), 2)] == [2, 1]
    monkeypatch.setattr(state, "PIECE_ROWS", 1)
    sensor = State()
    out = pd.concat(state.geofence_step(keep=2)(("s",), iter(frames), sensor))
    assert out[["seq", "prev_zone", "known", "piece"]].values.tolist() == [
        [2, None, False, 0], [1, None, False, 1], [2, "z", True, 1], [3, "y", False, 2]]
    assert sensor.get == ([2, 3], [0, 0], [2, 3], ["y", None], True)


def test_stream_job_runs_from_another_folder():
    data_dir = _folder_table([range(0, 12)])
    package_dir = os.path.dirname(os.path.dirname(roadrisk.__file__))
    script = (f"import sys; sys.path.insert(0, {package_dir!r})\n"
              "from roadrisk.session import build_session\n"
              "from roadrisk.plans.streams import geofence_stream_job\n"
              f"print('events', geofence_stream_job(build_session('local[2]', 2), {data_dir!r}).count())")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tempfile.mkdtemp(), env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "events " in done.stdout and "events 0" not in done.stdout


def test_alerts_are_grouped_without_sorting(spark, tmp_path):
    from roadrisk.streaming.alerts import read_alerts
    record = ('{{"sensorId":"7","timestamp":1,"clusterId":{},"accidents":2,"severity":3,"partition":0,'
              '"offset":{},"micros":1000,"revision":{},"cancelled":{}}}')
    lines = [record.format(4, 1, 0, "false"), record.format(5, 1, 1, "false"), record.format(5, 1, 1, "false"),
             record.format(4, 2, 0, "false"), record.format(4, 2, 1, "true")]
    (spark.createDataFrame([(x,) for x in lines], "value string")
     .write.text(f"{tmp_path}/alerts/batch_id=0/attempt=a"))
    alerts = read_alerts(spark, f"{tmp_path}/alerts")
    assert [(r.sensor_id, r.seq, r.cluster_id, r.accidents, r.severity) for r in alerts.collect()] == [
        ("7", 1, 5, 2, 3)]
    assert "SortAggregate" not in alerts._jdf.queryExecution().executedPlan().toString()
