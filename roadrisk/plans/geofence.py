"""Geofence jobs over stored ping records.

The ping table is decoded once per job (JSON parsing is the costly step),
narrowed to ``sensor_id, seq, part, event_ts, latitude, longitude, cell``,
de-duplicated by ``(part, seq)`` and tagged with its zone through a
broadcast of the (size-checked) zone table.  That narrow table is staged to
the shared work folder, because the transition step scans it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequences import (BROADCAST_LIMIT, ROWS_PER_CHUNK, neighbour,
                                   running_max_before, running_sum_before)
from ..operators.transitions import events_from_history, with_previous_zone
from ..sources.pings import decode_pings, valid_pings
from ..sources.sinks import event_json, event_line
from ..sources.tables import read_records, read_table
from ..sources.zones import BROADCAST_ZONE_ROWS, invalid_zone_lines, zone_keys
from ..sources.zones import zone_table as build_zone_table
from .staging import stage_table, stage_table_counted

TAGGED_COLUMNS = ("sensor_id", "seq", "part", "event_ts", "latitude", "longitude",
                  "cell", "cluster_id", "in_zone", "zone")


# ---------------------------------------------------------------- building blocks

def load_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone table (``cell, cluster_id``) of the folder's zone file."""
    return build_zone_table(read_table(spark, data_dir, "zone_lines"))


def tag_zones(pings: DataFrame, zones: DataFrame, by: str = "cell") -> DataFrame:
    """Left-join pings to the zone table on ``cell``; every ping is kept.

    Adds ``cluster_id``, ``in_zone`` and ``zone`` (the zone id events report).
    The zone table is broadcast when its counted size is under the limit.
    """
    keyed = zone_keys(zones, by)
    if zones.count() <= BROADCAST_ZONE_ROWS:
        keyed = F.broadcast(keyed)
    return (pings.join(keyed, "cell", "left")
            .withColumn("in_zone", F.col("zone").isNotNull()))


def tagged_pings(spark: SparkSession, data_dir: str, by: str = "cell",
                 stage: bool = True, dedupe: bool = True) -> DataFrame:
    """Valid pings with cell and zone, staged as a narrow table.

    With ``dedupe`` the redelivered copies are removed here (a shuffle on
    ``(part, seq)``); without it they stay, for steps that order each
    sensor's pings anyway and mark the copies there for free."""
    return _tagged(spark, data_dir, by, stage, dedupe)[0]


def _tagged(spark: SparkSession, data_dir: str, by: str = "cell",
            stage: bool = True, dedupe: bool = True) -> tuple[DataFrame, int | None]:
    """``tagged_pings`` and, when staged, its row count."""
    records = read_records(spark, data_dir)
    pings = valid_pings(records)
    if dedupe:
        pings = pings.dropDuplicates(["part", "seq"])
    tagged = tag_zones(pings, load_zone_table(spark, data_dir), by).select(*TAGGED_COLUMNS)
    return stage_table_counted(spark, tagged, "tagged-pings") if stage else (tagged, None)


def ping_history(spark: SparkSession, data_dir: str, by: str = "cell",
                 rows_per_chunk: int = ROWS_PER_CHUNK,
                 broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Every valid ping with the zone of the sensor's previous ping and
    ``is_copy`` marking redelivered copies (identical rows, which the
    per-sensor order puts next to each other).  Copies never emit events;
    counts of pings skip them."""
    tagged, rows = _tagged(spark, data_dir, by, dedupe=False)
    return with_previous_zone(tagged, "sensor_id", rows_per_chunk, broadcast_limit, rows)


# ---------------------------------------------------------------- decoding

def zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone file as ``cell, cluster_id``; the first valid line per cell wins."""
    return load_zone_table(spark, data_dir)


def zone_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone file lines that were skipped, with line numbers and reasons."""
    return invalid_zone_lines(read_table(spark, data_dir, "zone_lines"))


def ping_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record: the decoded position and a validity flag."""
    decoded = decode_pings(read_records(spark, data_dir))
    return (decoded.select("topic_partition", "log_offset", "created_ts", "sensor_id",
                           "latitude", "longitude", "valid")
            .dropDuplicates(["topic_partition", "log_offset"]))


def ping_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records that are not valid pings, with the reason."""
    decoded = decode_pings(read_records(spark, data_dir))
    return (decoded.where(~F.col("valid"))
            .select("topic_partition", "log_offset", "created_ts", "record_key",
                    "payload", "reason")
            .dropDuplicates(["topic_partition", "log_offset"]))


def ping_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid ping with its grid cell."""
    pings = valid_pings(read_records(spark, data_dir))
    return (pings.dropDuplicates(["part", "seq"])
            .select(F.col("part").alias("topic_partition"), F.col("seq").alias("log_offset"),
                    "sensor_id", "latitude", "longitude", "cell"))


def ping_zone_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid ping marked inside or outside a zone."""
    tagged = tagged_pings(spark, data_dir, stage=False)
    return tagged.select(F.col("part").alias("topic_partition"),
                         F.col("seq").alias("log_offset"), "sensor_id", "cell",
                         "in_zone", "cluster_id")


# ---------------------------------------------------------------- events

def geofence_events(spark: SparkSession, data_dir: str, by: str = "cell",
                    rows_per_chunk: int = ROWS_PER_CHUNK,
                    broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Every ENTER and LEFT event each sensor produced, zones being cells."""
    return events_from_history(ping_history(spark, data_dir, by, rows_per_chunk,
                                            broadcast_limit))


def geofence_events_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events where a zone is a whole cluster of cells: moving between cells
    of one cluster emits nothing."""
    return geofence_events(spark, data_dir, by="cluster")


def geofence_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event as the keyed JSON record the event topic carries."""
    ev = geofence_events(spark, data_dir)
    return ev.select("sensor_id", "seq", "ordinal",
                     F.col("sensor_id").alias("record_key"), event_json().alias("value"))


def geofence_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event as the readable line the console sink prints."""
    ev = geofence_events(spark, data_dir)
    return ev.select("sensor_id", "seq", "ordinal", event_line().alias("line"))


# ---------------------------------------------------------------- sensor state

def _last_by_seq(c: Column) -> Column:
    return F.max_by(c, F.struct("seq", "part"))


def sensor_zone_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: inside a zone now, the last zone cell it was in, its pings.

    Plain partial aggregates per sensor, so a hot sensor is combined map-side.
    """
    t = tagged_pings(spark, data_dir, stage=False)
    in_zone_order = F.when(F.col("in_zone"), F.struct("seq", "part"))
    return t.groupBy("sensor_id").agg(
        _last_by_seq(F.col("in_zone")).alias("in_zone"),
        F.coalesce(F.max_by("cell", in_zone_order), F.lit("default")).alias("last_cell"),
        F.count(F.lit(1)).alias("pings"))


def sensors_inside_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sensors are inside each zone cell after the last ping."""
    t = tagged_pings(spark, data_dir, stage=False)
    last = t.groupBy("sensor_id").agg(
        _last_by_seq(F.struct("cell", "cluster_id", "in_zone")).alias("s"))
    return (last.where(F.col("s.in_zone"))
            .groupBy(F.col("s.cell").alias("zone_id"), F.col("s.cluster_id").alias("cluster_id"))
            .agg(F.count(F.lit(1)).alias("sensors")))


def sensor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: valid pings, first and last time, pings in zones, entries."""
    h = ping_history(spark, data_dir).where(~F.col("is_copy"))
    entry = F.col("zone").isNotNull() & ~F.col("zone").eqNullSafe(F.col("prev_zone"))
    return h.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.count_if(F.col("in_zone")).alias("zone_pings"),
        F.count_if(entry).alias("entries"))


# ---------------------------------------------------------------- zone reports

def zone_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and event type: events and distinct sensors."""
    ev = geofence_events(spark, data_dir)
    return ev.groupBy("zone_id", "type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("sensor_id").alias("sensors"))


def zone_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one zone cell straight into another (one ping emits both the
    LEFT and the ENTER)."""
    h = ping_history(spark, data_dir)
    hops = h.where(F.col("prev_zone").isNotNull() & F.col("zone").isNotNull()
                   & (F.col("prev_zone") != F.col("zone")))
    return hops.groupBy(F.col("prev_zone").alias("from_zone"), F.col("zone").alias("to_zone")).agg(
        F.count(F.lit(1)).alias("hops"), F.count_distinct("sensor_id").alias("sensors"))


def zone_visits(spark: SparkSession, data_dir: str,
                rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Each ENTER paired with the sensor's next event (the LEFT of that zone)."""
    ev, rows = stage_table_counted(
        spark, geofence_events(spark, data_dir, rows_per_chunk=rows_per_chunk), "events")
    nxt = neighbour(ev, "sensor_id", ["seq", "ordinal"], ["seq", "event_ts"], +1,
                    rows_per_chunk=rows_per_chunk, known_rows=rows)
    enters = nxt.where(F.col("type") == "ENTER")
    dwell = (F.unix_micros(F.col("next_event_ts")) - F.unix_micros(F.col("event_ts"))) / 1e6
    return enters.select(
        "sensor_id", F.col("seq").alias("enter_seq"), "zone_id",
        F.col("event_ts").alias("enter_ts"), F.col("next_seq").alias("leave_seq"),
        F.col("next_event_ts").alias("leave_ts"), dwell.alias("dwell_seconds"))


def zone_dwell_by_cluster(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per zone cluster: closed visits (an ENTER with its LEFT), visits still
    open, and the approximate quartiles and median of dwell time in seconds,
    for sizing how long vehicles stay in each zone area."""
    visits = zone_visits(spark, data_dir)
    zones = load_zone_table(spark, data_dir)
    if zones.count() <= BROADCAST_ZONE_ROWS:
        zones = F.broadcast(zones)
    rows = visits.join(zones.withColumnRenamed("cell", "zone_id"), "zone_id")
    q = F.percentile_approx("dwell_seconds", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("cluster_id").agg(
        F.count("dwell_seconds").alias("visits"),
        F.count_if(F.col("dwell_seconds").isNull()).alias("open_visits"),
        q.alias("q"))
    return out.select("cluster_id", "visits", "open_visits",
                      F.col("q")[0].alias("dwell_q25"), F.col("q")[1].alias("dwell_median"),
                      F.col("q")[2].alias("dwell_q75"))


def distinct_zone_visitors_approx(spark: SparkSession, data_dir: str,
                                  lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct sensors entering each zone, from mergeable HLL
    sketches (exact while a zone has few visitors)."""
    ev = geofence_events(spark, data_dir).where(F.col("type") == "ENTER")
    return ev.groupBy("zone_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", lg_config_k)).alias("visitors"))


def busiest_cells_approx(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top cells by valid ping count.

    The count per cell is computed exactly with map-side partial
    aggregation, which is well within the accuracy this report asks for and
    ships at most one row per cell and task through the shuffle.
    """
    pings = valid_pings(read_records(spark, data_dir)).dropDuplicates(["part", "seq"])
    counts = pings.groupBy("cell").agg(F.count(F.lit(1)).alias("pings"))
    return counts.orderBy(F.desc("pings"), F.asc("cell")).limit(k)


def zone_peak_occupancy(spark: SparkSession, data_dir: str,
                        rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per zone cluster: the most sensors inside it at the same time, and when
    that was first so.

    Events of one instant are summed first; the running total of a busy cluster
    is then made of totals per chunk of time."""
    ev = geofence_events_by_cluster(spark, data_dir)
    step = F.when(F.col("type") == "ENTER", 1).otherwise(-1)
    steps, rows = stage_table_counted(spark, ev.groupBy(
        F.col("zone_id").cast("int").alias("cluster_id"), F.unix_micros("event_ts").alias("at"))
        .agg(F.sum(step).alias("step")), "occupancy-steps")
    running = running_sum_before(steps, "cluster_id", ["at"], "step", "before",
                                 rows_per_chunk=rows_per_chunk, known_rows=rows)
    inside = F.coalesce("before", F.lit(0)) + F.col("step")
    peak = running.groupBy("cluster_id").agg(F.max(F.struct(
        inside.alias("peak"), (-F.col("at")).alias("earliest"))).alias("top"))
    return peak.select("cluster_id", "top.peak",
                       F.timestamp_micros(-F.col("top.earliest")).alias("peak_ts"))


# ---------------------------------------------------------------- intake audit

def ping_intake_audit(spark: SparkSession, data_dir: str,
                      rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per topic partition: records, distinct records, redeliveries, invalid
    payloads and late records (created before something already received)."""
    totals = read_table(spark, data_dir, "sensor_pings").groupBy("topic_partition").agg(F.count(F.lit(1)).alias("records"))
    distinct, rows = stage_table_counted(
        spark, decode_pings(read_records(spark, data_dir))
        .select("topic_partition", "log_offset", "created_ts", "valid")
        .dropDuplicates(["topic_partition", "log_offset"]), "distinct-records")
    seen = running_before(distinct, rows_per_chunk, rows)
    per_part = seen.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("created_ts") < F.col("max_before")).alias("late"))
    return (totals.join(per_part, "topic_partition")
            .select("topic_partition", "records", "distinct_records",
                    (F.col("records") - F.col("distinct_records")).alias("redelivered"),
                    "invalid", "late"))


def running_before(distinct: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK,
                   known_rows: int | None = None) -> DataFrame:
    """Add ``max_before``: the latest creation time among the partition's
    records with a lower offset."""
    return running_max_before(distinct, "topic_partition", ["log_offset"], "created_ts",
                              "max_before", rows_per_chunk=rows_per_chunk, known_rows=known_rows)


# ---------------------------------------------------------------- traffic

def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read, distinct valid pings, and events written."""
    records = read_table(spark, data_dir, "sensor_pings")
    read = records.agg(F.count(F.lit(1)).alias("n")).select(F.lit("pings_read").alias("stage"), "n")
    h = ping_history(spark, data_dir)
    valid = (h.where(~F.col("is_copy")).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("pings_valid").alias("stage"), "n"))
    written = (events_from_history(h).agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("events_written").alias("stage"), "n"))
    return read.unionByName(valid).unionByName(written)


def window_start(ts: Column, width_seconds: int) -> Column:
    """Start of the fixed window ``[k*W, (k+1)*W)`` seconds since the epoch."""
    us = F.unix_micros(ts)
    w = F.lit(width_seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, w))


def traffic_rates(spark: SparkSession, data_dir: str, width_seconds: int = 60) -> DataFrame:
    """Records per second at the source, the geofence step and the sink."""
    records = read_table(spark, data_dir, "sensor_pings")
    src = records.select(F.lit("source").alias("stage"), F.col("created_ts").alias("ts"))
    h = ping_history(spark, data_dir)
    geo = h.where(~F.col("is_copy")).select(F.lit("geofence").alias("stage"),
                                            F.col("event_ts").alias("ts"))
    sink = events_from_history(h).select(F.lit("sink").alias("stage"), F.col("event_ts").alias("ts"))
    return (src.unionByName(geo).unionByName(sink)
            .groupBy("stage", window_start(F.col("ts"), width_seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("per_second", F.col("n") / F.lit(float(width_seconds))))

