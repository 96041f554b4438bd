"""The streaming geofence job.

records (topic or file stream) -> decode and validate -> grid cell -> broadcast
join with the static zone table -> each ping gets the zone of its sensor's ping
before it -> sinks.

Each micro-batch stores its pings and its invalid records and fans its events out
to the stored event table, the event topic (Kafka when options are given, else a
folder of JSON lines) and a console printout.  Every write goes to a folder named
by the batch id and is skipped when that folder already holds a committed copy, so
a batch replayed after a failure adds nothing.

A sensor's ping before it can be in an earlier micro-batch.  There are two ways to
know it:

* By default Spark's state store keeps the newest pings of every sensor
  (``applyInPandasWithState``), which suits small batches that follow each other
  quickly.  Invalid records and record counts then have queries of their own.
* With ``kept_pings=0`` the checkpoint folder holds a table of every sensor's newest
  ping (``sensors``), and a batch's pings are ordered in windows that a busy
  sensor's pings are split over.  This suits large batches, such as a backlog: no
  task grows with one sensor, and records are decoded once.

A record can arrive after newer ones of its sensor, which changes events that
are already out.  The batch that brings it then writes corrections: a record
for every event that is new, has another zone or is cancelled, under the
event's key and with a higher revision (``event_changes``).  The events that
stand are the highest revision of each key, so readers of the topic or the
table get them in any reading order and however often they see a record.

State and source offsets live in the checkpoint folder, so a stopped job
restarts where it left off without losing or repeating events.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.geo import grid_cell
from ..operators.sequences import neighbour
from ..operators.transitions import with_previous_zone
from ..plans.geofence import window_start
from ..plans.staging import stage_table, stage_table_counted
from ..session import ship_package
from ..sources.pings import decode_pings
from ..sources.sinks import (TOPIC_SCHEMA, committed_attempts, event_line, path_exists, read_batches,
                             topic_record, write_batch_once)
from ..sources.tables import spread
from ..sources.zones import BROADCAST_ZONE_ROWS, zone_keys
from .alerts import RefreshedTable, write_alerts
from .state import KEPT_PINGS, PLACED_SCHEMA, STATE_SCHEMA, geofence_step

log = logging.getLogger(__name__)

HOUR = 3600
PING_SCHEMA = "sensor_id string, seq bigint, part int, event_us bigint, zone string"
EVENT_KEY = ("sensor_id", "seq", "part", "ordinal")
EVENT_SCHEMA = ("sensor_id string, seq bigint, part int, ordinal int, event_ts timestamp, "
                "type string, zone_id string, revision bigint, cancelled boolean")
TRAFFIC_SCHEMA = "window_start timestamp, n bigint"
QUARANTINE_SCHEMA = ("topic_partition int, log_offset bigint, created_ts timestamp, record_key string, "
                     "payload string, reason string")
# A sensor's newest ping so far, and its first offset in the batch (null: no ping in it).
SENSOR_SCHEMA = "sensor_id string, first_seq bigint, newest struct<seq: bigint, part: int, event_us: bigint, zone: string>"

# Every so many micro-batches the table of newest pings lists all sensors, else those of the batch.
BATCHES_PER_SENSOR_LIST = 20

# Pieces of one sensor's pings in a micro-batch, at most, for numbering revisions.
PIECES = 1 << 20

# Lists of sensors with very late records up to this long are broadcast.
BROADCAST_SENSORS = 1_000_000


@dataclass
class GeofenceStream:
    """Handles of a running geofence job and where it writes."""

    out_dir: str
    queries: list[StreamingQuery] = field(default_factory=list)

    @property
    def events_path(self) -> str:
        return f"{self.out_dir}/events"

    @property
    def pings_path(self) -> str:
        return f"{self.out_dir}/pings"

    @property
    def topic_path(self) -> str:
        return f"{self.out_dir}/topic"

    @property
    def alerts_path(self) -> str:
        return f"{self.out_dir}/alerts"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def traffic_path(self) -> str:
        return f"{self.out_dir}/traffic"

    def records_read(self) -> int:
        """Records the geofence query has read, summed over its micro-batches
        (from the ``observe`` metric each batch reports in its progress)."""
        total = 0
        for q in self.queries[:1]:
            for progress in q.recentProgress:
                metrics = progress.get("observedMetrics") or {}
                for row in metrics.values():
                    total += int(row["pings_read"]) if "pings_read" in row else 0
        return total

    def await_termination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def small_zone_keys(zones: DataFrame, by: str = "cell") -> DataFrame:
    """The zone table with the zone id that events report, marked for broadcast when it is small."""
    keyed = zone_keys(zones, by).cache()
    return F.broadcast(keyed) if keyed.count() <= BROADCAST_ZONE_ROWS else keyed


def tag_records(records: DataFrame, keyed: DataFrame, on_invalid: str = "quarantine") -> DataFrame:
    """Decoded records with the ``zone`` of their cell (from ``small_zone_keys``).

    ``on_invalid='fail'`` stops the job at the first record that is not a
    valid ping; ``'quarantine'`` leaves such records to the quarantine sink."""
    decoded = decode_pings(records)
    if on_invalid == "fail":
        decoded = decoded.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid ping record at partition "),
                                   F.col("topic_partition").cast("string"), F.lit(" offset "),
                                   F.col("log_offset").cast("string"), F.lit(": "),
                                   F.col("reason")))))
    elif on_invalid != "quarantine":
        raise ValueError("on_invalid is 'quarantine' or 'fail'")
    cell = F.when(F.col("valid"), grid_cell(F.col("latitude"), F.col("longitude")))
    return decoded.withColumn("cell", cell).join(keyed, "cell", "left")


def tag_stream(records: DataFrame, zones: DataFrame, by: str = "cell",
               on_invalid: str = "quarantine") -> DataFrame:
    """Valid pings of a record stream with their zone (stream-static join)."""
    return (tag_records(records, small_zone_keys(zones, by), on_invalid).where(F.col("valid"))
            .select("sensor_id", F.col("log_offset").alias("seq"), F.col("topic_partition").alias("part"),
                    F.unix_micros("created_ts").alias("event_us"), "zone"))


def sensor_pings_stream(records: DataFrame, zones: DataFrame, by: str = "cell",
                        on_invalid: str = "quarantine", kept_pings: int = KEPT_PINGS) -> DataFrame:
    """Valid pings with their zone and the zone of their sensor's ping before
    (per-sensor state over the tagged ping stream)."""
    return (tag_stream(records, zones, by, on_invalid)
            .groupBy("sensor_id")
            .applyInPandasWithState(geofence_step(kept_pings), PLACED_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def _print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Console sink: each task prints its own events, so no batch is gathered
    # in one place just to be printed.
    for batch in batches:
        if batch.num_rows:
            print("\n".join(batch.column(0).to_pylist()), flush=True)
        yield batch.slice(0, 0)


def _traffic_batch(out: GeofenceStream, width_seconds: int):
    """Per micro-batch of records: how many there are per window."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(
            batch.groupBy(window_start(F.col("created_ts"), width_seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")), f"{out.traffic_path}/batch_id={batch_id}")
    return sink


def event_changes(placed: DataFrame, batch_id: int) -> DataFrame:
    """What placed pings (``PLACED_SCHEMA``) change in the event table: a row
    for each event that is new, differs from the one before under its key, or
    is gone (``cancelled``)."""
    def zones(before: str) -> list[Column]:
        moved = ~F.col("zone").eqNullSafe(F.col(before))
        return [F.when(moved, F.col(before)), F.when(moved, F.col("zone"))]

    now, then = zones("prev_zone"), [F.when(F.col("known"), z) for z in zones("old_prev_zone")]
    events = F.array(*[F.struct(
        F.lit(i).alias("ordinal"), F.lit(name).alias("type"),
        F.coalesce(now[i], then[i]).alias("zone_id"), now[i].isNull().alias("cancelled"),
        now[i].eqNullSafe(then[i]).alias("same")) for i, name in enumerate(("LEFT", "ENTER"))])
    # Most pings change nothing and go before their events are put together.
    changed = placed.where(~now[0].eqNullSafe(then[0]) | ~now[1].eqNullSafe(then[1]))
    return changed.select(
        "sensor_id", "seq", "part", F.timestamp_micros("event_us").alias("event_ts"),
        (F.lit(batch_id * PIECES) + F.col("piece")).alias("revision"),
        F.inline(events)).where(~F.col("same")).select(
        *EVENT_KEY, "event_ts", "type", "zone_id", "revision", "cancelled")


def standing_events(changes: DataFrame) -> DataFrame:
    """The events that stand after all ``changes``: the last revision of each
    key, unless it is cancelled.  Repeated rows and their order do not matter."""
    last = changes.groupBy(*EVENT_KEY).agg(
        F.max_by(F.struct("event_ts", "type", "zone_id", "cancelled"), "revision").alias("e"))
    return last.where(~F.col("e.cancelled")).select(
        "sensor_id", "seq", "ordinal", "e.event_ts", "e.type", "e.zone_id")


def _placed_by_history(spark: SparkSession, out: GeofenceStream, placed: DataFrame,
                       batch_id: int) -> DataFrame:
    """``placed`` with the sensors that have ``old`` pings placed anew, by all
    their stored pings (in windows that a hot sensor's pings are split over)."""
    old = placed.where(F.col("old")).select("sensor_id").distinct()
    n = old.count()
    if not n:
        return placed
    old = F.broadcast(old) if n <= BROADCAST_SENSORS else old
    columns = ["sensor_id", "seq", "part", "event_us", "zone"]
    stored = read_pings(spark, out, before=batch_id)
    both = (stored.withColumn("known", F.lit(True))
            .unionByName(placed.where(~F.col("known")).select(*columns, F.lit(False).alias("known")))
            .join(old, "sensor_id", "left_semi").groupBy("sensor_id", "seq", "part")
            .agg(F.max("known").alias("known"), F.max("event_us").alias("event_us"),
                 F.max("zone").alias("zone")))
    both = stage_table(spark, both, "late-sensor-pings")
    then = with_previous_zone(both.where("known")).select(
        "sensor_id", "seq", "part", F.col("prev_zone").alias("old_prev_zone"))
    anew = (with_previous_zone(both).join(then, ["sensor_id", "seq", "part"], "left")
            .where(~F.col("known") | ~F.col("prev_zone").eqNullSafe(F.col("old_prev_zone")))
            .withColumns({"old": F.lit(False), "piece": F.lit(0)}).select(*placed.columns))
    return placed.join(old, "sensor_id", "left_anti").unionByName(anew)


def _store_records(out: GeofenceStream, records: DataFrame, keyed: DataFrame, on_invalid: str,
                   width_seconds: int, batch_id: int) -> DataFrame:
    """Decode a micro-batch once; store its pings, invalid records and counts; return the pings."""
    spark, part = records.sparkSession, f"batch_id={batch_id}"
    bad = ~F.col("valid")
    write_batch_once(tag_records(spread(records), keyed, on_invalid).select(
        "sensor_id", F.col("log_offset").alias("seq"), F.col("topic_partition").alias("part"),
        F.unix_micros("created_ts").alias("event_us"), "zone", "reason",
        *[F.when(bad, F.col(c)).alias(c) for c in ("record_key", "payload")]), f"{out.pings_path}/{part}")
    stored = read_batches(spark, out.pings_path, f"{PING_SCHEMA}, reason string, record_key string, "
                          "payload string", only=batch_id)
    stored = stored.withColumn("created_ts", F.timestamp_micros("event_us"))
    _traffic_batch(out, width_seconds)(stored, batch_id)
    write_batch_once(stored.where(F.col("reason").isNotNull()).select(
        F.col("part").alias("topic_partition"), F.col("seq").alias("log_offset"), "created_ts",
        "record_key", "payload", "reason"), f"{out.quarantine_path}/{part}")
    return read_pings(spark, out, only=batch_id)


def read_pings(spark: SparkSession, out: GeofenceStream, **batches: int) -> DataFrame:
    """The valid pings stored by some ``batches`` (see ``read_batches``); copies may be among them."""
    return (read_batches(spark, out.pings_path, f"{PING_SCHEMA}, reason string", **batches)
            .where(F.col("reason").isNull()).drop("reason"))


def _sensors_seen(pings: DataFrame) -> DataFrame:
    """Every sensor in stored ``pings`` with its first offset and newest ping (``SENSOR_SCHEMA``)."""
    # Offsets are grouped by hash; only the few pings at the last ones are compared whole.
    offsets, n = stage_table_counted(pings.sparkSession, pings.groupBy("sensor_id").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")), "sensor-offsets")
    offsets = offsets.withColumnRenamed("sensor_id", "seen_id")
    last = pings.join(F.broadcast(offsets) if n <= BROADCAST_SENSORS else offsets,
                      F.col("sensor_id").eqNullSafe(F.col("seen_id")) & F.col("seq").eqNullSafe(F.col("last_seq")))
    return last.groupBy("sensor_id").agg(F.min("first_seq").alias("first_seq"), F.max(
        F.struct("seq", "part", "event_us", "zone")).alias("newest"))


def _place_in_windows(out: GeofenceStream, pings: DataFrame, sensors_path: str,
                      batch_id: int) -> DataFrame:
    """The pings of a stored micro-batch, and those known before that they follow or
    come late for, with the zones before them then and now (``event_changes``)."""
    spark = pings.sparkSession
    seen = _sensors_seen(pings)
    if not batch_id:
        write_batch_once(seen, f"{sensors_path}/batch_id=0")
        return with_previous_zone(pings).where(~F.col("is_copy")).withColumns(
            {"known": F.lit(False), "old_prev_zone": F.lit(None).cast("string"), "piece": F.lit(0)})

    listed = (batch_id - 1) // BATCHES_PER_SENSOR_LIST * BATCHES_PER_SENSOR_LIST
    before = (read_batches(spark, sensors_path, SENSOR_SCHEMA, since=listed, before=batch_id)
              .groupBy("sensor_id").agg(F.max("newest").alias("newest")))
    if batch_id % BATCHES_PER_SENSOR_LIST == 0:
        seen = (seen.unionByName(before.withColumn("first_seq", F.lit(None).cast("long")))
                .groupBy("sensor_id").agg(F.min("first_seq").alias("first_seq"), F.max("newest").alias("newest")))
    write_batch_once(seen, f"{sensors_path}/batch_id={batch_id}")
    touched = (read_batches(spark, sensors_path, SENSOR_SCHEMA, only=batch_id)
               .where(F.col("first_seq").isNotNull()).select("sensor_id", "first_seq"))
    before = stage_table(spark, before.join(touched, "sensor_id").withColumn(
        "late", F.col("first_seq") <= F.col("newest.seq")), "sensors-before")

    # A sensor whose pings all follow its newest one needs just that; others all their pings.
    late = before.where("late").select("sensor_id")
    n_late = late.count()
    known = before.where("not late").select("sensor_id", "newest.*")
    if n_late:
        late = F.broadcast(late) if n_late <= BROADCAST_SENSORS else late
        known = known.unionByName(read_pings(spark, out, before=batch_id).join(late, "sensor_id", "left_semi"))
    both, rows = stage_table_counted(
        spark, known.withColumn("known", F.lit(True)).unionByName(pings.withColumn("known", F.lit(False)))
        .withColumn("fresh", (~F.col("known")).cast("int")), "sensor-pings")
    # Of the copies of a ping the known one comes first and stands for all.
    placed = neighbour(both, "sensor_id", ["seq", "part", "fresh"], ["seq", "part", "zone"],
                       known_rows=rows, matching="known")
    is_copy = (F.col("prev_seq") == F.col("seq")) & (F.col("prev_part") == F.col("part"))
    return (placed.where(~F.coalesce(is_copy, F.lit(False)))
            .withColumns({"old_prev_zone": F.col("prev_matching.zone"), "piece": F.lit(0)}))


def _event_sinks(out: GeofenceStream, topic_options: dict | None, key_by_sensor: bool,
                 console_rows: int | None, clock: str, hotspots: RefreshedTable | None):
    """Writes the event changes of one micro-batch to every sink."""
    def write(changes: DataFrame, batch_id: int) -> None:
        spark, part = changes.sparkSession, f"batch_id={batch_id}"
        if clock == "processing":
            changes = changes.withColumn("event_ts", F.current_timestamp())
        write_batch_once(changes, f"{out.events_path}/{part}")
        # The sinks below show what is stored, also when a batch is replayed.
        changes = read_batches(spark, out.events_path, EVENT_SCHEMA, only=batch_id)
        record = changes.select(
            (F.col("sensor_id") if key_by_sensor else F.lit(None).cast("string")).alias("key"),
            topic_record().alias("value"))
        if topic_options:
            record.write.format("kafka").options(**topic_options).save()
        else:
            write_batch_once(record.select("value"), f"{out.topic_path}/{part}", "text")
        if hotspots:
            write_alerts(changes, hotspots.current(), f"{out.alerts_path}/{part}")
        if console_rows != 0:
            lines = changes.select(F.concat(
                F.when(F.col("cancelled"), "cancelled ").otherwise(""), event_line()).alias("line"))
            if console_rows is not None:
                lines = lines.limit(console_rows)
            lines.mapInArrow(_print_lines, "line string").write.format("noop").mode("overwrite").save()
    return write


def _sink_placed(out: GeofenceStream, write_events):
    """The sink of pings that the state step placed."""
    def sink(placed: DataFrame, batch_id: int) -> None:
        placed.persist()
        try:
            write_batch_once(placed.where(~F.col("known")).select(
                "sensor_id", "seq", "part", "event_us", "zone"), f"{out.pings_path}/batch_id={batch_id}")
            write_events(event_changes(_placed_by_history(placed.sparkSession, out, placed, batch_id),
                                       batch_id), batch_id)
        finally:
            placed.unpersist()
    return sink


def _sink_records(out: GeofenceStream, keyed: DataFrame, on_invalid: str, width_seconds: int,
                  sensors_path: str, write_events):
    """The sink of undecoded records, whose pings are placed in windows."""
    def sink(records: DataFrame, batch_id: int) -> None:
        pings = _store_records(out, records, keyed, on_invalid, width_seconds, batch_id)
        write_events(event_changes(_place_in_windows(out, pings, sensors_path, batch_id), batch_id),
                     batch_id)
    return sink


def start_geofence_stream(records: DataFrame, zones: DataFrame, out_dir: str,
                          checkpoint_dir: str, trigger: dict | None = None,
                          by: str = "cell", topic_options: dict | None = None,
                          key_by_sensor: bool = True, console_rows: int | None = None,
                          query_name: str = "geofence", clock: str = "ping",
                          on_invalid: str = "quarantine", traffic_width_seconds: int = 60,
                          kept_pings: int = KEPT_PINGS,
                          hotspots: RefreshedTable | None = None) -> GeofenceStream:
    """Start the geofence job on a record stream.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword set, such as
    ``{"availableNow": True}`` to drain what has arrived and stop, or
    ``{"processingTime": "5 seconds"}`` for a live job.  ``topic_options``
    are Kafka sink options (``kafka.bootstrap.servers``, ``topic``); without
    them events go to a folder of JSON lines.  ``console_rows`` limits the
    lines printed per micro-batch (``None`` prints every event, 0 none).
    ``clock='ping'`` stamps an
    event with its ping's creation time (reproducible); ``'processing'``
    with the time its micro-batch is written.  ``on_invalid`` is
    ``'quarantine'`` (set invalid records aside) or ``'fail'``.  ``kept_pings``
    is how many pings of each sensor the state holds for placing late ones; later
    ones cost a read of the stored pings of their sensors.  0 places the pings of
    large batches in windows instead (see the top of this module); a checkpoint folder
    belongs to one of the two ways.  With ``hotspots`` (harm
    per cluster) and ``by='cluster'``, every zone entry also gives an alert.
    """
    if clock not in ("ping", "processing"):
        raise ValueError("clock is 'ping' or 'processing'")
    ship_package(records.sparkSession)
    trigger = trigger or {"availableNow": True}
    handle = GeofenceStream(out_dir)
    # Records read per micro-batch, reported in the query progress
    # (``lastProgress['observedMetrics']``) like the source counter of a dashboard.
    records = records.observe(f"{query_name}_records", F.count(F.lit(1)).alias("pings_read"))
    write_events = _event_sinks(handle, topic_options, key_by_sensor, console_rows, clock, hotspots)
    if kept_pings:
        source = sensor_pings_stream(records, zones, by, on_invalid, kept_pings)
        sink = _sink_placed(handle, write_events)
    else:
        source = records
        sink = _sink_records(handle, small_zone_keys(zones, by), on_invalid, traffic_width_seconds,
                             f"{checkpoint_dir}/{query_name}_sensors", write_events)
    q = (source.writeStream.queryName(query_name)
         .option("checkpointLocation", f"{checkpoint_dir}/{query_name}")
         .foreachBatch(sink).trigger(**trigger).start())
    handle.queries.append(q)
    if not kept_pings:
        return handle
    tq = (records.select("created_ts").writeStream.queryName(f"{query_name}_traffic")
          .option("checkpointLocation", f"{checkpoint_dir}/{query_name}_traffic")
          .foreachBatch(_traffic_batch(handle, traffic_width_seconds))
          .trigger(**trigger).start())
    handle.queries.append(tq)
    if on_invalid == "fail":
        return handle
    bad = (decode_pings(records).where(~F.col("valid"))
           .select("topic_partition", "log_offset", "created_ts", "record_key", "payload",
                   "reason"))
    qq = (bad.writeStream.queryName(f"{query_name}_quarantine").format("parquet")
          .option("path", handle.quarantine_path)
          .option("checkpointLocation", f"{checkpoint_dir}/{query_name}_quarantine")
          .trigger(**trigger).start())
    handle.queries.append(qq)
    return handle


def read_events(spark: SparkSession, handle: GeofenceStream) -> DataFrame:
    """The events of all records so far, each once, in whatever order the records came."""
    return standing_events(read_batches(spark, handle.events_path, EVENT_SCHEMA))


def replay_topic(records: DataFrame) -> DataFrame:
    """The events that stand after all records of the event topic, whose JSON is
    in the string column ``value``."""
    event = F.from_json("value", TOPIC_SCHEMA)
    return standing_events(records.select(event.alias("e")).select(
        F.col("e.sensorId").alias("sensor_id"), F.col("e.offset").alias("seq"),
        F.col("e.partition").alias("part"), "e.ordinal",
        F.timestamp_micros("e.micros").alias("event_ts"), "e.type",
        F.col("e.zoneId").alias("zone_id"), "e.revision", "e.cancelled"))


def read_topic_folder(spark: SparkSession, handle: GeofenceStream) -> DataFrame:
    """The records of an event topic that is a folder of JSON lines."""
    return read_batches(spark, handle.topic_path, "value string", "text")


def read_hourly_entries(spark: SparkSession, handle: GeofenceStream) -> DataFrame:
    """Zone entries and the sensors that made them, per zone and hour."""
    return (read_events(spark, handle).where(F.col("type") == "ENTER")
            .groupBy("zone_id", window_start(F.col("event_ts"), HOUR).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("sensor_id").alias("sensors")))


def read_traffic_rates(spark: SparkSession, handle: GeofenceStream,
                       width_seconds: int = 60) -> DataFrame:
    """Records per second at the source (copies included), the geofence step and
    the sink, per window (every record counts, however late it arrived)."""
    def per_window(ts: Column) -> Column:
        return window_start(ts, width_seconds).alias("window_start")

    source = (read_batches(spark, handle.traffic_path, TRAFFIC_SCHEMA)
              .groupBy(per_window(F.col("window_start"))).agg(F.sum("n").alias("n"))
              .withColumn("stage", F.lit("source")))
    placed = (read_pings(spark, handle).select("part", "seq", "event_us").distinct()
              .groupBy(per_window(F.timestamp_micros("event_us"))).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("stage", F.lit("geofence")))
    sunk = (read_events(spark, handle)
            .groupBy(per_window(F.col("event_ts")))
            .agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("sink")))
    return (source.unionByName(placed).unionByName(sunk)
            .select("stage", "window_start", "n",
                    (F.col("n") / F.lit(float(width_seconds))).alias("per_second")))


def read_quarantine(spark: SparkSession, handle: GeofenceStream) -> DataFrame:
    """The quarantined records, each record once."""
    if committed_attempts(spark, f"{handle.quarantine_path}/batch_id=*"):
        records = read_batches(spark, handle.quarantine_path, QUARANTINE_SCHEMA)
    elif path_exists(spark, handle.quarantine_path):
        records = spark.read.schema(QUARANTINE_SCHEMA).parquet(handle.quarantine_path)
    else:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return records.dropDuplicates(["topic_partition", "log_offset"])
