"""Ping records from the location topic: decoding and validation.

A record carries ``topic_partition``, ``log_offset``, ``created_ts``,
``record_key`` and a JSON ``payload``
``{"sensorId": "<id>", "latitude": <number>, "longitude": <number>}``.

The payload is parsed with ``from_json``: ``sensorId`` must be a JSON string
(read as VARIANT to check its type), the coordinates JSON numbers or strings
holding a decimal number.  NaN tokens are accepted by the parser and then
rejected as non-finite.  Unknown fields are ignored.  Everything runs in the
JVM as projections, before any shuffle.  Payloads in the plain form above, the
vast majority, are split at their quotes, which takes a fraction of the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import grid_cell, is_finite, valid_position
from ..functions.jsontext import is_one_value

# The fields a ping payload declares.  The fast parse reads the coordinates as
# doubles (a finite double can only come from a JSON number); ``sensorId`` is
# a VARIANT so its JSON type can be checked.  The few records whose
# coordinates are not plain finite numbers are parsed again with VARIANT
# coordinates to tell quoted numbers from other values.
PAYLOAD_SCHEMA = "sensorId variant, latitude double, longitude double"
COORDINATES_SCHEMA = "latitude variant, longitude variant"

STRICT = {"allowSingleQuotes": "false"}

# A payload of just the three fields in their usual order: a non-empty id of printable
# ASCII without escapes, and coordinates as decimal numbers.
_SPACE = r"[ \t\n\r]*+"
_PLAIN_PAYLOAD = (r"^{s}\{{{s}\"sensorId\"{s}:{s}\"[ !#-\[\]-~]++\"{s},{s}\"latitude\"{s}:{s}{n}{s},"
                  r"{s}\"longitude\"{s}:{s}{n}{s}\}}{s}\z").format(
                      s=_SPACE, n=r"-?(?:0|[1-9][0-9]{0,2})\.[0-9]{1,15}+")

RECORD_SCHEMA = ("topic_partition int, log_offset bigint, created_ts timestamp, "
                 "record_key string, payload string")

_NUMBER_TYPES = r"^(DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)$"
_DECIMAL_TEXT = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def _json_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _json_number(v: Column) -> Column:
    """A JSON number, or a JSON string holding a decimal number, as a double."""
    kind = F.schema_of_variant(v)
    as_text = F.variant_get(v, "$", "string")
    numeric = kind.rlike(_NUMBER_TYPES) | ((kind == "STRING") & as_text.rlike(_DECIMAL_TEXT))
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def decode_pings(records: DataFrame) -> DataFrame:
    """Add ``sensor_id``, ``latitude``, ``longitude``, ``valid`` and ``reason``.

    ``valid`` holds when the payload is one JSON object with a non-empty
    ``sensorId`` string and finite coordinates in range.  ``reason`` says why
    an invalid record was rejected (NULL for valid ones).
    """
    payload = F.col("payload")
    # A payload with a single closing brace at its end can hold nothing after
    # the object; only others are read to the end to make sure.
    one_object = payload.rlike(r"^\s*+\{[^}]*+\}\s*+\z") | (
        payload.rlike(r"^\s*\{") & payload.rlike(r"\}\s*\z") & is_one_value(payload))
    pieces = F.when(payload.rlike(_PLAIN_PAYLOAD), F.split(payload, '"'))
    is_plain = F.col("_pieces").isNotNull()
    parsed = F.when(~is_plain & one_object, F.from_json(payload, PAYLOAD_SCHEMA, STRICT))
    is_object = is_plain | F.col("_j").isNotNull()

    def number(piece: int) -> Column:
        return F.translate(F.get("_pieces", F.lit(piece)), ":,} \t\n\r", "").try_cast("double")

    def coordinate(name: str, piece: int) -> Column:
        fast = F.col(f"_j.{name}")
        slow = _json_number(F.from_json(payload, COORDINATES_SCHEMA, STRICT)[name])
        return F.when(is_plain, number(piece)).when(is_finite(fast), fast).when(is_object, slow)

    # ``inline`` of a one-element array is a barrier for filter push-down:
    # without it a later filter on ``valid`` would have the optimizer copy the
    # JSON parse into every place the decoded fields are used.
    decoded = (records
               .select("*", F.inline(F.array(F.struct(pieces.alias("_pieces")))))
               .select("*", F.inline(F.array(F.struct(parsed.alias("_j")))))
               .select("*", F.inline(F.array(F.struct(
                   F.when(is_plain, F.get("_pieces", F.lit(3)))
                   .otherwise(_json_string(F.col("_j.sensorId"))).alias("sensor_id"),
                   coordinate("latitude", 6).alias("latitude"),
                   coordinate("longitude", 8).alias("longitude"), is_object.alias("_is_object"))))))
    position_ok = valid_position(F.col("latitude"), F.col("longitude"))
    valid = F.coalesce((F.col("sensor_id") != "") & position_ok, F.lit(False))
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(F.col("payload").isNull() | (F.trim(F.col("payload")) == ""), "empty payload")
              .when(~F.col("_is_object"), "not a JSON object")
              .when(F.col("sensor_id").isNull() & F.col("latitude").isNull()
                    & F.col("longitude").isNull(), "unreadable JSON or no ping fields")
              .when(F.col("sensor_id").isNull(), "sensorId missing or not a string")
              .when(F.col("sensor_id") == "", "sensorId empty")
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(),
                    "coordinate missing or not a number")
              .when(~position_ok, "coordinate not finite or out of range"))
    return decoded.select("*", reason.alias("reason"), valid.alias("valid")).drop("_pieces", "_j", "_is_object")


def valid_pings(records: DataFrame, with_cell: bool = True) -> DataFrame:
    """The valid pings of ``records``, narrowed to what the geofence needs.

    Columns: ``sensor_id, seq, part, event_ts, latitude, longitude[, cell]``
    where ``seq`` is the log offset and ``part`` the topic partition.  Copies
    of a redelivered record are kept here; operators that count pings remove
    them by ``(part, seq)``.
    """
    out = (decode_pings(records)
           .where(F.col("valid"))
           .select("sensor_id", F.col("log_offset").alias("seq"),
                   F.col("topic_partition").alias("part"),
                   F.col("created_ts").alias("event_ts"), "latitude", "longitude"))
    if with_cell:
        out = out.withColumn("cell", grid_cell(F.col("latitude"), F.col("longitude")))
    return out


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic_partition, log_offset)``; redelivered copies are
    identical rows, so any copy stands for the record.  The shuffle is keyed
    on a near-unique key, so no single task receives a hot group."""
    return records.dropDuplicates(["topic_partition", "log_offset"])


def read_ping_topic(spark, bootstrap_servers: str, topic: str = "sensor-location-events",
                    starting_offsets: str = "latest", max_offsets_per_trigger: int = 5_000_000,
                    options: dict | None = None):
    """The ping topic as a record stream (Kafka source).

    Maps Kafka's ``partition, offset, timestamp, key, value`` to the record
    columns the jobs read.  ``max_offsets_per_trigger`` bounds a micro-batch,
    and with it the pings of one sensor that the state step holds at once.
    The Kafka connector must be on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("created_ts"), F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"))


def event_topic_options(bootstrap_servers: str, topic: str = "geofencing-events",
                        options: dict | None = None) -> dict:
    """Kafka sink options for the geofence job's event records."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **(options or {})}
