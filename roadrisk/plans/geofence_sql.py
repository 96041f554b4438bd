"""DuckDB statements stating what the geofence jobs return.

They are written independently of the Spark plans -- DuckDB's JSON
functions, a plain ``lag`` over each whole sensor, correlated lookups -- and
the test suite runs both on the same tables.  Tables are DuckDB views named
after the stored tables.
"""

# Distinct records with their decoded fields.  DuckDB's JSON reader rejects
# the NaN token, so it is turned into a marker string first and mapped back.
DECODED_PINGS_CTE = r"""
rec AS (
  SELECT topic_partition, log_offset, any_value(created_ts) AS created_ts,
         any_value(record_key) AS record_key, any_value(payload) AS payload
  FROM sensor_pings GROUP BY topic_partition, log_offset),
pj AS (
  SELECT *, CASE WHEN regexp_matches(payload, '^\s*\{')
                 THEN try_cast(regexp_replace(payload, ':(\s*)NaN', ':\1"~NaN~"', 'g') AS JSON) END AS j
  FROM rec),
pf AS (
  SELECT *,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.sensorId') = 'VARCHAR'
         THEN json_extract_string(j, '$.sensorId') END AS sensor_id,
    CASE WHEN json_type(j) <> 'OBJECT' THEN NULL
         WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(json_extract(j, '$.latitude') AS DOUBLE)
         WHEN json_extract_string(j, '$.latitude') = '~NaN~' THEN CAST('NaN' AS DOUBLE)
         WHEN json_type(j, '$.latitude') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.latitude'),
                                    '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
           THEN CAST(trim(json_extract_string(j, '$.latitude')) AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j) <> 'OBJECT' THEN NULL
         WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(json_extract(j, '$.longitude') AS DOUBLE)
         WHEN json_extract_string(j, '$.longitude') = '~NaN~' THEN CAST('NaN' AS DOUBLE)
         WHEN json_type(j, '$.longitude') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.longitude'),
                                    '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
           THEN CAST(trim(json_extract_string(j, '$.longitude')) AS DOUBLE) END AS longitude
  FROM pj),
decoded AS (
  SELECT topic_partition, log_offset, created_ts, record_key, payload, sensor_id, latitude, longitude,
         coalesce(sensor_id <> '' AND isfinite(latitude) AND isfinite(longitude)
                  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS valid
  FROM pf),
valid AS (
  SELECT *, CAST(floor(latitude * 5000) AS BIGINT) || ':' || CAST(floor(longitude * 5000) AS BIGINT) AS cell
  FROM decoded WHERE valid)
"""

ZONES_CTE = r"""
zl AS (SELECT line_no, string_split(line, ',') AS f FROM zone_lines),
zv AS (
  SELECT line_no, f[1] AS cell, CAST(f[2] AS INTEGER) AS cluster_id FROM zl
  WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '-?[0-9]+')
        AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL),
zones AS (SELECT cell, arg_min(cluster_id, line_no) AS cluster_id FROM zv GROUP BY cell)
"""

HISTORY_CTE = r"""
tagged AS (
  SELECT v.*, z.cluster_id, z.cell IS NOT NULL AS in_zone, z.cell AS zone
  FROM valid v LEFT JOIN zones z ON v.cell = z.cell),
hist AS (
  SELECT *, lag(zone) OVER (PARTITION BY sensor_id ORDER BY log_offset, topic_partition) AS prev_zone
  FROM tagged),
events AS (
  SELECT sensor_id, log_offset AS seq, 0 AS ordinal, created_ts AS event_ts, 'LEFT' AS type,
         prev_zone AS zone_id
  FROM hist WHERE prev_zone IS NOT NULL AND zone IS DISTINCT FROM prev_zone
  UNION ALL
  SELECT sensor_id, log_offset, 1, created_ts, 'ENTER', zone
  FROM hist WHERE zone IS NOT NULL AND zone IS DISTINCT FROM prev_zone)
"""

WITH_EVENTS = "WITH " + DECODED_PINGS_CTE + "," + ZONES_CTE + "," + HISTORY_CTE
_WITH = WITH_EVENTS

ZONE_TABLE_SQL = "WITH " + ZONES_CTE + "SELECT cell, cluster_id FROM zones"

PING_DECODE_SQL = ("WITH " + DECODED_PINGS_CTE +
                   "SELECT topic_partition, log_offset, created_ts, sensor_id, latitude, longitude, "
                   "valid FROM decoded")

PING_QUARANTINE_KEYS_SQL = ("WITH " + DECODED_PINGS_CTE +
                            "SELECT topic_partition, log_offset, created_ts, record_key, payload "
                            "FROM decoded WHERE NOT valid")

PING_CELLS_SQL = ("WITH " + DECODED_PINGS_CTE +
                  "SELECT topic_partition, log_offset, sensor_id, latitude, longitude, cell FROM valid")

PING_ZONE_TAGS_SQL = (_WITH + "SELECT topic_partition, log_offset, sensor_id, cell, in_zone, "
                      "cluster_id FROM tagged")

GEOFENCE_EVENTS_SQL = _WITH + "SELECT * FROM events"

# Zones as clusters: the zone id is the cluster id as text.
GEOFENCE_EVENTS_BY_CLUSTER_SQL = (_WITH.replace("z.cell AS zone", "CAST(z.cluster_id AS VARCHAR) AS zone")
                                  + "SELECT * FROM events")

# Occupancy by a window over all of a cluster's events, peers in time included.
ZONE_PEAK_OCCUPANCY_SQL = "WITH c AS (" + GEOFENCE_EVENTS_BY_CLUSTER_SQL + """),
o AS (SELECT CAST(zone_id AS INTEGER) AS cluster_id, event_ts,
             sum(CASE type WHEN 'ENTER' THEN 1 ELSE -1 END)
               OVER (PARTITION BY zone_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS inside FROM c)
SELECT cluster_id, max(inside) AS peak, arg_max(event_ts, (inside, -epoch_us(event_ts))) AS peak_ts
FROM o GROUP BY cluster_id"""

GEOFENCE_EVENT_JSON_SQL = _WITH + r"""
SELECT sensor_id, seq, ordinal, sensor_id AS record_key,
       '{"sensorId":' || to_json(sensor_id) || ',"timestamp":' || CAST(epoch_us(event_ts) // 1000 AS VARCHAR)
       || ',"type":' || to_json(type) || ',"zoneId":' || coalesce(to_json(zone_id), 'null') || '}' AS value
FROM events"""

GEOFENCE_EVENT_LINES_SQL = _WITH + r"""
SELECT sensor_id, seq, ordinal,
       'GeofenceEvent{sensorId=''' || sensor_id || ''', timestamp=' || CAST(epoch_us(event_ts) // 1000 AS VARCHAR)
       || ', type=''' || type || ''', zoneId=''' || zone_id || '''}' AS line
FROM events"""

SENSOR_ZONE_STATE_SQL = _WITH + r"""
SELECT sensor_id,
       arg_max(in_zone, (log_offset, topic_partition)) AS in_zone,
       coalesce(arg_max(cell, (log_offset, topic_partition)) FILTER (WHERE in_zone), 'default') AS last_cell,
       count(*) AS pings
FROM tagged GROUP BY sensor_id"""

SENSORS_INSIDE_BY_ZONE_SQL = _WITH + r"""
, last AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY log_offset DESC, topic_partition DESC) AS rn
    FROM tagged) WHERE rn = 1)
SELECT zone AS zone_id, cluster_id, count(*) AS sensors FROM last WHERE zone IS NOT NULL
GROUP BY zone, cluster_id"""

SENSOR_ACTIVITY_SQL = _WITH + r"""
SELECT t.sensor_id, count(*) AS pings, min(created_ts) AS first_ts, max(created_ts) AS last_ts,
       count(*) FILTER (WHERE in_zone) AS zone_pings,
       (SELECT count(*) FROM events e WHERE e.sensor_id = t.sensor_id AND e.type = 'ENTER') AS entries
FROM tagged t GROUP BY t.sensor_id"""

ZONE_EVENT_COUNTS_SQL = _WITH + r"""
SELECT zone_id, type, count(*) AS events, count(DISTINCT sensor_id) AS sensors
FROM events GROUP BY zone_id, type"""

ZONE_HOPS_SQL = _WITH + r"""
SELECT l.zone_id AS from_zone, e.zone_id AS to_zone, count(*) AS hops,
       count(DISTINCT l.sensor_id) AS sensors
FROM events l JOIN events e ON l.sensor_id = e.sensor_id AND l.seq = e.seq
WHERE l.type = 'LEFT' AND e.type = 'ENTER'
GROUP BY l.zone_id, e.zone_id"""

ZONE_VISITS_SQL = _WITH + r"""
, nx AS (
  SELECT *, lead(seq) OVER w AS leave_seq, lead(event_ts) OVER w AS leave_ts
  FROM events WINDOW w AS (PARTITION BY sensor_id ORDER BY seq, ordinal))
SELECT sensor_id, seq AS enter_seq, zone_id, event_ts AS enter_ts, leave_seq, leave_ts,
       (epoch_us(leave_ts) - epoch_us(event_ts)) / 1e6 AS dwell_seconds
FROM nx WHERE type = 'ENTER'"""

DISTINCT_ZONE_VISITORS_EXACT_SQL = _WITH + r"""
SELECT zone_id, count(DISTINCT sensor_id) AS visitors FROM events WHERE type = 'ENTER' GROUP BY zone_id"""

CELL_PING_COUNTS_SQL = ("WITH " + DECODED_PINGS_CTE +
                        "SELECT cell, count(*) AS pings FROM valid GROUP BY cell")

PING_INTAKE_AUDIT_SQL = "WITH " + DECODED_PINGS_CTE + r"""
, tot AS (SELECT topic_partition, count(*) AS records FROM sensor_pings GROUP BY topic_partition),
late AS (
  SELECT d.topic_partition, d.valid,
         d.created_ts < (SELECT max(e.created_ts) FROM decoded e
                         WHERE e.topic_partition = d.topic_partition AND e.log_offset < d.log_offset)
           AS is_late
  FROM decoded d)
SELECT tot.topic_partition, records, count(*) AS distinct_records, records - count(*) AS redelivered,
       count(*) FILTER (WHERE NOT valid) AS invalid, count(*) FILTER (WHERE is_late) AS late
FROM tot JOIN late USING (topic_partition)
GROUP BY tot.topic_partition, records"""

TRAFFIC_TOTALS_SQL = _WITH + r"""
SELECT 'pings_read' AS stage, (SELECT count(*) FROM sensor_pings) AS n
UNION ALL SELECT 'pings_valid', (SELECT count(*) FROM valid)
UNION ALL SELECT 'events_written', (SELECT count(*) FROM events)"""

TRAFFIC_RATES_SQL = _WITH + r"""
, s AS (SELECT 'source' AS stage, created_ts AS ts FROM sensor_pings
        UNION ALL SELECT 'geofence', created_ts FROM valid
        UNION ALL SELECT 'sink', event_ts FROM events)
SELECT stage, time_bucket(INTERVAL 60 SECOND, ts) AS window_start, count(*) AS n,
       count(*) / 60.0 AS per_second
FROM s GROUP BY ALL"""

ZONE_HOURLY_ENTRIES_SQL = _WITH + r"""
SELECT zone_id, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, count(*) AS entries,
       count(DISTINCT sensor_id) AS sensors
FROM events WHERE type = 'ENTER' GROUP BY ALL"""

ACTIVE_SENSORS_PER_MINUTE_EXACT_SQL = "WITH " + DECODED_PINGS_CTE + r"""
SELECT time_bucket(INTERVAL 1 MINUTE, created_ts) AS minute_start, count(DISTINCT sensor_id) AS sensors,
       count(*) AS pings
FROM valid GROUP BY ALL"""

# Cluster entries with the accidents in the cluster's cells and the people hurt in them.
HOTSPOT_ALERTS_SQL = "WITH " + ZONES_CTE + ", e AS (" + GEOFENCE_EVENTS_BY_CLUSTER_SQL + r"""),
harm AS (
  SELECT cluster_id, (SELECT coalesce(sum(CASE injury WHEN 'Morto' THEN 100 WHEN 'Ferido grave' THEN 10
                                          WHEN 'Ferido leve' THEN 3 END), 0)
                      FROM (SELECT accident_id, injury FROM accident_drivers
                            UNION ALL SELECT accident_id, injury FROM accident_passengers) p
                      WHERE p.accident_id = r.accident_id) AS severity
  FROM accident_reports r JOIN zones ON isfinite(latitude) AND isfinite(longitude)
    AND cell = CAST(floor(latitude * 5000) AS BIGINT) || ':' || CAST(floor(longitude * 5000) AS BIGINT)),
total AS (SELECT cluster_id, count(*) AS accidents, sum(severity) AS severity FROM harm GROUP BY 1)
SELECT sensor_id, seq, event_ts, CAST(zone_id AS INTEGER) AS cluster_id,
       coalesce(accidents, 0) AS accidents, CAST(coalesce(severity, 0) AS BIGINT) AS severity
FROM e LEFT JOIN total ON total.cluster_id = CAST(zone_id AS INTEGER) WHERE type = 'ENTER'"""
