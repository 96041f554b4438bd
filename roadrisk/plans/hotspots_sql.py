"""DuckDB statements for the zone-and-accident reports."""

from .geofence_sql import WITH_EVENTS, ZONES_CTE

_LOCATED = """
located AS (
  SELECT accident_id,
         CAST(floor(latitude * 5000) AS BIGINT) || ':' || CAST(floor(longitude * 5000) AS BIGINT) AS cell
  FROM accident_reports WHERE isfinite(latitude) AND isfinite(longitude))
"""

ACCIDENTS_IN_ZONES_SQL = "WITH " + ZONES_CTE + "," + _LOCATED + """
SELECT cell, cluster_id, count(*) AS accidents FROM located JOIN zones USING (cell) GROUP BY ALL"""

ZONE_RISK_PROFILE_SQL = WITH_EVENTS + "," + _LOCATED + """,
people AS (SELECT accident_id, injury FROM accident_drivers
           UNION ALL SELECT accident_id, injury FROM accident_passengers),
inside AS (
  SELECT z.cluster_id, l.accident_id,
         (SELECT count(*) FROM people p WHERE p.accident_id = l.accident_id
            AND p.injury IN ('Ferido leve', 'Ferido grave', 'Morto')) AS casualties,
         (SELECT count(*) FROM people p WHERE p.accident_id = l.accident_id AND p.injury = 'Morto') AS fatal
  FROM located l JOIN zones z USING (cell))
SELECT c.cluster_id,
       (SELECT count(*) FROM zones z WHERE z.cluster_id = c.cluster_id) AS cells,
       (SELECT count(*) FROM inside i WHERE i.cluster_id = c.cluster_id) AS accidents,
       (SELECT coalesce(sum(casualties), 0) FROM inside i WHERE i.cluster_id = c.cluster_id) AS casualties,
       (SELECT coalesce(sum(fatal), 0) FROM inside i WHERE i.cluster_id = c.cluster_id) AS fatal,
       (SELECT count(*) FROM events e JOIN zones z ON e.zone_id = z.cell
        WHERE e.type = 'ENTER' AND z.cluster_id = c.cluster_id) AS entries,
       (SELECT count(DISTINCT e.sensor_id) FROM events e JOIN zones z ON e.zone_id = z.cell
        WHERE e.type = 'ENTER' AND z.cluster_id = c.cluster_id) AS visitors
FROM (SELECT DISTINCT cluster_id FROM zones) c"""

# Cells with at least five located records; the clusters come from the job.
HOT_CELLS_SQL = """
SELECT CAST(floor(latitude * 5000) AS BIGINT) || ':' || CAST(floor(longitude * 5000) AS BIGINT) AS cell,
       count(*) AS accidents
FROM accident_reports WHERE isfinite(latitude) AND isfinite(longitude)
GROUP BY 1 HAVING count(*) >= 5"""
