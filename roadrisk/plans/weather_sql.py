"""DuckDB statements for the weather reports: a correlated lookup of the
latest observation per accident (ties to the greatest station code)."""

_TIMED = r"""
timed AS (
  SELECT accident_id, CASE WHEN regexp_full_match(occurred_raw, '\d{4}:\d{1,2}:\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                           THEN try_strptime(occurred_raw, '%Y:%m:%d %H:%M:%S') END AS occurred_at
  FROM accident_reports),
matched AS (
  SELECT t.accident_id, t.occurred_at,
         (SELECT arg_max(struct_pack(observed_at := o.observed_at, station_code := o.station_code,
                                     temperature_c := o.temperature_c,
                                     precipitation_mm := o.precipitation_mm,
                                     wind_kmh := o.wind_kmh, humidity_pct := o.humidity_pct),
                         (epoch_us(o.observed_at), o.station_code))
          FROM weather_obs o
          WHERE epoch_us(o.observed_at) <= epoch_us(t.occurred_at::TIMESTAMPTZ)
            AND epoch_us(o.observed_at) >= epoch_us(t.occurred_at::TIMESTAMPTZ) - 3600000000) AS w
  FROM timed t WHERE t.occurred_at IS NOT NULL)
"""

ACCIDENT_WEATHER_SQL = "WITH " + _TIMED + """
SELECT accident_id, occurred_at, w.observed_at AS observed_at, w.station_code AS station_code,
       w.temperature_c AS temperature_c, w.precipitation_mm AS precipitation_mm, w.wind_kmh AS wind_kmh,
       w.humidity_pct AS humidity_pct
FROM matched"""
