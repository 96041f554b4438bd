"""The column functions as SQL functions of a session.

``register_sql_functions`` defines them as SQL user-defined functions whose
bodies are Spark expressions, so SQL callers get the same JVM-side code as
the DataFrame jobs (no Python at run time):

    SELECT repair_latin1_utf8(street), clean_street(street), grid_cell(lat, lon)
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_FUNCTIONS = {
    "repair_latin1_utf8": (
        "s STRING", "STRING",
        "CASE WHEN s RLIKE '[^\\\\x00-\\\\xFF]' THEN NULL "
        "ELSE try_validate_utf8(CAST(encode(s, 'ISO-8859-1') AS STRING)) END"),
    "clean_street": (
        "s STRING", "STRING",
        "CASE WHEN s IS NULL THEN NULL ELSE regexp_replace(replace(replace("
        "regexp_extract(s, '^[^%,\\\\-]*', 0), 'Prof.', 'Professor'), 'Eng.º', 'Engenheiro'), "
        "'^[\\\\s\\\\p{Zs}]+|[\\\\s\\\\p{Zs}]+$', '') END"),
    "grid_cell": (
        "lat DOUBLE, lon DOUBLE", "STRING",
        "concat(CAST(floor(lat * 5000) AS STRING), ':', CAST(floor(lon * 5000) AS STRING))"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the session's SQL functions; returns their names."""
    for name, (params, returns, body) in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(_FUNCTIONS)
