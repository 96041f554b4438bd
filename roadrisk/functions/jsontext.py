"""Reading values out of JSON text while keeping their JSON type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)$"


def number_at(v: Column, path: str) -> Column:
    """The JSON number at ``path`` of a VARIANT as a double; NULL for any other
    JSON type (a quoted number included) or a missing path."""
    item = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(item).rlike(NUMBER_TYPES),
                  F.try_variant_get(item, "$", "double"))


def is_one_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing but white space around it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1,
                      F.lit(False))


def single_quoted_field(text: Column, field: str) -> Column:
    """Parse JSON written with single quotes (every ' becomes ") and return
    ``field`` of the top-level object as a VARIANT; NULL when the text is not
    a JSON object."""
    doc = F.replace(text, F.lit("'"), F.lit('"'))
    parsed = F.from_json(doc, f"`{field}` variant")
    return F.when(F.ltrim(doc).startswith("{") & is_one_value(doc), parsed[field])
