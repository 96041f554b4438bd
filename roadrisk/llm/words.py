"""Words as runs of characters other than ASCII white space.

``bytes.split`` cuts UTF-8 at exactly the characters space and U+0009 to
U+000D, so the Python and the SQL form below agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (0 for NULL)."""
    return F.coalesce(F.length(F.regexp_replace(
        F.regexp_replace(text, WORD, "x"), r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body``
    uses it (functions over arrays would otherwise compute it per element)."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key(*parts: str) -> Column:
    """A key that tells rows apart even when their ids are NULL or repeated:
    the first column, then a hash of all of them."""
    return F.struct(F.col(parts[0]).alias("id"), F.xxhash64(*parts).alias("hash"))
