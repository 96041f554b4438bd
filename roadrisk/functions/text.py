"""Text repair and street-name cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street text is cut before the first of these characters (a door number after
# a comma, a km mark after a dash, a second street after a percent sign).
STREET_CUT_CHARS = "%,-"

# Abbreviations written out in full after the cut, as exact, case-sensitive text.
STREET_ABBREVIATIONS = (("Prof.", "Professor"), ("Eng.º", "Engenheiro"))

# White space plus every Unicode space separator (no-break space included).
_EDGE_SPACE = r"^[\s\p{Zs}]+|[\s\p{Zs}]+$"


def repair_latin1_utf8(c: Column, on_error: str = "null") -> Column:
    """Undo UTF-8 text that was read as Latin-1 ('SÃ£o' -> 'São').

    The characters are taken as Latin-1 bytes and decoded as UTF-8.  A value
    with a character beyond U+00FF, or whose bytes are not valid UTF-8, gives
    NULL (``on_error='null'``, the default) -- so text that was already
    correct and carries an accent is lost -- or is kept as it was
    (``on_error='keep'``).  NULL stays NULL; ASCII is unchanged.
    """
    fits_latin1 = ~c.rlike(r"[^\x00-\xFF]")
    repaired = F.when(fits_latin1, F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string")))
    if on_error == "keep":
        return F.coalesce(repaired, c)
    if on_error != "null":
        raise ValueError("on_error is 'null' or 'keep'")
    return repaired


def trim_spaces(c: Column) -> Column:
    """Strip white space and Unicode space separators at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_street(c: Column, cut_chars: str = STREET_CUT_CHARS,
                 abbreviations=STREET_ABBREVIATIONS) -> Column:
    """Shorten a street text to its name.

    Keeps the text before the first cut character, writes out the
    abbreviations, then trims.  The result may be the empty string.
    """
    cut = "".join("\\" + ch if ch in "\\^]-[" else ch for ch in cut_chars)
    out = F.regexp_extract(c, f"^[^{cut}]*", 0)
    for short, full in abbreviations:
        out = F.replace(out, F.lit(short), F.lit(full))
    return F.when(c.isNotNull(), trim_spaces(out))
