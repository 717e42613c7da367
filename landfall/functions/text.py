"""String and time helpers shared by every rule.

Spark's ``trim`` strips only U+0020. The sender's platform trims the full
JavaScript white-space set, so the rules here use that set explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space (the set String.prototype.trim and \s use): tab, LF,
# VT, FF, CR, space, no-break space, ogham space, U+2000..U+200A, line and
# paragraph separators, narrow no-break space, medium math space, ideographic
# space and the byte-order mark. Written as a Java regex character class.
WS_CLASS = r"[\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

# White space JSON itself allows around tokens.
JSON_WS_CLASS = r"[ \t\n\r]"

_WS_CHARS = "\t\n\x0B\f\r \u00A0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202F\u205F\u3000\uFEFF"


def js_trim(col: Column) -> Column:
    """Strip leading and trailing JavaScript white space."""
    return F.trim(col, F.lit(_WS_CHARS))


def non_empty_trimmed(col: Column) -> Column:
    """The trimmed string, or null when nothing is left."""
    return F.nullif(js_trim(col), F.lit(""))


def split_ws(col: Column) -> Column:
    """Tokens of a string split on runs of white space, empty tokens dropped."""
    return F.filter(F.split(col, f"{WS_CLASS}+"), lambda t: t != F.lit(""))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of a timestamp, as timestamp without zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and a Z suffix."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def micros_between(later: Column, earlier: Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)
