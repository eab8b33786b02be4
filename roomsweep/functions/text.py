"""Column functions for the free-text fields of the room list and booking export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
UNICODE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                 + "\u2028\u2029\u202f\u205f\u3000")

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Default priority for a room whose priority is missing or not a number.
DEFAULT_PRIORITY = 5


def strip_space(col: Column) -> Column:
    """Remove surrounding Unicode white space; case and inner spaces are kept."""
    return F.btrim(col, F.lit(UNICODE_SPACE))


def building_of(room: Column) -> Column:
    """Leading run of ASCII capitals of a room name (``ALP 101`` -> ``ALP``), else null."""
    return F.nullif(F.regexp_extract(room, r"^([A-Z]+)", 1), F.lit(""))


def zone_of(raw_zone: Column) -> Column:
    """Stripped zone label; a missing zone becomes the label ``nan``, ``''`` stays ``''``."""
    return F.when(raw_zone.isNull(), F.lit("nan")).otherwise(strip_space(raw_zone))


def is_decimal(text: Column) -> Column:
    """True when the text is a finite plain decimal number."""
    return text.rlike(_DECIMAL)


def number_of(raw: Column) -> Column:
    """The stripped text read as a double, or null when it is not a finite decimal number."""
    s = strip_space(raw)
    d = F.when(is_decimal(s), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def priority_of(raw: Column, default: int = DEFAULT_PRIORITY) -> Column:
    """Integer priority: the number truncated toward zero; missing or non-numeric gives ``default``."""
    truncated = F.when(number_of(raw) >= 0, F.floor(number_of(raw))).otherwise(F.ceil(number_of(raw)))
    return F.coalesce(truncated.try_cast("int"), F.lit(default))


def split_tokens(text: Column) -> Column:
    """Split a comma-separated list on every comma, keeping empty and repeated tokens."""
    return F.split(text, ",", -1)
