"""Zone-free parsing and formatting of the schedule's dates and clock times.

Every value is a local time without a zone (``timestamp_ntz``). Parsing goes through
regular expressions rewritten into one canonical text and a ``try_cast`` to ``timestamp_ntz``, so that results never depend on the
session time zone and a bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# Weekday codes of the booking export's "first session" column, mapped to full names.
BOOKING_DAY_CODES = {"Mon": "Monday", "Tue": "Tuesday", "Weds": "Wednesday", "Thu": "Thursday", "Fri": "Friday"}

# Weekday codes of the shift sheet, mapped to full names.
SHIFT_DAY_CODES = {"M": "Monday", "Tu": "Tuesday", "W": "Wednesday", "Th": "Thursday", "F": "Friday"}

# Patterns end in \z: $ would also match before a final newline.
# Accepted shift bound forms (yyyy-MM-dd HH:mm, yyyy-MM-ddTHH:mm:ss, M/d/yyyy H:mm), each
# with its rewrite into the canonical "y-M-d H:m:s" text that a timestamp_ntz cast reads.
SHIFT_TS_FORMS = [
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z", "$1-$2-$3 $4:$5:00"),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\z", "$1-$2-$3 $4:$5:$6"),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z", "$3-$1-$2 $4:$5:00"),
]

# Accepted booking date forms (yyyy-MM-dd, M/d/yyyy, yyyy-MM-dd HH:mm:ss), rewritten the same
# way; only the date part is kept.
BOOKING_DATE_FORMS = [
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1-$2-$3 00:00:00"),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2 00:00:00"),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z", "$1-$2-$3 $4:$5:$6"),
]

# A 12-hour clock time: h:mm or hh:mm from 1:00 to 12:59, one space, AM or PM in any case.
CLOCK_12H = r"^(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]\z"


def decode_day(code: Column, codes: dict[str, str]) -> Column:
    """Exact-match lookup of a weekday code; anything else (and null) gives null."""
    pairs = []
    for k, v in codes.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def _parse_forms(text: Column, forms) -> Column:
    canonical = F.coalesce(*[F.when(text.rlike(p), F.regexp_replace(text, p, r)) for p, r in forms])
    return canonical.try_cast("timestamp_ntz")


def parse_shift_ts(text: Column) -> Column:
    """Parse a shift bound in one of the accepted forms, else null."""
    return _parse_forms(text, SHIFT_TS_FORMS)


def parse_booking_date(text: Column) -> Column:
    """Parse the session date of a booking line, else null. A time part, if any, is dropped."""
    # The first form is what a date cast reads; only the others are rewritten.
    plain = BOOKING_DATE_FORMS[0][0]
    return F.when(text.rlike(plain), text.try_cast("date")).otherwise(F.to_date(_parse_forms(text, BOOKING_DATE_FORMS[1:])))


def at_clock(date: Column, clock: Column) -> Column:
    """The timestamp of a 12-hour clock text on a date; bad text or a null date gives null."""
    hour = F.substring_index(clock, ":", 1).try_cast("int") % 12
    minute = F.substring(clock, -5, 2).try_cast("int")
    noon = F.when(F.substring(clock, -2, 1).isin("P", "p"), F.lit(720)).otherwise(F.lit(0))
    since_midnight = F.make_dt_interval(F.lit(0), F.lit(0), hour * 60 + minute + noon, F.lit(0))
    return F.when(clock.rlike(CLOCK_12H), date.cast("timestamp_ntz") + since_midnight)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _seconds(interval: Column) -> Column:
    # A day-time interval read as decimal seconds; exact, and free of any time zone.
    return interval.cast("decimal(24,6)")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, taken literally."""
    return F.date_diff(F.to_date(ts), _epoch()).cast("long") * F.lit(MICROS_PER_DAY) + clock_micros(ts)


def clock_micros(ts: Column) -> Column:
    """Microseconds since midnight of a zone-free timestamp."""
    # An interval is cast to whole seconds. A day's, a million times as long, still fits.
    return ((ts - F.to_date(ts).cast("timestamp_ntz")) * F.lit(1_000_000)).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from start to end."""
    return (_seconds(end - start) * F.lit(1_000_000)).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end (negative when end precedes start)."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from start to end."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number of the date of a timestamp."""
    return F.weekofyear(F.to_date(ts))


def iso_year(ts: Column) -> Column:
    """ISO-8601 week-numbering year of the date of a timestamp."""
    return F.date_part(F.lit("YEAROFWEEK"), F.to_date(ts)).cast("int")


def hh_mm(ts: Column) -> Column:
    """24-hour ``HH:mm`` text of a timestamp; the date is dropped."""
    return F.substring(ts.cast("string"), 12, 5)


def minute_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` text of a timestamp."""
    return F.substring(ts.cast("string"), 1, 16)


def check_minutes(base: float = 10, factor: float = 1.0) -> int:
    """Per-room check time: ``base * factor`` rounded half to even, at least one minute."""
    return max(1, int(round(base * factor)))


def period_label(day: Column, period: Column) -> Column:
    """Weekday with its period number, such as ``Monday 1``."""
    return F.concat_ws(" ", day, period.cast("string"))
