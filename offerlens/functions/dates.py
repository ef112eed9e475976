"""Date and time expressions.

All of them are zone-free: offer timestamps are wall-clock values
(TIMESTAMP_NTZ), and the results must not move with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English weekday names and their numbers, Sunday first.
WEEKDAY_NUMBERS = {"Sun": 1, "Mon": 2, "Tue": 3, "Wed": 4, "Thu": 5, "Fri": 6, "Sat": 7}

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lead_days(snapshot, checkin) -> Column:
    """Absolute whole days between the snapshot's calendar day and check-in.

    Check-in is at midnight, so flooring the elapsed days and taking the
    absolute value equals the absolute calendar-day difference.
    """
    return F.abs(F.datediff(F.to_date(_col(checkin)), F.to_date(_col(snapshot)))).cast("double")


def weekday_name(day) -> Column:
    """English three-letter weekday, Mon to Sun."""
    return F.date_format(_col(day), "E")


def weekday_number(day_or_name) -> Column:
    """Sunday 1 to Saturday 7, from a three-letter weekday name; null otherwise."""
    mapping = F.create_map(*[x for k, v in WEEKDAY_NUMBERS.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(mapping, _col(day_or_name))


def epoch_seconds_ntz(ts) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock timestamp, no zone shift.

    Built from the calendar day and the time-of-day fields, which a
    wall-clock value carries without any zone, so a session zone's daylight
    saving gap cannot move it.
    """
    t = _col(ts).cast("timestamp_ntz")
    seconds = F.date_part(F.lit("SECOND"), t).cast("double")
    return (
        F.unix_date(F.to_date(t)).cast("double") * F.lit(86400.0)
        + F.hour(t).cast("double") * F.lit(3600.0)
        + F.minute(t).cast("double") * F.lit(60.0)
        + seconds
    )


def epoch_seconds_date(day) -> Column:
    """Days from 1970-01-01 to a date, times 86400, as a double (no 2038 overflow)."""
    return F.unix_date(_col(day)).cast("double") * F.lit(86400.0)


# Text layouts accepted for timestamps, as regular expressions that capture
# year, month, day, hour, minute and (optionally) second by name.
_LAYOUTS = {
    "M/d/yyyy H:mm": (
        r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$",
        {"month": 1, "day": 2, "year": 3, "hour": 4, "minute": 5},
    ),
    "yyyy-MM-dd HH:mm:ss": (
        r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$",
        {"year": 1, "month": 2, "day": 3, "hour": 4, "minute": 5, "second": 6},
    ),
    "M/d/yyyy": (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", {"month": 1, "day": 2, "year": 3}),
    "yyyy-MM-dd": (r"^(\d{4})-(\d{2})-(\d{2})$", {"year": 1, "month": 2, "day": 3}),
}


def parse_timestamp_ntz(text, layouts=("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")) -> Column:
    """Parse text in any of ``layouts`` into a TIMESTAMP_NTZ; null if none fits.

    Impossible dates (31 June, hour 25) give null instead of rolling over,
    and the parse never consults the session time zone.
    """
    text = _col(text)
    candidates = []
    for layout in layouts:
        pattern, groups = _LAYOUTS[layout]

        def part(name, default=0):
            if name not in groups:
                return F.lit(default)
            return F.regexp_extract(text, pattern, groups[name]).cast("int")

        candidates.append(
            F.when(
                text.rlike(pattern),
                F.try_make_timestamp_ntz(
                    part("year"), part("month"), part("day"), part("hour"), part("minute"),
                    part("second").cast("decimal(8,6)"),
                ),
            )
        )
    return F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]
