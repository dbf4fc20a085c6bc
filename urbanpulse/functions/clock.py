"""Clock-time column expressions: minute of day (0..1439) and 'HH:MM' text.

Minute of day is a plain integer, so differences and ordering are integer
arithmetic; times past midnight carry no date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# An optional sign and digits with nothing else around them.
_SIGNED_INT = r"^[+-]?[0-9]+\z"


def parse_signed_int(text: Column) -> Column:
    """Strict integer parse: an optional sign and digits, nothing else; NULL otherwise."""
    return F.when(text.rlike(_SIGNED_INT), text.try_cast("int"))


def minute_from_parts(hours: Column, minutes: Column) -> Column:
    """hours*60 + minutes when 0 <= hours <= 23 and 0 <= minutes <= 59, else NULL."""
    ok = hours.between(0, 23) & minutes.between(0, 59)
    return F.when(ok, (hours * 60 + minutes).cast("int"))


def minute_from_hhmm(text: Column) -> Column:
    """``'650'`` -> 410 (06:50). Surrounding spaces are ignored; ``'2400'``, ``'1260'``,
    ``'7x0'`` and NULL give NULL. Hour is n div 100 (toward zero), minute n mod 100."""
    n = F.trim(text).try_cast("int")
    return minute_from_parts((n / 100).cast("int"), n % 100)


def minute_from_clock_map(clock: Column) -> Column:
    """Minute of day from a map with text values under 'hours' and 'minutes'.

    Missing or unparsable hours give NULL; missing or unparsable minutes count
    as 0; either part out of range gives NULL. Other keys are ignored.
    """
    hours = parse_signed_int(F.try_element_at(clock, F.lit("hours")))
    minutes = F.coalesce(parse_signed_int(F.try_element_at(clock, F.lit("minutes"))), F.lit(0))
    return minute_from_parts(hours, minutes)


def minute_from_total(total: Column) -> Column:
    """Minute of day of a total number of minutes, wrapped at midnight as often as needed;
    NULL for NULL and for negative totals."""
    return F.when(total >= 0, (total % MINUTES_PER_DAY).cast("int"))


def minute_to_hhmm(minute: Column) -> Column:
    """'HH:MM', zero-padded; NULL for NULL."""
    return F.when(minute.isNotNull(),
                  F.format_string("%02d:%02d", (minute / 60).cast("int"), minute % 60))


def minute_number(moment: Column) -> Column:
    """Minutes from 1970 to a wall time, in no time zone, seconds cut off."""
    return (F.unix_date(moment.cast("date")) * MINUTES_PER_DAY + F.hour(moment) * 60
            + F.minute(moment))
