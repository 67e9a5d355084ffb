"""Column expressions shared by the operators.

All time arithmetic works on epoch microseconds, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# White space removed from both ends of strings: space, tab, line feed, vertical tab,
# form feed and carriage return.
EDGE_SPACE = " \t\n\x0b\x0c\r"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_string(c) -> Column:
    """Strip surrounding white space; an empty result becomes null."""
    return F.nullif(F.btrim(col_(c), F.lit(EDGE_SPACE)), F.lit(""))


def strip_spaces(c) -> Column:
    """Strip surrounding white space, keeping an empty string."""
    return F.btrim(col_(c), F.lit(EDGE_SPACE))


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DAY = r"^[0-9]+-[0-9]+-[0-9]+$"
TIME_WITHOUT_ZONE = r"^[^:]*[T ][0-9]+(:[0-9]+){1,2}([.][0-9]+)?$"


def text_to_double(text) -> Column:
    """The number that a text spells, white space around it aside; null for anything else, ``nan`` included."""
    t = clean_string(text)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def whole_number(number) -> Column:
    """A number as a long; null unless it is whole, so 2.0 becomes 2 and 2.5 nothing."""
    return F.when(col_(number) % 1 == 0, col_(number).try_cast("long"))


def text_to_long(text) -> Column:
    """The whole number that a text spells, ``2.0`` being 2; null for anything else. All digits of a long count."""
    t = clean_string(text)
    return whole_number(F.when(t.rlike(NUMBER), t.try_cast("decimal(38,10)")))


def text_to_utc(text) -> Column:
    """The moment that a text spells, read in UTC unless it names a zone; null for anything else."""
    t = clean_string(text)
    zoned = F.when(t.rlike(DAY), F.concat(t, F.lit("T00:00:00Z"))).when(t.rlike(TIME_WITHOUT_ZONE), F.concat(t, F.lit("Z"))).otherwise(t)
    return F.when(t.rlike("^[0-9]+-"), zoned.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later``; null if either is null."""
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / F.lit(float(MICROS_PER_HOUR))


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later``, floored (-1 hour is -1 day)."""
    diff = F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long")


def is_late(delivered, estimated) -> Column:
    """Delivered strictly after the estimate; false when either is null."""
    return F.coalesce(col_(delivered) > col_(estimated), F.lit(False))


def add_hours(ts, hours) -> Column:
    """Timestamp plus fractional hours, rounded to the microsecond."""
    micros = F.unix_micros(col_(ts)) + F.rint(col_(hours) * F.lit(float(MICROS_PER_HOUR))).cast("long")
    return F.timestamp_micros(micros)


def round_to_second(ts) -> Column:
    """Round a timestamp to the nearest second, halves to even."""
    secs = F.rint(F.unix_micros(col_(ts)) / F.lit(1_000_000.0)).cast("long")
    return F.timestamp_seconds(secs)


def round_half_even(c, digits: int) -> Column:
    """Half-even rounding of the scaled double, like rounding a float array."""
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c) -> Column:
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def null_safe_order(*cols) -> list[Column]:
    """Ascending sort keys with nulls last."""
    return [col_(c).asc_nulls_last() for c in cols]


def nulls_last_key(*cols) -> Column:
    """A struct that orders rows ascending by ``cols`` with nulls last.

    Usable with ``max_by``/``min_by`` and ``max``/``min``, whose struct
    ordering would otherwise put nulls first.
    """
    parts = []
    for i, c in enumerate(cols):
        x = col_(c)
        parts.append(x.isNull().alias(f"n{i}"))
        parts.append(x.alias(f"v{i}"))
    return F.struct(*parts)
