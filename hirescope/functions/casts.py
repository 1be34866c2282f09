"""Strict, null-on-failure casts from feed text to typed columns.

Spark's own ``try_cast`` is more lenient than the staging rules: it reads
``'yes'`` and ``'1'`` as true, ``'2025'`` as a timestamp and ``'10:00:00'`` as
a time today. Each cast below first checks the text against the accepted
shape and only then lets Spark convert it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integers: optional blanks and sign around decimal digits; must fit 64 bits.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# Timestamps: YYYY-MM-DD, optionally T or space and hh:mm[:ss[.fraction]],
# optionally Z or +hh:mm / -hh:mm. Text without an offset is UTC.
_DATE, _OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", r"(Z|[+-][0-9]{2}:[0-9]{2})"
# What Spark reads as it is; "$" would also match before a final line feed.
_TIMESTAMP_TEXT = _DATE + rf"([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?{_OFFSET}?)?)?\z"
# A date, or a time without seconds, followed directly by an offset.
_SHORT_WITH_OFFSET = _DATE + rf"([T ][0-9]{{2}}:[0-9]{{2}})?{_OFFSET}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bigint(c: str | Column) -> Column:
    """Text to BIGINT; ``'007'`` is 7, ``' 7'`` is 7; anything else is NULL."""
    # The digits group is never empty on a match, so "" means the text does not match.
    digits = F.regexp_extract(_col(c), _INTEGER_TEXT, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def parse_boolean(c: str | Column) -> Column:
    """``true`` or ``false`` in any letter case; anything else is NULL."""
    low = F.lower(_col(c))
    return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))


def parse_timestamp(c: str | Column) -> Column:
    """ISO text to TIMESTAMP (UTC when no offset); invalid dates are NULL."""
    c = _col(c)
    # Spark reads an offset only after seconds, so the parts left out are put in first.
    time = F.when(F.length(c) < 17, F.lit("T00:00:00")).otherwise(F.concat(F.substring(c, 11, 6), F.lit(":00")))
    full = F.concat(F.substring(c, 1, 10), time, F.regexp_extract(c, _OFFSET + r"\z", 1))
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp")).when(
        c.rlike(_SHORT_WITH_OFFSET), full.try_cast("timestamp")
    )


def parse_typed(c: str | Column, type_name: str) -> Column:
    """Dispatch on the staged type name."""
    if type_name == "bigint":
        return parse_bigint(c)
    if type_name == "boolean":
        return parse_boolean(c)
    if type_name == "timestamp":
        return parse_timestamp(c)
    return _col(c)


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the UTC date of a timestamp, as a DATE."""
    return F.to_date(F.date_trunc("week", _col(ts)))
