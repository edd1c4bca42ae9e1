"""Calendar and duration expressions over naive (``timestamp_ntz``) timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400.0


# Text forms read as timestamps, as regular expressions with the order of their
# date parts. ISO forms (year first) are shared by both readings; times are
# optional, with optional seconds and fraction.
_TIME = r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?"
ISO_FORM = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + "$", ("y", "m", "d"))
DAY_FIRST_FORM = (r"^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})" + _TIME + "$", ("d", "m", "y"))
MONTH_FIRST_FORM = (r"^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})" + _TIME + "$", ("m", "d", "y"))
MONTH_FIRST_FORMATS = (ISO_FORM, MONTH_FIRST_FORM)
DAY_FIRST_FORMATS = (ISO_FORM, DAY_FIRST_FORM)


def _parse_form(c, form) -> Column:
    pattern, order = form
    text = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    def num(i: int) -> Column:
        return F.when(part(i) == "", F.lit(0)).otherwise(part(i).try_cast("int"))

    date = {name: num(i + 1) for i, name in enumerate(order)}
    fraction = F.when(part(7) == "", F.lit("0")).otherwise(F.rpad(part(7), 6, "0"))
    seconds = num(6).cast("decimal(16,6)") + fraction.try_cast("decimal(16,6)") / F.lit(1_000_000)
    return F.when(text.rlike(pattern) & (num(6) < 60), F.try_make_timestamp_ntz(date["y"], date["m"], date["d"], num(4), num(5), seconds))


def parse_text_timestamp(c: Column, forms=None) -> Column:
    """The first of ``forms`` (default: ISO, then month-first) that matches and gives a
    valid calendar time, as a naive timestamp; no time zone is involved."""
    return F.coalesce(*[_parse_form(c, f) for f in (forms or MONTH_FIRST_FORMATS)])


def month_start(c: Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(c), "month")


def to_timestamp_or_null(c: Column) -> Column:
    """A naive timestamp from a timestamp, date or text column; NULL when text does not parse.

    Text is read as ISO or month-first day text (see ``parse_text_timestamp``).
    """
    return F.coalesce(c.try_cast("timestamp_ntz"), parse_text_timestamp(c.cast("string")))


def calendar_columns(df, col: str, prefix: str | None = None):
    """Coerce ``col`` to a timestamp (NULL on failure) and add its month start and year."""
    p = prefix or col
    ts = to_timestamp_or_null(F.col(col))
    return df.withColumns({col: ts}).withColumns({f"{p}_month": month_start(F.col(col)), f"{p}_year": F.year(F.col(col))})


def elapsed_days(start: Column, end: Column) -> Column:
    """Signed fractional days from ``start`` to ``end``, exact to the microsecond."""
    # the difference of naive times is an interval, which no session time zone changes
    seconds = (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second")
    return seconds.cast("decimal(20,6)").cast("double") / F.lit(_SECONDS_PER_DAY)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal (naive wall-clock time, built from text, so no zone applies)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_iso_datetime(c: Column) -> Column:
    """Read ``yyyy-MM-dd`` with optional ``HH:mm[:ss]`` after a space or ``T``.

    Anything else, including impossible calendar values, gives NULL. The parts
    are assembled with ``try_make_timestamp_ntz`` so no time zone is involved.
    """
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$"

    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    def num(i: int) -> Column:
        return F.when(part(i) == "", F.lit(0)).otherwise(part(i).try_cast("int"))

    return F.when(
        c.rlike(pattern) & (num(6) < 60),
        F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), num(6).cast("decimal(16,6)")),
    )


def format_ts(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)
