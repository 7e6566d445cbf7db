"""Event time: parsing the text timestamp and cutting time into buckets.

Event times are local wall-clock text without a zone.  They are parsed to
``TIMESTAMP_NTZ`` so that no session time zone ever shifts them.  Buckets
are aligned to that clock, so a 10-second bucket starts at second 0, 10,
..., 50 of every minute, and all arithmetic on them stays zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``yyyy-MM-dd HH:mm:ss`` or with ``T`` as separator, optionally with 1 to 6
# digits of fraction, surrounded by optional white space.
_EVENT_TIME_TEXT = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)\s*\z"
)


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_event_time(c: Column) -> Column:
    """Timestamp text to ``TIMESTAMP_NTZ``; any other form, or an impossible
    date or time of day, becomes null.

    The regular expression admits exactly the allowed shapes; Spark's cast
    then trims the white space, accepts either separator and rejects
    impossible dates and times.
    """
    return F.when(c.rlike(_EVENT_TIME_TEXT), c.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ``.

    Read off the value's own fields (date, hour, minute, second with
    fraction), so no session time zone, and no daylight-saving gap or
    overlap, can shift it.
    """
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = days * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def bucket_of(ts: Column, every_seconds: int) -> Column:
    """Start of the ``every_seconds`` bucket holding ``ts`` (a
    ``TIMESTAMP_NTZ``), aligned to the clock.

    Spark's tumbling window computes it on the value's own microseconds, so
    it is time-zone independent; rows with a null time are left out by the
    window itself.  Use it as a top-level column of a ``select``.
    """
    return F.window(ts, f"{every_seconds} seconds").start


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``TIMESTAMP_NTZ``),
    truncated toward zero."""
    return ((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000)).cast("long")


def day_of(ts: Column) -> Column:
    """Midnight starting the day of a ``TIMESTAMP_NTZ``."""
    return ts.cast("date").cast("timestamp_ntz")


def seconds(n: int) -> Column:
    """A day-time interval of ``n`` seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))
