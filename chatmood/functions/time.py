"""Time helpers: strict ISO 8601 parsing, local rendering and log stamps.

Sessions run in UTC (see ``chatmood.session``); instants are
``TimestampType`` and local wall times are rendered with fixed offsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional 1-6 fraction digits, then Z or +-HH:MM.
ISO_INSTANT = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z")

# The producer's local zone, written as a fixed offset.
LOCAL_OFFSET = "+08:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """The instant of a strict ISO 8601 text, or null.

    The shape is checked with an anchored pattern first; the cast then
    rejects impossible dates and times (Feb 30, hour 24, second 60).
    """
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def localize_time(ts: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """Render an instant as local ISO 8601 with its offset, with six
    fraction digits, or none when the microseconds are zero."""
    ts = _col(ts)
    wall = F.from_utc_timestamp(ts, offset)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit(offset)))


def minute_label(ts: Column | str, offset: str = LOCAL_OFFSET) -> Column:
    """24-hour ``HH:mm`` of an instant at a fixed offset."""
    return F.date_format(F.from_utc_timestamp(_col(ts), offset), "HH:mm")


def local_stamp(text: Column | str, pattern: str, offset: str = LOCAL_OFFSET) -> Column:
    """Parse a local wall-time stamp written with ``pattern`` at a fixed
    offset into an instant; null when it is not a valid stamp."""
    wall = F.try_to_timestamp(_col(text), F.lit(pattern))
    return F.to_utc_timestamp(wall, offset)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
