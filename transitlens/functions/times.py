"""Date and time expressions of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens import presets

_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Bus clock: two-digit hours 00 to 47 (service days run past midnight).
_CLOCK_PATTERN = r"^([0-3][0-9]|4[0-7]):[0-5][0-9]:[0-5][0-9]$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_ts(text) -> Column:
    """Zoneless ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null if unreadable."""
    text = _col(text)
    return F.when(text.rlike(_TS_PATTERN), text.try_cast("timestamp_ntz"))


def is_valid_feed_ts(text) -> Column:
    return parse_feed_ts(text).isNotNull()


def parse_feed_date(text) -> Column:
    """``yyyy-MM-dd`` text to a date; null if unreadable."""
    text = _col(text)
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, presets.FEED_DATE_FORMAT))


def is_valid_clock(text) -> Column:
    return _col(text).rlike(_CLOCK_PATTERN)


def service_timestamp(service_date, clock) -> Column:
    """Service date plus a bus clock ``HH:mm:ss``; hours of 24 and more roll
    into the next day.  Null for a null or malformed clock."""
    clock = _col(clock)
    parts = F.split(clock, ":")
    interval = F.make_dt_interval(
        F.lit(0), parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("decimal(8,6)")
    )
    ts = _col(service_date).cast("timestamp_ntz") + interval
    return F.when(is_valid_clock(clock), ts)


def file_date(feed_file, feed: str | None = None) -> Column:
    """Date in a daily file name ``<FEED>_<yyyyMMdd>.txt``; null when the name
    does not have that shape or the digits are not a real date."""
    prefix = feed if feed else "[A-Z]+"
    digits = F.regexp_extract(_col(feed_file), rf"^{prefix}_([0-9]{{8}})\.txt$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), presets.FILE_DATE_FORMAT)


def hhmm(ts) -> Column:
    """``HH:mm`` of a timestamp (midnight is ``00:..``)."""
    return F.date_format(_col(ts), "HH:mm")


def clock_label(clock) -> Column:
    """First five characters of a bus clock, so ``25:10:00`` stays ``25:10``."""
    return F.substring(_col(clock), 1, 5)


def date_label(d) -> Column:
    """English short weekday, day, short month and year: ``Mon 02 Mar 2026``."""
    return F.date_format(_col(d), "EEE dd MMM yyyy")


def call_time(stop: Column) -> Column:
    """When a trip was at an element of its stops: the event time, for buses the actual clock on the service date."""
    return F.when(F.col("mode") == "bus", service_timestamp("service_date", stop["actual"])).otherwise(stop["event_ts"])


def day_type(day) -> Column:
    """``weekday`` or ``weekend``."""
    return F.when(F.dayofweek(_col(day)).between(2, 6), F.lit("weekday")).otherwise(F.lit("weekend"))
