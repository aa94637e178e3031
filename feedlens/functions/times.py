"""Parsing creation times exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of an exported creation time.
WITH_OFFSET = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}\z"   # local time and offset
NO_OFFSET = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"               # taken as UTC
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"                # ISO 8601, Zulu


def parse_created(c: Column) -> Column:
    """The UTC instant of a creation-time string, or NULL.

    Accepts ``YYYY-MM-DD HH:MM:SS`` with an optional `` ±hhmm`` offset (none
    means UTC) and ``YYYY-MM-DDTHH:MM:SSZ``.  Anything else, including
    impossible dates such as 30 February, gives NULL rather than an error.
    Every shape is first rewritten to carry an explicit offset, so the
    result does not depend on the session time zone.
    """
    normalised = (
        F.when(c.rlike(WITH_OFFSET), c)
        .when(c.rlike(NO_OFFSET), F.concat(c, F.lit(" +0000")))
        .when(c.rlike(ISO_UTC),
              F.concat(F.substring(c, 1, 10), F.lit(" "),
                       F.substring(c, 12, 8), F.lit(" +0000"))))
    return F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def utc_day(ts: Column, offset_seconds: int = 0) -> Column:
    """Calendar date of an instant at a fixed UTC offset.

    Computed from epoch seconds, so the result does not depend on the
    session time zone.
    """
    days = F.floor((F.unix_seconds(ts) + F.lit(offset_seconds)) / F.lit(86400))
    return F.date_from_unix_date(days.cast("int"))


def parse_offset(tz: str) -> int:
    """Seconds east of UTC of a fixed offset such as ``-08:00`` or ``+0530``."""
    text = tz.strip().upper().removeprefix("UTC").removeprefix("GMT")
    if text in ("", "Z"):
        return 0
    sign = -1 if text[0] == "-" else 1
    digits = text.lstrip("+-").replace(":", "")
    hours, minutes = int(digits[:2]), int(digits[2:4] or 0)
    return sign * (hours * 3600 + minutes * 60)


# Time-zone labels used in exports and the IANA zones they stand for.
ZONE_LABELS = {
    "Eastern Time (US & Canada)": "America/New_York",
    "Central Time (US & Canada)": "America/Chicago",
    "Mountain Time (US & Canada)": "America/Denver",
    "Pacific Time (US & Canada)": "America/Los_Angeles",
    "Arizona": "America/Phoenix",
    "Alaska": "America/Juneau",
    "Hawaii": "Pacific/Honolulu",
    "Atlantic Time (Canada)": "America/Halifax",
    "London": "Europe/London",
}


def zone_of(label: Column) -> Column:
    """The IANA zone of a time-zone label (trimmed, exact case), or NULL."""
    pairs = [F.lit(x) for kv in ZONE_LABELS.items() for x in kv]
    return F.element_at(F.create_map(*pairs), F.trim(label))


def local_hour(ts: Column, zone: Column) -> Column:
    """Hour of day of an instant in a named zone, independent of the session zone."""
    shifted = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    return F.floor(F.pmod(shifted, F.lit(86400)) / F.lit(3600)).cast("int")
