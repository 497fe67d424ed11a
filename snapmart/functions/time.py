"""Time expressions that do not depend on the session time zone.

Snapshot times are instants. Their calendar day and hour are always taken in
UTC, computed from epoch microseconds so that a session set to another zone
gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# ISO-8601 instants as the lake writes them: date 'T' time, an optional fraction of
# up to six digits, and an optional offset ('Z' or +hh:mm / -hh:mm). No offset means UTC.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the day (0-23) of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant an instant's UTC hour starts."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as a TIMESTAMP_NTZ for formatting."""
    seconds = (F.unix_micros(_col(ts)) / F.lit(1_000_000).cast("decimal(18,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_format(ts: Column | str, pattern: str) -> Column:
    """Format an instant's UTC wall clock with a datetime pattern."""
    return F.date_format(utc_wall(ts), pattern)


def iso_utc_text(ts: Column | str) -> Column:
    """ISO-8601 text with a '+00:00' offset; the fraction is omitted when it is zero."""
    c = _col(ts)
    whole = F.pmod(F.unix_micros(c), F.lit(1_000_000)) == 0
    return F.concat(
        F.when(whole, utc_format(c, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
            utc_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        ),
        F.lit("+00:00"),
    )


def parse_iso_instant(text: Column | str) -> Column:
    """Instant denoted by ISO-8601 text, or null for any other text.

    Accepts an optional fraction up to microseconds and an offset such as
    '+00:00', '-03:00', '+05:30' or 'Z'; text without an offset is UTC.
    """
    t = _col(text)
    has_offset = t.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    normalized = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), normalized.try_cast("timestamp"))


def file_stamp_time(name: Column | str) -> Column:
    """Instant of the first compact 'yyyyMMddTHHmmssZ' stamp in a file name (UTC)."""
    stamp = F.regexp_extract(_col(name), r"(\d{8}T\d{6}Z)", 1)
    iso = F.concat(
        F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"),
        F.substring(stamp, 7, 2), F.lit("T"), F.substring(stamp, 10, 2), F.lit(":"),
        F.substring(stamp, 12, 2), F.lit(":"), F.substring(stamp, 14, 2), F.lit("Z"),
    )
    return F.when(stamp != "", iso.try_cast("timestamp"))
