"""Date and time expressions: lenient ISO-8601 parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted post-time text: date, 'T' or a space, time to seconds, an optional
# fraction of up to six digits and an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_TIMESTAMP_REGEX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; anything else gives null.

    Each value is parsed on its own (no format is inferred from other rows).
    A missing offset means UTC. Impossible values (month 13, February 30,
    hour 25) give null rather than an error.
    """
    s = _col(text)
    norm = F.regexp_replace(F.regexp_replace(s, " ", "T"), "Z$", "+00:00")
    norm = F.when(norm.rlike(r"[+-]\d{2}:\d{2}$"), norm).otherwise(F.concat(norm, F.lit("+00:00")))
    return F.when(s.rlike(ISO_TIMESTAMP_REGEX), F.try_to_timestamp(norm, F.lit(_PARSE_FORMAT)))


def is_unreadable_date(text) -> Column:
    """True for non-null date text that does not parse as an ISO-8601 instant."""
    s = _col(text)
    return s.isNotNull() & parse_iso_timestamp(s).isNull()


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def date_key(d) -> Column:
    """Integer yyyyMMdd key of a date or timestamp."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def iso_weekday(d) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def day_name(d) -> Column:
    """English weekday name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(_col(d), "EEEE"), 9, " ")


def format_iso_utc(ts) -> Column:
    """Format a timestamp as 'yyyy-MM-ddTHH:mm:ss+00:00' (the session is UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def collection_day(lake_file) -> Column:
    """The collection day folder of a lake path 'raw/channel_messages/<yyyy-MM-dd>/...'."""
    return F.try_to_date(F.regexp_extract(_col(lake_file), r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
