"""Parse, format and truncate timestamps in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE_PATTERN = DAY_PATTERN + r"[T ]\d\d:\d\d"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d(\.\d+)?"

# Supported ISO-8601 formats, most common first, mapped to the suffix that makes each a full timestamp with a zone.
_ISO_SUFFIX_BY_PATTERN = {
    _SECOND_PATTERN: "Z",
    _SECOND_PATTERN + r"(Z|[+-]\d\d(:?\d\d)?)": "",
    _MINUTE_PATTERN: ":00Z",
    DAY_PATTERN: "T00:00:00Z",
}


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def parse_time(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for other formats or invalid times."""
    suffixes = [
        F.when(is_full_match(text, pattern), suffix)
        for pattern, suffix in _ISO_SUFFIX_BY_PATTERN.items()
    ]
    return F.concat(text, F.coalesce(*suffixes)).try_cast("timestamp")


def parse_day(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD date. Return null for other formats or invalid dates."""
    return F.regexp_extract(text, rf"\A{DAY_PATTERN}\z", 0).try_cast("date")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def format_day(day: Column) -> Column:
    """Format a date as YYYY-MM-DD, or as an empty string if it is null."""
    return F.coalesce(day.cast("string"), F.lit(""))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC with no offset, including six-digit microseconds only if non-zero."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    micros = F.pmod(F.unix_micros(timestamp), 1_000_000)
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return F.concat(F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), fraction)
