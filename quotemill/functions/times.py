"""Timestamp helpers. The lake stores UTC as TIMESTAMP_NTZ, and nothing here depends on the session time zone."""

from datetime import UTC, datetime

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> str:
    return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"


def parse_time(text: str, separators: str = " ") -> str:
    """Parse `yyyy-MM-dd`, optionally followed by one of `separators` and `HH:mm:ss`; null if invalid."""
    pattern = rf"^(?!0000)\d\d\d\d-\d\d-\d\d(?:[{separators}]\d\d:\d\d:\d\d)?\z"
    return f"try_cast(IF({text} RLIKE r'{pattern}', {text}, NULL) AS TIMESTAMP_NTZ)"


def parse_offset_time(text: str) -> str:
    """Parse an ISO timestamp with an offset and optional seconds, and convert it to UTC; null if invalid."""
    pattern = (
        r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
    )
    with_seconds = f"regexp_replace({text}, '^(.{{16}})(?!:)', '$1:00')"
    return as_utc(
        f"try_cast(IF({text} RLIKE r'{pattern}', {with_seconds}, NULL) AS TIMESTAMP_LTZ)"
    )


def parse_local_time(text: str) -> str:
    """Parse `yyyy-MM-ddTHH:mm:ss`; null if invalid. A trailing `Z` or offset is accepted but ignored."""
    return parse_time(
        rf"regexp_extract({text}, r'^(.{{19}})(?:Z|[+-]\d\d:\d\d)?\z')", separators="T"
    )


def as_utc(instant: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})"


def epoch_micros(timestamp: str) -> str:
    days = f"CAST(unix_date(CAST({timestamp} AS DATE)) AS BIGINT)"
    minutes = f"({days} * 24 + hour({timestamp})) * 60 + minute({timestamp})"
    return f"(({minutes}) * 60000000 + CAST(rint(double(extract(SECOND FROM {timestamp})) * 1e6) AS BIGINT))"


def truncate_to_hour(timestamp: str) -> str:
    return f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ))"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as 2026-01-31 23:59:59."""
    return f"substring_index(CAST({timestamp} AS STRING), '.', 1)"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as 2026-01-31T23:59:59."""
    return f"replace({format_timestamp(timestamp)}, ' ', 'T')"


def format_key_timestamp(timestamp: str, micros: bool = False) -> str:
    """Format a timestamp for object keys as 20260131T235959Z, or 20260131T235959000123Z with microseconds."""
    fraction = (
        f"rpad(split_part(CAST({timestamp} AS STRING), '.', 2), 6, '0')"
        if micros
        else "''"
    )
    return (
        f"concat(translate({format_timestamp(timestamp)}, ' -:', 'T'), {fraction}, 'Z')"
    )


def parse_key_timestamp(text: str) -> str:
    """Parse an object key timestamp with microseconds and no trailing `Z`."""
    formatted = f"regexp_replace(nullif({text}, ''), '(....)(..)(..)T(..)(..)(..)', '$1-$2-$3 $4:$5:$6.')"
    return f"try_cast({formatted} AS TIMESTAMP_NTZ)"
