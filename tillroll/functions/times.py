"""SQL expressions to parse timestamps and extract fields in UTC, regardless of session time zone.

Strings are validated with a regex and then cast. This is much faster than trying each datetime
format in turn, where every failed attempt throws an exception.
"""

from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The two invoice timestamp formats that tills produce: yyyy-MM-dd HH:mm:ss and M/d/yyyy H:mm.
_YEAR_FIRST = r"r'\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'"
_MONTH_FIRST = r"r'\A(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)\z'"

_ISO_DATE = r"\A\d{4}-\d\d-\d\d"
_ISO_MINUTE = rf"{_ISO_DATE}[T ]\d\d:\d\d"
_ISO_SECOND = rf"{_ISO_MINUTE}:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def timestamp_literal(dt: datetime) -> str:
    """Return a SQL timestamp literal. Naive datetimes are treated as UTC."""
    since_epoch = dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH
    return f"timestamp_micros({since_epoch // timedelta(microseconds=1)})"


def parse_invoice_time(column: str) -> str:
    """Parse an invoice date string to a timestamp; null if invalid or in an unsupported format."""
    timestamp_ntz = f"""try_cast(CASE
        WHEN {column} RLIKE {_YEAR_FIRST} THEN {column}
        WHEN {column} RLIKE {_MONTH_FIRST}
            THEN regexp_replace({column}, {_MONTH_FIRST}, '$3-$1-$2 $4')
    END AS TIMESTAMP_NTZ)"""
    return f"timestamp_seconds(bigint({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01'))"


def parse_iso_instant(column: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    return rf"""try_cast(CASE
        WHEN {column} RLIKE r'{_ISO_SECOND}{_ISO_OFFSET}\z' THEN {column}
        WHEN {column} RLIKE r'{_ISO_SECOND}\z' THEN concat({column}, 'Z')
        WHEN {column} RLIKE r'{_ISO_MINUTE}{_ISO_OFFSET}\z' THEN overlay({column}, ':00', 17, 0)
        WHEN {column} RLIKE r'{_ISO_MINUTE}\z' THEN concat({column}, ':00Z')
        WHEN {column} RLIKE r'{_ISO_DATE}\z' THEN concat({column}, 'T00:00:00Z')
    END AS TIMESTAMP_LTZ)"""


def time_bucket(timestamp: str, seconds: int) -> str:
    """Compute the timestamp's epoch-aligned bucket index, with a bucket width of ``seconds``."""
    return f"floor(unix_seconds({timestamp}) / {seconds:d})"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(int({time_bucket(timestamp, 86400)}))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return f"int(pmod({time_bucket(timestamp, 3600)}, 24))"


def format_utc_timestamp(timestamp: str, separator: str = " ") -> str:
    """Format a timestamp in UTC as ``yyyy-MM-dd`` and ``HH:mm:ss``, joined by ``separator``."""
    time_parts = (
        utc_hour(timestamp),
        f"pmod({time_bucket(timestamp, 60)}, 60)",
        f"pmod(unix_seconds({timestamp}), 60)",
    )
    padded = ", ':', ".join(f"lpad(string({part}), 2, '0')" for part in time_parts)
    return f"concat(string({utc_date(timestamp)}), '{separator}', {padded})"
