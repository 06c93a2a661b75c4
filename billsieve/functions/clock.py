"""UTC date and time functions that do not depend on the session time zone."""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR})"


def add_hours(timestamp: str, hours: int) -> str:
    """Add elapsed hours to a timestamp, regardless of daylight saving transitions."""
    return f"timestamp_micros(unix_micros({timestamp}) + {hours * SECONDS_PER_HOUR * 1_000_000}L)"
