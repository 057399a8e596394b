"""SQL expressions for arithmetic on timezone-naive pump timestamps.

``timestampdiff`` and ``date_trunc`` convert through the session time zone and shift timestamps that fall in a
daylight saving gap. Interval arithmetic does not, so these expressions give the same result in every session.
"""


def elapsed_seconds(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``."""
    return f"bigint({end} - {start})"


def elapsed_minutes(start: str, end: str) -> str:
    """Return the whole minutes from ``start`` to ``end``: 00:00:50 to 00:02:10 is one minute."""
    return f"({elapsed_seconds(start, end)} div 60)"


def elapsed_hours(start: str, end: str) -> str:
    """Return the fractional hours from ``start`` to ``end``, truncated to whole minutes."""
    return f"({elapsed_minutes(start, end)} / 60)"


def epoch_hour(ts: str) -> str:
    """Return the whole hours since the Unix epoch."""
    return f"""({elapsed_seconds("TIMESTAMP_NTZ '1970-01-01'", ts)} div 3600)"""


def hour_start(ts: str) -> str:
    """Truncate the timestamp to the hour."""
    midnight = f"cast(date({ts}) AS timestamp_ntz)"
    return f"({midnight} + cast({ts} - {midnight} AS INTERVAL HOUR))"


def month_start(ts: str) -> str:
    """Return the first day of the timestamp's calendar month."""
    return f"trunc(date({ts}), 'month')"


def is_late_arrival(event_time: str = "ts", arrival_time: str = "received_at") -> str:
    """Check whether a reading arrived more than an hour after its event time."""
    return f"({arrival_time} - {event_time} > INTERVAL '1' HOUR)"
