"""Time expressions.

Instants are stored in UTC. Exchange-local values (the feed's wall-clock
bar labels, the regular session, the trading date) are derived with the
zone rules of the exchange, so daylight saving is applied per instant.
These expressions assume a UTC session time zone (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# Regular US equity session, local exchange time: 09:30 to 16:00, Monday to Friday.
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_CLOSE_MINUTE = 16 * 60

WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def bucket_start(ts: Column, length: str) -> Column:
    """Start of the epoch-aligned interval of ``length`` holding ``ts``."""
    return F.window(ts, length).start


def local_time(ts: Column, tz: str | Column = NEW_YORK) -> Column:
    """The wall-clock time at ``tz`` of a UTC instant."""
    return F.from_utc_timestamp(ts, tz)


def local_date(ts: Column, tz: str | Column = NEW_YORK) -> Column:
    """The calendar date at ``tz`` of a UTC instant."""
    return F.to_date(local_time(ts, tz))


def in_regular_session(ts: Column, tz: str | Column = NEW_YORK,
                       open_minute: int = SESSION_OPEN_MINUTE,
                       close_minute: int = SESSION_CLOSE_MINUTE) -> Column:
    """True on weekdays with local time of day in [open, close); no holidays."""
    local = local_time(ts, tz)
    minute_of_day = F.hour(local) * 60 + F.minute(local)
    weekday = F.dayofweek(local)  # 1 = Sunday ... 7 = Saturday
    return (weekday.between(2, 6) & (minute_of_day >= open_minute)
            & (minute_of_day < close_minute))


def known_zone(tz: Column) -> Column:
    """True when ``tz`` names a time zone; conversions throw on any other name."""
    noon = F.concat(F.lit("2024-01-01 12:00:00 "), tz)
    return F.try_to_timestamp(noon, F.lit(WALL_CLOCK_FORMAT + " VV")).isNotNull()


def wall_clock_to_utc(text: Column, tz: str | Column = NEW_YORK) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' local wall time at ``tz`` into a UTC instant.

    Anything else, including impossible dates, gives null.
    """
    parsed = F.try_to_timestamp(text, F.lit(WALL_CLOCK_FORMAT))
    return F.when(text.rlike(WALL_CLOCK_PATTERN), F.to_utc_timestamp(parsed, tz))


def utc_to_wall_clock(ts: Column, tz: str | Column = NEW_YORK) -> Column:
    """Render a UTC instant as 'YYYY-MM-DD HH:MM:SS' wall time at ``tz``."""
    return F.date_format(local_time(ts, tz), WALL_CLOCK_FORMAT)
