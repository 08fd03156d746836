"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

_SECONDS_PER_DAY = 24 * 3600
_MICROS_PER_HOUR = 3600 * 10**6


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC "week" (Monday), "month" or "quarter"."""
    epoch_day = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_day), period)


def is_later_by(end_ts: Column | str, start_ts: Column | str, hours: int) -> Column:
    """Check whether `end_ts` is strictly more than `hours` hours after `start_ts`."""
    return unix_micros(end_ts) - unix_micros(start_ts) > hours * _MICROS_PER_HOUR
