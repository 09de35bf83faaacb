"""UTC date arithmetic on epoch seconds, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY


def start_of_day_ts(day: date) -> int:
    """Return midnight UTC on `day` as epoch seconds."""
    return int(datetime.combine(day, time(), UTC).timestamp())


def floor_to(ts: str, interval: int) -> Column:
    """Round `ts` down to a multiple of `interval`."""
    return expr(f"({ts}) - pmod({ts}, {interval})")


def utc_day(ts: str) -> Column:
    return expr(f"date_from_unix_date(int(({ts} - pmod({ts}, {DAY})) DIV {DAY}))")


def week_start(ts: str) -> Column:
    """Return the Monday on or before `ts`."""
    return trunc(utc_day(ts), "week")


def month_start(ts: str) -> Column:
    return trunc(utc_day(ts), "month")


def format_iso_timestamp(ts: str) -> Column:
    """Text such as `2022-10-28T03:00:00Z`."""
    timestamp_ntz_sql = (
        f"timestampadd(SECOND, {ts}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return expr(f"concat(replace(string({timestamp_ntz_sql}), ' ', 'T'), 'Z')")
