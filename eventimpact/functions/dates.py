"""Expressions for business days, exchange-local dates and calendar periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    date_add,
    date_from_unix_date,
    floor,
    least,
    lit,
    reflect,
    split,
    trunc,
    unix_seconds,
)

FRIDAY = 4
SATURDAY = 5
SECONDS_PER_DAY = 86_400

# IANA names that Spark supports but the JVM's zone list omits.
FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def add_business_days(day: Column, num_days: int) -> Column:
    """Shift ``day`` by ``num_days`` weekdays, backward if negative. Holidays are not skipped."""
    if num_days == 0:
        return day
    weekday = F.weekday(day)
    # Treat a weekend as the previous Friday when counting forward, or the next Monday if backward.
    offset_from_monday = (
        least(weekday, lit(FRIDAY if num_days > 0 else SATURDAY)) + num_days
    )
    num_weekends = floor(offset_from_monday / 5).cast("int")
    return date_add(day, offset_from_monday + 2 * num_weekends - weekday)


def utc_date(timestamp: Column) -> Column:
    """Return a timestamp's UTC date, or its local date if shifted with ``from_utc_timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_iana_timezone(zone: Column) -> Column:
    """Check whether a string is an IANA time zone name. Offsets such as '+09:00' are rejected."""
    zone_ids_text = reflect(lit("java.time.ZoneId"), lit("getAvailableZoneIds"))
    zone_ids = split(btrim(zone_ids_text, lit("[]")), ", ")
    return array_contains(zone_ids, zone) | zone.isin(*FIXED_OFFSET_ZONES)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(day, "month")
