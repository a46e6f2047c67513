"""Date and time expressions. All use wall-clock time and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, make_dt_interval, typeof, weekday, when

HOURS_PER_DAY = 24
# Inclusive hour range of each day part, ordered by day part code.
DAY_PARTS = {
    "morning": (5, 10),
    "lunch": (11, 14),
    "evening": (15, 19),
    "night": (20, 23),
    "late_night": (0, 4),
}
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def parse_timestamp(value: Column) -> Column:
    """Parse a ``yyyy-MM-dd[ HH:mm:ss]`` string as ``timestamp_ntz``, returning null if invalid.

    Date and timestamp columns are cast without the format check.
    """
    text = value.cast("string")
    is_well_formed = (typeof(value) != "string") | text.rlike(_TIMESTAMP_PATTERN)
    return when(is_well_formed, value.try_cast("timestamp_ntz"))


def day_part_code(timestamp: Column) -> Column:
    """Return the index of the timestamp's day part in ``DAY_PARTS``."""
    code_by_hour = {
        hour: code
        for code, (first_hour, last_hour) in enumerate(DAY_PARTS.values())
        for hour in range(first_hour, last_hour + 1)
    }
    return lit([code_by_hour[hour] for hour in range(HOURS_PER_DAY)])[F.hour(timestamp)]


def day_part(timestamp: Column) -> Column:
    """Return the name of the timestamp's day part."""
    return lit(list(DAY_PARTS))[day_part_code(timestamp)]


def weekday_name(timestamp: Column) -> Column:
    """Return the English name of the day of the week."""
    return lit(list(WEEKDAYS))[weekday(timestamp)]


def is_weekend(timestamp: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(timestamp) >= WEEKDAYS.index("Saturday")).cast("int")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=F.hour(timestamp))


def years_between(start: Column, end: Column) -> Column:
    """Return elapsed years: the number of 24-hour days, rounded down, divided by 365.25."""
    return floor((end - start).cast("long") / 86_400) / 365.25
