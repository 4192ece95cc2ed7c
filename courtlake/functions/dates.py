"""Helpers for seasons, game dates, playing time and run stamps."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A season starts in September and is named after the year in which it starts.
FIRST_MONTH_OF_SEASON = 9
RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def season_year_at(timestamp: Column | str) -> Column:
    """Return the season year of a date or timestamp column."""
    return F.year(timestamp) - (F.month(timestamp) < FIRST_MONTH_OF_SEASON).cast("int")


def season_year_on(day: date) -> int:
    """Return the season year of a Python date, matching `season_year_at`."""
    return day.year - (day.month < FIRST_MONTH_OF_SEASON)


def season_suffix(season_code: Column | str) -> Column:
    """Return the last four characters of a season code, normally its year."""
    return F.right(season_code, F.lit(4))


def season_year(season_code: Column | str) -> Column:
    """Extract the year from a season code; null unless the code ends in four digits."""
    suffix = season_suffix(season_code)
    return F.when(suffix.rlike("[0-9]{4}"), suffix.try_cast("int"))


def competition(season_code: Column | str) -> Column:
    """Strip the year suffix from a season code."""
    return F.regexp_replace(season_code, r"[0-9]{4}\z", "")


def reorder_date_year_first(feed_date: Column | str) -> Column:
    """Reformat a feed date such as `5/1/2025` as `2025-1-5`, without padding or validation."""
    return F.array_join(F.reverse(F.split(feed_date, "/")), "-")


def try_parse_date(date_str: Column) -> Column:
    """Parse a `year-month-day` string; null if it is malformed or not a valid calendar date."""
    is_well_formed = date_str.rlike(r"^(19|[2-9][0-9])[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(is_well_formed, date_str.try_cast("date"))


def seconds_played(minutes: Column) -> Column:
    """Convert `MM:SS` playing time to seconds; null for any other format."""
    whole_minutes = F.substring_index(minutes, ":", 1).try_cast("bigint")
    seconds = F.substring_index(minutes, ":", -1).try_cast("bigint")
    return F.when(
        minutes.rlike(r"^[0-9]{1,3}:[0-5][0-9]\z"), whole_minutes * 60 + seconds
    )


def run_stamp(timestamp: Column) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss`.

    Uses a string cast because `date_format` converts through the session time zone and would
    shift timestamps that fall in a daylight saving gap.
    """
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " -:", "_")


def run_stamp_now() -> str:
    """Return the run stamp for the current time."""
    return datetime.now().strftime(RUN_STAMP_FORMAT)
