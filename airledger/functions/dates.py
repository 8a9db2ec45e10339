"""Parsers for the guide's date and time formats, and date helpers for daily snapshots."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Headings don't include a year, so every run assumes one.
DEFAULT_YEAR = 2025

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def name_pattern(names: Iterable[str]) -> str:
    """Build a regex that matches any of the names or their three-letter abbreviations."""
    return "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in names) + ")"


_MONTH = name_pattern(MONTHS)
_HEADING_PATTERN = (
    rf"(?i)\A(?:{name_pattern(WEEKDAYS)},? )?(?:\d\d? {_MONTH}|{_MONTH} \d\d?)\z"
)
_TIME_PATTERN = (
    r"(?i)\A(?:(?:0?[1-9]|1[0-2]):[0-5]\d[ap]m|(?:[01]?\d|2[0-3]):[0-5]\d)\z"
)


def name_to_ordinal(name: Column, names: tuple[str, ...]) -> Column:
    """Return the 1-based index of a month or weekday in ``names`` by three-letter prefix, or 0 if not found."""
    return F.find_in_set(
        F.lower(F.substring(name, 1, 3)),
        F.lit(",".join(full_name[:3] for full_name in names)),
    )


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if the date is invalid."""
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def parse_heading_date(heading: Column, year: int = DEFAULT_YEAR) -> Column:
    """Parse a heading such as ``15 December`` or ``Mon, Dec 15`` to a date, or null. The weekday isn't validated."""
    tokens = F.substring_index(
        F.substring_index(heading, " ", -2), " ", 1
    ), F.substring_index(heading, " ", -1)
    # Digits sort before letters, so the day is the lesser of the last two tokens.
    day = F.least(*tokens)
    month = name_to_ordinal(F.greatest(*tokens), MONTHS)
    return F.when(
        heading.rlike(_HEADING_PATTERN), date_or_null(F.lit(year), month, day)
    )


def parse_time_minutes(time_text: Column) -> Column:
    """Parse a time such as ``7:30PM`` or ``19:30`` to minutes since midnight, or null if invalid."""
    hour = F.substring_index(time_text, ":", 1).try_cast("int")
    after_colon = F.substring_index(time_text, ":", -1)
    am_pm = F.substring(after_colon, 3, 1)
    hour_of_day = F.when(am_pm == "", hour).otherwise(
        hour % 12 + F.when(am_pm.isin("p", "P"), 12).otherwise(0)
    )
    return F.when(
        time_text.rlike(_TIME_PATTERN),
        hour_of_day * 60 + F.substring(after_colon, 1, 2).try_cast("int"),
    )


def timestamp_from_minutes(day: Column, minutes: Column) -> Column:
    """Build a ``timestamp_ntz`` from a date and minutes since midnight."""
    return day.cast("timestamp_ntz") + minutes.cast("interval minute")


def start_time(air_date: Column, time_text: Column) -> Column:
    """Return the start timestamp of a resolved broadcast."""
    return timestamp_from_minutes(air_date, parse_time_minutes(time_text))


def air_date(heading: Column, time_text: Column, year: int = DEFAULT_YEAR) -> Column:
    """Return a listing's air date, or null if its heading or time can't be parsed."""
    return F.when(time_text.rlike(_TIME_PATTERN), parse_heading_date(heading, year))


def date_status(heading: Column, time_text: Column, year: int = DEFAULT_YEAR) -> Column:
    """Return ``missing`` if the heading or time is null, ``bad`` if either can't be parsed, otherwise ``ok``."""
    return (
        F.when(heading.isNull() | time_text.isNull(), "missing")
        .when(air_date(heading, time_text, year).isNull(), "bad")
        .otherwise("ok")
    )


def air_time(
    heading: Column, time_text: Column, year: int = DEFAULT_YEAR, strict: bool = False
) -> Column:
    """Return a listing's start timestamp.

    Unparseable input returns null, or fails the job if ``strict`` is set. Null input always returns null.
    """
    start_ts = start_time(parse_heading_date(heading, year), time_text)
    if not strict:
        return start_ts
    parse_error = F.raise_error(
        F.format_string("Can't read the air time '%s' '%s'", heading, time_text)
    )
    return F.coalesce(
        start_ts, F.when(heading.isNotNull() & time_text.isNotNull(), parse_error)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in exact ``YYYY-MM-DD`` format, or return null."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def nearest_date(month: Column, day: Column, anchor: Column) -> Column:
    """Return the date with this month and day closest to ``anchor``, preferring the later date on a tie."""
    years = F.sequence(F.year(anchor) + 1, F.year(anchor) - 1)
    dates = F.array_compact(
        F.transform(years, lambda year: date_or_null(year, month, day))
    )
    ranked = F.transform(
        dates,
        lambda candidate, rank: F.struct(
            F.abs(F.datediff(candidate, anchor)), rank, candidate.alias("date")
        ),
    )
    return F.array_min(ranked)["date"]


def whole_minutes(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from one ``timestamp_ntz`` to a later one."""
    return (end - start).cast("interval minute").cast("bigint")


def snapshot_label(day: Column) -> Column:
    """Format a date for use in file names, e.g. ``2025_06_01``."""
    return F.translate(day.cast("string"), "-", "_")


def explode_days(days: Iterable[date]) -> Column:
    """Explode each row into one row per date in ``days``."""
    return F.explode(day_array(days))


def day_array(days: Iterable[date]) -> Column:
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in days)
    return F.expr(f"CAST(array({literals}) AS array<date>)")


def date_range(days: Iterable[date]) -> list[date]:
    """Return every date from the earliest to the latest of ``days``, inclusive."""
    days = sorted(days)
    return (
        [days[0] + timedelta(n) for n in range((days[-1] - days[0]).days + 1)]
        if days
        else []
    )
