"""Lenient parsers for date headings and times that the strict parsers in ``dates`` reject.

Each format table maps a format name to a regex and a replacement template that puts its capture groups in a
standard order. Formats are tried in the order listed. To support a new format, add an entry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.dates import (
    MONTHS,
    WEEKDAYS,
    date_or_null,
    name_to_ordinal,
    name_pattern,
    nearest_date,
)
from airledger.functions.expressions import let

# Day offsets relative to the scrape date.
RELATIVE_DAYS = {"yesterday": -1, "today": 0, "tonight": 0, "tomorrow": 1}

_WEEKDAY = rf"(?:{name_pattern(WEEKDAYS)}|tues|weds|thurs?)"
_DAY_PREFIX = rf"(?:(?:{_WEEKDAY}|{'|'.join(RELATIVE_DAYS)})\.?,? )?"
_MONTH = rf"({name_pattern(MONTHS)}|sept)\.?"
_DAY = r"(\d\d?)(?:st|nd|rd|th|\.)?"
_YEAR = r"(?:,?[ -](\d{4}))?"

# Parts: year, month, day. Relative days and weekday names go in the day field.
_DATE_FORMATS = {
    "day_month": (
        rf"{_DAY_PREFIX}(?:the )?{_DAY}[ -]?(?:of )?{_MONTH}{_YEAR}",
        "$3|$2|$1",
    ),
    "month_day": (rf"{_DAY_PREFIX}{_MONTH}[ -]?(?:the )?{_DAY}{_YEAR}", "$3|$1|$2"),
    "year_first": (rf"{_DAY_PREFIX}(\d{{4}})[-/.](\d\d?)[-/.](\d\d?)", "$1|$2|$3"),
    "dotted": (rf"{_DAY_PREFIX}(\d\d?)\. ?(\d\d?)(?:\. ?(\d{{4}}|\d\d)?)?", "$3|$2|$1"),
    "numeric": (rf"{_DAY_PREFIX}(\d\d?)[-/](\d\d?)(?:[-/](\d{{4}}|\d\d))?", "$3|$1|$2"),
    "relative": (f"({'|'.join(RELATIVE_DAYS)})", "||$1"),
    "weekday": (rf"({_WEEKDAY})\.?", "||$1"),
}

# Parts: hour, minute, AM/PM marker.
_TIME_FORMATS = {
    "12_hour": (
        r"(0?[1-9]|1[0-2])(?:[:.]([0-5]\d)(?::[0-5]\d)?)? ?([ap])\.?m\.?",
        "$1|$2|$3",
    ),
    "24_hour": (
        r"([01]?\d|2[0-3])(?:[:.h]([0-5]\d)(?::[0-5]\d)?(?: ?h)?| ?h)",
        "$1|$2|",
    ),
    "noon": ("noon|midday", "12||p"),
    "midnight": ("midnight", "12||a"),
}


def _extract_parts(text: Column, formats: dict[str, tuple[str, str]]) -> Column:
    candidates = [
        F.when(
            text.rlike(rf"\A(?:{pattern})\z"),
            F.regexp_replace(text, rf"\A(?:{pattern})\z", f"{name}|{template}"),
        )
        for name, (pattern, template) in formats.items()
    ]
    return F.split(F.coalesce(*candidates), r"\|")


def normalize_text(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"[\s\xa0]+", " ")))


def date_parts(tidy_heading: Column) -> Column:
    """Parse a normalized heading into ``[format, year, month, day]``, or null if no format matches."""
    return _extract_parts(tidy_heading, _DATE_FORMATS)


def time_parts(tidy_time: Column) -> Column:
    """Parse a normalized time into ``[format, hour, minute, am_pm]``, or null if no format matches."""
    return _extract_parts(tidy_time, _TIME_FORMATS)


def _extract_year_month_day(parts: Column) -> tuple[Column, Column, Column]:
    """Extract the year, month and day, where present, from the output of ``date_parts``."""
    year = parts[1].try_cast("int")
    month = F.coalesce(parts[2].try_cast("int"), name_to_ordinal(parts[2], MONTHS))
    return (
        F.when(year < 100, year + 2000).otherwise(year),
        month,
        parts[3].try_cast("int"),
    )


def parse_freeform_air_date(heading: Column, time_text: Column, year: int) -> Column:
    """Return a listing's air date, or null if its heading or time can't be parsed.

    ``year`` is used when the heading has none. Parsing is independent of the scrape date, so text without a digit,
    such as "Today", is rejected. Two numbers separated by a slash or hyphen are parsed month first, unless the
    first is greater than 12.
    """

    def normalize_spacing(text: Column) -> Column:
        return normalize_text(
            F.regexp_replace(
                F.regexp_replace(text, r"(?U)\s+", " "), " (?=[-/:.,])|(?<=[-/:]) ", ""
            )
        )

    def to_date(parts: Column) -> Column:
        parsed_year, first, second = _extract_year_month_day(parts)
        is_day_first = (parts[0] == "numeric") & (first > 12)
        month = F.when(is_day_first, second).otherwise(first)
        day = F.when(is_day_first, first).otherwise(second)
        return date_or_null(F.coalesce(parsed_year, F.lit(year)), month, day)

    has_time = (
        time_text.rlike(r"\d")
        & let(normalize_spacing(time_text), time_parts).isNotNull()
    )
    return F.when(has_time, let(let(normalize_spacing(heading), date_parts), to_date))


def parts_to_date(parts: Column, scrape_date: Column) -> Column:
    """Convert the output of ``date_parts`` to a date, resolving ambiguity by proximity to the scrape date."""
    format_name, day_name = parts[0], parts[3]
    year, month, day = _extract_year_month_day(parts)

    def days_from_scrape(candidate: Column) -> Column:
        return F.abs(F.datediff(candidate, scrape_date))

    def resolve_date(month: Column, day: Column) -> Column:
        nearest = nearest_date(month, day, scrape_date)
        return F.when(year.isNotNull(), date_or_null(year, month, day)).when(
            days_from_scrape(nearest) < 365, nearest
        )

    parsed = resolve_date(month, day)
    swapped = resolve_date(day, month)
    offsets = F.create_map(
        *(F.lit(value) for pair in RELATIVE_DAYS.items() for value in pair)
    )
    return (
        F.when(format_name == "relative", scrape_date + offsets[day_name])
        .when(
            format_name == "weekday",
            scrape_date
            + F.pmod(
                name_to_ordinal(day_name, WEEKDAYS) - 1 - F.weekday(scrape_date), 7
            ),
        )
        .when(
            (format_name == "numeric")
            & (
                parsed.isNull() | (days_from_scrape(swapped) < days_from_scrape(parsed))
            ),
            swapped,
        )
        .otherwise(parsed)
    )


def parts_to_minutes(parts: Column) -> Column:
    """Convert the output of ``time_parts`` to minutes since midnight."""
    hour, am_pm = parts[1].cast("int"), parts[3]
    hour_of_day = F.when(am_pm == "", hour).otherwise(
        hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    )
    return hour_of_day * 60 + F.coalesce(parts[2].try_cast("int"), F.lit(0))
