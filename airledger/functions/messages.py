"""Format and parse audit log messages."""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audit message templates. Existing logs and their consumers depend on the exact wording.
ADDED_MESSAGE = "*** %s vs %s on %s added."
POSTPONED_MESSAGE = "*** %s vs %s is postponed. ***"
ERROR_MESSAGE = "*** %s vs %s on %s cannot be found. Error Code: %s ***"

# The first group is greedy, so the channel is the text after the last " on ".
_LOG_MESSAGE_PATTERN = r"(?s)\A\*\*\* (.*) on (.*) (?:added\.|cannot be found\. Error Code: ([A-Z]) \*\*\*)\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def audit_message() -> Column:
    """Build the audit message for a publish outcome, or return null if the link already existed."""
    status = F.col("status")
    return (
        F.when(
            status == "added", F.format_string(ADDED_MESSAGE, "home", "away", "channel")
        )
        .when(status == "postponed", F.format_string(POSTPONED_MESSAGE, "home", "away"))
        .when(
            status == "error",
            F.format_string(ERROR_MESSAGE, "home", "away", "channel", "error_code"),
        )
    )


def message_fields(message: Column) -> dict[str, Column]:
    """Extract ``home``, ``away``, ``channel`` and ``error_code`` from an "added" or "error" message.

    ``away`` is null for any other text, and ``error_code`` is null for an "added" message.
    """
    teams = F.split(F.regexp_extract(message, _LOG_MESSAGE_PATTERN, 1), " vs ", 2)
    return {
        "home": F.get(teams, 0),
        "away": F.get(teams, 1),
        "channel": F.regexp_extract(message, _LOG_MESSAGE_PATTERN, 2),
        "error_code": F.nullif(
            F.regexp_extract(message, _LOG_MESSAGE_PATTERN, 3), F.lit("")
        ),
    }


def format_timestamp(day: Column, time_of_day: time) -> Column:
    """Format a date and time of day as ``YYYY-MM-DD HH:MM:SS``."""
    return F.concat(day.cast("string"), F.lit(f" {time_of_day:%H:%M:%S}"))


def parse_stamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` in exact ``YYYY-MM-DD HH:MM:SS`` format, or return null."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
