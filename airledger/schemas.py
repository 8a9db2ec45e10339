"""Input table schemas and the keys shared across jobs.

A *group* (``grp``) is one sport folder with its own aliases; it is not the ``sport`` column. A *listing* is
a row with the guide's source names. Resolving it produces *broadcasts*: fixtures on channels, with canonical names.
"""

from datetime import date

DayAndGroup = tuple[date, str]

INPUT_TABLES = {
    "guide_pages": "page_id bigint, snapshot_date date, channel string, fetched_at timestamp_ntz, html string",
    "raw_listings": (
        "seq bigint, snapshot_date date, date_text string, time_text string, sport string, teams string,"
        " comp string, channel string, landed_at timestamp_ntz"
    ),
    "channel_aliases": "source_name string, target_name string",
    "comp_aliases": "grp string, source_name string, target_name string",
    "team_aliases": "grp string, source_name string, target_name string",
    "alias_edits": (
        "edit_id bigint, edited_at timestamp_ntz, alias_kind string, grp string, edit_op string,"
        " source_name string, target_name string"
    ),
    "legacy_watchlist": "comp string",
    "lookup_responses": "response_id bigint, lookup_key string, fetched_at timestamp_ntz, body string",
    "broadcast_links": "fixture_id string, channel string",
    "snapshot_files": "file_path string, csv_text string",
    "audit_entries": "log_kind string, stamp_text string, message string",
}

# The seven canonical fields of a broadcast, in snapshot file column order.
CANONICAL_COLUMNS = (
    "air_date",
    "time_text",
    "sport",
    "channel",
    "comp",
    "home",
    "away",
)
CANONICAL_SCHEMA = "air_date date, time_text string, sport string, channel string, comp string, home string, away string"

SNAPSHOT_COLUMNS = ("grp", "snapshot_date", "seq", *CANONICAL_COLUMNS)
SNAPSHOT_SCHEMA = f"grp string, snapshot_date date, seq bigint, {CANONICAL_SCHEMA}"

FIXTURE_KEY = ("air_date", "comp", "home", "away")
LINK = ("fixture_id", "channel")
ALIAS_COLUMNS = ("kind", "grp", "source_name", "target_name")

# The delta comparison key includes the air date; the snapshot deduplication key does not. Neither includes the time.
BROADCAST_KEY = ("grp", "air_date", "channel", "comp", "home", "away")
BROADCAST_SCHEMA = (
    "grp string, air_date date, channel string, comp string, home string, away string"
)
SNAPSHOT_KEY = ("grp", "snapshot_date", "channel", "comp", "home", "away")
