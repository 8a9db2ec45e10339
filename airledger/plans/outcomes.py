"""The publish outcome tables, and the step that inserts their new links into the link table.

A run or revision persists its outcomes before inserting the ``added`` links. An interruption between the two leaves
those links recorded as added but missing from the table, so every job inserts them before checking for new links.
"""

from airledger.plans.links import DAILY, REPUBLISH, insert_links, get_inserted_versions
from airledger.schemas import DayAndGroup
from airledger.sources.store import Store, TableSpec

_OUTCOME_SCHEMA = (
    "run_date date, grp string, row_no bigint, pos int, lookup_key string, channel string, home string, away string,"
    " fixture_id string, status string, error_code string"
)
OUTCOMES = TableSpec(
    "outcomes", f"{_OUTCOME_SCHEMA}, is_new boolean", ("run_date", "grp")
)
REVISIONS = TableSpec(
    "revised_outcomes",
    f"{_OUTCOME_SCHEMA}, newly_in_delta boolean, revision int",
    ("run_date", "grp", "revision"),
)


def find_unlinked_runs(store: Store) -> list[DayAndGroup]:
    """Return the published runs whose added links are not in the link table yet."""
    inserted = get_inserted_versions(store, DAILY)
    return [
        run
        for run, metadata in store[OUTCOMES].partitions().items()
        if metadata.version > inserted.get(run, 0)
    ]


def get_latest_revision(store: Store) -> tuple[int, list[DayAndGroup]]:
    """Return the latest revision number (0 if there is none) and the runs it revised."""
    partitions = store[REVISIONS].partitions()
    latest_revision = max((revision for _, _, revision in partitions), default=0)
    return latest_revision, [
        (day, grp) for day, grp, revision in partitions if revision == latest_revision
    ]


def link_stored_outcomes(store: Store) -> None:
    """Insert the pending links of every run and revision whose outcomes are already stored."""
    if runs := find_unlinked_runs(store):
        version = max(
            metadata.version for metadata in store[OUTCOMES].partitions().values()
        )
        insert_links(
            store,
            DAILY,
            store[OUTCOMES].read(runs).filter("status = 'added' AND is_new"),
            runs,
            version,
        )
    revision, runs = get_latest_revision(store)
    if runs and revision not in get_inserted_versions(store, REPUBLISH).values():
        outcomes = store[REVISIONS].read((*run, revision) for run in runs)
        insert_links(
            store, REPUBLISH, outcomes.filter("status = 'added'"), runs, revision
        )
