"""CSV audit logs for added links and failed searches."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.messages import message_fields, parse_stamp
from airledger.operators.projection import compute_once
from airledger.sources.csv_files import read_csv_files, write_csv_files
from airledger.sources.files import FileSystem
from airledger.sources.store import Store

# CSV header of each log, keyed by outcome status.
HEADERS = {
    "added": ("Timestamp", "AddedMessage"),
    "error": ("Timestamp", "ErrorMessage"),
}

# (run date, run number). A date can have several runs because its groups may be published separately.
Batch = tuple[date, int]


def parse_entries(entries_df: DataFrame) -> DataFrame:
    """Return the parseable entries with ``logged_at``, ``home``, ``away``, ``channel`` and any ``error_code``."""
    parsed_df = compute_once(
        entries_df,
        logged_at=parse_stamp(F.col("stamp_text")),
        **message_fields(F.col("message")),
    )
    return parsed_df.filter("logged_at IS NOT NULL AND away IS NOT NULL")


class AuditLog:
    """A folder of CSV files with headers, one per batch. Appending a batch is idempotent.

    A job with its own run numbering passes ``job``, which is added to its file names. Reads cover all jobs.
    """

    def __init__(self, store: Store, status: str, job: str = ""):
        self._spark = store.spark
        self._folder = store.folder(f"audit/{status}")
        self._fields = dict(zip(HEADERS[status], ("stamp_text", "message")))
        self._infix = f"_{job}_" if job else "_"

    def _file_name(self, run_date: date, run_no: int) -> str:
        return f"{run_date}{self._infix}{run_no:06d}.csv"

    def missing(self, batches: Iterable[Batch]) -> set[Batch]:
        existing_names = set(FileSystem(self._spark).names(self._folder))
        return {
            batch for batch in batches if self._file_name(*batch) not in existing_names
        }

    def append(
        self, entries_df: DataFrame, run_dates: Iterable[date], run_no: int
    ) -> None:
        """Append a run's ``stamp_text`` and ``message`` for each ``run_date``, skipping batches already logged."""
        if new_batches := self.missing((run_date, run_no) for run_date in run_dates):
            date_key = F.col("run_date").cast("string")
            paths = {
                str(run_date): self._file_name(run_date, run_no)
                for run_date, _ in sorted(new_batches)
            }
            write_csv_files(
                entries_df.filter(date_key.isin(list(paths))),
                self._folder,
                date_key,
                paths,
                self._fields,
            )

    def read(self) -> DataFrame:
        paths = [
            f"{self._folder}/{name}"
            for name in FileSystem(self._spark).names(self._folder)
            if name.endswith(".csv")
        ]
        return read_csv_files(self._spark, paths, self._fields).drop("file_url")
