"""Tables for frequent small appends, partitioned by batch and periodically compacted in a single job."""

from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.sources.store import Partition, Table, TableSpec

COMPACT_EVERY = 32


def build_batch_spec(name: str, schema: str, day: str | None = None) -> TableSpec:
    """Build a ``BatchTable`` spec for ``schema``, partitioned by the optional ``day`` column and ``batch_id``."""
    return TableSpec(
        name, f"{schema}, batch_id bigint", (day, "batch_id") if day else ("batch_id",)
    )


class BatchTable:
    """A table partitioned by batch, so that rerunning a batch overwrites its rows instead of duplicating them.

    If given, ``combine`` reduces the rows to one per key on read and compaction. It must be insensitive to
    duplicates and row order.
    """

    def __init__(
        self, table: Table, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ):
        self._table, self._combine = table, combine
        self._has_days = len(table.partition_by) > 1

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        days: Collection[date | None] = (None,),
        has_full_tasks: bool = False,
    ) -> None:
        """Write one batch. For a date-partitioned table, ``days`` must cover every date in ``rows``."""
        if batch_id % COMPACT_EVERY == 0:
            self.compact(before=batch_id)
        partitions = [self._partition(day, batch_id) for day in days]
        self._table.replace(
            rows.withColumn("batch_id", F.lit(batch_id)),
            partitions,
            has_full_tasks=has_full_tasks,
        )

    def compact(self, before: int) -> None:
        """Compact each day's batches with IDs below ``before`` into one, skipping days with only one such batch."""
        partitions_by_day = defaultdict(list)
        for day, batch_id in self._stored():
            if batch_id < before:
                partitions_by_day[day].append(self._partition(day, batch_id))
        to_compact = {
            day: partitions
            for day, partitions in partitions_by_day.items()
            if len(partitions) > 1
        }
        if old_partitions := list(chain(*to_compact.values())):
            compacted_df = self._combine(
                self._table.read(old_partitions).drop("batch_id")
            ).withColumn("batch_id", F.lit(before - 1))
            self._table.replace(
                compacted_df,
                [self._partition(day, before - 1) for day in to_compact],
                instead_of=old_partitions,
            )

    def next_batch_id(self) -> int:
        return 1 + max((batch_id for _, batch_id in self._stored()), default=-1)

    def days(self) -> list[date]:
        return sorted({day for day, _ in self._stored()})

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self._combine(self._rows(days, lambda _: True))

    def before(self, batch_id: int, days: Collection[date] | None = None) -> DataFrame:
        """Return the rows appended by batches before ``batch_id``."""
        return self._rows(days, lambda stored_id: stored_id < batch_id)

    def of(self, batch_id: int, days: Collection[date] | None = None) -> DataFrame:
        """Return the rows appended by batch ``batch_id``."""
        return self._rows(days, lambda stored_id: stored_id == batch_id)

    def _rows(
        self, days: Collection[date] | None, batch_filter: Callable[[int], bool]
    ) -> DataFrame:
        stored_batches = (
            (day, batch_id)
            for day, batch_id in self._stored()
            if days is None or day in days
        )
        partitions = [
            self._partition(day, batch_id)
            for day, batch_id in stored_batches
            if batch_filter(batch_id)
        ]
        return self._table.read(partitions).drop("batch_id")

    def _stored(self) -> list[tuple[date | None, int]]:
        return [
            partition if self._has_days else (None, partition)
            for partition in self._table.partitions()
        ]

    def _partition(self, day: date | None, batch_id: int) -> Partition:
        return (day, batch_id) if self._has_days else batch_id
