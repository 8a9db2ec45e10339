"""Reconcile a store against a later export of the fixture database's links.

The outbox records what it handed off and what the submitting tool acknowledged, but only an export confirms delivery.
The tool may have stopped between submitting a batch and acknowledging it, a submission may have failed silently, and
other users also link channels. Each batched link is therefore in one of three states:

- ``arrived``: the link is in the export.
- ``waiting``: the link is not in the export, and its batch is still unacknowledged.
- ``missing``: the link is not in the export although its batch was acknowledged. It is not retried, because someone
  may have deleted it deliberately, or the export may predate the acknowledgement.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.bloom import apply_bloom_filter
from airledger.operators.joins import join_on
from airledger.plans.links import (
    INITIAL,
    LINKS,
    NO_RUN,
    select_new_links,
    insert_links,
    init_link_table,
    with_null_run,
)
from airledger.plans.outcomes import link_stored_outcomes
from airledger.plans.submission import (
    ACKNOWLEDGED,
    BATCH_KEY,
    BATCH_SCHEMA,
    BATCHES,
    SERIES_KEY,
    acknowledge_all,
)
from airledger.schemas import LINK
from airledger.session import run_concurrently
from airledger.sources.scratch import scratch_scope
from airledger.sources.store import Store, TableSpec

STATES = ("arrived", "waiting", "missing")

DELIVERIES = TableSpec(
    "deliveries",
    f"{BATCH_SCHEMA}, item_no int, fixture_id string, channel string, state string",
)


def compute_delivery_states(
    batched: DataFrame, acknowledged: DataFrame, exported: DataFrame
) -> DataFrame:
    """Return each batched link with its delivery ``state``. A Bloom filter prunes the export before the shuffle."""
    candidates = apply_bloom_filter(
        exported.select(*LINK), batched.select(*LINK)
    ).distinct()
    joined = join_on(
        batched.select(*BATCH_KEY, "item_no", *LINK),
        candidates.withColumn("is_in", F.lit(True)),
        LINK,
        "left",
    )
    joined = join_on(
        joined,
        acknowledged.withColumn("is_acknowledged", F.lit(True)),
        BATCH_KEY,
        "left",
    )
    state_expr = "CASE WHEN is_in THEN 'arrived' WHEN is_acknowledged THEN 'missing' ELSE 'waiting' END AS state"
    return joined.selectExpr(*BATCH_KEY, "item_no", *LINK, state_expr)


def summarize_backlog(deliveries: DataFrame) -> DataFrame:
    """Summarize each job, run date and group: total and pending batches, the next batch, and link counts by state."""
    return (
        _count_states_by_batch(deliveries)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("batches"),
            F.expr("count_if(waiting > 0) AS pending_batches"),
            F.expr("min(batch_no) FILTER (WHERE waiting > 0) AS next_batch"),
            *(F.sum(state).alias(state) for state in STATES),
        )
    )


def _count_states_by_batch(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*BATCH_KEY).agg(
        *(F.count_if(F.col("state") == state).alias(state) for state in STATES)
    )


@scratch_scope()
def import_links(store: Store, exported: DataFrame) -> None:
    """Insert exported links missing from the link table, so jobs treat them as present and never batch them."""
    init_link_table(store, exported)
    link_stored_outcomes(store)
    valid_links = with_null_run(exported.filter("channel IS NOT NULL"))
    insert_links(
        store,
        INITIAL,
        select_new_links(valid_links, store[LINKS].read(in_buckets=True), []),
        [NO_RUN],
        1,
    )


def reconcile(store: Store, exported: DataFrame) -> DataFrame:
    """Reconcile the store with an export, and return every batched link with its stored ``state``.

    Imports externally created links and acknowledges batches whose links have all arrived. Batches are never
    modified, and the operation is idempotent, even after an interruption.
    """

    def reconcile_batches() -> None:
        store[DELIVERIES].replace(
            compute_delivery_states(
                store[BATCHES].read(), store[ACKNOWLEDGED].read(), exported
            )
        )
        acknowledge_all(
            store,
            _count_states_by_batch(store[DELIVERIES].read()).filter("waiting = 0"),
        )

    run_concurrently(
        store.spark, lambda: import_links(store, exported), reconcile_batches
    )
    return store[DELIVERIES].read()
