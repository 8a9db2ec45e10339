"""Jobs that parse fixture search responses, quarantine malformed ones, and maintain the fixture catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.lookups import mark_current, parse_responses
from airledger.sources.batches import BatchTable, build_batch_spec
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize
from airledger.sources.store import Store, TableSpec

DEAD_LETTERS = TableSpec(
    "dead_letters",
    "fetched_on date, response_id bigint, lookup_key string, fetched_at timestamp_ntz, pos int, error_code string,"
    " body string",
    ("fetched_on",),
)
CATALOGUE = build_batch_spec(
    "fixture_catalogue",
    "fixture_id string, lookup_key string, response_id bigint, pos int, postponed boolean,"
    " ever_postponed boolean, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz",
)


def parse_and_quarantine(store: Store, responses: DataFrame) -> DataFrame:
    """Parse and deduplicate responses, writing error rows and their bodies to the dead-letter table."""
    parsed = parse_responses(responses).withColumn(
        "body", F.expr("IF(status = 'error', body, NULL)")
    )
    parsed = materialize(parsed.distinct())
    errors = parsed.filter("status = 'error'").withColumn(
        "fetched_on", F.to_date("fetched_at")
    )
    store[DEAD_LETTERS].upsert(errors, lambda df: df.distinct())
    return parsed.drop("body")


def _summarize(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per fixture. The output has the same columns as the input, so it can be re-aggregated."""
    return (
        observations.groupBy("fixture_id")
        .agg(
            F.expr(
                "max(struct(last_fetched_at, response_id, pos, lookup_key, postponed)) AS last"
            ),
            F.expr("bool_or(ever_postponed) AS ever_postponed"),
            F.expr("min(first_fetched_at) AS first_fetched_at"),
        )
        .select("fixture_id", "last.*", "ever_postponed", "first_fetched_at")
    )


def merge_into_catalogue(store: Store, responses: DataFrame) -> None:
    """Idempotently upsert a batch of responses. A late-arriving response never overwrites a newer one."""
    observations = (
        parse_responses(responses)
        .filter("fixture_id IS NOT NULL")
        .selectExpr(
            *("fixture_id", "lookup_key", "response_id", "pos"),
            "status = 'postponed' AS postponed",
            "status = 'postponed' AS ever_postponed",
            "fetched_at AS first_fetched_at",
            "fetched_at AS last_fetched_at",
        )
    )
    catalogue = BatchTable(store[CATALOGUE], _summarize)
    catalogue.append(_summarize(observations), catalogue.next_batch_id())


def read_catalogue(store: Store) -> DataFrame:
    return (
        BatchTable(store[CATALOGUE], _summarize)
        .read()
        .select(
            "fixture_id",
            "lookup_key",
            "response_id",
            "postponed",
            "ever_postponed",
            "first_fetched_at",
            "last_fetched_at",
        )
    )


def parse_lookup_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each entry of every search response into a live fixture, a postponed fixture or an error code."""
    inputs = InputTables(spark, data_dir)
    parsed = parse_and_quarantine(
        Store(spark, output_dir), inputs.spread("lookup_responses")
    )
    return mark_current(parsed, inputs["lookup_responses"]).select(
        "response_id",
        "pos",
        "lookup_key",
        "fetched_at",
        "is_current",
        "status",
        "fixture_id",
        "error_code",
    )


def upsert_fixture_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the stored catalogue from earlier responses, upsert the last day's responses, and return the result."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    fetched_on = F.to_date("fetched_at")
    last_day = F.lit(inputs["lookup_responses"].agg(F.max(fetched_on)).collect()[0][0])
    for batch_filter in (fetched_on < last_day, fetched_on == last_day):
        merge_into_catalogue(
            store, inputs.spread("lookup_responses").filter(batch_filter)
        )
    return read_catalogue(store)
