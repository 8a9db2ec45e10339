"""Reports on listing air dates: year rollover errors, mixed date formats and lead times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.dates import (
    DEFAULT_YEAR,
    timestamp_from_minutes,
    nearest_date,
    whole_minutes,
)
from airledger.functions.free_dates import (
    date_parts,
    parts_to_date,
    parts_to_minutes,
    normalize_text,
    time_parts,
)
from airledger.operators.joins import join_on
from airledger.operators.projection import compute_once
from airledger.plans.resolve import get_dated_listings, with_air_times
from airledger.sources.inputs import InputTables

LEAD_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Keeps the relative rank error of each quantile within 0.1%.
_QUANTILE_ACCURACY = 2000

# The same day in another year can only be closer to the snapshot date if the air date is about half a year or more away.
_HALF_YEAR_DAYS = 182


def find_wrong_year_listings(dated_listings: DataFrame) -> DataFrame:
    """Return listings whose month and day fall closer to the snapshot date in a year other than the assumed one."""
    air_date = F.col("air_date")
    snapshot_date = F.col("snapshot_date")
    candidates = dated_listings.filter(
        F.abs(F.datediff(air_date, snapshot_date)) >= _HALF_YEAR_DAYS
    )
    return (
        compute_once(
            candidates,
            repaired_date=nearest_date(
                F.month(air_date), F.day(air_date), snapshot_date
            ),
        )
        .filter("repaired_date != air_date")
        .selectExpr(
            *(
                "seq",
                "snapshot_date",
                "channel",
                "air_date AS fixed_date",
                "repaired_date",
            ),
            "air_date < snapshot_date AND repaired_date >= snapshot_date AS now_upcoming",
        )
    )


def parse_mixed_format_dates(listings: DataFrame) -> DataFrame:
    """Detect each row's formats and add ``date_form``, ``time_form``, ``air_date``, ``air_at`` and ``status``.

    The status is ``ok``, ``date_only`` if only the time is unknown, ``missing`` if ``date_text`` is null, else ``bad``.
    A snapshot has few distinct date strings, so each is parsed once and joined back.
    """
    distinct_dates = (
        listings.select("snapshot_date", "date_text")
        .distinct()
        .withColumn("text", normalize_text(F.col("date_text")))
    )
    distinct_dates = compute_once(
        distinct_dates, parts=date_parts(F.col("text"))
    ).select(
        "snapshot_date",
        "date_text",
        F.expr("parts[0] AS date_form"),
        parts_to_date(F.col("parts"), F.col("snapshot_date")).alias("air_date"),
    )
    dated_listings = join_on(
        listings, distinct_dates, ["snapshot_date", "date_text"], "left"
    )
    dated_listings = dated_listings.withColumn(
        "text", normalize_text(F.col("time_text"))
    )
    status_sql = "IF(air_date IS NULL, nvl2(date_text, 'bad', 'missing'), nvl2(parts, 'ok', 'date_only'))"
    derived_columns = {
        "time_form": F.expr("parts[0]"),
        "air_at": timestamp_from_minutes(
            F.col("air_date"), parts_to_minutes(F.col("parts"))
        ),
        "status": F.expr(status_sql),
    }
    return (
        compute_once(dated_listings, parts=time_parts(F.col("text")))
        .withColumns(derived_columns)
        .drop("text", "parts")
    )


def estimate_lead_times(timed_listings: DataFrame) -> DataFrame:
    """Compute approximate quantiles, per sport, of the minutes from an airing's first listing to its start."""
    lead_times = (
        timed_listings.filter("sport IS NOT NULL AND landed_at <= air_at")
        .groupBy("sport", "channel", "comp", "teams", "air_at")
        .agg(whole_minutes(F.min("landed_at"), F.col("air_at")).alias("lead"))
    )
    summary = lead_times.groupBy("sport").agg(
        F.count("*").alias("airings"),
        F.percentile_approx(
            "lead", list(LEAD_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("lead").alias("max_minutes"),
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(LEAD_QUANTILES)
    ]
    return summary.selectExpr("sport", "airings", *quantile_exprs, "max_minutes")


def year_rollover_repair(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report listings misdated by the assumed year around New Year, with their likely correct date."""
    return find_wrong_year_listings(
        get_dated_listings(InputTables(spark, data_dir).listings(), year)
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-form date and time of each raw listing and report the detected formats."""
    return parse_mixed_format_dates(InputTables(spark, data_dir).listings()).select(
        "seq",
        "snapshot_date",
        "date_text",
        "time_text",
        "date_form",
        "time_form",
        "status",
        "air_date",
        "air_at",
    )


def approx_lead_time_quantiles(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report approximate listing lead time quantiles per sport, to help choose a scrape frequency."""
    return estimate_lead_times(
        with_air_times(InputTables(spark, data_dir).listings(), year)
    )
