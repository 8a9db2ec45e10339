"""Recover listings from pages whose layout has changed and no longer has date separators.

Each such page is split into records around its start times. A vocabulary for each field is learned from the pages
that still parse, and each column of the records is mapped to the most similar field.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.markup import extract_page_items, extract_page_records
from airledger.models.scoring import DECIMALS
from airledger.operators.joins import join_on
from airledger.plans.ingest import LISTING_FIELDS, items_to_listings
from airledger.session import use_small_batches
from airledger.sources.inputs import InputTables
from airledger.sources.scratch import materialize

# A column is dropped if its similarity to every field is below this threshold.
MIN_SIMILARITY = 0.3

# A page's own text dominates the score; other pages with the same record shape resolve ambiguous columns.
_OWN_WEIGHT = 2 / 3

# Mask digits so that times and day numbers match regardless of their values.
_WORDS_EXPR = r"explode(array_distinct(split(regexp_replace(lower(trim(text)), '\\d+', '9'), '\\s+'))) AS word"


def build_field_vocabulary(items: DataFrame) -> DataFrame:
    """For each ``word`` in the extracted listings, compute the ``share`` of its occurrences in each ``field``."""
    # Also learn the label between sport and teams, so that its column isn't mistaken for another field.
    listings = items_to_listings(items.withColumn("label", F.get("tokens", 2)))
    text_counts = (
        listings.unpivot([], [*LISTING_FIELDS, "label"], "field", "text")
        .groupBy("field", "text")
        .count()
    )
    word_counts = (
        text_counts.selectExpr("field", "count", _WORDS_EXPR)
        .groupBy("word", "field")
        .agg(F.sum("count").alias("uses"))
    )
    return word_counts.select(
        "word",
        "field",
        (F.col("uses") / F.sum("uses").over(Window.partitionBy("word"))).alias("share"),
    )


def infer_column_fields(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Infer the ``field`` for each page's ``shape`` and ``position``, keeping only mutual best matches."""
    column_key = ["page_id", "shape", "position"]
    words = cells.selectExpr(*column_key, _WORDS_EXPR)
    word_counts = words.groupBy(*column_key).agg(F.count("*").alias("words"))
    matched = (
        join_on(words, vocabulary, ["word"])
        .groupBy(*column_key, "field")
        .agg(F.sum("share").alias("matched"))
    )
    page_scores = matched.join(word_counts, column_key).withColumn(
        "own", F.expr("matched / words")
    )
    pooled_scores = page_scores.groupBy("shape", "position", "field").agg(
        F.sum("own").alias("total")
    )
    page_counts = word_counts.groupBy("shape", "position").agg(
        F.count("*").alias("pages")
    )
    scored = join_on(
        page_scores,
        join_on(pooled_scores, page_counts, ["shape", "position"]),
        ["shape", "position", "field"],
    ).withColumn(
        "resemblance",
        F.round(
            F.col("own") * _OWN_WEIGHT + F.expr("total / pages") * (1 - _OWN_WEIGHT),
            DECIMALS,
        ),
    )

    def rank_within(*partition_cols: str) -> Column:
        return F.row_number().over(
            Window.partitionBy("page_id", "shape", *partition_cols).orderBy(
                F.desc("resemblance"), "position", "field"
            )
        )

    ranked = scored.withColumns(
        {"for_column": rank_within("position"), "for_field": rank_within("field")}
    )
    return ranked.filter(
        f"for_column = 1 AND for_field = 1 AND resemblance >= {MIN_SIMILARITY}"
    ).select(*column_key, "field", "resemblance")


def recover_listings(pages: DataFrame) -> DataFrame:
    """Recover listings from pages with no extracted items. ``confidence`` is a listing's lowest field similarity."""
    use_small_batches(pages.sparkSession)
    page_cols = ["page_id", "snapshot_date", "channel"]
    parsed = pages.withColumn("items", extract_page_items(F.col("html")))
    parsed = materialize(
        parsed.select(
            *page_cols,
            "items",
            extract_page_records(F.expr("IF(size(items) = 0, html, NULL)")).alias(
                "records"
            ),
        )
    )
    cells = parsed.selectExpr(
        *page_cols, "posexplode(records) AS (item_no, record)"
    ).selectExpr(
        *page_cols,
        "item_no",
        "concat(record.tag, ' ', size(record.cells)) AS shape",
        "posexplode(record.cells) AS (position, text)",
    )
    column_mapping = infer_column_fields(
        cells, build_field_vocabulary(parsed.selectExpr("inline(items)"))
    )
    field_exprs = [
        F.expr(f"max(text) FILTER (WHERE field = '{field}') AS {field}")
        for field in LISTING_FIELDS
    ]
    listings = cells.join(column_mapping, ["page_id", "shape", "position"]).groupBy(
        "page_id", "item_no", "snapshot_date", "channel"
    )
    return listings.agg(*field_exprs, F.min("resemblance").alias("confidence")).filter(
        "time_text IS NOT NULL AND teams IS NOT NULL"
    )


def salvage_changed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover raw listings from the guide pages where the standard extraction finds nothing."""
    return recover_listings(InputTables(spark, data_dir).spread("guide_pages"))
