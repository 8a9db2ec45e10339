"""Stratified sharding: shards of equal row count that preserve each source's proportion of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.frames import join_original_rows, with_row_key
from airledger.operators.joins import join_on
from airledger.operators.ranking import with_row_number
from airledger.sources.scratch import materialize

NUM_SHARDS = 8


def assign_shards(
    docs: DataFrame, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, by proportional stratified interleaving.

    Rows are ranked within each ``source`` by a seeded hash of ``doc_id``. Dividing the rank by the source's row count
    spreads each source evenly over the interval from 0 to 1. All rows are sorted by that fraction and split into
    ranges whose sizes differ by at most one, so every shard, and every range within it, preserves the source mix.
    Both rankings are range-partitioned sorts of narrow rows, so no source has to fit in a single task.

    A null source is its own stratum. Null and duplicate ids are ordered by the rest of the row. Every row gets a
    unique slot, including duplicate rows and texts. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    keys = materialize(
        with_row_key(docs).select(
            "row_key", "row.source", F.xxhash64(F.lit(seed), "row.doc_id").alias("draw")
        )
    )
    total_rows = max(keys.count(), 1)
    ranked = with_row_number(keys, ["source"], ["draw", "row_key"], "rank")
    ranked_with_counts = join_on(
        ranked, keys.groupBy("source").agg(F.count("*").alias("rows")), ["source"]
    )
    # Give each source its own offset; otherwise the smallest sources would all end up in the middle shard.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**20)) / 2**20
    fractions = ranked_with_counts.select(
        "row_key", ((F.col("rank") + offset) / F.col("rows")).alias("fraction")
    )
    assignments = (
        with_row_number(fractions, [], ["fraction", "row_key"], "position")
        .withColumn("shard", F.expr(f"int(position * {shards} DIV {total_rows})"))
        .withColumn(
            "slot",
            F.expr(f"position - (shard * {total_rows}L + {shards - 1}) DIV {shards}"),
        )
    )
    assigned_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        join_original_rows(assignments, docs)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int = NUM_SHARDS, seed: int = 0
) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order."""
    assign_shards(docs, shards, seed).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
