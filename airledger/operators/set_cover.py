"""Distributed greedy set cover for many independent problems of any size."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.dedup import keep_first
from airledger.operators.joins import join_on
from airledger.operators.ranking import with_row_number
from airledger.sources.scratch import materialize, create_scratch_folder

# Below this row count, rescanning the members in an iteration is cheaper than rewriting them.
_SHRINK_THRESHOLD = 2000


def greedy_cover(members: DataFrame) -> DataFrame:
    """For each ``problem``, repeatedly select the ``owner`` with the most uncovered ``item``s, the smallest on a tie.

    Returns each pick's ``pick_no``, the number of items it ``gained`` and the number ``remaining`` after it.

    Marginal gains never increase, so an owner that ranks first for all of its items keeps them until it is selected.
    Each iteration selects all such owners across all problems, appends the items they cover to a table, and
    subtracts only those items from the other owners' gains. Whenever half of the member rows are covered, the rest
    are materialized so that later iterations scan less data. Finally, sorting the picks by gain restores the order
    of the sequential greedy algorithm.
    """
    spark = members.sparkSession
    owner_key = ["problem", "owner"]
    item_key = ["item"]
    uncovered = members = materialize(_with_item_ids(members))
    ranks = materialize(members.groupBy(*owner_key).agg((-F.count("*")).alias("rank")))
    covered_path = create_scratch_folder(spark)
    member_count, first_step = members.count(), 0
    for step in count():
        best_owners = keep_first(
            join_on(uncovered, ranks, owner_key), item_key, ["rank", "owner"]
        )
        selected = (
            best_owners.groupBy(*owner_key, "rank").count().filter("count = -rank")
        )
        newly_covered = join_on(
            best_owners, selected, [*owner_key, "rank"], "left_semi"
        ).withColumn("step", F.lit(step))
        newly_covered.write.mode("append").partitionBy("step").parquet(covered_path)
        covered = spark.read.schema(newly_covered.schema).parquet(covered_path)
        covered_members = join_on(
            members,
            covered.filter(f"step = {step}").select(*item_key),
            item_key,
            "left_semi",
        )
        ranks = (
            ranks.union(covered_members.select(*owner_key, F.lit(1)))
            .groupBy(*owner_key)
            .agg(F.sum("rank").alias("rank"))
        )
        ranks = materialize(ranks.filter("rank < 0"))
        if not (uncovered_count := ranks.agg(-F.sum("rank")).collect()[0][0]):
            return _number_picks(
                materialize(
                    covered.groupBy(*owner_key).agg(F.count("*").alias("gained"))
                )
            )
        uncovered = join_on(
            members,
            covered.filter(f"step >= {first_step}").select(*item_key),
            item_key,
            "left_anti",
        )
        if member_count >= max(2 * uncovered_count, _SHRINK_THRESHOLD):
            uncovered = members = materialize(uncovered)
            member_count = uncovered_count
            first_step = step + 1


def _with_item_ids(members: DataFrame) -> DataFrame:
    """Deduplicate members and replace each item, which may be wide, with a numeric ID unique across all problems."""
    items = members.groupBy("item", "problem").agg(
        F.collect_set(F.struct("owner")).alias("owners")
    )
    return items.withColumn("item", F.monotonically_increasing_id()).select(
        "problem", F.inline("owners"), "item"
    )


def _number_picks(picks: DataFrame) -> DataFrame:
    # Distinct gains sum to at most the item count, so each window partition is small regardless of the number of picks.
    gain_window = Window.partitionBy("problem").orderBy(F.desc("gained"))
    smaller_gains_window = gain_window.rowsBetween(1, Window.unboundedFollowing)
    gain_stats = (
        picks.groupBy("problem", "gained")
        .agg(F.count("*").alias("picks"))
        .select(
            "problem",
            "gained",
            F.sum("picks").over(gain_window).alias("last_pick_no"),
            F.sum(F.expr("picks * gained"))
            .over(smaller_gains_window)
            .alias("gained_later"),
        )
    )
    numbered = with_row_number(
        picks, ["problem"], [F.desc("gained"), "owner"], "pick_no", start=1
    )
    return join_on(numbered, gain_stats, ["problem", "gained"]).selectExpr(
        "problem",
        "int(pick_no) AS pick_no",
        "owner",
        "gained",
        "(last_pick_no - pick_no) * gained + coalesce(gained_later, 0) AS remaining",
    )
