"""Exact set similarity joins, with each set represented as (``owner``, ``item``) rows.

Sets are never collected in one place, and prefix filtering avoids comparing sets just because they share a frequent
item. With items sorted by ascending frequency, the first item that two similar sets share must be in the prefix of
both, or too few items would remain to reach the required overlap. Only prefix items are joined (Xiao, Wang, Lin and
Yu, "Efficient similarity joins for near duplicate detection", 2008); candidates are then verified on all items.

Many near-duplicate sets would still cost O(pairs * items). To avoid this, identical sets are deduplicated and each
set is first compared with a single hub. Sets that are similar to their hub form its cluster, and are then
represented by the few items in which they differ from it.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.graphs import connected_components
from airledger.operators.joins import join_on, tiled_join
from airledger.operators.ranking import with_row_number
from airledger.sources.scratch import materialize


def find_similar_pairs(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with at least ``min_size`` items and a Jaccard similarity of at least ``threshold``.

    ``members`` must be distinct and cheap to re-read. The result has ``owner_a`` < ``owner_b``, ``size_a``,
    ``size_b``, ``shared`` and ``similarity``.
    """
    clusters = _SetClusters(members, threshold, min_size)
    self_pairs = (
        clusters.copies.filter("owner != a.owner")
        .selectExpr("a", "a AS b", "a.size AS shared")
        .distinct()
    )
    pairs = materialize(
        clusters.pairs_across()
        .unionByName(clusters.pairs_within())
        .unionByName(self_pairs)
    )
    for side in "ab":
        pairs = materialize(
            tiled_join(pairs, clusters.copies.toDF(f"owner_{side}", side), [side])
        )
    struct_a, struct_b = (
        f"struct(owner_{side} AS owner, {side}.size)" for side in "ab"
    )
    return (
        pairs.filter("a != b OR owner_a < owner_b")
        .selectExpr(
            f"least({struct_a}, {struct_b}) AS a",
            f"greatest({struct_a}, {struct_b}) AS b",
            "shared",
        )
        .selectExpr(
            "a.owner AS owner_a",
            "b.owner AS owner_b",
            "a.size AS size_a",
            "b.size AS size_b",
            "shared",
        )
        .withColumn("similarity", F.expr("shared / (size_a + size_b - shared)"))
    )


def find_similar_groups(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return each ``owner`` in ``find_similar_pairs`` with its ``size`` and connected ``component``.

    Duplicate sets and clusters are connected by one edge per member, so their pairs are never enumerated.
    """
    clusters = _SetClusters(members, threshold, min_size)
    set_edges = (
        clusters.hubs.select("a", "hub")
        .union(clusters.pairs_across().select("a", "b"))
        .select("a.owner", "hub.owner")
    )
    edges = set_edges.union(clusters.copies.select("owner", "a.owner")).toDF(
        "node", "other"
    )
    return (
        connected_components(edges)
        .toDF("owner", "component")
        .join(clusters.copies.select("owner", "a.size"), "owner")
    )


class _SetClusters:
    """Clusters of distinct sets, with each set identified by a struct of its ``size`` and smallest ``owner``.

    ``copies`` maps each ``owner`` to its set ``a``. ``hubs`` maps each set ``a`` to the ``hub`` of its cluster, which
    may be the set itself, and the number of items ``shared`` with that hub.
    """

    def __init__(self, members: DataFrame, threshold: Fraction, min_size: int):
        # For a threshold of p / q, two sets must share p / (p + q) of their summed sizes, and p / q of the larger one.
        self._p, self._q = p, q = threshold.as_integer_ratio()
        checksum = F.expr(
            "struct(bit_xor(xxhash64(1, item)) AS high, bit_xor(xxhash64(2, item)) AS low) AS checksum"
        )
        sets = (
            members.groupBy("owner")
            .agg(F.count("*").alias("size"), checksum)
            .filter(F.col("size") >= min_size)
        )
        distinct_sets = sets.groupBy("checksum", "size").agg(
            F.expr("struct(size, min(owner) AS owner) AS a")
        )
        self.copies = materialize(
            join_on(sets, distinct_sets, ["checksum", "size"]).select("owner", "a")
        )
        self._items = join_on(
            members, self.copies.filter("owner = a.owner"), ["owner"]
        ).select("a", "item")

        shared_items = (
            self._items.groupBy("item")
            .agg(F.count("*").alias("sets"))
            .filter("sets > 1")
        )
        # ``ahead`` is the suffix length: the number of items from this one to the set's most frequent, inclusive.
        ranked = with_row_number(
            join_on(self._items, shared_items, ["item"]),
            ["a"],
            [F.desc("sets"), "item"],
            "ahead",
            1,
        )
        self._early = materialize(ranked.filter(f"ahead * {q} >= a.size * {p}"))

        # A set's candidate hub is the set with the fewest unshared items among those with a prefix item in common.
        ranks = self._early.groupBy("a").agg(
            F.expr("struct(a.size - max(ahead) AS own, a) AS rank")
        )
        item_hubs = (
            join_on(self._early, ranks, ["a"])
            .groupBy("item")
            .agg(F.min("rank").alias("rank"))
        )
        hub_candidates = (
            join_on(self._early, item_hubs, ["item"])
            .groupBy("a")
            .agg(F.expr("min(rank).a AS b"))
        )
        hub_matches = self._verified(hub_candidates.filter("a != b"))
        self.hubs = materialize(
            join_on(
                self.copies.filter("owner = a.owner"), hub_matches, ["a"], "left"
            ).selectExpr(
                "a", "coalesce(b, a) AS hub", "coalesce(shared, a.size) AS shared"
            )
        )

    def pairs_across(self) -> DataFrame:
        """Return similar pairs across clusters. Each item's dominant cluster is excluded from the probe side."""
        prefixes = join_on(self._early, self.hubs.drop("shared"), ["a"])
        clusters_by_item = prefixes.groupBy("item", "hub").count().groupBy("item")
        dominant_clusters = clusters_by_item.agg(
            F.expr("max(struct(count, hub)).hub AS main"),
            F.count("*").alias("families"),
        )
        prefixes = materialize(
            join_on(prefixes, dominant_clusters.filter("families > 1"), ["item"])
        )
        prefix_index = prefixes.selectExpr(
            "item", "a AS b", "hub AS hub_b", "ahead AS ahead_b"
        )
        return self._verified(
            tiled_join(prefixes.filter("hub != main"), prefix_index, ["item"])
            .filter(
                f"(hub_b = main OR hub < hub_b) AND {self._is_enough('least(ahead, ahead_b)')}"
            )
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    def pairs_within(self) -> DataFrame:
        """Return similar pairs within clusters, using each set's overlap and symmetric difference with its hub."""
        non_hub_sets = self.hubs.filter("a != hub")
        set_items = join_on(self._items, non_hub_sets, ["a"])
        hub_items = tiled_join(non_hub_sets, self._items.toDF("hub", "item"), ["hub"])
        differences = materialize(
            set_items.unionByName(hub_items)
            .groupBy("hub", "item", "a")
            .count()
            .filter("count = 1")
        )
        shared_diffs = tiled_join(
            differences,
            differences.selectExpr("hub", "item", "a AS b"),
            ["hub", "item"],
        )
        return (
            tiled_join(self.hubs, self.hubs.toDF("b", "hub", "shared_b"), ["hub"])
            .filter("a < b")
            .join(
                shared_diffs.filter("a < b")
                .groupBy("a", "b")
                .agg(F.count("*").alias("alike")),
                ["a", "b"],
                "left",
            )
            .selectExpr(
                "a", "b", "shared + shared_b - hub.size + coalesce(alike, 0) AS shared"
            )
            .filter(self._is_enough("shared"))
        )

    def _is_enough(self, overlap: str) -> str:
        return f"{overlap} * {self._p + self._q} >= (a.size + b.size) * {self._p}"

    def _verified(self, candidates: DataFrame) -> DataFrame:
        return (
            tiled_join(materialize(candidates), self._items, ["a"])
            .transform(join_on, self._items.toDF("b", "item"), ["b", "item"])
            .groupBy("a", "b")
            .agg(F.count("*").alias("shared"))
            .filter(self._is_enough("shared"))
        )
