"""Exact Jaccard similarity self-join of documents on word shingles, using adaptive multi-match prefix filtering."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.frames import join_original_rows
from airledger.llm.prefixes import BITMAP_WORDS, CHUNK_BYTES, profile_documents
from airledger.operators.graphs import symmetrize_edges, connected_components
from airledger.operators.joins import TILE_ROWS, join_on, tiled_join
from airledger.sources.scratch import materialize, release_shuffles


class JaccardJoin:
    """Link documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A shingle set holds the distinct sequences of
    ``width`` words; a shorter text becomes a single shingle. Null or blank text has an empty set and matches nothing.
    Rows are compared on text only, so null and duplicate ids are safe, and duplicate rows are treated like any other
    exact duplicates. Other columns are ignored, and empty input produces empty results.

    Identical sets are deduplicated before pairing. Hashes are used only to generate candidate pairs, which are then
    verified against the actual words.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        chunk_bytes: int = CHUNK_BYTES,
        tile_rows: int = TILE_ROWS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive and the threshold above 0 and at most 1"
            )
        self._docs = docs
        self._width = width
        self._tile_rows = tile_rows
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._profiles = materialize(
            profile_documents(docs, width, self._threshold, chunk_bytes)
        )
        release_shuffles(docs.sparkSession)
        self._members = self._profiles.filter("set_id IS NOT NULL")
        self._sets = materialize(
            self._members.drop("row_key", "doc_id").dropDuplicates(["set_id"])
        )
        # Release again: the first call is too early if Spark's listeners still reference the finished job's plan.
        release_shuffles(docs.sparkSession)

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id, or null)."""
        return self._grouped().select(
            "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
        )

    def deduplicated(self) -> DataFrame:
        """Return one input row per connected component: the one with the smallest id, with nulls ordered last."""
        leader_keys = (
            self._grouped()
            .filter("row_key = leader.row_key")
            .select("row_key")
            .distinct()
        )
        release_shuffles(leader_keys.sparkSession)
        return join_original_rows(leader_keys, self._docs).select("row.*")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and the ``set_id`` its duplicates share. Null implies no duplicates or links."""
        return self._profiles.select("doc_id", "set_id")

    def links(self) -> DataFrame:
        """Return each similar pair of distinct sets once: ``set_id``, ``other_id``, ``n_shared`` and ``n_either``."""
        return self._links_across(self._sets.withColumn("family", F.col("set_id")))

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches, including duplicates."""
        row_counts = self._members.groupBy("set_id").agg(F.count("*").alias("copies"))
        edges = symmetrize_edges(
            self.links().selectExpr("set_id AS node", "other_id AS other")
        )
        neighbor_counts = join_on(
            edges, row_counts.toDF("other", "copies"), ["other"]
        ).select("node", "copies")
        totals = (
            row_counts.selectExpr("set_id", "copies - 1")
            .union(neighbor_counts)
            .groupBy("set_id")
            .sum()
        )
        linked = join_on(
            self._members, totals.toDF("set_id", "n_links"), ["set_id"]
        ).select("doc_id", "n_links")
        return linked.union(
            self._profiles.filter("set_id IS NULL").selectExpr("doc_id", "0")
        )

    def _grouped(self) -> DataFrame:
        """Return every row with the representative (``leader``) of its connected component.

        Edges between already connected sets are redundant. Each set is therefore first compared with a single hub,
        which clusters near-duplicates into a ``family`` in linear time. The full join then skips intra-family pairs.
        """
        hub_links = materialize(
            self._links_to_hubs().selectExpr("set_id", "other_id AS hub")
        )
        families = self._sets.join(hub_links, "set_id", "left").withColumn(
            "family", F.coalesce("hub", "set_id")
        )
        hub_edges = hub_links.join(
            hub_links.selectExpr("hub AS set_id").distinct(), "set_id"
        )
        edges = (
            self._links_across(families, "family", "other_family")
            .select("family", "other_family")
            .union(hub_edges)
        )
        roots = connected_components(edges.toDF("node", "other")).toDF("family", "root")
        set_roots = join_on(families, roots, ["family"], "left").selectExpr(
            "set_id", "coalesce(root, family) AS root"
        )

        sort_key = F.expr("struct(doc_id IS NULL AS has_no_id, doc_id, row_key)")
        columns = ["row_key", "doc_id", "n_shingles"]
        members = materialize(
            join_on(self._members, set_roots, ["set_id"]).select(*columns, "root")
        )
        leaders = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
        singletons = self._profiles.filter("set_id IS NULL").select(*columns, sort_key)
        return (
            join_on(members, leaders, ["root"])
            .select(*columns, "leader")
            .union(singletons)
        )

    def _links_to_hubs(self) -> DataFrame:
        """Return at most one link per set, to its best candidate hub. A shingle's hub is its lowest-rarity set."""
        postings = _build_postings(self._sets.withColumn("family", F.col("set_id")))
        hubs = postings.groupBy("shingle").agg(
            F.min("one").alias("other"), F.count("*").alias("sets")
        )
        matches = join_on(postings, hubs.filter("sets > 1"), ["shingle"]).filter(
            "one.set_id != other.set_id"
        )
        best_hub = F.max(F.struct("found", "other_id"))["other_id"].alias("other_id")
        return self._verified(self._candidates(matches).groupBy("set_id").agg(best_hub))

    def _links_across(self, sets: DataFrame, *extra_columns: str) -> DataFrame:
        """Return all cross-family links. For each shingle, sets in its hub's family are indexed but never probe."""
        postings = _build_postings(sets)
        shingle_stats = postings.groupBy("shingle").agg(
            F.expr("min(struct(one.rarity, one.set_id, one.family)).family AS main"),
            F.expr("min(one.family) != max(one.family) AS is_mixed"),
        )
        postings = materialize(
            join_on(
                postings, shingle_stats.filter("is_mixed").drop("is_mixed"), ["shingle"]
            )
        )
        probes = postings.filter("one.family != main")
        index = postings.selectExpr("shingle", "one AS other")
        matches = (
            tiled_join(probes, index, ["shingle"], self._tile_rows)
            .filter("other.family = main OR one.family < other.family")
            # The probe side varies by shingle, so order each pair canonically to count its matches together.
            .selectExpr("one.family < other.family AS in_order", "one", "other")
            .selectExpr(
                "IF(in_order, one, other) AS one", "IF(in_order, other, one) AS other"
            )
        )
        return self._verified(
            self._candidates(matches).select("set_id", "other_id", *extra_columns)
        )

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return candidate pairs whose prefix match count reaches the lower of the two sets' required counts."""
        num, denom = self._threshold.as_integer_ratio()
        overlap = (
            f"(({num} * (one.size + other.size) + {num + denom - 1}) DIV {num + denom})"
        )
        required = "least(one.matches, other.matches)"
        # Bitmap filter: each differing bit implies a shingle that is in only one of the two sets.
        hamming = " + ".join(
            f"bit_count(one.bitmap[{word}] ^ other.bitmap[{word}])"
            for word in range(BITMAP_WORDS)
        )
        return (
            matches.filter(
                f"greatest(one.position - one.size, other.position - other.size) < {required} - {overlap}"
            )
            .filter(f"{overlap} <= least(one.size, other.size)")
            .filter(f"{hamming} <= one.size + other.size - 2 * {overlap}")
            .selectExpr(
                "one.set_id",
                "other.set_id AS other_id",
                "one.family",
                "other.family AS other_family",
                f"{required} AS wanted",
            )
            .groupBy("set_id", "other_id", "family", "other_family", "wanted")
            .agg(F.count("*").alias("found"))
            .filter("found >= wanted")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        width = self._width

        @F.arrow_udf("bigint")
        def count_shared(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            pairs = zip(
                texts.cast(pa.binary()), other_texts.cast(pa.binary()), strict=True
            )
            shared = (
                _shingles(text.as_py(), width) & _shingles(other.as_py(), width)
                for text, other in pairs
            )
            return pa.array(list(map(len, shared)), pa.int64())

        # Rename every column on both sides so that their plans are identical and Spark reuses one shuffle.
        texts = self._sets.select("set_id", "n_shingles", "text")
        # Join the hub's text last, when its skewed partition is large enough for AQE to split.
        pairs = join_on(
            candidates, texts.toDF("set_id", "own_shingles", "own_text"), ["set_id"]
        )
        pairs = join_on(
            pairs, texts.toDF("other_id", "other_shingles", "other_text"), ["other_id"]
        )
        return (
            pairs.withColumn(
                "n_shared", count_shared.asNondeterministic()("own_text", "other_text")
            )
            .withColumn("n_either", F.expr("own_shingles + other_shingles - n_shared"))
            .filter(
                F.col("n_shared") * self._threshold.denominator
                >= F.col("n_either") * self._threshold.numerator
            )
            .select(*candidates.columns, "n_shared", "n_either")
        )


def _build_postings(sets: DataFrame) -> DataFrame:
    posting = "struct(rarity, set_id, family, n_shingles AS size, skipped + place AS position, matches, bitmap) AS one"
    return sets.selectExpr("*", "posexplode(prefix) AS (place, shingle)").selectExpr(
        "shingle", posting
    )


def _shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
