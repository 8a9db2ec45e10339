"""Queries that run each operator on a full input table and return results compact enough to compare and audit.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.alignment import (
    align_tokens,
    count_pairs,
    groups_digest,
    score_links,
)
from airledger.llm.bpe import BytePairCodec, encode
from airledger.llm.encoders import (
    BYTE_LEVEL_FILE,
    MAX_CACHED_SEGMENTS,
    SENTENCEPIECE_FILE,
    ByteLevelEncoder,
    SentencePieceEncoder,
    tokenizer_file,
)
from airledger.llm.extraction.extractor import extract_main_text, layout_extractor
from airledger.llm.fill_in_middle import fill_in_middle, restore_text
from airledger.llm.frames import text_or_empty
from airledger.llm.jaccard import JaccardJoin
from airledger.llm.licenses import scan_licenses
from airledger.llm.mixing import SourceMix
from airledger.llm.quality import (
    BASE,
    compute_ablations,
    apply_policy,
    build_metrics_table,
)
from airledger.llm.search import quantize_vector, top_k
from airledger.llm.sharding import assign_shards
from airledger.llm.token_files import read_token_files, write_token_files
from airledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from airledger.sources.inputs import spread
from airledger.sources.scratch import materialize, create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents whose labels are excluded from training."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and its connected component's minimum id at 90% similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return JaccardJoin(docs, width=3, threshold=0.9).components()


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encode(
        docs, BytePairCodec.from_file(tokenizer_path), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and standard policies."""
    metrics_df = materialize(
        build_metrics_table(read_table(spark, data_dir, "documents"))
    )
    results_df = apply_policy(metrics_df).withColumn(
        "base_failed", BASE.failures() != 0
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(
        *leading_cols,
        *(name for name in results_df.columns if name not in leading_cols),
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words each policy would keep with each rule toggled, using only the stored metrics."""
    return compute_ablations(
        materialize(
            build_metrics_table(spread(read_table(spark, data_dir, "documents")))
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, with vectors quantized to steps of 1/64."""
    vector = quantize_vector(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches and labels. The score is the maximum containment, or 1 if a phrase matches."""
    return scan_licenses(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, notices.label)), ',') AS labels",
        "IF(size(phrases) > 0, 1D, coalesce(array_max(notices.containment), 0D)) AS score",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(
        spread(read_table(spark, data_dir, "pages")), layout_extractor()
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, returning each one's position, size and text checksum.

    Sharding is by row count rather than by key, so ``grown_shard`` (the assignment after adding a shard) is null.
    """
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(materialize(entries), shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    return SourceMix(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write binary token files, read them back, and return each document's offset, token count and checksum."""
    folder = output_dir or create_scratch_folder(spark)
    encoder = ByteLevelEncoder(tokenizer_file(BYTE_LEVEL_FILE, tokenizer_dir))
    write_token_files(read_table(spark, data_dir, "documents"), folder, encoder)
    tokens_df = read_token_files(spark, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the example and the restored text."""
    examples = fill_in_middle(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    return examples.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    cache_size = MAX_CACHED_SEGMENTS // 2
    encoder_a = ByteLevelEncoder(
        tokenizer_file(BYTE_LEVEL_FILE, tokenizer_dir),
        specials_as_text=True,
        memory_stretches=cache_size,
    )
    encoder_b = SentencePieceEncoder(
        tokenizer_file(SENTENCEPIECE_FILE, tokenizer_dir), memory_stretches=cache_size
    )
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    aligned = materialize(align_tokens(docs, encoder_a, encoder_b).drop("text"))
    pair_counts = materialize(count_pairs(aligned))
    return score_links(
        aligned.withColumn("groups_sha256", groups_digest()), pair_counts
    ).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "bigint(length(steps)) AS n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
