"""Build a filtered, deduplicated, reweighted and tokenized training corpus from raw documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.bpe import BytePairCodec, encode
from airledger.llm.jaccard import JaccardJoin
from airledger.llm.mixing import SourceMix
from airledger.llm.quality import filter_by_policy
from airledger.llm.queries import read_table, train_toxicity_model
from airledger.llm.toxicity import filter_non_toxic
from airledger.sources.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``. Null texts are kept."""
    return filter_non_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id from each near-duplicate cluster.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Null, empty and wordless texts never match, so they are kept. Long texts are not truncated.
    """
    return JaccardJoin(docs).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match source weights that cycle through 5, 2 and 1.

    ``n_chars`` is recomputed if present. Null, empty and wordless texts contribute nothing and are dropped.
    A long text may span any number of blocks.
    """
    mixed_df = SourceMix(docs).documents()
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, ``n_tokens`` and ``decoded`` text. Null text yields no tokens."""
    encoded_df = encode(docs, BytePairCodec.from_file(), with_decoded=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Extra columns pass through; empty input gives empty output.

    Each stage's output is materialized in the shared folder, and its scratch tables are deleted immediately.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_dir = create_scratch_folder(spark)
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.mode("append").parquet(output_dir)
        docs = spark.read.schema(stage_df.schema).parquet(output_dir)
    return docs
