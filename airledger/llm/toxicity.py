"""Score toxicity by the length-normalized log-likelihood ratio of toxic and non-toxic Kneser-Ney models.

Most words in a toxic text are non-toxic, so its likelihood is a mixture that draws each word from the toxic model at a
small rate and from the non-toxic model otherwise. This keeps slight topic or language differences between the classes
from accumulating over a long text, so words that are typical of toxic texts dominate the score.
Cross-validation selects the mixture rate, the n-gram order and discount, and the logistic calibration that converts
the ratio to a probability.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import release_memory, iter_slices
from airledger.llm.evidence import (
    build_bags_of_words,
    valid_utf8_text,
    text_hash,
    with_log_likelihood_ratios,
)
from airledger.llm.frames import hash_sample
from airledger.llm.kneser_ney import Smoothing, estimate_likelihood_ratios, word_ngrams
from airledger.sources.scratch import materialize, create_scratch_folder, scratch_scope

THRESHOLD = 0.7
MAX_LABELS = 500_000
SMOOTHINGS = tuple(
    Smoothing(order, discount) for order in (5, 7) for discount in (1.5, 3.0)
)

_NUM_FOLDS = 4
_RATES = tuple(10.0 ** (-step / 2) for step in range(11))


class Calibration(NamedTuple):
    """Logistic calibration of log-likelihood ratios, which are asinh-transformed first because they are heavy-tailed."""

    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def probability(self, log_ratio: Column) -> Column:
        # Spark's asinh loses precision for negative inputs.
        compressed = F.signum(log_ratio) * F.asinh(F.abs(log_ratio) / self.scale)
        return 1 / (1 + F.exp(-(self.slope * compressed + self.intercept)))


class ToxicityModel(NamedTuple):
    ratios: DataFrame
    smoothing: Smoothing
    rate: float
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    smoothings: Sequence[Smoothing] = SMOOTHINGS,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_labels`` ids and texts are sampled by hash, and every n-gram in those texts is counted. The model's
    ratios are stored in a scratch table that lives as long as the enclosing ``scratch_scope``, or else the application.

    Null ids and null labels are ignored. Texts are deduplicated and treated as toxic if any duplicate is labelled
    toxic. Unless both classes have examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    folder = create_scratch_folder(spark)
    best_index = 0
    rate = 1.0
    calibration = Calibration()
    with scratch_scope():
        examples = _build_training_examples(docs, labels, max_labels)
        class_counts = [
            _class_counts(held_out_fold) for held_out_fold in (*range(_NUM_FOLDS), None)
        ]
        ratios = materialize(
            estimate_likelihood_ratios(
                materialize(_count_ngrams(examples)), class_counts, smoothings
            )
        )
        candidates = [ratios.filter(f"smoothing = {i}") for i in range(len(smoothings))]
        all_folds_col = f"ratio_{_NUM_FOLDS}"
        if examples.select("toxic").distinct().count() == 2:
            _, calibration, rate, best_index = min(
                (
                    *_cross_validate(
                        examples, candidates[i].drop(all_folds_col), smoothing.order
                    ),
                    i,
                )
                for i, smoothing in enumerate(smoothings)
            )
        best_ratios = candidates[best_index].select("entry", "weight", all_folds_col)
        best_ratios.write.mode("append").parquet(folder)
    return ToxicityModel(
        spark.read.schema(best_ratios.schema).parquet(folder),
        smoothings[best_index],
        rate,
        calibration,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 when ``score >= threshold``.

    Only ``text`` is read, so identical texts get the same score. A null or wordless text favours neither class.
    Duplicate rows are preserved and empty input gives empty output. ``docs`` is scanned a second time for rare words
    that the broadcast part of a very large model doesn't cover.
    """
    with_ratios = with_log_likelihood_ratios(
        docs, "score", model.ratios, model.smoothing.order, [model.rate]
    )
    scored = with_ratios.withColumn(
        "score", model.calibration.probability(F.col("score")[0])
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_non_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the input rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return each labelled ``text`` with ``toxic`` and ``fold``, deduplicated by hash to avoid shuffling the text."""
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .transform(hash_sample, "doc_id", max_labels)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(labels), "doc_id")
        .withColumn("text", valid_utf8_text())
    )
    # Materialize so that every downstream read sees the same generated ids.
    labelled = materialize(
        labelled.withColumns(
            {"key": text_hash(), "serial": F.monotonically_increasing_id()}
        )
    )
    deduplicated = labelled.groupBy("key").agg(
        F.min("serial").alias("serial"), F.max("toxic").alias("toxic")
    )
    deduplicated = materialize(
        deduplicated.orderBy("key").limit(max_labels).drop("key")
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int").alias("fold")
    return (
        labelled.select("serial", "text")
        .join(F.broadcast(deduplicated), "serial")
        .select("text", "toxic", fold)
    )


def _split_by_fold_and_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Array]]:
    """Yield slices of example texts that share the same fold and class."""
    for batch in batches:
        for fold, toxic in np.ndindex(_NUM_FOLDS, 2):
            mask = pc.and_(
                pc.equal(batch["fold"], fold), pc.equal(batch["toxic"], toxic)
            )
            for texts in iter_slices(batch["text"].filter(mask)):
                yield fold, toxic, texts
        release_memory()


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count n-grams by fold and class. Each word counts once per text, however often it is repeated."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, toxic, texts in _split_by_fold_and_class(batches):
            bags = build_bags_of_words(texts)
            ngrams, offsets = word_ngrams(bags.vocabulary)
            encoded = pa.array(ngrams).dictionary_encode()
            counts = np.bincount(
                encoded.indices, np.repeat(np.bincount(bags.word), np.diff(offsets))
            ).astype(np.int64)
            cell = np.full(len(counts), 2 * fold + toxic, np.int32)
            yield pa.record_batch(
                {"gram": encoded.dictionary, "cell": cell, "count": counts}
            )

    agg_exprs = (
        F.expr(f"sum(IF(cell = {cell}, count, 0)) AS cell_{cell}")
        for cell in range(2 * _NUM_FOLDS)
    )
    return (
        examples.mapInArrow(count_partition, "gram bigint, cell int, count bigint")
        .groupBy("gram")
        .agg(*agg_exprs)
    )


def _class_counts(held_out_fold: int | None = None) -> tuple[Column, Column]:
    """Return an n-gram's non-toxic and toxic counts, summed over all folds except ``held_out_fold``."""
    folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
    return tuple(
        F.expr(" + ".join(f"cell_{2 * fold + toxic}" for fold in folds))
        for toxic in range(2)
    )


def _cross_validate(
    examples: DataFrame, out_of_fold_ratios: DataFrame, order: int
) -> tuple[float, Calibration, float]:
    """Score the examples out of fold and return the lowest loss with its calibration and mixture rate."""
    with_ratios = with_log_likelihood_ratios(
        examples, "evidence", out_of_fold_ratios, order, _RATES, F.col("fold")
    )
    table = with_ratios.select("toxic", "evidence").toArrow()
    ratios_by_rate = (
        pc.list_flatten(table["evidence"]).to_numpy().reshape(-1, len(_RATES)).T
    )
    is_toxic = table["toxic"].to_numpy() == 1
    return min(
        (*_calibrate(log_ratios, is_toxic), rate)
        for log_ratios, rate in zip(ratios_by_rate, _RATES, strict=True)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _calibrate(
    log_ratios: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, Calibration]:
    """Fit Platt scaling by Newton's method with backtracking line search, and return the loss and calibration."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    scale = np.abs(log_ratios).mean() or 1.0
    features = np.column_stack(
        [np.arcsinh(log_ratios / scale), np.ones(len(log_ratios))]
    )

    def log_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    weights = np.zeros(2)
    for _ in range(50):
        probabilities, current_loss = _sigmoid(features @ weights), log_loss(weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probabilities - targets))
        trials = (weights - step / 2**halvings for halvings in range(12))
        next_weights = next(
            (trial for trial in trials if log_loss(trial) < current_loss - 1e-6), None
        )
        if next_weights is None:
            break
        weights = next_weights
    return log_loss(weights), Calibration(float(scale), *weights.tolist())
