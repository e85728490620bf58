"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no negative examples.

Moderators only review reported texts, so the unlabelled data is a mixture with a known toxic
fraction, the class prior. The negative-class risk is estimated as the loss on the mixture minus
the prior-weighted loss on toxic text. An estimate below zero indicates overfitting, and training
then reverses its gradient (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017).

The model is linear in length-normalized word and prefix counts. Spark draws a bounded sample and
selects the features, NumPy fits their weights, and scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    ALPHANUMERIC_MASK,
    TokenizedTexts,
    build_list_array,
    mix64,
    split_text_batches,
)
from tillbook.llm.columns import text_or_empty
from tillbook.sources.workspace import ScratchDir

# Prefix lengths in bytes. Prefixes approximate stemming, so inflected forms share features.
STEM_BYTES = (4, 5, 6, 7)
_SLICE_BYTES = 1 << 20
_STEPS, _STEP_SIZE = 400, 0.2
_MIN_LIKELIHOOD_RATIO_SCORE = 3.0
_SPARSITY = 0.05


class ToxicityModel(NamedTuple):
    """Selected features, their weights, and the bias (log-odds of a text with none of them)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def estimate_toxic_prior(documents: DataFrame, audit: DataFrame) -> float:
    """Estimate the class prior from an `audit` (`doc_id`, `toxic` 0 or 1) of random documents.

    Duplicate texts count once, as in training. Null labels are ignored. Returns 0 without labels.
    """
    content_hashes = documents.select(
        "doc_id", F.xxhash64(text_or_empty()).alias("content")
    )
    labels_by_content = content_hashes.join(
        audit.select("doc_id", "toxic"), "doc_id"
    ).groupBy("content")
    toxic_rate = labels_by_content.agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    ).agg(F.avg("toxic"))
    return toxic_rate.first()[0] or 0.0


def fit_toxicity(
    documents: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    max_confirmed: int = 8_000,
    max_unlabelled: int = 24_000,
    max_features: int = 1_024,
) -> ToxicityModel:
    """Fit a model with `confirmed_ids` (`doc_id`) as positives and all documents as unlabelled.

    `prior` is the toxic fraction of the documents. Training uses the full texts of at most
    `max_confirmed` positive and `max_unlabelled` unlabelled ids, sampled by hash, and deduplicates
    the texts in each sample. The fit is deterministic. If there are no confirmed texts or no
    discriminative features, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    ids = documents.select("doc_id").dropna()
    sampled_ids = _sample_ids(
        ids.join(confirmed_ids.select("doc_id"), "doc_id", "left_semi"),
        max_confirmed,
        True,
    )
    sampled_ids = sampled_ids.unionByName(_sample_ids(ids, max_unlabelled, False))
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    log_odds = math.log(prior / (1 - prior))
    with ScratchDir(documents.sparkSession) as scratch:
        sample = scratch.keep(
            texts.join(F.broadcast(sampled_ids), "doc_id").drop("doc_id").distinct()
        )
        features = _select_features(sample, max_features)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), log_odds)
        training_table = _vectorize_sample(sample, features).toArrow()
    training_table = training_table.sort_by(
        [("content", "ascending"), ("confirmed", "ascending")]
    )
    return ToxicityModel(
        features, *_minimize_risk(training_table, len(features), prior, log_odds)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 that depends only on its full `text`.

    Null or empty text is scored from the model's bias. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            row_indices, col_indices, values = _build_feature_matrix(
                batch["text"], model.features
            )
            margins = (
                np.bincount(
                    row_indices, values * model.weights[col_indices], len(batch)
                )
                + model.bias
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def risk_gradient(
    margins: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative sigmoid-loss risk with respect to each margin."""
    scores = _sigmoid(margins)
    positive_weights = is_confirmed * prior / is_confirmed.sum()
    negative_weights = ~is_confirmed / (~is_confirmed).sum() - positive_weights
    is_overfitting = negative_weights @ scores < 0
    return (
        scores
        * (1 - scores)
        * (-negative_weights if is_overfitting else negative_weights - positive_weights)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _sample_ids(ids: DataFrame, sample_size: int, is_confirmed: bool) -> DataFrame:
    """Sample the ids with the smallest hashes. A loose prefilter limits the final task's input."""
    ids = ids.distinct()
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * sample_size + 100) / max(ids.count(), 1)
    sampled_ids = (
        ids.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )
    return sampled_ids.withColumn("confirmed", F.lit(is_confirmed))


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and word prefix occurrence."""
    word_row_indices = words.owners()
    row_indices = [word_row_indices]
    hashes = [words.hashes()]
    for length in STEM_BYTES:
        eligible_indices = np.flatnonzero(words.ends - words.starts >= length)
        row_indices.append(word_row_indices[eligible_indices])
        hashes.append(mix64(words.packed(words.starts[eligible_indices], length)))
    return np.concatenate(row_indices), np.concatenate(hashes).view(np.int64)


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse (COO) text-by-feature matrix of length-normalized counts."""
    words = TokenizedTexts(texts, ALPHANUMERIC_MASK, lower=True)
    row_indices, hashes = _extract_features(words)
    col_indices = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    is_selected = col_indices >= 0
    packed_indices, counts = np.unique(
        row_indices[is_selected] << 32 | col_indices[is_selected], return_counts=True
    )
    return (
        packed_indices >> 32,
        packed_indices & 0xFFFFFFFF,
        counts / (1 + words.counts[packed_indices >> 32] / 200),
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features overrepresented in confirmed texts, ranked by log-likelihood ratio."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            row_indices, hashes = _extract_features(
                TokenizedTexts(batch["text"], ALPHANUMERIC_MASK, lower=True)
            )
            features, col_indices = np.unique(hashes, return_inverse=True)
            packed_indices, _ = np.unique(
                row_indices << 32 | col_indices, return_counts=True
            )
            col_indices = packed_indices & 0xFFFFFFFF
            is_confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)[
                packed_indices >> 32
            ]
            toxic_counts = np.bincount(
                col_indices[is_confirmed], minlength=len(features)
            )
            doc_counts = np.bincount(col_indices)
            yield pa.record_batch(
                {"feature": features, "toxic": toxic_counts, "texts": doc_counts}
            )

    base_rate = sample.agg(F.avg(F.col("confirmed").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    toxic_count = F.sum("toxic")
    doc_count = F.sum("texts")
    smoothed_rate = (toxic_count + base_rate) / (doc_count + 1)
    log_likelihood_ratio = toxic_count * F.log(smoothed_rate / base_rate)
    log_likelihood_ratio += (doc_count - toxic_count) * F.log(
        (1 - smoothed_rate) / (1 - base_rate)
    )
    ranked_features = (
        sample.mapInArrow(
            count_document_frequencies, "feature long, toxic long, texts long"
        )
        .groupBy("feature")
        .agg(F.when(smoothed_rate > base_rate, log_likelihood_ratio).alias("surprise"))
        .filter(F.col("surprise") >= _MIN_LIKELIHOOD_RATIO_SCORE)
        .orderBy(F.desc("surprise"), "feature")
    )
    return np.array(
        [row.feature for row in ranked_features.take(max_features)], np.int64
    )


def _vectorize_sample(sample: DataFrame, features: np.ndarray) -> DataFrame:
    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            row_indices, col_indices, values = _build_feature_matrix(
                batch["text"], features
            )
            row_sizes = np.bincount(row_indices, minlength=len(batch))
            yield (
                batch.select(["content", "confirmed"])
                .append_column(
                    "columns", build_list_array(col_indices.astype(np.int32), row_sizes)
                )
                .append_column(
                    "values", build_list_array(values.astype(np.float32), row_sizes)
                )
            )

    return sample.withColumn("content", F.xxhash64("text")).mapInArrow(
        vectorize_batches,
        "content long, confirmed boolean, columns array<int>, values array<float>",
    )


def _minimize_risk(
    training_table: pa.Table, n_features: int, prior: float, initial_bias: float
) -> tuple[np.ndarray, float]:
    """Fit with full-batch Adam. Weights are non-negative, so filler cannot cancel toxic words."""
    is_confirmed = training_table["confirmed"].to_numpy()
    row_indices = pc.list_parent_indices(training_table["columns"]).to_numpy()
    col_indices, values = (
        pc.list_flatten(training_table[name]).to_numpy()
        for name in ("columns", "values")
    )
    l1_penalty = _SPARSITY * prior / is_confirmed.sum()
    params = np.append(np.zeros(n_features), initial_bias)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        margins = (
            np.bincount(row_indices, values * params[col_indices], len(training_table))
            + params[-1]
        )
        margin_gradient = risk_gradient(margins, is_confirmed, prior)
        weight_gradient = (
            np.bincount(col_indices, values * margin_gradient[row_indices], n_features)
            + l1_penalty
        )
        gradient = np.append(weight_gradient, margin_gradient.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= _STEP_SIZE * (1 - step / _STEPS) * update
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
