"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each coordinate
has its own learning rate, and the L1 term keeps nearly all weights at exactly zero. Shards of the labelled texts
are fitted in parallel and their weights averaged. The model is small, so scoring is a map with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import as_column
from lapledger.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_per_row,
    hash_slices,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from lapledger.llm.blocks import TextBlock, iter_sorted_groups, iter_text_blocks
from lapledger.llm.corpus import select_id_and_text, map_batches, stored, make_text_udf
from lapledger.llm.words import tokenize_alphanumeric
from lapledger.operators.joins import semi_join

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5

_BIAS_FEATURE = 0
_STEM_BYTES = 5
_PRIOR_ROWS = 20
# Distances between the two words of a pair: 1 gives a bigram, larger values give skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
_FEATURE_FILTER_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters. ``max_rows`` caps the labelled sample, and ``max_weights`` the broadcast model size.

    ``alpha`` and ``beta`` control the learning rates; ``l1`` and ``l2`` are the penalties per epoch and shard.
    ``dropout`` is the fraction of a text's features masked at each step, so each toxicity signal must predict alone.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.7
    l2: float = 0.0
    dropout: float = 0.4
    epochs: int = 20
    batch_rows: int = 32
    shard_bytes: int = 4 << 20
    max_rows: int = 30_000
    max_weights: int = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 64-bit hashed ``features``, their non-zero ``weights``, and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def from_table(
        cls, df: DataFrame, max_weights: int = FtrlSettings.max_weights
    ) -> ToxicityModel:
        """Load a model from ``feature`` and ``weight`` columns, keeping the bias and the largest absolute weights."""
        order_by = F.col("feature") != _BIAS_FEATURE, -F.abs("weight"), "feature"
        top_weights = (
            df.select("feature", "weight")
            .orderBy(*order_by)
            .limit(max_weights + 1)
            .toArrow()
            .sort_by("feature")
        )
        features = top_weights["feature"].to_numpy()
        weights = top_weights["weight"].to_numpy()
        is_bias = features == _BIAS_FEATURE
        return cls(features[~is_bias], weights[~is_bias], float(weights[is_bias].sum()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for storage."""
        columns = {
            "feature": np.append(self.features, _BIAS_FEATURE),
            "weight": np.append(self.weights, self.bias),
        }
        return spark.createDataFrame(pa.table(columns))

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the toxicity probability of each full text. Null or empty text is scored on the bias alone."""
        model_broadcast = spark.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            spark,
            lambda texts: pa.array(model_broadcast.value.probabilities(texts)),
            "double",
        )
        return score_udf(as_column(text).cast("string"))

    def probabilities(self, texts: TextBlock) -> np.ndarray:
        """Score a block of texts, counting each feature at most once per text."""
        features, offsets = _extract_features(texts)
        prefilter = np.zeros(_FEATURE_FILTER_MASK + 1, bool)
        prefilter[self.features & _FEATURE_FILTER_MASK] = True
        candidates = np.flatnonzero(prefilter.take(features & _FEATURE_FILTER_MASK))
        features, offsets = distinct_per_row(
            features[candidates], np.searchsorted(candidates, offsets)
        )
        feature_indices = np.searchsorted(self.features[:-1], features)
        weights = self.weights[feature_indices] * (
            self.features[feature_indices] == features
        )
        return _sigmoid(
            self.bias
            + np.bincount(offsets_to_row_indices(offsets), weights, len(texts))
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Fit a model on the full text of at most ``settings.max_rows`` documents whose ``toxic`` label is 0 or 1.

    Other labels, and labels without a document, are ignored. Conflicting labels resolve to toxic, and duplicate
    rows are dropped. If there are no valid labels, the model classifies every text as non-toxic.
    """
    docs = select_id_and_text(docs)
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    valid_labels = semi_join(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        docs,
        ["doc_id"],
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id")).limit(settings.max_rows)
    examples = stored(
        docs.join(F.broadcast(sample), "doc_id").distinct(), "toxicity-examples"
    )
    num_rows, total_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    if not num_rows:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, "shard"):
            features, weights = _fit_shard(shard, settings)
            yield pa.record_batch(
                {"feature": features, "weight": weights * len(shard) / num_rows}
            )

    num_shards = 1 + (total_bytes or 0) // settings.shard_bytes
    shards = examples.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
    ).repartitionById(num_shards, "shard")
    sorted_shards = shards.sortWithinPartitions("shard", F.xxhash64("doc_id"), "text")
    shard_weights = map_batches(
        sorted_shards, fit_partition, "feature bigint, weight double"
    )
    averaged_weights = shard_weights.groupBy("feature").agg(
        F.round(F.sum("weight"), 9).alias("weight")
    )
    return ToxicityModel.from_table(averaged_weights, settings.max_weights)


def _extract_features(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed unigrams, stems (to cover unseen inflections), bigrams and skip-grams, with per-text offsets."""
    words = tokenize_alphanumeric(texts)
    stem_sizes = np.minimum(words.ends - words.starts, _STEM_BYTES)
    feature_groups = [
        words.hashes,
        ~hash_slices(np.frombuffer(words.data, np.uint8), words.starts, stem_sizes),
    ]
    for distance in _PAIR_DISTANCES:
        pair_hashes = mix64(
            (words.hashes + np.uint64(distance)) * GOLDEN_RATIO_64
            + np.roll(words.hashes, -distance)
        )
        unpaired_counts = np.minimum(np.diff(words.offsets), distance)
        tail_indices = concat_ranges(
            words.offsets[1:] - unpaired_counts, unpaired_counts
        )
        pair_hashes[tail_indices] = words.hashes[tail_indices]
        feature_groups.append(pair_hashes)
    return np.stack(feature_groups, axis=1).ravel().view(np.int64), words.offsets * len(
        feature_groups
    )


def _fit_shard(
    examples: pa.RecordBatch, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one shard and return the features and weights of its non-zero coefficients, including the bias."""
    vocabulary, feature_indices, offsets = _index_features(examples)
    labels = examples["toxic"].to_numpy()
    rows = offsets_to_row_indices(offsets)
    scales = np.append(
        _compute_feature_scales(feature_indices, labels[rows], labels.mean()), 1
    )
    batches = []
    for start in range(0, len(labels), settings.batch_rows):
        entries = np.arange(
            offsets[start], offsets[min(start + settings.batch_rows, len(labels))]
        )
        entries = entries[scales[feature_indices[entries]] > 0]
        active_indices, columns = np.unique(
            feature_indices[entries], return_inverse=True
        )
        batch_labels = labels[start : start + settings.batch_rows]
        batches.append(
            (
                np.append(active_indices, len(vocabulary)),
                rows[entries] - start,
                columns,
                batch_labels,
            )
        )

    rng = np.random.default_rng(0)
    z, sqrt_n = np.zeros((2, len(vocabulary) + 1))
    for step in range(settings.epochs * len(batches)):
        active_indices, rows, columns, labels = batches[step % len(batches)]
        inputs = scales[active_indices][columns] * (
            rng.random(len(columns)) >= settings.dropout
        )
        old_sqrt_n = sqrt_n[active_indices]
        weights = _proximal_weights(
            z[active_indices], old_sqrt_n, 1 + step / len(batches), settings
        )
        errors = (
            _sigmoid(
                weights[-1] + np.bincount(rows, weights[columns] * inputs, len(labels))
            )
            - labels
        )
        gradient = np.append(np.bincount(columns, errors[rows] * inputs), errors.sum())
        sqrt_n[active_indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
        z[active_indices] += (
            gradient - (new_sqrt_n - old_sqrt_n) / settings.alpha * weights
        )
    weights = scales * _proximal_weights(z, sqrt_n, 1 + settings.epochs, settings)
    return np.append(vocabulary, _BIAS_FEATURE)[weights != 0], weights[weights != 0]


def _proximal_weights(
    z: np.ndarray, sqrt_n: np.ndarray, epochs: float, settings: FtrlSettings
) -> np.ndarray:
    """Compute the weights in closed form. The last coordinate is the bias, which is exempt from L1 shrinkage."""
    thresholded_z = z - np.clip(z, -settings.l1 * epochs, settings.l1 * epochs)
    thresholded_z[-1] = z[-1]
    return -thresholded_z / (
        (settings.beta + sqrt_n) / settings.alpha + settings.l2 * epochs
    )


def _compute_feature_scales(
    feature_indices: np.ndarray, labels: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each feature's scale: the square of its smoothed log-count ratio, or zero if that ratio is negative.

    This scaling (Wang and Manning, 2012) keeps the thousands of noise features in a long text from displacing
    the few informative ones. Features that lower the odds are zeroed, so benign padding cannot lower a score.
    """
    rate = np.clip(base_rate, 1e-6, 1 - 1e-6)
    toxic_counts = np.bincount(feature_indices, labels)
    clean_counts = np.bincount(feature_indices, 1 - labels)
    return (
        np.maximum(
            np.log(
                (toxic_counts / rate + _PRIOR_ROWS)
                / (clean_counts / (1 - rate) + _PRIOR_ROWS)
            ),
            0,
        )
        ** 2
    )


def _index_features(
    examples: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature vocabulary, and each example's indices into it as a ragged array.

    Features that occur in only one example are dropped, because they could only overfit it.
    """
    blocks = [
        distinct_per_row(*_extract_features(texts))
        for _, texts in iter_text_blocks([examples])
    ]
    all_features = np.sort(np.concatenate([features for features, _ in blocks]))
    duplicates = all_features[1:][all_features[1:] == all_features[:-1]]
    vocabulary = duplicates[run_offsets(duplicates)[:-1]]
    feature_indices, sizes = [], []
    for features, offsets in blocks:
        indices = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
        feature_indices.append(indices[indices >= 0])
        sizes.append(np.diff(sizes_to_offsets(indices >= 0)[offsets]))
    return (
        vocabulary,
        np.concatenate(feature_indices),
        sizes_to_offsets(np.concatenate(sizes)),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
