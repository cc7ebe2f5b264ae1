"""Document quality scoring with a factorisation machine (Rendle, ICDM 2010).

The features are hashed words, text structure statistics and hashed metadata. Each feature has a linear weight and a
short latent factor vector, and each pairwise interaction is the inner product of two such vectors. The sum over all
pairs is half of (square of the sum minus sum of the squares), so scoring is linear in the number of features.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm import arrays
from tillwork.llm.corpus import sanitize_text, select_texts
from tillwork.llm.training import (
    MAX_SAMPLE_BYTES,
    Adam,
    Model,
    sample_labelled_examples,
    probability,
    sigmoid,
)

MAX_SAMPLE_ROWS = 6000
RANK = 4

# The text statistics include the fraction of bytes in each of these character classes.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES], float
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_METADATA_BUCKETS = 2**10
_WORD_BUCKETS = 2**15
_NUM_FEATURES = _NUM_STATISTICS + _METADATA_BUCKETS + _WORD_BUCKETS
# Clip each statistic to this many standard deviations from the training sample's mean.
_MAX_Z_SCORE = 6
_TRAIN_STEPS = 500
_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class SparseFeatures(NamedTuple):
    """A feature matrix in CSR layout: each row's distinct feature indices (``numbers``), values and row offsets."""

    numbers: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    *,
    rank: int = RANK,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = 0,
) -> Model:
    """Train the model on ``labels``, which has ``doc_id`` and ``label`` (1 for high quality, 0 for low, or null).

    Each ``metadata`` column is a categorical feature, with null as its own category. Training uses a sample of whole
    documents capped by ``max_rows`` and ``max_bytes``. If there are no labels, the model scores every document 0.5.
    """
    examples = select_texts(documents, _hash_metadata(metadata).alias("metadata"))
    sample = sample_labelled_examples(
        examples, labels, max_rows=max_rows, max_bytes=max_bytes
    )
    return _fit(sample, rank, np.random.default_rng(seed))


def score_quality(
    documents: DataFrame, model: Model, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates and rows with null ids.

    ``metadata`` must match the columns used in training; other columns are ignored. Texts are never truncated, and
    null, empty or blank text is treated as a single empty word. Empty input returns an empty result.
    """

    def predict_logits(model: Model, examples: pa.RecordBatch) -> np.ndarray:
        return evaluate(
            model, _standardise_features(model, _extract_features(examples))
        )[0]

    score = probability(
        documents.sparkSession,
        model,
        predict_logits,
        text=sanitize_text("text"),
        metadata=_hash_metadata(metadata),
    )
    return documents.select("doc_id", score.alias("score"))


def evaluate(
    model: Model, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass and return the logits, each feature's scaled factors, and their per-row sums."""
    row_starts = features.offsets[:-1]
    scaled_factors = model["factors"].take(features.numbers, 1) * features.values
    factor_sums = np.add.reduceat(scaled_factors, row_starts, 1)
    feature_terms = (
        model["weights"][features.numbers] * features.values
        - np.square(scaled_factors).sum(0) / 2
    )
    return (
        model["bias"]
        + np.add.reduceat(feature_terms, row_starts)
        + np.square(factor_sums).sum(0) / 2,
        scaled_factors,
        factor_sums,
    )


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [
        F.xxhash64(F.lit(index), column.cast("string"))
        for index, column in enumerate(metadata)
    ]
    return F.array(*hashes).cast("array<long>")


def _extract_features(examples: pa.RecordBatch) -> SparseFeatures:
    """Extract, in order, raw text statistics, hashed metadata, and hashed words weighted by sqrt(relative frequency)."""
    rows = np.arange(len(examples))
    words = arrays.split_words(examples["text"])
    lengths = np.diff(words.offsets)
    vocab_bytes, offsets = arrays.flatten_strings(pc.utf8_lower(words.spellings))
    hashes = arrays.hash_spans(vocab_bytes, offsets[:-1], offsets[1:])[words.codes]
    metadata = (
        examples["metadata"].flatten().to_numpy().reshape(len(rows), -1)
        % _METADATA_BUCKETS
    )
    non_word_indices = np.hstack(
        [
            np.tile(np.arange(_NUM_STATISTICS), (len(rows), 1)),
            _NUM_STATISTICS + metadata,
        ]
    )
    word_keys = (
        np.repeat(rows, lengths) * _NUM_FEATURES
        + _NUM_FEATURES
        - _WORD_BUCKETS
        + (hashes % _WORD_BUCKETS).view(np.int64)
    )
    keys, counts = np.unique(
        np.append(rows[:, None] * _NUM_FEATURES + non_word_indices, word_keys),
        return_counts=True,
    )
    row_idx, feature_idx = np.divmod(keys, _NUM_FEATURES)
    values = np.where(
        feature_idx >= _NUM_FEATURES - _WORD_BUCKETS,
        np.sqrt(counts / lengths[row_idx]),
        1,
    ).astype(np.float32)
    text_bytes, offsets = arrays.flatten_strings(examples["text"])
    texts = zip(
        np.split(text_bytes, offsets[1:-1]), np.split(hashes, words.offsets[1:-1])
    )
    values[feature_idx < _NUM_STATISTICS] = np.concatenate(
        [_compute_text_statistics(*text) for text in texts]
    )
    return SparseFeatures(
        feature_idx.astype(np.int32),
        values,
        arrays.lengths_to_offsets(np.bincount(row_idx)),
    )


def _compute_text_statistics(
    text_bytes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Compute character class, repetition and length statistics for one text."""
    counts = np.unique(word_hashes, return_counts=True)[1]
    trigrams = np.sort(word_hashes[:-2] + 3 * word_hashes[1:-1] + 9 * word_hashes[2:])
    adjacent_repeats, repeated_trigrams = (
        np.count_nonzero(seq[1:] == seq[:-1]) for seq in (word_hashes, trigrams)
    )
    repeat_counts = [
        len(word_hashes) - len(counts),
        counts.max(),
        adjacent_repeats,
        repeated_trigrams,
    ]
    byte_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(text_bytes, minlength=256)
        / max(1, len(text_bytes))
    )
    ratios = np.append(byte_ratios, np.divide(repeat_counts, len(word_hashes)))
    return np.append(
        np.sqrt(ratios),
        np.log1p([len(word_hashes), len(text_bytes) / len(word_hashes)]),
    )


def _standardise_features(model: Model, features: SparseFeatures) -> SparseFeatures:
    values = features.values.copy()
    is_statistic = features.numbers < _NUM_STATISTICS
    z_scores = (
        values[is_statistic].reshape(-1, _NUM_STATISTICS) - model["mean"]
    ) / model["deviation"]
    values[is_statistic] = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE).ravel()
    return features._replace(values=values)


def _fit(sample: pa.Table, rank: int, rng: np.random.Generator) -> Model:
    model = {
        "bias": np.zeros(1),
        "weights": np.zeros(_NUM_FEATURES),
        "factors": np.zeros((rank, _NUM_FEATURES)),
        "mean": np.zeros(_NUM_STATISTICS),
        "deviation": np.ones(_NUM_STATISTICS),
    }
    if not len(sample):
        return model
    indices, values, offsets = zip(
        *map(_extract_features, arrays.slice_batches(sample.to_batches()))
    )
    lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    features = SparseFeatures(
        np.concatenate(indices),
        np.concatenate(values),
        arrays.lengths_to_offsets(lengths),
    )
    statistics = features.values[features.numbers < _NUM_STATISTICS].reshape(
        -1, _NUM_STATISTICS
    )
    model |= {"mean": statistics.mean(0), "deviation": statistics.std(0) + 0.01}
    model["factors"] = rng.normal(0, 0.01, (rank, _NUM_FEATURES))
    features = _standardise_features(model, features)
    labels = sample["label"].to_numpy()

    optimiser = Adam(model, _LEARNING_RATE)
    for batch_rows in rng.integers(len(sample), size=(_TRAIN_STEPS, _TRAIN_BATCH_SIZE)):
        row_idx, position = arrays.ragged_indices(lengths[batch_rows])
        entry_idx = features.offsets[batch_rows][row_idx] + position
        batch = SparseFeatures(
            features.numbers[entry_idx],
            features.values[entry_idx],
            arrays.lengths_to_offsets(lengths[batch_rows]),
        )
        logits, scaled_factors, factor_sums = evaluate(model, batch)
        grad_logits = (sigmoid(logits) - labels[batch_rows]) / len(batch_rows)
        grad_weights = grad_logits[row_idx] * batch.values
        grad_factors = [
            np.bincount(batch.numbers, grad, _NUM_FEATURES)
            for grad in grad_weights * (factor_sums[:, row_idx] - scaled_factors)
        ]
        optimiser.step(
            {
                "bias": grad_logits.sum(keepdims=True),
                "weights": np.bincount(batch.numbers, grad_weights, _NUM_FEATURES)
                + _WEIGHT_DECAY * model["weights"],
                "factors": np.stack(grad_factors) + _WEIGHT_DECAY * model["factors"],
            }
        )
    return model
