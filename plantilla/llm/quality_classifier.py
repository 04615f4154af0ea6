"""Document quality scoring using a support vector machine with naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary indicators of its hashed n-grams. Each indicator is scaled by its log-count ratio
between positive and negative examples, and a linear model with hinge loss is fitted by dual coordinate descent
(Hsieh et al., 2008).

Word indicators cannot detect repetitive or symbol-heavy text when the words are out of vocabulary, so the features also
include n-grams of word *shapes*: the classes of a word's leading and trailing characters, and how often the trigram
ending in that word has already occurred in the text.
"""

import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantilla.llm.batches import Columns, map_chunks, find_run_starts
from plantilla.llm.corpus import stored_steps, texts
from plantilla.llm.ragged import Ragged
from plantilla.llm.training import Calibration, sample_labelled_documents
from plantilla.llm.words import (
    Words,
    combine_hashes,
    occurrence_numbers,
    scramble,
    shingles,
)

_WORD_GRAMS = (1, 2)
_SHAPE_GRAMS = (1, 2, 3)
_FOLDS = 3
_TOLERANCE = 0.1
_MAX_EPOCHS = 1_000


def _classify_byte(byte: int) -> int:
    """Map uppercase letters to "A", digits to "0", lowercase and non-ASCII bytes to "a", and other bytes to themselves."""
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class NaiveBayesSvmConfig:
    """Configuration for the quality classifier.

    The model is trained on the driver, on a sample of at most ``max_examples`` labeled texts and ``max_bytes`` bytes
    in total. It has ``2 ** hash_bits`` weights. ``cost`` is the SVM's C parameter, the penalty for margin violations.
    """

    max_examples: int = 20_000
    max_bytes: int = 1 << 26
    hash_bits: int = 21
    smoothing: float = 1.0
    cost: float = 1.0


class LinearModel(NamedTuple):
    """The log-count ``ratios`` used for feature scaling, and the ``weights`` and ``bias`` fitted on the scaled features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: Ragged) -> np.ndarray:
        scaled = self.ratios[features.values]
        norms = np.sqrt(features.sums(scaled**2))
        return (
            features.sums(scaled * self.weights[features.values])
            / np.where(norms > 0, norms, 1)
            + self.bias
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    method: NaiveBayesSvmConfig = NaiveBayesSvmConfig(),
) -> DataFrame:
    """Train the classifier and return each ``doc_id`` with a quality ``score`` from 0 to 1 and the raw ``margin``.

    ``labels`` must have ``doc_id`` and ``label`` columns, with 1 for high quality. Features come only from the full,
    untruncated text, so texts with the same n-grams get the same score. Margins are calibrated by cross-validation. The
    margin of an empty text equals the bias. With single-class labels, every score is the smoothed class prior, and with
    no labels it is 0.5. Scoring needs no shuffle.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["order"],
            batch["label"],
            ngram_features(batch["text"], method.hash_bits).to_bytes(),
        )

    with stored_steps(docs.sparkSession, "quality_classifier") as checkpoint:
        sample = sample_labelled_documents(
            docs, labels, method.max_examples, method.max_bytes, checkpoint
        )
        examples = map_chunks(
            sample, featurize_batch, "order long, label int, features binary"
        ).toArrow()
    # Keep the rows as zero-copy views of the collected table, since a sorted copy would double memory usage.
    rows = [
        row
        for chunk in examples["features"].chunks
        for row in Ragged.from_bytes(chunk, np.int32).rows()
    ]
    order = np.argsort(examples["order"].to_numpy())
    rows, train_labels = [rows[index] for index in order], examples["label"].to_numpy()[
        order
    ]
    calibration = Calibration.fit(
        _cross_validated_margins(rows, train_labels, method), train_labels
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        tuple(fit_svm(rows, train_labels, method))
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        margins = LinearModel(*broadcast_model.value).margins(
            ngram_features(batch["text"], method.hash_bits)
        )
        return batch["doc_id"], calibration.probabilities(margins), margins

    return map_chunks(
        texts(docs), score_batch, "doc_id long, score double, margin double"
    )


def ngram_features(column: pa.Array, hash_bits: int) -> Ragged:
    """Return the distinct hashed feature indices of each text, in ascending order."""
    words = Words.split(column)
    hashes = words.hashes()
    row_ids = hashes.owners().astype(np.uint64)
    lagged = [
        np.where(np.roll(row_ids, lag) == row_ids, np.roll(hashes.values, lag), 0)
        for lag in (2, 1)
    ]
    repeat_bins = np.frexp(
        occurrence_numbers(combine_hashes([row_ids, *lagged, hashes.values]))
    )[1].astype(np.uint64)
    last_pos = words.starts + words.sizes - 1
    char_classes = [
        _BYTE_CLASSES[words.data[pos]]
        for pos in (words.starts, np.minimum(words.starts + 1, last_pos), last_pos)
    ]
    shapes = Ragged(combine_hashes([repeat_bins, *char_classes]), hashes.offsets)

    ngrams = [shingles(hashes, n) for n in _WORD_GRAMS] + [
        shingles(shapes, n) for n in _SHAPE_GRAMS
    ]
    keys = [
        part.owners() << hash_bits
        | (scramble(part.values) >> 64 - hash_bits).astype(np.int64)
        for part in ngrams
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_starts(keys)]
    return Ragged.of_owners(
        (keys & (1 << hash_bits) - 1).astype(np.int32), keys >> hash_bits, hashes.n_rows
    )


def fit_svm(
    rows: list[np.ndarray], labels: np.ndarray, method: NaiveBayesSvmConfig
) -> LinearModel:
    """Fit the SVM on each example's feature indices. Rows are L2-normalized so that long texts do not dominate."""
    counts = np.zeros((2, 1 << method.hash_bits), np.float32)
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    seen = counts.any(axis=0)
    counts += method.smoothing
    counts /= np.maximum(
        counts.sum(axis=1, keepdims=True, where=seen, dtype=np.float64), 1
    )
    ratios = np.log(counts[1] / counts[0]) * seen

    norms = [float(np.linalg.norm(ratios[features])) or 1.0 for features in rows]
    signs = (2.0 * labels - 1).tolist()
    duals = [0.0] * len(rows)
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            scaled = ratios.take(rows[i])
            gradient = (
                signs[i] * (float(weights.take(rows[i]) @ scaled) / norms[i] + bias) - 1
            )
            # The bias acts as an extra constant feature of 1, so each row has a squared norm of 2.
            delta = min(max(duals[i] - gradient / 2, 0.0), method.cost) - duals[i]
            if delta:
                max_violation = max(max_violation, abs(gradient))
                duals[i] += delta
                weights[rows[i]] += delta * signs[i] / norms[i] * scaled
                bias += delta * signs[i]
        if max_violation < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"Coordinate descent did not converge in {_MAX_EPOCHS} epochs; lower the cost",
            stacklevel=2,
        )
    return LinearModel(ratios, weights, bias)


def _cross_validated_margins(
    rows: list[np.ndarray], labels: np.ndarray, method: NaiveBayesSvmConfig
) -> np.ndarray:
    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % _FOLDS
    for fold in range(min(_FOLDS, len(rows))):
        model = fit_svm(
            [rows[i] for i in np.flatnonzero(folds != fold)],
            labels[folds != fold],
            method,
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(Ragged.of_lengths(rows[i], [len(rows[i])]))[0]
    return margins
