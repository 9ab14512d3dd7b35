"""Threshold-based quality rules using exact word, symbol and repetition counts and a calibrated model.

The model is a logistic regression on the relative frequencies of hashed word and character n-grams. It is trained
with AdaGrad on 80% of a bounded labelled sample, and calibrated on the remaining 20% (Platt, "Probabilistic outputs
for support vector machines", 1999). Counting and scoring share a single pass over Arrow batches, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import (
    to_list_array,
    changes,
    count_flags,
    coverage_mask,
    factorize,
    is_first,
    parent_indices_to_offsets,
    parent_indices,
    sums,
    window_starts,
)
from cohortlab.llm.corpus import Columns, WorkerLocal, annotate
from cohortlab.llm.labelled import (
    FEATURE_BITS,
    SampleLimits,
    list_views,
    sigmoid,
    hash_to_feature_indices,
    extract_word_ngrams,
)
from cohortlab.llm.texts import Texts, Words, byte_class

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_NOT_NEWLINE = byte_class(rb"[^\n]")
_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")
_CHAR_NGRAM_SIZES = (3, 4)
# The multiplier of Knuth's 64-bit linear congruential generator, which mixes the characters into the high bits.
_CHAR_HASH_MULTIPLIER = np.uint64(6364136223846793005)

_EPOCHS, _LEARNING_RATE = 8, 0.5
_CALIBRATION_FOLDS = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Thresholds:
    fewest_words: int = 50
    most_repeated_percent: int = 50
    least_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights and bias, with calibration already applied to both."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        limits: SampleLimits = SampleLimits(rows=4000, text_bytes=12 * 2**20),
    ) -> "QualityModel":
        """Fit on the 0/1 ``label_col`` of ``labels``. If a class is missing, predict the smoothed positive rate."""
        schema = "features array<int>, values array<float>"
        data = annotate(
            limits.draw(docs, labels, label_col),
            _compute_ngram_frequencies,
            schema,
            consume=True,
        ).toArrow()
        rows = list(zip(list_views(data["features"]), list_views(data["values"])))
        targets = data["label"].to_numpy()
        if len(set(targets)) < 2:
            odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
            return cls(np.zeros(2**FEATURE_BITS, np.float32), float(np.log(odds)))
        # Stratify the split so that a rare class appears in both the training and calibration sets.
        holdouts = [
            np.flatnonzero(targets == label)[
                _CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS
            ]
            for label in (0, 1)
        ]
        calibration_idx = np.concatenate(holdouts)
        weights, bias = _fit_adagrad(
            rows, targets, np.setdiff1d(np.arange(len(rows)), calibration_idx)
        )
        margins = np.array(
            [weights[rows[row][0]] @ rows[row][1] + bias for row in calibration_idx]
        )
        slope, intercept = (
            platt_scaling(margins, targets[calibration_idx])
            if all(map(len, holdouts))
            else (1.0, 0.0)
        )
        return cls(
            (slope * weights).astype(np.float32), float(slope * bias + intercept)
        )

    def probabilities(self, words: Words) -> np.ndarray:
        means = (
            sums(self.weights[features], offsets).astype(np.float64)
            / np.maximum(np.diff(offsets), 1)
            for features, offsets in _extract_ngrams(words)
        )
        return sigmoid(sum(means) + self.bias)


def apply_rules(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add text statistics, the model's ``probability`` and pass/fail flags. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: number of words and their total length in code points
    - ``n_symbols``: number of characters in ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text
    - ``base_failed``: too few words or too many repeated words; true for null and empty texts
    - ``kept``: passes the base rules and meets the probability threshold
    """
    shared_model = WorkerLocal(docs.sparkSession, lambda: model)

    def compute_metrics(texts: pa.Array) -> Columns:
        words = Texts.of(texts).words()
        return {
            **_compute_statistics(words),
            "probability": shared_model.value.probabilities(words),
        }

    scored = annotate(
        docs,
        compute_metrics,
        ", ".join(f"{name} long" for name in STATISTICS) + ", probability double",
    )
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.most_repeated_percent * n_words
    )
    base_failed = (n_words < thresholds.fewest_words) | is_repetitive
    passes_model = F.col("probability") >= thresholds.least_probability
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & passes_model}
    )


def _compute_statistics(words: Words) -> Columns:
    texts = words.texts
    word_bytes = sums(words.ends - words.starts, words.offsets)

    lines = texts.words(_NOT_NEWLINE)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )

    codes, (starts, _) = _factorize_words_per_text(words), window_starts(
        words.offsets, 3
    )
    trigrams = _factorize_pairs(
        _factorize_pairs(codes[starts], codes[starts + 1]), codes[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    return {
        "n_words": words.per_text,
        "word_chars": word_bytes
        - count_flags(texts.matches(_CONTINUATION_BYTES), texts.offsets),
        "n_symbols": count_flags(texts.matches(_SYMBOLS), texts.offsets),
        "n_dup_lines": count_flags(
            has_word & ~is_first(_factorize_words_per_text(lines)), lines.offsets
        ),
        "n_repeat_words": count_flags(
            coverage_mask(repeat_starts, repeat_starts + 3, len(words)), words.offsets
        ),
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return factorize(left << 32 | right)[0]


def _factorize_words_per_text(words: Words) -> np.ndarray:
    """Encode words as integers, with one code per distinct (text, word) pair."""
    return _factorize_pairs(
        parent_indices(words.per_text), factorize(words.column())[0]
    )


def _extract_ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return feature indices and offsets for each n-gram type. Character n-grams are taken over UTF-8 bytes."""
    texts = words.texts
    ngrams = extract_word_ngrams(words)
    byte_windows = np.ndarray(len(texts.raw), "<u4", texts.raw + bytes(4), strides=(1,))
    for n in _CHAR_NGRAM_SIZES:
        starts, offsets = window_starts(texts.offsets, n)
        ngrams.append(
            (
                hash_to_feature_indices(
                    (byte_windows[starts] & np.uint32(256**n - 1))
                    * _CHAR_HASH_MULTIPLIER
                ),
                offsets,
            )
        )
    return ngrams


def _compute_ngram_frequencies(texts: pa.Array) -> Columns:
    """Build sparse feature vectors in which the frequencies of each n-gram type sum to 1."""
    keys, freqs = [], []
    for features, offsets in _extract_ngrams(Texts.of(texts).words()):
        sizes = np.diff(offsets)
        keys.append(parent_indices(sizes) << FEATURE_BITS | features)
        freqs.append(1 / np.repeat(sizes, sizes))
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(changes(keys[order]))
    unique_keys = keys[order[run_starts]]
    values = sums(np.concatenate(freqs)[order], np.append(run_starts, len(keys)))
    offsets = parent_indices_to_offsets(unique_keys >> FEATURE_BITS, len(texts))
    return {
        "features": to_list_array(unique_keys & (2**FEATURE_BITS - 1), offsets),
        "values": to_list_array(values, offsets),
    }


def _fit_adagrad(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    train_idx: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise log loss with per-row AdaGrad updates. Stopping after a few epochs regularises the weights."""
    weights = np.zeros(2**FEATURE_BITS)
    grad_sq_sums = np.full(2**FEATURE_BITS, 1e-6)
    bias, bias_grad_sq_sum = 0.0, 1.0
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(train_idx).tolist():
            features = rows[row][0].astype(np.intp)
            values = rows[row][1]
            error = sigmoid(weights[features] @ values + bias) - targets[row]
            gradient = error * values
            grad_sq_sums[features] = updated_sums = grad_sq_sums[features] + gradient**2
            weights[features] -= _LEARNING_RATE * gradient / np.sqrt(updated_sums)
            bias_grad_sq_sum += error**2
            bias -= _LEARNING_RATE * error / np.sqrt(bias_grad_sq_sum)
    return weights, bias


def platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping margins to log-odds. Label smoothing keeps them finite on separable data."""
    n_pos = targets.sum()
    smoothed = np.where(
        targets == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(targets) - n_pos + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return np.mean(np.logaddexp(0, log_odds) - smoothed * log_odds)

    params = np.zeros(2)
    while True:
        probabilities = sigmoid(design @ params)
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (smoothed - probabilities))[0]
        while loss(params + step) > loss(params):
            step /= 2
        if loss(params) - loss(params + step) < 1e-12:
            return float(params[0]), float(params[1])
        params += step
