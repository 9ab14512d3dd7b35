"""Quality classifier using a support vector machine with Naive Bayes features (NBSVM).

Binary hashed n-gram features are scaled by their log-count ratios between the classes (Wang and Manning, "Baselines
and bigrams", 2012), and each document vector is L2-normalised. A linear model with hinge loss is fitted on them by
dual coordinate descent (Hsieh et al., 2008). Training uses a bounded sample; scoring is a single pass with no
shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import (
    to_list_array,
    changes,
    parent_indices_to_offsets,
    parent_indices,
    sums,
)
from cohortlab.llm.corpus import Columns, WorkerLocal, annotate
from cohortlab.llm.labelled import (
    FEATURE_BITS,
    SampleLimits,
    list_views,
    sigmoid,
    extract_word_ngrams,
)
from cohortlab.llm.texts import Texts

# The solver has converged when all projected gradients in a full pass are within this tolerance of zero.
_TOLERANCE = 0.05
_MAX_ITERATIONS = 10_000
# A document on the margin gets a score of about 0.05 or 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityClassifier:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        limits: SampleLimits = SampleLimits(),
        cost: float = 1.0,
    ) -> "QualityClassifier":
        """Fit a classifier that predicts the 0/1 ``label_col`` of ``labels`` from the text alone.

        If the sample has only one class, that class is always predicted. With no labels, every text scores 0.5.
        """

        def featurize(texts: pa.Array) -> Columns:
            return {"features": to_list_array(*_extract_binary_features(texts))}

        data = annotate(
            limits.draw(docs, labels, label_col),
            featurize,
            "features array<int>",
            consume=True,
        ).toArrow()
        rows = list_views(data["features"])
        signs = 2.0 * data["label"].to_numpy() - 1
        if len(set(signs)) < 2:
            zeros = np.zeros(2**FEATURE_BITS, np.float32)
            return cls(zeros, zeros, float(signs[:1].sum()))
        ratios = log_count_ratios(rows, signs)
        weights, bias = dual_coordinate_descent(rows, ratios, signs, cost)
        return cls(ratios.astype(np.float32), weights.astype(np.float32), bias)

    def margins(self, texts: pa.Array) -> np.ndarray:
        features, offsets = _extract_binary_features(texts)
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(sums(values**2, offsets))
        return (
            sums(values * self.weights[features], offsets)
            / np.where(norms > 0, norms, 1)
            + self.bias
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5). Texts without words use only the bias."""
        model = WorkerLocal(docs.sparkSession, lambda: self)

        def score_batch(texts: pa.Array) -> Columns:
            return {"score": sigmoid(_SCORE_SLOPE * model.value.margins(texts))}

        return annotate(docs, score_batch, "score double").withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int")
        )


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text, and their offsets."""
    ngrams = extract_word_ngrams(Texts.of(texts).words())
    keys = np.sort(
        np.concatenate(
            [
                parent_indices(np.diff(offsets)) << FEATURE_BITS | features
                for features, offsets in ngrams
            ]
        )
    )
    keys = keys[changes(keys)]
    return keys & (2**FEATURE_BITS - 1), parent_indices_to_offsets(
        keys >> FEATURE_BITS, len(texts)
    )


def log_count_ratios(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in the positive class to that in the negative class.

    Both frequencies get the same additive smoothing, so an unseen feature has a log ratio of 0 regardless of class
    imbalance.
    """
    counts = np.zeros((2, 2**FEATURE_BITS))
    for features, sign in zip(rows, signs):
        counts[int(sign > 0), features] += 1
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    negative, positive = counts / totals + 1 / totals.min()
    return np.log(positive / negative)


def dual_coordinate_descent(
    rows: list[np.ndarray], scales: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    A row's vector is the L2-normalised ``scales`` of its features, plus a constant 1 for the bias. Uses shrinking:
    rows whose dual variable stays at a bound are skipped until the active set has converged.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    norms = [np.linalg.norm(scales[features]) for features in rows]
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(_MAX_ITERATIONS):
        max_violation, next_active = 0.0, []
        for row in rng.permutation(active).tolist():
            features, sign, dual = rows[row].astype(np.intp), signs[row], duals[row]
            values = scales[features] / (norms[row] or 1)
            gradient = sign * (weights[features] @ values + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            max_violation = max(max_violation, abs(gradient))
            next_active.append(row)
            duals[row] = min(max(dual - gradient / (2 if norms[row] else 1), 0), cost)
            step = sign * (duals[row] - dual)
            weights[features] += step * values
            bias += step
        if max_violation <= _TOLERANCE and len(active) == len(rows):
            return weights, float(bias)
        active = next_active if max_violation > _TOLERANCE else range(len(rows))
    raise ArithmeticError(
        f"The support vector fit did not settle in {_MAX_ITERATIONS:,} passes."
    )
