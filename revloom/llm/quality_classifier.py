"""A quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

Unlabelled text is a mixture of positive (high-quality) and negative documents. Given the class
prior, the fraction of positives, the risk on the negatives is the total risk minus the positives'
contribution, which is estimated from the trusted examples. The result is clamped at zero to prevent
overfitting (Kiryo et al., 2017). The prior is estimated from the same data (Garg et al., 2021)::

    examples = docs.select(text_features("text").alias("features"), "is_trusted")
    scored = score_documents(docs, train_classifier(examples))

Training is full-batch. Each step aggregates a fixed-size gradient and Hessian across the cluster.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, floor, lit, size

from revloom.functions.expressions import evaluate_once
from revloom.llm.documents import wrap_rows, unwrap_rows
from revloom.llm.text_features import text_features
from revloom.sources.scratch import snapshot

# Limits the number of partial sums collected to the driver per step.
_MAX_TASKS = 2048
_SCORE_BINS = 1000
# Training stops when a step would reduce the risk by less than this.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model and the class prior it was trained with."""

    bias: float
    weights: tuple[float, ...]
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the probability that a document with these features is high quality."""
        terms = (weight * features[i] for i, weight in enumerate(self.weights))
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


class _Risk(NamedTuple):
    """A loss value with its gradient and Hessian at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, factor: float, other: "_Risk") -> "_Risk":
        return _Risk(
            *(left + factor * right for left, right in zip(self, other, strict=True))
        )


class _Risks(NamedTuple):
    """Mean logistic losses by example set and assumed label, plus the L2 penalty."""

    trusted_as_good: _Risk
    trusted_as_bad: _Risk
    unlabelled_as_bad: _Risk
    penalty: _Risk


def score_documents(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or overwrite a ``score`` column in [0, 1], computed from ``text`` alone.

    Null text is treated as empty, and long texts are not truncated. All rows are preserved, and
    identical texts get the same score.
    """
    featurised = wrap_rows(docs, features=text_features("text"))
    return unwrap_rows(featurised, score=classifier.probability(col("features")))


def train_classifier(
    examples: DataFrame, prior: float | None = None, l2: float = 2e-5
) -> QualityClassifier:
    """Train on fixed-length ``features`` and ``is_trusted``, estimating ``prior`` if not given.

    Trusted rows should be a representative sample of the positive class. All rows, including
    trusted ones, count as unlabelled unless an ``is_unlabelled`` column says otherwise. Null flags
    are treated as false, rows with null features are skipped, and rows are not deduplicated. If
    there are no trusted rows or no unlabelled rows, the classifier accepts everything.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("a class prior is above 0 and at most 1")
    is_unlabelled = (
        col("is_unlabelled") if "is_unlabelled" in examples.columns else lit(True)
    )
    flagged = examples.select(
        # Otherwise the filter below would recompute the features in a second worker per task.
        evaluate_once(col("features")).alias("features"),
        col("is_trusted").eqNullSafe(True).alias("trusted"),
        is_unlabelled.eqNullSafe(True).alias("unlabelled"),
    )
    training_set = snapshot(
        flagged.filter(col("features").isNotNull()),
        "examples",
        n_trusted=count_if("trusted"),
        n_unlabelled=count_if("unlabelled"),
        n_features=F.max(size("features")),
    )
    sizes = (training_set.metrics["n_trusted"], training_set.metrics["n_unlabelled"])
    if not all(sizes):
        return QualityClassifier(math.inf, (), 1.0)

    # The risk estimate is noisy with few trusted examples, so regularise more strongly.
    evaluate = partial(
        _compute_risks,
        training_set.rows.coalesce(_MAX_TASKS),
        sizes,
        l2 + 0.1 / sizes[0],
    )
    initial_weights = np.zeros(training_set.metrics["n_features"] + 1)
    if prior is None:
        bias, *weights = _minimise(evaluate, _contrast_step, initial_weights).tolist()
        prior = _estimate_prior(
            training_set.rows, QualityClassifier(bias, tuple(weights), 0.5)
        )
    bias, *weights = _minimise(
        evaluate, partial(_non_negative_risk_step, prior), initial_weights
    ).tolist()
    training_set.discard()
    return QualityClassifier(bias, tuple(weights), prior)


def _estimate_prior(examples: DataFrame, classifier: QualityClassifier) -> float:
    """Estimate the class prior using best bin estimation.

    Above a score threshold that only positives reach, the prior is the ratio of the unlabelled tail
    fraction to the trusted one. The chosen threshold minimises the upper confidence bound on that
    ratio. The bound widens with the number of weights because they were fitted on the same data.
    """
    score_bin = floor(classifier.probability(col("features")) * _SCORE_BINS)
    bins = examples.groupBy(score_bin).agg(count_if("trusted"), count_if("unlabelled"))
    trusted, unlabelled = (
        np.array(sorted(bins.collect(), reverse=True))[:, 1:].cumsum(axis=0).T
    )
    complexity = len(classifier.weights) + math.log(40)
    margin = math.sqrt(complexity / trusted[-1]) + math.sqrt(
        complexity / unlabelled[-1]
    )
    trusted_frac, unlabelled_frac = (
        counts[trusted > 0] / counts[-1] for counts in (trusted, unlabelled)
    )
    best_bin = np.argmin((unlabelled_frac + margin) / trusted_frac)
    return float(
        np.clip(
            unlabelled_frac[best_bin] / trusted_frac[best_bin], 1 / unlabelled[-1], 1
        )
    )


def _contrast_step(risks: _Risks) -> tuple[float, np.ndarray, float]:
    """Compute the Newton step for a trusted-vs-unlabelled model, which ranks documents well."""
    risk = risks.penalty.plus(0.5, risks.trusted_as_good).plus(
        0.5, risks.unlabelled_as_bad
    )
    step = -np.linalg.solve(risk.hessian, risk.gradient)
    return risk.value, step, -risk.gradient @ step / 2


def _non_negative_risk_step(
    prior: float, risks: _Risks
) -> tuple[float, np.ndarray, float]:
    """Return the risk ``pos_risk + max(0, neg_risk)``, its Newton step and the predicted gain.

    With logistic loss, this risk is the maximum of two convex functions. The step uses the gradient
    of ``pos_risk + alpha * neg_risk``, with alpha in [0, 1] chosen so that the negative-class risk
    is not pushed below zero.
    """
    pos_risk = risks.penalty.plus(prior, risks.trusted_as_good)
    neg_risk = risks.unlabelled_as_bad.plus(-prior, risks.trusted_as_bad)
    # Either function may be active near the kink, so account for the curvature of both.
    hessian = pos_risk.hessian + neg_risk.hessian / 2
    pos_step, neg_step = -np.linalg.solve(
        hessian, np.column_stack([pos_risk.gradient, neg_risk.gradient])
    ).T
    reduction = max(-neg_risk.gradient @ neg_step, 1e-12)
    step = (
        pos_step
        + np.clip((neg_risk.value + neg_risk.gradient @ pos_step) / reduction, 0, 1)
        * neg_step
    )
    change = pos_risk.gradient @ step + step @ hessian @ step / 2
    gain = (
        max(neg_risk.value, 0)
        - max(neg_risk.value + neg_risk.gradient @ step, 0)
        - change
    )
    return pos_risk.value + max(neg_risk.value, 0), step, gain


def _minimise(
    evaluate: Callable[[np.ndarray], _Risks],
    compute_step: Callable[[_Risks], tuple[float, np.ndarray, float]],
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise the risk by backtracking line search until the predicted gain is negligible."""
    risk, step, gain = compute_step(evaluate(weights))
    while gain > _TOLERANCE:
        trial = compute_step(evaluate(weights + step))
        if trial[0] < risk:
            weights, (risk, step, gain) = weights + step, trial
        else:
            step, gain = step / 2, gain / 2
    return weights


def _compute_risks(
    examples: DataFrame, sizes: tuple[int, int], l2: float, weights: np.ndarray
) -> _Risks:
    """Compute all risk terms and their derivatives in a single pass over the examples."""
    partial_sums = examples.mapInArrow(
        partial(_sum_losses, weights=weights), "sums array<double>"
    )
    sums = np.sum([row.sums for row in partial_sums.collect()], axis=0).reshape(3, -1)
    n_trusted, n_unlabelled = sizes
    means = sums / np.array([[n_trusted], [n_trusted], [n_unlabelled]])
    n = len(weights)
    losses = [
        _Risk(mean[0], mean[1 : n + 1], mean[n + 1 :].reshape(n, n)) for mean in means
    ]
    return _Risks(
        *losses, _Risk(l2 * weights @ weights / 2, l2 * weights, l2 * np.eye(n))
    )


def _sum_losses(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n = len(weights)
    sums = np.zeros((3, 1 + n + n * n))
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(len(batch), n - 1)
        inputs = np.column_stack([np.ones(len(batch)), features])
        for total, (flag_col, sign) in zip(
            sums, [("trusted", -1), ("trusted", 1), ("unlabelled", 1)]
        ):
            signed_inputs = (
                sign * inputs[batch[flag_col].to_numpy(zero_copy_only=False)]
            )
            losses = np.logaddexp(0, signed_inputs @ weights)
            slopes = -np.expm1(-losses)
            hessian = signed_inputs.T * (slopes * (1 - slopes)) @ signed_inputs
            total += np.concatenate(
                [[losses.sum()], slopes @ signed_inputs, hessian.ravel()]
            )
    yield pa.record_batch([pa.array([sums.ravel()])], names=["sums"])
