"""Train the span model on a bounded sample of labelled candidates and evaluate it on held-out data.

Trees are overconfident on formats seen in training, so a threshold tuned on the same formats does not generalise to
real text. The sample is therefore split into folds grouped by format. Each fold is scored by trees trained on the
other folds, and only these out-of-fold predictions are used to calibrate probabilities and select thresholds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, when

from tamis.llm.boosting import (
    BoostedTrees,
    fit_calibration,
    fit_trees,
    sigmoid,
    threshold_for_precision,
)
from tamis.llm.pii_candidates import PII_KINDS

N_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with their margin calibration parameters and a decision threshold for each PII kind."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate is PII of its kind."""
        return 1 / (1 + exp(-(self.scale * self.trees.margin(features) + self.shift)))

    def threshold(self, kind: Column) -> Column:
        """Return the decision threshold for a candidate's kind."""
        return coalesce(
            *(when(kind == name, value) for name, value in self.thresholds.items())
        )


class LabelledSample(NamedTuple):
    """Labelled candidates stored as parallel arrays, with one row per candidate."""

    features: np.ndarray
    label: np.ndarray
    kind: np.ndarray
    is_proven: np.ndarray
    fold: np.ndarray

    def chosen(self, mask: np.ndarray) -> LabelledSample:
        """Return the candidates selected by a boolean mask."""
        return LabelledSample(*(values[mask] for values in self))


class AccuracyMetrics(NamedTuple):
    """Precision and recall for one PII kind. ``n_right`` is the number of candidates with a positive label."""

    n_right: int
    precision: float
    recall: float


def fit_span_model(sample: LabelledSample, target_precision: float) -> SpanModel:
    """Train on the full sample, with thresholds at which out-of-fold predictions reach ``target_precision``."""
    return SpanModel(
        fit_trees(sample.features, sample.label),
        *_fit_decision_rule(*_predict_out_of_fold(sample), target_precision),
    )


def cross_validate(
    sample: LabelledSample, target_precision: float
) -> dict[str, AccuracyMetrics]:
    """Return metrics per kind, scoring each fold with trees, calibration and thresholds fitted on the other folds.

    Candidates flagged ``is_proven`` need no model and are excluded. A metric with a zero denominator is reported as 1.
    """
    eval_sample, margins = _predict_out_of_fold(sample)
    is_accepted = np.zeros(len(margins), bool)
    for fold in range(N_FOLDS):
        in_fold = eval_sample.fold == fold
        scale, shift, thresholds = _fit_decision_rule(
            eval_sample.chosen(~in_fold), margins[~in_fold], target_precision
        )
        row_thresholds = [thresholds[kind] for kind in eval_sample.kind[in_fold]]
        is_accepted[in_fold] = (
            sigmoid(scale * margins[in_fold] + shift) >= row_thresholds
        )

    def compute_metrics(y_true: np.ndarray, y_pred: np.ndarray) -> AccuracyMetrics:
        precision_recall = (
            float(hits.mean()) if len(hits) else 1.0
            for hits in (y_true[y_pred], y_pred[y_true])
        )
        return AccuracyMetrics(int(y_true.sum()), *precision_recall)

    return {
        kind: compute_metrics(
            eval_sample.label[eval_sample.kind == kind] == 1,
            is_accepted[eval_sample.kind == kind],
        )
        for kind in PII_KINDS
    }


def _predict_out_of_fold(sample: LabelledSample) -> tuple[LabelledSample, np.ndarray]:
    """Return the candidates that need a model prediction, along with their out-of-fold margins."""
    eval_sample = sample.chosen(~sample.is_proven)
    margins = np.zeros(len(eval_sample.label))
    for fold in range(N_FOLDS):
        train_sample = sample.chosen(sample.fold != fold)
        in_fold = eval_sample.fold == fold
        margins[in_fold] = fit_trees(train_sample.features, train_sample.label).margins(
            eval_sample.features[in_fold]
        )
    return eval_sample, margins


def _fit_decision_rule(
    sample: LabelledSample, margins: np.ndarray, target_precision: float
) -> tuple[float, float, dict[str, float]]:
    scale, shift = fit_calibration(margins, sample.label)
    probabilities = sigmoid(scale * margins + shift)
    thresholds = {
        kind: threshold_for_precision(
            probabilities[sample.kind == kind],
            sample.label[sample.kind == kind],
            target_precision,
        )
        for kind in PII_KINDS
    }
    return scale, shift, thresholds
