"""Boosted-tree classifier that separates PII from false positives, applied to the corpus as one SQL expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.corpus import sanitize_text
from kerbside.llm.pii.boosting import Leaf, Split, fit_boosted_trees
from kerbside.llm.pii.candidates import PII_KINDS, find_candidate_spans

MAX_CANDIDATES = 100_000
NUM_TREES = 40
MAX_DEPTH = 6
LEARNING_RATE = 0.4
MIN_PROBABILITY = 0.5
CALIBRATION_FOLDS = 4
REJECT_ALL_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Fitted trees and the minimum score required to redact each kind of PII."""

    trees: list[Leaf | Split]
    thresholds: dict[str, float]

    def accepted(self, candidates: str) -> str:
        """Build SQL for ``start``, ``end``, ``kind`` and ``score`` of the candidates that meet their threshold."""
        score = f"1 / (1 + exp(-({' + '.join(tree.sql('one.features') for tree in self.trees)})))"
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        scored = f"transform({candidates}, one -> struct(one.start, one.end, one.kind, {score} AS score))"
        return (
            f"filter({scored}, one -> one.score >= CASE one.kind {threshold_cases} END)"
        )


def fit_span_model(
    examples: DataFrame,
    min_probability: float = MIN_PROBABILITY,
    max_candidates: int = MAX_CANDIDATES,
) -> SpanModel:
    """Train on ``text`` and its annotated ``spans``. A candidate is positive if its offsets and kind match a span.

    At most ``max_candidates`` are sampled by text hash. Candidates from a quarter of the texts are held out to
    calibrate each kind's threshold for ``min_probability``.
    """
    is_positive = "exists(spans, s -> s.start = found.start AND s.end = found.end AND s.kind = found.kind) IS TRUE"
    sample = (
        examples.select(sanitize_text().alias("text"), "spans")
        .withColumn("found", F.explode_outer(F.expr(find_candidate_spans())))
        .filter("found IS NOT NULL")
        .select(
            F.xxhash64("text").alias("draw"),
            "found.kind",
            "found.features",
            F.expr(is_positive).alias("label"),
        )
        .orderBy("draw", "features", "label")
        .take(max_candidates)
    )
    if not any(row["draw"] % CALIBRATION_FOLDS for row in sample):
        raise ValueError("The examples hold too few candidates to learn from")
    text_hashes, kinds, features, labels = map(np.array, zip(*sample))
    is_holdout = text_hashes % CALIBRATION_FOLDS == 0
    trees = fit_boosted_trees(
        features[~is_holdout], labels[~is_holdout], NUM_TREES, MAX_DEPTH, LEARNING_RATE
    )
    scores = 1 / (1 + np.exp(-sum(tree.predict(features) for tree in trees)))
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in PII_KINDS}
    thresholds = {
        kind: calibrate_threshold(scores[mask], labels[mask], min_probability)
        for kind, mask in holdout_masks.items()
    }
    return SpanModel(trees, thresholds)


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_probability: float
) -> float:
    """Return the score at which the isotonic regression of the labels reaches ``min_probability``.

    This is the cutoff that maximizes the sum of ``label - min_probability`` above it. The threshold is the midpoint
    of the scores on either side of the cutoff, or ``REJECT_ALL_THRESHOLD`` if no score qualifies.
    """
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    gains = np.bincount(score_indices, labels - min_probability)[::-1].cumsum()[::-1]
    if gains.max(initial=-1) < 0:
        return REJECT_ALL_THRESHOLD
    cutoff = gains.argmax()
    return (
        float(unique_scores[cutoff] + (unique_scores[cutoff - 1] if cutoff else 0)) / 2
    )
