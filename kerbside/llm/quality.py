"""Document quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, so training needs only the normal
equations, which are accumulated independently per partition. All labelled documents are used for training.
"""

import logging
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike
from kerbside.llm.corpus import (
    select_id_and_text,
    aggregate_valid_labels,
    apply_text_udf,
)
from kerbside.llm.ragged import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    totals,
)
from kerbside.llm.repetition import SYMBOLS, count_bytes, count_lines
from kerbside.llm.texts import hash_strings, hash_windows, split_words
from kerbside.session import stage_table

log = logging.getLogger(__name__)

THRESHOLD = 0.5
FOURIER_FEATURES = 384
RIDGE_PENALTY = 0.1
ROWS_PER_BATCH = 4096
CALIBRATION_BINS = 256

CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SYMBOLS,
    b".,;:",
    b"!?",
    b"\n",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 9


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of language-agnostic length, character class and repetition statistics per text."""
    words = split_words(texts)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    lengths = pc.utf8_length(words.values).to_numpy().astype(np.int64)
    hashes = hash_strings(words.values)
    text_ids = segment_ids(words.counts)
    n_trigrams = np.maximum(words.counts - 2, 0)
    n_distinct_words, max_word_count = _distinct_and_max_counts(hashes, words.counts)
    n_distinct_trigrams, _ = _distinct_and_max_counts(
        hash_windows(hashes, 3)[concat_ranges(words.offsets[:-1], n_trigrams)],
        n_trigrams,
    )
    n_lines, n_dup_lines = count_lines(texts)
    ratios = [
        *(count_bytes(texts, char_class) / n_chars for char_class in CHARACTER_CLASSES),
        totals(lengths == 1, words.offsets) / n_words,
        totals(lengths <= 3, words.offsets) / n_words,
        totals(~run_start_mask(hashes) & ~run_start_mask(text_ids), words.offsets)
        / n_words,
        (words.counts - n_distinct_words) / n_words,
        np.maximum(max_word_count - 1, 0) / n_words,
        (n_trigrams - n_distinct_trigrams) / n_words,
        n_dup_lines / np.maximum(n_lines, 1),
    ]
    length_stats = [words.counts, totals(lengths, words.offsets) / n_words]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(length_stats)]).astype(
        np.float32
    )


def _distinct_and_max_counts(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash in each text."""
    text_id_bits = len(counts).bit_length()
    text_ids = segment_ids(counts)
    run_starts = np.flatnonzero(
        run_start_mask(
            np.sort(
                text_ids.view(np.uint64) << (64 - text_id_bits) | hashes >> text_id_bits
            )
        )
    )
    n_distinct = np.bincount(text_ids[run_starts], minlength=len(counts))
    return n_distinct, totals(
        np.diff(run_starts, append=len(hashes)),
        lengths_to_offsets(n_distinct),
        np.maximum,
    )


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features approximating exp(-d / n), for squared distance d over n standardised statistics."""

    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, n_features: int, seed: int
    ) -> "FourierMap":
        rng = np.random.default_rng(seed)
        directions = (
            rng.normal(0, np.sqrt(2 / len(means)), (len(means), n_features))
            / stddevs[:, None]
        )
        return cls(
            directions, rng.uniform(0, 2 * np.pi, n_features) - means @ directions
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.directions + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration knots that map ridge scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    knot_scores: np.ndarray
    knot_probabilities: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights,
            self.knot_scores,
            self.knot_probabilities,
        )

    def score(self, text: ColumnLike = "text") -> Column:
        """Return the probability that a text is high quality. Nulls are scored as empty strings."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(compute_text_statistics(texts))),
            "double",
            text,
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``statistics`` for every row, materialised for reuse."""
    statistics = apply_text_udf(
        lambda texts: _as_lists(compute_text_statistics(texts)), "array<float>", "text"
    )
    return stage_table(
        select_id_and_text(docs).select("doc_id", statistics.alias("statistics"))
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = FOURIER_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model to the output of :func:`compute_document_statistics`.

    ``labels`` maps ``doc_id`` to ``label``: 1 for high quality, otherwise 0. Calibration uses leave-one-out scores,
    so no holdout set is needed. If no document is labelled, log a warning and return a model that always scores 0.5.
    """
    train_df = stage_table(
        statistics.join(aggregate_valid_labels(labels), "doc_id").select(
            "statistics", "label"
        )
    )
    exploded_df = train_df.select(F.posexplode("statistics"))
    moments = sorted(
        exploded_df.groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
    )
    if not moments:
        log.warning(
            "No document has a quality label, so every text gets a score of 0.5"
        )
        unscaled_map = FourierMap.draw(
            np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS), n_features, seed
        )
        return QualityModel(
            unscaled_map, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )
    _, means, stddevs = np.array(moments).T
    # Clamp the standard deviation so a near-constant statistic cannot dominate after scaling.
    fourier = FourierMap.draw(means, np.maximum(stddevs, 0.05), n_features, seed)

    schema = "row bigint, sums array<double>"
    partial_sums = train_df.mapInArrow(
        partial(_accumulate_normal_equations, fourier), schema
    )
    equations = _as_matrix(
        partial_sums.groupBy("row")
        .applyInArrow(_merge_partial_sums, schema)
        .toArrow()
        .sort_by("row")["sums"]
    )
    inverse = np.linalg.inv(equations[:, :-1] + ridge_penalty * np.eye(n_features))
    weights = inverse @ equations[:, -1]

    loo_scores_df = train_df.mapInArrow(
        partial(_score_leave_one_out, fourier, weights, inverse),
        "score double, label double",
    )
    bins = loo_scores_df.groupBy(
        F.floor(F.col("score") * CALIBRATION_BINS / 2).alias("bin")
    )
    _, *bin_stats = np.array(
        sorted(bins.agg(F.avg("score"), F.sum("label"), F.count("*")).collect())
    ).T
    return QualityModel(fourier, weights, *fit_isotonic_knots(*bin_stats))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model to the labelled documents and return ``doc_id`` and a ``score`` in [0, 1] for every row.

    Scores depend only on the text, which is scanned once. Null and empty texts get the same score. Duplicate rows
    and rows with null ids are all scored. Other columns are dropped.
    """
    statistics = compute_document_statistics(docs)
    model = fit_quality_model(statistics, labels)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_as_matrix(rows)))

    return statistics.select("doc_id", score("statistics").alias("score"))


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose :func:`score_quality` score is at least ``threshold``.

    All columns are preserved, and no text is shuffled.
    """
    return docs.filter(
        fit_quality_model(compute_document_statistics(docs), labels).score()
        >= threshold
    )


def fit_isotonic_knots(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to the positive rates at ascending scores by pooling adjacent violators (PAVA)."""
    pools = []
    for pool in np.column_stack([positives, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, bins_per_pool = np.array(pools).T
    return scores, np.repeat(
        pooled_positives / pooled_counts, bins_per_pool.astype(np.int64)
    )


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _as_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _iter_design_matrices(
    fourier: FourierMap, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield features and targets. Labels are shifted by -0.5 so out-of-distribution texts get a neutral score."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            rows = batch.slice(start, ROWS_PER_BATCH)
            yield fourier(_as_matrix(rows["statistics"])), rows[
                "label"
            ].to_numpy() - 0.5


def _accumulate_normal_equations(
    fourier: FourierMap, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = sum(
        features.T @ np.column_stack([features, target])
        for features, target in _iter_design_matrices(fourier, batches)
    )
    if np.ndim(sums):
        yield pa.record_batch({"row": np.arange(len(sums)), "sums": _as_lists(sums)})


def _merge_partial_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        _as_matrix(batch["sums"]).sum(axis=0, keepdims=True) for batch in batches
    )
    yield pa.record_batch({"row": [key[0].as_py()], "sums": _as_lists(total)})


def _score_leave_one_out(
    fourier: FourierMap,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for features, target in _iter_design_matrices(fourier, batches):
        leverage = ((features @ inverse) * features).sum(axis=1)
        scores = (features @ weights - leverage * target) / (1 - leverage)
        yield pa.record_batch({"score": scores.clip(-1, 1), "label": target + 0.5})
