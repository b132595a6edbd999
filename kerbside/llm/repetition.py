"""Quality rules that reject repetitive documents, using a word-level suffix array."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.corpus import select_id_and_text
from kerbside.llm.ragged import (
    run_start_mask,
    coverage_mask,
    lengths_to_offsets,
    segment_ids,
    totals,
)
from kerbside.llm.suffixes import (
    lcp_intervals,
    build_suffix_array,
    concat_with_terminators,
)
from kerbside.llm.texts import Words, buffers, iter_chunks, factorize, split_words

SYMBOLS = b"#*$%&|<>"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_METRICS = ("n_maximal_repeats", "repeated_chars", "longest_repeat")


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. A document exactly at a threshold passes."""

    min_words: int = 10
    window_words: int = 5
    max_window_percent: int = 20
    # Shorter repeats, such as a name or "of the", occur by chance in any prose.
    repeat_words: int = 3
    repeat_chars: int = 16
    max_covered_percent: int = 25
    max_repeat_words: int = 100


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and pass/fail flags from each row's full text, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``#*$%&|<>`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated windows of ``window_words``, including the first occurrence.
    - ``n_maximal_repeats``: distinct repeated sequences of at least ``repeat_words`` words and ``repeat_chars`` code
      points that cannot be extended in either direction without losing an occurrence. Occurrences may overlap.
    - ``repeated_chars``, ``longest_repeat``: code points covered by maximal repeats, and words in the longest one.
    - ``base_failed``: the document has too few words, or too many in repeated windows.
    - ``kept``: the base checks pass, and both repeat coverage and the longest repeat are within their thresholds.

    Null or empty texts get 0 for every metric and fail. Duplicate rows and rows with null ids are evaluated
    normally. Other columns are dropped.
    """
    schema = ", ".join(
        f"{name} bigint" for name in ("doc_id", *BASE_METRICS, *REPEAT_METRICS)
    )
    metrics_df = select_id_and_text(docs).mapInArrow(
        partial(_compute_metrics, rules), schema
    )
    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * F.col("n_words")
    )
    coverage_ok = 100 * F.col("repeated_chars") <= rules.max_covered_percent * F.col(
        "word_chars"
    )
    passes_rules = (
        ~base_failed & coverage_ok & (F.col("longest_repeat") <= rules.max_repeat_words)
    )
    return metrics_df.select(
        "doc_id",
        *BASE_METRICS,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        *REPEAT_METRICS,
    )


def count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that match any of ``target_bytes``."""
    data, offsets = buffers(texts)
    is_match = np.frombuffer(
        data.tobytes().translate(bytes(byte in target_bytes for byte in range(256))),
        dtype=bool,
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.match_substring_regex(lines.flatten(), WORD_CHARACTER)
    text_ids = segment_ids(lines.value_lengths().to_numpy())[
        non_blank.to_numpy(zero_copy_only=False)
    ]
    line_ids, distinct_lines = factorize(lines.flatten().filter(non_blank))
    is_duplicate = ~run_start_mask(np.sort(text_ids * len(distinct_lines) + line_ids))
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        text_ids[is_duplicate], minlength=len(texts)
    )


def _compute_metrics(
    rules: RepetitionRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = chunk["text"]
        metrics = _compute_word_metrics(split_words(texts), rules)
        metrics |= {
            "n_symbols": count_bytes(texts, SYMBOLS),
            "n_dup_lines": count_lines(texts)[1],
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"]}
            | {name: metrics[name] for name in BASE_METRICS + REPEAT_METRICS}
        )


def _compute_word_metrics(
    words: Words, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    """Compute word metrics with one suffix array per chunk. Per-text symbols prevent matches across texts."""
    word_ids, vocabulary = factorize(words.values)
    sequence = concat_with_terminators(
        segment_ids(words.counts) * len(vocabulary) + word_ids, words.offsets
    )
    offsets = lengths_to_offsets(words.counts + 1)
    word_lengths = np.insert(
        pc.utf8_length(vocabulary).to_numpy().astype(np.int64)[word_ids],
        words.offsets[1:],
        0,
    )
    suffix_array, lcp = build_suffix_array(sequence)

    def build_repeat_mask(ranks: np.ndarray) -> np.ndarray:
        starts = np.concatenate([suffix_array[ranks - 1], suffix_array[ranks]])
        return coverage_mask(starts, starts + np.tile(lcp[ranks], 2), len(sequence))

    char_offsets = lengths_to_offsets(word_lengths)
    ranks = np.flatnonzero(lcp >= rules.repeat_words)
    ranks = ranks[
        char_offsets[suffix_array[ranks] + lcp[ranks]]
        - char_offsets[suffix_array[ranks]]
        >= rules.repeat_chars
    ]

    # An LCP interval's prefix is right-maximal. It is also left-maximal if its suffixes follow different words.
    low, high = lcp_intervals(lcp, ranks)
    left_context_runs = np.cumsum(run_start_mask(sequence[suffix_array - 1]))
    is_maximal = left_context_runs[low] != left_context_runs[high - 1]
    repeat_ranks = ranks[is_maximal][
        np.unique((low * len(lcp) + high)[is_maximal], return_index=True)[1]
    ]
    repeats_per_text = np.bincount(
        np.searchsorted(offsets, suffix_array[repeat_ranks], "right") - 1,
        minlength=len(words.counts),
    )
    return {
        "n_words": words.counts,
        "word_chars": totals(word_lengths, offsets),
        "n_repeat_words": totals(
            build_repeat_mask(np.flatnonzero(lcp >= rules.window_words)), offsets
        ),
        "n_maximal_repeats": repeats_per_text,
        "repeated_chars": totals(
            word_lengths * build_repeat_mask(ranks[is_maximal]), offsets
        ),
        "longest_repeat": totals(
            lcp[repeat_ranks].astype(np.int64),
            lengths_to_offsets(repeats_per_text),
            np.maximum,
        ),
    }
