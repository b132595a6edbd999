"""A gap-weighted subsequence kernel on words (Lodhi et al. 2002), and a support vector machine that uses it.

Two words are similar if they share character subsequences. Each skipped character multiplies an occurrence's weight
by a decay factor, so an insertion or deletion weakens a match without breaking it. Occurrences that skip more than
a few characters have negligible weight and are dropped, which makes the cost linear in word length. Start and end
markers count as characters, and subsequences are identified by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.ragged import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    stable_argsort,
    totals,
)
from kerbside.llm.texts import GOLDEN_GAMMA, buffers, mix

HASH_BITS = 22
WORDS_PER_BLOCK = 2048
# Keep kernel blocks small, since each subsequence of a word can match hundreds of landmarks.
WORDS_PER_KERNEL_BLOCK = 64
NEWTON_STEPS = 30


class Embedding(NamedTuple):
    """Sparse unit vectors in coordinate (COO) format: ``word`` (row), ``subsequence`` (column) and ``value``."""

    word: np.ndarray
    subsequence: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    length: int = 4
    max_skipped: int = 3
    decay: float = 0.6

    def occurrences(
        self, words: pa.Array
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Return word lengths and, for each gap pattern, the subsequence hash and weight at every position.

        Lengths include the boundary markers. The weight is 0 where a subsequence would run past the end of its word.
        """
        marked_words = pc.binary_join_element_wise("^", words, "$", "")
        lengths = pc.utf8_length(marked_words).to_numpy()
        max_span = self.length + self.max_skipped
        text = buffers(marked_words)[0].tobytes().decode() + " " * max_span
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        n_positions = len(code_points) - max_span
        remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(n_positions)
        alphabet = np.arange(
            (code_points.max() + 1) * self.length, dtype=np.uint64
        ).reshape(-1, self.length)
        hashes = (
            (mix(alphabet + GOLDEN_GAMMA) >> (64 - HASH_BITS))
            .view(np.int64)
            .T[:, code_points]
            .copy()
        )

        def iter_gap_patterns() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for last_offset in range(self.length - 1, max_span):
                weights = np.float32(self.decay ** (last_offset + 1 - self.length)) * (
                    remaining > last_offset
                )
                endpoint_hashes = (
                    hashes[0, :n_positions]
                    ^ hashes[-1, last_offset : last_offset + n_positions]
                )
                for inner_offsets in combinations(
                    range(1, last_offset), self.length - 2
                ):
                    subsequences = endpoint_hashes
                    for index, offset in enumerate(inner_offsets, 1):
                        subsequences = (
                            subsequences ^ hashes[index, offset : offset + n_positions]
                        )
                    yield subsequences, weights

        return lengths, iter_gap_patterns()

    def embed(self, words: pa.Array) -> Embedding:
        lengths, patterns = self.occurrences(words)
        subsequences, weights = map(np.stack, zip(*patterns))
        keys = (segment_ids(lengths) << HASH_BITS | subsequences)[weights > 0]
        weights = weights[weights > 0]
        order = stable_argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        word, subsequence = np.divmod(keys[order[run_starts]], 1 << HASH_BITS)
        value = totals(weights[order], np.append(run_starts, len(order))).astype(
            np.float64
        )
        return Embedding(
            word, subsequence, value / np.sqrt(np.bincount(word, value**2))[word]
        )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the normalised kernel matrix between words and landmarks."""
        landmark_emb = self.embed(landmarks)
        landmark_emb = Embedding(
            *(
                column[stable_argsort(landmark_emb.subsequence)]
                for column in landmark_emb
            )
        )
        rows = []
        for block in _iter_blocks(words, WORDS_PER_KERNEL_BLOCK):
            word_emb = self.embed(block)
            match_starts = landmark_emb.subsequence.searchsorted(word_emb.subsequence)
            match_counts = (
                landmark_emb.subsequence.searchsorted(word_emb.subsequence, "right")
                - match_starts
            )
            left = segment_ids(match_counts)
            right = concat_ranges(match_starts, match_counts)
            flat_indices = (
                word_emb.word[left] * len(landmarks) + landmark_emb.word[right]
            )
            rows.append(
                np.bincount(
                    flat_indices,
                    word_emb.value[left] * landmark_emb.value[right],
                    len(block) * len(landmarks),
                )
            )
        return np.concatenate(rows).reshape(len(words), -1)


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM whose margin is ``bias`` plus the kernel values against ``landmarks``, weighted by ``coefficients``."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        words: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "KernelMachine":
        """Minimise the squared hinge loss over Nystroem features (Williams and Seeger 2001). Labels are +1 or -1."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.column_stack(
            [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
        )
        active = np.ones(len(words), dtype=bool)
        for _ in range(NEWTON_STEPS):
            scale = np.sqrt(sample_weights[active])
            rows = features[active] * scale[:, None]
            weights = np.linalg.solve(
                rows.T @ rows + np.eye(rows.shape[1]), rows.T @ (labels[active] * scale)
            )
            prev_active = active
            active = labels * (features @ weights) < 1
            if np.array_equal(prev_active, active):
                break
        return cls(kernel, landmarks, whitening @ weights[:-1], weights[-1])

    def margins(self, words: pa.Array, min_margin: float) -> np.ndarray:
        """Return each word's margin, clamped to at least ``min_margin``.

        Landmarks are pre-aggregated into one weight per subsequence, so per-word cost is independent of their count.
        A word's exact norm requires a sort, so it is computed only if the margin's upper bound exceeds ``min_margin``.
        """
        landmark_emb = self.kernel.embed(self.landmarks)
        weight_table = np.zeros(1 << HASH_BITS, dtype=np.float32)
        np.add.at(
            weight_table,
            landmark_emb.subsequence,
            (landmark_emb.value * self.coefficients[landmark_emb.word]).astype(
                np.float32
            ),
        )
        margins = [np.empty(0)]
        for block in _iter_blocks(words, WORDS_PER_BLOCK):
            lengths, patterns = self.kernel.occurrences(block)
            products, squares = np.zeros((2, lengths.sum()), dtype=np.float32)
            for subsequences, weights in patterns:
                products += weight_table.take(subsequences) * weights
                squares += weights * weights
            products, squares = (
                totals(column, lengths_to_offsets(lengths))
                for column in (products, squares)
            )
            candidates = np.flatnonzero(
                self.bias + np.maximum(products, 0) / np.sqrt(np.maximum(squares, 1))
                > min_margin
            )
            word_emb = self.kernel.embed(block.take(candidates))
            margins.append(np.full(len(block), float(min_margin)))
            margins[-1][candidates] = self.bias + np.bincount(
                word_emb.word,
                word_emb.value * weight_table[word_emb.subsequence],
                len(candidates),
            )
        return np.maximum(np.concatenate(margins), min_margin)


def _iter_blocks(words: pa.Array, block_size: int) -> Iterator[pa.Array]:
    return (
        words[start : start + block_size] for start in range(0, len(words), block_size)
    )
