"""The algorithms that run inside tasks, each against the plainest way to compute the same thing."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.fm_index import FmIndex, WaveletTree
from kerbside.llm.ragged import lengths_to_offsets
from kerbside.llm.suffixes import (
    lcp_intervals,
    build_suffix_array,
    concat_with_terminators,
)
from kerbside.llm.texts import hash_strings, iter_chunks, split_words
from tests.llm.support import words

SEQUENCES = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=25), min_size=1, max_size=6
)
hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(sequences), return_inverse=True)[
        1
    ], lengths_to_offsets(list(map(len, sequences)))


@hypothesis_settings
@given(st.lists(st.text("ab é\t\n\x0b\x1c ")))
def test_words_end_only_at_ascii_white_space(texts):
    found = split_words(pa.array(["skipped", *texts])[1:])
    assert found.values.to_pylist() == [word for text in texts for word in words(text)]
    assert found.counts.tolist() == [len(words(text)) for text in texts]


@hypothesis_settings
@given(st.lists(st.text("a\0", max_size=20), min_size=1))
def test_a_hash_depends_on_the_whole_string_and_not_on_its_neighbours(values):
    hashes = hash_strings(pa.array(values)).tolist()
    assert hashes == [hash_strings(pa.array([value]))[0] for value in values]
    assert len(set(hashes)) == len(set(values))


def test_chunks_are_bounded_and_hold_every_text_whole():
    texts = ["x" * size for size in (0, 10, 5000, 300, 0, 0, 900, 1) * 9]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks(pa.table({"text": texts}).to_batches(5), 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 1000 for chunk in chunks)


@hypothesis_settings
@given(SEQUENCES)
def test_suffixes_their_common_prefixes_and_the_intervals_of_those(sequences):
    sequence = concat_with_terminators(*flatten_sequences(sequences))
    order, shared = build_suffix_array(sequence)
    suffixes = [sequence[start:].tolist() for start in order]
    assert suffixes == sorted(
        sequence[start:].tolist() for start in range(len(sequence))
    )
    assert shared[1:-1].tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    places = np.flatnonzero(shared > 0)
    for place, low, high in zip(places, *lcp_intervals(shared, places)):
        prefix = suffixes[place][: shared[place]]
        assert [
            row
            for row, suffix in enumerate(suffixes)
            if suffix[: len(prefix)] == prefix
        ] == list(range(low, high))


def test_the_wavelet_tree_counts_right_in_about_the_entropy():
    random = np.random.default_rng(1)
    counts = 3000 // np.arange(1, 400) ** 2 + 1
    sequence = random.permutation(np.repeat(np.arange(len(counts)), counts))
    tree = WaveletTree(sequence)
    symbols = random.integers(len(counts), size=300)
    positions = random.integers(len(sequence) + 1, size=(1, 300))
    expected = [
        (sequence < one).sum() + (sequence[:end] == one).sum()
        for one, end in zip(symbols, *positions)
    ]
    assert tree.sorted_position(symbols, positions)[0].tolist() == expected
    assert (
        tree.bit_count
        < (counts * (np.log2(len(sequence) / counts) + 1)).sum()
        < len(sequence) * np.log2(400) / 2
    )


@hypothesis_settings
@given(SEQUENCES)
def test_matching_statistics_count_only_earlier_sequences(sequences):
    symbols, offsets = flatten_sequences(sequences)
    precedence = np.arange(len(sequences)) // 2
    spelled = ["".join(map(str, sequence)) for sequence in sequences]
    expected = [
        max(
            n
            for n in range(len(text) - start + 1)
            if text[start : start + n] in " ".join(spelled[: 2 * rank])
        )
        for text, rank in zip(spelled, precedence)
        for start in range(len(text))
    ]
    assert (
        FmIndex(symbols, offsets, precedence)
        .matching_statistics(symbols, offsets, precedence)
        .tolist()
        == expected
    )
