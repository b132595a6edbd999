"""Test byte-level BPE and token files for parity with tiktoken and tokenizers, and for lossless round trips."""

import base64
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import bpe, queries, rans
from kerbside.llm.bpe import ByteBpe, Ranks
from kerbside.llm.corpus import resolve_vocabulary_path
from kerbside.llm.queries import RANK_FILE, TOKENIZER_FILE
from kerbside.llm.ragged import to_list_array
from kerbside.llm.texts import buffers
from kerbside.llm.token_cache import SPLIT_PATTERN, CachedEncoder
from kerbside.llm.token_files import load_encoder, read_token_files, write_token_files
from tests.llm.support import (
    create_corpus_df,
    generate_text,
    collect_row_counts,
    with_edge_case_rows,
)
from tests.support import create_df

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　'.,!_`{@[1½é日あ👍́",
    "the",
    "'s",
    "'ll",
    "A",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=20
)


@cache
def by_tiktoken():
    lines = map(
        bytes.split, resolve_vocabulary_path(RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def by_tokenizers(name: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def own_encoders():
    return Ranks(resolve_vocabulary_path(RANK_FILE).read_bytes()), load_encoder(
        resolve_vocabulary_path(TOKENIZER_FILE).read_bytes()
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(TEXTS)
def test_per_word_encoding_matches_reference_libraries(texts):
    ranks, encode = own_encoders()
    assert ranks.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(by_tiktoken(), texts)
    )
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(by_tokenizers(), texts)
    )


def test_unicode_letter_and_number_classes_match_reference_libraries():
    # Regex engines support different Unicode versions. This stride samples letters added in each version.
    code_points = [*range(0x80, 0xD800, 7), *range(0xE000, 0x40000, 7)]
    texts = [
        " ".join(f"{chr(code_point)}'s" for code_point in code_points[start::50])
        for start in range(50)
    ]
    ranks, encode = own_encoders()
    for encoder, reference_encoder in (
        (ranks.encode, by_tiktoken()),
        (encode, by_tokenizers()),
    ):
        assert encoder(pa.array(texts)).equals(
            pa.array(map(reference_encoder, texts), pa.list_(pa.int32()))
        )


def test_long_runs_of_one_character_class_match_tiktoken():
    texts = [
        " " * 5000 + "a",
        "\n \t" * 1000,
        "ab" * 2000,
        "7" * 3000,
        "-" * 3000,
        "日本" * 500,
    ]
    assert own_encoders()[0].encode(pa.array(texts)).to_pylist() == list(
        map(by_tiktoken(), texts)
    )


@pytest.mark.parametrize("few_pieces", [0, bpe.FEW_PIECES, 10**6])
def test_vectorized_and_sequential_merges_match_tiktoken(monkeypatch, few_pieces):
    monkeypatch.setattr(bpe, "FEW_PIECES", few_pieces)
    rng = random.Random(few_pieces)
    texts = [
        "".join(rng.choices("aaetnhé日", k=rng.randrange(1, 300))) for _ in range(400)
    ]
    assert own_encoders()[0].encode(pa.array(texts)).to_pylist() == list(
        map(by_tiktoken(), texts)
    )


def test_very_long_word_matches_tiktoken():
    text = "".join(random.Random(1).choices("etaoinshrdlu", k=100_000))
    assert own_encoders()[0].encode(pa.array([text])).to_pylist() == [
        by_tiktoken()(text)
    ]


def test_equal_rank_pairs_merge_leftmost_first():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"ab", b"aab"]
    ranks = Ranks(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    assert ranks.encode(pa.array(["aaa", "aaab", "aaaab"])).to_pylist() == [
        [256, 97],
        [256, 257],
        [256, 258],
    ]


def test_full_cache_does_not_change_results():
    def encode_bytes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(text.encode()) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    rng = random.Random(8)
    encode = CachedEncoder(encode_bytes, cache_bytes=500)
    for _ in range(20):
        texts = pa.array([generate_text(rng, 30, vocabulary=60), ""])
        assert encode(texts) == encode_bytes(texts)


def test_merging_many_uncached_words_uses_bounded_memory():
    rng = random.Random(13)
    ranks = Ranks(resolve_vocabulary_path(RANK_FILE).read_bytes())
    texts = [
        " ".join("".join(rng.choices("etaoinshrdlu", k=32)) for _ in range(100))
        for _ in range(300)
    ]
    tracemalloc.start()
    try:
        ids = ranks.encode(pa.array(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == list(map(by_tiktoken(), texts))
    assert peak_bytes < 32 * 2**20


def test_cache_eviction_releases_memory():
    def encode_bytes(texts: pa.Array) -> pa.Array:
        data, offsets = buffers(texts)
        return to_list_array(data.astype(np.int32), offsets)

    cache_bytes = 8 * 2**20
    encode = CachedEncoder(encode_bytes, cache_bytes)
    baseline_bytes = pa.total_allocated_bytes()
    retained_bytes = []
    for start in [*range(0, 60_000, 2000), 0, 30_000]:
        texts = pa.array([f"{i:060}" for i in range(start, start + 3000)])
        assert encode(texts) == encode_bytes(texts)
        retained_bytes.append(
            pa.total_allocated_bytes() - baseline_bytes - texts.nbytes
        )
    assert max(retained_bytes) <= cache_bytes


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encode = load_encoder(resolve_vocabulary_path("word_bpe_49k.json").read_bytes())
    text = "Two  WORDS, it's\nÄ"
    assert encode(pa.array([text])).to_pylist() == [
        by_tokenizers("word_bpe_49k.json")(text)
    ]


def test_bpe_round_trips_edge_case_rows(spark):
    docs = with_edge_case_rows([generate_text(random.Random(9), 20_000)])
    tokenizer = ByteBpe(spark, resolve_vocabulary_path(RANK_FILE))
    expected = Counter(
        (doc_id, tuple(by_tiktoken()(text or "")), (text or "").encode())
        for doc_id, text in docs
    )
    assert (
        collect_row_counts(
            tokenizer.decode(tokenizer.encode(create_corpus_df(spark, docs)))
        )
        == expected
    )

    invalid_rows = [{"ids": ids} for ids in (None, [1, None], [-1], [10**6])]
    decoded_df = tokenizer.decode(
        create_df(spark, "doc_id int, ids array<int>", invalid_rows)
    )
    assert {row.decoded for row in decoded_df.collect()} == {None}


@pytest.mark.parametrize(
    "count, different", [(1, 1), (5000, 1), (31, 5), (1001, 70_000), (200_000, 3000)]
)
def test_rans_blocks_decode_independently(count, different):
    ids = (np.random.default_rng(10).zipf(1.2, count) * 7919) % different
    table = rans.unpack_table(rans.pack_table(rans.build_frequency_table(ids)))
    blocks = rans.encode(ids, table, block_tokens=1000)
    assert np.array_equal(rans.decode(blocks, table), ids)
    assert np.array_equal(
        rans.decode(blocks[-1:], table), ids[1000 * (len(blocks) - 1) :]
    )
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / count).sum() / 8
    assert sum(len(block.words) for block in blocks) <= 1.01 * entropy_bytes


@pytest.mark.parametrize("field", ["checkpoint", "words"])
def test_rans_decode_rejects_corrupt_block(field):
    ids = np.random.default_rng(11).integers(500, size=4000)
    table = rans.build_frequency_table(ids)
    (block,) = rans.encode(ids, table)
    content = getattr(block, field)
    # Simulate two kinds of corruption: a bit flip and truncation.
    for corrupted in (bytes([content[0] ^ 1]) + content[1:], content[:-4]):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode([block._replace(**{field: corrupted})], table)


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path):
    rng = random.Random(12)
    docs = with_edge_case_rows(
        generate_text(rng, rng.randrange(3000)) for _ in range(300)
    )
    rng.shuffle(docs)
    options = {"end_id": 70_000, "block_tokens": 999, "segment_text_bytes": 200_000}
    total_tokens = write_token_files(
        create_corpus_df(spark, docs),
        tmp_path.as_uri(),
        resolve_vocabulary_path(TOKENIZER_FILE),
        **options,
    )
    rows = sorted(
        read_token_files(spark, tmp_path.as_uri()).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] + [total_tokens] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )
    assert [row.doc_id for row in rows] == sorted(
        doc[0] for doc in docs if doc[0] is not None
    ) + [None, None]
    expected = Counter(
        (doc_id, np.array([*by_tokenizers()(text), 70_000], "<u4").tobytes())
        for doc_id, text in docs
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == expected


def test_sample_corpus_round_trips_match_reference_libraries(spark, data_dir, sql):
    docs = [
        (row["doc_id"], row["text"]) for row in sql("FROM documents ORDER BY doc_id")
    ]

    def compute_digests(text: str) -> tuple:
        ids = by_tiktoken()(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    assert collect_row_counts(queries.bpe_round_trip(spark, data_dir)) == Counter(
        (doc[0], *compute_digests(doc[1])) for doc in docs
    )
    ids = [np.array([*by_tokenizers()(text), 0], "<u4") for _, text in docs]
    expected = zip(
        dict(docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_row_counts(
        queries.token_file_round_trip(spark, data_dir)
    ) == Counter(expected)
