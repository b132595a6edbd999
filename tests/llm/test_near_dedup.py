import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np

from kerbside.llm import near_dedup, queries, queries_sql
from kerbside.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from kerbside.llm.ragged import lengths_to_offsets
from kerbside.llm.superminhash import compute_signatures
from kerbside.llm.texts import mix
from kerbside.schemas import empty_frame
from tests.llm.support import (
    create_corpus_df,
    generate_text,
    collect_row_counts,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows


def brute_force_near_dedup(docs: list[tuple]) -> Counter:
    def get_shingles(text: str | None) -> set:
        tokens = [word.encode().lower() for word in words(text)]
        return {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for i, j in combinations(
        [
            row
            for row, doc in enumerate(docs)
            if doc[0] is not None and shingle_sets[row]
        ],
        2,
    ):
        if j not in groups[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= 75 * len(shingle_sets[i] | shingle_sets[j]):
            for row in (merged := groups[i] | groups[j]):
                groups[row] = merged
    min_ids = [min(docs[row][0] for row in group) for group in groups]
    return Counter(
        (doc[0], len(shingles), min_id, doc[0] == min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = generate_text(rng, 1)
    return " ".join(tokens)


def test_early_termination_does_not_change_signatures():
    elements = mix(np.arange(1, 1044, dtype=np.uint64))
    sizes = [1, 2, 40, 1000]
    singleton_sigs = compute_signatures(elements, np.arange(len(elements) + 1), 32)
    assert (np.sort(singleton_sigs >> 48) == np.arange(32)).all()
    assert (
        compute_signatures(elements, lengths_to_offsets(sizes), 32)
        == np.minimum.reduceat(singleton_sigs, lengths_to_offsets(sizes)[:-1])
    ).all()


def test_large_set_does_not_allocate_permutation_per_element():
    elements = mix(np.arange(500_000, dtype=np.uint64))
    signature_size = 160
    tracemalloc.start()
    try:
        compute_signatures(
            elements, lengths_to_offsets([len(elements) - 3, 3]), signature_size
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(elements) * signature_size / 2


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    unions = mix(np.arange(1, 40_001, dtype=np.uint64)).reshape(1000, 40)
    left, right = (
        compute_signatures(part.ravel(), np.arange(1001) * 35, 160)
        for part in (unions[:, :35], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.75) < 0.005
    assert estimates.var() < 0.6 * (0.75 * 0.25 / 160)


def test_matches_brute_force_on_thresholds_chains_large_groups_and_edge_cases(spark):
    rng = random.Random(5)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 40)
    chain = generate_text(rng, 400).split()
    boundary = generate_text(rng, 44).split()
    texts = [
        base,
        base.upper(),
        "Ärger a b",
        "ärger a b",
        "ärger A  b",
        " ".join(boundary),
        " ".join(boundary[:34]),
    ]
    texts += [
        " ".join(boundary[11:]),
        *(" ".join(chain[start : start + 74]) for start in range(0, 320, 10)),
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(200)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(4, 30))}" for _ in range(120)
    ]
    rng.shuffle(texts)
    docs = with_edge_case_rows(texts)
    assert collect_row_counts(
        near_duplicate_groups(create_corpus_df(spark, docs))
    ) == brute_force_near_dedup(docs)


def test_final_stage_alone_finds_all_edges_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup, "_links_to_leaders", lambda *_: empty_frame(spark, near_dedup.LINKS)
    )
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 1500)
    monkeypatch.setattr(near_dedup, "BROADCAST_ROWS", -1)
    rng = random.Random(6)
    base_texts = [generate_text(rng, 90) for _ in range(3)]
    docs = [
        (doc_id, apply_random_edits(rng, base_texts[doc_id % 3], rng.randrange(1, 4)))
        for doc_id in range(90)
    ]
    assert collect_row_counts(
        near_duplicate_groups(create_corpus_df(spark, docs))
    ) == brute_force_near_dedup(docs)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    docs_df = create_corpus_df(
        spark,
        [(5, "a b c"), (3, "A b c"), (3, "A b c"), (4, None), (6, ""), (None, "a b c")],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduped_df) == Counter(
        {row: 1 for row in collect_row_counts(docs_df) if row[0] != 5}
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir, sql):
    assert_same_rows(
        queries.near_duplicates(spark, data_dir), sql(queries_sql.NEAR_DUPLICATES)
    )
