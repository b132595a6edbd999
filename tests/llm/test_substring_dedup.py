import random
from collections import Counter

from kerbside.llm import queries, queries_sql
from kerbside.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    create_corpus_df,
    generate_text,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, by, get_executed_plan, rows


def brute_force_substring_dedup(docs: list[tuple], window_size: int) -> Counter:
    def get_ngrams(text: str) -> list[tuple]:
        return list(zip(*(words(text)[offset:] for offset in range(window_size))))

    min_doc_ids = {}
    for doc_id, text in sorted(doc for doc in docs if None not in doc):
        for passage in get_ngrams(text):
            min_doc_ids.setdefault(passage, doc_id)
    expected = Counter()
    for doc_id, text in docs:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = frozenset(
            pos for start in starts for pos in range(start, start + window_size)
        )
        retained_words = tuple(
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        )
        expected[
            doc_id,
            len(words(text)),
            len(removed_positions),
            removed_positions,
            retained_words,
        ] += 1
    return expected


def outcome(result_df) -> Counter:
    def expand_spans(spans: list[dict]) -> frozenset:
        return frozenset(
            pos for span in spans for pos in range(span["start"], span["end"])
        )

    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            expand_spans(row["removed"]),
            tuple(words(row["text"])),
        )
        for row in rows(result_df)
    )


def test_removes_13_word_match_but_keeps_12_word_match(spark):
    passage = [f"w{i}" for i in range(13)]
    docs = [
        (7, f" start\n{' '.join(passage)}  end.\n"),
        (-3, "\t".join(passage)),
        (9, " ".join([*passage[:12], "other"])),
        (10, " ".join(passage).upper()),
    ]
    result_df = remove_repeated_passages(create_corpus_df(spark, docs))
    assert {
        doc_id: row["text"] for doc_id, row in by(result_df, "doc_id").items()
    } == dict(docs) | {7: " start\nend.\n"}


def test_matches_brute_force_on_frequent_passages_duplicates_and_edge_cases(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 8)
    long_text = generate_text(rng, 30_000)
    texts = [
        f"{generate_text(rng, i % 20)} {(passage, line)[i % 2]}\n{generate_text(rng, 9)}"
        for i in range(300)
    ]
    texts += (
        [passage] * 100
        + [generate_text(rng, 150, vocabulary=2) for _ in range(30)]
        + [long_text, long_text[500:], "again " * 40]
    )
    rng.shuffle(texts)
    docs = with_edge_case_rows(texts)
    result_df = remove_repeated_passages(
        create_corpus_df(spark, docs).repartition(5), block_bytes=30_000, crowd=8
    )
    assert outcome(result_df) == brute_force_substring_dedup(docs, 13)


def test_custom_window_size_matches_brute_force(spark):
    rng = random.Random(4)
    docs = with_edge_case_rows(generate_text(rng, 12, vocabulary=9) for _ in range(40))
    assert outcome(
        remove_repeated_passages(create_corpus_df(spark, docs), window=3)
    ) == brute_force_substring_dedup(docs, 3)


def test_sample_corpus_matches_reference_sql_with_single_file_scan(
    spark, data_dir, sql
):
    result_df = queries.substring_dedup(spark, data_dir)
    assert get_executed_plan(result_df).count("FileScan") == 1
    assert_same_rows(result_df, sql(queries_sql.SUBSTRING_DEDUP))
