import random
from collections import Counter, defaultdict

from kerbside.llm import queries
from kerbside.llm.repetition import evaluate_repetition
from tests.llm.support import (
    create_corpus_df,
    generate_text,
    collect_row_counts,
    with_edge_case_rows,
    words,
)
from tests.support import by, get_executed_plan


def compute_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[offset:] for offset in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def compute_maximal_repeat_metrics(text: str) -> tuple:
    tokens = words(text)
    starts_by_ngram = defaultdict(list)
    for start in range(len(tokens)):
        for end in range(start + 3, len(tokens) + 1):
            starts_by_ngram[tuple(tokens[start:end])].append(start)
    padded = [*tokens, None]
    repeats = {
        ngram: starts
        for ngram, starts in starts_by_ngram.items()
        if len("".join(ngram)) >= 16
        and all(
            len({padded[i + offset] for i in starts}) > 1 for offset in (-1, len(ngram))
        )
    }
    covered_positions = {
        i + offset
        for ngram, starts in repeats.items()
        for i in starts
        for offset in range(len(ngram))
    }
    return (
        len(repeats),
        sum(len(tokens[i]) for i in covered_positions),
        max(map(len, repeats), default=0),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(13)
    fragments = ["a ", "lengthy ", "Ärgernis\n", "<b>|#\t", "\n", "日本語の言葉 "]
    texts = [
        "".join(rng.choices(fragments[: rng.randrange(2, 7)], k=rng.randrange(70)))
        for _ in range(150)
    ]
    docs = with_edge_case_rows(texts)
    actual = collect_row_counts(evaluate_repetition(create_corpus_df(spark, docs)))
    assert Counter(row[:7] for row in actual.elements()) == Counter(
        (doc[0], *compute_base_metrics(doc[1])) for doc in docs
    )
    assert {(row[0], *row[8:]) for row in actual} >= {
        (doc[0], *compute_maximal_repeat_metrics(doc[1])) for doc in enumerate(texts)
    }


def test_repeat_thresholds_reject_documents_that_pass_base_rules(spark):
    rng = random.Random(14)
    long_passage = generate_text(rng, 101).split()
    docs = {
        0: generate_text(rng, 10),
        1: " ".join(f"click here immediately filler{i} stuffing{i}" for i in range(30)),
        2: " ".join([*long_passage, generate_text(rng, 2000), *long_passage]),
        3: " ".join([*long_passage[1:], generate_text(rng, 2000), *long_passage[1:]]),
    }
    results = by(
        evaluate_repetition(create_corpus_df(spark, docs.items())),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert results.keys() == {
        (0, False, True),
        (1, False, False),
        (2, False, False),
        (3, False, True),
    }


def test_repeat_thresholds_do_not_drop_high_quality_sample_documents(
    spark, data_dir, sql
):
    result_df = queries.repetition_rules(spark, data_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    rows_by_id = {row[0]: row for row in result_df.collect()}
    for doc in sql("FROM documents LEFT JOIN labels USING (doc_id)"):
        row = rows_by_id[doc["doc_id"]]
        assert row[1:7] == compute_base_metrics(doc["text"])
        assert row.kept != row.base_failed or doc["quality"] != 1
