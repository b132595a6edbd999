import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql import functions as F

from kerbside.llm import queries
from kerbside.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.support import create_corpus_df, collect_row_counts, with_edge_case_rows
from tests.support import by, get_executed_plan


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_sample_counts_match_poisson_quantiles_at_low_and_high_rates(spark):
    sources = ["web"] * 3000 + ["books"] * 900 + [None] * 2 + ["unnamed"] * 98
    docs_df = create_corpus_df(
        spark,
        [(i, "ten chars.", source) for i, source in enumerate(sources)],
        "source string",
    )
    weights = {"web": 1, "books": 2, None: 2, "absent": 9}
    rates = {"web": 8 / 30, "books": 16 / 9, None: 800}
    sampled_ids = [
        row.doc_id
        for row in mix_sources(docs_df, weights, seed=4).select("doc_id").collect()
    ]

    hashed_rows = docs_df.select(
        "doc_id", "source", F.xxhash64(F.lit(4), "doc_id", "text")
    ).collect()
    expected = {
        i: poisson_quantile(rates[name], h % 2**64 / 2**64)
        for i, name, h in hashed_rows
        if name in rates
    }
    assert Counter(sampled_ids) == +Counter(expected)
    assert Counter(sources[i] for i in sampled_ids) == pytest.approx(
        {"web": 800, "books": 1600, None: 1600}, rel=0.1
    )
    assert sum(sources[i] == sources[j] for i, j in pairwise(sampled_ids)) < 0.42 * len(
        sampled_ids
    )
    assert [
        row.doc_id
        for row in mix_sources(docs_df.repartition(3), weights, seed=4).collect()
    ] == sampled_ids


def test_temperature_upsamples_small_sources(spark):
    rows = [
        (1, "x" * 900, "big"),
        (2, "x" * 100, "small"),
        (3, None, "small"),
        (4, "", "empty"),
    ]
    rates = by(
        compute_sampling_rates(
            create_corpus_df(spark, rows, "source string"), epochs=2
        ),
        "source",
    )
    assert {name: row["rate"] for name, row in rates.items()} == pytest.approx(
        {"big": 5 / 3, "small": 5, "empty": 0}
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(
            create_corpus_df(spark, rows, "source string"), {"big": -1}
        )


def test_preserves_schema_and_edge_case_rows(spark):
    docs_df = create_corpus_df(spark, with_edge_case_rows([]), "source string")
    mixed_df = mix_sources(docs_df, epochs=25)
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and collect_row_counts(mixed_df).keys() == collect_row_counts(docs_df).keys()
    )


def test_sample_corpus_mix_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    mixed_df = queries.source_mix(spark, data_dir)
    plan = get_executed_plan(mixed_df)
    assert (
        plan.count(" Exchange ") == 1 and "Python" not in plan and "Arrow" not in plan
    )
    assert 900 < mixed_df.count() < 1100
