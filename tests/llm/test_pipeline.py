import re

import pyarrow as pa
import pytest

import corpus_pipeline
from kerbside.llm import queries
from kerbside.llm.corpus import read_table
from tests.llm.test_tokens import by_tiktoken
from tests.support import by, rows, write_table

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def test_each_stage_produces_expected_output(spark, data_dir, sql, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs_df, directory):
            assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
            stage_inputs.append(rows(docs_df))
            return stage(session, docs_df, directory)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = rows(corpus_pipeline.run(spark, data_dir))
    *unmixed_inputs, mixed = stage_inputs
    raw, filtered, deduped, redacted = (by(docs, "doc_id") for docs in unmixed_inputs)

    labels = sql("FROM labels")
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert deduped.keys() < filtered.keys() and all(
        doc == raw[doc_id] for doc_id, doc in deduped.items()
    )
    assert (
        len({doc["text"] for doc in deduped.values()})
        == len(deduped)
        > 0.85 * len(filtered)
    )

    assert redacted.keys() == deduped.keys() and any(
        "[EMAIL]" in doc["text"] for doc in redacted.values()
    )
    for doc_id, doc in redacted.items():
        assert "@" not in doc["text"] and doc["n_chars"] == len(doc["text"])
        assert doc == raw[doc_id] or re.search("[0-9]|AKIA", raw[doc_id]["text"])

    assert all(doc == redacted[doc["doc_id"]] for doc in mixed) and len(
        mixed
    ) == pytest.approx(len(redacted), rel=0.15)
    expected = sorted((doc["doc_id"], by_tiktoken()(doc["text"])) for doc in mixed)
    assert sorted((row["doc_id"], row["ids"]) for row in encoded) == expected


@pytest.mark.parametrize("chosen, megabytes", [(None, 4), ("1m", 1), ("8m", 8)])
def test_arrow_batch_size_uses_small_default_unless_configured(
    spark, request, chosen, megabytes
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    request.addfinalizer(lambda: spark.conf.unset(config_key))
    spark.conf.unset(config_key)
    if chosen:
        spark.conf.set(config_key, chosen)
    docs_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    corpus_pipeline.encode(spark, docs_df, "")
    max_batch_bytes = max(
        row.size for row in docs_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    )
    assert max_batch_bytes == pytest.approx(megabytes * 2**20, rel=0.02)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.substring_dedup,
        queries.token_file_round_trip,
        queries.bpe_round_trip,
        queries.repetition_rules,
        queries.toxicity_scores,
        queries.quality_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for name, schema in TABLE_SCHEMAS.items():
        write_table(tmp_path / f"{name}.parquet", schema, [])
    assert query(spark, str(tmp_path)).collect() == []
