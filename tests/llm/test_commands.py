"""Tests for the corpus CLI commands, model persistence and pipeline resumption. All texts are synthetic."""

import json
import random
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from kerbside.llm import quality, toxicity
from kerbside.llm.cli import main
from kerbside.llm.corpus import read_table, resolve_vocabulary_path
from kerbside.llm.model_files import load_model, save_model
from kerbside.llm.pii.boosting import Leaf, Split
from kerbside.llm.pii.candidates import PII_KINDS
from kerbside.llm.pii.model import SpanModel
from kerbside.llm.queries import RANK_FILE, TOKENIZER_FILE
from kerbside.llm.stages import run_stages
from tests.llm.support import generate_text, collect_row_counts
from tests.support import write_table

PASSAGE = generate_text(random.Random(1), 30)
TEXTS = [PASSAGE, f"{PASSAGE} more", "write to nobody@example.org", None]
SPAN_MODEL = SpanModel(
    [Split(0, 0, Leaf(-1.5), Split(3, 7, Leaf(0.1), Leaf(2.0)))],
    dict.fromkeys(PII_KINDS, 0.5),
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command with a new output directory and returns its path."""
    output_dirs = (str(tmp_path / f"output{i}") for i in count())

    def run_command(name: str, input_path, *options) -> str:
        main(
            [
                name,
                str(input_path),
                output_dir := next(output_dirs),
                *map(str, options),
            ],
            spark,
        )
        return output_dir

    return run_command


@pytest.fixture
def docs(tmp_path):
    rows = [
        {"doc_id": doc_id, "text": text, "source": "ab"[doc_id % 2]}
        for doc_id, text in enumerate(TEXTS)
    ]
    write_table(
        path := tmp_path / "documents.parquet",
        "doc_id bigint, text string, source string",
        rows,
    )
    return path


@pytest.mark.parametrize(
    ("fit", "column", "score", "is_kept"),
    [
        (
            "fit-quality",
            "quality",
            quality.score_quality,
            lambda score: score >= quality.THRESHOLD,
        ),
        (
            "fit-toxicity",
            "toxic",
            toxicity.score_toxicity,
            lambda score: score < toxicity.THRESHOLD,
        ),
    ],
)
def test_saved_classifier_scores_match_fresh_fit(
    spark, data_dir, run, fit, column, score, is_kept
):
    docs_path = f"{data_dir}/documents.parquet"
    labels_df = read_table(spark, data_dir, "labels")
    model_dir = run(fit, docs_path, "--labels", f"{data_dir}/labels.parquet")
    expected = dict(
        score(
            spark.read.parquet(docs_path), labels_df.withColumnRenamed(column, "label")
        ).collect()
    )
    assert dict(
        spark.read.parquet(run("score", docs_path, "--model", model_dir)).collect()
    ) == pytest.approx(expected)

    filtered_df = spark.read.parquet(run("filter", docs_path, "--model", model_dir))
    assert filtered_df.columns == spark.read.parquet(docs_path).columns
    assert (
        {row.doc_id for row in filtered_df.collect()}
        == {i for i in expected if is_kept(expected[i])}
        < expected.keys()
    )


def test_saved_span_model_redacts_but_cannot_score(spark, tmp_path, run, docs):
    save_model(spark, SPAN_MODEL, model_dir := str(tmp_path / "model"))
    assert load_model(spark, model_dir) == SPAN_MODEL
    assert (2, "write to [EMAIL]", "a") in collect_row_counts(
        spark.read.parquet(run("redact", docs, "--model", model_dir))
    )
    with pytest.raises(SystemExit, match="SpanModel"):
        run("score", docs, "--model", model_dir)
    with pytest.raises(FileExistsError):
        save_model(spark, SPAN_MODEL, model_dir)


def test_load_model_rejects_unsupported_version(spark, tmp_path):
    (tmp_path / "model.json").write_text(json.dumps({"version": 0}))
    with pytest.raises(ValueError, match="version 0"):
        load_model(spark, str(tmp_path))


def test_token_commands_round_trip(spark, run, docs):
    rank_args = "--ranks", resolve_vocabulary_path(RANK_FILE)
    decoded_df = spark.read.parquet(
        run("decode", run("encode", docs, *rank_args), *rank_args)
    )
    assert dict(decoded_df.collect()) == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(TEXTS)
    }
    token_dir = run(
        "write-tokens",
        docs,
        "--tokenizer",
        resolve_vocabulary_path(TOKENIZER_FILE),
        "--end-id",
        7,
    )
    assert [
        row.ids[-4:]
        for row in spark.read.parquet(run("read-tokens", token_dir)).collect()
    ] == [b"\7\0\0\0"] * 4


def test_search_uses_saved_index(spark, tmp_path, run):
    rows = [
        {"vec_id": vec_id, "embedding": [1.0, slope]}
        for vec_id, slope in enumerate([0.0, 0.1, 5.0, 6.0])
    ]
    write_table(
        path := tmp_path / "vectors.parquet",
        "vec_id bigint, embedding array<float>",
        rows,
    )
    neighbours_df = spark.read.parquet(
        run("search", path, "--index", run("index", path), "--neighbours", 1)
    )
    assert dict(neighbours_df.select("query_id", "vec_id").collect()) == {
        0: 1,
        1: 0,
        2: 3,
        3: 2,
    }


def test_options_are_forwarded_and_output_is_not_overwritten(spark, run, docs):
    mixed_dir = run("mix", docs, "--weight", "a=1", "--epochs", 20)
    assert {row.doc_id for row in spark.read.parquet(mixed_dir).collect()} == {0, 2}
    assert (
        spark.read.parquet(run("remove-passages", docs, "--window", 30))
        .filter("doc_id = 1")
        .first()
        .text
        == "more"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(["repetition", str(docs), mixed_dir], spark)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, docs):
    input_dir = str(docs.parent)
    output_dir = str(tmp_path / "run")
    stage_calls = []

    def make_filter_stage(condition: str):
        def stage(session, df, directory):
            stage_calls.append(condition)
            return df.filter(condition)

        return stage

    first = ("first", make_filter_stage("doc_id > 0"))
    failing_condition = "assert_true(doc_id < 3, 'cut short') IS NULL"
    with pytest.raises(Exception, match="cut short"):
        run_stages(
            spark,
            [first, ("second", make_filter_stage(failing_condition))],
            input_dir,
            output_dir,
        )
    second = ("second", make_filter_stage("doc_id < 3"))
    for _ in range(2):
        assert sorted(
            row.doc_id
            for row in run_stages(
                spark, [first, second], input_dir, output_dir
            ).collect()
        ) == [1, 2]
    assert stage_calls == ["doc_id > 0", failing_condition, "doc_id < 3"]
    assert json.loads((tmp_path / "run/first.json").read_text())["rows"] == 3
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, [second], input_dir, output_dir)
