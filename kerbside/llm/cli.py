"""CLI for the corpus operators. Each command reads one path and writes another, never overwriting existing output."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import mixing, quality, toxicity
from kerbside.llm.bpe import ByteBpe
from kerbside.llm.model_files import Model, load_model, save_model
from kerbside.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from kerbside.llm.neighbours import build_index, search_index
from kerbside.llm.pii.model import SpanModel, fit_span_model
from kerbside.llm.pii.redaction import find_personal_data, redact_personal_data
from kerbside.llm.repetition import evaluate_repetition
from kerbside.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.session import build_session, local_session

CLASSIFIERS = quality.QualityModel, toxicity.ToxicityModel


def run_remove_passages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove passages that also appear in a document with a lower id."""
    return remove_repeated_passages(spark.read.parquet(args.input), args.window)


def run_near_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return (near_duplicate_groups if args.report else drop_near_duplicates)(
        spark.read.parquet(args.input)
    )


def run_repetition(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filter rules."""
    return evaluate_repetition(spark.read.parquet(args.input))


def run_fit_quality(spark: SparkSession, args: Namespace) -> None:
    """Fit a quality model on documents with a label in the quality column."""
    stats_df = quality.compute_document_statistics(spark.read.parquet(args.input))
    save_model(
        spark,
        quality.fit_quality_model(stats_df, _read_labels(spark, args, "quality")),
        args.output,
    )


def run_fit_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Fit a toxicity model on documents with a label in the toxic column."""
    model = toxicity.fit_toxicity_model(
        spark.read.parquet(args.input), _read_labels(spark, args, "toxic")
    )
    save_model(spark, model, args.output)


def run_fit_redaction(spark: SparkSession, args: Namespace) -> None:
    """Fit a PII detection model on texts with annotated spans."""
    save_model(spark, fit_span_model(spark.read.parquet(args.input)), args.output)


def run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every document with a saved quality or toxicity model."""
    return spark.read.parquet(args.input).select(
        "doc_id",
        _load_model_from_args(spark, args, *CLASSIFIERS).score().alias("score"),
    )


def run_filter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter out low-quality or toxic documents using a saved quality or toxicity model."""
    docs = spark.read.parquet(args.input)
    model = _load_model_from_args(spark, args, *CLASSIFIERS)
    if isinstance(model, quality.QualityModel):
        return docs.filter(
            model.score()
            >= (quality.THRESHOLD if args.threshold is None else args.threshold)
        )
    return docs.filter(
        model.score()
        < (toxicity.THRESHOLD if args.threshold is None else args.threshold)
    )


def run_redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace PII with placeholder tags."""
    model = _load_model_from_args(spark, args, SpanModel) if args.model else None
    return (find_personal_data if args.report else redact_personal_data)(
        spark.read.parquet(args.input), model
    )


def run_mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resample the sources to their target proportions and shuffle the resulting corpus."""
    docs = spark.read.parquet(args.input)
    weights = dict(args.weight) if args.weight else None
    return mixing.mix_sources(
        docs, weights, args.temperature, args.epochs, seed=args.seed
    )


def run_encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode texts as token ids using byte-level BPE."""
    return ByteBpe(spark, args.ranks).encode(spark.read.parquet(args.input))


def run_decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode token ids from the encode command back into bytes."""
    return ByteBpe(spark, args.ranks).decode(spark.read.parquet(args.input)).drop("ids")


def run_write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the documents' token ids to entropy-coded files."""
    write_token_files(
        spark.read.parquet(args.input), args.output, args.tokenizer, args.end_id
    )


def run_read_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and decompress token files."""
    return read_token_files(spark, args.input)


def run_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a nearest-neighbour index from a table with vec_id and embedding columns."""
    return build_index(spark.read.parquet(args.input))


def run_search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the nearest indexed vectors for each row of a table with vec_id and embedding columns."""
    return search_index(
        spark.read.parquet(args.index), spark.read.parquet(args.input), args.neighbours
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(prog="python -m kerbside.llm", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "report": {
            "action": "store_true",
            "help": "write what was found instead of the changed documents",
        },
        "labels": {
            "required": True,
            "help": "a Parquet table of doc_id and labels of 0 or 1",
        },
        "model": {"required": True, "help": "the folder that a fit command wrote"},
        "ranks": {"required": True, "help": "a vocabulary's rank file"},
    }

    def add_command(name: str, action, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("input", help="a path or any Hadoop URI")
        subparser.add_argument("output", help="a new folder")
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    passages_parser = add_command("remove-passages", run_remove_passages)
    passages_parser.add_argument(
        "--window", type=int, default=WINDOW_WORDS, help="words in the shortest passage"
    )
    add_command("near-dedup", run_near_dedup, "report")
    add_command("repetition", run_repetition)
    add_command("fit-quality", run_fit_quality, "labels")
    add_command("fit-toxicity", run_fit_toxicity, "labels")
    add_command("fit-redaction", run_fit_redaction)
    add_command("score", run_score, "model")
    filter_parser = add_command("filter", run_filter, "model")
    filter_parser.add_argument(
        "--threshold",
        type=float,
        help="the score from which a document is good, or toxic",
    )
    redact_parser = add_command("redact", run_redact, "report")
    redact_parser.add_argument(
        "--model",
        help="the folder that fit-redaction wrote, in place of the built-in model",
    )
    mix_parser = add_command("mix", run_mix)
    mix_parser.add_argument(
        "--weight",
        type=_parse_source_weight,
        action="append",
        metavar="SOURCE=WEIGHT",
        help="others get nothing",
    )
    mix_parser.add_argument(
        "--temperature",
        type=float,
        default=mixing.TEMPERATURE,
        help="sets the shares without weights",
    )
    mix_parser.add_argument("--epochs", type=float, default=1.0)
    mix_parser.add_argument("--seed", type=int, default=0)
    add_command("encode", run_encode, "ranks")
    add_command("decode", run_decode, "ranks")
    write_tokens_parser = add_command("write-tokens", run_write_tokens)
    write_tokens_parser.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    write_tokens_parser.add_argument(
        "--end-id", type=int, default=0, help="the id that ends each document"
    )
    add_command("read-tokens", run_read_tokens)
    add_command("index", run_index)
    search_parser = add_command("search", run_search)
    search_parser.add_argument(
        "--index", required=True, help="the folder that index wrote"
    )
    search_parser.add_argument("--neighbours", type=int, default=5)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given session or a new one, and write any returned DataFrame as Parquet."""
    args = build_parser().parse_args(argv)
    result_df = args.action(
        spark or (local_session(args.local) if args.local else build_session()), args
    )
    if result_df is not None:
        result_df.write.parquet(args.output)


def _read_labels(spark: SparkSession, args: Namespace, label_col: str) -> DataFrame:
    return spark.read.parquet(args.labels).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _load_model_from_args(
    spark: SparkSession, args: Namespace, *allowed_types: type
) -> Model:
    if not isinstance(model := load_model(spark, args.model), allowed_types):
        raise SystemExit(
            f"{args.model} holds a {type(model).__name__}, which this command cannot use"
        )
    return model


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)
