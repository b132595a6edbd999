"""Queries that apply the corpus operators to the tables in an input folder, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import quality, toxicity
from kerbside.llm.bpe import ByteBpe
from kerbside.llm.corpus import read_table, resolve_vocabulary_path
from kerbside.llm.folds import QUALITY_FOLDS, TOXICITY_FOLDS
from kerbside.llm.mixing import mix_sources
from kerbside.llm.near_dedup import near_duplicate_groups
from kerbside.llm.neighbours import build_index, search_index
from kerbside.llm.pii.candidates import STRICT_KINDS
from kerbside.llm.pii.redaction import find_personal_data
from kerbside.llm.repetition import evaluate_repetition
from kerbside.llm.substring_dedup import remove_repeated_passages
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.session import create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, with each source's character share proportional to the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = create_scratch_dir(spark)
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    tokenizer = ByteBpe(spark, resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    return tokenizer.encode(
        read_table(spark, folder, "documents"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the rules."""
    return evaluate_repetition(read_table(spark, folder, "documents"))


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is a multiple of ``query_stride``."""
    vectors = read_table(spark, folder, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_stride == 0), k
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a quarter of the labels for evaluation."""
    labels = TOXICITY_FOLDS.training_labels(read_table(spark, folder, "labels"))
    scores = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    return TOXICITY_FOLDS.report(scores, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels for evaluation."""
    labels = QUALITY_FOLDS.training_labels(read_table(spark, folder, "labels"))
    scores = quality.score_quality(read_table(spark, folder, "documents"), labels)
    return QUALITY_FOLDS.report(scores, quality.THRESHOLD)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of those identifiable by format alone."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, STRICT_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
