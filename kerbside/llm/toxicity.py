"""Toxicity scoring with a string-kernel support vector machine (SVM) that also detects obfuscated insults.

A sentence is as toxic as its most toxic term, so the SVM is trained on labelled sentences by multiple-instance
learning (Andrews et al. 2002). Every term of a clean sentence is a negative example, and the top-scoring term of a
toxic sentence is a positive one. With document-level labels, all sentences of a clean document are clean, and the
toxic sentences of a toxic document are inferred during training. Logistic regression maps a text's margins to a score.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike
from kerbside.llm.corpus import (
    select_id_and_text,
    aggregate_valid_labels,
    apply_text_udf,
)
from kerbside.llm.ragged import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    stable_argsort,
    totals,
)
from kerbside.llm.string_kernel import (
    HASH_BITS,
    WORDS_PER_BLOCK,
    KernelMachine,
    SubsequenceKernel,
)
from kerbside.llm.texts import (
    map_chunks,
    hash_strings,
    hash_windows,
    iter_chunks,
    factorize,
    split_words,
)
from kerbside.operators.keyed import top_n_per_key, union_all
from kerbside.session import stage_table

log = logging.getLogger(__name__)

THRESHOLD = 0.3
# Terms with a margin below this are all treated as equally non-toxic.
MARGIN_FLOOR = -0.5
MIN_SPACED_LETTERS = 3
TERM_LETTERS = 48


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``sample_texts`` texts and ``sample_bytes`` bytes per label."""

    sample_texts: int = 5000
    sample_bytes: int = 8 * 2**20
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 640
    toxic_terms: int = 1000
    clean_terms_per_round: int = 1500
    rounds: int = 4
    cost: float = 2.0
    seed: int = 0


class Terms(NamedTuple):
    """Term occurrences in a batch of texts, each with a ``text`` index and a ``term`` index into ``distinct``."""

    text: np.ndarray
    term: np.ndarray
    distinct: pa.StringArray


def extract_terms(texts: pa.Array) -> Terms:
    """Tokenize the texts into lowercase terms.

    Terms are contiguous letter sequences, words with their non-letters removed (as in "i.d.i.o.t"), and joined
    runs of single letters (as in "i d i o t"). Very long terms are split rather than truncated.
    """
    words = split_words(texts)
    text_ids = segment_ids(words.counts)
    word_ids, distinct_words = factorize(words.values)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(distinct_words), r"[^\pL\pM]+", " "
    )
    parts = split_words(normalized)
    letters_only = pc.replace_substring(normalized, " ", "")

    multipart_idx = np.flatnonzero(parts.counts[word_ids] > 1)
    part_counts = parts.counts[word_ids[multipart_idx]]
    subwords = parts.values.take(
        concat_ranges(parts.offsets[word_ids[multipart_idx]], part_counts)
    )

    is_single_letter = (pc.utf8_length(letters_only).to_numpy() == 1)[word_ids]
    starts = np.flatnonzero(run_start_mask(is_single_letter) | run_start_mask(text_ids))
    lengths = np.diff(starts, append=len(word_ids))
    is_run = is_single_letter[starts] & (lengths >= MIN_SPACED_LETTERS)
    starts, lengths = starts[is_run], lengths[is_run]
    runs = pc.binary_join(
        to_list_array(
            letters_only.take(word_ids[concat_ranges(starts, lengths)]),
            lengths_to_offsets(lengths),
        ),
        "",
    )

    tokens = pa.concat_arrays([letters_only, subwords, runs])
    token_ids = np.concatenate([word_ids, np.arange(len(letters_only), len(tokens))])
    text_ids = np.concatenate(
        [text_ids, np.repeat(text_ids[multipart_idx], part_counts), text_ids[starts]]
    )
    if (pc.max(pc.binary_length(tokens)).as_py() or 0) > TERM_LETTERS:
        splits = split_words(
            pc.replace_substring_regex(tokens, f"(.{{{TERM_LETTERS}}})", r"\1 ")
        )
        tokens, token_ids, text_ids = (
            splits.values,
            concat_ranges(splits.offsets[token_ids], splits.counts[token_ids]),
            np.repeat(text_ids, splits.counts[token_ids]),
        )
    term_ids, vocabulary = factorize(tokens)
    return Terms(text_ids, term_ids[token_ids], vocabulary)


@dataclass(frozen=True)
class ToxicityModel:
    """A term-level SVM and the logistic regression ``weights`` applied to a text's pooled margins."""

    machine: KernelMachine
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(_pooled_margins(self.machine, texts) @ self.weights)

    def score(self, text: ColumnLike = "text") -> Column:
        """Return the probability that a text is toxic. Null text is scored as an empty string."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on its full text.

    See :func:`fit_toxicity_model` for the labels. Null and empty texts score the same as harmless ones. Duplicate rows
    and rows without an id are all scored. Other columns are dropped, and only the training sample is shuffled.
    """
    model = fit_toxicity_model(docs, labels, training)
    return select_id_and_text(docs).select("doc_id", model.score().alias("score"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model on a bounded sample of sentences or documents whose ``label`` is 1 (toxic) or 0 (clean).

    If the sample has no words for one of the classes, log a warning and return a model that scores every text
    with the smoothed fraction of toxic labels.
    """
    binary_labels = aggregate_valid_labels(labels).select(
        "doc_id", (F.col("label") >= 0.5).alias("toxic")
    )
    toxic_count, total_count = binary_labels.agg(
        F.count_if("toxic"), F.count("*")
    ).first()
    prior = (toxic_count + 0.25) / (total_count + 1)
    sample = _sample_by_label(select_id_and_text(docs), binary_labels, training)
    return fit_to_sample(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), prior, training
    )


def _sample_by_label(
    texts: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Take a stratified sample in order of hashed id, up to the row and byte limits for each label."""
    labels = labels.withColumn("draw", F.xxhash64(F.lit(training.seed), "doc_id"))
    label_samples = (
        labels.filter(condition).orderBy("draw").limit(training.sample_texts)
        for condition in ("toxic", "NOT toxic")
    )
    sample = texts.join(F.broadcast(union_all(*label_samples)), "doc_id").withColumn(
        "bytes", F.octet_length("text")
    )
    sample = stage_table(
        top_n_per_key(
            sample.filter(F.col("bytes") <= training.sample_bytes), ["doc_id"], ["text"]
        )
    )
    bytes_by_label, cutoff_by_label = Counter(), {}
    for id_hash, is_toxic, size in sorted(
        sample.select("draw", "toxic", "bytes").collect()
    ):
        bytes_by_label[is_toxic] += size
        if bytes_by_label[is_toxic] <= training.sample_bytes:
            cutoff_by_label[is_toxic] = id_hash
    cutoff = F.when(F.col("toxic"), cutoff_by_label.get(True)).otherwise(
        cutoff_by_label.get(False)
    )
    return sample.filter(F.col("draw") <= cutoff).toArrow().sort_by("doc_id")


def fit_to_sample(
    texts: pa.Array, is_toxic: np.ndarray, prior: float, training: TrainingConfig
) -> ToxicityModel:
    """Fit the model on labelled texts. ``prior`` is the fraction of the corpus that is toxic."""
    is_unique = _non_duplicate_mask(texts) if len(texts) else is_toxic
    texts = texts.filter(is_unique)
    is_toxic = is_toxic[is_unique]
    # The SVM learns to score every clean training term as non-toxic, so hold out some clean texts for calibration.
    is_holdout = ~is_toxic & (np.cumsum(~is_toxic) % 4 == 0)
    svm = _fit_kernel_machine(
        texts.filter(~is_holdout), is_toxic[~is_holdout], training
    )
    if svm is None:
        log.warning(
            "Toxic and clean examples are both needed, so every text gets a score of %.3f",
            prior,
        )
        constant_svm = KernelMachine(
            training.kernel, pa.array([], pa.string()), np.empty(0), MARGIN_FLOOR
        )
        return ToxicityModel(
            constant_svm, np.array([np.log(prior / (1 - prior)), 0, 0, 0])
        )
    calibration_mask = (
        is_toxic | is_holdout if is_holdout.any() else np.ones_like(is_toxic)
    )
    return ToxicityModel(
        svm,
        _fit_logistic(
            _pooled_margins(svm, texts.filter(calibration_mask)),
            is_toxic[calibration_mask],
            prior,
        ),
    )


def _non_duplicate_mask(texts: pa.Array) -> np.ndarray:
    """Return False for near-duplicates of earlier texts. Copies of a toxic text would make all its words look toxic."""

    def hash_shingles(chunk: pa.Array) -> pa.ListArray:
        words = split_words(chunk)
        counts = np.maximum(words.counts - 7, 0)
        hashes = hash_windows(hash_strings(words.values), 8)
        return to_list_array(
            hashes[concat_ranges(words.offsets[:-1], counts)],
            lengths_to_offsets(counts),
        )

    # Pack the text index into the low bits of each hash, so a single sort puts each shingle's earliest text first.
    shingles = map_chunks(hash_shingles, texts)
    index_bits = len(texts).bit_length()
    counts = shingles.value_lengths().to_numpy()
    keys = shingles.flatten().to_numpy().view(np.int64) << index_bits
    keys |= segment_ids(counts)
    keys.sort()
    return (
        2
        * np.bincount(
            keys[run_start_mask(keys >> index_bits)] & ((1 << index_bits) - 1),
            minlength=len(texts),
        )
        >= counts
    )


def _extract_terms_in_chunks(texts: pa.Array) -> Terms:
    """Run :func:`extract_terms` one chunk at a time to limit working memory."""
    text_ids = [np.empty(0, np.int32)]
    term_ids = [np.empty(0, np.int32)]
    vocabularies = [pa.array([], pa.string())]
    text_offset = 0
    for chunk in iter_chunks([pa.record_batch({"text": texts})]):
        chunk_terms = extract_terms(chunk["text"])
        text_ids.append((chunk_terms.text + text_offset).astype(np.int32))
        term_ids.append(
            (chunk_terms.term + sum(map(len, vocabularies))).astype(np.int32)
        )
        vocabularies.append(chunk_terms.distinct)
        text_offset += chunk.num_rows
    global_ids, vocabulary = factorize(pa.concat_arrays(vocabularies))
    return Terms(
        np.concatenate(text_ids), global_ids[np.concatenate(term_ids)], vocabulary
    )


def _fit_kernel_machine(
    texts: pa.Array, is_toxic: np.ndarray, training: TrainingConfig
) -> KernelMachine | None:
    sentences = pc.split_pattern_regex(
        pc.replace_substring_regex(texts, r"(\pL\pL[.!?]+) ", "\\1\n"), r"\n+"
    )
    sentence_to_text = segment_ids(sentences.value_lengths().to_numpy())
    sentence_ids, term_ids, terms = _extract_terms_in_chunks(sentences.flatten())
    text_ids = sentence_to_text[sentence_ids]
    in_toxic_text = is_toxic[text_ids]
    clean_counts = np.bincount(term_ids[~in_toxic_text], minlength=len(terms))
    if in_toxic_text.all() or not in_toxic_text.any():
        return None

    rng = np.random.default_rng(training.seed)
    margins = _initial_term_scores(terms, term_ids, text_ids, is_toxic)
    negatives = _top_k_indices(
        clean_counts, clean_counts > 0, training.clean_terms_per_round
    )
    for _ in range(training.rounds):
        toxic_counts = _witness_counts(
            margins,
            term_ids[in_toxic_text],
            sentence_ids[in_toxic_text],
            text_ids[in_toxic_text],
        )
        positives = _top_k_indices(toxic_counts, toxic_counts > 0, training.toxic_terms)
        hard_negatives = _top_k_indices(
            margins, clean_counts > 0, training.clean_terms_per_round
        )
        negatives = np.concatenate(
            [hard_negatives[~np.isin(hard_negatives, negatives)], negatives]
        )

        augmented = _augment_with_typos(terms.take(positives), rng)
        words = pa.concat_arrays(
            [terms.take(positives), augmented, terms.take(negatives)]
        )
        targets = np.where(
            np.arange(len(words)) < len(words) - len(negatives), 1.0, -1.0
        )
        counts = np.concatenate(
            [
                toxic_counts[positives],
                np.full(len(augmented), 0.1),
                clean_counts[negatives],
            ]
        )
        positive_landmarks = positives[: training.landmarks // 2]
        landmarks = terms.take(
            np.concatenate(
                [
                    positive_landmarks,
                    _select_hard_negatives(
                        terms, negatives, positive_landmarks, training
                    ),
                ]
            )
        )
        svm = KernelMachine.fit(
            training.kernel, landmarks, words, targets, training.cost * np.sqrt(counts)
        )
        margins = svm.margins(terms, MARGIN_FLOOR - 0.25)
    return svm


def _initial_term_scores(
    terms: pa.Array, term_ids: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each term, positively if one of its character 5-grams is significantly overrepresented in toxic texts."""
    pairs = np.sort(term_ids * len(is_toxic) + text_ids)
    term_ids, text_ids = np.divmod(pairs := pairs[run_start_mask(pairs)], len(is_toxic))
    doc_freq = np.bincount(term_ids, minlength=len(terms))
    toxic_doc_freq = np.bincount(term_ids, is_toxic[text_ids], len(terms))
    base_rate = toxic_doc_freq.sum() / doc_freq.sum()

    def iter_ngrams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(terms), WORDS_PER_BLOCK):
            embedding = SubsequenceKernel(length=5, max_skipped=0).embed(
                terms[start : start + WORDS_PER_BLOCK]
            )
            yield start + embedding.word, embedding.subsequence

    ngram_counts, toxic_ngram_counts, ngram_scores = np.zeros(
        (3, 1 << HASH_BITS), np.float32
    )
    for ngram_term_ids, ngram_ids in iter_ngrams():
        np.add.at(ngram_counts, ngram_ids, doc_freq[ngram_term_ids].astype(np.float32))
        np.add.at(
            toxic_ngram_counts,
            ngram_ids,
            toxic_doc_freq[ngram_term_ids].astype(np.float32),
        )
    observed_ids = np.flatnonzero(ngram_counts)
    toxic_rate = toxic_ngram_counts[observed_ids] / ngram_counts[observed_ids]
    kl_divergence = sum(
        p * np.log(np.maximum(p, 1e-12) / q)
        for p, q in ((toxic_rate, base_rate), (1 - toxic_rate, 1 - base_rate))
    )
    ngram_scores[observed_ids] = (
        ngram_counts[observed_ids] * kl_divergence * (toxic_rate > (2 + base_rate) / 3)
    )

    term_scores = np.zeros(len(terms), np.float32)
    for ngram_term_ids, ngram_ids in iter_ngrams():
        np.maximum.at(term_scores, ngram_term_ids, ngram_scores[ngram_ids])
    return term_scores / np.log(len(observed_ids) + 2) - 1


def _witness_counts(
    margins: np.ndarray,
    term_ids: np.ndarray,
    sentence_ids: np.ndarray,
    text_ids: np.ndarray,
) -> np.ndarray:
    """Count the toxic sentences in which each term is the witness, i.e. has the highest margin.

    A sentence in a toxic text is toxic if its witness has a positive margin. If most toxic texts have no such
    sentence, the top-scoring half of those texts each contribute their highest-margin term.
    """
    by_margin_desc = np.argsort(-margins[term_ids], kind="stable")
    top_per_sentence = by_margin_desc[
        np.unique(sentence_ids[by_margin_desc], return_index=True)[1]
    ]
    top_per_text = by_margin_desc[
        np.sort(np.unique(text_ids[by_margin_desc], return_index=True)[1])
    ]
    witnesses = np.union1d(
        top_per_sentence[margins[term_ids[top_per_sentence]] > 0],
        top_per_text[: (len(top_per_text) + 1) // 2],
    )
    return np.bincount(term_ids[witnesses], minlength=len(margins))


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    return np.flatnonzero(mask)[np.argsort(-values[mask], kind="stable")[:k]]


def _select_hard_negatives(
    terms: pa.Array,
    negatives: np.ndarray,
    positives: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Select the clean terms most similar to the toxic ones. As landmarks they help define the decision boundary."""
    similarity = training.kernel.matrix(
        terms.take(negatives), terms.take(positives)
    ).max(axis=1)
    return negatives[
        np.argsort(-similarity, kind="stable")[: training.landmarks - len(positives)]
    ]


def _augment_with_typos(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Generate three variants of each word by duplicating, inserting and deleting a letter."""
    variants = []
    for word in words.to_pylist():
        duplicate_pos, insert_pos, delete_pos = rng.integers(
            1, max(len(word) - 1, 2), 3
        )
        variants.append(word[: duplicate_pos + 1] + word[duplicate_pos:])
        variants.append(
            word[:insert_pos]
            + chr(rng.integers(ord("a"), ord("z") + 1))
            + word[insert_pos:]
        )
        variants.append(word[:delete_pos] + word[delete_pos + 1 :])
    return pa.array(variants, pa.string())


def _pooled_margins(svm: KernelMachine, texts: pa.Array) -> np.ndarray:
    """Return an intercept and the max, total and density of excess margins per text (zeros for harmless texts)."""
    text_ids, term_ids, terms = extract_terms(texts)
    excess = (np.minimum(svm.margins(terms, MARGIN_FLOOR), 0.5) - MARGIN_FLOOR)[
        term_ids
    ]
    counts = np.bincount(text_ids, minlength=len(texts))
    max_excess = totals(
        excess[stable_argsort(text_ids)], lengths_to_offsets(counts), np.maximum
    )
    cubed_excess_sum = np.bincount(text_ids, excess**3, len(texts))
    density = 100 * cubed_excess_sum / np.maximum(counts, 1)
    return np.column_stack(
        [np.ones(len(texts)), max_excess, np.log1p(cubed_excess_sum), np.log1p(density)]
    )


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Fit a logistic regression with a small L2 penalty, reweighting the classes to match the corpus prior."""
    sample_weights = np.where(
        is_toxic, prior / is_toxic.mean(), (1 - prior) / (1 - is_toxic.mean())
    )
    weights = np.zeros(features.shape[1])
    penalty = np.diag([0.001, 0.1, 0.1, 0.1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + penalty
        weights += np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (is_toxic - predicted)) - penalty @ weights,
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
