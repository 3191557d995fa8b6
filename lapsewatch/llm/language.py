"""Language identification for multilingual documents.

Each word is assumed to come from one language, with a likelihood based on its character n-grams.
Expectation-maximisation estimates a document's language proportions, and a language is added to
the document's set only if it raises the log-likelihood by more than a penalty (based on Lui, Lau
and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, size
from pyspark.sql.pandas.types import from_arrow_type

from lapsewatch.llm.corpus import in_fold, null_to_empty, read_table
from lapsewatch.llm.workers import to_code_points, chunk_text, prepare_workers

UNDETERMINED = "und"
# N-grams are hashed into buckets, which fixes the model size at 256 KB per language on any corpus.
BUCKET_BITS = 16
MAX_LANGUAGES = 256
# Log-likelihood gain required to add a language, on top of half the log of the word count.
LANGUAGE_PENALTY = 12.0
# Reject a document if its primary language's confidence-weighted share is below this threshold.
MIN_SCORE = 0.3

_NGRAM_ORDERS = 3
_SMOOTHING_WEIGHT = 0.01
# Caps how much a single word, such as a name or a hash, can count against a language.
_MAX_WORD_EVIDENCE = 8.0
_MAX_STEPS, _TOLERANCE = 200, 1e-3
_CHARS_PER_BATCH = 1 << 16

_PROPORTION_TYPE = pa.struct([("lang", pa.string()), ("share", pa.float64())])
_RESULT_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("languages", pa.list_(_PROPORTION_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram buckets, with one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, text: Column | str, penalty: float = LANGUAGE_PENALTY) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``languages``, sorted by descending share.

        The score is the primary language's share times its probability relative to the unselected
        languages. The result is ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages. Every word is scored, regardless of text length. Ties go to the
        language whose name sorts first.
        """
        spark = SparkSession.active()
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf(from_arrow_type(_RESULT_TYPE))
        def identify_languages(texts: pa.Array) -> pa.Array:
            word_scores = broadcast_model.value.word_likelihoods(texts.to_pylist())
            return pa.array(
                [
                    broadcast_model.value.verdict(scores, penalty)
                    for scores in word_scores
                ],
                _RESULT_TYPE,
            )

        return identify_languages(null_to_empty(text))

    def word_likelihoods(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield a matrix of word log-likelihoods for each text, with one row per language."""
        for _, chunks in groupby(self._scored_parts(texts), itemgetter(0)):
            yield np.concatenate([scores for _, scores in chunks], axis=1)

    def verdict(
        self, log_likelihoods: np.ndarray, penalty: float
    ) -> tuple[str, float, list]:
        """Compute the ``identify`` result fields from one text's word log-likelihoods."""
        if not log_likelihoods.size:
            return UNDETERMINED, 0.0, []
        evidence = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), -_MAX_WORD_EVIDENCE
        )
        selected, weights = select_languages(
            np.exp(evidence, dtype=np.float64), penalty
        )
        lang_scores = evidence.sum(axis=1, dtype=np.float64)
        confidence = np.exp(
            lang_scores[selected[0]]
            - np.logaddexp.reduce(np.delete(lang_scores, selected[1:]))
        )
        detected = [
            (self.languages[index], weight) for index, weight in zip(selected, weights)
        ]
        return detected[0][0], min(weights[0] * confidence, 1.0), detected

    def _scored_parts(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        for text_indices, chunks in _batch_texts(texts):
            buckets, word_starts, word_offsets = _hash_char_ngrams(chunks)
            letter_scores = sum(
                self.log_probabilities.take(bucket_ids, axis=0)
                for bucket_ids in buckets
            )
            # Each letter is counted once per n-gram order.
            word_scores = (
                np.add.reduceat(letter_scores, word_starts).T.copy() / _NGRAM_ORDERS
            )
            chunk_ends = np.searchsorted(
                word_offsets, np.cumsum([len(chunk) + 1 for chunk in chunks[:-1]])
            )
            yield from zip(text_indices, np.split(word_scores, chunk_ends, axis=1))


def fit_language_model(train_df: DataFrame) -> LanguageModel:
    """Fit a model on the n-gram counts of rows with a ``lang`` and at least one letter in ``text``.

    Counts are pre-aggregated per partition, so a dominant language causes no skew. Duplicate rows
    are all counted. To bound the model size, more than ``MAX_LANGUAGES`` labels raise ValueError.
    """
    prepare_workers(train_df.sparkSession)
    train_df = train_df.select(col("lang").cast("string"), "text").where(
        isnotnull("lang")
    )
    if train_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} languages")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            rows = sorted(zip(*batch.to_pydict().values()), key=itemgetter(0))
            for lang, lang_values in groupby(rows, itemgetter(0)):
                for _, chunks in _batch_texts(text or "" for _, text in lang_values):
                    buckets = np.concatenate(_hash_char_ngrams(chunks)[0])
                    counts[lang] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, lang_values in counts.items():
            nonzero_buckets = np.flatnonzero(lang_values)
            columns = [
                pa.repeat(lang, len(nonzero_buckets)),
                nonzero_buckets,
                lang_values[nonzero_buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "n"])

    counts = (
        train_df.mapInArrow(count_partition, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("lang")
    )
    labels = counts["lang"].combine_chunks().dictionary_encode()
    count_matrix = np.zeros((1 << BUCKET_BITS, len(labels.dictionary)))
    count_matrix[counts["bucket"].to_numpy(), labels.indices.to_numpy()] = counts[
        "n"
    ].to_numpy()
    smoothed = (1 - _SMOOTHING_WEIGHT) * count_matrix / count_matrix.sum(
        axis=0
    ) + _SMOOTHING_WEIGHT / len(count_matrix)
    return LanguageModel(
        labels.dictionary.to_pylist(), np.log(smoothed).astype(np.float32)
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text has a detected language with a score of at least ``min_score``.

    Texts that are null or have no letters are always dropped; a model with no languages drops
    nothing else. Rows, including duplicates, are evaluated independently and returned unchanged.
    """
    if not model.languages:
        return docs_df.where(col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    return docs_df.where(
        (size(prediction["languages"]) > 0) & (prediction["score"] >= min_score)
    )


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set used to evaluate the model."""
    return in_fold(2, 4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and mixture, training without the holdout set."""
    docs_df = read_table(spark, data_dir)
    prediction = fit_language_model(docs_df.where(~is_held_out())).identify("text")
    predictions_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def estimate_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture weights by expectation-maximisation and return them with the log-likelihood."""
    n_languages, n_words = likelihoods.shape
    weights = np.full(n_languages, 1 / n_languages)
    for _ in range(_MAX_STEPS):
        prev_weights = weights
        weights = weights * (likelihoods @ (1 / (weights @ likelihoods))) / n_words
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights, np.log(weights @ likelihoods).sum()


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[list[int], list[float]]:
    """Greedily select the languages whose log-likelihood gain exceeds the penalty.

    Candidates are tried by descending weight in the full mixture, until that mixture's likelihood
    shows no sufficient gain remains. Returns language indices and weights, largest weight first.
    """
    all_weights, max_loglik = estimate_mixture_weights(likelihoods)
    min_gain = penalty + np.log(likelihoods.shape[1]) / 2
    top_lang, *candidates = np.argsort(-all_weights, kind="stable").tolist()
    selected, weights, loglik = (
        [top_lang],
        np.ones(1),
        np.log(likelihoods[top_lang]).sum(),
    )
    for candidate in candidates:
        if max_loglik - loglik <= min_gain:
            break
        trial_weights, trial_loglik = estimate_mixture_weights(
            likelihoods[[*selected, candidate]]
        )
        if trial_loglik - loglik > min_gain:
            selected, weights, loglik = (
                [*selected, candidate],
                trial_weights,
                trial_loglik,
            )
    order = np.argsort(-weights, kind="stable")
    return [selected[index] for index in order], weights[order].tolist()


def _batch_texts(texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Chunk long texts and batch short ones, yielding the source text indices and the chunks."""
    text_indices, chunks, n_chars = [], [], 0
    for text_index, text in enumerate(texts):
        for chunk in chunk_text(text, _CHARS_PER_BATCH):
            text_indices.append(text_index)
            chunks.append(chunk)
            n_chars += len(chunk)
            if n_chars >= _CHARS_PER_BATCH:
                yield text_indices, chunks
                text_indices, chunks, n_chars = [], [], 0
    if chunks:
        yield text_indices, chunks


def _hash_char_ngrams(
    chunks: list[str],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash each letter's unigram, bigram with the previous letter, and centred trigram to buckets.

    Also returns each word's start index among the letters and its offset in the space-joined chunks.
    """
    lowercased = _lowercase_lookup().take(to_code_points(f" {' '.join(chunks)} "))
    letter_offsets = np.flatnonzero(lowercased[1:-1])
    prev_letters, letters, next_letters = (
        lowercased[shift:].take(letter_offsets) for shift in range(3)
    )
    hash_state, buckets = np.uint32(0), []
    for code_points in (letters, prev_letters, next_letters):
        hash_state = ((hash_state >> 13) + hash_state + code_points + 1) * np.uint32(
            0x9E3779B1
        )
        buckets.append(hash_state >> (32 - BUCKET_BITS))
    word_starts = np.flatnonzero(prev_letters == 0)
    return buckets, word_starts, letter_offsets[word_starts]


@cache
def _lowercase_lookup() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    table[~np.strings.isalpha(table.view("<U1"))] = 0
    uppercase = np.flatnonzero(np.strings.isupper(table.view("<U1")))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
