"""Language identification with support for multilingual documents.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximization (EM) estimates each document's mixture weights, and a likelihood penalty
determines how many languages to keep. Based on Lui, Lau and Baldwin, "Automatic detection and
language identification of multilingual documents", 2014.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.llm.tasks import (
    SLICE_BYTES,
    filter_by_operator,
    map_batches,
    map_texts,
    repartition_small_input,
    rebatch_by_size,
    text_or_empty,
)
from smeltery.llm.words import (
    SPACE,
    SPLIT_AT_NON_LETTERS,
    Words,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
)
from smeltery.runtime import scratch_space, snapshot

UNDETERMINED = "und"
MIN_SCORE = 0.3
# A model uses 4 bytes per hash slot per language, so these limit its broadcast size to 128 MB.
HASH_BITS = 16
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Probability mass spread uniformly over all hash slots for each language.
_SMOOTHING = 0.01
# Per-word likelihood floor, so that a single name or noisy token cannot rule out a language.
_MIN_LIKELIHOOD = np.float32(1e-3)
_EM_STEPS = 8
_LANGUAGES_IN_MEMORY = 64


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of the words' character n-grams, and each word's column offsets.

    There is one row per n-gram length and one column per character. Words are lowercased and
    padded with spaces, and each run of non-letters becomes a space. Slot 0 means no n-gram.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " ")
    text = " ".join(
        ["", *normalized.to_numpy(zero_copy_only=False), " " * _MAX_NGRAM_LENGTH]
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets(pc.utf8_length(normalized).to_numpy() + 1)
    size = offsets[-1]
    is_letter = code_points != SPACE
    slots = np.empty((_MAX_NGRAM_LENGTH, size), np.uint32)
    state = np.ones(size, np.uint32)
    in_word = is_letter[:size]
    for step in range(_MAX_NGRAM_LENGTH):
        state = (
            state ^ state >> 15 ^ code_points[step : step + size]
        ) * _HASH_MULTIPLIER
        slots[step] = (state >> 32 - HASH_BITS) * in_word
        next_is_letter = is_letter[max(step, 1) :][:size]
        in_word = in_word & next_is_letter if step else in_word | next_is_letter
    return slots, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield one task's partial n-gram counts by language and hash slot."""
    totals = defaultdict(lambda: np.zeros(1 << HASH_BITS))

    def flush_counts() -> Iterator[tuple]:
        while totals:
            language, counts = totals.popitem()
            slots = np.flatnonzero(counts[1:]) + 1
            yield pa.repeat(language, len(slots)), slots, counts[slots]

    for batch in rebatch_by_size(batches, 2 * SLICE_BYTES):
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            vocabulary, word_ids = Words.of(texts, SPLIT_AT_NON_LETTERS).distinct()
            slots, offsets = _hash_ngrams(vocabulary)
            weights = np.repeat(np.bincount(word_ids).astype(float), np.diff(offsets))
            for row in slots:
                totals[language] += np.bincount(row, weights, 1 << HASH_BITS)
            if len(totals) > _LANGUAGES_IN_MEMORY:
                yield from flush_counts()
    yield from flush_counts()


def _run_em(
    likelihoods: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return EM-refined mixture weights (language by document) and per-document log-likelihoods."""
    word_counts = np.diff(offsets)
    for _ in range(_EM_STEPS):
        posteriors = likelihoods * np.repeat(
            weights / weights.sum(axis=0), word_counts, axis=1
        )
        marginals = posteriors.sum(axis=0)
        posteriors /= marginals
        weights = sum_segments(posteriors, offsets)
    return weights / weights.sum(axis=0), sum_segments(np.log(marginals), offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model with a log-probability per language (row) and hash slot (column).

    A language is added to the mixture for a document of n words if it raises the log-likelihood by
    more than ``penalty`` times log(n + 1). A document has at most ``max_mixed`` languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 3.0
    max_mixed: int = 4

    def _word_log_likelihoods(self, words: Words) -> np.ndarray:
        """Return log-likelihoods by language and word, relative to each word's best language."""
        vocabulary, word_ids = words.distinct()
        slots, offsets = _hash_ngrams(vocabulary)
        # Average over n-gram lengths, since they repeat the same evidence.
        char_scores = sum(self.log_probabilities.take(row, axis=1) for row in slots)
        word_scores = sum_segments(char_scores, offsets) / _MAX_NGRAM_LENGTH
        return np.log(
            np.exp(word_scores - word_scores.max(axis=0)) + _MIN_LIKELIHOOD
        ).take(word_ids, axis=1)

    def _mixtures(
        self, word_loglik: np.ndarray, words: Words, doc_loglik: np.ndarray
    ) -> np.ndarray:
        """Estimate mixture weights by language and document using greedy forward selection.

        Starting from the best single language, each step tries the one that most improves poorly
        explained words. Selection stops for a document when the gain does not exceed the penalty.
        """
        weights = np.zeros_like(doc_loglik)
        likelihoods = np.exp(word_loglik)
        weights[doc_loglik.argmax(axis=0), np.arange(doc_loglik.shape[1])] = 1
        best_loglik = doc_loglik.max(axis=0)
        active_docs = np.flatnonzero(words.counts)
        for _ in range(1, min(self.max_mixed, len(self.languages))):
            word_counts = words.counts[active_docs]
            active_weights = weights[:, active_docs]
            offsets = sizes_to_offsets(word_counts)
            active_likelihoods = likelihoods.take(
                concat_ranges(words.bounds[active_docs], word_counts), axis=1
            )
            marginals = (
                active_likelihoods * np.repeat(active_weights, word_counts, axis=1)
            ).sum(axis=0)
            gains = sum_segments(
                np.log(np.maximum(active_likelihoods / marginals, 1)), offsets
            )
            next_language = np.where(active_weights > 0, -1, gains).argmax(axis=0)
            active_weights[next_language, np.arange(len(active_docs))] = 0.1
            trial_weights, trial_loglik = _run_em(
                active_likelihoods, offsets, active_weights
            )
            accepted = trial_loglik - best_loglik[
                active_docs
            ] > self.penalty * np.log1p(word_counts)
            active_docs = active_docs[accepted]
            weights[:, active_docs], best_loglik[active_docs] = (
                trial_weights[:, accepted],
                trial_loglik[accepted],
            )
        return weights

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray, list[dict]]:
        """Return the primary language, its score and the mixture weights for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [{}] * len(texts)
        words = Words.of(texts, SPLIT_AT_NON_LETTERS)
        word_loglik = self._word_log_likelihoods(words)
        doc_loglik = sum_segments(word_loglik, words.bounds)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        weights = self._mixtures(word_loglik, words, doc_loglik) * has_letters
        confidence = 1 / np.exp(doc_loglik - doc_loglik.max(axis=0)).sum(axis=0)
        scores = weights.max(axis=0) * np.where(
            np.count_nonzero(weights, axis=0) > 1, 1, confidence
        )
        mixtures = [
            {
                language: weight
                for language, weight in zip(self.languages, doc_weights)
                if weight
            }
            for doc_weights in weights.T.tolist()
        ]
        predictions = [
            max(mixture, key=mixture.get, default=UNDETERMINED) for mixture in mixtures
        ]
        return predictions, scores.astype(float).round(4), mixtures


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the full ``text`` of every row with a known ``lang``.

    Counts are pre-aggregated within each task, so shuffle size does not depend on text length.
    Languages whose texts contain no letters are omitted from the model.
    """
    labelled = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = repartition_small_input(labelled.filter(col("lang") != UNDETERMINED))
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, slot int, uses double"
    )
    with scratch_space(docs.sparkSession):
        totals = snapshot(
            partial_counts.groupBy("lang", "slot").agg(F.sum("uses").alias("uses"))
        )
        language_rows = (
            totals.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        languages = sorted(row.lang for row in language_rows)
        table = totals.toArrow()
    counts = np.zeros((len(languages), 1 << HASH_BITS), np.float32)
    language_ids = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_ids, table["slot"].to_numpy()] = table["uses"].to_numpy()
    log_probs = np.log(
        counts / counts.sum(axis=1, keepdims=True) + _SMOOTHING / (1 << HASH_BITS)
    )
    log_probs[:, 0] = 0
    return LanguageModel(tuple(languages), log_probs)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred``, ``score`` and ``shares`` for each row.

    ``shares`` maps each detected language to its fraction of the words, and ``lang_pred`` is the
    language with the largest. ``score`` is that fraction or, for a monolingual document, the
    language's posterior probability. Prediction uses only the text, in full, and needs no shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Ties are broken alphabetically by language.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, shares map<string, double>"
    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 4)
    return map_texts(
        docs, lambda texts: model_bc.value.identify(texts), schema, keep, slice_bytes
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose primary language meets ``min_score`` and is in ``languages``, if given."""
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    identify = partial(identify_languages, model=model)
    return filter_by_operator(docs, identify, is_allowed & (col("score") >= min_score))
