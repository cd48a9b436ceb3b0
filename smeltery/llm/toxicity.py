"""Toxicity scoring with a classifier chain.

Each category has a logistic regression model over text features and the predicted probabilities
of the preceding categories. Training uses out-of-fold probabilities, so later stages rely on them
only as far as they generalize to unseen text. Based on Read, Pfahringer, Holmes and Frank,
"Classifier chains for multi-label classification", 2011.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from smeltery.llm.tasks import map_batches, map_texts, quoted
from smeltery.llm.words import (
    SPLIT_AT_PUNCTUATION,
    ByteReader,
    Words,
    to_bytes_list,
    to_list_array,
    unique_per_segment,
    sum_segments,
    mix64,
)
from smeltery.runtime import scratch_space, snapshot

# Word prefixes of these lengths act as stems, matching inflections and compounds.
_STEM_BYTES = (4, 6)
_BYTE_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation, " ", "\n")
_CLASS_OF_BYTE = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
)
_NUM_SHAPE_FEATURES = len(_BYTE_CLASSES) + 3
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    ``max_rows`` caps the number of labelled training rows, which are sampled by a hash of the id.
    Each model uses at most ``max_cues`` words and stems: those with the highest G statistic for
    its category, subject to a minimum of ``min_evidence``. ``ridge`` is the L2 penalty.
    """

    max_rows: int = 20_000
    folds: int = 4
    max_cues: int = 200
    min_evidence: float = 18.0
    ridge: float = 0.1


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word and stem hashes, their offsets, and its shape features."""
    words = Words.of(texts, SPLIT_AT_PUNCTUATION)
    hashes = words.hashes()
    reader = ByteReader(words.data)
    stems = [
        np.where(words.lengths >= size, mix64(~reader.read(words.starts, size)), hashes)
        for size in _STEM_BYTES
    ]
    terms = np.column_stack([hashes, *stems]).view(np.int64)
    terms, offsets = unique_per_segment(terms.ravel(), words.bounds * terms.shape[1])
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in to_bytes_list(texts)
    ]
    class_ratios = (
        np.array(byte_counts)
        @ _CLASS_OF_BYTE
        / np.maximum(np.sum(byte_counts, 1, keepdims=True), 1)
    )
    counts = words.counts + 1
    length_features = [
        np.log(counts) / 8,
        counts**-0.5,
        np.log(counts / (np.diff(offsets) + 1)),
    ]
    return terms, offsets, np.column_stack([4 * class_ratios, *length_features])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _filter_selected_terms(
    terms: np.ndarray, offsets: np.ndarray, selected_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms found in ``selected_terms`` and their updated offsets.

    A lookup table on the low hash bits rejects most terms before the exact membership check.
    """
    prefilter = np.zeros(1 << 18, bool)
    prefilter[selected_terms & len(prefilter) - 1] = True
    indices = np.flatnonzero(prefilter[terms & len(prefilter) - 1])
    indices = indices[np.isin(terms[indices], selected_terms)]
    return terms[indices], np.searchsorted(indices, offsets)


def _build_design_matrix(
    selected_terms: np.ndarray,
    terms: np.ndarray,
    offsets: np.ndarray,
    dense: np.ndarray,
) -> np.ndarray:
    """Build one row per text: an intercept, ``dense`` features and selected-term indicators."""
    matches, match_offsets = _filter_selected_terms(terms, offsets, selected_terms)
    indicators = np.zeros((len(dense), len(selected_terms)))
    row_indices = np.repeat(np.arange(len(dense)), np.diff(match_offsets))
    indicators[row_indices, np.searchsorted(selected_terms, matches)] = 1
    return np.column_stack([np.ones(len(dense)), dense, indicators])


def _fit_logistic(design: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        current_loss = loss(weights)
        gradient = design.T @ (probs - labels) + ridge * weights
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-3:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain, with sorted selected terms (``cues``) and ``weights`` for each category."""

    categories: tuple[str, ...]
    cues: tuple[np.ndarray, ...]
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        terms, offsets, dense = _extract_features(texts)
        for selected_terms, weights in zip(self.cues, self.weights):
            probs = _sigmoid(
                _build_design_matrix(selected_terms, terms, offsets, dense) @ weights
            )
            dense = np.column_stack([dense, probs])
        return list(dense.T[_NUM_SHAPE_FEATURES:].round(6) * (np.diff(offsets) > 0))


def _g_statistic(doc_counts: Sequence[Column], totals: Sequence[int]) -> Column:
    """Compute a term's G statistic from its document counts in the negative and positive classes.

    The result is null unless the term is more frequent in the positive class.
    """

    def entropy(*counts: Column) -> Column:
        parts = (
            count * log(greatest(count, lit(1))) for count in (sum(counts), *counts)
        )
        return next(parts) - sum(parts)

    totals = [lit(float(total)) for total in totals]
    absent_counts = [total - count for total, count in zip(totals, doc_counts)]
    statistic = 2 * (entropy(*totals) - entropy(*doc_counts) - entropy(*absent_counts))
    return when(doc_counts[1] * totals[0] > doc_counts[0] * totals[1], statistic)


def _select_features(
    sample: DataFrame, num_stages: int, settings: ChainSettings
) -> dict[tuple, np.ndarray]:
    """Select the top terms for each chain stage and held-out fold. Fold -1 holds out no rows."""
    holdout_folds = range(-1, settings.folds)
    cases = [(stage, fold) for stage in range(num_stages) for fold in holdout_folds]
    counts = [
        expr(f"count_if(labels[{stage}] = {label} AND fold != {fold})").alias(
            f"n_{case}_{label}"
        )
        for case, (stage, fold) in enumerate(cases)
        for label in (0, 1)
    ]
    totals = sample.agg(*counts).first()
    by_term = sample.select("fold", "labels", explode("terms").alias("term")).groupBy(
        "term"
    )
    count_cols = [(f"n_{case}_0", f"n_{case}_1") for case in range(len(cases))]
    scores = [
        _g_statistic([col(c) for c in pair], [totals[c] for c in pair])
        for pair in count_cols
    ]
    term_counts = by_term.agg(F.count("*").alias("holders"), *counts).filter(
        "holders > 1"
    )
    scored = term_counts.select(
        "term", posexplode(array(*scores)).alias("case", "evidence")
    )
    rank = row_number().over(
        Window.partitionBy("case").orderBy(desc("evidence"), "term")
    )
    ranked = scored.filter(col("evidence") >= settings.min_evidence).withColumn(
        "place", rank
    )
    selected_terms = defaultdict(list)
    for row in ranked.filter(col("place") <= settings.max_cues).collect():
        selected_terms[row.case].append(row.term)
    return {
        case: np.array(sorted(selected_terms[i]), np.int64)
        for i, case in enumerate(cases)
    }


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Return the features, ``labels`` and ``fold`` of at most ``max_rows`` labelled documents."""
    max_labels = array(
        *(F.max((quoted(name).cast("double") > 0).cast("int")) for name in categories)
    )
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(max_labels.alias("labels"))
    )
    labelled = doc_labels.filter("size(array_compact(labels)) > 0")
    labelled = snapshot(
        labelled.join(docs.groupBy("doc_id").count(), "doc_id"), "labels"
    )
    num_ids, num_duplicate_ids = labelled.selectExpr(
        "count(*)", "count_if(count > 1)"
    ).first()
    # Downsample first to limit the input to the single task that selects the smallest hashes.
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    candidates = labelled.filter(
        id_hash / 2.0**63 * num_ids < 2 * settings.max_rows + 100
    )
    sampled_labels = candidates.orderBy(id_hash).limit(settings.max_rows)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    if num_duplicate_ids:
        sampled_docs = sampled_docs.groupBy("doc_id", "labels").agg(
            F.max("text").alias("text")
        )

    def featurize(texts: pa.Array) -> tuple:
        terms, offsets, shape = _extract_features(texts)
        # Assign duplicate texts to the same fold to prevent leakage across folds.
        return (
            sum_segments(terms, offsets) % settings.folds,
            shape.tolist(),
            to_list_array(terms, offsets),
        )

    result_ddl = "fold int, shape array<double>, terms array<bigint>"
    return snapshot(
        map_texts(sampled_docs, featurize, result_ddl, ["labels"]), "sample"
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain over ``categories``, which are 0/1 columns of ``labels``, in the order given.

    Feature selection runs in Spark over all terms in the sample, holding out each fold in turn.
    At most ``max_rows`` rows, reduced to the selected terms, are collected to fit the weights.

    A null label excludes the row from that category only. Each id counts once, and is positive if
    any of its labels is. Labels without a matching document are ignored. With no labels, every
    score is 0.5.
    """
    with scratch_space(docs.sparkSession):
        sample = _sample_training_data(docs, labels, categories, settings)
        selected_terms = _select_features(sample, len(categories), settings)
        vocabulary = np.unique(np.concatenate(list(selected_terms.values())))

        def prune_terms(batches):
            for batch in batches:
                term_lists = batch["terms"]
                terms, offsets = _filter_selected_terms(
                    term_lists.values.to_numpy(),
                    term_lists.offsets.to_numpy(),
                    vocabulary,
                )
                yield *batch.columns[:-1], to_list_array(terms, offsets)

        table = map_batches(sample, prune_terms, sample.schema).toArrow()

    folds = table["fold"].to_numpy()
    term_lists = table["terms"].combine_chunks()
    terms = term_lists.values.to_numpy()
    offsets = term_lists.offsets.to_numpy()
    dense = np.array(table["shape"].to_pylist(), float).reshape(-1, _NUM_SHAPE_FEATURES)
    targets = (
        np.array(table["labels"].to_pylist(), float).reshape(-1, len(categories)).T
    )

    def fit_stage(stage: int, holdout_fold: int) -> tuple[np.ndarray, np.ndarray]:
        design = _build_design_matrix(
            selected_terms[stage, holdout_fold], terms, offsets, dense
        )
        train_mask = (folds != holdout_fold) & ~np.isnan(targets[stage])
        weights = _fit_logistic(
            design[train_mask], targets[stage][train_mask], settings.ridge
        )
        return weights, _sigmoid(design[folds == holdout_fold] @ weights)

    weights = [fit_stage(0, -1)[0]]
    for prev_stage, stage in pairwise(range(len(categories))):
        out_of_fold = np.zeros(len(folds))
        for fold in range(settings.folds):
            out_of_fold[folds == fold] = fit_stage(prev_stage, fold)[1]
        dense = np.column_stack([dense, out_of_fold])
        weights.append(fit_stage(stage, -1)[0])
    final_terms = tuple(selected_terms[stage, -1] for stage in range(len(categories)))
    return ClassifierChain(tuple(categories), final_terms, tuple(weights))


def score_categories(
    docs: DataFrame, chain: ClassifierChain, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and a ``<category>_score`` from 0 to 1 per category.

    Texts are scored in full and no shuffle is needed. A null text, or one without words, scores 0.
    Duplicate rows are preserved.
    """
    result_ddl = ", ".join(
        f"`{name.lower()}_score` double" for name in chain.categories
    )
    return map_texts(docs, chain.probabilities, result_ddl, keep)
