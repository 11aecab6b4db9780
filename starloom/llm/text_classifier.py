"""A lightweight document classifier: logistic regression on shape features and word scores.

Shape features describe a text's character class distribution, repetition and length. A word's score
is the log-odds ratio of its smoothed label rate to the base rate. The regression is trained on
out-of-fold word scores to avoid target leakage and overfitting to rare words.

Word counts are aggregated in Spark. Only the most frequent words and a small feature vector per
labelled text are collected to the driver.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import distinct, sizes_to_offsets, segment_indices
from starloom.llm.tasks import Columns, with_computed_columns
from starloom.llm.texts import (
    NOT_ALPHANUMERIC,
    Texts,
    Words,
    list_array,
    list_sizes,
    window_hashes,
)
from starloom.session import materialize

_HASH_BITS = 31
_TOP_WORDS = 3
_NUM_FOLDS = 4
_WORD_PRIOR = 8.0
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25

# Bytes not listed here fall into an extra class for symbols.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"-()?",
    b" \t",
    b"\r\n",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (k for k, chars in enumerate(_CHAR_CLASSES) if b in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ],
    np.int32,
)


@dataclass(frozen=True)
class TextClassifier:
    """A trained model holding each label's base rate, word scores, regression weights and bias."""

    base_rates: dict[str, float]
    word_scores: pd.DataFrame
    regressions: dict[str, tuple[np.ndarray, float]]

    def weigh(self, column: pa.Array) -> Columns:
        """Score each text, returning `has_words` and a log-likelihood ratio per `<label>_evidence`."""
        features = _extract_features(column)
        shape_features = _to_matrix(features["shape"])
        sizes = list_sizes(features["words"])
        word_indices = self.word_scores.index.get_indexer(
            features["words"].flatten().to_numpy()
        )
        evidence = dict.fromkeys(self.base_rates, np.zeros(len(column)))
        for label, (weights, bias) in self.regressions.items():
            scores = self.word_scores[label].to_numpy()[word_indices]
            logits = (
                np.hstack([shape_features, _pool_scores(scores, sizes)]) @ weights
                + bias
            )
            evidence[label] = (logits - _logit(self.base_rates[label])) * (sizes > 0)
        return {"has_words": sizes > 0} | {
            f"{name}_evidence": e for name, e in evidence.items()
        }


def train_classifier(
    sample_df: DataFrame, labels: Sequence[str], max_words: int
) -> TextClassifier:
    """Train on a bounded sample with a `text` column and the nullable boolean columns in `labels`.

    Only the `max_words` most frequent words are scored. A label without both positive and negative
    examples always gets zero evidence.
    """
    features_df = materialize(
        with_computed_columns(
            sample_df,
            _extract_features,
            ["text"],
            "shape array<double>, words array<int>",
        )
        .where("size(words) > 0")
        .select(F.xxhash64("text").alias("text_hash"), "shape", "words", *labels)
        .withColumn("fold", F.pmod("text_hash", F.lit(_NUM_FOLDS))),
        narrow=True,
    )
    rate_exprs = (
        F.expr(f"(count_if({name}) + 0.5D) / (count({name}) + 2) AS {name}")
        for name in labels
    )
    base_rates = features_df.agg(*rate_exprs).first().asDict()
    word_scores = _compute_word_scores(features_df, base_rates, max_words)
    broadcast_scores = sample_df.sparkSession.sparkContext.broadcast(word_scores)
    schema = ", ".join(f"{label}_words array<double>" for label in labels)
    training_df = with_computed_columns(
        features_df,
        partial(_out_of_fold_features, broadcast_scores, labels),
        ["words", "fold"],
        schema,
    )
    table = training_df.drop("words").toArrow().sort_by("text_hash")
    broadcast_scores.destroy()
    regressions = {}
    for label in labels:
        labelled = table.filter(table[label].is_valid())
        if len(labelled[label].unique()) == 2:
            matrices = [
                _to_matrix(labelled[name].combine_chunks())
                for name in ("shape", f"{label}_words")
            ]
            regressions[label] = _fit_logistic_regression(
                np.hstack(matrices), labelled[label].to_numpy()
            )
    return TextClassifier(base_rates, word_scores[list(labels)], regressions)


def _extract_features(column: pa.Array) -> Columns:
    """Compute the `shape` features of each full text and the hashes of its distinct `words`."""
    texts = Texts.of(column)
    words = Words.of(texts, NOT_ALPHANUMERIC)
    num_texts = len(texts)
    num_classes = len(_CHAR_CLASSES) + 1
    bin_ids = (
        np.repeat(np.arange(num_texts, dtype=np.int32) * num_classes, texts.sizes)
        + _BYTE_TO_CHAR_CLASS[texts.data]
    )
    char_counts = np.bincount(bin_ids, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )
    text_ids, positions = segment_indices(words.counts)
    hashes = words.spellings.hashes()

    def find_distinct_ngrams(width: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(positions >= width - 1) - (width - 1)
        truncated_hashes = (
            window_hashes(hashes, width)[starts] >> 64 - _HASH_BITS
        ).view(np.int64)
        keys = distinct(text_ids[starts] << _HASH_BITS | truncated_hashes)
        return (
            np.bincount(keys >> _HASH_BITS, minlength=num_texts),
            keys & 2**_HASH_BITS - 1,
        )

    (vocab_sizes, word_hashes), (trigram_counts, _) = find_distinct_ngrams(
        1
    ), find_distinct_ngrams(3)
    safe_word_counts = np.maximum(words.counts, 1)
    ratios = np.column_stack(
        [
            char_counts / np.maximum(texts.sizes, 1)[:, None],
            1 - vocab_sizes / safe_word_counts,
            (np.maximum(words.counts - 2, 0) - trigram_counts) / safe_word_counts,
        ]
    )
    log_lengths = np.log1p(
        np.column_stack([words.counts, texts.sizes / safe_word_counts])
    )
    return {
        "shape": _to_list_array(np.hstack([ratios, np.sqrt(ratios), log_lengths])),
        "words": list_array(sizes_to_offsets(vocab_sizes), word_hashes),
    }


def _compute_word_scores(
    features_df: DataFrame, base_rates: dict[str, float], max_words: int
) -> pd.DataFrame:
    """Compute each word's score per label, plus `<label>_<fold>` scores with that fold held out.

    A final row of zeros is the default for out-of-vocabulary words.
    """

    def log_odds_ratio(label: str, condition: Column) -> Column:
        base_rate = base_rates[label]
        positives, negatives = (
            F.count_if(condition & (F.col(label) == value)) for value in (True, False)
        )
        odds = (positives + _WORD_PRIOR * base_rate) / (
            negatives + _WORD_PRIOR * (1 - base_rate)
        )
        return (F.log(odds) - _logit(base_rate)).cast("float")

    fold_filters = {"": F.lit(True)} | {
        f"_{fold}": F.col("fold") != fold for fold in range(_NUM_FOLDS)
    }
    scores = {
        name + suffix: log_odds_ratio(name, condition)
        for name in base_rates
        for suffix, condition in fold_filters.items()
    }
    top_words_df = (
        features_df.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(
            F.count("*").alias("texts"),
            *(value.alias(name) for name, value in scores.items()),
        )
        .where("texts > 1")
        .orderBy(F.desc("texts"), "word")
        .limit(max_words)
    )
    word_scores = top_words_df.drop("texts").toArrow().to_pandas().set_index("word")
    return word_scores.reindex(np.append(word_scores.index, np.int32(-1)), fill_value=0)


def _out_of_fold_features(
    shared: Broadcast, labels: Sequence[str], words: pa.Array, folds: pa.Array
) -> Columns:
    """Apply `_pool_scores` to each text's out-of-fold word scores, for every label."""
    sizes = list_sizes(words)
    word_scores = shared.value
    word_indices = word_scores.index.get_indexer(words.flatten().to_numpy())
    fold_ids = np.repeat(folds.to_numpy(), sizes)

    def lookup_scores(label: str) -> np.ndarray:
        return fold_ids.choose(
            [
                word_scores[f"{label}_{k}"].to_numpy()[word_indices]
                for k in range(_NUM_FOLDS)
            ]
        )

    return {
        f"{label}_words": _to_list_array(_pool_scores(lookup_scores(label), sizes))
        for label in labels
    }


def _pool_scores(scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each text's mean score and top-k positive scores, given its word count in `sizes`."""
    text_ids = np.repeat(np.arange(len(sizes)), sizes)
    mean = np.bincount(text_ids, scores, len(sizes)) / np.maximum(sizes, 1)
    # Positive floats sort like their bit patterns, so one sort orders by text, then score descending.
    sorted_keys = np.sort(
        (text_ids << 32 | ~scores.astype(np.float32).view(np.uint32))[scores > 0]
    )
    sorted_text_ids, ranks = segment_indices(
        np.bincount(sorted_keys >> 32, minlength=len(sizes))
    )
    is_top = ranks < _TOP_WORDS
    top_scores = np.zeros((len(sizes), _TOP_WORDS))
    top_scores[sorted_text_ids[is_top], ranks[is_top]] = (
        ~sorted_keys[is_top].astype(np.uint32)
    ).view(np.float32)
    return np.column_stack([mean, top_scores])


def _logit(rate: float) -> float:
    return log(rate / (1 - rate))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression by Newton's method; return the weights and bias."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (probs - labels) + _RIDGE_PENALTY * weights
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))
