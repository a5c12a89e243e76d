"""Language identification by averaged hashed subword embeddings and a linear softmax, with calibrated rejection.

The model follows "Bag of Tricks for Efficient Text Classification" (Joulin et al., 2016). Spark draws a
bounded sample and hashes it, NumPy fits the model, and Spark applies it to every text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from random import Random

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    apply_text_udf,
    make_temp_column_names,
    uniform,
    text_or_empty,
)

UNDETERMINED = "und"

_BUCKET_BITS = 16
_EMBEDDING_DIM = 16
_MAX_SUBWORD_LENGTH = 4
_BLOCK_SIZE = 1 << 18
_MAX_LANGUAGES = 1_000
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Example lengths, in subwords, used in training and calibration so that the model handles both short and long texts.
_CALIBRATION_LENGTHS = (4, 16, 64, 256)
_IS_LETTER = np.array([chr(code_point).isalpha() for code_point in range(0x10000)])


def hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield, per block of text, the hash buckets of all 2- to 4-grams of lowercased letter runs with boundary markers."""
    for start in range(0, len(text), _BLOCK_SIZE):
        code_points = np.frombuffer(
            f" {text[start : start + _BLOCK_SIZE].lower()} ".encode("utf-32-le"),
            np.uint32,
        )
        is_letter = _IS_LETTER.take(code_points, mode="clip")
        for index in np.flatnonzero(code_points >= len(_IS_LETTER)):
            is_letter[index] = chr(code_points[index]).isalpha()
        code_points = code_points * is_letter
        hashes = (
            code_points[:-1] * _HASH_MULTIPLIER + code_points[1:] + 1
        ) * _HASH_MULTIPLIER
        ngram_hashes = [hashes[is_letter[:-1] | is_letter[1:]]]
        inside_word = np.ones(len(hashes), bool)
        for width in range(3, _MAX_SUBWORD_LENGTH + 1):
            hashes = (hashes[:-1] + code_points[width - 1 :] + 1) * _HASH_MULTIPLIER
            inside_word = inside_word[:-1] & is_letter[width - 2 : -1]
            ngram_hashes.append(hashes[inside_word])
        yield np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with length-dependent calibration.

    ``logits`` holds each bucket's embedding times the softmax weights, which can be precomputed because the product
    commutes with averaging. For each of ``_CALIBRATION_LENGTHS``, ``sharpness`` holds the calibrated inverse
    temperature and ``thresholds`` holds the probability below which a prediction is rejected.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    sharpness: np.ndarray
    thresholds: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether the prediction is accepted."""
        logit_sum = np.zeros(len(self.languages))
        count = 0
        for buckets in hash_subwords(text):
            logit_sum += np.ones(len(buckets), np.float32) @ self.logits.take(
                buckets, axis=0
            )
            count += len(buckets)
        if not count or not self.languages:
            return UNDETERMINED, 0.0, False
        interp_args = np.log(count), np.log(_CALIBRATION_LENGTHS)
        probs = _softmax(logit_sum / count * np.interp(*interp_args, self.sharpness))
        best = probs.argmax()
        return (
            self.languages[best],
            float(probs[best]),
            bool(probs[best] >= np.interp(*interp_args, self.thresholds)),
        )


def _sample_subwords(text: str) -> np.ndarray:
    """Build a fixed-size training example from the subwords of randomly sampled words; empty if there are no letters.

    Each word's subwords stay contiguous, so a prefix of an example is only as informative as a short text.
    """
    words = re.findall(r"[^\W\d_]{1,32}", text) or [" "]
    # Even a one-letter word has three subwords.
    sampled_words = Random(zlib.crc32(text.encode())).choices(
        words, k=_CALIBRATION_LENGTHS[-1] // 3 + 1
    )
    buckets = np.fromiter(
        islice(
            chain.from_iterable(next(hash_subwords(word)) for word in sampled_words),
            _CALIBRATION_LENGTHS[-1],
        ),
        np.int32,
    )
    return np.resize(buckets, _CALIBRATION_LENGTHS[-1] if len(buckets) else 0)


def _sample_training_examples(
    docs: DataFrame, label_col: str, max_examples: int, seed: int
) -> DataFrame:
    """Return a stratified sample of up to ``max_examples`` ``label, lot, buckets`` rows, with equal language quotas."""
    sample_key = uniform(seed, "doc_id", "text").alias("lot")
    labelled = docs.select(
        F.col(label_col).cast("string").alias("label"), sample_key, "text"
    ).filter(F.col("label").isNotNull())
    counts = dict(labelled.groupBy("label").count().limit(_MAX_LANGUAGES + 1).collect())
    if len(counts) > min(_MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"{label_col} has too many different values to be a column of languages"
        )
    quota = max_examples // max(len(counts), 1)
    languages = F.lit(list(counts)).cast("array<string>")
    fractions = F.lit([quota / count for count in counts.values()])
    sampled = labelled.filter(
        F.col("lot") < F.map_from_arrays(languages, fractions)[F.col("label")]
    )
    hashed = sampled.select(
        "label",
        "lot",
        apply_text_udf(_sample_subwords, "array<int>", text_or_empty()).alias(
            "buckets"
        ),
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    return hashed.withColumn("place", rank).filter(F.col("place") <= quota)


def _fit_sgd(
    examples: np.ndarray, labels: np.ndarray, num_classes: int, steps: int, seed: int
) -> np.ndarray:
    """Fit embeddings and softmax weights by stochastic gradient descent, and return their product."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, num_classes)
    ).astype(np.float32)
    for step in range(steps):
        batch = rng.integers(len(labels), size=8)
        features = examples[batch][
            :, rng.integers(examples.shape[1], size=_CALIBRATION_LENGTHS[1:][step % 3])
        ]
        buckets, inverse = np.unique(features, return_inverse=True)
        frequencies = np.stack(
            [
                np.bincount(row, minlength=len(buckets))
                for row in inverse.reshape(features.shape)
            ]
        )
        frequencies = frequencies.astype(np.float32) / features.shape[1]
        mean_embeddings = frequencies @ embeddings[buckets]
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        learning_rate = 0.5 * (1 - step / steps)
        embeddings[buckets] -= learning_rate * frequencies.T @ (errors @ weights.T)
        weights -= learning_rate * mean_embeddings.T @ errors
    return embeddings @ weights


def _calibrate(
    mean_logits: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the maximum-likelihood inverse temperature and the lowest threshold that meets the target precision."""
    if not len(labels):
        return 1.0, precision
    rows = np.arange(len(labels))
    scales = np.geomspace(0.02, 4, 50)
    inverse_temperature = max(
        scales,
        key=lambda scale: np.log(
            _softmax(mean_logits * scale)[rows, labels] + 1e-12
        ).sum(),
    )
    probs = _softmax(mean_logits * inverse_temperature)
    by_confidence = np.argsort(-probs.max(1), kind="stable")
    valid_cutoffs = by_confidence[
        np.cumsum((probs.argmax(1) == labels)[by_confidence]) >= precision * (rows + 1)
    ]
    return inverse_temperature, min([precision, *probs[valid_cutoffs].max(1)])


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_examples: int = 8_000,
    precision: float = 0.99,
    steps: int = 3_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on ``label_col`` using at most ``max_examples`` documents (1 kB each once hashed).

    Rows with no label or no letters are ignored. Every fifth example of each language is held out to calibrate
    the probabilities and choose thresholds so that accepted predictions reach ``precision`` at any length.
    """
    sample = (
        _sample_training_examples(docs, label_col, max_examples, seed)
        .filter(F.size("buckets") > 0)
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("place", "ascending")])
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    if not len(languages):
        return LanguageModel(
            (),
            np.zeros((1 << _BUCKET_BITS, 0), np.float32),
            *np.ones((2, len(_CALIBRATION_LENGTHS))),
        )
    examples = (
        sample["buckets"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
    )
    holdout = sample["place"].to_numpy() % 5 == 0
    holdout &= not holdout.all()
    logits = _fit_sgd(examples[~holdout], labels[~holdout], len(languages), steps, seed)
    columns = examples[holdout].T
    logits_by_length = (
        sum(logits[column] for column in columns[:length]) / np.float64(length)
        for length in _CALIBRATION_LENGTHS
    )
    calibration = np.array(
        [
            _calibrate(mean_logits, labels[holdout], precision)
            for mean_logits in logits_by_length
        ]
    )
    return LanguageModel(tuple(languages), logits, *calibration.T)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language ``lang_pred``, its calibrated probability ``score``, and ``accepted``.

    Rejected predictions keep their language so the caller can decide whether to use it. The result is ``und`` with
    score 0 if the text has no letters or the model had no training examples. Ties go to the first language by name.
    """
    (prediction_col,) = make_temp_column_names(docs, "prediction")
    prediction = apply_text_udf(
        model.predict,
        "struct<lang_pred: string, score: double, accepted: boolean>",
        text_or_empty(),
    )
    output_columns = {
        name: F.col(prediction_col)[name] for name in ("lang_pred", "score", "accepted")
    }
    return (
        docs.withColumn(prediction_col, prediction)
        .withColumns(output_columns)
        .drop(prediction_col)
    )
