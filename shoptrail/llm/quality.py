"""A quality classifier: an additive model over document-level text features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.additive_model import AdditiveModel, fit_additive_model
from shoptrail.llm.frames import apply_text_udf, uniform, text_or_empty
from shoptrail.llm.words import hash_windows, hash_words, is_repeated

_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "shout_share": b"!?",
    "symbol_share": b"#$%&*+<=>@\\^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "short_word_share",
    "top_word_share",
    "distinct_word_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def measure(text: str) -> np.ndarray:
    """Compute the ``FEATURES`` vector for a text. No feature uses a word list, so they transfer across languages."""
    data = text.encode()
    words = data.split()
    if not words:
        return np.zeros(len(FEATURES))
    lines = [line for line in map(bytes.strip, data.split(b"\n")) if line]
    byte_freqs = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = hash_words(words)
    word_counts = np.unique(hashes, return_counts=True)[1]
    return np.array(
        [
            *_CLASS_OF_BYTE @ byte_freqs,
            -nonzero_freqs @ np.log2(nonzero_freqs),
            np.log1p(len(words)),
            lengths.sum() / len(words),
            np.count_nonzero(lengths <= 3) / len(words),
            word_counts.max() / len(words),
            len(word_counts) / len(words),
            np.count_nonzero(is_repeated(hash_windows(hashes, 3))) / len(words),
            np.log1p(len(words) / len(lines)),
            len(set(lines)) / len(lines),
            sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    seed: int = 0,
) -> AdditiveModel:
    """Train on a uniform sample of at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Labels are joined on ``doc_id``; other label values and labels without a matching document are ignored. The terms
    of the model's tables are indices into ``FEATURES``.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    )
    sample_key = uniform(seed, "doc_id")
    # The filter downsamples the labels in parallel, and the limits enforce a hard cap on the sample size.
    sampled = (
        valid_labels.filter(sample_key < max_examples / max(valid_labels.count(), 1))
        .orderBy(sample_key, "label")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    with_features = examples.select(
        "doc_id",
        "label",
        apply_text_udf(measure, "array<double>", text_or_empty()).alias("features"),
    )
    train_table = (
        with_features.orderBy(sample_key, "label", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, train_table["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1. Text with no words is scored on all-zero features."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.array([measure(text.as_py()) for text in texts]).reshape(
            -1, len(FEATURES)
        )
        return pa.array(model.predict(features))

    return docs.withColumn(
        "score", F.arrow_udf(score_batch, "double")(F.make_valid_utf8(text_or_empty()))
    )
