"""Word shingle sets for documents, and their initial lossless partitioning into regions.

Unrelated documents share almost no shingles, so they are all at a Jaccard distance of about 1 from any random
pivot, and each would fall in the boundary window of every region. The initial pivots are therefore chosen from
rare shingles (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006), which produces no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shoptrail.llm.words import hash_windows, hash_words
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``) and minimum Jaccard similarity (``threshold``) for two texts to match.

    Only ASCII letters are lowercased. A text shorter than the shingle width becomes a single shingle, and a text
    without words has no shingles and never matches. Shingles are compared by their 64-bit hashes.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that borderline pairs are compared without rounding error."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def window(self) -> float:
        """The boundary window: how much farther than a set's nearest pivot the pivot of a matching set can be.

        If x and y match, with nearest pivots p and q, then d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r by
        the triangle inequality, where r = 1 - threshold. A small epsilon absorbs floating-point error.
        """
        return 2 * (1 - self.threshold) + 1e-9

    def reaches(self, intersection, union):
        """Return whether ``intersection / union`` meets the threshold. Accepts scalars, arrays or columns."""
        return intersection * self.ratio[1] >= union * self.ratio[0]

    def shingles(self, text: str) -> np.ndarray:
        """Return a text's distinct shingle hashes in a global order: longest first, as a proxy for rarest first."""
        words = text.encode().lower().split()
        if not words:
            return np.zeros(0, np.int64)
        width = min(self.words, len(words))
        hashes, first_index = np.unique(
            hash_windows(hash_words(words), width), return_index=True
        )
        offsets = np.cumsum([0, *map(len, words)])
        return hashes[
            np.argsort(
                offsets[first_index] - offsets[first_index + width], kind="stable"
            )
        ].view(np.int64)

    def profile(self, text: str) -> tuple[int, bytes, np.ndarray]:
        """Return the size, digest and probes of a text's shingle set.

        The probes are a prefix of the ordered shingles: as many as a matching set can be missing, plus half as many
        extra probes to guarantee a minimum overlap.
        """
        shingles = self.shingles(text)
        scaled_max_missing = len(shingles) * (self.ratio[1] - self.ratio[0])
        denom = self.ratio[1]
        probes = shingles[
            : scaled_max_missing // denom + scaled_max_missing // (2 * denom) + 1
        ]
        return len(shingles), xxh3_128_digest(shingles.tobytes()), probes.copy()


def filter_candidates(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Filter ``node, size, probes`` rows to those that share enough probes with other rows to have a match.

    The first k shingles shared by two matching sets are among the probes of both, where k is the smaller number of
    extra probes. A set can therefore be pruned by counting the probes unique to it, without generating pairs. Passing
    the filter takes about a quarter of the probes, which is more than a common phrase or line contributes.
    """
    probes = profiles.select("node", F.explode("probes").alias("probe"))
    probe_counts = probes.groupBy("probe").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        probe_counts.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )
    with_counts = profiles.withColumn("probes", F.size("probes")).join(
        unique_counts, "node", "left"
    )
    shared_count = F.col("probes") - F.coalesce("alone", F.lit(0))
    numer, denom = similarity.ratio
    min_overlap = F.expr(f"size * {numer * (denom - numer)} div {2 * denom**2} + 1")
    return with_counts.filter(shared_count >= min_overlap).drop("probes", "alone")


def assign_initial_regions(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``region, node, size`` rows such that any two matching sets share a region.

    A shingle's pivot is the lowest node that contains it, and matching sets are co-located at the pivot of their rarest
    shared shingle. Their overlap is then limited to that shingle and more frequent ones. The count of these is the
    set's ``reach`` in the region. A set is replicated to every region where this upper bound still allows a match.
    Boilerplate is never rare enough to qualify.
    """
    postings = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("region")
    )
    shared_postings = join_lookup(
        postings, doc_frequencies.filter(F.col("holders") > 1), ["shingle"]
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("region")
    )
    reach, size = F.col("reach"), F.col("size")
    members = materialize(
        shared_postings.groupBy("node", "size", "holders", "region")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
        .filter(similarity.reaches(reach, size))
        .groupBy("region", "node", "size")
        .agg(F.max("reach").alias("reach"))
    )
    # The smaller set of a pair could also match one of its own size. The smallest such set gives the loosest bound.
    smaller_sets = members.filter(similarity.reaches(reach, 2 * size - reach))
    joined = join_lookup(
        members,
        smaller_sets.groupBy("region").agg(F.min("size").alias("partner")),
        ["region"],
    )
    return joined.filter(
        similarity.reaches(reach, size + F.col("partner") - reach)
    ).select("region", "node", "size")
