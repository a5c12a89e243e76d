"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve
their input columns. ``run`` materializes every stage's output to shared storage, so losing an executor recomputes
at most one stage. ``build`` saves those outputs and also writes the token sequences:

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.builds import ResumableBuild
from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.frames import nest_extra_columns, restore_columns
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.llm.line_rules import apply_quality_rules
from shoptrail.llm.mixing import apply_mixture
from shoptrail.llm.queries import (
    pack_for_training,
    plan_training_mixture,
    read_table,
    training_sequences,
)
from shoptrail.llm.shingles import SimilarityConfig
from shoptrail.session import build_session
from shoptrail.sources.scratch import materialize


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop documents that are empty, short, repetitive or boilerplate-heavy."""
    filtered_docs = apply_quality_rules(nest_extra_columns(docs)).filter("kept")
    column_overrides = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        is_unchanged = F.col("n_removed_lines") == 0
        column_overrides["n_chars"] = F.when(
            is_unchanged, F.col("others.n_chars")
        ).otherwise(F.length("clean_text"))
    return restore_columns(filtered_docs, docs.columns, column_overrides)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard threshold of 0.8 over five-word shingles. Texts without words are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the production mixture, emitting each one zero, one or two times."""
    return restore_columns(
        apply_mixture(plan_training_mixture(nest_extra_columns(docs))), docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row, including upsampled rows, to a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_rules),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return each chunk's position in the sequences."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Write each stage's result and the token ``sequences`` under ``output``, and return their paths by name.

    An interrupted build resumes from the first incomplete result. Raises an error if ``output`` was built from
    different input files.
    """
    docs, results = read_table(spark, sf_dir), {}
    resumable_build = ResumableBuild(output, docs)
    for name, stage in STAGES:
        docs = results[name] = resumable_build.result(
            name, partial(stage, spark, docs, sf_dir)
        )
    resumable_build.result(
        "sequences", partial(training_sequences, results["packing"], results["mixing"])
    )
    return resumable_build.paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume a build, and print the row count and path of each result."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder, or that of a stopped build")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    for name, path in build(spark, args.data, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
