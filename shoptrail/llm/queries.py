"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.exact_dedup import DedupStream
from shoptrail.llm.frames import text_or_empty
from shoptrail.llm.jaccard_join import with_similarity_components
from shoptrail.llm.language import identify_languages, train_language_model
from shoptrail.llm.line_rules import STATISTICS, apply_quality_rules
from shoptrail.llm.mixing import plan_mixture, round_robin_weights
from shoptrail.llm.packing import attention_costs, materialize_sequences, pack_documents
from shoptrail.llm.personal_data import find_personal_data
from shoptrail.llm.personal_patterns import BASE_KINDS
from shoptrail.llm.quality import score_quality, train_quality_model
from shoptrail.llm.sharding import assign_shards
from shoptrail.llm.shingles import SimilarityConfig
from shoptrail.llm.tokens import Tokenizer
from shoptrail.sources.inputs import input_path
from shoptrail.sources.scratch import scratch_path

SHARDS = 40
RECORD_OVERHEAD = 16
SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
QUALITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII per document: counts and a SHA-256 digest of the regex spans, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_spans = F.filter("spans", lambda span: span.base)
    counts = {
        kind: F.size(base_spans) - F.size(F.array_remove(base_spans.kind, kind))
        for kind in BASE_KINDS
    }
    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    manifest = read_table(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_shards(manifest, SHARDS).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"
    )


NEAR_COPY_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents linked by Jaccard similarity >= 0.9 over three-word shingles."""
    components = with_similarity_components(
        read_table(spark, data_dir), SimilarityConfig(words=3, threshold=0.9)
    )
    return components.select("doc_id", "n_shingles", "component_id")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication over the table's files and return the retained copy for each document."""
    stream = DedupStream(
        spark, input_path(data_dir, "documents"), scratch_path(spark, "dedup")
    ).catch_up()
    return stream.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def plan_training_mixture(docs: DataFrame) -> DataFrame:
    """Plan the production mixture: round-robin source weights 5, 2 and 1, a 150% word budget, at most two epochs."""
    return plan_mixture(docs, round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mixture."""
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    mixture_plan = plan_training_mixture(read_table(spark, data_dir))
    return mixture_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir).withColumn("held_out", _fold_id(3) == 1)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules. The source is used as the host."""
    results = apply_quality_rules(read_table(spark, data_dir))
    return results.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "n_removed_lines"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), "score", predicted
    )


def pack_for_training(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Plan production sequence packing by BPE token count, allowing any of the ``SEQUENCE_LENGTHS``."""
    return pack_documents(
        docs,
        Tokenizer(vocabulary).count(text_or_empty()),
        attention_costs(SEQUENCE_LENGTHS),
    )


def training_sequences(
    placed: DataFrame, docs: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Build the token ID sequences planned by ``pack_for_training``, padded with the end-of-text ID."""
    tokenizer = Tokenizer(vocabulary)
    return materialize_sequences(placed, docs, tokenizer.encode, tokenizer.end_of_text)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read_table(spark, data_dir))
