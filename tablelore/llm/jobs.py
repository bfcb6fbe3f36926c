"""Jobs that run the corpus operators with production settings on the tables in a directory.

The directory holds ``documents`` (doc_id, text, source) and, for jobs that need them, ``labels``
(doc_id, quality, toxic) and ``benchmark`` (item_id, text). Each job reports on every document.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.functions.text import or_empty
from tablelore.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    secret_scan,
    sharding,
)
from tablelore.llm.linear_model import LinearModel, with_scores
from tablelore.llm.personal_examples import generate_training_examples
from tablelore.llm.personal_formats import STRICT_KINDS
from tablelore.llm.quality_classifier import train_quality_model
from tablelore.llm.rows import word_count
from tablelore.llm.toxicity import train_toxicity_model
from tablelore.sources.tables import Tables

NUM_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["documents"]


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added.

    ``size`` is the text's UTF-8 length plus 16 bytes of record overhead. The sharding strategy
    (``law``) is 'key': the shard depends only on the id and the shard count. Null text is treated
    as empty, so its checksum is 0.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return sharding.assign_shards(docs, sharding.build_shard_tree(shards)).select(
        "doc_id",
        (F.octet_length(or_empty("text")).cast("long") + 16).alias("size"),
        F.crc32(or_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", sharding.build_shard_tree(shards + 1)).alias(
            "grown_shard"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's basic counts and the verdict of the quality rules."""
    signals = quality_rules.with_quality_signals(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return quality_rules.classify_quality(signals.drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus.

    Sources are weighted 5, 2, 1, 5, ... in name order and are repeated at most three times.
    """
    docs = _read_documents(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    mix_plan = mixing.plan_mix(doc_sizes, SOURCE_WEIGHTS, size=F.col("size"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents (5-word shingles, similarity of at least 0.75)."""
    docs = _read_documents(spark, data_dir)
    grouped = near_duplicates.near_duplicate_groups(docs)
    return grouped.select("doc_id", "n_shingles", "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a similarity of at least 0.75 to an earlier line's."""
    cleaned = line_dedup.drop_similar_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    removed_count = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", removed_count, "removed_lines", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    benchmark = Tables(spark, data_dir)["benchmark"]
    return decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def _build_span_report(detections: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Report counts and a digest of rule-based spans, plus all spans as ``kind:start:end,...``."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    rule_spans = F.filter("spans", lambda span: span["score"].isNull())
    return detections.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in rule_kinds],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data. The model learns from invented examples."""
    docs = _read_documents(spark, data_dir)
    model = personal_data.train_span_model(generate_training_examples(docs))
    return _build_span_report(
        personal_data.find_personal_data(docs, model), STRICT_KINDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credential spans in each document. The model learns identifiers from corpus words."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_tokens(docs)
    )
    return _build_span_report(
        secret_scan.find_secrets(docs, model), secret_scan.RULE_KINDS
    )


def _build_score_report(
    spark: SparkSession,
    data_dir: str,
    train: Callable[[DataFrame, DataFrame], LinearModel],
    threshold: float,
) -> DataFrame:
    """Score all documents with a model trained without the labels of the 20% ``held_out`` split."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, Tables(spark, data_dir)["labels"].filter(~held_out))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic; ``predicted`` uses a 0.5 threshold."""
    return _build_score_report(spark, data_dir, train_toxicity_model, threshold=0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality; ``predicted`` uses a 0.3 threshold."""
    return _build_score_report(spark, data_dir, train_quality_model, threshold=0.3)
