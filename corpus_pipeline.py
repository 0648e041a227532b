"""Preprocess raw documents into token IDs for model training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from reelkeep.llm.decontamination import drop_contaminated
from reelkeep.llm.jobs import (
    load_default_piece_model,
    read_documents,
    read_training_labels,
)
from reelkeep.llm.pii.model import fit_default_span_model
from reelkeep.llm.pii.redaction import redact_personal_data
from reelkeep.llm.quality_ranker import drop_low_quality
from reelkeep.llm.simhash import drop_near_duplicates
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Null text is treated as empty."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per cluster.

    Documents with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = redact_personal_data(docs, fit_default_span_model(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, ``n_tokens`` and ``decoded`` text."""
    encoded_df = load_default_piece_model(spark).round_trip(docs)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each in the session's shared directory.

    Each intermediate table is deleted once the next is written, so only the final output remains.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus-stage") as scratch:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.save(stage(spark, docs, sf_dir))
            scratch.discard(previous_docs)
        return scratch.keep(final_stage(spark, docs, sf_dir))
