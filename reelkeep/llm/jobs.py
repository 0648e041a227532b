"""Ready-made jobs that apply each corpus operator to a whole table and report on every row.

Each job takes a Spark session and a directory with the tables ``documents``, ``benchmark``,
``labels`` and ``pages``. Tokenizer files are read from the directory set in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from reelkeep.llm.capture_index import CaptureIndex
from reelkeep.llm.decontamination import find_leaks
from reelkeep.llm.license_templates import FAMILY_NAMES
from reelkeep.llm.licenses import scan_licenses
from reelkeep.llm.piece_encoding import PieceModel
from reelkeep.llm.pii.model import fit_default_span_model
from reelkeep.llm.pii.redaction import find_personal_data
from reelkeep.llm.quality_ranker import ACCEPTANCE_THRESHOLD, score_quality
from reelkeep.llm.quality_rules import apply_quality_rules
from reelkeep.llm.sharding import assign_shards
from reelkeep.llm.simhash import find_near_duplicate_groups
from reelkeep.llm.token_counts import count_tokens
from reelkeep.llm.warc import read_records, write_archives
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import Scratch

CONTEXT_TOKENS = 512
N_SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single file since it may have only one row group."""
    docs = read_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) > 1:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def load_default_piece_model(spark: SparkSession) -> PieceModel:
    """Load the 32,000-piece SentencePiece model used to encode the corpus."""
    return PieceModel(spark, get_tokenizer_path("piece_bpe_32k.model"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and locate its closest match."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    best_match = get("leaks", 0)
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        best_match["edits"].alias("word_edits"),
        best_match["start"].alias("span_start"),
        best_match["end"].alias("span_end"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir)).drop(
        "leads"
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fixed quality rules and outlier checks by language and source to each document."""
    return apply_quality_rules(read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only the names of the four main
    license families. ``score`` is the best match score, or 0 if nothing matches.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(FAMILY_NAMES))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).cast("long").alias("first_word"),
        array_max(base_spans["first_word"]).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those too long for one context window."""
    docs = read_documents(spark, data_dir)
    counts_df = count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json"))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up each by URL and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    scratch_dir = Scratch(spark, "crawl").folder()
    index = CaptureIndex.build(
        write_archives(pages, f"{scratch_dir}/archives"), f"{scratch_dir}/index"
    )
    return read_records(index.lookup(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those marked ``proven``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_verified(kind: str) -> Column:
        return size(F.filter(verified_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    verified_spans = F.filter("spans", lambda span: span["proven"])
    docs = read_documents(spark, data_dir)
    return find_personal_data(docs, fit_default_span_model(spark)).select(
        "doc_id",
        *(
            count_verified(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(verified_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded_df = load_default_piece_model(spark).round_trip(docs)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training labels."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, read_training_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, keeping identical texts together.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every
    shard boundary.
    """
    return assign_shards(read_documents(spark, data_dir), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
