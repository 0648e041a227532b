"""Find license names and notices in documents by diagonal voting.

Every word n-gram of a text is hashed and joined to the template n-grams. Each hit votes for a
diagonal: its position in the text minus its position in the template. An exact copy votes for a
single diagonal. Inserted or deleted words shift votes to nearby diagonals, so these are merged into
bands. The words along each band are then aligned with the template by edit distance, which
verifies the span and finds its boundaries.

Texts are read once. Only hits are shuffled, with a small window of words for each diagonal.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    lag,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelkeep.llm.alignment import find_best_match_end, find_best_match_start
from reelkeep.llm.batches import broadcast_worker_singleton
from reelkeep.llm.expressions import text_or_empty
from reelkeep.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from reelkeep.sources.tables import create_literal_df

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NAME_GRAM, _NOTICE_GRAM = 2, 4
_MAX_TEMPLATE_WORDS = 1_000_000
_ALIGNMENT_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]
)


class _CompiledTemplate(NamedTuple):
    template: int
    label: str
    wording: list[str]
    gram_words: int
    budget: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_words`` and the sorted ``spans`` that match a template.

    A span has a zero-based ``first_word`` and ``last_word``, a ``template`` index, a ``label`` and
    a ``score`` of 1 - word edits / template words. Names require a score of 1. Notices require
    ``min_score``, wherever the edits occur, and four consecutive unchanged words. Words are runs
    of digits, letters and non-ASCII characters, with A to Z lowercased.

    Null and empty texts have no words or spans. Rows with the same ``doc_id``, including null,
    count as one document. Templates are broadcast, and rejected if they total over a million words.
    """
    spark = docs.sparkSession
    compiled = _compile_templates(templates, min_score)
    templates_df = create_literal_df(
        spark,
        compiled,
        "template int, label string, wording array<string>, gram_words int, budget int",
    ).withColumn("length", size("wording"))
    bands_df = _merge_adjacent_diagonals(
        _count_diagonal_hits(docs, templates_df).repartition("doc_id")
    )
    return (
        bands_df.withColumn("aligned", _align(spark, compiled))
        .join(
            broadcast(templates_df.select("template", "label", "length")),
            "template",
            "left",
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            sort_array(collect_list(_verified_span())).alias("spans"),
        )
    )


def _compile_templates(
    templates: Sequence[LicenseTemplate], min_score: float
) -> list[_CompiledTemplate]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    compiled, n_words = [], 0
    for index, template in enumerate(templates):
        words = re.findall(_WORD_PATTERN, template.text.translate(lowercase_table))
        ngram_size = _NAME_GRAM if template.is_name else _NOTICE_GRAM
        if len(words) < ngram_size:
            raise ValueError(
                f"the template {template.text!r} needs at least {ngram_size} words"
            )
        if (n_words := n_words + len(words)) > _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"scan for at most {_MAX_TEMPLATE_WORDS} template words at a time"
            )
        max_edits = (
            0 if template.is_name else int(round(len(words) * (1 - min_score), 9))
        )
        compiled.append(
            _CompiledTemplate(index, template.label, words, ngram_size, max_edits)
        )
    return compiled


def _ngram_hash(words_col: str, start_col: str, n: int) -> Column:
    return xxhash64(lit(n), *(get(words_col, col(start_col) + i) for i in range(n)))


def _window_start() -> Column:
    """Return the earliest start word of a span with a hit on ``diagonal``, given its ``budget``."""
    return greatest(col("diagonal") - col("budget"), lit(0))


def _count_diagonal_hits(docs: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Count hits per document, template and diagonal, keeping at least one row per document."""
    offsets = explode(sequence(lit(0), size("wording") - col("gram_words")))
    template_ngrams_df = templates_df.withColumn("offset", offsets).select(
        when(
            col("gram_words") == _NAME_GRAM,
            _ngram_hash("wording", "offset", _NAME_GRAM),
        )
        .otherwise(_ngram_hash("wording", "offset", _NOTICE_GRAM))
        .alias("gram"),
        "template",
        "offset",
        "gram_words",
        "budget",
        "length",
        get("wording", col("offset") - 1).alias("word_before"),
    )
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    positions = sequence(lit(0), greatest(size("words") - _NAME_GRAM, lit(0)))
    ngrams = array(
        *(_ngram_hash("words", "place", n) for n in (_NAME_GRAM, _NOTICE_GRAM))
    )
    position = col("place")
    window_end = col("diagonal") + col("length") + col("budget")
    window = F.slice("words", _window_start() + 1, window_end - _window_start())
    # Attach the window only to a run's first hit, so cost is linear in match length, not quadratic.
    continues_run = get("words", position - 1) == col("word_before")
    hits_df = (
        docs.select(
            "doc_id",
            regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("place", explode(positions))
        .withColumn("gram", explode(ngrams))
        .join(broadcast(template_ngrams_df), "gram", "left")
        .where(col("template").isNotNull() | (position == 0))
        .withColumns({"n_words": size("words"), "diagonal": position - col("offset")})
        .withColumn("window", when(continues_run, None).otherwise(window))
    )
    return hits_df.groupBy("doc_id", "template", "budget", "diagonal").agg(
        F.max("n_words").alias("n_words"),
        count("template").alias("votes"),
        # Minimum votes for a match: each edit invalidates at most n of the n-grams.
        F.max(col("length") + 1 - (col("budget") + 1) * col("gram_words")).alias(
            "quorum"
        ),
        F.min("window").alias("window"),
    )


def _merge_adjacent_diagonals(diagonals_df: DataFrame) -> DataFrame:
    """Merge consecutive diagonals at most ``budget`` apart into bands.

    Each band keeps the diagonal with the most votes. Its ``window`` is null if the band has too
    few votes.
    """
    window_spec = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window_spec)
    return (
        diagonals_df.withColumn("opens_band", gap > col("budget"))
        .withColumn("band", count_if("opens_band").over(window_spec))
        .groupBy("doc_id", "template", "budget", "band")
        .agg(
            F.max("n_words").alias("n_words"),
            (F.sum("votes") >= F.max("quorum")).alias("elected"),
            F.max(struct("votes", "diagonal", "window")).alias("lead"),
        )
        .withColumn("diagonal", col("lead.diagonal"))
        .withColumn("window", when(col("elected"), col("lead.window")))
    )


def _align(spark: SparkSession, templates: Sequence[_CompiledTemplate]) -> Column:
    """Return the best match of ``template`` in ``window``, or null if over the edit budget."""
    get_templates = broadcast_worker_singleton(
        spark, list, [(t.wording, t.budget) for t in templates]
    )

    def align_window(
        template: pa.Scalar, window: pa.Scalar
    ) -> tuple[int, int, int] | None:
        if not window.is_valid:
            return None
        pattern, max_edits = get_templates()[template.as_py()]
        words = window.as_py()
        edits, end = find_best_match_end(pattern, words)
        return (
            (find_best_match_start(pattern, words, end), end, edits)
            if edits <= max_edits
            else None
        )

    @arrow_udf(from_arrow_type(_ALIGNMENT_TYPE))
    def align_udf(template_ids: pa.Array, windows: pa.Array) -> pa.Array:
        return pa.array(list(map(align_window, template_ids, windows)), _ALIGNMENT_TYPE)

    return align_udf("template", "window")


def _verified_span() -> Column:
    """Return a band's span, or null if it is unmatched or drifts too far from the band's diagonal.

    Without the drift check, a spurious hit would report the span of a neighboring band.
    """
    start, end = (_window_start() + col("aligned")[field] for field in ("start", "end"))
    diagonal = col("diagonal")
    length = col("length")
    drift = greatest(F.abs(start - diagonal), F.abs(end - length - diagonal))
    span = struct(
        start.alias("first_word"),
        (end - 1).alias("last_word"),
        "template",
        "label",
        (1 - col("aligned.edits") / length).alias("score"),
    )
    return when(drift <= col("budget"), span)
