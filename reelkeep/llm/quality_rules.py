"""Filter documents with fixed quality rules, then reject outliers per language and source.

Implemented entirely in Spark SQL. Texts are scanned once and reduced to a few counts map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reelkeep.llm.expressions import let, text_or_empty
from reelkeep.llm.robust_covariance import (
    make_group_joiner,
    chi_square_quantile,
    add_robust_distances,
)
from reelkeep.storage.scratch import Scratch

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: Column) -> Column:
    """Return a struct of counts for ``text``, tokenized on ASCII whitespace.

    * ``n_words``, and ``word_chars``, their total length in code points;
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_digits``;
    * ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    * ``n_repeat_words``, the words covered by any 5-gram that occurs more than once.
    """

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in {
                    "n_words": size(words),
                    "word_chars": length(concat_ws("", words)),
                    "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
                    "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
                    "n_digits": regexp_count(text, lit("[0-9]")),
                    "n_lines": size(lines),
                    "n_dup_lines": size(lines) - size(array_distinct(lines)),
                    "n_repeat_words": _count_repeated_words(words),
                }.items()
            )
        )

    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def apply_quality_rules(
    docs: DataFrame, false_positive_rate: float = 1e-6, min_group_size: int = 30
) -> DataFrame:
    """Return each row's ``doc_id``, `COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``distance``.

    ``docs`` must also have ``lang`` and ``source``, where null is a valid grouping key. A document
    fails the base rules if it has fewer than ten words (including null and empty texts) or if more
    than 20% of its words are in repeated 5-grams. Its distance is then null.

    The remaining documents get a robust Mahalanobis distance within their language and source, and
    are kept unless it falls in the upper ``false_positive_rate`` tail expected for normal data.
    Sources with fewer than ``min_group_size`` such documents are pooled by language. Duplicate
    rows each count and get the same result. A group of identical documents has no outliers.
    """
    with Scratch(docs.sparkSession, "quality-rules") as scratch:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
        counts_df = scratch.save(
            docs.select(
                "doc_id",
                xxhash64(to_json(struct("lang", "source"))).alias("group"),
                xxhash64("lang").alias("pool"),
                inline(array(text_counts(text_or_empty()))),
            ).withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        )
        group_sizes_df, metrics = scratch.save_measured(
            counts_df.groupBy("group").agg(
                count_if(~col("base_failed")).alias("n_passed")
            ),
            n_groups=F.count("*"),
        )
        statistics, min_stddevs = zip(*_normalized_statistics(), strict=True)
        group_key = when(col("n_passed") >= min_group_size, col("group")).otherwise(
            col("pool")
        )
        vectors_df = scratch.save(
            make_group_joiner(counts_df, metrics["n_groups"])(group_sizes_df).select(
                "doc_id",
                *COUNT_COLUMNS,
                "base_failed",
                group_key.alias("group"),
                when(~col("base_failed"), array(*statistics)).alias("vector"),
            )
        )
        max_distance = (
            chi_square_quantile(1 - false_positive_rate, len(statistics)) ** 0.5
        )
        is_inlier = coalesce(col("distance") <= max_distance, lit(False)).alias("kept")
        distances_df = add_robust_distances(
            vectors_df, metrics["n_groups"], min_stddevs, scratch
        )
        result_df = distances_df.select(
            "doc_id", *COUNT_COLUMNS, "base_failed", is_inlier, "distance"
        )
        return scratch.keep(result_df)


def _normalized_statistics() -> list[tuple[Column, float]]:
    """Return roughly normal statistics, each with a standard deviation floor safe for any text."""

    def arcsine_transform(count_col: str, total: Column) -> Column:
        return asin(sqrt(col(count_col) / total))

    word_chars = col("word_chars")
    return [
        (log(word_chars / col("n_words")), 0.12),
        (arcsine_transform("n_symbols", col("n_symbols") + col("n_words")), 0.06),
        (arcsine_transform("n_capitals", word_chars), 0.06),
        (arcsine_transform("n_digits", word_chars), 0.1),
        (arcsine_transform("n_dup_lines", col("n_lines")), 0.12),
        (arcsine_transform("n_repeat_words", col("n_words")), 0.12),
    ]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting the n-grams so duplicates are adjacent."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(sorted_ngrams, i + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, i: least(
                lit(WINDOW_WORDS), start - get(duplicate_starts, i - 1)
            ),
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    n_distinct = size(
        array_distinct(transform(starts, lambda start: xxhash64(*get_ngram(start))))
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(n_distinct == size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
