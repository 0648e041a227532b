"""Keyword search over titles and descriptions, ranked by BM25."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    row_number,
    size,
    struct,
)

from reelkeep.functions.text import words
from reelkeep.operators.measure import observe_metrics
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.scratch import materialize, self_contained

SAVED_SEARCHES = ("heist detective city", "haunted winter house", "lost colony signal")

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_K1 = 1.2
_B = 0.75


@self_contained
def search(
    published: DataFrame, searches: Sequence[str], places: int = 20
) -> DataFrame:
    """Return the top ``places`` titles for each query, ranked by BM25.

    A single scan stores counts for the titles that contain a query term and collects corpus
    statistics as observed metrics. No full inverted index is built or shuffled.
    """
    queries = create_literal_df(published.sparkSession, zip(searches), "text string")
    terms_by_query = dict(
        queries.select("text", array_distinct(words("text"))).collect()
    )
    terms = sorted(
        {term for query_terms in terms_by_query.values() for term in query_terms}
    )
    hits, stats = _count_terms(published, terms)

    def score_term(term: str) -> Column:
        term_index = terms.index(term)
        doc_freq = stats["n_with_term"][term_index]
        term_freq = col("frequencies")[term_index]
        idf = math.log1p((stats["n_titles"] - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = _K1 * (1 - _B + _B * col("n_words") / stats["mean_words"])
        return idf * (_K1 + 1) * term_freq / (term_freq + length_norm)

    scores = (
        struct(
            lit(query).alias("search_text"),
            sum(map(score_term, query_terms), lit(0.0)).alias("score"),
        )
        for query, query_terms in terms_by_query.items()
    )
    rank_window = Window.partitionBy("search_text").orderBy(
        F.round("score", 9).desc(), "show_id"
    )
    return (
        hits.select("show_id", inline(array(*scores)))
        .filter(col("score") > 0)
        .select(
            "search_text",
            row_number().over(rank_window).alias("place"),
            "show_id",
            "score",
        )
        .filter(col("place") <= places)
    )


def _count_terms(published: DataFrame, terms: Sequence[str]) -> tuple[DataFrame, dict]:
    """Return word counts and term frequencies for titles matching any term, plus corpus stats."""
    term_freqs = [size("words") - size(array_remove("words", term)) for term in terms]
    doc_freqs = [count_if(col("frequencies")[index] > 0) for index in range(len(terms))]
    term_counts, observation = observe_metrics(
        published.withColumn(
            "words", words(concat_ws(" ", "title", "description"))
        ).select(
            "show_id",
            size("words").alias("n_words"),
            array(*term_freqs).cast("array<int>").alias("frequencies"),
        ),
        n_titles=count("*"),
        mean_words=avg("n_words"),
        n_with_term=array(*doc_freqs),
    )
    hits = materialize(term_counts.filter(array_max("frequencies") > 0), "search_hits")
    return hits, observation.get


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 catalogue matches for each saved search."""
    return search(read_table(spark, data_dir, "titles_published"), SAVED_SEARCHES)
