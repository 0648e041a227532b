"""Record linkage between partner listings and published titles, trained on manual review labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from reelkeep.functions.text import lenient_int, match_key, split_list, words
from reelkeep.operators.skew import HotKeys
from reelkeep.plans.learning.evaluation import (
    EvaluationResult,
    evaluate,
    holdout_mean,
    get_training_rows,
)
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import Scratch


def _normalize_match_fields() -> Column:
    """Return a struct of a listing's or title's descriptive fields, normalized for comparison."""
    return struct(
        match_key("title").alias("title"),
        match_key("show_type").alias("show_type"),
        match_key("duration").alias("duration"),
        lenient_int(col("release_year").cast("string")).cast("bigint").alias("year"),
        split_list(lower("director")).alias("directors"),
        split_list(lower("cast_list")).alias("actors"),
        split_list(lower("country")).alias("countries"),
        split_list(lower("listed_in")).alias("genres"),
        array_distinct(words("description")).alias("words"),
    )


def _compute_similarities(left: Column, right: Column) -> Column:
    """Return an array of per-field similarity scores in [0, 1], using 0.5 where undefined."""

    def compute_overlap(field: str) -> Column:
        shared = array_size(array_intersect(left[field], right[field]))
        return try_divide(
            shared, least(array_size(left[field]), array_size(right[field]))
        )

    max_title_length = greatest(length(left["title"]), length(right["title"]))
    year_diff = F.abs(left["year"] - right["year"])
    scores = [
        1 - try_divide(levenshtein(left["title"], right["title"]), max_title_length),
        1 / (1 + year_diff),
        year_diff <= 1,
        *(left[field] == right[field] for field in ("title", "show_type", "duration")),
        *map(compute_overlap, ("directors", "actors", "countries", "genres", "words")),
    ]
    return array(*(coalesce(score.cast("double"), lit(0.5)) for score in scores))


def build_pair_features(
    reviews: DataFrame, listings: DataFrame, published: DataFrame
) -> DataFrame:
    """Add ``similarities`` features to the reviews, dropping any with no listing or no title."""
    pairs = reviews
    for key, records, side in (
        ("listing_id", listings, "listed"),
        ("show_id", published, "own"),
    ):
        normalized = records.select(key, _normalize_match_fields().alias(side))
        pairs = HotKeys.find(reviews, [key]).join(pairs, normalized)
    similarities = _compute_similarities(col("listed"), col("own"))
    return pairs.select(*reviews.columns, similarities.alias("similarities"))


def _fit_match_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``similarities`` and return a match probability expression.

    Returns a constant if the labels are all the same (that label) or there are none (0.5).
    """
    label = col("is_match").cast("double")
    (match_rate,) = train_df.agg(avg(label)).collect()[0]
    if match_rate in (None, 0, 1):
        return lit(0.5 if match_rate is None else match_rate)
    features = array_to_vector(col("similarities"))
    examples = train_df.select(label.alias("label"), features.alias("features"))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = sum(
        (weight * col("similarities")[i] for i, weight in weights), model.intercept
    )
    return 1 / (1 + exp(-log_odds))


def train_and_score_matches(
    reviews: DataFrame, listings: DataFrame, published: DataFrame
) -> EvaluationResult:
    """Train the match model and score each review, holding out every fifth listing's labels."""
    label = col("is_match")
    is_predicted_match = col("match_probability") >= 0.5
    with Scratch(reviews.sparkSession, "matches") as scratch:
        pair_features = scratch.save(build_pair_features(reviews, listings, published))
        pairs = pair_features.withColumn("is_holdout", col("listing_id") % 5 == 0)
        probability = _fit_match_probability(get_training_rows(pairs, "is_match"))
        return evaluate(
            "match_probability",
            pairs.withColumn("match_probability", probability).drop("similarities"),
            accuracy=holdout_mean(is_predicted_match == label),
            precision=holdout_mean(when(is_predicted_match, label)),
            recall=holdout_mean(when(label, is_predicted_match)),
        )


def learn_listing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reviewed listing-title pair, including unlabelled pairs."""
    tables = ("match_reviews", "partner_titles", "titles_published")
    return train_and_score_matches(
        *(read_table(spark, data_dir, name) for name in tables)
    ).predictions
