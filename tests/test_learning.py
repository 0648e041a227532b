"""Test that the models beat their baselines, avoid holdout leakage and score every record."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelkeep.plans.learning.country import impute_missing_country, learn_countries
from reelkeep.plans.learning.evaluation import is_holdout_title
from reelkeep.plans.learning.genre import learn_genres, predict_primary_genre
from reelkeep.plans.learning.matches import (
    learn_listing_matches,
    train_and_score_matches,
)
from reelkeep.plans.learning.runtime import impute_film_runtime, learn_runtimes
from reelkeep.schemas import RAW_SCHEMA, WAREHOUSE_SCHEMA
from reelkeep.sources.tables import read_table
from tests.brute_force import split_entries
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    published_title,
    raw_title,
    collect_sorted_rows,
    read_table_records,
)


def overwrite_held_out_column(df, column, value):
    return df.withColumn(column, when(is_holdout_title(), value).otherwise(col(column)))


def held_out_accuracy(predictions):
    correct = [
        label == predicted
        for _, label, is_holdout, predicted in predictions.collect()
        if is_holdout and label
    ]
    return sum(correct) / len(correct)


def get_min_label_per_id(rows, get_labels):
    labels_by_id = {}
    for row in rows:
        if row["show_id"] is not None:
            labels_by_id.setdefault(row["show_id"], []).extend(get_labels(row))
    return [
        (show_id, min(labels, default=None), show_id.endswith(("0", "5")))
        for show_id, labels in labels_by_id.items()
    ]


def assert_predicts_training_labels(result, labelled_rows):
    assert_rows_equal(result.select(result.columns[:3]), labelled_rows)
    training_labels = {
        label for _, label, is_holdout in labelled_rows if label and not is_holdout
    }
    assert {row[3] for row in result.collect()} <= training_labels


@pytest.mark.parametrize(
    ("learn", "table", "source", "margin"),
    [
        (learn_genres, "titles_published", "listed_in", 0.35),
        (learn_countries, "titles_raw", "country", 0.5),
    ],
)
def test_classifier_beats_baseline_without_label_leakage(
    spark, sample_dir, learn, table, source, margin
):
    df = read_table(spark, sample_dir, table)
    model = learn(df)
    masked_model = learn(overwrite_held_out_column(df, source, "Elsewhere"))
    assert model.metrics["accuracy"] == pytest.approx(
        held_out_accuracy(model.predictions)
    )
    assert model.metrics["accuracy"] > model.metrics["baseline_accuracy"] + margin
    columns = "show_id", model.predictions.columns[-1]
    assert collect_sorted_rows(
        masked_model.predictions, *columns
    ) == collect_sorted_rows(model.predictions, *columns)


def test_runtime_model_beats_median_baseline_without_label_leakage(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "titles_raw")
    model = learn_runtimes(raw_df)
    masked_model = learn_runtimes(
        overwrite_held_out_column(raw_df, "duration", "9 min")
    )
    assert model.metrics["mean_absolute_error"] < 0.6 * model.metrics["baseline_error"]
    columns = "show_id", "predicted_minutes"
    assert_rows_equal(
        masked_model.predictions.select(*columns),
        collect_sorted_rows(model.predictions, *columns),
    )


def test_match_model_predicts_holdout_reviews_without_label_leakage(spark, sample_dir):
    table_names = "match_reviews", "partner_titles", "titles_published"
    reviews_df, *title_dfs = (
        read_table(spark, sample_dir, name) for name in table_names
    )
    masked_df = reviews_df.withColumn(
        "is_match", when(col("listing_id") % 5 != 0, col("is_match"))
    )
    model = train_and_score_matches(reviews_df, *title_dfs)
    masked_model = train_and_score_matches(masked_df, *title_dfs)
    assert min(model.metrics.values()) > 0.9
    columns = "review_id", "match_probability"
    assert_rows_equal(
        masked_model.predictions.select(*columns),
        collect_sorted_rows(model.predictions, *columns),
    )


def test_predicts_genre_from_training_set_for_every_title(spark, data_dir):
    titles = read_table_records(data_dir, "titles_published")
    labelled_rows = get_min_label_per_id(
        titles, lambda row: split_entries(row["listed_in"])[:1]
    )
    assert_predicts_training_labels(
        predict_primary_genre(spark, data_dir), labelled_rows
    )


def test_predicts_country_from_training_set_for_every_id(spark, data_dir):
    raw_rows = read_table_records(data_dir, "titles_raw")
    labelled_rows = get_min_label_per_id(
        raw_rows, lambda row: split_entries(row["country"])[:1]
    )
    assert_predicts_training_labels(
        impute_missing_country(spark, data_dir), labelled_rows
    )


def test_predicts_finite_runtime_for_every_film(spark, data_dir):
    labels_by_duration = {f"{minutes} min": [minutes] for minutes in range(1, 1_000)}
    films = [
        row
        for row in read_table_records(data_dir, "titles_raw")
        if row["show_type"] == "Movie"
    ]
    labelled_rows = get_min_label_per_id(
        films,
        lambda row: labels_by_duration.get((row["duration"] or "").strip(" "), []),
    )
    result = impute_film_runtime(spark, data_dir)
    assert_rows_equal(result.drop("predicted_minutes"), labelled_rows)
    assert all(math.isfinite(row.predicted_minutes) for row in result.collect())


def test_scores_reviews_of_known_pairs_with_one_probability_per_pair(spark, data_dir):
    listing_ids = {
        row["listing_id"] for row in read_table_records(data_dir, "partner_titles")
    }
    show_ids = {
        row["show_id"] for row in read_table_records(data_dir, "titles_published")
    }
    expected = [
        (*review.values(), review["listing_id"] % 5 == 0)
        for review in read_table_records(data_dir, "match_reviews")
        if review["listing_id"] in listing_ids and review["show_id"] in show_ids
    ]
    result = learn_listing_matches(spark, data_dir)
    assert_rows_equal(result.drop("match_probability"), expected)
    scored_pairs = set(
        collect_sorted_rows(result, "listing_id", "show_id", "match_probability")
    )
    assert len(scored_pairs) == len({pair[:2] for pair in scored_pairs})
    assert all(0 <= probability <= 1 for *_, probability in scored_pairs)


@pytest.mark.parametrize(
    ("learn", "only_label"),
    [(learn_genres, "Drama"), (learn_countries, "Norland"), (learn_runtimes, 95)],
)
def test_predicts_label_with_one_training_row_and_null_with_none(
    spark, learn, only_label
):
    for ids, expected in ((["s1", "s5"], only_label), (["s5", "s10"], None)):
        predictions = learn(
            make_dataframe(spark, map(raw_title, ids), RAW_SCHEMA)
        ).predictions
        assert [row[-1] for row in predictions.collect()] == [expected, expected]


def test_predicts_mean_runtime_for_films_with_identical_features(spark):
    films = [raw_title("s1", duration="80 min"), raw_title("s2", duration="100 min")]
    predictions = learn_runtimes(make_dataframe(spark, films, RAW_SCHEMA)).predictions
    assert (
        collect_sorted_rows(predictions, "predicted_minutes")
        == [(pytest.approx(90, abs=0.01),)] * 2
    )


def test_genre_classifier_supports_hundreds_of_classes(spark):
    titles = [
        published_title(
            f"s{genre}x{i}", listed_in=f"Genre {genre}", description=f"a w{genre}"
        )
        for genre in range(300)
        for i in range(3)
    ]
    assert (
        learn_genres(make_dataframe(spark, titles, WAREHOUSE_SCHEMA)).metrics[
            "accuracy"
        ]
        == 1
    )


def test_runtime_model_fits_separate_effects_for_over_1000_features(spark):
    films = [
        raw_title(
            f"s{genre}x{i}",
            listed_in=f"G{genre}",
            duration=f"{60 + genre % 2 * 80} min",
        )
        for genre in range(1_200)
        for i in range(3)
    ]
    predictions = learn_runtimes(make_dataframe(spark, films, RAW_SCHEMA)).predictions
    pairs_df = predictions.select(
        "known_minutes", F.round("predicted_minutes")
    ).distinct()
    assert collect_sorted_rows(pairs_df) == [(140, 120), (60, 80)]
