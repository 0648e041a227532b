"""Tests for quality rules: exact text counts, robust covariance estimates and filter verdicts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelkeep.llm.jobs import quality_rule_verdicts
from reelkeep.llm.quality_rules import apply_quality_rules, text_counts
from reelkeep.llm.robust_covariance import MAX_BROADCAST_GROUPS, add_robust_distances
from reelkeep.sources.tables import create_literal_df, read_table
from reelkeep.storage.scratch import Scratch
from tests.llm.corpus import (
    assert_matches_sql,
    collect_sorted,
    generate_prose,
    with_conflicting_columns,
)


def test_text_counts_match_hand_computed_values(spark):
    text = "a b c d e #1\n\n \nX a b c d e\na b c d e #1\né😀 <b>"
    counts = spark.range(1).select(text_counts(lit(text))).first()[0]
    assert counts.asDict() == {
        "n_words": 20,
        "word_chars": 25,
        "n_symbols": 4,
        "n_capitals": 1,
        "n_digits": 2,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 17,
    }


def test_job_matches_sql_counts_and_keeps_high_quality_documents(spark, corpus_dir):
    verdicts = quality_rule_verdicts(spark, corpus_dir)
    assert_matches_sql(verdicts, "quality_base_counts", corpus_dir)
    assert verdicts.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    high_quality_df = verdicts.join(
        read_table(spark, corpus_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert (
        high_quality_df.filter("NOT base_failed AND NOT kept").count()
        <= 0.02 * high_quality_df.count()
    )


@pytest.mark.parametrize("n_groups", [2, MAX_BROADCAST_GROUPS + 1])
def test_robust_distances_resist_masking_with_20_percent_outliers(spark, n_groups):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 1_600)
    outliers = rng.normal([2, -2], 0.1, (400, 2))
    groups = {0: np.vstack([inliers, outliers]), 1: inliers * 10 + 50}
    rows = [
        (i, g, v)
        for g, vectors in groups.items()
        for i, v in enumerate(vectors.tolist())
    ]
    vectors_df = create_literal_df(
        spark, rows, "at long, group long, vector array<double>"
    )
    with Scratch(spark, "test") as scratch:
        scored = collect_sorted(
            add_robust_distances(vectors_df, n_groups, [0.01, 0.01], scratch)
        )
    contaminated_distances, clean_distances = (
        np.array([r.distance for r in scored if r.group == g]) for g in groups
    )
    assert contaminated_distances[1_600:].min() > contaminated_distances[:1_600].max()
    expected_distances = np.sqrt(
        np.einsum("ij,jk,ik->i", inliers, np.linalg.inv(covariance), inliers)
    )
    assert np.median(np.abs(clean_distances - expected_distances)) < 0.1


def test_outliers_are_detected_per_source(spark):
    def generate_markup(seed):
        return generate_prose(seed).replace(" ", "<> ")

    rows = [(i, generate_prose(i), "en", None) for i in range(40)]
    rows += [(i, generate_markup(i), "en", "code") for i in range(40, 80)]
    rows += [
        (80, generate_markup(80), "en", None),
        (81, generate_prose(81).upper(), "en", None),
    ]
    rows += [(82, None, None, None), (None, generate_prose(83), None, "tiny")]
    rows += [(84, generate_prose(84), "fr", "copies")] * 35
    docs = with_conflicting_columns(
        create_literal_df(
            spark, rows, "doc_id long, text string, lang string, source string"
        )
    )
    verdicts = collect_sorted(apply_quality_rules(docs))
    assert len(verdicts) == len(rows)
    assert [row.doc_id for row in verdicts if not row.kept] == [80, 81, 82]
