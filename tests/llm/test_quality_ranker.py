"""Tests for the pairwise quality ranker, using held-out labels and synthetic noisy text."""

import numpy as np

from reelkeep.llm.jobs import quality_scores
from reelkeep.llm.quality_ranker import Ranker, drop_low_quality, score_quality
from reelkeep.sources.tables import create_literal_df, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_prose,
    read_document_texts,
    write_tables,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(seed, n_noisy_words):
    return generate_prose(seed).replace(" ", "### ", n_noisy_words)


def make_labeled_documents(spark):
    docs = documents(spark, (generate_noisy_text(i, i % 2 * 100) for i in range(200)))
    return docs, create_literal_df(
        spark, [(i, 1 - i % 2) for i in range(60)], LABEL_SCHEMA
    )


def test_every_document_is_scored_and_classified_by_threshold(spark, corpus_dir):
    scored = collect_sorted(quality_scores(spark, corpus_dir))
    assert [row.doc_id for row in scored] == list(
        range(len(read_document_texts(corpus_dir)))
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    scored = collect_sorted(quality_scores(spark, sample_dir))
    labels = read_table(spark, sample_dir, "labels").collect()
    held_out_labels = [row for row in labels if scored[row.doc_id].held_out]
    assert (
        np.mean(
            [scored[row.doc_id].predicted == row.quality for row in held_out_labels]
        )
        >= 0.93
    )
    flipped_labels_dir = write_tables(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(read_document_texts(sample_dir))
        ],
        labels=[
            (doc_id, quality ^ scored[doc_id].held_out, toxic)
            for doc_id, quality, toxic in labels
        ],
    )
    assert collect_sorted(quality_scores(spark, flipped_labels_dir)) == scored


def test_training_on_adjacent_grade_pairs_ranks_all_grades(spark):
    docs = documents(spark, (generate_noisy_text(i, i % 4 * 25) for i in range(200)))
    pairs = [(i, i + 1) for i in range(100) if i % 4 < 3] + [(None, 1), (0, 999)]
    ranker = Ranker.fit(
        docs, create_literal_df(spark, pairs, "better_id long, worse_id long")
    )
    held_out_rows = collect_sorted(docs.select("doc_id", ranker.strength("text")))[100:]
    by_grade = np.array([strength for _, strength in held_out_rows]).reshape(-1, 4)
    assert (np.diff(by_grade.mean(axis=0)) < 0).all() and (
        by_grade[:, 0] > by_grade[:, 2]
    ).all()


def test_reject_share_rejects_lowest_ranked_documents(spark):
    scored = (
        score_quality(*make_labeled_documents(spark), reject_share=0.25)
        .orderBy("strength")
        .collect()
    )
    accepted_flags = [row.accepted for row in scored]
    assert (
        accepted_flags == sorted(accepted_flags)
        and 45 <= accepted_flags.count(False) <= 50
    )


def test_filter_preserves_high_quality_rows_including_duplicates(spark):
    docs, labels = make_labeled_documents(spark)
    duplicated_df = docs.union(docs)
    assert collect_sorted(drop_low_quality(duplicated_df, labels)) == collect_sorted(
        duplicated_df.filter("doc_id % 2 = 0")
    )


def test_accepts_all_documents_when_a_label_class_is_missing(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    for rows in ([], [(0, 0), (1, 0), (None, 1), (2, None)], [(0, 1)]):
        assert collect_sorted(
            drop_low_quality(docs, create_literal_df(spark, rows, LABEL_SCHEMA))
        ) == collect_sorted(docs)
