"""Tests for detecting license names and notices."""

import random

import pytest

from reelkeep.llm.jobs import license_labels
from reelkeep.llm.license_templates import NOTICES, LicenseTemplate
from reelkeep.llm.licenses import scan_licenses
from reelkeep.sources.tables import create_literal_df
from tests.llm.corpus import (
    assert_matches_sql,
    collect_sorted,
    documents,
    reference_edit_distance,
    generate_prose,
)

# A synthetic notice of twenty distinct words.
WORDS = [f"w{i}" for i in range(20)]
TEMPLATES = [LicenseTemplate("own", " ".join(WORDS))]


def scan_spans(spark, word_lists):
    scanned_df = scan_licenses(documents(spark, map(" ".join, word_lists)), TEMPLATES)
    return [
        [(s.first_word, s.last_word, s.score) for s in row.spans]
        for row in collect_sorted(scanned_df)
    ]


def test_job_detects_all_license_family_names(spark, corpus_dir):
    labelled_df = license_labels(spark, corpus_dir)
    assert_matches_sql(labelled_df, "license_family_names", corpus_dir)
    for row in labelled_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_merges_nearby_alignment_diagonals_but_not_distant_ones(spark):
    with_insertions = ["x", *WORDS[:8], "new", "words", *WORDS[8:]]
    with_deletion = [*WORDS[:8], *WORDS[9:]]
    assert scan_spans(spark, [with_insertions, with_deletion, WORDS * 2]) == [
        [(1, 22, 0.9)],
        [(0, 18, 0.95)],
        [(0, 19, 1.0), (20, 39, 1.0)],
    ]


def test_edits_near_span_boundaries_have_no_extra_penalty(spark):
    with_substitutions = ["x" if i in (3, 16) else word for i, word in enumerate(WORDS)]
    assert scan_spans(
        spark, [with_substitutions, ["y", *with_substitutions, "y"], WORDS[2:-1]]
    ) == [
        [(0, 19, 0.9)],
        [(1, 20, 0.9)],
        [(0, 16, 0.85)],
    ]


def test_scores_match_reference_edit_distance(spark):
    rng = random.Random(0)
    texts, expected = [], []
    for _ in range(300):
        words = list(WORDS)
        for _ in range(rng.randint(0, 12)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["x"], ["x", words[pos]]])
        texts.append(["y"] * rng.randint(0, 9) + words + ["y"] * rng.randint(0, 9))
        has_shared_ngram = any(
            reference_edit_distance(WORDS[i : i + 4], words)[0] == 0 for i in range(17)
        )
        edits, _ = reference_edit_distance(WORDS, texts[-1])
        expected.append([1 - edits / 20] if has_shared_ngram and edits <= 6 else [])
    assert [
        [score for *_, score in spans] for spans in scan_spans(spark, texts)
    ] == expected


def test_notice_with_repeated_phrase_is_reported_once(spark):
    notice = " ".join([*WORDS[:8], *WORDS[:4], *WORDS[12:]])
    (row,) = scan_licenses(
        documents(spark, [f"y {notice} y"]), [LicenseTemplate("own", notice)]
    ).collect()
    assert [(span.first_word, span.last_word, span.score) for span in row.spans] == [
        (1, 20, 1.0)
    ]


def test_supports_full_license_text_as_template(spark):
    words = [f"w{i}" for i in range(5_000)]
    docs_df = documents(spark, [" ".join(["y", *words[:2_000], *words[2_050:]])])
    (row,) = scan_licenses(docs_df, [LicenseTemplate("own", " ".join(words))]).collect()
    assert [(s.first_word, s.last_word, s.score) for s in row.spans] == [
        (1, 4_950, 0.99)
    ]


def test_ngram_matches_alone_do_not_produce_a_span(spark):
    middle_replaced = [*WORDS[:6], *["x"] * 8, *WORDS[14:]]
    assert scan_spans(
        spark, [middle_replaced, WORDS[:10], WORDS[10:] + WORDS[:10]]
    ) == [[], [], []]


def test_detects_notices_in_comments_at_end_of_long_texts(spark):
    texts = [
        generate_prose(0, 9_000) + "\n * " + n.text.upper().replace(", ", ",\n * ")
        for n in NOTICES
    ]
    rows = collect_sorted(scan_licenses(documents(spark, texts), NOTICES))
    assert [[(s.label, s.score) for s in row.spans] for row in rows] == [
        [(notice.label, 1.0)] for notice in NOTICES
    ]


def test_deduplicates_rows_including_null_ids(spark):
    rows = [(1, "MIT License"), (None, "cc by")] * 2
    docs_df = create_literal_df(spark, rows, "doc_id long, text string")
    actual = [
        (row.doc_id, row.n_words, len(row.spans))
        for row in collect_sorted(scan_licenses(docs_df))
    ]
    assert actual == [(1, 2, 1), (None, 2, 1)]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("x", "GPL", is_name=True)])
