"""Tests for benchmark leak detection, checked against a reference edit-distance implementation."""

import random

from hypothesis import given
from hypothesis import strategies as st

from reelkeep.llm.alignment import find_best_match_end
from reelkeep.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from reelkeep.llm.jobs import benchmark_leaks
from reelkeep.sources.tables import create_literal_df, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    reference_edit_distance,
    generate_prose,
    read_document_texts,
)

QUESTION = "Which river flows through the old capital before it reaches the sea?"


def items(spark, texts):
    return create_literal_df(spark, enumerate(texts), "item_id long, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_edit_distance(pattern, text)


def test_finds_all_leaks_within_edit_threshold_regardless_of_block_size(spark):
    rng = random.Random(0)
    benchmark_items = [rng.choices("abcd", k=rng.randint(5, 16)) for _ in range(12)]
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(120)]
    expected = [
        sorted(
            (edits, item_id)
            for item_id, item in enumerate(benchmark_items)
            if (edits := reference_edit_distance(item, text)[0]) <= len(item) // 4
        )
        for text in texts
    ]
    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = items(spark, map(" ".join, benchmark_items))
    for rule in (LeakRule(), LeakRule(block_characters=100)):
        rows = collect_sorted(find_leaks(docs_df, benchmark_df, rule))
        assert [
            [(leak.edits, leak.item_id) for leak in row.leaks] for row in rows
        ] == expected
        clean_rows = collect_sorted(drop_contaminated(docs_df, benchmark_df, rule))
        assert clean_rows == [
            row for row, leaks in zip(collect_sorted(docs_df), expected) if not leaks
        ]


def test_leak_spans_handle_case_punctuation_edits_and_long_texts(spark):
    edited = "WHICH big river—flows through the old capital, before reaches the sea"
    texts = [f"😀 Quiz: {edited}!", generate_prose(0, 50_000) + " " + QUESTION]
    texts.append("問：この川はどこへ流れますか。")
    benchmark_df = items(spark, [QUESTION, "この川はどこへ流れますか"])
    leaks_per_doc = [
        row.leaks
        for row in collect_sorted(find_leaks(documents(spark, texts), benchmark_df))
    ]
    assert [
        (leak.edits, text[leak.start : leak.end])
        for text, (leak,) in zip(texts, leaks_per_doc)
    ] == [
        (2, edited),
        (0, QUESTION[:-1]),
        (0, "この川はどこへ流れますか"),
    ]


def test_no_matches_for_edge_cases_short_items_or_items_split_across_documents(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, QUESTION[:33], QUESTION[33:]]
    ).coalesce(1)
    benchmark_df = items(spark, [None, "", "x", "two words", QUESTION])
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == collect_sorted(
        docs_df
    )


def test_duplicate_documents_and_items_are_reported_once(spark):
    docs_df = create_literal_df(
        spark, [(1, QUESTION)] * 2 + [(None, None)], "doc_id long, text string"
    )
    benchmark_df = items(spark, [QUESTION])
    rows = collect_sorted(find_leaks(docs_df, benchmark_df.union(benchmark_df)))
    assert [(row.doc_id, len(row.leaks)) for row in rows] == [(1, 1), (None, 0)]


def test_job_flags_all_exact_matches_and_few_other_documents(spark, corpus_dir):
    benchmark_rows = read_table(spark, corpus_dir, "benchmark").collect()
    benchmark_items = [
        row.text.replace("\n", " ") for row in benchmark_rows if row.text
    ]
    texts = [text.replace("\n", " ") for text in read_document_texts(corpus_dir)]
    exact_matches = [any(item in text for item in benchmark_items) for text in texts]
    flags = [
        row.contaminated for row in collect_sorted(benchmark_leaks(spark, corpus_dir))
    ]
    assert all(
        flag for flag, has_match in zip(flags, exact_matches, strict=True) if has_match
    )
    assert sum(flags) <= 1.2 * sum(exact_matches)
