"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit, nullif

from reelkeep.llm.jobs import personal_data_spans
from reelkeep.llm.pii.examples import generate_synthetic_examples
from reelkeep.llm.pii.model import fit_default_span_model, fit_span_model
from reelkeep.llm.pii.redaction import find_personal_data, redact_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_document_texts,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_default_span_model(spark)


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(t // 10 + t % 10 for t in luhn_terms) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in collect_sorted(redact_personal_data(documents(spark, texts), model))
    ]


def test_proven_spans_match_regex_reference_on_random_text(spark, model):
    rng = random.Random(0)
    fragments = [*"@@...+-_ ()aé😀\n", "1", "25", "300", "a.b", "1.1"]
    fragments += ["4111111111111111", "+44 20 7946"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3_000)
    ]
    rows = collect_sorted(find_personal_data(documents(spark, texts), model))
    assert [
        [(s.kind, s.start, s.end) for s in row.spans if s.proven] for row in rows
    ] == [reference_spans(text) for text in texts]


def test_job_reports_proven_spans(spark, corpus_dir):
    rows = collect_sorted(personal_data_spans(spark, corpus_dir))
    for row, text in zip(rows, read_document_texts(corpus_dir), strict=True):
        spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("secret")
        ] == spans
        assert row.spans.count("secret") == len(
            re.findall('(?i)token = "[0-9a-f]{40}', text)
        )


def test_context_distinguishes_pii_from_false_positives(spark, model):
    key = "9f3a1c7be2d84f60a5b19c3e7d2f8a416b0c5d9e"
    redactions = {
        "Please call 2025550143 today.": "Please call <PHONE> today.",
        "We are on (202) 555-0143.": "We are on <PHONE>.",
        "My card is 4111 1111 1111 1112, thanks": "My card is <CARD>, thanks",
        f'api_token = "{key}"': 'api_token = "<SECRET>"',
        "The SSN 078051120 was used": "The SSN <NATIONAL_ID> was used",
        "ask jane.doe [at] example [dot] org now": "ask <EMAIL> now",
        "from 2001:db8::8a2e:370:7334 again": "from <IP> again",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to <IBAN> soon",
    }
    unchanged = [
        "Your order 2025550143 has left.",
        "The figure 4111111111111112 means nothing.",
        f"Fixed in commit {key} yesterday.",
        "Open 2024-03-15 from 09:30:00, in 1990-2010, for $1 250 000.",
        "See https://example.org/news/2021/some-long-article-name and std::vector.",
    ]
    assert redact_texts(spark, model, [*redactions, *unchanged]) == [
        *redactions.values(),
        *unchanged,
    ]


def test_high_recall_and_few_false_positives_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 12_000).subtract(
        generate_synthetic_examples(spark, 9_000)
    )
    docs = held_out_df.select(col("spans").alias("doc_id"), "text")
    true_positives = false_positives = n_expected = 0
    for labeled_spans, detected_spans in find_personal_data(docs, model).collect():
        expected = set(map(tuple, labeled_spans))
        true_positives += len(
            expected & {(s.kind, s.start, s.end) for s in detected_spans}
        )
        false_positives += len(
            {(s.kind, s.start, s.end) for s in detected_spans if not s.proven}
            - expected
        )
        n_expected += len(expected)
    assert true_positives >= 0.95 * n_expected and false_positives <= 0.03 * n_expected


def test_overlapping_spans_are_merged_when_redacted(spark, model):
    texts = ["😀 1.2.3.4@5.6.7.8.org é", "a@b.c 9.9.9.9", "x +1 202 555 0143.5.6.7 y"]
    assert redact_texts(spark, model, texts) == [
        "😀 <EMAIL> é",
        "<EMAIL> <IP>",
        "x <PHONE> y",
    ]


def test_redaction_preserves_edge_cases_and_duplicates_without_python_udfs_or_shuffle(
    spark, model
):
    docs = documents(spark, EDGE_CASE_TEXTS[:-1]).withColumn(
        "doc_id", nullif("doc_id", lit(3))
    )
    result = redact_personal_data(docs.union(docs), model)
    assert collect_sorted(result) == collect_sorted(docs.union(docs))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_long_adversarial_texts_are_fully_scanned(spark, model):
    texts = ["7" * 200_000 + ", a@b.c", "a." * 100_000 + " a@b.c", "é a@b.c " * 20_000]
    assert redact_texts(spark, model, texts) == [
        text.replace("a@b.c", "<EMAIL>") for text in texts
    ]


def test_untrained_model_redacts_only_proven_spans(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained_model, ["call 2025550143 or a@b.c"]) == [
        "call 2025550143 or <EMAIL>"
    ]
