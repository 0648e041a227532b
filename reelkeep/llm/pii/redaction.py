"""Detect and redact PII spans in a single pass, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from reelkeep.llm.expressions import let, prefix_scan, text_or_empty
from reelkeep.llm.pii.candidates import PII_TYPES, find_candidates
from reelkeep.llm.pii.model import SpanModel


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start, then `PII_TYPES` order.

    A span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``probability``
    and a ``proven`` flag (validated by format alone). Validated spans are well-formed e-mail and
    IPv4 addresses, card numbers that pass the Luhn check and international phone numbers. They are
    always returned, even if they overlap. Any other span must reach the threshold for its PII type
    and is dropped if another span contains it.

    Null and empty texts have no spans, and duplicate rows are preserved.
    """
    spans = transform(
        sort_array("spans"),
        lambda span: span.withField("kind", _pii_type_name(span["kind"])),
    )
    spans_df = _with_spans(docs.select("doc_id", "text"), model)
    return spans_df.select("row.doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each `find_personal_data` span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's PII type. All rows and other columns are
    preserved, and null text stays null.
    """
    text, spans = col("row.text"), col("spans")
    redacted = when(size(spans) > 0, _replace(text, spans)).otherwise(text)
    redacted_df = _with_spans(docs, model).select(
        col("row").withField("text", redacted).alias("row")
    )
    return redacted_df.select("row.*")


def _pii_type_name(type_id: Column) -> Column:
    return get(lit(list(PII_TYPES)), type_id)


def _running_max_ends(spans: Column) -> Column:
    """Return the inclusive running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], greatest)


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each ``row`` as a struct with its PII ``spans``, sorted by start, then longest first."""
    scored = expr(f"""
        transform(candidates, candidate -> named_struct(
            'start', candidate.start,
            'kind', candidate.kind,
            'end', candidate.end,
            'proven', candidate.proven,
            'probability', if(candidate.proven, 1d, {model.probability_sql})))
    """)
    thresholds = lit(list(model.thresholds))
    selected = F.filter(
        scored, lambda span: span["probability"] >= get(thresholds, span["kind"])
    )
    sortable_spans = transform(
        selected,
        lambda s: struct(s["start"], -s["end"], -s["probability"], s.alias("span")),
    )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda s, i: s["proven"] | (i == 0) | (s["end"] > get(max_ends, i - 1)),
            )

        return let(_running_max_ends(spans), filter_spans)

    candidates_df = docs.select(
        struct("*").alias("row"), find_candidates(text_or_empty()).alias("candidates")
    )
    return candidates_df.select(
        "row", let(sort_array(sortable_spans)["span"], drop_nested_spans).alias("spans")
    )


def _replace(text: Column, spans: Column) -> Column:
    # Slicing a character array is O(slice length), whereas substring is O(text length).
    def build_redacted_text(parts: Column) -> Column:
        characters = parts["characters"]
        max_ends = parts["reaches"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(
                lit("<"), upper(_pii_type_name(span["kind"])), lit(">")
            )
            start = span["start"]
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), placeholder)
            )

        trailing_text = slice_text(element_at(max_ends, -1), size(characters))
        return concat_ws("", transform(spans, render_segment), trailing_text)

    parts = struct(
        split(text, "").alias("characters"), _running_max_ends(spans).alias("reaches")
    )
    return let(parts, build_redacted_text)
