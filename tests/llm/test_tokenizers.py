"""Tests for token counts and SentencePiece IDs against the reference tokenizer libraries."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelkeep.llm.jobs import (
    load_default_piece_model,
    document_token_counts,
    piece_round_trip,
    get_tokenizer_path,
)
from reelkeep.llm.token_counts import count_tokens
from reelkeep.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_document_texts,
)


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def awkward_texts(pieces):
    """Return fuzz inputs built from edge-case fragments, arbitrary code points and vocabulary tokens."""
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r''stmdaé1²!.▁ \x1f\x85",
        "re",
        "ll",
        "<|endoftext|>",
        " " * 17,
    ]
    code_points = [chr(code) for code in range(0x32000) if not 0xD800 <= code <= 0xDFFF]
    vocabulary = [
        pieces.id_to_piece(token_id).strip("▁") for token_id in range(259, 9_000)
    ]
    random_texts = (
        "".join(rng.choices(parts, k=rng.randint(1, 30)))
        for parts in (fragments, code_points, vocabulary, "ab", "=-*")
        for _ in range(1_000)
    )
    char_runs = (char * length + "x" for char in " a=." for length in range(70))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        *char_runs,
        "ab" * 50_000,
        " " * 50_000,
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("table_slots", [1, 1 << 16])
def test_token_counts_are_exact_regardless_of_table_size(
    spark, byte_level, awkward_texts, table_slots
):
    path = get_tokenizer_path("byte_bpe_50k.json")
    counts = collect_sorted(
        count_tokens(documents(spark, awkward_texts), path, table_slots)
    )
    expected = [
        len(byte_level.encode(t or "", add_special_tokens=False)) for t in awkward_texts
    ]
    assert [row.n_tokens for row in counts] == expected


def test_token_count_job_matches_reference_tokenizer(spark, byte_level, corpus_dir):
    texts = read_document_texts(corpus_dir)
    expected_counts = [
        len(byte_level.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert list(
        map(tuple, collect_sorted(document_token_counts(spark, corpus_dir)))
    ) == [
        (i, len(texts[i].encode()), n, n > 512) for i, n in enumerate(expected_counts)
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_backtracking_encoder_matches_sentencepiece(spark, pieces, awkward_texts):
    encoded_df = documents(spark, awkward_texts).select(
        "doc_id", load_default_piece_model(spark).encode("text")
    )
    assert [ids for _, ids in collect_sorted(encoded_df)] == [
        pieces.encode(t or "") for t in awkward_texts
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, pieces):
    rng = random.Random(0)
    euro_byte_ids = [pieces.piece_to_id(f"<0x{byte:02X}>") for byte in "€ ".encode()]
    word_ids = map(pieces.piece_to_id, ["▁", "▁▁", "▁the", "in"])
    candidate_ids = [0, 1, 2, *euro_byte_ids * 3, *word_ids]
    id_sequences = [
        None,
        *(rng.choices(candidate_ids, k=rng.randint(0, 8)) for _ in range(3_000)),
    ]
    ids_df = create_literal_df(
        spark, enumerate(id_sequences), "at long, ids array<int>"
    )
    decoded = collect_sorted(
        ids_df.select("at", load_default_piece_model(spark).decode("ids"))
    )
    assert [text for _, text in decoded] == [
        pieces.decode(ids) if ids else "" for ids in id_sequences
    ]


def test_round_trip_job_matches_sentencepiece(spark, pieces, corpus_dir):
    expected = [
        (
            i,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(pieces.decode(ids) if ids else ""),
        )
        for i, ids in enumerate(map(pieces.encode, read_document_texts(corpus_dir)))
    ]
    assert (
        list(map(tuple, collect_sorted(piece_round_trip(spark, corpus_dir))))
        == expected
    )


def test_preserves_duplicate_rows_and_null_ids(spark):
    docs = create_literal_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"
    )
    counts = collect_sorted(count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json")))
    assert list(map(tuple, counts)) == [(1, 1, 1), (1, 1, 1), (None, 0, 0)]
    decoded = collect_sorted(load_default_piece_model(spark).round_trip(docs))
    assert [(row.doc_id, row.decoded) for row in decoded] == [
        (1, "a"),
        (1, "a"),
        (None, ""),
    ]
