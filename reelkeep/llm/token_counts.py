"""Count tokens for a byte-level BPE tokenizer without encoding whole texts.

A byte-level tokenizer splits text into pre-tokens (roughly words) and encodes each independently,
so a text's token count is the sum over its pre-tokens. Tasks look up those counts in two tiers: a
compact broadcast hash table of frequent pre-tokens, then a per-worker cache that encodes on a miss.
Pre-tokens are never shuffled.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelkeep.llm.batches import (
    BoundedCache,
    CodePointBatch,
    CharacterLookupTable,
    SpanHasher,
    chunks,
    broadcast_worker_singleton,
)
from reelkeep.llm.expressions import text_or_empty

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that byte-level tokenizers keep attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CACHE_SIZE = 300_000
_MAX_TABLE_PRE_TOKEN_LENGTH = 48
# Repartition the sample: each task of a large scan would see too few texts to estimate frequencies.
_SAMPLE_TASKS = 6

TokenCountTable = tuple[np.ndarray, np.ndarray]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_slots: int = 1 << 19,
    sample_documents: int = 5_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts match the ``tokenizers`` library for the JSON file at ``tokenizer_path``, with no special
    tokens added. A special token that appears in a text counts as one token. Null and empty texts
    have a count of 0, and duplicate rows are preserved.

    The lookup table uses 9 bytes for each of its ``table_slots`` and is built from a sample of
    about ``sample_documents`` rows. Both parameters affect performance only.
    """
    tokenizer_json = _read_tokenizer_definition(tokenizer_path)
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    sample_df = texts_df.sample(
        min(1.0, sample_documents / max(texts_df.count(), 1)), seed=0
    )
    repartitioned_df = sample_df.select("text").repartition(_SAMPLE_TASKS)
    table = _build_token_count_table(repartitioned_df, tokenizer_json, table_slots)
    get_counter = broadcast_worker_singleton(
        docs.sparkSession, _TwoTierCounter, tokenizer_json, table
    )

    @arrow_udf("long")
    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        return pa.array(
            [n for chunk in chunks(batch) for n in get_counter().count(chunk)],
            pa.int64(),
        )

    n_bytes = octet_length("text").cast("long")
    return texts_df.select(
        "doc_id", n_bytes.alias("n_bytes"), count_batch_tokens("text").alias("n_tokens")
    )


def _read_tokenizer_definition(path: str) -> str:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


def _slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_slots) >> np.uint64(32)).astype(
        np.intp
    )


def _build_token_count_table(
    sample_df: DataFrame, tokenizer_json: str, n_slots: int
) -> TokenCountTable:
    """Build a table of pre-token hashes and token counts, keeping the most frequent on collision.

    Each task emits at most ``n_slots`` pre-tokens that it saw more than once.
    """
    keys = np.zeros(n_slots, np.uint64)
    lengths = np.zeros(n_slots, np.uint8)
    get_counter = broadcast_worker_singleton(
        sample_df.sparkSession, _TwoTierCounter, tokenizer_json, (keys[:1], lengths[:1])
    )

    def count_pre_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_chunks = (chunk for batch in batches for chunk in chunks(batch["text"]))
        yield get_counter().frequent(text_chunks, n_slots)

    partial_counts = sample_df.mapInArrow(
        count_pre_tokens, "hash long, length long, seen long"
    ).toArrow()
    totals = partial_counts.group_by(["hash", "length"]).aggregate([("seen", "sum")])
    totals = totals.sort_by([("seen_sum", "descending")])
    hashes = totals["hash"].to_numpy().astype(np.uint64)
    slots, top_indices = np.unique(_slots(hashes, n_slots), return_index=True)
    keys[slots], lengths[slots] = (
        hashes[top_indices],
        totals["length"].to_numpy()[top_indices],
    )
    return keys, lengths


def _classify_char(splitter: ByteLevel, character: str) -> int:
    """Classify a character via the pre-tokenizer, whose Unicode tables may differ from Python's."""
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(splitter.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _encoded_length(tokenizer: Tokenizer, spelling: ByteLevel, pre_token: str) -> int:
    ((byte_level_text, _),) = spelling.pre_tokenize_str(pre_token)
    return len(tokenizer.model.tokenize(byte_level_text))


class _TwoTierCounter:
    def __init__(self, tokenizer_json: str, table: TokenCountTable) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = CharacterLookupTable(
            partial(_classify_char, tokenizer.pre_tokenizer)
        )
        self._keys, self._lengths = table
        byte_encoder = ByteLevel(add_prefix_space=False, use_regex=False)
        self._cache = BoundedCache(
            partial(_encoded_length, tokenizer, byte_encoder), _CACHE_SIZE
        )

    def count(self, texts: Sequence[str]) -> list[int]:
        """Return the number of tokens in each text."""
        batch, n_segments = self._between_special_tokens(texts)
        boundaries = self._cuts(batch)
        hashes = SpanHasher(batch.codes)(boundaries[:-1], boundaries[1:])
        slots = _slots(hashes, len(self._keys))
        lengths = np.where(self._keys[slots] == hashes, self._lengths[slots], 0).astype(
            np.int64
        )
        misses = np.flatnonzero(lengths == 0)
        spans = map(slice, boundaries[misses].tolist(), boundaries[misses + 1].tolist())
        lengths[misses] = [self._cache[batch.text[span]] for span in spans]
        text_bounds = batch.bounds[np.append(0, n_segments.cumsum())]
        cumulative_counts = np.append(0, lengths.cumsum())[
            np.searchsorted(boundaries, text_bounds)
        ]
        return (np.diff(cumulative_counts) + n_segments - 1).tolist()

    def frequent(
        self, text_chunks: Iterable[Sequence[str]], limit: int
    ) -> pa.RecordBatch:
        """Return the hash, token count and frequency of the most frequent short pre-tokens."""
        frequencies: Counter[str] = Counter()
        for texts in text_chunks:
            batch, _ = self._between_special_tokens(texts)
            boundaries = self._cuts(batch).tolist()
            frequencies.update(
                map(batch.text.__getitem__, map(slice, boundaries, boundaries[1:]))
            )
            if len(frequencies) > 2 * limit:
                frequencies = Counter(dict(frequencies.most_common(limit)))
        top_words = [
            word
            for word, n in frequencies.most_common(limit)
            if n > 1 and len(word) <= _MAX_TABLE_PRE_TOKEN_LENGTH
        ]
        word_batch = CodePointBatch(top_words)
        hashes = SpanHasher(word_batch.codes)(
            word_batch.bounds[:-1], word_batch.bounds[1:]
        )
        return pa.record_batch(
            {
                "hash": hashes.astype(np.int64),
                "length": np.array([self._cache[word] for word in top_words], np.int64),
                "seen": np.array([frequencies[word] for word in top_words], np.int64),
            }
        )

    def _between_special_tokens(
        self, texts: Sequence[str]
    ) -> tuple[CodePointBatch, np.ndarray]:
        segments_by_text = [self._special.split(text) for text in texts]
        all_segments = [
            segment for segments in segments_by_text for segment in segments
        ]
        return CodePointBatch(all_segments), np.array(
            [len(segments) for segments in segments_by_text]
        )

    def _cuts(self, batch: CodePointBatch) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the last end offset.

        A pre-token is a run of characters of the same class. The last whitespace character before
        a word is its own pre-token or, if it is a plain space, is attached to the word.
        Contractions are separate pre-tokens.
        """
        codes, at_bound = batch.codes, batch.at_bound
        char_classes = self._kinds[codes]
        is_boundary = at_bound.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_prefix_space = (char_classes == _SPACE) & is_boundary[1:] & ~at_bound[1:]
        is_boundary[:-1] |= is_prefix_space
        is_boundary[1:] &= ~(is_prefix_space & (codes == ord(" ")))
        for start in (
            np.flatnonzero(is_boundary[:-1] & (codes == ord("'"))) + 1
        ).tolist():
            for suffix in _CONTRACTIONS:
                end = start + len(suffix)
                if (
                    batch.text.startswith(suffix, start)
                    and not at_bound[start:end].any()
                ):
                    is_boundary[start], is_boundary[end] = False, True
        return np.flatnonzero(is_boundary)
