"""Detect benchmark items that have leaked into documents, verbatim or lightly edited.

Texts are compared word by word, ignoring case and punctuation. An item that allows k edits is split
into k + 1 segments. By the pigeonhole principle, any passage within k edits contains one segment
unchanged, so Myers' bit-parallel edit distance only needs to run around exact segment matches.

The benchmark is broadcast in blocks of bounded size, each of which takes one pass over the corpus.
Texts are never shuffled.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    flatten,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelkeep.llm.alignment import find_best_match_end, find_best_match_start
from reelkeep.llm.batches import (
    CodePointBatch,
    CharacterLookupTable,
    SpanHasher,
    chunks,
    broadcast_worker_singleton,
)
from reelkeep.storage.scratch import Scratch

_LEAK_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("edits", "item_id", "item_words", "start", "end")]
)
# Kana and CJK ideographs are written without spaces, so each counts as a word.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF
_FILTER_BITS = 22


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for treating a passage as a leaked benchmark item.

    ``edit_share`` of the item's words, rounded down, may be inserted, deleted or replaced. Items
    shorter than ``min_words`` words, such as a bare "yes", are no evidence of a leak and never
    match. ``block_characters`` limits the size of a broadcast block and does not affect the result.
    """

    edit_share: float = 0.25
    min_words: int = 5
    block_characters: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.edit_share < 1 or self.min_words < 1:
            raise ValueError("edit_share must be in [0, 1) and min_words at least 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each ``doc_id`` with its ``leaks`` from ``benchmark`` (``item_id``, ``text``).

    There is one leak per matched item, sorted by edit distance. It has ``edits``, ``item_id``,
    ``item_words``, and the passage's ``start`` and exclusive ``end`` in code points. Null and empty
    texts and items never match. Rows with the same ``doc_id``, including null, count as one
    document, and repeated items are deduplicated. Ties go to the earliest passage.
    """
    block_dfs = (
        docs.select("doc_id", leaks.alias("leaks"))
        for leaks in _iter_block_matchers(benchmark, rule)
    )
    merged_leaks = array_sort(array_distinct(flatten(collect_set("leaks"))))
    return (
        reduce(DataFrame.union, block_dfs)
        .groupBy("doc_id")
        .agg(merged_leaks.alias("leaks"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs`` in which `find_leaks` finds no leaks, keeping all columns."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    checkpoint_df = docs
    for block_idx, leaks in enumerate(_iter_block_matchers(benchmark, rule)):
        if block_idx:
            # Materialize between blocks so that workers do not hold all blocks at once.
            previous_df = checkpoint_df
            checkpoint_df = scratch.save(docs)
            scratch.discard(previous_df)
        docs = checkpoint_df.where(size(leaks) == 0)
    return docs


def _iter_block_matchers(benchmark: DataFrame, rule: LeakRule) -> Iterator[Column]:
    """Yield an expression that finds leaks in ``text`` for each benchmark block (at least one)."""
    items_df = benchmark.select("item_id", "text").where(col("text").isNotNull())
    block, block_size = [], 0
    for item_id, text in items_df.toLocalIterator():
        if block and block_size + len(text) > rule.block_characters:
            yield _build_matcher(benchmark.sparkSession, block, rule)
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += len(text) + 1
    yield _build_matcher(benchmark.sparkSession, block, rule)


def _build_matcher(
    spark: SparkSession, items: list[tuple[int, str]], rule: LeakRule
) -> Column:
    get_index = broadcast_worker_singleton(
        spark, _SegmentIndex, items, rule.edit_share, rule.min_words
    )

    @arrow_udf(from_arrow_type(pa.list_(_LEAK_TYPE)))
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        leaks = [
            text_leaks
            for chunk in chunks(texts)
            for text_leaks in get_index().search(chunk)
        ]
        return pa.array(leaks, pa.list_(_LEAK_TYPE))

    return find_leaks_udf("text")


def _casefold_code_point(character: str) -> int:
    """Return the case-folded code point of a letter, mark or digit, or 0 for a word separator."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


class _WordBatch:
    """A batch of tokenized texts: word hashes, word offsets and each text's first word index."""

    def __init__(
        self, texts: Sequence[str], casefold_table: CharacterLookupTable
    ) -> None:
        characters = CodePointBatch(texts)
        folded = casefold_table[characters.codes]
        is_unspaced = (folded >= _FIRST_UNSPACED) & (folded <= _LAST_UNSPACED)
        self.starts, self.ends = characters.runs(folded > 0, alone=is_unspaced)
        self.hashes = SpanHasher(folded)(self.starts, self.ends)
        self.text_starts = characters.bounds
        self.bounds = np.searchsorted(self.starts, characters.bounds)


class _SegmentIndex:
    """A sorted hash index of a block's item segments, with a bitmap filter to skip most lookups."""

    def __init__(
        self, items: list[tuple[int, str]], edit_share: float, min_words: int
    ) -> None:
        self._folding = CharacterLookupTable(_casefold_code_point)
        self._items: list[tuple[int, np.ndarray, int]] = []
        hashes, segments = [np.empty(0, np.uint64)], []
        for item_id, text in items:
            words = _WordBatch([text], self._folding).hashes
            if len(words) < min_words:
                continue
            max_edits = int(len(words) * edit_share)
            bounds = np.arange(max_edits + 2) * len(words) // (max_edits + 1)
            hashes.append(SpanHasher(words)(bounds[:-1], bounds[1:]))
            segments += [
                (len(self._items), start, end - start)
                for start, end in pairwise(bounds.tolist())
            ]
            self._items.append((item_id, words, max_edits))
        unsorted_hashes = np.concatenate(hashes)
        order = np.argsort(unsorted_hashes)
        self._hashes = unsorted_hashes[order]
        self._pieces = np.array(segments, np.int64).reshape(-1, 3)[order]
        self._lengths = np.unique(self._pieces[:, 2]).tolist()
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        words = _WordBatch(texts, self._folding)
        leaks: list[list[tuple]] = [[] for _ in texts]
        for (text_idx, item_idx), candidate_starts in self._piece_hits(words).items():
            if leak := self._verify(
                words, text_idx, item_idx, sorted(candidate_starts)
            ):
                leaks[text_idx].append(leak)
        return leaks

    def _piece_hits(self, words: _WordBatch) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to candidate start words, assuming no edit shifted the hit."""
        hits = defaultdict(set)
        hasher = SpanHasher(words.hashes)
        for length in self._lengths:
            positions = np.arange(len(words.hashes) - length + 1)
            hashes = hasher(positions, positions + length)
            positions = positions[self._filter[hashes >> np.uint64(64 - _FILTER_BITS)]]
            lows = np.searchsorted(self._hashes, hashes[positions], "left")
            highs = np.searchsorted(self._hashes, hashes[positions], "right")
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            matches = np.column_stack([positions, text_indices, lows, highs])[
                lows < highs
            ]
            for position, text_idx, low, high in matches.tolist():
                for item_idx, offset, _ in self._pieces[low:high].tolist():
                    hits[text_idx, item_idx].add(position - offset)
        return hits

    def _verify(
        self,
        words: _WordBatch,
        text_idx: int,
        item_idx: int,
        candidate_starts: list[int],
    ) -> tuple | None:
        item_id, item_words, max_edits = self._items[item_idx]
        pattern = item_words.tolist()
        text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
        windows: list[list[int]] = []
        for start in candidate_starts:
            low = max(text_start, start - max_edits)
            high = min(text_end, start + len(pattern) + max_edits)
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])
        matches = []
        for low, high in windows:
            edits, length = find_best_match_end(
                pattern, words.hashes[low:high].tolist()
            )
            matches.append((edits, low + length, low))
        edits, end, low = min(matches)
        if edits > max_edits:
            return None
        start = low + find_best_match_start(
            pattern, words.hashes[low:end].tolist(), end - low
        )
        char_offset = words.text_starts[text_idx]
        span = int(words.starts[start] - char_offset), int(
            words.ends[end - 1] - char_offset
        )
        return edits, item_id, len(pattern), *span
