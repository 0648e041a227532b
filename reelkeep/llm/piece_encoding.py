"""Backtracking encoder and matching decoder for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of its text if and only if re-encoding each adjacent pair
from its characters yields the same two pieces. The encoder therefore scans left to right, takes the
longest Aho-Corasick match that is compatible with the previous piece, and backtracks when there is
none. Only one such sequence leads to any position, so a bitfield of failed positions keeps the
search linear in the length of the text.

The vocabulary is broadcast and no text is shuffled.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from reelkeep.functions.rows import column
from reelkeep.llm.batches import BoundedCache, iter_texts, broadcast_worker_singleton

_SPACE_MARKER = "▁"
_NO_MERGE_SCORE = float("-inf")
_WORD_CACHE_SIZE = 400_000
_PAIR_CACHE_SIZE = 200_000
_ROWS_PER_BATCH = 256
# Each byte that is not valid UTF-8 decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceModel:
    """A SentencePiece model exposed as column functions that match the ``sentencepiece`` library.

    It must be a BPE model with byte fallback that neither normalizes text nor merges across words,
    as used by most open language models. Other models raise ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        pieces = [(p.piece, p.score, p.Type.Name(p.type)) for p in model.pieces]
        if (
            trainer.model_type != trainer.BPE
            or not trainer.byte_fallback
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.escape_whitespaces
            or any(kind in ("USER_DEFINED", "UNUSED") for _, _, kind in pieces)
            or any(
                _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece, _, _ in pieces
            )
        ):
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")
        add_prefix = normalizer.add_dummy_prefix
        self._encoder = broadcast_worker_singleton(spark, _Encoder, pieces, add_prefix)
        self._decoder = broadcast_worker_singleton(
            spark, _Decoder, pieces, add_prefix, trainer.unk_surface
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        get_encoder = self._encoder

        @arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            return get_encoder().encode(texts)

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, omitting control tokens. A null array gives an empty string."""
        get_decoder = self._decoder

        @arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return get_decoder().decode(id_lists)

        return decoded(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with ``text`` replaced by its ``ids`` and the text ``decoded`` from them.

        Null and empty texts have no ids and decode to an empty string. All rows and other columns
        are preserved, except that existing ``ids`` and ``decoded`` columns are overwritten.
        """
        get_encoder = self._encoder
        get_decoder = self._decoder
        passthrough_df = docs.drop("text", "ids", "decoded")
        schema = StructType(
            [
                *passthrough_df.schema,
                *StructType.fromDDL("ids array<int>, decoded string"),
            ]
        )

        def encode_and_decode(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Use small slices to limit memory, as ids and decoded text multiply a batch's size.
                for offset in range(0, len(batch), _ROWS_PER_BATCH):
                    *passthrough_cols, texts = batch.slice(
                        offset, _ROWS_PER_BATCH
                    ).columns
                    ids = get_encoder().encode(texts)
                    yield pa.record_batch(
                        [*passthrough_cols, ids, get_decoder().decode(ids)],
                        schema.names,
                    )

        return docs.select(*map(column, passthrough_df.columns), "text").mapInArrow(
            encode_and_decode, schema
        )


def _is_valid_bpe_pair(scores: Mapping[str, float], pair: tuple[str, str]) -> bool:
    """Return whether BPE re-encodes the pair to the same pieces. The left piece may be empty."""
    left, right = pair
    parts = list(left + right)
    boundary = len(left)
    merge_scores = [scores.get(a + b, _NO_MERGE_SCORE) for a, b in pairwise(parts)]
    while merge_scores and (best_score := max(merge_scores)) != _NO_MERGE_SCORE:
        i = merge_scores.index(best_score)
        if i == boundary - 1:
            return False
        boundary -= i < boundary
        parts[i] += parts.pop(i + 1)
        del merge_scores[i]
        if i:
            merge_scores[i - 1] = scores.get(parts[i - 1] + parts[i], _NO_MERGE_SCORE)
        if i < len(merge_scores):
            merge_scores[i] = scores.get(parts[i] + parts[i + 1], _NO_MERGE_SCORE)
    return len(parts) == 1 + bool(left)


def _build_word_pattern(vocabulary: Collection[str]) -> re.Pattern:
    """Build a regex that splits text into words that can be encoded and cached independently.

    It splits where no piece can cross: before spaces, and on entering or leaving the alphabet. The
    alphabet is the set of characters transitively connected to the first piece through shared
    pieces, which in practice means the letters.
    """
    char_sets = [set(piece) - {_SPACE_MARKER} for piece in vocabulary]
    alphabet = next(filter(None, char_sets))
    while (
        connected := set().union(*(s for s in char_sets if s & alphabet))
    ) != alphabet:
        alphabet = connected
    letters = re.escape("".join(sorted(alphabet)))
    return re.compile(
        f"{_SPACE_MARKER}*+(?:[{letters}]+|[^{_SPACE_MARKER}{letters}]+)|{_SPACE_MARKER}+"
    )


class _BacktrackingEncoder:
    """Encode a single word as packed 32-bit token ids."""

    def __init__(self, pieces: list[tuple[str, float, str]]) -> None:
        self.scores = {
            piece: score for piece, score, kind in pieces if kind == "NORMAL"
        }
        self._ids = {
            piece: np.int32(i).tobytes() for i, (piece, _, _) in enumerate(pieces)
        }
        self._compatible = BoundedCache(
            partial(_is_valid_bpe_pair, self.scores), _PAIR_CACHE_SIZE
        )
        # The automaton reports end positions, so match on reversed text to get start positions.
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for piece in self.scores:
            if len(piece) > 1:
                self._automaton.add_word(piece[::-1], piece)
                prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
                vocab_prefixes = (
                    prefix for prefix in prefixes if prefix in self.scores
                )
                self._next_shorter[piece] = next(vocab_prefixes, piece[0])
        self._automaton.make_automaton()

    def __call__(self, word: str) -> bytes:
        return b"".join(
            [self._ids.get(piece) or self._bytes(piece) for piece in self._split(word)]
        )

    def _bytes(self, character: str) -> bytes:
        return b"".join(self._ids[f"<0x{byte:02X}>"] for byte in character.encode())

    def _split(self, word: str) -> list[str]:
        """Split a word into BPE pieces.

        Positions are counted as characters remaining. Any single character can be a piece.
        """
        longest_matches = dict(reversed(list(self._automaton.iter(word[::-1]))))
        compatible = self._compatible
        next_shorter = self._next_shorter
        failed = bytearray(len(word) // 8 + 1)
        pieces, pos = [""], len(word)
        piece = longest_matches.get(pos - 1) or word[0]
        while True:
            next_pos = pos - len(piece)
            if (
                compatible[pieces[-1], piece]
                and not failed[next_pos >> 3] >> (next_pos & 7) & 1
            ):
                pieces.append(piece)
                if not next_pos:
                    return pieces[1:]
                pos = next_pos
                piece = longest_matches.get(next_pos - 1) or word[-next_pos]
                continue
            while piece not in next_shorter:
                failed[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos += len(piece)
            piece = next_shorter[piece]


class _Encoder:
    def __init__(self, pieces: list[tuple[str, float, str]], add_prefix: bool) -> None:
        word_encoder = _BacktrackingEncoder(pieces)
        self._prefix = _SPACE_MARKER if add_prefix else ""
        self._word = _build_word_pattern(word_encoder.scores)
        self._words = BoundedCache(word_encoder, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [self._pack(text) if text else b"" for text in iter_texts(texts)]
        offsets = (np.cumsum([0, *map(len, packed)]) // 4).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _pack(self, text: str) -> bytes:
        words = self._word.findall(self._prefix + text.replace(" ", _SPACE_MARKER))
        return b"".join(map(self._words.__getitem__, words))


class _Decoder:
    def __init__(
        self, pieces: list[tuple[str, float, str]], add_prefix: bool, unk_surface: str
    ) -> None:
        def decode_piece(piece: str, kind: str) -> bytes:
            if kind == "BYTE":
                return bytes([int(piece[1:-1], 16)])
            special_tokens = {"CONTROL": "", "UNKNOWN": unk_surface}
            return special_tokens.get(kind, piece.replace(_SPACE_MARKER, " ")).encode()

        self._surfaces = pa.array(
            [decode_piece(piece, kind) for piece, _, kind in pieces], pa.binary()
        )
        self._is_control = np.array([kind == "CONTROL" for _, _, kind in pieces])
        self._has_prefix = [
            add_prefix and piece.startswith(_SPACE_MARKER) for piece, _, _ in pieces
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        filled_lists = id_lists.fill_null(pa.scalar([], id_lists.type))
        texts = [self._text(ids.values.drop_null().to_numpy()) for ids in filled_lists]
        return pa.array(texts, pa.string())

    def _text(self, ids: np.ndarray) -> str:
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        # Bytes on opposite sides of a control token must not combine into one character.
        bounds = np.concatenate([[0], np.flatnonzero(is_control), [len(ids)]]).astype(
            np.int32
        )
        runs = pc.binary_join(
            pa.ListArray.from_arrays(bounds, self._surfaces.take(ids)), b""
        )
        text = "".join(map(_decode_utf8, runs.to_pylist()))
        return text[1:] if self._has_prefix[ids[is_control.argmin()]] else text


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
