"""Numeric features for quality scoring, computed from the text alone."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from reelkeep.llm.batches import CodePointBatch, CharacterLookupTable, SpanHasher

_N_CHAR_CLASSES = 8
_SPACE, _LINE_END, _LETTER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = range(
    _N_CHAR_CLASSES
)
_N_WORD_BUCKETS = 64
_N_METRICS = _N_CHAR_CLASSES + 9
# Each metric gets a piecewise-linear encoding over [0, 1], so a linear model can fit nonlinearities.
_N_RAMPS = 8

N_FEATURES = _N_METRICS * _N_RAMPS + _N_WORD_BUCKETS


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character in ".?。":
        return _STOP
    return (
        _PUNCTUATION if category[0] == "P" and character not in "!#%&*@\\" else _SYMBOL
    )


class TextFeatureExtractor:
    """Extracts character class, length, repetition and hashed bag-of-words features from texts."""

    def __init__(self) -> None:
        self._kinds = CharacterLookupTable(_classify_char)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of `N_FEATURES` values in [0, 1] per text."""
        characters = CodePointBatch(texts)
        char_classes = self._kinds[characters.codes]
        hasher = SpanHasher(characters.codes)
        word_starts, word_ends = characters.runs(char_classes > _LINE_END)
        line_starts, line_ends = characters.runs(char_classes != _LINE_END)
        text_splits = characters.bounds[1:-1]
        word_splits = np.searchsorted(word_starts, text_splits)
        words = np.split(hasher(word_starts, word_ends), word_splits)
        lines = np.split(
            hasher(line_starts, line_ends), np.searchsorted(line_starts, text_splits)
        )
        lengths = np.split(word_ends - word_starts, word_splits)
        metrics = np.array(
            list(
                map(
                    _compute_metrics,
                    np.split(char_classes, text_splits),
                    words,
                    lengths,
                    lines,
                )
            )
        )
        ramps = np.clip(metrics[:, :, None] * _N_RAMPS - np.arange(_N_RAMPS), 0, 1)
        return np.hstack(
            [ramps.reshape(len(texts), -1), list(map(_hashed_word_features, words))]
        )


def _compute_metrics(
    kinds: np.ndarray, words: np.ndarray, lengths: np.ndarray, lines: np.ndarray
) -> list[float]:
    n_words = max(len(words), 1)
    trigrams = words[:-2] + np.uint64(3) * words[1:-1] + np.uint64(7) * words[2:]
    return [
        *np.sqrt(np.bincount(kinds, minlength=_N_CHAR_CLASSES) / max(len(kinds), 1)),
        np.log1p(len(words)) / 8,
        lengths.sum() / n_words / 16,
        np.count_nonzero(lengths <= 1) / n_words,
        np.count_nonzero(lengths <= 3) / n_words,
        np.count_nonzero(lengths >= 20) / n_words,
        (len(lines) / n_words) ** 0.5,
        *map(_duplicate_fraction, (words, trigrams, lines)),
    ]


def _duplicate_fraction(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1]) / max(
        len(sorted_hashes), 1
    )


def _hashed_word_features(words: np.ndarray) -> np.ndarray:
    buckets = (words >> np.uint64(32)).astype(np.intp) % _N_WORD_BUCKETS
    return np.sqrt(np.bincount(buckets, minlength=_N_WORD_BUCKETS) / max(len(words), 1))
