"""Language- and script-independent numeric features for lines of text."""

from __future__ import annotations

import operator
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

FEATURE_COUNT = 15

_LETTER, _CAPITAL, _DIGIT, _SPACE, _SENTENCE_END, _PUNCTUATION, _SYMBOL = range(
    _CLASSES := 7
)


def iter_lines(text: str | None) -> Iterator[str]:
    """Lazily yield the non-blank lines of a text, stripped of surrounding whitespace."""
    return (match[0].rstrip() for match in re.finditer(r"\S.*", text or ""))


def line_features(lines: Sequence[str]) -> np.ndarray:
    """Return a feature matrix with one row per line. Lines must be stripped and non-empty.

    The features cover length, character class ratios, the first and last characters, and repetition.
    """
    if not lines:
        return np.zeros((0, FEATURE_COUNT))
    lengths = np.array([len(line) for line in lines])
    starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    classes = _classify_code_points(code_points)
    is_repeated_char = np.append(False, code_points[1:] == code_points[:-1])
    is_repeated_char[starts] = False
    total_words, distinct_words, consecutive_repeats = np.array(
        [_word_counts(line) for line in lines]
    ).T

    def fraction_per_line(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int32) / lengths

    return np.column_stack(
        [
            np.log(lengths),
            np.log(lengths / total_words),
            *(
                fraction_per_line(classes == char_class)
                for char_class in range(_CLASSES)
            ),
            fraction_per_line(is_repeated_char),
            classes[starts] == _CAPITAL,
            classes[starts + lengths - 1] == _SENTENCE_END,
            distinct_words / total_words,
            np.log1p(distinct_words) / np.log1p(total_words),
            consecutive_repeats / total_words,
        ]
    )


def _word_counts(line: str) -> tuple[int, int, int]:
    """Count total words, distinct words and words that repeat the previous word."""
    words = line.split()
    return len(words), len(set(words)), sum(map(operator.eq, words, words[1:]))


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    lookup[unique_code_points] = [
        _character_class(chr(code_point)) for code_point in unique_code_points.tolist()
    ]
    return lookup.take(code_points)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    if character in ".!?。！？।؟":
        return _SENTENCE_END
    return (
        _PUNCTUATION
        if character in ",;:'\"，、،" or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
        else _SYMBOL
    )
