"""Split a text into units for corpus-wide deduplication, and remove duplicate units from it."""

from __future__ import annotations

import itertools
import re
import unicodedata
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

Span = tuple[int, int]

_SEPARATORS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n[^\S\n]*\n")}
_WHITE_SPACE = re.compile(r"\s*")
_WORD = re.compile(r"\S+")

# U+3000 is the highest whitespace code point, so the entry after it covers all higher code points.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])


@dataclass(frozen=True)
class DedupUnitConfig:
    """Defines the units to compare, after NFC normalisation, case folding and whitespace collapsing.

    Every line or paragraph (depending on ``kind``) of at least ``min_words`` is a unit. Shorter ones, such as headings
    and greetings, repeat even in high-quality text and are kept if ``min_repeated_words`` is None. Otherwise they are
    all counted, and the duplicates of one are removed once they total that many words across the corpus. This allows
    shorter lines to recur by chance more often. These removals never extend to neighbouring words.

    A passage pasted into the middle of a line, or wrapped differently, matches no such unit. So unless
    ``passage_words`` is None, shingles of two thirds that many words are units too. Their start positions are
    content-defined, and chosen so that every duplicate of ``passage_words`` or more contains one. Any text long enough
    for a shingle has at least one. A duplicate unit is then extended in both directions for as long as the neighbouring
    words match those of its earliest occurrence.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 32
    passage_words: int | None = 50
    min_repeated_words: int | None = None

    def __post_init__(self) -> None:
        has_valid_passages = self.passage_words is None or self.passage_words >= 2
        if self.kind not in _SEPARATORS or self.min_words < 1 or not has_valid_passages:
            raise ValueError(
                "units are lines or paragraphs, with min_words >= 1 and passage_words >= 2 or None"
            )
        if self.min_repeated_words is not None and self.min_repeated_words < 1:
            raise ValueError("min_repeated_words is at least 1, or None")

    @property
    def stretch_words(self) -> int:
        """Shingle size in words, or 0 if passage matching is disabled."""
        return 2 * (self.passage_words or 0) // 3

    @property
    def margin_words(self) -> int:
        """Maximum number of words a duplicate can extend beyond its outermost shingle."""
        return (self.passage_words or 0) - self.stretch_words


class SpanContext:
    """Reads the context words around a span, scanning outwards from either boundary."""

    def __init__(self, text: str) -> None:
        self._text, self._mirrored = text, text[::-1]

    def digests(self, offset: int, forward: bool, words: int) -> bytes:
        """Concatenate the 64-bit digests of up to ``words`` words after or before ``offset``, nearest first."""
        return b"".join(
            digest for digest, _ in itertools.islice(self._walk(offset, forward), words)
        )

    def widen(
        self, start: int, end: int, forward: bool, context_digests: bytes | None
    ) -> Span:
        """Extend one end of a span over any words that match ``context_digests``, as returned by :meth:`digests`."""
        offset = end if forward else start
        matched_bytes = 0
        for digest, next_offset in (
            self._walk(offset, forward) if context_digests else ()
        ):
            if not context_digests.startswith(digest, matched_bytes):
                break
            offset = next_offset
            matched_bytes = matched_bytes + len(digest)
        return (start, offset) if forward else (offset, end)

    def _walk(self, offset: int, forward: bool) -> Iterator[tuple[bytes, int]]:
        """Yield each word's digest and its boundary farthest from ``offset``."""
        size = len(self._text)
        for match in (
            _WORD.finditer(self._text, offset)
            if forward
            else _WORD.finditer(self._mirrored, size - offset)
        ):
            word, next_offset = (
                (match[0], match.end())
                if forward
                else (match[0][::-1], size - match.end())
            )
            yield xxhash.xxh3_64_digest(_normalise_text(word).encode()), next_offset


def hash_units(
    text: str, config: DedupUnitConfig
) -> Iterator[tuple[bytes | None, int, int, int]]:
    """Yield the 128-bit digest and the start and end code point offsets of each unit's first occurrence in a text.

    Later occurrences are already known to be duplicates, so they are extended, merged and yielded without a digest.
    The last tuple element is the number of line or paragraph units in the span.
    """
    words = _normalise_text(text).split()
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    breaks = np.searchsorted(
        starts, [match.end() for match in _SEPARATORS[config.kind].finditer(text)]
    )
    first_seen_ends = {}
    duplicates = defaultdict(list)
    duplicate_line_ends = []
    for (first, last), is_line in _unit_word_ranges(words, breaks.tolist(), config):
        digest = xxhash.xxh3_128_digest(" ".join(words[first:last]).encode())
        if digest in first_seen_ends:
            duplicates[last - first_seen_ends[digest]].append(
                (max(first, first_seen_ends[digest]), last)
            )
            duplicate_line_ends += [last] * is_line
        else:
            first_seen_ends[digest] = last
            yield digest, int(starts[first]), int(ends[last - 1]), int(is_line)
    for first, last in _merged(_extend_matches(words, duplicates, config)):
        n_lines = bisect(duplicate_line_ends, last) - bisect(duplicate_line_ends, first)
        yield None, int(starts[first]), int(ends[last - 1]), n_lines


def hash_short_lines(
    text: str, config: DedupUnitConfig
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield the digest, start, end and word count of each non-blank line or paragraph shorter than ``min_words``."""
    breaks = [match.end() for match in _SEPARATORS[config.kind].finditer(text)]
    for start, end in itertools.pairwise([0, *breaks, len(text)]):
        line = text[start:end]
        if 0 < len(line.split(maxsplit=config.min_words)) < config.min_words:
            words = _normalise_text(line).split()
            digest = xxhash.xxh3_128_digest(" ".join(words).encode())
            yield digest, end - len(line.lstrip()), start + len(line.rstrip()), len(
                words
            )


def remove_spans(text: str, spans: Iterable[Span]) -> tuple[str, list[Span]]:
    """Remove word-aligned spans, returning the remaining text and the disjoint spans actually removed.

    Each removal includes the whitespace on one side: the outer side at the start or end of the text, and otherwise the
    side with fewer line breaks.
    """
    removed, prev_end = [], 0
    for start, padded_end in _merged(
        (start, _WHITE_SPACE.match(text, end).end()) for start, end in spans
    ):
        padded_start, end = prev_end + len(text[prev_end:start].rstrip()), start + len(
            text[start:padded_end].rstrip()
        )
        if padded_start == 0 or padded_end == len(text):
            removed.append((padded_start, padded_end))
        elif text.count("\n", end, padded_end) > text.count("\n", padded_start, start):
            removed.append((padded_start, end))
        else:
            removed.append((start, padded_end))
        prev_end = padded_end
    bounds = [0, *itertools.chain.from_iterable(removed), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed,
    )


def classify_removed_spans(
    text: str,
    removed: Sequence[Span],
    matches: Iterable[tuple[int, int]],
    config: DedupUnitConfig,
) -> list[str]:
    """Label each removed span ``config.kind`` if it contains only duplicate lines or paragraphs, else ``passage``.

    ``matches`` holds the start offset and the line or paragraph count of each duplicate merged into the spans.
    """
    parts = (_SEPARATORS[config.kind].split(text[start:end]) for start, end in removed)
    n_unmatched = [sum(bool(part.strip()) for part in span) for span in parts]
    starts = [start for start, _ in removed]
    for start, n_lines in matches:
        n_unmatched[bisect(starts, start) - 1] -= n_lines
    return ["passage" if n_lines > 0 else config.kind for n_lines in n_unmatched]


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFC", text).casefold()


def _extend_matches(
    words: list[str], duplicates: Mapping[int, list[Span]], config: DedupUnitConfig
) -> Iterator[Span]:
    """Extend duplicate word ranges, keyed by distance from the first occurrence, over matching neighbouring words.

    A duplicate that overlaps its first occurrence is only extended forwards, so that one whole shingle is preserved.
    """
    for distance, ranges in duplicates.items():
        lookback = config.margin_words if distance >= config.stretch_words else 0
        for first, last in _merged(ranges):
            lower_bound = max(first - lookback, distance)
            upper_bound = min(last + config.margin_words, len(words))
            while (
                first > lower_bound and words[first - 1] == words[first - 1 - distance]
            ):
                first -= 1
            while last < upper_bound and words[last] == words[last - distance]:
                last += 1
            yield first, last


def _unit_word_ranges(
    words: list[str], breaks: list[int], config: DedupUnitConfig
) -> list[tuple[Span, bool]]:
    """Return the sorted word ranges of all units, each with a flag for whether it is a line.

    Shingles are also anchored at both ends of the text and of each short line.
    """
    lines = [
        (first, last)
        for first, last in itertools.pairwise([0, *breaks, len(words)])
        if first < last
    ]
    ranges = {
        (first, last): True for first, last in lines if last - first >= config.min_words
    }
    if config.passage_words and len(words) >= config.stretch_words:
        length = config.stretch_words
        anchor_ranges = [
            (0, len(words)),
            *(line for line in lines if line not in ranges),
        ]
        anchors = [
            start for first, last in anchor_ranges for start in (first, last - length)
        ]
        anchors += _winnow(words, length, config.margin_words + 1)
        ranges = {
            (first, first + length): False
            for first in anchors
            if 0 <= first <= len(words) - length
        } | ranges
    return sorted(ranges.items())


def _winnow(words: list[str], length: int, window_size: int) -> list[int]:
    """Return the start of the minimum-hash shingle in each window of ``window_size`` shingles (Schleimer et al., 2003).

    A text with fewer shingles is treated as a single window.
    """
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, map(str.encode, words))), "<u8"
    )
    sums = np.append(np.uint64(0), np.cumsum(hashes))
    argmins = sliding_window_view(
        sums[length:] - sums[:-length], min(window_size, len(sums) - length)
    ).argmin(axis=1)
    return np.unique(argmins + np.arange(len(argmins))).tolist()


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
