"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gramloom.llm.batches import chunks, map_rows, release_memory, row_bytes, share
from gramloom.llm.expressions import null_to_empty
from gramloom.llm.keyed import select_and_spread

ID_TYPE = np.dtype("<u4")

_TEXT_BATCH_BYTES = 4 * 2**20
_WORD_CACHE_BYTES = 64 * 2**20

# Tokenizer steps that process each word independently: lowercase, strip whitespace and split off punctuation.
_CACHEABLE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CACHEABLE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters with optional trailing punctuation. The steps above only lowercase these and split the two groups.
_PLAIN_WORD = re.compile(r'([A-Za-zÀ-ÖØ-öø-ÿ]+)([!"#$%&()*+,./:;=?-]*)')


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded without special tokens and terminated with ``end_id``; null or empty text yields only that
    id. Documents longer than ``max_tokens`` are split into pieces of that size plus a remainder. ``piece`` is a
    zero-based index, ``start`` is the token offset within the document, and ``ids`` holds little-endian uint32 values.

    Duplicate rows and rows with a null id each produce their own pieces. Other columns are dropped. ``tokenizer_path``
    points to a ``tokenizers`` JSON file, which only needs to be accessible from the driver.
    """
    encoder = share(
        docs.sparkSession,
        CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize_batch(
        doc_ids: Sequence[int | None], texts: Sequence[str]
    ) -> Iterator[tuple]:
        for doc_id, text_ids in zip(doc_ids, encoder.value.encode(texts)):
            ids = np.append(text_ids, np.uint32(end_id)).astype(ID_TYPE, copy=False)
            for piece_idx, start in enumerate(range(0, len(ids), max_tokens)):
                piece = ids[start : start + max_tokens]
                yield doc_id, piece_idx, start, len(piece), piece.tobytes()

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in chunks(rows, row_bytes, _TEXT_BATCH_BYTES):
            yield from tokenize_batch(*zip(*batch))
            release_memory()

    texts_df = select_and_spread(docs, "doc_id", "text").select(
        "doc_id", null_to_empty("text").alias("text")
    )
    return map_rows(
        texts_df,
        tokenize_partition,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer config allows it.

    About 90% of the words in natural text are repeats. When the encoder is broadcast, its cache persists across tasks
    in the same Python worker, up to a fixed memory limit.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._is_wordwise = _is_wordwise(json.loads(definition))
        self._words = pa.chunked_array([], pa.string())
        self._word_ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids for each text, identical to the underlying tokenizer's output."""
        if not self._is_wordwise:
            return [
                np.array(_encode_text(self._tokenizer, text), np.uint32)
                for text in texts
            ]
        words_by_text = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = words_by_text.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        text_ends = ids.offsets.to_numpy()[words_by_text.offsets.to_numpy()[1:-1]]
        return np.split(ids.flatten().to_numpy(), text_ends)

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids. A full cache evicts nothing, as early words tend to be the most frequent."""
        match_indices = pc.index_in(self._words, value_set=unique_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(unique_words)), hit_indices, assume_unique=True
        )
        new_words = unique_words.take(miss_indices)
        new_ids = pa.array(
            map(self._encode_word, new_words.to_numpy(zero_copy_only=False)),
            self._word_ids.type,
        )
        ids = pa.concat_arrays(
            [*self._word_ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        if self._words.nbytes + self._word_ids.nbytes < _WORD_CACHE_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._word_ids = pa.chunked_array([*self._word_ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Encode one word. Plain words go directly to the tokenizer model, about 5x faster than the full pipeline."""
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return _encode_text(self._tokenizer, word)
        letters = match[1].lower()
        pre_token = (
            letters
            if letters.isascii()
            else self._byte_level.pre_tokenize_str(letters)[0][0]
        )
        return *[
            token.id for token in self._tokenizer.model.tokenize(pre_token)
        ], *self._punctuation_ids(match[2])

    @cached_property
    def _punctuation_ids(self) -> Callable[[str], tuple[int, ...]]:
        return lru_cache(maxsize=1024)(partial(_encode_text, self._tokenizer))

    @cached_property
    def _byte_level(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False, use_regex=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> tuple[int, ...]:
    return tuple(tokenizer.encode(text, add_special_tokens=False).ids)


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    return (
        (definition.get("normalizer") or {}).get("normalizers")
        == _CACHEABLE_NORMALIZERS
        and (definition.get("pre_tokenizer") or {}).get("pretokenizers")
        == _CACHEABLE_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition.get("added_tokens", [])
        )
        and not definition["model"].get("dropout")
    )
