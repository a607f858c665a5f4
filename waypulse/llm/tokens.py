"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waypulse.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

_REMEMBERED_WORDS = 2_000_000
_MAX_CACHE_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 128
_WHITE_SPACE_PROBE = " It's  a\ttest,\r\n\nwith 12 3 spaces . "


def read_tokenizer(filename: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes full texts without adding special tokens. ``escape_special`` treats special-token strings as plain text.

    If the tokenizer splits on whitespace and discards it, a word's token ids are independent of context. In that case
    each distinct word is encoded once and cached, which is many times faster.
    """

    def __init__(self, definition: str, escape_special: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = escape_special
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        by_text = self._encode_texts([_WHITE_SPACE_PROBE])
        by_word = self._encode_texts(_WHITE_SPACE_PROBE.split())
        self._by_word = np.array_equal(by_text[0], by_word[0])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the non-null ``texts`` and each text's offset into them."""
        if not self._by_word:
            return self._encode_texts(texts.to_pylist())
        words, offsets = split_words(texts.cast(pa.string()))
        encoded = words.dictionary_encode()
        entries = self._look_up(encoded.dictionary)
        starts, ends = (
            np.asarray(self._id_offsets)[entries + shift][encoded.indices.to_numpy()]
            for shift in (0, 1)
        )
        return (
            np.asarray(self._ids, "<u4")[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts)[offsets],
        )

    def _forget(self) -> None:
        """Reset the cache. Words and token ids are stored in flat, growable buffers; entry 0 is the empty word."""
        self._letters, self._word_offsets = bytearray(), array("q", [0, 0])
        self._ids, self._id_offsets = array("I"), array("q", [0, 0])
        self._entry_by_hash = np.zeros(4 * _REMEMBERED_WORDS, np.int32)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return cache entries for the distinct ``words``, encoding any that are new or were evicted by a collision."""
        if (
            len(self._id_offsets) > _REMEMBERED_WORDS
            or len(self._letters) > _MAX_CACHE_BYTES
        ):
            self._forget()
        slots = hash_strings(words) % np.uint64(len(self._entry_by_hash))
        entries = self._entry_by_hash[slots]
        misses = np.flatnonzero(pc.not_equal(self._words_at(entries), words))
        self._entry_by_hash[slots[misses]] = entries[misses] = (
            len(self._id_offsets) - 1 + np.arange(len(misses))
        )
        self._remember(words.take(misses))
        return entries

    def _words_at(self, entries: np.ndarray) -> pa.Array:
        buffers = map(pa.py_buffer, (self._word_offsets, self._letters))
        return pa.LargeStringArray.from_buffers(
            len(self._word_offsets) - 1, *buffers
        ).take(entries)

    def _remember(self, words: pa.Array) -> None:
        """Encode and cache ``words`` in space-joined batches, using token start offsets to map ids back to words."""
        word_array = words.to_numpy(zero_copy_only=False)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, token_starts = array("I"), [word_starts[:0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = " ".join(word_array[start : start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.append(
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
                + word_starts[start]
            )
        id_ends = len(self._ids) + np.searchsorted(
            np.concatenate(token_starts), word_starts[1:]
        )
        word_ends = (
            len(self._letters)
            + lengths_to_offsets(pc.binary_length(words).to_numpy())[1:]
        )
        self._id_offsets.frombytes(id_ends.tobytes())
        self._word_offsets.frombytes(word_ends.tobytes())
        self._ids += ids
        self._letters += "".join(word_array).encode()

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )
