"""Word-level tokenization cache that avoids re-encoding repeated words within a task.

Texts are split only at the pre-token boundaries of GPT-2 and CLIP-style tokenizers, so the token
ids of a text are exactly the concatenated ids of its words.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.arrays import (
    binary_column,
    flatten_bytes,
    flatten_lists,
    list_column,
)

_CACHE_BYTES = 32 << 20
_WORDS_AT_ONCE = 1 << 21

_SPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

_AFTER_SPACE = 1
_IS_SPACE = 2
_IS_LETTER = 4
_IS_STOP = 8


class WordCache:
    """Encodes texts word by word, calling `encode_words` only on cache misses.

    `added_tokens` are atomic to the tokenizer, so texts are never split inside or next to one.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        added_tokens: Iterable[str],
    ):
        self._encode_words = encode_words
        self._roles = _build_boundary_flags([token.encode() for token in added_tokens])
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        words = binary_column(data, boundaries)
        batch_starts = range(0, len(words), _WORDS_AT_ONCE)
        chunks = [
            self._look_up(words[start : start + _WORDS_AT_ONCE])
            for start in batch_starts
        ]
        ids, word_offsets = flatten_lists(
            pa.chunked_array(chunks, self._ids.type).combine_chunks()
        )
        return list_column(ids, word_offsets[np.searchsorted(boundaries, text_offsets)])

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find word boundaries: the last space before text, and punctuation after a letter."""
        flags = np.frombuffer(data.tobytes().translate(self._roles), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (flags[:-1] & _IS_SPACE > 0) & (flags[1:] & _AFTER_SPACE > 0)
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= (flags[:-1] & _IS_LETTER > 0) & (flags[1:] & _IS_STOP > 0)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = dict_array.dictionary.take(misses)
        new_ids = self._encode_words(new_words.cast(pa.large_string()).to_pylist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        token_ids = self._ids.take(cache_indices).take(dict_array.indices)

        # Frequent words tend to appear early, so evict the newest entries first.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return token_ids


def _build_boundary_flags(added_tokens: list[bytes]) -> bytes:
    """Build a lookup table from each byte value to its word boundary flags."""
    token_bytes = set(b"".join(added_tokens))
    lead_bytes = {token[0] for token in added_tokens}
    byte_sets = {
        _AFTER_SPACE: set(range(256)) - {*_SPACE, *_WIDE_SPACE_LEADS, *lead_bytes},
        _IS_SPACE: set(_SPACE) - token_bytes,
        _IS_LETTER: set(string.ascii_letters.encode()),
        _IS_STOP: set(b".,;:!?") - token_bytes,
    }
    return bytes(
        sum(flag for flag in byte_sets if byte in byte_sets[flag])
        for byte in range(256)
    )
