"""Vocabulary file loading and tokenization with the `tokenizers` library.

Operators return token ids as `array<int>`, or *packed*: as a binary of little-endian unsigned
32-bit integers, which is far cheaper to transfer and hash.
"""

import functools
import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sluiceway.llm.arrays import binary_column, flatten_lists, list_column
from sluiceway.llm.word_cache import WordCache

_ID_LIST_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 256
_SEPARATOR = " ~"

# Tokenizer pipeline steps that process each word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, so that only the driver needs the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def token_ids_type(packed: bool) -> str:
    """Return the Spark type of a token ids column."""
    return "binary" if packed else "array<int>"


def build_token_ids_column(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    """Split `ids` at `offsets` into a column of type `token_ids_type(packed)`."""
    return (binary_column if packed else list_column)(
        ids.astype("<i4", copy=False), offsets
    )


def tokenize_documents(
    definition: str, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text, append `end_id`, and return the flattened ids and document offsets.

    `definition` is the content of a tokenizer file. No other special tokens are added, and the
    file's truncation and padding settings are ignored.
    """
    ids, offsets = flatten_lists(_get_library_encoder(definition).encode(texts))
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _LibraryEncoder:
    """Wrapper around `tokenizers.Tokenizer` that caches words when its pipeline allows it."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        use_cache = len(self._separator) == 1 and _is_wordwise(config)
        self._cache = WordCache(self._encode_words, added_tokens) if use_cache else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._cache.encode(texts)
            if self._cache
            else self._encode_each(texts.to_pylist())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(map(self._ids, texts), _ID_LIST_TYPE)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words, batching those with a leading space or newline to reduce call overhead."""
        is_batchable = np.array([word[0] in " \n" for word in words], bool)
        batches = itertools.batched(
            itertools.compress(words, is_batchable), _WORDS_PER_CALL
        )
        unbatched_ids = self._encode_each(
            list(itertools.compress(words, ~is_batchable))
        )
        ids = pa.concat_arrays([unbatched_ids, *map(self._encode_together, batches)])
        return ids.take(
            np.argsort(np.argsort(is_batchable, kind="stable"), kind="stable")
        )

    def _encode_together(self, words: tuple[str, ...]) -> pa.ListArray:
        ids = np.array(self._ids(_SEPARATOR.join(words)), np.int32)
        separator_indices = np.flatnonzero(ids == self._separator[0])
        if len(separator_indices) != len(words) - 1:
            return self._encode_each(list(words))
        end_offsets = np.append(separator_indices, len(ids)) - np.arange(len(words))
        return list_column(np.delete(ids, separator_indices), np.append(0, end_offsets))


_get_library_encoder = functools.lru_cache(maxsize=1)(_LibraryEncoder)


def _is_wordwise(config: dict) -> bool:
    """Return whether the tokenizer is known to encode each word independently."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config[component]
        return step.get(sequence_key, [step]) if step else []

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            step == _WORDWISE_SPLIT or is_byte_level(step) for step in pre_tokenizers
        )
        and any(step.get("use_regex", True) for step in pre_tokenizers)
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
        and not config["model"].get("dropout")
    )
