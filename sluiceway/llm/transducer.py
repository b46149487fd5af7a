"""Streaming byte-level BPE encoder and decoder, implemented as transducers with bounded state.

Berglund and van der Merwe show that a merge list needs only a bounded lookahead in
"Formalizing BPE Tokenization" (2023).
"""

import codecs
import itertools
import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from sluiceway.llm.arrays import flatten_bytes

# The byte-level BPE split pattern. Non-ASCII characters must first be mapped to their ASCII class.
_PRETOKENIZE_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
# The pattern needs fewer than this many characters of lookahead to find the end of a pre-token.
_PATTERN_LOOKAHEAD = 3

_CHARS_PER_CHUNK = 256
_NO_MERGE = sys.maxsize


def compute_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    The end of the input is unstable. A merge propagates that instability one token to the left if
    its right part may already be unstable, and a token merged from an unstable one is unstable too.
    The lookahead is the longest such chain through the merges, in rank order.
    """
    lookaheads = defaultdict(int)
    for left, right in merges:
        lookaheads[left] = max(lookaheads[left], len(left) + lookaheads[right])
        lookaheads[left + right] = max(lookaheads[left + right], lookaheads[left])
    return max(lookaheads.values(), default=0)


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_byte_level_bpe(config)
        model = config["model"]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self.longest_added = max(map(len, self.added), default=0)

        ids = model["vocab"] | self.added
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token_text, token_id in ids.items():
            self.tokens[token_id] = _token_to_bytes(token_text)
        self.token_column = pa.array(self.tokens, pa.large_binary())
        self._byte_ids = [
            ids[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        _validate_merge_order(merges)
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged = [ids[left + right] for left, right in merges]
        self.lookahead = compute_lookahead(
            (self.tokens[ids[left]], self.tokens[ids[right]]) for left, right in merges
        )

    def merge(self, data: bytes) -> list[int]:
        """Encode a short byte string, applying the lowest-rank merge first (leftmost on ties)."""
        get_rank = self._ranks.get
        byte_ids = self._byte_ids
        ids = [byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, _NO_MERGE) for pair in itertools.pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            ids[index] = token_id = self._merged[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], token_id), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((token_id, ids[index + 1]), _NO_MERGE)
        return ids


class StreamEncoder:
    """Encodes text in chunks of any size, emitting each token once later input cannot change it.

    Between calls it buffers a few characters that are not yet pre-tokenized, plus the bytes of an
    incomplete pre-token, up to the lookahead plus one token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._margin = vocabulary.longest_added + 2 * _PATTERN_LOOKAHEAD
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The total number of buffered characters and bytes."""
        return len(self._unsplit) + len(self._unmerged)

    def feed(self, text: str) -> list[int]:
        """Consume a chunk of text and return the token ids that are now stable."""
        stable_ids = []
        for start in range(0, len(text), _CHARS_PER_CHUNK):
            self._unsplit += text[start : start + _CHARS_PER_CHUNK]
            if len(self._unsplit) > self._margin:
                self._take_added_tokens(
                    stable_ids, spare=self._vocabulary.longest_added
                )
                self._take_settled_pieces(stable_ids)
        return stable_ids

    def flush(self) -> list[int]:
        """Return the remaining token ids at the end of a text and reset the encoder."""
        remaining_ids = []
        self._take_added_tokens(remaining_ids, spare=0)
        self._take_pieces(remaining_ids, len(self._unsplit), len(self._unsplit))
        return remaining_ids

    def _take_added_tokens(self, out: list[int], spare: int) -> None:
        """Emit through the last added token starting at least `spare` characters from the end."""
        search = self._vocabulary.added_pattern.search
        while (match := search(self._unsplit)) and match.start() + spare <= len(
            self._unsplit
        ):
            self._take_pieces(out, match.start(), match.start())
            out.append(self._vocabulary.added[match[0]])
            self._unsplit = self._unsplit[len(match[0]) :]

    def _take_pieces(self, out: list[int], scan_end: int, emit_end: int) -> None:
        """Pre-tokenize the buffer up to `scan_end` and emit pre-tokens that end by `emit_end`."""
        text, consumed = self._unsplit, 0
        ascii_text = text if text.isascii() else text.translate(_ASCII_CLASS_MAP)
        for pre_token in _PRETOKENIZE_PATTERN.findall(ascii_text, 0, scan_end):
            end = consumed + len(pre_token)
            if end > emit_end:
                break
            out += self._vocabulary.merge(self._unmerged + text[consumed:end].encode())
            self._unmerged, consumed = b"", end
        self._unsplit = text[consumed:]

    def _take_settled_pieces(self, out: list[int]) -> None:
        """Emit all complete pre-tokens, plus the stable prefix of a long incomplete one."""
        scan_end = max(len(self._unsplit) - self._vocabulary.longest_added, 0)
        self._take_pieces(out, scan_end, scan_end - _PATTERN_LOOKAHEAD)
        if len(self._unsplit) <= self._margin:
            return
        data = self._unmerged + self._unsplit[: -self._margin].encode()
        consumed = 0
        for token_id in self._vocabulary.merge(data):
            end = consumed + len(self._vocabulary.tokens[token_id])
            if end + self._vocabulary.lookahead > len(data):
                break
            out.append(token_id)
            consumed = end
        self._unmerged, self._unsplit = data[consumed:], self._unsplit[-self._margin :]


class StreamDecoder:
    """Decodes token ids in chunks of any size, emitting each character once its bytes are complete.

    It buffers one incomplete UTF-8 sequence of at most three bytes. Invalid bytes are replaced
    with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.token_column
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume a chunk of token ids and return the characters that are now complete."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        return self._advance(
            flatten_bytes(self._tokens.take(valid_ids))[0].tobytes(), final=False
        )

    def flush(self) -> str:
        """Decode any buffered bytes at the end of a text and reset the decoder."""
        return self._advance(b"", final=True)

    def _advance(self, data: bytes, final: bool) -> str:
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


class _AsciiClassMap(dict):
    """Maps a code point to an ASCII character of its class: letter, number, whitespace or other.

    The class comes from the `tokenizers` library, whose Unicode version may differ from Python's.
    """

    def __missing__(self, code: int) -> str:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self[code] = next(
            (probe for probe in "x0\t" if len(split(probe + chr(code))) == 1), "!"
        )
        return self[code]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map token characters to bytes. Printable bytes are unchanged; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


_ASCII_CLASS_MAP = _AsciiClassMap({code: chr(code) for code in range(128)})
_CHAR_TO_BYTE = _build_char_to_byte_map()


def _token_to_bytes(token_text: str) -> bytes:
    byte_values = [_CHAR_TO_BYTE.get(char) for char in token_text]
    return token_text.encode() if None in byte_values else bytes(byte_values)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer, can be streamed."
        )


def _validate_merge_order(merges: list) -> None:
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        token_ranks.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError(
            "A merge uses a token that a later merge makes, so no lookahead is known."
        )
