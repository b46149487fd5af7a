"""Byte-level BPE encoding and decoding of full documents using streaming transducers.

Output matches the `tokenizers` library with `add_special_tokens=False` and
`skip_special_tokens=False`. Each operator runs in one pass without a shuffle and returns one row
per input row. Duplicate rows and null document ids are preserved, and other columns are dropped.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit

from sluiceway.llm.arrays import flatten_bytes, flatten_lists
from sluiceway.llm.documents import select_id_and_text
from sluiceway.llm.tasks import Columns, map_batches
from sluiceway.llm.tokenizing import (
    broadcast_vocabulary,
    build_token_ids_column,
    token_ids_type,
)
from sluiceway.llm.transducer import StreamDecoder, StreamEncoder, Vocabulary
from sluiceway.llm.word_cache import WordCache

_ID_BATCH_SIZE = 1 << 16


def encode(
    docs: DataFrame, tokenizer_path: str, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Tokenize texts of any length, returning `doc_id` and `ids`. Null or empty text has no tokens.

    If `round_trip` is set, also decode the ids into a `decoded` column in the same pass.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(vocab_broadcast.value)
        ids, offsets = flatten_lists(codec.encode(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "ids": build_token_ids_column(ids, offsets, packed),
            "decoded": codec.decode(ids, offsets) if round_trip else None,
        }

    schema = f"doc_id long, ids {token_ids_type(packed)}" + (
        ", decoded string" if round_trip else ""
    )
    return map_batches(select_id_and_text(docs), encode_batch, schema)


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, either packed binary or an array, returning `doc_id` and `text`.

    Null and out-of-vocabulary token ids are skipped. Invalid UTF-8 bytes, such as those from a
    sequence truncated mid-character, become U+FFFD.
    """
    vocab_broadcast = broadcast_vocabulary(encoded_docs.sparkSession, tokenizer_path)
    packed = dict(encoded_docs.dtypes)["ids"] == "binary"
    ids_col = col("ids") if packed else array_compact("ids")
    empty_ids = lit(b"") if packed else array().cast("array<int>")

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        if packed:
            data, byte_offsets = flatten_bytes(batch["ids"])
            ids, offsets = data.view("<u4"), byte_offsets // 4
        else:
            ids, offsets = flatten_lists(batch["ids"])
        return {
            "doc_id": batch["doc_id"],
            "text": _get_codec(vocab_broadcast.value).decode(ids, offsets),
        }

    ids_df = encoded_docs.select("doc_id", coalesce(ids_col, empty_ids).alias("ids"))
    return map_batches(ids_df, decode_batch, "doc_id long, text string")


class _Codec:
    """Columnar wrapper around the streaming encoder and decoder.

    The encoder carries no state between words, so each word's token ids are cached and reused
    for later occurrences.
    """

    def __init__(self, tokenizer_json: str):
        self._vocabulary = Vocabulary(tokenizer_json)
        self.encode = WordCache(self._transduce, self._vocabulary.added).encode

    def _transduce(self, words: list[str]) -> pa.ListArray:
        encoder = StreamEncoder(self._vocabulary)
        ids = [encoder.feed(word) + encoder.flush() for word in words]
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        decoder = StreamDecoder(self._vocabulary)

        def decode_document(token_ids: np.ndarray) -> str:
            starts = range(0, len(token_ids), _ID_BATCH_SIZE)
            chunks = [
                decoder.feed(token_ids[start : start + _ID_BATCH_SIZE])
                for start in starts
            ]
            return "".join(chunks) + decoder.flush()

        return [
            decode_document(token_ids) for token_ids in np.split(ids, offsets[1:-1])
        ]


@functools.lru_cache(maxsize=1)
def _get_codec(tokenizer_json: str) -> _Codec:
    return _Codec(tokenizer_json)
