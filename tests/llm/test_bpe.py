import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluiceway.llm import bpe, queries, word_cache
from sluiceway.llm.queries import BYTE_BPE_FILE, WORD_BPE_FILE
from sluiceway.llm.tokenizing import tokenize_documents, resolve_vocabulary_path
from sluiceway.llm.transducer import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    compute_lookahead,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    library,
    reference_token_ids,
    edge_case_rows,
    packed,
    random_text,
    sample_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\u00a0\u2003'.,!~<|é日1\u0301",
    "'ll",
    "s",
    "re",
    "The",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + [fragment * 25 for fragment in TEXT_FRAGMENTS])
    | st.text(max_size=3),
    max_size=30,
).map("".join)
PROPERTY_TEST_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def read_vocabulary_definition(name):
    return Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_vocabulary_definition(BYTE_BPE_FILE))


def encode_in_chunks(vocabulary, text, chunk_size):
    encoder = StreamEncoder(vocabulary)
    encoded_chunks = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return [*itertools.chain(*encoded_chunks), *encoder.flush()]


def test_lookahead_matches_longest_merge_chain():
    chain = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert compute_lookahead(chain) == 4
    assert compute_lookahead(reversed(chain)) == 1
    assert compute_lookahead([]) == 0


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 12:
        pair = rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    config = json.loads(read_vocabulary_definition(BYTE_BPE_FILE))
    vocab_tokens = [*list(config["model"]["vocab"])[:256], *tokens[3:]]
    config["model"] |= {
        "merges": merges,
        "vocab": dict(zip(vocab_tokens, itertools.count())),
    }
    definition = json.dumps(config | {"added_tokens": []})
    text = "".join(rng.choices("abc", k=1500))
    assert (
        encode_in_chunks(Vocabulary(definition), text, 1)
        == Tokenizer.from_str(definition).encode(text).ids
    )


@PROPERTY_TEST_SETTINGS
@given(TEXTS, st.integers(1, 40))
def test_stream_encoder_matches_reference_for_any_chunk_size(
    vocabulary, text, chunk_size
):
    assert encode_in_chunks(vocabulary, text, chunk_size) == reference_token_ids(
        BYTE_BPE_FILE, text
    )


@pytest.mark.parametrize(
    "letters", ["a", " ", "\n ", "etaoinshr", "0123456789", "-=.'", "日本語"]
)
def test_encoder_buffer_stays_bounded_for_long_pretoken(vocabulary, letters):
    text = "".join(random.Random(1).choices(letters, k=6000))
    encoder, ids = StreamEncoder(vocabulary), []
    for start in range(0, len(text), 200):
        ids += encoder.feed(text[start : start + 200])
        assert encoder.held < vocabulary.lookahead + 160
    assert ids + encoder.flush() == reference_token_ids(BYTE_BPE_FILE, text)


@PROPERTY_TEST_SETTINGS
@given(st.lists(st.one_of(st.integers(90, 255), st.integers(0, 50300)), max_size=20))
def test_stream_decoder_matches_reference_on_invalid_utf8(vocabulary, ids):
    decoder = StreamDecoder(vocabulary)
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.flush()
    assert text == library(BYTE_BPE_FILE).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 2000)
    definition = read_vocabulary_definition(name)

    @PROPERTY_TEST_SETTINGS
    @given(
        st.lists(
            st.one_of(TEXTS, st.sampled_from(EDGE_CASE_TEXTS[1:])),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = tokenize_documents(definition, pa.array(texts), end_id=7)
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [[*reference_token_ids(name, text), 7] for text in texts]

    assert_matches_reference()


def test_context_dependent_tokenizer_encodes_full_texts():
    config = json.loads(read_vocabulary_definition(BYTE_BPE_FILE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {"max_length": 4, "strategy": "LongestFirst", "stride": 0}
    text = "One, two.\nThree " + random_text(1, 20)
    ids, _ = tokenize_documents(json.dumps(config), pa.array([text]), end_id=0)
    assert ids.tolist() == [*reference_token_ids(BYTE_BPE_FILE, " " + text), 0]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(read_vocabulary_definition(WORD_BPE_FILE))


@pytest.mark.parametrize("is_packed", [False, True])
def test_edge_case_rows_round_trip(spark, is_packed):
    rows = edge_case_rows()
    path = resolve_vocabulary_path(BYTE_BPE_FILE)
    encoded_df = bpe.encode(documents(spark, rows), path, is_packed)
    format_ids = packed if is_packed else list
    assert sorted_tuples(encoded_df) == sorted_tuples(
        (i, format_ids(reference_token_ids(BYTE_BPE_FILE, t))) for i, t in rows
    )
    assert sorted_tuples(bpe.decode(encoded_df, path)) == sorted_tuples(
        (i, t or "") for i, t in rows
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [64, None, -1, 99999])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert sorted_tuples(
        bpe.decode(encoded_df, resolve_vocabulary_path(BYTE_BPE_FILE))
    ) == [(1, ""), (2, "a")]


def test_empty_input_returns_no_rows(spark):
    path = resolve_vocabulary_path(BYTE_BPE_FILE)
    assert sorted_tuples(bpe.decode(bpe.encode(documents(spark, []), path), path)) == []


def test_round_trip_query_digests_match_reference(spark, sample_dir):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(BYTE_BPE_FILE, text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed(ids), text.encode())
        )
        return doc_id, len(ids), *digests

    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert sorted_tuples(result_df) == sorted_tuples(
        itertools.starmap(build_expected_row, sample_rows(sample_dir))
    )
