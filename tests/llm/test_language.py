import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluiceway.llm import queries
from sluiceway.llm.crf import forward_backward, compute_blockwise_marginals
from sluiceway.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    label_words,
)
from tests.llm.corpus import documents, sorted_tuples, edge_case_rows, random_text

# Synthetic languages that differ in their consonants.
ALPHABETS = {"aa": "aeioklmn", "bb": "aeiopqrs", "cc": "aeioжщюя"}


def generate_text(lang, seed, num_words):
    return random_text(f"{lang}{seed}", num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 10
    rows = [
        (doc_id, generate_text(lang, doc_id, 80)) for doc_id, lang in enumerate(langs)
    ]
    rows, langs = [*rows, (None, None), (1, "unlabelled")], [*langs, "aa", None]
    return fit_language_model(documents(spark, rows, lang=langs), sample_runs=300)


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 4, 3])
    emissions = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        weights = {
            path: emissions[positions, list(path)].prod()
            * math.prod(
                transitions[transition] for transition in itertools.pairwise(path)
            )
            for path in itertools.product(range(3), repeat=len(positions))
        }
        for path, weight in weights.items():
            marginals[positions, list(path)] += weight / sum(weights.values())
            for transition in itertools.pairwise(path):
                transition_counts[transition] += weight / sum(weights.values())
    actual = forward_backward(emissions, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("block", [1, 2, 7, 100])
def test_blockwise_marginals_match_forward_backward(block):
    rng = np.random.default_rng(2)
    lengths = np.array([0, 50, 1, 14])
    emissions = 1 + rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3)) + 99 * np.eye(3)
    expected, _ = forward_backward(emissions, lengths, transitions)
    actual = compute_blockwise_marginals(emissions, lengths, transitions, block)
    assert np.allclose(actual, expected, atol=1e-4)


def test_labels_each_word_in_code_switched_text(spark, model):
    true_langs = [lang for lang in ("aa", "cc", "bb", "aa") for _ in range(15)]
    text = " ".join(
        generate_text(lang, f"mixed{i}", 1) for i, lang in enumerate(true_langs)
    )
    words = sorted(
        label_words(documents(spark, [(1, text), (2, None)]), model).collect()
    )
    assert (
        sum(word.lang == lang for word, lang in zip(words, true_langs, strict=True))
        >= 56
    )


def test_transitions_resolve_ambiguous_word_from_context(spark, model):
    texts = [
        f"{generate_text(lang, 'x', 5)} aeio {generate_text(lang, 'y', 5)}"
        for lang in ALPHABETS
    ]
    rows = list(enumerate(texts))
    result_df = label_words(documents(spark, rows), model).where("word = 'aeio'")
    assert sorted_tuples(result_df.select("doc_id", "lang")) == list(
        enumerate(ALPHABETS)
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    rows = [*edge_case_rows(), (70, "123 ... \u0301 🙂")]
    result_rows = identify_languages(documents(spark, rows), model).collect()
    expected = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert sorted_tuples(
        (row.doc_id, row.lang_pred in ALPHABETS) for row in result_rows
    ) == sorted_tuples(expected)
    assert all(0.33 < row.score <= 1 or row[1:] == ("und", 0) for row in result_rows)


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text('aa', 1, 5000)} {generate_text('bb', 2, 15000)}"
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, round(row.score, 2)) == ("bb", 0.75)


def test_filter_keeps_only_documents_with_dominant_language(spark, model):
    expected_rows = [
        (1, generate_text("cc", "new", 40)),
        (None, generate_text("aa", "new", 40)),
    ]
    mixed_text = " ".join(generate_text(lang, "new", 30) for lang in ALPHABETS)
    docs_df = documents(spark, [*expected_rows, (2, mixed_text), (3, None), (4, "42")])
    assert sorted_tuples(
        filter_by_language_score(docs_df, model, 0.6)
    ) == sorted_tuples(documents(spark, expected_rows))


def test_model_fit_without_labels_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=pa.array([], pa.string()))
    empty_model = fit_language_model(empty_df)
    assert sorted_tuples(identify_languages(empty_df, empty_model)) == []
    assert sorted_tuples(
        identify_languages(documents(spark, [(1, "word")]), empty_model)
    ) == [(1, "und", 0)]
    filtered_df = filter_by_language_score(
        documents(spark, [(1, "word"), (2, "42"), (3, None)]), empty_model, 0.6
    )
    assert sorted_tuples(filtered_df.select("doc_id")) == [(1,)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    true_langs = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    masked_rows = [
        row | {"lang": "xx"} if row["doc_id"] in true_langs else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    result_rows = queries.language_id(spark, str(tmp_path)).collect()
    predictions = {row.doc_id: row.lang_pred for row in result_rows if row.held_out}
    assert len(result_rows) == len(rows) and predictions.keys() == true_langs.keys()
    assert sum(
        predictions[doc_id] == lang for doc_id, lang in true_langs.items()
    ) >= 0.96 * len(true_langs)
