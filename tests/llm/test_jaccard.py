import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from sluiceway.llm.block_join import BlockJoin
from sluiceway.llm.jaccard import drop_near_duplicates, jaccard_join
from sluiceway.llm.pair_filters import RankedSets
from sluiceway.llm.shingles import prefix_length, build_ranked_sets
from sluiceway.llm.tasks import stage
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sorted_tuples,
    edge_case_rows,
    random_text,
)
from tests.llm.graphs import connected_components


def shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def brute_force_matches(rows, shingle_size, threshold):
    sets = [shingles(text, shingle_size) for _, text in rows]

    def is_similar(x, y):
        return sets[x] and len(sets[x] & sets[y]) >= threshold * len(sets[x] | sets[y])

    components = connected_components([doc_id for doc_id, _ in rows], is_similar)
    return [
        (row[0], len(shingle_set), *rest)
        for row, shingle_set, rest in zip(rows, sets, components, strict=True)
    ]


def make_near_duplicates():
    base_text = random_text("hub", 120)
    edit_chain = [random_text("chain", 150)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *edit_chain,
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(90)),
        *(
            f"{random_text('notice', 80)} {random_text(seed, seed)}"
            for seed in range(1, 30)
        ),
        *[
            "two words",
            "TWO\twords\n",
            "two",
            "É",
            "é",
            base_text.upper(),
            f"{base_text} {base_text}",
        ],
    ]
    ids = random.Random(2).sample(range(100, 1000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("seed", range(30))
def test_pair_filters_have_no_false_negatives(seed):
    rng = random.Random(seed)
    threshold = Fraction(random.Random(seed).choice([3, 5, 8, 10]), 10)
    shared_ranks = [
        sorted(rng.sample(range(14), rng.randint(1, 14))) for _ in range(60)
    ]
    sets = [
        (len(ranks) + num_unique, ranks)
        for ranks in shared_ranks
        for num_unique in [rng.choice([0, 0, 1, 2])]
    ]
    sets = [
        (size, ranks)
        for size, ranks in sets
        if prefix_length(size, threshold) > size - len(ranks)
    ]
    indices = np.arange(len(sets))
    ranked_sets = RankedSets(
        np.array([s[0] for s in sets]), [np.array(s[1]) for s in sets], threshold
    )

    def is_similar(x, y):
        overlap = len({*sets[x][1]} & {*sets[y][1]})
        return overlap >= threshold * (sets[x][0] + sets[y][0] - overlap)

    expected = [
        pair for pair in itertools.combinations(indices, 2) if is_similar(*pair)
    ]
    assert sorted(zip(*ranked_sets.similar(indices, indices), strict=True)) == expected


@pytest.mark.parametrize(
    ("words", "threshold", "block_sets"), [(4, "0.85", 8), (5, "0.8", 256)]
)
def test_join_matches_brute_force(spark, words, threshold, block_sets):
    rows = edge_case_rows() + make_near_duplicates()
    result_df = jaccard_join(
        documents(spark, rows), words, float(threshold), block_sets
    )
    assert sorted_tuples(result_df) == sorted_tuples(
        brute_force_matches(rows, words, Fraction(threshold))
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_text("edge", 23).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    result_df = jaccard_join(documents(spark, rows), words=4, threshold=0.85)
    assert sorted_tuples(result_df) == [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)]


def test_dedup_keeps_one_row_per_cluster_with_all_columns(spark):
    text = random_text("kept", 200)
    expected_rows = [
        (3, replace_random_words(text, 1, 1)),
        (8, random_text("alone", 30)),
        (5, None),
        (6, ""),
        (None, "no id"),
    ]
    duplicate_rows = [(7, text), (4, text), (None, text), expected_rows[1]]
    docs_df = documents(spark, expected_rows + duplicate_rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted_tuples(result_df) == sorted_tuples(documents(spark, expected_rows))


def test_dedup_keeps_one_document_per_cluster_across_blocks(spark):
    words = random_text("drift", 400).split()
    base_texts = [
        " ".join(words[start : start + 120]) for start in (0, 20, 40, 66, 250)
    ]
    texts = [
        replace_random_words(base_text, f"{seed}{base_text}", 1 + seed % 2)
        for base_text in base_texts
        for seed in range(30)
    ]
    connecting_texts = [
        " ".join(words[start : start + 120]) for start in (5, 10, 15, 25, 30, 35)
    ]
    rows = make_near_duplicates() + list(enumerate(texts + connecting_texts, 1000))
    result_df = drop_near_duplicates(documents(spark, rows), block_sets=6).select(
        "doc_id"
    )
    expected_ids = {
        component_id
        for _, _, component_id, _ in brute_force_matches(rows, 5, Fraction("0.8"))
    }
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(expected_ids)


def test_connecting_links_skips_most_pairs_in_dense_cluster(spark):
    base_text = random_text("hub", 200)
    threshold = Fraction("0.8")
    texts = sorted({replace_random_words(base_text, seed, 1) for seed in range(600)})
    num_docs = len(texts)
    docs_df = documents(spark, list(enumerate(texts)))
    join = BlockJoin(
        stage(build_ranked_sets(docs_df, 5, threshold), "sets"),
        threshold,
        block_sets=10,
    )
    links = join.connecting_links().collect()
    assert len({bytes(link.node) for link in links}) == num_docs
    assert sum(link.n_links for link in links) < num_docs * (num_docs - 1) / 5


def test_empty_input_returns_no_rows(spark):
    assert sorted_tuples(jaccard_join(documents(spark, []))) == []
