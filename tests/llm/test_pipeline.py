from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sluiceway.llm.queries import BYTE_BPE_FILE
from sluiceway.llm.tasks import stage
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sorted_tuples,
    library,
    edge_case_rows,
    random_text,
)

# Alphabets for two synthetic languages with different consonants.
NORTH, SOUTH = "aeioklmn", "aeiopqrs"


def make_labelled_documents(spark, rows):
    langs = pa.array(
        [None if i % 5 == 4 else "aa" for i in range(len(rows))], pa.string()
    )
    sizes = pa.array(
        [text if text is None else len(text) for _, text in rows], pa.int64()
    )
    return documents(spark, rows, lang=langs, n_chars=sizes)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {i: random_text(i, 120, SOUTH if i % 2 else NORTH) for i in range(40)}
    clean[40] = footer = "\n".join(
        random_text(f"footer{line}", 8, NORTH) for line in range(3)
    )
    body = random_text("body", 60, NORTH)
    secret_body = random_text("leak", 60, NORTH)
    dirty = {
        50: "12 34 !!",
        52: f"{random_text('half', 50, NORTH)} {random_text('half', 50, SOUTH)}",
        54: f"{body}\n{footer}",
        56: footer,
        58: replace_random_words(clean[0], 1, 1),
        60: clean[2],
        62: f"{secret_body} password=made-up-for-this-test",
    }
    labels = {doc_id: "south" if doc_id % 2 else "north" for doc_id in clean}
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": labels.get(doc_id),
            "n_chars": len(text),
        }
        for doc_id, text in (clean | dirty).items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decoded = {
        doc_id: library(BYTE_BPE_FILE).decode(ids[:-1])
        for doc_id, ids in token_ids.items()
    }
    assert decoded == clean | {54: body, 62: f"{secret_body} password=[REDACTED]"}
    assert len({row.sequence_id for row in pieces}) < len(pieces)


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("language_id", [0, 1, 2, 3, None]),
        ("line_dedup", []),
        ("jaccard_join", [50]),
        ("secret_scan", []),
    ],
)
def test_cleaning_stages_preserve_columns_of_edge_case_rows(spark, name, lost):
    docs = make_labelled_documents(spark, edge_case_rows())
    cleaned_df = stage(dict(corpus_pipeline.STAGES)[name](spark, docs, ""), name)
    assert cleaned_df.dtypes == docs.dtypes
    assert cleaned_df.where(
        "NOT n_chars <=> length(text) OR `a.b` <> 'extra'"
    ).isEmpty()
    ids = [row.doc_id for row in cleaned_df.collect()]
    assert sorted_tuples(ids + lost) == sorted_tuples(
        doc_id for doc_id, _ in edge_case_rows()
    )


def test_packing_includes_every_edge_case_row(spark):
    pieces = corpus_pipeline.pack_sequences(
        spark, make_labelled_documents(spark, edge_case_rows()), ""
    )
    assert pieces.where("start = 0").count() == len(edge_case_rows())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_labelled_documents(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
