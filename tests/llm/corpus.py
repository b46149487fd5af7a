"""Small synthetic documents for the tests."""

import functools
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from sluiceway.llm.tokenizing import resolve_vocabulary_path

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = (
    "doc row node size start length ids spans first line lines shard score removed offset a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "x",
    "It's they'll we've don't 'tis!!'s  two   spaces\n\nand\r\n\ttabs \n",
    "ends in blank lines\n\n",
    "é à\u00a0\u00a0b \u2003 c\u3000\n\u0085d \u0301e ΟΔΟΣ İ \x1c\x00 ~ ~",
    "日本語のテキスト、句読点。🙂🙂 👩\u200d👩\u200d👧 \U00013460\U000323b0a",
    "before\n\n<|endoftext|> after <|endoftext|><|startoftext|>x<|endoftext",
    "12345 ½ 3.14, 1,000; a.b,c:d!e?",
]


def random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def edge_case_rows():
    """Return rows with edge-case and very long texts, an exact duplicate, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text("long", 60_000), "ab" * 3000]))
    duplicate_row = (50, random_text("twice", 60))
    same_id_rows = [(51, random_text("one", 50)), (51, random_text("other", 50))]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, random_text("nameless", 50)),
        (None, None),
    ]


def documents(spark, rows, **extra_columns):
    """Create a DataFrame from `(doc_id, text)` rows, adding the `COLLIDING_COLUMN_NAMES` columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    colliding_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in COLLIDING_COLUMN_NAMES
    }
    return spark.createDataFrame(
        pa.table(columns | colliding_columns | extra_columns)
    ).repartition(3)


def sample_rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values(), strict=True))


def sorted_tuples(rows):
    """Convert a DataFrame or an iterable of rows to plain tuples in a deterministic order."""

    def to_tuples(value):
        return (
            tuple(map(to_tuples, value)) if isinstance(value, list | tuple) else value
        )

    return sorted(
        to_tuples(rows.collect() if hasattr(rows, "collect") else list(rows)), key=repr
    )


@functools.cache
def library(name):
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def checksum(ids):
    return zlib.crc32(packed(ids))
