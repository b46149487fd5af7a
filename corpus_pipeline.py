"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The
first four preserve the input columns, whatever their names, and recompute `n_chars` if that column
is present. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from sluiceway.llm import jaccard, language, lines, packing, secrets
from sluiceway.llm.queries import (
    BYTE_BPE_FILE,
    BYTE_BPE_RANKS_FILE,
    SEQUENCE_LENGTH,
    read_documents,
)
from sluiceway.llm.tasks import stage
from sluiceway.llm.tokenizing import resolve_vocabulary_path

MIN_LANGUAGE_SHARE = 0.6


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no dominant language, null text or no letters.

    The model is trained on the labels of the input documents. Rows with a null label or id are
    scored normally, and duplicate rows are kept or dropped together. If no document is labelled,
    the model has no languages and every text that contains a letter is kept.
    """
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs), MIN_LANGUAGE_SHARE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents left empty as a result.

    Null and short texts pass through unchanged, null ids sort last, and duplicate rows get the
    same result.
    """
    return _update_char_count(lines.remove_repeated_lines(docs, window=3))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates using a Jaccard threshold of 0.8 on five-word shingles.

    Each cluster keeps its lowest id, nulls last, and duplicate rows collapse to one. Null and
    empty texts never match and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and random strings. All rows are kept and null texts are unchanged."""
    efficiency_test = secrets.TokenEfficiencyTest(
        resolve_vocabulary_path(BYTE_BPE_RANKS_FILE)
    )
    return _update_char_count(secrets.redact_secrets(docs, efficiency_test))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its packed token `ids` and position in a 1,024-token sequence.

    All rows are packed, including null ids and duplicates. Null or empty text yields only the
    end-of-text token.
    """

    def with_checksum(chunks: DataFrame) -> DataFrame:
        return chunks.withColumn("ids_crc32", crc32("ids"))

    return packing.pack_documents(
        docs,
        resolve_vocabulary_path(BYTE_BPE_FILE),
        SEQUENCE_LENGTH,
        end_id=0,
        packed=True,
        shape=with_checksum,
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", length("text").cast(dtype)) if dtype else docs
