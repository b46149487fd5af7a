"""Queries that run each operator with production settings on a full table in a dataset directory.

Large outputs, such as texts and token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from sluiceway.llm import (
    bpe,
    jaccard,
    language,
    lines,
    packing,
    search,
    secrets,
    token_files,
)
from sluiceway.llm.near_vectors import find_near_duplicate_vectors
from sluiceway.llm.substrings import remove_repeated_substrings
from sluiceway.llm.tokenizing import resolve_vocabulary_path
from sluiceway.session import scratch_path
from sluiceway.sources.datasets import dataset_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang` and any additional columns."""
    return spark.read.parquet(dataset_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(dataset_path(data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(
        docs, resolve_vocabulary_path(BYTE_BPE_FILE), packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard.jaccard_join(
        read_documents(spark, data_dir), words=4, threshold=0.85
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and report each document's removed and remaining text."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and summarize each document."""
    output_dir = scratch_path(spark, "token-files")
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, resolve_vocabulary_path(WORD_BPE_FILE), end_id=1
    )
    return token_files.read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(
        read_embeddings(spark, data_dir), min_cosine=0.93
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by integer inner product for every hundredth vector."""
    vector = search.quantize(col("embedding"), 1024).alias("vector")
    vectors_df = read_embeddings(spark, data_dir).select("vec_id", vector)
    return search.top_k(vectors_df.where("vec_id % 100 = 0"), vectors_df, k=10)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the corpus from training.

    Documents with a null id belong to neither the training set nor the holdout set.
    """
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 5
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(fold != 0))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line spans that occurred earlier in the corpus."""
    return lines.deduplicate_lines(read_documents(spark, data_dir), window=3)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position."""

    def checksum_chunks(chunks: DataFrame) -> DataFrame:
        checksum = crc32("ids").alias("ids_crc32")
        return chunks.select("doc_id", "start", "length", checksum, "doc_tokens")

    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_vocabulary_path(BYTE_BPE_FILE)
    return packing.pack_documents(
        docs,
        tokenizer_path,
        SEQUENCE_LENGTH,
        end_id=0,
        packed=True,
        shape=checksum_chunks,
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    pattern_kinds = (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)
    efficiency_test = secrets.TokenEfficiencyTest(
        resolve_vocabulary_path(BYTE_BPE_RANKS_FILE)
    )
    return secrets.find_secrets(
        read_documents(spark, data_dir), efficiency_test
    ).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secrets.RANDOM),
    )
