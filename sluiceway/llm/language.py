"""Word-level and document-level language identification, including for code-switched text.

A model is fitted on a bounded sample and then applied to each full text without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    xxhash64,
)

from sluiceway.llm import crf
from sluiceway.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from sluiceway.llm.crf import LanguageModel, Words
from sluiceway.llm.documents import select_id_and_text, text_or_empty
from sluiceway.llm.tasks import Columns, make_arrow_udf, map_batches

UNDETERMINED = "und"

# Matches up to twelve words (or chunks of very long words), each with its trailing whitespace.
_WORD_RUN_PATTERN = r"(?:\S{1,32}+\s{0,4}+){1,12}"
_RUNS_PER_DOCUMENT = 2


def fit_language_model(
    labelled_docs: DataFrame, sample_runs: int = 8000, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns; rows with a null in either yield no samples.

    At most `sample_runs` runs of twelve words are collected to the driver. They are sampled by hash
    from anywhere in the texts, roughly balanced across languages and across the distinct texts of
    each language. An empty sample gives a model with no languages. The model grows by 1 MiB per
    language, so more than `max_languages` labels raise a `ValueError`.
    """
    docs = labelled_docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    docs = docs.where("lang IS NOT NULL")
    language_counts = docs.groupBy("lang").count().take(max_languages + 1)
    if len(language_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    if not language_counts:
        return crf.fit([], [])

    docs_per_language = sample_runs / _RUNS_PER_DOCUMENT / len(language_counts)
    sample_fractions = create_map(
        *(
            lit(item)
            for lang, n in language_counts
            for item in (lang, docs_per_language / n)
        )
    )
    sampled_docs = docs.where(_hash_to_uniform("text") < sample_fractions[col("lang")])
    runs = sampled_docs.select(
        "lang",
        xxhash64("text").alias("source"),
        length("text").alias("size"),
        regexp_extract_all("text", lit(_WORD_RUN_PATTERN), 0).alias("runs"),
    ).select("lang", "source", "size", posexplode("runs").alias("at", "run"))
    priority = (_hash_to_uniform("source", "at") * col("size")).alias("priority")
    candidates = runs.select(
        priority, xxhash64("at", "source").alias("turn"), "run", "lang"
    )
    sample = sorted(
        row[1:]
        for row in candidates.distinct().orderBy(*candidates.columns).take(sample_runs)
    )
    return crf.fit([run for _, run, _ in sample], [lang for _, _, lang in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's dominant language, returning `doc_id`, `lang_pred` and `score`.

    The score is the expected fraction of all words in that language; ties go to the language that
    sorts first. Text that is null or has no letters is `und` with score 0, as is every text if the
    model has no languages. There is one output row per input row, including null ids and
    duplicates. Predictions use only the text, and other columns are dropped.
    """
    prediction = _predict_language(docs.sparkSession, model, col("text"))
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose language score is at least `min_score`, preserving all columns.

    Texts with no letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, model, text_or_empty())
    scored_docs = docs.select(struct("*").alias("row"), inline(array(prediction)))
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_docs.where(is_confident).select("row.*")


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each word's `doc_id`, zero-based `position`, most likely `lang` and its `probability`.

    `word` is lowercased and stripped of non-letters. Texts with no letters produce no rows.
    """
    if not model.languages:
        raise ValueError("The model knows no language.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def label_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        marginals = broadcast_model.value.marginals(words)
        return {
            "doc_id": batch["doc_id"].take(lengths_to_run_ids(words.lengths)),
            "position": concat_ranges(np.zeros_like(words.lengths), words.lengths),
            "word": words.spellings.take(words.sequence),
            "lang": pa.array(broadcast_model.value.languages).take(
                marginals.argmax(axis=1)
            ),
            "probability": np.minimum(marginals.max(axis=1), 1),
        }

    schema = "doc_id long, position long, word string, lang string, probability double"
    return map_batches(select_id_and_text(docs), label_batch, schema)


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        labels = [UNDETERMINED, *broadcast_model.value.languages]
        scores = np.zeros((len(texts), len(labels)))
        words = Words.of(texts)
        if len(words.sequence) and broadcast_model.value.languages:
            non_empty_rows = np.flatnonzero(words.lengths)
            starts = lengths_to_offsets(words.lengths)[non_empty_rows]
            totals = np.add.reduceat(
                broadcast_model.value.marginals(words), starts, dtype=float
            )
            scores[non_empty_rows, 1:] = totals / totals.sum(axis=1, keepdims=True)
        fields = [
            pa.array(labels).take(scores.argmax(axis=1)),
            scores.max(axis=1).round(4),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return make_arrow_udf(
        spark, predict_batch, "struct<lang_pred: string, score: double>"
    )(text)


def _hash_to_uniform(*columns: str) -> Column:
    """Hash the given columns to a deterministic number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(1 << 52)) / (1 << 52)
