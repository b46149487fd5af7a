"""Exact Jaccard similarity self-join on word shingles, using rarest-first prefix filtering.

`shingles` sorts each document's set rarest first, `block_join` groups the sets that share a prefix
shingle, and `pair_filters` applies length, positional and suffix filters and verifies candidates.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, xxhash64

from sluiceway.llm.block_join import BlockJoin
from sluiceway.llm.classes import resolve_components
from sluiceway.llm.documents import with_document_key
from sluiceway.llm.shingles import build_ranked_sets
from sluiceway.llm.tasks import stage
from sluiceway.operators.totals import summarize


def jaccard_join(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, block_sets: int = 256
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles`, `component_id` and `n_links`.

    ASCII letters are lowercased and text is split on ASCII whitespace. A document's shingle set
    holds every distinct sequence of `words` consecutive words, or a single shingle of all its words
    if it has fewer. Two documents are linked if their Jaccard similarity is at least `threshold`,
    and `component_id` is the minimum `doc_id` in the connected component.

    Text that is null or has no words has an empty set and no links. Every row counts as a document,
    so duplicate rows are linked to each other. Rows with null ids are included, but `component_id`
    is null only if every id in the component is null. Other columns are dropped. `block_sets`
    controls task size and does not affect the result.
    """
    components = _find_components(
        docs, words, threshold, block_sets, "doc_id", BlockJoin.all_links
    )
    return components.selectExpr(
        "doc_id", "size AS n_shingles", "first AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, block_sets: int = 256
) -> DataFrame:
    """Keep one row, with all its columns, per connected component of `jaccard_join`.

    The smallest id is kept (nulls last), with ties broken by a hash of the text and then the other
    columns. Documents without words are deduplicated only on id and text. Links are not counted, so
    comparisons within a large group of near duplicates stop once it is known to be connected.
    """
    components = _find_components(
        docs, words, threshold, block_sets, "doc", BlockJoin.connecting_links
    )
    representative_keys = stage(
        components.where("doc = first").select("doc"), "winners"
    )
    row_hash = xxhash64(col("row").cast("string"))
    unique_docs = summarize(
        with_document_key(docs), ["doc"], row=min_by("row", row_hash)
    )
    return unique_docs.join(representative_keys, "doc", "left_semi").select("row.*")


def _find_components(
    docs: DataFrame,
    words: int,
    threshold: float,
    block_sets: int,
    key: str,
    find_edges: Callable[[BlockJoin], DataFrame],
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be in (0, 1]."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    shingle_sets = stage(
        build_ranked_sets(docs, words, exact_threshold), "shingle-sets"
    )
    edges = find_edges(BlockJoin(shingle_sets, exact_threshold, block_sets))
    return resolve_components(shingle_sets.select(key, "node", "size"), edges, key)
