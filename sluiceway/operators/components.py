"""Connected components of members that are transitively linked by shared tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.totals import summarize, with_group_totals
from sluiceway.session import materialize


def find_connected_groups(
    links: DataFrame, member_col: str, token_col: str
) -> DataFrame:
    """Return one row per member with `group_id` (the group's smallest member) and `group_size`.

    `links` pairs members with tokens; null tokens create no edges. It is read more than once, so
    checkpoint it if it is expensive to compute.

    Members sharing a token are connected to the smallest of them rather than pairwise, so a token
    with n members produces n edges, not n squared. Isolated members are excluded from the search.
    """
    links = links.select(col(member_col).alias("node"), col(token_col).alias("token"))
    non_null = links.where("token IS NOT NULL")
    bounds = summarize(non_null, ["token"], other=F.min("node"), last=F.max("node"))
    labels = label_components(
        join_null_safe(non_null, bounds.where("other < last"), ["token"])
    )
    linked = with_group_totals(
        labels, ["label"], group_id=F.min("node"), group_size=count("*")
    )
    members = links.select("node").distinct()
    return members.join(linked, "node", "left").select(
        col("node").alias(member_col),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each non-isolated node in a (`node`, `other`) edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the neighbour, itself included, with the
    lowest hash. This is expected to remove a constant fraction of the nodes regardless of graph
    shape, and repeats until no edges remain. The first iteration compares node values instead of
    hashes, which immediately resolves every star centred on its smallest node.
    """
    mappings = []
    edges = _stage_edges(edges)
    while not edges.isEmpty():
        mappings.append(
            materialize(_find_min_neighbours(edges, seed=len(mappings)), "merges")
        )
        edges = _stage_edges(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        relabelled = join_null_safe(
            mapping, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = relabelled.select("node", coalesce("final", "label").alias("label"))
    return materialize(labels, "labels") if mappings else labels


def _stage_edges(edges: DataFrame) -> DataFrame:
    """Materialize the deduplicated undirected edges in a scratch table, dropping self-loops."""
    endpoints = ("greatest(node, other) AS node", "least(node, other) AS other")
    return materialize(
        edges.where("node <> other").selectExpr(*endpoints).distinct(), "edges"
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(endpoint: str) -> Column:
        priority = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(priority.alias("priority"), col(endpoint).alias("label"))

    endpoints = map(build_candidate, ("node", "other"))
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), least(*endpoints).alias("end")
    )
    return summarize(candidates, ["node"], label=F.min("end")["label"])


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with the nodes they merge into."""
    joined = edges.join(labels.toDF("node", "a"), "node").join(
        labels.toDF("other", "b"), "other"
    )
    return joined.selectExpr("a AS node", "b AS other")
