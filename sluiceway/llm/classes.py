"""Compute each item's connected component and link count from edges between equivalence classes.

Similarity operators compare one representative per class of identical items, called a node. Tasks
never emit the matching pairs, only each node's link count and one edge that preserves connectivity.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sluiceway.llm.tasks import Columns, stage
from sluiceway.operators.components import label_components
from sluiceway.operators.joins import join_null_safe, union_all
from sluiceway.operators.totals import summarize, with_group_totals

EDGE_SCHEMA = "node binary, other binary, n_links long"


def build_spanning_edges(
    nodes: list[bytes],
    class_sizes: np.ndarray,
    pair_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Columns:
    """Reduce batches of node index pairs to one `EDGE_SCHEMA` row per linked node.

    `other` is the smallest node reachable through the pairs, and `n_links` is the sum of the class
    sizes of the node's neighbours.
    """
    link_counts = np.zeros(len(nodes), np.int64)
    sort_order = np.array(sorted(range(len(nodes)), key=nodes.__getitem__))
    labels = np.argsort(sort_order)
    for left, right in pair_batches:
        np.add.at(link_counts, left, class_sizes[right])
        np.add.at(link_counts, right, class_sizes[left])
        while (needs_merge := labels[left] != labels[right]).any():
            left = left[needs_merge]
            right = right[needs_merge]
            lower, higher = np.sort([labels[left], labels[right]], axis=0)
            np.minimum.at(labels, sort_order[higher], lower)
            while (labels != (parent_labels := labels[sort_order[labels]])).any():
                labels = parent_labels
    linked_indices = np.flatnonzero(link_counts)
    return {
        "node": [nodes[i] for i in linked_indices],
        "other": [nodes[i] for i in sort_order[labels[linked_indices]]],
        "n_links": link_counts[linked_indices],
    }


def resolve_components(members: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Add each member's `n_links` and, as `first`, the minimum `key` of its connected component.

    Members with the same `node` are linked to each other; members with a null node have no links.
    `members` is read twice, so it should be materialized.
    """
    edges = stage(edges, "links")
    node_records = union_all(
        [
            members.where("node IS NOT NULL").select(
                "node", key, lit(1).alias("n_links")
            ),
            edges.select("node", "n_links"),
            label_components(edges),
        ]
    )
    nodes = summarize(
        node_records,
        ["node"],
        least=F.min(key),
        n=F.sum("n_links"),
        label=F.min("label"),
    )
    linked_nodes = nodes.where("n > 1").withColumn("label", coalesce("label", "node"))
    components = with_group_totals(
        stage(linked_nodes, "classes"), ["label"], first=F.min("least")
    )
    return join_null_safe(members, components, ["node"], "left").select(
        *members.columns,
        coalesce(col("n") - 1, lit(0)).alias("n_links"),
        coalesce("first", key).alias("first"),
    )
