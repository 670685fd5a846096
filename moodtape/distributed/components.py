"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from moodtape.sources.scratch import materialize


def connected_components(edges: DataFrame, ordered_passes: int = 0) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with a representative node as ``component``.

    Each pass merges every node into the node with the lowest hash among itself and its neighbours.
    This removes a constant fraction of the nodes for any graph topology, so even a long chain converges
    in a logarithmic number of passes. Neighbours of high-degree nodes are aggregated map-side, and both
    sides of each join are materialized, which lets adaptive query execution split skewed partitions.

    The first ``ordered_passes`` passes compare node ids instead of hashes. A star centred on its
    smallest node then collapses in one pass, whereas hashing would only halve it.
    """
    edges = materialize(edges.filter(col("a") != col("b")))
    mappings = []
    for seed in count():
        mappings.append(
            materialize(
                _find_min_neighbours(edges, seed if seed >= ordered_passes else None)
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        next_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        labels = mapping.join(next_labels, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    priorities = {
        endpoint: lit(0) if seed is None else xxhash64(lit(seed), endpoint)
        for endpoint in "ab"
    }
    sort_keys = [
        struct(priority.alias("draw"), col(endpoint).alias("node"))
        for endpoint, priority in priorities.items()
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*sort_keys).alias("lower")
    )
    return candidates.groupBy("node").agg(F.min("lower").node.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        endpoint_mapping = mapping.select(col("node").alias(endpoint), "component")
        edges = (
            edges.join(endpoint_mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    cross_edges = edges.filter(col("a") != col("b"))
    return cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
