"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The steps never increase the edge count and converge in few iterations, even on long chains.
Between iterations each task also contracts its local edges (Park et al., 2016), which eliminates
most iterations. Edges point from a `node` to a smaller `parent`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import spool

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    pairs: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each `node` in the (a, b) pairs to its `root`, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    contract_partition = partial(_contract_batches, edges_in_memory=edges_in_memory)
    while True:
        # Sort so that a retried task contracts the same groups of edges.
        sorted_edges = edges.hint("rebalance", "parent").sortWithinPartitions(
            "parent", "node"
        )
        edges = spool(
            sorted_edges.mapInArrow(contract_partition, edges.schema).distinct()
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, min_grandparents, "parent", "left")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and reattach its other parents to that parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_join(edges, _get_min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    is_unconverged = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("unfinished"))
        .filter("unfinished")
        .isEmpty()
    )


def _contract_batches(
    batches: Iterator[pa.RecordBatch], edges_in_memory: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_in_memory:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Contract edges into stars with the same connectivity, using hooking and pointer jumping."""
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    endpoints = np.array(
        [pc.index_in(column, node_ids).to_numpy() for column in edges.columns]
    )
    roots = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    children = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids.take(children), "parent": node_ids.take(roots[children])}
    )
