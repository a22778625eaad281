"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillcast.llm.lookups import LookupTable, materialize_lookup
from tillcast.sources.scratch import stage

# The number of edges a single task can process in about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> LookupTable:
    """Return `node` and `component` for every node in an edge list of two long columns.

    The graph is contracted on the cluster, each iteration merging every node into a neighbourhood,
    until at most `edges_per_task` edges remain. A single task then computes the components of the
    remaining graph. Each component is labelled with the id of one of its nodes.
    """
    return _compute_components(edges.toDF("left", "right"), edges_per_task, seed=0)


def _compute_components(
    edges: DataFrame, edges_per_task: int, seed: int
) -> LookupTable:
    with stage(edges, "links", links=count("*")) as staged:
        if staged.metrics["links"] <= edges_per_task:
            local_components = staged.rows.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            )
            return materialize_lookup(local_components, "components")

        with materialize_lookup(
            _assign_centres(staged.rows, seed), "neighbourhoods"
        ) as centres:
            contracted = staged.rows
            for endpoint in ("left", "right"):
                contracted = centres.attach(
                    contracted.withColumnRenamed(endpoint, "node"), "node"
                )
                contracted = contracted.drop("node").withColumnRenamed(
                    "centre", endpoint
                )
            contracted = contracted.filter(col("left") != col("right")).select(
                least("left", "right").alias("left"),
                greatest("left", "right").alias("right"),
            )
            with _compute_components(
                contracted.distinct(), edges_per_task, seed + 1
            ) as components:
                members = components.attach(
                    centres.rows.toDF("member", "node"), "node", "left"
                )
                labels = members.select("member", coalesce("component", "node"))
                return materialize_lookup(
                    labels.toDF("node", "component"), "components"
                )


def _assign_centres(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a centre: whichever of it and its neighbours has the lowest seeded hash."""
    min_endpoint = least(
        *[
            struct(
                xxhash64(lit(seed), endpoint).alias("order"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("left", "right")
        ]
    )
    endpoints = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first").node.alias("centre"))


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
