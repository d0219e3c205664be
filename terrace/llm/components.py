"""Connected components using alternating star operations, based on Kiveris et al., 2014.

Each edge points from a ``node`` to a smaller ``parent``. One step contracts the edges within a
batch; the other redirects each edge to its minimum grandparent. Edges are partitioned by their
larger endpoint, which has few edges per node, and Spark can split the join on the smaller endpoint.
Even a component containing a third of all nodes therefore causes no task skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from terrace.llm.frames import checkpoint
from terrace.llm.tasks import Columns, map_partitions
from terrace.operators.joins import lookup

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root, the minimum node, as its ``parent``."""
    edges = checkpoint(_contract_edges(edges))
    while not _is_star_forest(edges):
        grandparents = (
            edges.groupBy("node")
            .agg(F.min("parent").alias("grandparent"))
            .toDF("parent", "grandparent")
        )
        redirected_edges = lookup(edges, grandparents, ["parent"]).select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        edges = checkpoint(_contract_edges(redirected_edges))
    return edges


def to_star_edges(edge_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce ``edge_arrays`` to a minimal edge set linking each node to the minimum node of its component.

    Edge arrays have two rows, one per endpoint.
    """
    edges = np.concatenate([np.empty((2, 0), np.int64), *edge_arrays], axis=1)
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def edges_to_columns(edges: np.ndarray) -> Columns:
    """Convert an edge array to columns matching ``EDGE_SCHEMA``."""
    return {"node": edges[0], "parent": edges[1]}


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            )
            n_buffered += batch.num_rows
            if n_buffered >= EDGES_PER_BATCH:
                yield edges_to_columns(to_star_edges(buffer))
                buffer, n_buffered = [], 0
        yield edges_to_columns(to_star_edges(buffer))

    return map_partitions(
        edges.repartition("node").sortWithinPartitions("node"),
        contract_partition,
        EDGE_SCHEMA,
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("n_links")
    )
    return degrees.filter("side = 0 AND n_links > 1").count() == 0
