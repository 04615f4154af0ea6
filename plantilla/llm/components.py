"""Find the connected components of an edge table and label each with its minimum id."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plantilla.llm.batches import Columns, map_partitions
from plantilla.operators.graphs import connected_components
from plantilla.operators.skew import lookup_join

_MAX_LINKS_IN_A_TASK = 1_000_000


def lowest_connected(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each node as ``doc_id``, with the minimum id in its connected component as ``class_id``.

    ``edges`` is a materialized table of ``src`` and ``dst``. Each task first contracts its edges, a bounded number at
    a time, into stars rooted at their minimum ids. The remaining graph is contracted iteratively across the cluster.
    """

    def contract_to_stars(edge_batches: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
        ids, inverse = np.unique(
            np.concatenate(edge_batches, axis=1), return_inverse=True
        )
        return ids, ids[merge_components(np.arange(len(ids)), *inverse.reshape(2, -1))]

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edge_batches, n_edges = [], 0
        for batch in batches:
            edge_batches.append((batch["src"].to_numpy(), batch["dst"].to_numpy()))
            n_edges += len(batch)
            if n_edges >= _MAX_LINKS_IN_A_TASK:
                yield contract_to_stars(edge_batches)
                edge_batches, n_edges = [], 0
        if edge_batches:
            yield contract_to_stars(edge_batches)

    components = connected_components(
        map_partitions(edges, contract_partition, "src long, dst long")
    )
    labels = components.groupBy("component").agg(F.min("node").alias("class_id"))
    labelled_nodes = lookup_join(components, labels, ["component"], ["node"])
    return checkpoint(labelled_nodes.select(col("node").alias("doc_id"), "class_id"))


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return updated ``roots`` (the minimum node in each node's component) after adding edges from ``a`` to ``b``."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a][roots_differ]
        b = roots[b][roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
