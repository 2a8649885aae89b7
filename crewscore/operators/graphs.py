"""Connected components.

Union-find first runs within each partition, on edge batches of bounded size. The results are merged with the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the longest path, and no step collects a node's full adjacency list.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from crewscore.folders import Folder, materialize_parquet
from crewscore.operators.joins import spread_join

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_LINKS = 500_000


def connected_components(links: DataFrame, batch_links: int = BATCH_LINKS) -> DataFrame:
    """Reduce ``(high, low)`` edges to one edge from each node to the smallest node in its component.

    The smallest node itself gets no row.
    """
    # Use Parquet because checkpoints propagate join size estimates, whose digit count grows exponentially per iteration.
    scratch_folder = Folder.scratch(links.sparkSession, "links")
    links = materialize_parquet(
        links.mapInArrow(partial(_compute_batch_components, batch_links), links.schema),
        scratch_folder,
    )
    while not _has_converged(links):
        links = materialize_parquet(
            _small_star(materialize_parquet(_large_star(links), scratch_folder)),
            scratch_folder,
        )
    return links


def _compute_batch_components(
    batch_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_links = [], 0
    for batch in batches:
        buffer.append(batch)
        n_links += batch.num_rows
        if n_links >= batch_links:
            yield _union_find(pa.Table.from_batches(buffer))
            buffer, n_links = [], 0
    if n_links:
        yield _union_find(pa.Table.from_batches(buffer))


def _union_find(links: pa.Table) -> pa.RecordBatch:
    """Run vectorized union-find, merging endpoint roots and compressing paths until no edge spans two trees."""
    nodes = pa.chunked_array(links["high"].chunks + links["low"].chunks).unique().sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in links.columns]
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(roots[non_roots])], links.schema
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return spread_join(links, min_neighbours, ["low"], ["high"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = spread_join(links, min_neighbours, ["high"], ["low"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, links_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("links_down").alias("links_down"), count("*").alias("n_links")
    )
    return degrees.filter("links_down AND n_links > 1").isEmpty()
