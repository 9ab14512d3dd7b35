"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
Before each iteration, every task contracts its local edges, similar to a map-side combine, and
converged components are excluded from further iterations.

An edge always points from a ``node`` to a ``parent`` with a smaller id.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.relational.lookups import union_by_name
from cohortlab.relational.skew import HotKeys
from cohortlab.settings import CHUNK_ROWS
from cohortlab.sources.scratch import ScratchSpace, materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest id it is connected to. Root nodes are omitted."""
    edges = df.where(F.col(src_column) != F.col(dst_column)).select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("parent"),
    )
    chunk_rows = CHUNK_ROWS.get(df.sparkSession)
    converged_dfs = []
    with ScratchSpace(df.sparkSession) as scratch:
        edges = scratch.store(edges.distinct())
        while (n_edges := edges.count()) > chunk_rows:
            stars = scratch.store(_contract_local_components(edges, n_edges).distinct())
            scratch.release(edges)
            unconverged = scratch.store(_find_unconverged_parents(stars))
            hot_keys = HotKeys.find(stars, "parent")
            converged_dfs.append(
                materialize(hot_keys.join(stars, unconverged, "left_anti"))
            )
            large_star_edges = scratch.store(
                _large_star(hot_keys.join(stars, unconverged, "left_semi"), hot_keys)
            )
            edges = scratch.store(_small_star(large_star_edges).distinct())
            scratch.release(stars, unconverged, large_star_edges)
        # The remaining edges fit in one chunk, so local contraction resolves them completely.
        converged_dfs.append(materialize(_contract_local_components(edges, n_edges)))
    return union_by_name(converged_dfs).select(
        "node", F.col("parent").alias("component")
    )


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return parents that are not the root of a converged star, one whose children have no other edges."""
    endpoints = edges.select("node", F.lit(True).alias("is_child")).union(
        edges.select("parent", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    non_leaf_children = degrees.where("is_child AND degree > 1")
    unconverged_edges = edges.join(non_leaf_children, "node", "left_semi")
    return unconverged_edges.select(
        F.explode(F.array("node", "parent")).alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Attach each node's children to its smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = hot_keys.join(edges, grandparents, "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = HotKeys.find(edges, "node").join(edges, _get_min_parents(edges))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _contract_local_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Contract each bounded chunk of edges into star graphs with the same connectivity."""
    chunk_rows = CHUNK_ROWS.get(edges.sparkSession)

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        ids, indices = np.unique(
            np.concatenate([chunk["node"], chunk["parent"]]), return_inverse=True
        )
        endpoints = indices.reshape(2, -1)
        root = np.arange(len(ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        is_child = ids[root] != ids
        return pa.record_batch({"node": ids[is_child], "parent": ids[root][is_child]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= chunk_rows:
                yield contract_chunk(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield contract_chunk(buffer)

    # Coalesce because full chunks contract best, and sort so chunks are deterministic across task retries.
    coalesced = edges.coalesce(max(ceil(n_edges / chunk_rows), 1))
    return coalesced.sortWithinPartitions("parent", "node").mapInArrow(
        contract_partition, "node long, parent long"
    )
