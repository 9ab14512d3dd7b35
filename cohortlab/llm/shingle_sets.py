"""Exact shingle-set similarity: verifying candidate pairs and finding missing edges between known groups.

``nodes`` has one row per set, with a ``node`` ID, ``n_shingles`` and ``text``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.arrays import changes, factorize, rolling_hashes
from cohortlab.llm.corpus import (
    BATCH_BYTES,
    Columns,
    split_batches,
    map_arrow_partitions,
    map_arrow_batches,
)
from cohortlab.llm.crowds import find_hot_join_keys
from cohortlab.llm.texts import Texts
from cohortlab.relational.components import connected_components
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.relational.skew import HotKeys
from cohortlab.sources.scratch import ScratchSpace

# Target comparisons per prefix entry in a pass of ``complete``, and minimum growth factor of its sample fraction.
_COMPARISONS_PER_ENTRY, _GROWTH = 16, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and match threshold: two documents match if their Jaccard similarity is at least ``percent``/100.

    A shingle set holds the distinct n-grams of ``shingle_words`` words as 64-bit hashes, after ASCII lowercasing. A
    shorter text is a single shingle, and a text without words has none.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word per shingle and a percentage from 1 to 100."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted shingle set of each text."""
        words = Texts.of(texts).lower().words()
        hashes, n = words.hashes(), self.shingle_words
        shingles = rolling_hashes(hashes, n)

        def build_shingle_set(start: int, stop: int) -> np.ndarray:
            if stop - start < n:
                return rolling_hashes(hashes[start:stop], max(stop - start, 1))
            sorted_shingles = np.sort(shingles[start : stop - n + 1])
            return sorted_shingles[changes(sorted_shingles)]

        return list(
            map(
                build_shingle_set,
                words.offsets[:-1].tolist(),
                words.offsets[1:].tolist(),
            )
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def largest_partner(self, size: Column, max_overlap: Column) -> Column:
        """Return the maximum size of a matching set that shares at most ``max_overlap`` shingles."""
        return F.floor(max_overlap * (100 + self.percent) / self.percent) - size


class Groups:
    """Connected components of an edge list with ``node`` and ``other`` columns."""

    def __init__(self, edges: DataFrame):
        self._labels = connected_components(edges, "node", "other")
        self._lookup = broadcast_if_small(self._labels)

    def merged_by(self, edges: DataFrame) -> "Groups":
        return Groups(
            edges.unionByName(self._labels.withColumnRenamed("component", "other"))
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``component`` of each row's node. An isolated node is its own component."""
        return df.join(self._lookup, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )


def verify_candidate_pairs(
    candidates: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full shingle sets meet the similarity threshold.

    Pairs with a hot join key are spread across tasks to avoid skew. Detecting hot keys rescans ``candidates``, so it
    should be materialized.
    """

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        (codes, texts), (other_codes, other_texts) = factorize(
            batch["text"]
        ), factorize(batch["other_text"])
        sets = similarity.sets(texts)
        other_sets = similarity.sets(other_texts)
        is_match = [
            similarity.holds(sets[i], other_sets[j]) for i, j in zip(codes, other_codes)
        ]
        return {
            name: batch[name].filter(pa.array(is_match)) for name in ("node", "other")
        }

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            verify_batch,
            split_batches(
                split_batches(batches, "text", BATCH_BYTES), "other_text", BATCH_BYTES
            ),
        )

    texts = nodes.select("node", "text")
    with_node_text = find_hot_join_keys(candidates, "node").join(candidates, texts)
    pairs = find_hot_join_keys(candidates, "other").join(
        with_node_text, texts.toDF("other", "other_text")
    )
    return map_arrow_partitions(pairs, verify_partition, "node long, other long")


def complete(
    groups: Groups,
    unresolved_nodes: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> Groups:
    """Merge groups until every edge among the unresolved nodes is accounted for.

    Uses prefix filtering: with shingles ordered rarest first, matching sets must share a prefix shingle (Xiao et al.,
    "Efficient similarity joins for near duplicate detection", 2008). Sets that share only boilerplate are pruned before
    pairing. Of the rest, only those outside a shingle's largest group probe for matches. If there are many, a sample
    goes first, as its edges usually merge the groups and save comparisons. The last pass always covers all that remain.
    """
    explode_shingles = partial(_explode_shingles, similarity=similarity)
    hot_keys = find_hot_join_keys(unresolved_nodes, "shingle", explode_shingles)
    prefix_index = scratch.store(
        _build_prefix_index(explode_shingles(unresolved_nodes), hot_keys, similarity)
    )
    sample_fraction = 0.0
    while sample_fraction < 1:
        cross_group = scratch.store(
            _filter_cross_group_entries(groups.label(prefix_index), hot_keys)
        )
        n_entries, n_comparisons = cross_group.agg(
            F.count("*"), F.sum(F.when(F.col("is_outsider"), F.col("size")))
        ).first()
        if not n_comparisons:
            break
        sample_fraction = max(
            _GROWTH * sample_fraction,
            _COMPARISONS_PER_ENTRY * n_entries / n_comparisons,
        )
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(sample_fraction)), 2**32)
            < sample_fraction * 2**32
        )
        probes = cross_group.where(F.col("is_outsider") & is_sampled).select(
            "shingle", F.struct("*").alias("seeker")
        )
        prefix_matches = hot_keys.join(cross_group, probes).where(
            "component <> seeker.component AND n_shingles <= seeker.reach AND seeker.n_shingles <= reach"
        )
        pair_cols = F.greatest("node", "seeker.node").alias("node"), F.least(
            "node", "seeker.node"
        ).alias("other")
        candidates = scratch.store(prefix_matches.select(*pair_cols).distinct())
        groups = groups.merged_by(
            verify_candidate_pairs(candidates, unresolved_nodes, similarity)
        )
        scratch.release(cross_group, candidates)
    return groups


def _explode_shingles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def explode_batch(batch: pa.RecordBatch) -> Columns:
        sizes = batch["n_shingles"].to_numpy()
        shingles = np.concatenate(similarity.sets(batch["text"])).view(np.int64)
        return {
            "node": batch["node"].to_numpy().repeat(sizes),
            "n_shingles": sizes.repeat(sizes),
            "shingle": shingles,
        }

    schema = "node long, n_shingles long, shingle long"
    return map_arrow_batches(
        nodes.select("node", "n_shingles", "text"), explode_batch, schema
    )


def _build_prefix_index(
    shingles: DataFrame, hot_keys: HotKeys, similarity: SimilarityConfig
) -> DataFrame:
    """Index the shingles that could be the rarest a set shares with a match, with its maximum size as ``reach``."""
    shared_shingles = shingles.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = hot_keys.join(shingles, shared_shingles).withColumn(
        "most_shared", F.row_number().over(frequency_window).cast("long")
    )
    size = F.col("n_shingles")
    max_overlap = F.col("most_shared")
    prefixes = ranked.where(100 * max_overlap >= similarity.percent * size)
    return prefixes.select(
        "shingle",
        "node",
        size,
        similarity.largest_partner(size, max_overlap).alias("reach"),
    )


def _filter_cross_group_entries(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Keep the entries whose shingle occurs in multiple groups and whose size bounds allow a match."""
    group_stats = entries.groupBy("shingle", "component").agg(
        F.count("*").alias("size"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.count("*").alias("n_groups"),
        F.sum("size").alias("size"),
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
        F.max_by("component", F.struct("size", "component")).alias("largest_group"),
    )
    joined = hot_keys.join(entries, shingle_stats.where("n_groups > 1")).where(
        "reach >= smallest AND n_shingles <= furthest"
    )
    return joined.select(
        *entries.columns,
        "size",
        (F.col("component") != F.col("largest_group")).alias("is_outsider"),
    )
