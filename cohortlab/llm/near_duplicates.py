"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every table. Here each document gets a few *half keys* of two minhashes
each, and every pair of half keys forms the key of one table (Andoni and Indyk, "Near-optimal hashing algorithms",
2006). This gives 190 tables from 40 minhashes, where standard banding would need 760. The probability that two sets
collide in no table is 2e-6 at a similarity of 0.75, and 5e-8 at 0.8.

Identical sets are deduplicated first. Buckets are never expanded into all pairs: each set is verified against one
leader. If a bucket still spans several groups, ``shingle_sets.complete`` finds the remaining edges exactly.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import to_list_array, sizes_to_offsets, scramble
from cohortlab.llm.corpus import (
    ROW_KEY,
    Columns,
    annotate,
    select_keyed_rows,
    select_keyed_texts,
    row_key_columns,
    working_tables,
)
from cohortlab.llm.crowds import find_hot_join_keys
from cohortlab.llm.shingle_sets import (
    Groups,
    SimilarityConfig,
    complete,
    verify_candidate_pairs,
)
from cohortlab.relational.skew import HotKeys, join_lookup
from cohortlab.sources.scratch import materialize

_MINHASHES_PER_HALF = 2


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_half_keys: int = 20,
) -> DataFrame:
    """Find connected components of documents with similar shingle sets. Every edge is verified on the full sets.

    Returns, for each row, ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the group) and ``kept``
    (whether that is the row's own id). Documents without words match nothing. Duplicate rows get identical results.
    ``component_id`` is null only if the group has no non-null id.
    """
    component = F.col("first.doc_id")
    return _assign_duplicate_groups(docs, similarity, n_half_keys).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_half_keys: int = 20,
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum id, preserving all columns."""
    canonical_keys = (
        _assign_duplicate_groups(docs, similarity, n_half_keys)
        .select(*(f"first.{name}" for name in ROW_KEY))
        .distinct()
    )
    return (
        select_keyed_rows(docs)
        .dropDuplicates(ROW_KEY)
        .join(canonical_keys, ROW_KEY, "left_semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, n_half_keys: int
) -> DataFrame:
    """Label each row with ``first``, the row key and id of its group's canonical row."""
    if n_half_keys < 2:
        raise ValueError("A table key needs two half keys.")
    row_ref = F.struct(*ROW_KEY, "doc_id")
    with working_tables(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(docs, similarity, n_half_keys))
        by_digest = sketches.where("n_shingles > 0").groupBy(
            "digest", "n_shingles", "halves"
        )
        sets = scratch.store(
            by_digest.agg(F.min(row_ref).alias("first")).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        buckets = _compute_lsh_buckets(scratch.store(_find_shared_half_keys(sets)))
        hot_keys = find_hot_join_keys(buckets, "bucket")
        members = scratch.store(_get_bucket_members(buckets, hot_keys))
        candidates = sets.join(members.select("node").distinct(), "node").select(
            "node", "n_shingles", "first.*"
        )
        nodes = scratch.store(
            select_keyed_texts(docs).join(candidates, ROW_KEY).dropDuplicates(ROW_KEY)
        )

        groups = Groups(
            verify_candidate_pairs(
                scratch.store(_select_best_leaders(members)), nodes, similarity
            )
        )
        unresolved = scratch.store(
            nodes.join(_find_sets_in_mixed_buckets(members, groups, hot_keys), "node")
        )
        groups = complete(groups, unresolved, similarity, scratch)

        labelled_nodes = groups.label(nodes.select("node", row_ref.alias("first")))
        canonical_by_group = labelled_nodes.groupBy("component").agg(
            F.min("first").alias("group_first")
        )
        canonical_by_node = join_lookup(
            labelled_nodes, canonical_by_group, "component"
        ).select("node", "group_first")
        canonical_by_set = sets.join(canonical_by_node, "node", "left").select(
            "digest.*", "group_first", "first"
        )
        rows = sketches.select(*ROW_KEY, "doc_id", "n_shingles", "digest.*")
        joined = find_hot_join_keys(rows, "high").join(
            rows, canonical_by_set, "left", also_on=["low"]
        )
        canonical_row = F.coalesce("group_first", "first", row_ref).alias("first")
        return materialize(joined.select("doc_id", "n_shingles", canonical_row))


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, n_half_keys: int
) -> DataFrame:
    """Compute the size, 128-bit digest and half keys of each row's shingle set."""
    # Shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        scramble(np.arange(n_half_keys * _MINHASHES_PER_HALF)) | np.uint64(1)
    ).reshape(n_half_keys, -1)

    def sketch_batch(texts: pa.Array) -> Columns:
        sets = similarity.sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        half_keys = np.zeros((len(sets), n_half_keys), np.uint64)
        for key_idx, key_multipliers in enumerate(multipliers):
            minhashes = (
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in key_multipliers
            )
            half_keys[sizes > 0, key_idx] = sum(map(scramble, minhashes))
        digests = np.frombuffer(
            b"".join(blake2b(shingles, digest_size=16).digest() for shingles in sets),
            np.int64,
        )
        return {
            "n_shingles": sizes,
            "digest": pa.StructArray.from_arrays(
                [digests[::2], digests[1::2]], ["high", "low"]
            ),
            "halves": to_list_array(
                half_keys.view(np.int64).ravel(), n_half_keys * np.arange(len(sets) + 1)
            ),
        }

    schema = "n_shingles long, digest struct<high: long, low: long>, halves array<long>"
    return annotate(
        docs.select(*row_key_columns(), "doc_id", "text"),
        sketch_batch,
        schema,
        consume=True,
    )


def _find_shared_half_keys(sets: DataFrame) -> DataFrame:
    """Return the half keys each set shares with others. Only these can form a shared bucket; most sets have none."""
    keys = sets.select("node", "n_shingles", F.explode("halves").alias("half"))
    shared = find_hot_join_keys(keys, "half").join(
        keys, keys.groupBy("half").count().where("count > 1"), "left_semi"
    )
    shared_by_set = shared.groupBy("node", "n_shingles").agg(
        F.sort_array(F.collect_list("half")).alias("halves")
    )
    return shared_by_set.where(F.size("halves") > 1)


def _compute_lsh_buckets(sets: DataFrame) -> DataFrame:
    """Compute one LSH ``bucket`` for each pair of a set's half keys."""
    return (
        sets.select("*", F.posexplode("halves").alias("position", "half"))
        .withColumn(
            "later_half",
            F.explode(F.slice("halves", F.col("position") + 2, F.size("halves"))),
        )
        .select(F.xxhash64("half", "later_half").alias("bucket"), "node", "n_shingles")
    )


def _get_bucket_members(buckets: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for buckets with more than one set.

    The leader is the smallest set: among documents that are mostly one template, it is the most similar to the rest.
    """
    rank = F.shiftleft("n_shingles", 32) + F.hash("node")
    leaders = buckets.groupBy("bucket").agg(
        F.min_by("node", rank).alias("leader"), F.count("*").alias("size")
    )
    return hot_keys.join(buckets.drop("n_shingles"), leaders.where("size > 1")).drop(
        "size"
    )


def _select_best_leaders(members: DataFrame) -> DataFrame:
    """Pair each set with the most frequent leader of its buckets, excluding itself, as ``other``."""
    pair_counts = members.where("node <> leader").groupBy("node", "leader").count()
    return pair_counts.groupBy("node").agg(
        F.max_by("leader", F.struct("count", "leader")).alias("other")
    )


def _find_sets_in_mixed_buckets(
    members: DataFrame, groups: Groups, hot_keys: HotKeys
) -> DataFrame:
    """Return the sets that share a bucket with a set from another group."""
    by_bucket = groups.label(members).groupBy("bucket")
    mixed_buckets = by_bucket.agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    ).where("is_mixed")
    return (
        hot_keys.join(members.drop("leader"), mixed_buckets, "left_semi")
        .select("node")
        .distinct()
    )
