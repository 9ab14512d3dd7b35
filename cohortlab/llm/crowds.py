"""Detect hash keys that are skewed by boilerplate and heavy duplication, so that their rows can be salted.

The hot key list is estimated from a sample and capped in size. It affects only partitioning, never results.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.relational.lookups import create_local_df
from cohortlab.relational.skew import MAX_HOT_KEYS, HotKeys
from cohortlab.session import get_shuffle_partitions
from cohortlab.settings import SizeThreshold
from cohortlab.sources.schemas import INT, LONG, build_schema

# Row count threshold for salting a key. It is low because these rows contain or reference text.
HOT_KEY_ROWS = SizeThreshold("spark.cohortlab.crowdRows", 512)
# For a key at the threshold: its expected count in the sample, and its number of salt buckets.
_PROBE_HITS = 16
_SPLITS_AT_LIMIT = 4

Expansion = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewedKeys:
    """Hot 64-bit keys in ascending order, with each key's number of salt buckets in ``shares``."""

    keys: np.ndarray
    shares: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys) < np.searchsorted(
            self.keys, keys, "right"
        )

    def salts(self, keys: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's salt: a 1-based bucket chosen by the row's hash for a hot key, otherwise 0."""
        salts = np.zeros(len(keys), np.int64)
        is_hot = self.contains(keys)
        salts[is_hot] = (
            row_hashes[is_hot] % self.shares[np.searchsorted(self.keys, keys[is_hot])]
            + 1
        )
        return salts


def find_skewed_keys(
    df: DataFrame, key: str, expand: Expansion = lambda df: df
) -> SkewedKeys:
    """Detect hot values of the ``key`` column from a sample. ``expand`` transforms the sample before counting."""
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    min_count = min(_PROBE_HITS, threshold)
    frequent_df = (
        expand(df.sample(min_count / threshold, seed=0))
        .groupBy(key)
        .count()
        .where(F.col("count") >= min_count)
    )
    key_counts = np.array(
        sorted(frequent_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)), np.int64
    ).reshape(-1, 2)
    max_buckets = _SPLITS_AT_LIMIT * get_shuffle_partitions(df.sparkSession)
    return SkewedKeys(
        key_counts[:, 0],
        np.minimum(_SPLITS_AT_LIMIT * key_counts[:, 1] // min_count, max_buckets),
    )


def find_hot_join_keys(
    df: DataFrame, key: str, expand: Expansion = lambda df: df
) -> HotKeys:
    """Detect skewed keys and return them as ``HotKeys`` for a salted join."""
    skewed_keys = find_skewed_keys(df, key, expand)
    if not len(skewed_keys.keys):
        return HotKeys(key, None)
    bucket_counts = zip(skewed_keys.keys.tolist(), skewed_keys.shares.tolist())
    return HotKeys(
        key,
        F.broadcast(
            create_local_df(
                df.sparkSession, bucket_counts, build_schema(**{key: LONG}, _salts=INT)
            )
        ),
    )
