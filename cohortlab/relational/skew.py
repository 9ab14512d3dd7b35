"""Handle data skew by distributing hot keys, such as a marketplace account, across many tasks.

Most operators aggregate before joining, so hot keys do not affect them. These helpers are for
operators that must preserve every row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.relational.lookups import is_broadcastable, create_local_df
from cohortlab.relational.partitions import (
    repartition_by_key,
    sort_merge_join,
    estimate_partition_count,
)
from cohortlab.session import get_shuffle_partitions
from cohortlab.settings import CHUNK_ROWS, HOT_KEY_ROWS
from cohortlab.sources.schemas import INT, build_schema

# Caps the broadcast list of hot keys. Any key left out has under 1/50,000 of the rows and is processed unsalted.
MAX_HOT_KEYS = 50_000
# Expected number of sampled rows for a key whose frequency equals the hot key threshold.
_PROBE_HITS = 400


@dataclass(frozen=True)
class HotKeys:
    """The high-frequency values of a key column, each with its number of salt buckets.

    The set of hot keys affects only partitioning, never results.
    """

    key: str
    salts: DataFrame | None

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys by sampling the key column. Pass an untransformed scan, which is cheapest to read."""
        spark = rows.sparkSession
        threshold = HOT_KEY_ROWS.get(spark)
        sample_threshold = min(_PROBE_HITS, threshold)
        sample_df = (
            rows.select(key).dropna().sample(sample_threshold / threshold, seed=0)
        )
        frequent_keys = (
            sample_df.groupBy(key).count().where(F.col("count") >= sample_threshold)
        )
        top_keys = frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
        if not top_keys:
            return cls(key, None)
        max_salts = 4 * get_shuffle_partitions(spark)
        salt_counts = [
            (value, min(ceil(4 * count / sample_threshold), max_salts))
            for value, count in top_keys
        ]
        return cls(
            key,
            F.broadcast(
                create_local_df(
                    spark, salt_counts, build_schema(sample_df.schema, _salts=INT)
                )
            ),
        )

    def __bool__(self) -> bool:
        return self.salts is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into rows with regular keys and rows with hot keys."""
        if not self:
            return rows, rows.limit(0)
        return rows.join(self.salts, self.key, "left_anti"), rows.join(
            self.salts, self.key, "left_semi"
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join, replicating each hot key's lookup rows for every salt.

        The salt is a hash of the row, so it is deterministic across task retries. Exact duplicates share
        a salt and should be collapsed first. ``tasks`` sets the partition count for ``sort_merge_join``.
        """
        join_keys = [self.key, *also_on]
        if not self:
            return sort_merge_join(rows, lookup, join_keys, how, tasks)
        num_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.hash(*rows.columns), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        salted_df = (
            rows.join(self.salts, self.key, "left")
            .withColumn("_salt", row_salt)
            .drop("_salts")
        )
        replicated_lookup = (
            lookup.join(self.salts, self.key, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return sort_merge_join(
            salted_df, replicated_lookup, [*join_keys, "_salt"], how, tasks
        ).drop("_salt")


def aggregate_by_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[[DataFrame], DataFrame],
    tasks: int | None = None,
) -> DataFrame:
    """Run a high-cardinality aggregation in partitions of bounded size. No group may span multiple keys.

    A map-side combine would buffer a whole file split and barely reduce it, so regular keys are repartitioned
    first. Hot keys still use the combine, so their raw rows are never shuffled to a single task. Null keys must
    be rare, or be filtered out by ``agg_func``.
    """
    tasks = tasks or estimate_partition_count(df)
    if not tasks:
        return agg_func(df)
    hot_keys = HotKeys.find(df, key)
    regular_df, hot_df = (subset.select(df.columns) for subset in hot_keys.split(df))
    aggregated = agg_func(repartition_by_key(regular_df, [key], tasks))
    return aggregated.unionByName(agg_func(hot_df)) if hot_keys else aggregated


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join possibly skewed rows to a lookup table. Broadcast the lookup if it is small; otherwise salt hot keys."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), [key, *also_on], how)
    return HotKeys.find(rows, key).join(rows, lookup, how, also_on)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Explode each row into ``count_col`` copies. Large counts are split into chunks distributed across tasks."""
    chunk_rows = CHUNK_ROWS.get(rows.sparkSession)
    count = F.col(count_col)
    chunk_starts = F.sequence(F.lit(1), count, F.lit(chunk_rows))
    chunks = rows.where(count > 0).withColumn("_start", F.explode(chunk_starts))
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + chunk_rows - 1, count)
    )
    partitioned = chunks.repartition(*chunks.columns)
    return partitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_start", "_copy"
    )
