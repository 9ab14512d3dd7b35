"""Row numbers, running totals and lag/lead values for groups too large for a single task.

A window function sorts all rows of a key in one task. This module instead range-partitions a large
group into consecutive slices, processes each slice independently, and adjusts the results using
one-row summaries of the other slices. Only these summaries are windowed across the whole group.

Range boundaries come from random sampling, so the slices are materialized before being read twice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.relational.skew import HotKeys
from cohortlab.session import get_shuffle_partitions
from cohortlab.sources.scratch import materialize


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number (``position``) and the row count (``length``) of each group, or of the whole table."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    slices = materialize(sorted_df.withColumns(id_cols))
    summaries = slices.groupBy(*by, "_slice").agg(
        F.count("*").alias("size"), F.max("_row").alias("last_row")
    )
    group_window = Window.partitionBy(*by)
    offsets = summaries.select(
        *by,
        "_slice",
        (F.sum("size").over(group_window.orderBy("_slice")) - F.col("last_row")).alias(
            "_offset"
        ),
        F.sum("size").over(group_window).alias("length"),
    )
    joined = slices.join(broadcast_if_small(offsets), [*by, "_slice"])
    return joined.select(
        *df.columns, (F.col("_row") + F.col("_offset")).alias("position"), "length"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For a small ``n``, Spark's window group limit optimization prunes rows in each task before the shuffle.
    Once ``n`` reaches the threshold for that optimization, groups are numbered using range partitioning.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(group_col).orderBy(*order)),
        )
    else:
        ranked = with_row_number(df, order, [group_col])
    return ranked.where(F.col("position") <= n).select(
        *df.columns, F.col("position").cast("int").alias(rank_col)
    )


@dataclass(frozen=True)
class RunningWindowSpec:
    """The window columns to compute for each key. Each mapping is from output column to source column.

    The ``order`` columns must be non-null and uniquely identify a row within its key. The source columns of
    ``totals`` must also be non-null.
    """

    order: Sequence[str]
    number: str = "position"
    totals: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def per_key(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Add the window columns to skewed data. Only hot keys incur the cost of range partitioning."""
        regular_df, hot_df = hot_keys.split(df)
        result = self.windowed(regular_df, hot_keys.key)
        return (
            result.unionByName(self.sliced(hot_df, hot_keys.key))
            if hot_keys
            else result
        )

    def windowed(self, df: DataFrame, *by: str) -> DataFrame:
        """Add the window columns using standard window functions. Each group must fit in one task."""
        window = Window.partitionBy(*by).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {self.number: F.row_number().over(window).cast("long")}
            | {
                name: F.sum(source).over(running_window)
                for name, source in self.totals.items()
            }
            | {
                name: F.lag(source).over(window)
                for name, source in self.previous.items()
            }
            | {
                name: F.lead(source).over(window)
                for name, source in self.following.items()
            }
        )

    def sliced(self, df: DataFrame, key: str) -> DataFrame:
        """Add the window columns using range partitioning. Groups may be of any size."""
        slices = materialize(
            df.repartitionByRange(key, *self.order).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        joined = slices.join(
            broadcast_if_small(self._surroundings(slices, key)), [key, "_slice"]
        )
        # Hash partitioning would assign several slices to one task and leave others idle.
        partitioned = joined.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_slice"
        )

        def fill_boundary_value(is_boundary: Column, name: str) -> Column:
            return F.when(is_boundary, F.col(f"_around.{name}")).otherwise(F.col(name))

        is_first = F.col(self.number) == 1
        is_last = F.col(self.number) == F.col("_around.size")
        adjusted_cols = (
            {
                name: F.col(name) + coalesce_zero(f"_around.{name}")
                for name in (self.number, *self.totals)
            }
            | {name: fill_boundary_value(is_first, name) for name in self.previous}
            | {name: fill_boundary_value(is_last, name) for name in self.following}
        )
        return (
            self.windowed(partitioned, key, "_slice")
            .withColumns(adjusted_cols)
            .drop("_slice", "_around")
        )

    def _surroundings(self, slices: DataFrame, key: str) -> DataFrame:
        """Return each slice's row count, the totals of preceding slices, and the lag/lead values at its boundaries."""
        sort_key = F.struct(*self.order)
        summaries = slices.groupBy(key, "_slice").agg(
            F.count("*").alias(self.number),
            *(F.sum(source).alias(name) for name, source in self.totals.items()),
            *(
                F.max_by(source, sort_key).alias(name)
                for name, source in self.previous.items()
            ),
            *(
                F.min_by(source, sort_key).alias(name)
                for name, source in self.following.items()
            ),
        )
        window = Window.partitionBy(key).orderBy("_slice")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        slice_context = F.struct(
            F.col(self.number).alias("size"),
            *(
                F.sum(name).over(preceding_window).alias(name)
                for name in (self.number, *self.totals)
            ),
            *(F.lag(name).over(window).alias(name) for name in self.previous),
            *(F.lead(name).over(window).alias(name) for name in self.following),
        )
        return summaries.select(key, "_slice", slice_context.alias("_around"))
