"""Bootstrap confidence interval for revenue lift, which is too skewed for a normal approximation.

Sampling n members with replacement is a multinomial draw over an arm's distinct revenue values, and
a multinomial can be sampled in two stages: first allocate the draws to blocks of values, then sample
within each block. Blocks have a bounded size and are resampled in parallel, so the bootstrap
is exact and no task has to hold a whole arm in memory.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortlab.functions.draws import seeded_hash
from cohortlab.functions.money import safe_divide
from cohortlab.operators.mail.windows import (
    HOLDOUT,
    MAILED,
    TEST_KEYS,
    when_in_arm,
    compute_member_outcomes,
)
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.relational.partitions import (
    materialize_in_tasks,
    estimate_partition_count,
)
from cohortlab.settings import RESPONSE_DAYS, SEED
from cohortlab.sources.schemas import LONG, build_schema

ARM_KEYS = [*TEST_KEYS, "is_mailed"]
VALUES_PER_BLOCK = 2048
# The observed sample is stored at index 0 of the same array as the resamples.
_OBSERVED_SAMPLE_NO = 0


def _build_histogram_blocks(
    outcomes: DataFrame, values_per_block: int, num_partitions: int | None
) -> DataFrame:
    """Build each arm's revenue histogram and hash each distinct value into a ``block``."""
    cents = (F.col("revenue") * 100).cast("double").alias("cents")
    histogram = materialize_in_tasks(
        outcomes.groupBy(*ARM_KEYS, cents).agg(F.count("*").alias("members")),
        num_partitions,
    )
    block_counts = histogram.groupBy(*ARM_KEYS).agg(
        F.ceil(F.count("*") / values_per_block).alias("blocks")
    )
    block = F.pmod(F.xxhash64("cents"), "blocks")
    return histogram.join(broadcast_if_small(block_counts), ARM_KEYS).withColumn(
        "block", block
    )


def _allocate_block_draws(blocks: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Allocate each resample's ``draws`` across blocks, using only the block sizes (first stage)."""

    def allocate_arm_draws(arm_blocks: pd.DataFrame) -> pd.DataFrame:
        arm_blocks = arm_blocks.sort_values("block")
        rng = np.random.default_rng(int(arm_blocks.arm_seed.iloc[0]) % 2**64)
        arm_size = arm_blocks.members.sum()
        return arm_blocks.assign(
            draws=list(
                rng.multinomial(arm_size, arm_blocks.members / arm_size, resamples).T
            )
        )

    block_sizes = blocks.groupBy(*ARM_KEYS, "block").agg(
        F.sum("members").alias("members")
    )
    seeded = block_sizes.withColumn(
        "arm_seed", seeded_hash("bootstrap", seed, *ARM_KEYS)
    )
    return seeded.groupBy(*ARM_KEYS).applyInPandas(
        allocate_arm_draws, build_schema(seeded.schema, draws=ArrayType(LONG))
    )


def _resample_blocks(blocks: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return the number of members drawn and their revenue in cents, per block and ``sample_no``."""

    def resample_block(
        cents, members, draws, block, arm_seed
    ) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([int(arm_seed) % 2**64, 1 + block])
        counts = np.vstack([members, rng.multinomial(draws, members / members.sum())])
        return counts.sum(axis=1), (counts * cents).sum(axis=1)

    @F.pandas_udf("drawn array<long>, cents array<double>")
    def resample_udf(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [resample_block(*block) for block in zip(*columns)],
            columns=["drawn", "cents"],
        )

    sums = resample_udf("bins.cents", "bins.members", "draws", "block", "arm_seed")
    bins = blocks.groupBy(*ARM_KEYS, "block").agg(
        F.sort_array(F.collect_list(F.struct("cents", "members"))).alias("bins")
    )
    bins_with_draws = bins.join(
        _allocate_block_draws(blocks, resamples, seed), [*ARM_KEYS, "block"]
    )
    # Blocks are small in bytes but CPU-intensive, so repartition explicitly to stop Spark coalescing them by size.
    repartitioned = bins_with_draws.repartition(
        blocks.sparkSession.sparkContext.defaultParallelism, *ARM_KEYS, "block"
    )
    return (
        repartitioned.select(*ARM_KEYS, sums.alias("sums"))
        .select(
            *ARM_KEYS,
            F.posexplode(F.arrays_zip("sums.drawn", "sums.cents")).alias(
                "sample_no", "sum"
            )
        )
        .select(*ARM_KEYS, "sample_no", "sum.*")
    )


def holdout_bootstrap_interval(
    assignments: DataFrame,
    orders: DataFrame,
    window_days: int = RESPONSE_DAYS,
    resamples: int = 1000,
    seed: int = SEED,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return revenue lift, its bootstrap standard error and 95% percentile interval for each drop with both arms."""
    outcomes = compute_member_outcomes(assignments, orders, window_days)
    samples = _resample_blocks(
        _build_histogram_blocks(
            outcomes, values_per_block, estimate_partition_count(assignments, orders)
        ),
        resamples,
        seed,
    )
    mailed_mean, holdout_mean = (
        safe_divide(
            F.sum(when_in_arm(arm, "cents")), 100 * F.sum(when_in_arm(arm, "drawn"))
        )
        for arm in (MAILED, HOLDOUT)
    )
    lifts = (
        samples.groupBy(*TEST_KEYS, "sample_no")
        .agg((mailed_mean - holdout_mean).alias("lift"))
        .dropna(subset="lift")
    )
    is_observed = F.col("sample_no") == _OBSERVED_SAMPLE_NO
    resampled_lift = F.when(~is_observed, F.col("lift"))
    # Round the standard deviation because its floating-point error depends on row order.
    return lifts.groupBy(*TEST_KEYS).agg(
        F.max(F.when(is_observed, F.col("lift"))).alias("revenue_lift"),
        F.round(F.stddev_samp(resampled_lift), 8).alias("lift_se"),
        F.percentile(resampled_lift, 0.025).alias("lift_low"),
        F.percentile(resampled_lift, 0.975).alias("lift_high"),
    )
