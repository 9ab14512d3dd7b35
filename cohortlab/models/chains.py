"""Markov chain models of buyers' order channels and recency."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import month_index, ascending_sequence
from cohortlab.functions.money import safe_divide, total
from cohortlab.operators import facts
from cohortlab.operators.buyers.history import PURCHASE_SORT_KEY
from cohortlab.relational.lookups import collect_summary, create_local_df
from cohortlab.relational.sequences import RunningWindowSpec
from cohortlab.relational.skew import HotKeys
from cohortlab.sources.schemas import DOUBLE, INT, LONG, build_schema

_CHANNEL_MIX_SCHEMA = build_schema(
    channel_id=LONG,
    moves_out=LONG,
    moves_in=LONG,
    stay_rate=DOUBLE,
    long_run_share=DOUBLE,
)
_STATE_VALUES_SCHEMA = build_schema(
    recency_state=INT,
    observations=LONG,
    purchase_rate=DOUBLE,
    next_month_margin=DOUBLE,
    future_value=DOUBLE,
)


def count_channel_transitions(orders: DataFrame) -> DataFrame:
    """Count transitions from ``from_channel_id`` to ``to_channel_id`` between a buyer's consecutive purchases."""
    purchases = facts.purchases(orders).selectExpr(
        "customer_id", *PURCHASE_SORT_KEY, "order_channel_id AS to_channel_id"
    )
    window_spec = RunningWindowSpec(
        PURCHASE_SORT_KEY, previous={"from_channel_id": "to_channel_id"}
    )
    transitions = window_spec.per_key(
        purchases, HotKeys.find(orders, "customer_id")
    ).where(F.col("position") > 1)
    return transitions.groupBy("from_channel_id", "to_channel_id").agg(
        F.count("*").alias("moves")
    )


def channel_long_run_mix(
    orders: DataFrame, channels: DataFrame, restart_prob: float = 0.01
) -> DataFrame:
    """Compute each channel's long-run share of purchases as the Markov chain's stationary distribution.

    Channels with no outgoing transitions get uniform transition probabilities. A uniform restart with
    probability ``restart_prob`` makes the solution unique. Purchases on unknown channels are skipped.
    """
    ids = sorted(
        row.channel_id for row in collect_summary(channels.select("channel_id"))
    )
    n_channels = len(ids)
    index_by_id = {channel_id: i for i, channel_id in enumerate(ids)}
    counts = np.zeros((n_channels, n_channels), dtype=np.int64)
    for source, target, count in collect_summary(
        count_channel_transitions(orders.where(F.col("order_channel_id").isin(ids)))
    ):
        counts[index_by_id[source], index_by_id[target]] = count
    outgoing = counts.sum(axis=1)
    uniform = np.ones(n_channels) / max(n_channels, 1)
    transitions = np.where(
        outgoing[:, None] > 0, counts / np.maximum(outgoing, 1)[:, None], uniform
    )
    shares = np.linalg.solve(
        np.eye(n_channels) - (1 - restart_prob) * transitions.T, restart_prob * uniform
    )
    stay_rates = [transitions[i, i] if outgoing[i] else None for i in range(n_channels)]
    return create_local_df(
        orders.sparkSession,
        zip(ids, outgoing, counts.sum(axis=0), stay_rates, shares),
        _CHANNEL_MIX_SCHEMA,
    )


def recency_transitions(
    orders: DataFrame, as_of: date, max_state: int = 12
) -> DataFrame:
    """Compute buyer-month counts and next-month purchase rate and margin by months since the last purchase.

    Buyers are observed at each month end before the month of ``as_of``. To avoid a row per buyer and
    month, gaps between purchase months are aggregated by length and then exploded into recency states.
    """
    last_month = month_index(F.lit(as_of))
    month = F.col("month")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    gaps = (
        facts.buyer_months(orders)
        .withColumn("month", month_index("order_month"))
        .where(month <= last_month)
        .select(
            (F.coalesce(F.lead(month).over(customer_window), last_month) - month).alias(
                "length"
            ),
            F.lead("margin").over(customer_window).alias("next_margin"),
        )
        .groupBy("length")
        .agg(
            F.count("*").alias("gaps"),
            F.count("next_margin").alias("ended"),
            F.sum("next_margin").alias("margin"),
        )
    )
    state = F.col("recency_state")
    gap_length = F.col("length")
    final_state = F.least(gap_length - 1, F.lit(max_state))
    observations = F.sum(
        F.col("gaps") * F.when(state == max_state, gap_length - max_state).otherwise(1)
    )
    return (
        gaps.withColumn(
            "recency_state", F.explode(ascending_sequence(F.lit(0), final_state))
        )
        .groupBy(state)
        .agg(
            observations.alias("observations"),
            safe_divide(
                total(F.when(state == final_state, F.col("ended"))), observations
            ).alias("purchase_rate"),
            safe_divide(
                total(F.when(state == final_state, F.col("margin"))), observations
            ).alias("next_month_margin"),
        )
    )


def recency_state_value(
    orders: DataFrame, as_of: date, monthly_discount: float = 0.99, max_state: int = 12
) -> DataFrame:
    """Compute the expected discounted future margin of a buyer in each recency state.

    A purchase resets a buyer to state 0, and an inactive month advances the state by one. The difference
    between two states' values is an upper bound on the value of reactivating a buyer.
    """
    states = sorted(collect_summary(recency_transitions(orders, as_of, max_state)))
    transitions = np.zeros((max_state + 1, max_state + 1))
    margins = np.zeros(max_state + 1)
    for state, _, purchase_rate, next_month_margin in states:
        transitions[state, 0] += purchase_rate
        transitions[state, min(state + 1, max_state)] += 1 - purchase_rate
        margins[state] = next_month_margin
    values = np.linalg.solve(
        np.eye(max_state + 1) - monthly_discount * transitions, margins
    )
    return create_local_df(
        orders.sparkSession,
        [(*row, values[row.recency_state]) for row in states],
        _STATE_VALUES_SCHEMA,
    )
