"""The six data quality checks, as summary counts and row-level details."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero, percent, total
from cohortlab.operators import facts
from cohortlab.relational.lookups import (
    broadcast_if_small,
    find_orphan_rows,
    union_by_name,
    with_key_exists_flag,
)
from cohortlab.relational.partitions import estimate_partition_count
from cohortlab.relational.skew import HotKeys, aggregate_by_key
from cohortlab.settings import DEFAULT_PROSPECT_FLOOR


class _ForeignKey(NamedTuple):
    check_name: str
    rows: DataFrame
    record_id: str
    key: str
    dimension: DataFrame
    dimension_key: str


def _build_foreign_keys(
    customers: DataFrame, orders: DataFrame, channels: DataFrame, months: DataFrame
) -> list[_ForeignKey]:
    customer_source = (customers, "customer_id")
    order_source = (orders, "order_id")
    channel_dim = (channels, "channel_id")
    month_dim = (months, "month_id")
    return [
        _ForeignKey(
            "customers_missing_channel_dim",
            *customer_source,
            "acquisition_channel_id",
            *channel_dim
        ),
        _ForeignKey(
            "orders_missing_channel_dim",
            *order_source,
            "order_channel_id",
            *channel_dim
        ),
        _ForeignKey(
            "customers_missing_month_dim",
            *customer_source,
            "acquisition_month_id",
            *month_dim
        ),
    ]


def _unpivot_checks(counts: DataFrame) -> DataFrame:
    """Unpivot a single row of counts into one row per check."""
    values = [F.col(name).cast("double") for name in counts.columns]
    return counts.unpivot([], values, "check_name", "issue_count")


def check_customer_ids(
    customers: DataFrame, orders: DataFrame, prospect_floor: int
) -> DataFrame:
    """Count duplicate customer ids and orphan order rows (unknown customer id below ``prospect_floor``)."""
    tagged_ids = union_by_name(
        [
            customers.selectExpr("customer_id", "true AS is_customer"),
            orders.where(F.col("customer_id") < prospect_floor).selectExpr(
                "customer_id", "true AS is_order"
            ),
        ]
    )
    counts_by_id = tagged_ids.groupBy("customer_id").agg(
        F.count("is_customer").alias("customer_rows"),
        F.count("is_order").alias("order_rows"),
    )
    issue_counts = counts_by_id.agg(
        F.count_if(F.col("customer_rows") > 1).alias("duplicate_customers"),
        total(F.when(F.col("customer_rows") == 0, F.col("order_rows"))).alias(
            "orphan_orders"
        ),
    )
    return _unpivot_checks(issue_counts)


def check_exchange_share(orders: DataFrame) -> DataFrame:
    """Compute size exchanges as a percentage of orders with a non-null exchange flag."""
    share = percent(F.sum("is_size_exchange"), F.count("is_size_exchange"), 2)
    return _unpivot_checks(orders.agg(share.alias("size_exchange_order_share_pct")))


def check_dimension_keys(
    customers: DataFrame, orders: DataFrame, channels: DataFrame, months: DataFrame
) -> DataFrame:
    """Count customer and order rows with a null or unknown channel or month, pre-aggregating by key."""
    checks = []
    for fk in _build_foreign_keys(customers, orders, channels, months):
        key_counts = fk.rows.groupBy(fk.key).count()
        flagged = with_key_exists_flag(
            key_counts, fk.key, fk.dimension, fk.dimension_key, "is_known"
        )
        checks.append(
            _unpivot_checks(
                flagged.where("NOT is_known").agg(total("count").alias(fk.check_name))
            )
        )
    return union_by_name(checks)


def data_quality_report(
    customers: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    months: DataFrame,
    prospect_floor: int = DEFAULT_PROSPECT_FLOOR,
) -> DataFrame:
    """Return ``check_name`` and ``issue_count`` for all six checks; a check with no issues reports 0."""
    return union_by_name(
        [
            check_customer_ids(customers, orders, prospect_floor),
            check_exchange_share(orders),
            check_dimension_keys(customers, orders, channels, months),
        ]
    )


def duplicate_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return duplicate customer ids with total and distinct row counts and the revenue a join would overcount."""
    duplicates = (
        facts.count_copies(customers)
        .groupBy("customer_id")
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )
    surplus_revenue = (F.col("row_count") - 1) * coalesce_zero("revenue")
    joined = duplicates.join(facts.order_totals(orders), "customer_id", "left")
    return joined.select(*duplicates.columns, surplus_revenue.alias("surplus_revenue"))


def with_customer_flag(
    df: DataFrame,
    customers: DataFrame,
    hot_keys: HotKeys,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``has_customer``, indicating whether the row's customer id exists in ``customers``."""
    customer_ids = (
        customers.select("customer_id")
        .distinct()
        .withColumn("has_customer", F.lit(True))
    )
    joined = hot_keys.join(
        df.where(F.isnotnull("customer_id")), customer_ids, "left", tasks=num_partitions
    )
    # Null join keys bypass the join: they never match and would all hash to one partition.
    return union_by_name([joined, df.where(F.isnull("customer_id"))]).fillna(
        {"has_customer": False}
    )


def orphan_orders(
    orders: DataFrame,
    customers: DataFrame,
    prospect_floor: int = DEFAULT_PROSPECT_FLOOR,
) -> DataFrame:
    """Return orders with no matching customer. Only kind ``orphan`` is an error; the other two are expected."""
    order_details = orders.select(
        "order_id", "customer_id", "order_date", "gross_revenue"
    )
    deduped = aggregate_by_key(order_details, "order_id", facts.count_copies)
    customer_id = F.col("customer_id")
    kind = (
        F.when(customer_id.isNull(), "anonymous")
        .when(customer_id >= prospect_floor, "prospect")
        .otherwise("orphan")
    )
    return (
        with_customer_flag(
            deduped,
            customers,
            HotKeys.find(orders, "customer_id"),
            estimate_partition_count(orders, customers),
        )
        .where("NOT has_customer")
        .select(*deduped.columns, kind.alias("orphan_kind"))
    )


def missing_dimension_keys(
    customers: DataFrame, orders: DataFrame, channels: DataFrame, months: DataFrame
) -> DataFrame:
    """Return records that fail a foreign key check, along with the missing dimension key."""
    violations = [
        find_orphan_rows(fk.rows, fk.key, fk.dimension, fk.dimension_key).select(
            F.lit(fk.check_name).alias("check_name"),
            F.col(fk.record_id).alias("record_id"),
            F.col(fk.key).alias("missing_key"),
        )
        for fk in _build_foreign_keys(
            customers, orders, broadcast_if_small(channels), broadcast_if_small(months)
        )
    ]
    return facts.count_copies(union_by_name(violations))


def double_submitted_orders(orders: DataFrame) -> DataFrame:
    """Find groups of orders that differ only by order id, e.g. when a checkout form is submitted twice.

    Deduplicating by order id does not remove these. Returns one row per group, with the revenue of all
    but one of its orders. Only purchases with non-null gross revenue are compared.
    """
    match_cols = [
        "customer_id",
        "order_date",
        "order_channel_id",
        "gross_revenue",
        "cogs",
    ]

    def group_matching_orders(purchases: DataFrame) -> DataFrame:
        return purchases.groupBy(*match_cols).agg(
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
            F.count("*").alias("orders"),
        )

    return (
        facts.aggregate_per_buyer(
            orders.where(F.isnotnull("gross_revenue")), group_matching_orders
        )
        .where(F.col("orders") > 1)
        .select(
            "first_order_id",
            "last_order_id",
            *match_cols[:3],
            "orders",
            "gross_revenue"
        )
        .withColumn("surplus_revenue", (F.col("orders") - 1) * F.col("gross_revenue"))
    )
