"""Predicates and measures for order rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.money import coalesce_zero


def is_sale() -> Column:
    """Check whether the order is a sale. Excludes size exchanges and orders with a null exchange flag."""
    return F.col("is_size_exchange") == 0


def is_exchange() -> Column:
    return F.col("is_size_exchange") == 1


def has_customer_and_date() -> Column:
    """Check that the order has the customer id and date needed to include it in a customer's history."""
    return F.isnotnull("customer_id") & F.isnotnull("order_date")


def is_purchase() -> Column:
    """Check whether the order is a sale with a non-null customer id and date."""
    return is_sale() & has_customer_and_date()


def revenue() -> Column:
    return coalesce_zero("gross_revenue")


def margin() -> Column:
    """Return revenue minus cost of goods sold, or 0 if either is null."""
    return coalesce_zero(F.col("gross_revenue") - F.col("cogs"))


def sale_amount_or_zero(amount: Column) -> Column:
    """Return the amount for a sale, even if it is null, and 0 for any other order."""
    return F.when(is_sale(), amount).otherwise(0)
