"""Entry points for running the streaming jobs on a warehouse directory.

Each reads its input table as a file stream, processes all new files, and returns its output table.
Calling it again with the same ``out_dir`` resumes from the checkpoint.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.money import cast_decimals_to_double
from cohortlab.settings import AS_OF, SHOP_PROSPECT_FLOOR
from cohortlab.sources.warehouse import Warehouse
from cohortlab.streaming.buyers import PurchaseSessions, CustomerValue
from cohortlab.streaming.cohorts import CohortRebuy, NewCustomers
from cohortlab.streaming.conversions import HoldoutConversions
from cohortlab.streaming.daily import DailyChannelMargin, SpendPacing
from cohortlab.streaming.ingest import FileIngest
from cohortlab.streaming.updates import OrderState, QualityMonitor


def stream_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage raw CSV lines and maintain a ledger of valid and malformed record counts per file."""
    return FileIngest(spark, out_dir).catch_up(
        Warehouse(spark, data_dir).stream("landed_lines")
    )


def stream_order_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of every updated order."""
    return OrderState(spark, out_dir).catch_up(
        Warehouse(spark, data_dir).stream("order_updates")
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prospect_floor: int = SHOP_PROSPECT_FLOOR,
) -> DataFrame:
    """Maintain seven-day counts of late, orphaned and incomplete order updates."""
    wh = Warehouse(spark, data_dir)
    job = QualityMonitor(wh.customers, wh.channels, out_dir, prospect_floor)
    return job.catch_up(wh.stream("order_updates"))


def stream_daily_channel_margin(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily order counts, revenue and margin per order channel."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        DailyChannelMargin(wh.channels, out_dir).catch_up(wh.stream("shop_orders"))
    )


def stream_spend_pacing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track month-to-date paid-social spend against its budget."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        SpendPacing(wh.budgets, out_dir).catch_up(wh.stream("social_spend"))
    )


def stream_customer_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each buyer's lifetime purchases, rebuys, revenue and margin."""
    orders = Warehouse(spark, data_dir).stream("shop_orders")
    return cast_decimals_to_double(CustomerValue(spark, out_dir).catch_up(orders))


def stream_buying_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Maintain each buyer's purchase sessions, which lapse after 90 days of inactivity."""
    orders = Warehouse(spark, data_dir).stream("shop_orders")
    return cast_decimals_to_double(
        PurchaseSessions(spark, as_of, out_dir).catch_up(orders)
    )


def stream_cohort_rebuy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each cohort's rebuy rate."""
    wh = Warehouse(spark, data_dir)
    return cast_decimals_to_double(
        CohortRebuy(wh.customers, out_dir).catch_up(wh.stream("shop_orders"))
    )


def stream_new_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain first-touch acquisition counts per month and channel."""
    orders = Warehouse(spark, data_dir).stream("shop_orders")
    return cast_decimals_to_double(NewCustomers(spark, out_dir).catch_up(orders))


def stream_holdout_conversions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each purchase that follows a mail assignment within 45 days."""
    wh = Warehouse(spark, data_dir)
    return HoldoutConversions(spark, out_dir).catch_up(
        wh.stream("mail_assignments"), wh.stream("shop_orders")
    )
