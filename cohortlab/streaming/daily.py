"""Daily margin and daily spend. A late row updates the totals for its event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.money import total
from cohortlab.functions.orders import sale_amount_or_zero, is_exchange, margin, revenue
from cohortlab.operators.economics.spend import spend_pacing
from cohortlab.settings import PAID_SOCIAL
from cohortlab.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    MONEY_TOTAL,
    ORDERS_SCHEMA,
    STRING,
    build_schema,
)
from cohortlab.streaming.job import StreamJob, add_to_totals, deduplicate_stream

DAILY_MARGIN_SCHEMA = build_schema(
    order_date=DATE,
    channel_code=STRING,
    orders=LONG,
    exchanges=LONG,
    revenue=MONEY_TOTAL,
    margin=MONEY_TOTAL,
)
PACING_SCHEMA = build_schema(
    spend_date=DATE,
    day_spend=MONEY_TOTAL,
    month_to_date_spend=MONEY_TOTAL,
    planned_to_date=MONEY_TOTAL,
    pace=DOUBLE,
)


class DailyChannelMargin(StreamJob):
    """Orders, exchanges, revenue and margin per day and order channel.

    Null and unknown channels are grouped under a null code. Undated orders are quarantined in ``undated_orders``.
    """

    name = "daily_channel_margin"

    def __init__(self, channels: DataFrame, out_dir: str | None = None):
        super().__init__(channels.sparkSession, out_dir)
        self.codes = channels.selectExpr(
            "channel_id AS order_channel_id", "channel_code"
        )
        self.quarantine = self.appended("undated_orders", ORDERS_SCHEMA)
        self.days = self.versioned(
            "daily_channel_margin", DAILY_MARGIN_SCHEMA, ["order_date", "channel_code"]
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        return deduplicate_stream(orders, "order_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch.where(F.isnull("order_date")), batch_id)
        deltas = (
            batch.where(F.isnotnull("order_date"))
            .groupBy("order_date", "order_channel_id")
            .agg(
                F.count("*").alias("orders"),
                F.count_if(is_exchange()).alias("exchanges"),
                F.sum(sale_amount_or_zero(revenue())).alias("revenue"),
                F.sum(sale_amount_or_zero(margin())).alias("margin"),
            )
            .join(self.codes, "order_channel_id", "left")
        )
        self.days.replace(add_to_totals(self.days, deltas, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class SpendPacing(StreamJob):
    """A channel's month-to-date spend against its seasonal budget, from the platform's daily spend records."""

    name = "spend_pacing"
    # Use complete mode: a late row also affects the rest of its month, and the output is only one row per day.
    output_mode = "complete"

    def __init__(
        self,
        budgets: DataFrame,
        out_dir: str | None = None,
        channel_code: str = PAID_SOCIAL,
    ):
        super().__init__(budgets.sparkSession, out_dir)
        self.budgets = budgets
        self.channel_code = channel_code
        self.pacing = self.versioned("spend_pacing", PACING_SCHEMA)

    def prepare(self, spend: DataFrame) -> DataFrame:
        return spend.groupBy("spend_date").agg(total("spend").alias("day_spend"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.pacing.replace(
            spend_pacing(batch, self.budgets, self.channel_code), batch_id
        )

    def result(self) -> DataFrame:
        return self.pacing.read()
