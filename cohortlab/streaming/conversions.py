"""Join the mail assignment stream with the order stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import facts
from cohortlab.operators.mail.windows import HOLDOUT, MAILED, build_window_calendar
from cohortlab.relational.lookups import union_by_name
from cohortlab.relational.skew import HotKeys
from cohortlab.session import run_concurrently
from cohortlab.settings import RESPONSE_DAYS
from cohortlab.sources.schemas import (
    ASSIGNMENTS_SCHEMA,
    DATE,
    INT,
    LONG,
    MONEY,
    build_schema,
)
from cohortlab.streaming.job import StreamJob, deduplicate_stream

PURCHASES_SCHEMA = build_schema(
    customer_id=LONG, order_id=LONG, order_date=DATE, gross_revenue=MONEY
)
RESPONSES_SCHEMA = build_schema(
    ASSIGNMENTS_SCHEMA, order_id=LONG, gross_revenue=MONEY, days_after_drop=INT
)


class HoldoutConversions(StreamJob):
    """Matches members to purchases in their response window, appending each match once both sides have arrived.

    Either side may be arbitrarily late, so both are retained. They are stored in tables because a
    stream-stream join would send all purchases of the largest account to one task. The tables are
    sorted by date and compacted as they grow, so a batch reads only the date range it can match.
    """

    name = "holdout_conversions"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        window_days: int = RESPONSE_DAYS,
    ):
        super().__init__(spark, out_dir)
        self.window_days = window_days
        self.members = self.versioned(
            "seen_members", ASSIGNMENTS_SCHEMA, sort_by="drop_date"
        )
        self.purchases = self.versioned(
            "seen_purchases", PURCHASES_SCHEMA, sort_by="order_date"
        )
        self.responses = self.appended("mail_responses", RESPONSES_SCHEMA)

    def prepare(self, assignments: DataFrame, orders: DataFrame) -> DataFrame:
        members = assignments.where(F.col("is_mailed").isin(MAILED, HOLDOUT)).select(
            ASSIGNMENTS_SCHEMA.names
        )
        purchases = facts.filter_purchases(orders).select(PURCHASES_SCHEMA.names)
        return union_by_name(
            [
                deduplicate_stream(members, *members.columns),
                deduplicate_stream(purchases, "order_id"),
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_members = batch.where(F.isnull("order_id")).select(ASSIGNMENTS_SCHEMA.names)
        new_purchases = batch.where(F.isnotnull("order_id")).select(
            PURCHASES_SCHEMA.names
        )
        # Literal date bounds enable predicate pushdown, so scans skip Parquet pages that no new row can match.
        min_drop_date, max_drop_date, min_order_date, max_order_date = batch.agg(
            F.min("drop_date"),
            F.max("drop_date"),
            F.min("order_date"),
            F.max("order_date"),
        ).first()
        matches = []
        if min_order_date:
            in_range = F.col("drop_date").between(
                F.date_sub(F.lit(min_order_date), self.window_days), max_order_date
            )
            members = union_by_name(
                [new_members, self.members.read(before=batch_id)]
            ).where(in_range)
            matches.append(self._match(members, new_purchases))
        if min_drop_date and batch_id > 0:
            in_range = F.col("order_date").between(
                min_drop_date, F.date_add(F.lit(max_drop_date), self.window_days)
            )
            matches.append(
                self._match(
                    new_members, self.purchases.read(before=batch_id).where(in_range)
                )
            )
        writes = [
            partial(self.members.upsert, new_members, batch_id),
            partial(self.purchases.upsert, new_purchases, batch_id),
        ]
        if matches:
            writes.append(
                partial(self.responses.append, union_by_name(matches), batch_id)
            )
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.responses.read()

    def _match(self, members: DataFrame, purchases: DataFrame) -> DataFrame:
        candidates = purchases.join(
            build_window_calendar(members, self.window_days), "order_date"
        )
        return HotKeys.find(purchases, "customer_id").join(
            candidates, members, also_on=["drop_date"]
        )
