"""Explicit schemas for all warehouse tables.

Types are never inferred: schema inference would read a ``YYYY-MM`` label as a timestamp and money as a
double, and it requires an extra pass over the data.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
UTC_TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MONTHS_SCHEMA = build_schema(
    month_id=LONG,
    month_start=DATE,
    month_end=DATE,
    calendar_year=INT,
    month_number=INT,
    month_label=STRING,
)
CHANNELS_SCHEMA = build_schema(
    channel_id=LONG, channel_name=STRING, channel_code=STRING
)
CUSTOMERS_SCHEMA = build_schema(
    customer_id=LONG,
    first_order_date=DATE,
    acquisition_channel_id=LONG,
    acquisition_month_id=LONG,
    acquisition_channel_code=STRING,
    paid_social_subtype=STRING,
    acquisition_utm_campaign=STRING,
)
ORDERS_SCHEMA = build_schema(
    order_id=LONG,
    customer_id=LONG,
    order_date=DATE,
    gross_revenue=MONEY,
    cogs=MONEY,
    is_size_exchange=INT,
    order_channel_id=LONG,
)
DROPS_SCHEMA = build_schema(drop_id=STRING, drop_date=DATE, audience_type=STRING)
ASSIGNMENTS_SCHEMA = build_schema(DROPS_SCHEMA, customer_id=LONG, is_mailed=INT)
SOCIAL_SPEND_SCHEMA = build_schema(
    spend_date=DATE,
    campaign_type=STRING,
    utm_campaign=STRING,
    spend=MONEY,
    platform_reported_purchases=LONG,
)
MONTHLY_SPEND_SCHEMA = build_schema(
    month_id=LONG,
    month_label=STRING,
    channel_id=LONG,
    channel_name=STRING,
    channel_code=STRING,
    spend=MONEY,
)
BUDGETS_SCHEMA = build_schema(channel_code=STRING, monthly_budget=MONEY)
DROP_COSTS_SCHEMA = build_schema(drop_id=STRING, print_cost=MONEY, postage_cost=MONEY)
CHANNEL_TESTS_SCHEMA = build_schema(
    test_id=LONG, channel_id=LONG, start_date=DATE, end_date=DATE
)
TEST_ASSIGNMENTS_SCHEMA = build_schema(test_id=LONG, customer_id=LONG, is_exposed=INT)
CONTACTS_SCHEMA = build_schema(
    customer_id=LONG,
    list_name=STRING,
    added_date=DATE,
    email_key=STRING,
    address_key=STRING,
)
ORDER_UPDATES_SCHEMA = build_schema(
    build_schema(
        update_id=LONG,
        changed_at=UTC_TIMESTAMP,
        received_at=UTC_TIMESTAMP,
        is_cancelled=INT,
    ),
    ORDERS_SCHEMA,
)
# Merged orders track their version and keep cancellations as tombstones, so stale updates cannot overwrite them.
MERGED_ORDERS_SCHEMA = build_schema(
    ORDERS_SCHEMA, last_update_id=LONG, changed_at=UTC_TIMESTAMP, is_cancelled=INT
)
LANDED_LINES_SCHEMA = build_schema(
    line_id=LONG,
    file_name=STRING,
    source_table=STRING,
    landed_at=UTC_TIMESTAMP,
    line_no=INT,
    line_text=STRING,
)

# Input tables for the standard reports, which are loaded and exported together.
CORE_TABLE_SCHEMAS = {
    "calendar_months": MONTHS_SCHEMA,
    "marketing_channels": CHANNELS_SCHEMA,
    "shop_customers": CUSTOMERS_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "mail_assignments": ASSIGNMENTS_SCHEMA,
    "social_spend": SOCIAL_SPEND_SCHEMA,
    "channel_monthly_spend": MONTHLY_SPEND_SCHEMA,
}
# Analysts' files and queries use shorter aliases for four core tables, and "year" instead of "calendar_year".
TABLE_ALIASES = {
    "calendar_months": (
        "months",
        build_schema(MONTHS_SCHEMA[:3], build_schema(year=INT), MONTHS_SCHEMA[4:]),
    ),
    "shop_customers": ("customers", CUSTOMERS_SCHEMA),
    "shop_orders": ("orders", ORDERS_SCHEMA),
    "social_spend": ("meta_spend", SOCIAL_SPEND_SCHEMA),
}
TABLE_SCHEMAS = {
    **CORE_TABLE_SCHEMAS,
    "channel_budgets": BUDGETS_SCHEMA,
    "mail_drops": DROPS_SCHEMA,
    "mail_drop_costs": DROP_COSTS_SCHEMA,
    "channel_tests": CHANNEL_TESTS_SCHEMA,
    "channel_test_assignments": TEST_ASSIGNMENTS_SCHEMA,
    "prospect_contacts": CONTACTS_SCHEMA,
    "order_updates": ORDER_UPDATES_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
}
