"""Test data for a small warehouse with frequent edge cases and data quality issues.

All rows are synthetic, and the malformed CSV lines are intentional. Values are sampled from
short lists so that ties, duplicates and dates on window boundaries are common.
"""

import random
from datetime import date, datetime, timedelta

from cohortlab.functions.csv_records import header_line
from cohortlab.sources.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA

PROSPECT_FLOOR = 9_000_000_000
CHANNELS = [
    (1, "Social", "paid_social"),
    (2, "Catalog", "direct_mail"),
    (3, "Partners", "affiliate"),
    (4, "Partners", "affiliate_old"),
    (5, "Café", "organic"),
    (6, "Unused", "Email"),
]
DROPS = [
    ("spring", date(2025, 3, 1), "buyer_file"),
    ("Spring/B=1", date(2025, 3, 1), "buyer_file"),
    ("spring_rented", date(2025, 3, 1), "prospect"),
    ("easter", date(2025, 4, 15), "buyer_file"),
    ("été", date(2025, 4, 16), "prospect"),
    ("autumn", date(2026, 10, 2), "buyer_file"),
    ("staff", date(2026, 10, 2), "Prospect"),
    ("", date(2020, 1, 1), "buyer_file"),
]
TAGS = [
    None,
    "",
    " ",
    "meta_acquisition_2025_03",
    " META_acquisition_2025_03 ",
    "null",
    "É",
    "é",
    "é",
]
TAGS += [
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "#冬😀",
    "\ttab",
    "x" * 3000,
]
SUBTYPES = [
    None,
    "",
    "acquisition",
    "acquisition",
    "buyer_file",
    "buyer_file",
    "Buyer_File",
    "retargeting",
]
ORDER_LINES = [
    "1,2,2024-02-29,10.5,-3,0,1",
    '"2","",,"7.25",,1,',
    "-3,007,0001-01-01,-0.00,9999999999999999.99,-1,9223372036854775807",
    "4,2,2023-02-29,1,1,0,1",
    "5,2,2025-1-01,1,1,0,1",
    "6,2,0000-01-01,1,1,0,1",
    "7,2,2025-01-01,1.234,1,0,1",
    "8,2,2025-01-01,1.,.5,0,1",
    "9,2,2025-01-01,10000000000000000,1,0,1",
    "10,2,2025-01-01,1,1,2147483648,1",
    "9223372036854775808,2,2025-01-01,1,1,0,1",
    "+11,2,2025-01-01,1e2,1,0,1",
    " 12,2,2025-01-01,1,1,0,1",
    "１３,2,2025-01-01,1,1,0,1",
    "14,2,2025-01-01,1,1,0,1\n",
    '15,2,2025-01-01,"1,000",1,0,1',
    '16,2,2025-01-01,1,1,0,"1',
    '17,2,2025-01-01,1,1,0,1"',
    '18,2,2025-01-01,1,1,0,"1"1',
    "19,2,2025-01-01,1,1,0",
    "20,2,2025-01-01,1,1,0,1,",
    ",,,,,,",
    "",
    None,
    header_line(ORDERS_SCHEMA),
]
CUSTOMER_LINES = [
    "1,2025-01-05,1,13,paid_social,acquisition,tag",
    '1,,,,,"","a ""quoted"", tag"',
    '2,2025-01-05,1,13, padded ,"""",' + '"' + 'long""' * 5000 + '"',
    "500,2025-01-05,1,13,code,,back\\",
    "0500,2025-01-06,2,13,code,,",
    "-5,2025-01-05,1,13,code,,",
    "1234567890123456789,2025-01-05,1,13,code,,",
    "501,2025-13-05,1,13,code,,",
    "502,2025-01-05,x,13,code,,",
    '503,2025-01-05,1,13,co"de,,',
    ",2025-01-05,1,13,code,,",
    None,
    header_line(CUSTOMERS_SCHEMA),
]


def make_calendar_rows(first_year: int, last_year: int) -> list[tuple]:
    starts = [
        date(year, month, 1)
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    ]
    ends = [start - timedelta(1) for start in [*starts[1:], date(last_year + 1, 1, 1)]]
    return [
        (month_id, start, end, start.year, start.month, f"{start:%Y-%m}")
        for month_id, (start, end) in enumerate(zip(starts, ends), start=1)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_date() -> date:
        anchor = choice(
            [date(2024, 2, 29), date(2025, 3, 1), date(2025, 3, 1), date(2026, 10, 2)]
        )
        return anchor + timedelta(
            choice(
                [-366, -181, -180, -91, -90, -1, 0, 0, 1, 30, 45, 46, 90, 91, 180, 365]
            )
        )

    def maybe_null(value, null_rate: float = 0.1):
        return None if rng.random() < null_rate else value

    def random_customer_id() -> int:
        return choice(
            [
                1,
                rng.randint(1, 90),
                rng.randint(1, 90),
                PROSPECT_FLOOR + rng.randint(-1, 12),
            ]
        )

    def random_channel_id() -> int | None:
        return choice([1, 1, 1, 2, 2, 3, 4, 5, 99, None])

    def random_amount() -> str | None:
        return choice(
            [None, "0", "-20.05", "0.01", "1.00", "1.00", "33.33", "100.10", "98765.43"]
        )

    def make_order(order_id: int) -> tuple:
        exchange_flag = choice([0, 0, 0, 0, 0, 0, 1, None, 2])
        return (
            order_id,
            maybe_null(random_customer_id()),
            maybe_null(random_date()),
            random_amount(),
            random_amount(),
            exchange_flag,
            random_channel_id(),
        )

    def make_customer() -> tuple:
        channel_code = choice(
            [
                None,
                "",
                "paid_social",
                "paid_social",
                "PAID_SOCIAL",
                "direct_mail",
                "affiliate",
            ]
        )
        month_id = choice([2, 3, 15, 15, 16, 34, 999, None])
        customer_id = choice(
            [
                1,
                rng.randint(1, 70),
                rng.randint(1, 70),
                rng.randint(60, 120),
                PROSPECT_FLOOR + 1,
            ]
        )
        return (
            customer_id,
            maybe_null(random_date()),
            random_channel_id(),
            month_id,
            channel_code,
            choice(SUBTYPES),
            choice(TAGS),
        )

    def make_update(update_id: int) -> tuple:
        changed_at = datetime(2026, rng.randint(1, 3), choice([1, 28]), choice([0, 23]))
        delay = choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(40),
            ]
        )
        order_id = choice([7, rng.randint(1, 30), rng.randint(440, 470)])
        return (
            update_id,
            changed_at,
            changed_at + delay,
            choice([0, 0, 0, 1, 2]),
            *make_order(order_id),
        )

    def make_contact() -> tuple:
        def random_match_key() -> str | None:
            return choice(
                [
                    None,
                    "",
                    " ",
                    f"k{rng.randint(1, 70)}",
                    f" K{rng.randint(1, 70)} ",
                    choice("Éé"),
                ]
            )

        return (
            random_customer_id(),
            choice([None, "", "gold", "Gold"]),
            maybe_null(random_date()),
            random_match_key(),
            random_match_key(),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 6) + [rows[0]] * 9
        rng.shuffle(all_rows)
        return all_rows

    files = [
        (
            "good.csv",
            "orders",
            1,
            [header_line(ORDERS_SCHEMA), *ORDER_LINES, ORDER_LINES[0]],
        ),
        ("bare.csv", "orders", 1, ORDER_LINES[:2]),
        ("cut.csv", "orders", 2, [header_line(ORDERS_SCHEMA), ORDER_LINES[0]]),
        ("blank.csv", "orders", 1, [None, ORDER_LINES[0]]),
        ("header.csv", "orders", 1, [header_line(ORDERS_SCHEMA)]),
        (
            "people_a.csv",
            "customers",
            1,
            [header_line(CUSTOMERS_SCHEMA), *CUSTOMER_LINES],
        ),
        (
            "people_b.csv",
            "customers",
            1,
            [header_line(CUSTOMERS_SCHEMA), *rng.sample(CUSTOMER_LINES[:5], 5)],
        ),
        ("mixed.csv", "customers", 1, [header_line(ORDERS_SCHEMA), CUSTOMER_LINES[0]]),
        ("other.csv", "returns", 1, [header_line(ORDERS_SCHEMA), ORDER_LINES[0]]),
    ]
    lines = [
        (file_name, source, datetime(2026, 1, rng.randint(1, 2)), line_number, text)
        for file_name, source, first_line_number, texts in files
        for line_number, text in enumerate(texts, start=first_line_number)
    ]
    rng.shuffle(lines)
    invoices = [
        (
            choice([2, 3, 15, 16, 34, 999]),
            "label",
            choice([1, 1, 2, 2, 3, 6, 99]),
            choice(["Old", "New"]),
            "code",
            random_amount(),
        )
        for _ in range(60)
    ]
    assignments = [
        (*choice(DROPS[:-1]), random_customer_id(), choice([1, 1, 1, 0, 0, None, 2]))
        for _ in range(260)
    ]
    assignments += [
        ("one_arm", date(2025, 3, 2), "prospect", random_customer_id(), 1)
        for _ in range(5)
    ]
    assignments += [
        ("spring", date(2025, 3, 5), "buyer_file", 300 + arm, arm) for arm in (0, 1)
    ]
    return {
        "calendar_months": [
            month for month in make_calendar_rows(2024, 2026) if month[0] != 14
        ],
        "marketing_channels": CHANNELS,
        "channel_budgets": [
            ("paid_social", "100.10"),
            ("direct_mail", "0.02"),
            ("organic", "0"),
            ("tv", "5"),
        ],
        "mail_drops": DROPS,
        "shop_orders": with_duplicates(
            [make_order(order_id) for order_id in range(1, 451)]
        ),
        "shop_customers": with_duplicates([make_customer() for _ in range(130)]),
        "order_updates": with_duplicates(
            [make_update(update_id) for update_id in range(1, 121)]
        ),
        "prospect_contacts": with_duplicates([make_contact() for _ in range(110)]),
        "mail_assignments": with_duplicates(assignments),
        "channel_monthly_spend": with_duplicates(invoices),
        "social_spend": with_duplicates(
            [
                (
                    random_date(),
                    choice(SUBTYPES),
                    choice(TAGS),
                    random_amount(),
                    maybe_null(3),
                )
                for _ in range(70)
            ]
        ),
        "landed_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "mail_drop_costs": [("", "0.40", "0.35"), ("autumn", "0", "0")],
        "channel_tests": [
            (
                n,
                choice([1, 2, 99]),
                start := random_date(),
                start + timedelta(choice([0, 45, 400])),
            )
            for n in range(6)
        ],
        "channel_test_assignments": with_duplicates(
            [
                (rng.randint(0, 6), random_customer_id(), choice([1, 1, 0, None]))
                for _ in range(150)
            ]
        ),
    }
