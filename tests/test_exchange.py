"""Tests for CSV export and load: round trips preserve data, and invalid input writes no tables."""

import csv
from pathlib import Path

import pytest

from cohortlab import Warehouse
from cohortlab.functions.csv_records import header_line
from cohortlab.plans.exchange import warehouse_csv_export, warehouse_load
from cohortlab.sources.csv_tables import read_csv_table
from cohortlab.sources.schemas import (
    CORE_TABLE_SCHEMAS,
    CUSTOMERS_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from tests.support import assert_same_rows, connect_duckdb, collect_rows

ORDER_HEADER = header_line(CORE_TABLE_SCHEMAS["shop_orders"])


@pytest.fixture(scope="module")
def export_dir(spark, awkward_dir, tmp_path_factory):
    """Export the edge-case warehouse twice to the same new directory and return its path."""
    csv_dir = tmp_path_factory.mktemp("export") / "csv"
    for _ in range(2):
        warehouse_csv_export(spark, awkward_dir, str(csv_dir))
    return csv_dir


def source_rows(data_dir, name):
    """Return a table's rows with empty strings replaced by null, the only change a CSV round trip makes."""
    rows = connect_duckdb(data_dir).sql(f"SELECT * FROM {name}").fetchall()
    return [[None if value == "" else value for value in row] for row in rows]


def write_inputs(csv_dir: Path, **csv_by_table: str | None) -> str:
    csv_dir.mkdir()
    for name, schema in CORE_TABLE_SCHEMAS.items():
        text = csv_by_table.get(name, header_line(schema) + "\n")
        if text is not None:
            (csv_dir / f"{name}.csv").write_bytes(text.encode())
    return str(csv_dir)


def test_export_is_readable_by_stdlib_csv_reader(awkward_dir, export_dir):
    records = []
    for part_file in (export_dir / "shop_customers.csv").glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == CUSTOMERS_SCHEMA.names
        records += rows
    expected = source_rows(awkward_dir, "shop_customers")
    assert_same_rows(
        records,
        [["" if value is None else str(value) for value in row] for row in expected],
    )


def test_round_trip_preserves_values_and_profiles_columns(
    spark, awkward_dir, export_dir, tmp_path
):
    for _ in range(2):
        profile_df = warehouse_load(spark, str(export_dir), str(tmp_path))
    expected = []
    for name, schema in CORE_TABLE_SCHEMAS.items():
        rows = source_rows(awkward_dir, name)
        assert_same_rows(spark.sql(f"SELECT * FROM {name}").collect(), rows)
        for position, (field, column) in enumerate(zip(schema, zip(*rows)), start=1):
            values = [value for value in column if value is not None]
            length = sum(map(len, values)) if field.dataType == STRING else None
            expected.append(
                (
                    name,
                    field.name,
                    position,
                    len(rows),
                    len(rows) - len(values),
                    len(set(values)),
                    length,
                )
            )
    assert_same_rows(profile_df.collect(), expected)


def test_loads_crlf_and_header_only_files(spark, tmp_path):
    channels_csv = (
        "channel_id,channel_name,channel_code\r\n1,Direct Mail,direct_mail\r\n"
    )
    profile_df = warehouse_load(
        spark,
        write_inputs(tmp_path / "in", marketing_channels=channels_csv),
        str(tmp_path / "out"),
    )
    assert collect_rows(spark.table("marketing_channels")) == [
        (1, "Direct Mail", "direct_mail")
    ]
    assert collect_rows(profile_df.where("column_name = 'drop_id'")) == [
        ("mail_assignments", "drop_id", 1, 0, 0, 0, 0)
    ]


def test_short_file_names_load_into_catalog_database(spark, tmp_path):
    csv_dir = write_inputs(tmp_path / "in", calendar_months=None, shop_orders=None)
    months_csv = "month_id,month_start,month_end,year,month_number,month_label\n1,2023-01-01,2023-01-31,2023,1,2023-01"
    (tmp_path / "in" / "months.csv").write_text(months_csv)
    (tmp_path / "in" / "orders.csv").write_text(
        f"{ORDER_HEADER}\n1,1,2023-01-05,45.5,20.0,0,2"
    )
    warehouse_load(spark, csv_dir, str(tmp_path / "out"), database="default")
    assert collect_rows(
        spark.table("default.calendar_months"), "calendar_year", "month_label"
    ) == [(2023, "2023-01")]
    assert collect_rows(spark.table("default.shop_orders"), "gross_revenue") == [
        (45.5,)
    ]
    for prefix in ("", "default."):
        joined_df = spark.sql(
            f"SELECT year, gross_revenue FROM {prefix}months JOIN {prefix}orders ON month_id = order_id"
        )
        assert collect_rows(joined_df) == [(2023, 45.5)]


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("orders", "complaint"),
    [
        (None, "lacks the CSV input shop_orders"),
        ("", "has no header"),
        (
            ORDER_HEADER.replace("gross_revenue,cogs", "cogs,gross_revenue"),
            "header does not conform",
        ),
        (ORDER_HEADER.upper(), "header does not conform"),
        (f"{ORDER_HEADER}\n1,1,2024-02-30,1,1,0,1", "MALFORMED"),
        (f"{ORDER_HEADER}\n1,1,2024-02-03,1,1,0", "MALFORMED"),
        (f"{ORDER_HEADER}\n1,one,2024-02-03,1,1,0,1", "MALFORMED"),
        (f'{ORDER_HEADER}\n1,1,2024-02-03,1,1,0,"1', "unclosed quote"),
        (
            f'{ORDER_HEADER}\n1,1,2024-02-03,"45,50",1,0,1',
            "MALFORMED gross_revenue: 45,50",
        ),
        (
            f"{ORDER_HEADER}\n1,1,2024-02-03,45.555,1,0,1",
            "MALFORMED gross_revenue: 45.555",
        ),
    ],
    ids=[
        "missing",
        "blank",
        "swapped",
        "upper case",
        "date",
        "short row",
        "number",
        "quote",
        "comma",
        "third decimal",
    ],
)
def test_invalid_input_fails_before_any_table_is_written(
    spark, tmp_path, orders, complaint
):
    with pytest.raises(Exception, match=complaint):
        warehouse_load(
            spark,
            write_inputs(tmp_path / "in", shop_orders=orders),
            str(tmp_path / "out"),
        )
    assert not any(
        Warehouse(spark, str(tmp_path / "out")).has(name) for name in CORE_TABLE_SCHEMAS
    )


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('1,"a\nb"\nid,tag\n', "header does not conform"),
        ('id,tag\n1,"a\nb",c\n', "MALFORMED record"),
        ('id,tag\n1,5" nail\n2,6" nail\n', "MALFORMED record"),
        ('id,tag\n"1\n",a\n', "MALFORMED id"),
    ],
    ids=["late header", "long row", "stray quotes", "number"],
)
def test_rejects_malformed_multiline_records(spark, tmp_path, text, complaint):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_csv_table(
            spark, str(tmp_path / "a.csv"), build_schema(id=LONG, tag=STRING)
        ).collect()
