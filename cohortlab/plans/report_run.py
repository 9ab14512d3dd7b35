"""Main job: snapshot the warehouse and build the twelve standard reports from the snapshot."""

import re
from collections.abc import Callable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import facts
from cohortlab.operators.cohorts import queries as cohorts
from cohortlab.operators.economics import queries as economics
from cohortlab.operators.mail import queries as mail
from cohortlab.operators.quality import queries as quality
from cohortlab.operators.quality.profile import column_profile, compute_table_size
from cohortlab.relational.lookups import union_by_name
from cohortlab.session import cached, run_concurrently
from cohortlab.settings import SHOP_PROSPECT_FLOOR
from cohortlab.sources import folders
from cohortlab.sources.schemas import CORE_TABLE_SCHEMAS, TABLE_ALIASES
from cohortlab.sources.warehouse import Warehouse, table_path


def standard_reports(
    prospect_floor: int, display_headings: bool = False
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        "channel_cohort_ltv": cohorts.channel_cohort_ltv,
        "buyer_file_health": cohorts.buyer_file_health,
        "paid_social_audit": economics.paid_social_audit,
        "holdout_incrementality": mail.holdout_incrementality,
        "channel_acquisition_summary": cohorts.channel_acquisition_summary,
        "first_customers_per_channel": cohorts.first_customers_per_channel,
        "data_quality_report": partial(
            quality.data_quality_report, prospect_floor=prospect_floor
        ),
        "cohort_spine": cohorts.cohort_spine,
        "channel_margin": economics.channel_margin,
        "monthly_spend": economics.monthly_spend,
        "paid_monthly_spend": economics.paid_monthly_spend,
        "acquisition_economics": partial(
            economics.acquisition_economics, display_headings=display_headings
        ),
    }


def _write_pending_tables(
    target: Warehouse, builders: dict[str, Callable[[], DataFrame]], run_id: str
) -> list[DataFrame]:
    """Build and write the tables that this run has not completed yet.

    A completed table contains a marker file named after the run id. Overwriting the table also removes the marker.
    """
    spark = target.spark

    def write_if_pending(name: str) -> DataFrame:
        path = table_path(target.folder, name)
        marker_path = folders.join_path(path, f"_RUN_{run_id}")
        if folders.exists(spark, marker_path):
            return spark.read.parquet(path)
        saved_df = target.save(name, builders[name]())
        folders.touch(spark, marker_path)
        return saved_df

    return run_concurrently(
        spark, [partial(write_if_pending, name) for name in builders]
    )


def store_and_report(
    tables: Mapping[str, DataFrame],
    target: Warehouse,
    run_id: str | None = None,
    prospect_floor: int = SHOP_PROSPECT_FLOOR,
    display_headings: bool = False,
) -> dict[str, DataFrame]:
    """Snapshot the core tables under ``warehouse``, and write the reports built from that snapshot under ``reports``."""
    run_id = run_id or uuid4().hex
    if not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(
            "A run id may hold only letters, digits, points, hyphens and underscores."
        )
    snapshot = target.below("warehouse")
    queries = standard_reports(prospect_floor, display_headings)
    _write_pending_tables(
        snapshot, {name: partial(tables.get, name) for name in tables}, run_id
    )
    report_builders = {
        name: partial(query, snapshot.spark, snapshot.folder)
        for name, query in queries.items()
    }
    # Four reports use the per-customer order totals; Spark reuses the cache by matching their query plans.
    with cached(facts.order_totals(snapshot.orders)):
        return dict(
            zip(
                report_builders,
                _write_pending_tables(target.below("reports"), report_builders, run_id),
            )
        )


def _load_validated_tables(
    source: Warehouse, target: Warehouse
) -> dict[str, DataFrame]:
    source.require()
    source.require_apart_from(target.below("warehouse"))
    return {name: source.table(name) for name in CORE_TABLE_SCHEMAS}


def warehouse_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    prospect_floor: int = SHOP_PROSPECT_FLOOR,
    display_headings: bool = False,
) -> DataFrame:
    """Rebuild the warehouse snapshot, write the twelve standard reports, and return their sizes.

    Tables are written to ``<out_dir>/warehouse`` and reports to ``<out_dir>/reports``. Data quality issues
    are reported; errors are raised. Reusing a ``run_id`` resumes that run where it stopped. A different
    or omitted id overwrites all outputs.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "report-run")
    reports = store_and_report(
        _load_validated_tables(source, target),
        target,
        run_id,
        prospect_floor,
        display_headings,
    )
    return union_by_name(
        compute_table_size(df).select(
            F.lit(name).alias("report_name"), F.lit(report_no).alias("report_no"), "*"
        )
        for report_no, (name, df) in enumerate(reports.items(), start=1)
    )


def warehouse_sql_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prospect_floor: int = SHOP_PROSPECT_FLOOR,
) -> DataFrame:
    """Write the tables and the twelve reports, register them as temporary views, and profile each view.

    Tables use their short aliases. Reports use their query names and have display headings.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "published")
    reports = store_and_report(
        _load_validated_tables(source, target),
        target,
        None,
        prospect_floor,
        display_headings=True,
    )
    target.below("warehouse").create_views()
    for name, df in reports.items():
        df.createOrReplaceTempView(name)
    view_names = [
        TABLE_ALIASES[name][0] if name in TABLE_ALIASES else name
        for name in (*CORE_TABLE_SCHEMAS, *reports)
    ]
    profile = column_profile(spark, {name: spark.table(name) for name in view_names})
    return profile.withColumnRenamed("table_name", "relation_name").drop("text_length")
