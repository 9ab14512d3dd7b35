"""Registry of the named queries that can be run against a warehouse directory."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

# A query is any public function of these modules whose first parameters are ``spark`` and ``data_dir``.
MODULES_BY_TOPIC = {
    "Warehouse jobs": (
        "plans.report_run",
        "plans.catch_up",
        "plans.exchange",
        "plans.customer_table",
        "plans.order_table",
        "plans.mail_drops",
        "plans.publish",
        "plans.cohort_refresh",
    ),
    "Cohorts": ("operators.cohorts.queries",),
    "Spend and margin": ("operators.economics.queries",),
    "Mailings": ("operators.mail.queries",),
    "Buyers": ("operators.buyers.queries",),
    "Data quality": ("operators.quality.queries",),
    "Preparation": ("operators.prepare.queries",),
    "Sketches": ("operators.sketches.queries",),
    "Models": ("models.queries",),
    "Streams": ("streaming.queries",),
}


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def queries(topic: str | None = None) -> dict[str, Query]:
    """Return the queries for a topic, or for all topics if none is given, keyed by name."""
    modules = (
        MODULES_BY_TOPIC[topic]
        if topic
        else [name for names in MODULES_BY_TOPIC.values() for name in names]
    )
    queries_per_module = (
        get_module_queries(import_module(f"cohortlab.{module}")) for module in modules
    )
    return {
        name: query
        for module_queries in queries_per_module
        for name, query in module_queries.items()
    }


def get_query_summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]


def get_reference_sql(query: Query, name: str | None = None) -> str | None:
    """Return the naive DuckDB reference SQL for a query with default parameters, or None if there is none.

    Approximate queries and models have no reference SQL. Pass ``name`` to load another statement from the same
    directory instead, which computes the exact baseline they are evaluated against.
    """
    sql_file = (
        resources.files(query.__module__) / "sql" / f"{name or query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
