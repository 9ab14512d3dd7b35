"""Group rented contacts into households so that each household gets one catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import normalize_key
from cohortlab.relational.components import connected_components
from cohortlab.relational.lookups import union_by_name
from cohortlab.relational.skew import HotKeys

MATCH_KEYS = ("email_key", "address_key")


def _build_match_edges(contacts: DataFrame) -> DataFrame:
    """Link contacts that share a match key to its lowest customer id, giving only one edge per contact and key."""
    prefixed_keys = [
        F.concat(F.lit(f"{key_index}:"), normalize_key(name))
        for key_index, name in enumerate(MATCH_KEYS)
    ]
    contact_keys = contacts.select(
        "customer_id", F.explode(F.array(*prefixed_keys)).alias("match_key")
    ).dropna()
    shared_keys = (
        contact_keys.groupBy("match_key")
        .agg(
            F.min("customer_id").alias("lowest_holder"),
            F.max("customer_id").alias("highest_holder"),
        )
        .where("lowest_holder < highest_holder")
    )
    return HotKeys.find(contact_keys, "match_key").join(
        contact_keys.distinct(), shared_keys
    )


def prospect_households(contacts: DataFrame) -> DataFrame:
    """Assign each contact to a household: its connected component over shared emails and addresses.

    The lowest customer id is the household id and identifies the primary contact.
    """
    non_primary = connected_components(
        _build_match_edges(contacts), "customer_id", "lowest_holder"
    )
    sizes = non_primary.groupBy("component").agg((F.count("*") + 1).alias("size"))
    linked_contacts = union_by_name(
        [
            HotKeys.find(non_primary, "component").join(non_primary, sizes),
            sizes.withColumn("node", F.col("component")),
        ]
    )
    household_id = F.coalesce("component", "customer_id")
    return (
        contacts.select("customer_id")
        .distinct()
        .join(
            linked_contacts.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            household_id.alias("household_id"),
            F.coalesce("size", F.lit(1)).alias("household_size"),
            (household_id == F.col("customer_id")).alias("is_primary"),
        )
    )
