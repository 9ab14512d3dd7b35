"""Match key normalization and campaign tags."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.settings import PAID_SOCIAL


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_key(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Return null if the result is empty.

    Non-ASCII letters are unchanged, because their case rules depend on the locale and would merge distinct keys.
    """
    return null_if_empty(F.translate(F.trim(text), ascii_uppercase, ascii_lowercase))


def campaign_tag() -> Column:
    """Build a customer's campaign tag: ``meta_<subtype>_YYYY_MM`` for paid social, else ``<code>_YYYY_MM``.

    Returns null if a required component is null or empty.
    """
    channel_code = F.col("acquisition_channel_code")
    social_source = F.concat(F.lit("meta_"), null_if_empty("paid_social_subtype"))
    source = F.when(channel_code == PAID_SOCIAL, social_source).otherwise(
        null_if_empty(channel_code)
    )
    return F.concat(source, F.date_format("first_order_date", "_yyyy_MM"))
