"""Readers for the tables in a corpus directory, each stored as a ``<name>.parquet`` file or directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.labelled import is_held_out
from cohortlab.sources.warehouse import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~is_held_out())
