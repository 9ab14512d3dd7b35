"""Test that operators return the same rows when every Python task fails partway through its first attempt."""

from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context

import pytest
from pyspark import TaskContext

from cohortlab.llm import corpus, queries, warc
from cohortlab.session import build_session
from tests.support import assert_same_rows

QUERIES = [
    queries.archived_pages,
    queries.stored_tokens,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.near_duplicates,
    queries.contamination,
]


def rows_despite_losses(data_dir, shared_dir):
    """Run the queries with injected task failures. Needs a separate process because the shared session never retries tasks."""
    original_to_record_batch = corpus._to_record_batch

    def fail_on_first_attempt(columns, schema):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This loss is made up for the test.")
        return original_to_record_batch(columns, schema)

    corpus._to_record_batch = fail_on_first_attempt
    warc.write_archives = partial(warc.write_archives, file_bytes=20_000)
    conf = {
        "spark.checkpoint.dir": shared_dir,
        "spark.sql.shuffle.partitions": "2",
        "spark.log.level": "OFF",
    }
    with build_session("local[2, 2]", conf) as spark:
        return {query: query(spark, data_dir).collect() for query in QUERIES}


@pytest.fixture(scope="module")
def after_losses(small_dir, tmp_path_factory):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            rows_despite_losses, small_dir, str(tmp_path_factory.mktemp("losses"))
        ).result()


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, small_dir, after_losses, query
):
    assert_same_rows(after_losses[query], query(spark, small_dir).collect())
