import pytest

from cohortlab.llm.crowds import HOT_KEY_ROWS
from cohortlab.llm.repeats import CHUNK_BYTES
from cohortlab.session import overridden
from tests.llm.support import make_edge_case_documents, generate_text, write_corpus
from tests.support import LARGE_DATA_CONF

_SCALE_CONFIGS = {
    "ordinary": {},
    "salted": LARGE_DATA_CONF | {HOT_KEY_ROWS.conf_key: 3},
    "overflowing": {
        CHUNK_BYTES.conf_key: 3000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    },
}


@pytest.fixture(params=list(_SCALE_CONFIGS))
def any_scale(request, spark):
    """Run with default thresholds, then with thresholds low enough to trigger salting or chunk overflow on small inputs."""
    with overridden(spark, _SCALE_CONFIGS[request.param]):
        yield


@pytest.fixture
def salted(spark):
    with overridden(spark, _SCALE_CONFIGS["salted"]):
        yield


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    benchmark = [
        (2, generate_text(1000, 20).upper()),
        (10, generate_text(1000, 15)),
        (10, generate_text(1000, 15)),
        (3, "two, WORDS!"),
        (4, "la " * 13),
        (5, generate_text(9, 12)),
        (None, generate_text(3, 14)),
        (6, None),
        (7, "?!"),
        (8, "one"),
    ]
    labels = [
        (0, 0),
        (3, 1),
        (3, 0),
        (6, 1),
        (6, 1),
        (7, 1),
        (8, None),
        (None, 1),
        (10, 0),
        (11, 0),
        (12, 1),
        (99, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        benchmark=benchmark,
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-documents"))
