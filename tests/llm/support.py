"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlab import catalog
from tests.support import assert_same_rows

Document = tuple[int | None, str | None]

_ARROW_SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
_SYLLABLES = "ka lo mi ne ru sta ve on ther ing é ñu".split()


def to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = _ARROW_SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_corpus(out_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in _ARROW_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            out_dir / f"{table_name}.parquet",
        )
    return str(out_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=_ARROW_SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def find_repeated_positions(sequences: list[Sequence], window: int) -> list[set[int]]:
    """Find, by brute force, each sequence's positions covered by an n-gram that occurs more than once in the input."""
    ngrams_by_sequence = [
        [
            sequence[start : start + window]
            for start in range(len(sequence) - window + 1)
        ]
        for sequence in sequences
    ]
    counts = Counter(ngram for ngrams in ngrams_by_sequence for ngram in ngrams)
    return [
        {
            position
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for position in range(start, start + window)
        }
        for ngrams in ngrams_by_sequence
    ]


def make_edge_case_documents() -> list[Document]:
    """Build documents covering nulls, duplicates, shared passages, periodic text, unusual whitespace and very long text."""
    passage = generate_text(1000, 60)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\r\x0b\x0c "),
        (3, "one"),
        (4, "ONE"),
        (5, "Two words"),
        (None, generate_text(1, 80)),
        (None, generate_text(2, 80)),
        (None, None),
        (6, generate_text(3, 90)),
        (6, generate_text(3, 90)),
        (7, generate_text(4, 70)),
        (7, f"{generate_text(5, 70)} {passage}"),
        (8, generate_text(2, 80)),
        (-9, "\n" + passage.replace(" ", "\t", 7) + "\n\n"),
        (10, "la " * 5000),
        (11, "x" * 9000),
        (12, f"{generate_text(6, 50)} {generate_text(7, 40)}\n{generate_text(6, 50)}"),
        (
            13,
            "É é   日本語の文 😀 \x00 a\x1cb é İ ΟΔΟΣ it's  <|endoftext|> <|ENDOFTEXT|> 12345 #$% a\u0085 b",
        ),
        (14, "same line\nother\nsame line\n\n \n \nsame line\r\nsame line"),
        (2**62, f"{generate_text(8, 90_000)} {passage}"),
        *(
            (
                100 + n,
                f"{generate_text(100 + n, 10 + n)} {passage} {generate_text(200 + n, n)}",
            )
            for n in range(30)
        ),
        *((200 + n, generate_text(9, 120)) for n in range(12)),
        *(
            (300 + n, f"{generate_text(10, 150)} {generate_text(300 + n, 5 * n)}")
            for n in range(14)
        ),
    ]


def assert_matches_reference_sql(
    spark: SparkSession, query: catalog.Query, data_dir: str
) -> None:
    connection = duckdb.connect()
    for table_name in _ARROW_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
    expected = connection.sql(catalog.get_reference_sql(query))
    result = query(spark, data_dir)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())
