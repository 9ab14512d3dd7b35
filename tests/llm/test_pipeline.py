"""Test the pipeline end to end, and how operators handle empty tables and conflicting column names."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlab import catalog, cli
from cohortlab.llm import bpe, queries
from cohortlab.llm.files import list_files, published
from cohortlab.llm.quality_rules import QualityModel, apply_rules
from cohortlab.llm.suffix_dedup import remove_repeated_bytes
from cohortlab.llm.tokenizing import tokenizer_file
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows

QUERIES = [
    queries.quality_scores,
    queries.archived_pages,
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.contamination,
    queries.repeated_bytes,
    queries.stored_tokens,
    queries.repeated_passages,
    queries.token_round_trip,
    corpus_pipeline.run,
]
CONFLICTING_COLUMNS = "score predicted n_words n_removed doc_key text_key row other_columns stretches node ids kept a.b".split()


def with_conflicting_columns(docs):
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {n: generate_text(n, 80).replace(" ", "\n", 1) for n in range(40)}
    low_quality_docs = {
        n: generate_text(n, 80).upper().replace(" ", "!! ") for n in range(40, 60)
    }
    passage = generate_text(100, 55)
    benchmark_text = generate_text(101, 30)
    overlapping_docs = {
        60: clean_docs[0],
        61: f"{clean_docs[1]} again",
        62: f"{generate_text(62, 70)} {passage}",
        63: f"{passage} {generate_text(63, 70)}",
        64: passage,
        65: f"{generate_text(65, 70)} {benchmark_text}",
    }
    labels = [(n, int(n in clean_docs)) for n in range(60)]
    data_dir = write_corpus(
        tmp_path,
        documents=(clean_docs | low_quality_docs | overlapping_docs).items(),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    expected_docs = clean_docs | {n: generate_text(n, 70) for n in (62, 63)}
    encoded = {
        row.doc_id: row.ids for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert encoded == {
        n: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in expected_docs.items()
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_ignore_conflicting_columns_on_edge_cases(spark, odd_corpus, stage):
    docs = with_conflicting_columns(queries.read_texts(spark, odd_corpus))
    result = stage(spark, docs, odd_corpus)
    if stage is corpus_pipeline.encode_tokens:
        assert result.where(F.size("ids") == F.col("n_tokens")).count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert {row[2:] for row in result.collect()} == {tuple(CONFLICTING_COLUMNS)}


def test_output_columns_overwrite_conflicting_input_columns(spark):
    docs = create_df(spark, [(1, generate_text(1, 60)), (2, None)])
    tokenizer_path = tokenizer_file(queries.WORD_TOKENIZER)
    model = QualityModel.fit(docs, create_df(spark, [], "labels"))
    for operator in (
        remove_repeated_bytes,
        lambda df: apply_rules(df, model),
        lambda df: bpe.encode(df, tokenizer_path),
    ):
        expected = operator(docs)
        assert_same_rows(
            operator(with_conflicting_columns(docs)).select(expected.columns).collect(),
            expected.collect(),
        )


def test_preserves_passthrough_columns_of_any_type(spark):
    docs = create_df(spark, [(1, generate_text(1, 60)), (None, None)]).selectExpr(
        "CAST(doc_id AS int) AS doc_id",
        "text",
        "TIMESTAMP '2026-01-01 10:00:00' AS seen",
        "map('k', array(1.50, NULL)) AS tags",
        "if(doc_id = 1, named_struct('a', X'00FF'), NULL) AS extra",
        "NULL AS nothing",
    )
    model = QualityModel.fit(docs, create_df(spark, [], "labels"))
    expected = docs.drop("text")
    for result in (remove_repeated_bytes(docs), apply_rules(docs, model)):
        assert_same_rows(result.select(expected.columns).collect(), expected.collect())


def test_cli_runs_query(spark, odd_corpus, tmp_path):
    cli.main(
        ["token_round_trip", odd_corpus, "--save", str(tmp_path)],
        catalog.get_module_queries(queries),
    )
    assert spark.read.parquet(
        str(tmp_path / "token_round_trip.parquet")
    ).count() == len(make_edge_case_documents())


def test_partial_file_from_failed_task_is_not_listed(spark, tmp_path):
    path = f"file:{tmp_path}/part.bin"
    with pytest.raises(ConnectionError), published(path) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert list_files(spark, str(tmp_path), "*").collect() == []
    for _ in range(2):
        with published(path) as stream:
            stream.write(b"whole")
    assert list_files(spark, str(tmp_path), "*").collect() == [(path, 5)]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
