"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import queries
from cohortlab.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cohortlab.llm.shingle_sets import SimilarityConfig, verify_candidate_pairs
from cohortlab.sources.scratch import ScratchSpace
from tests.llm.support import (
    ascii_lower,
    create_df,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows
from tests.work import recorded


def expected_groups(docs):
    def get_shingles(text):
        words = tuple(split_words(ascii_lower(text)))
        return (
            {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [get_shingles(text) for _, text in docs]
    groups = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_id_by_group = {
        group_id: min(
            (
                doc[0]
                for doc, group in zip(docs, groups)
                if group == group_id and doc[0] is not None
            ),
            default=None,
        )
        for group_id in set(groups)
    }
    return [
        (
            doc[0],
            len(shingles),
            min_id_by_group[group],
            doc[0] == min_id_by_group[group],
        )
        for doc, shingles, group in zip(docs, shingle_sets, groups)
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_borderline_documents():
    """Build documents near the similarity threshold: an overlapping chain, a template with varied suffixes, and mutated copies."""
    rng = random.Random(0)
    base_words = generate_text(2, 200).split()
    chain = [make_numbered_words(12 * n, 12 * n + 104) for n in range(25)]
    templated = [
        f"{generate_text(1, 100)} {generate_text(500 + n, 8 + n // 2)}"
        for n in range(70)
    ]
    mutated = [
        " ".join(word if rng.random() > 0.025 else f"x{n}" for word in base_words)
        for n in range(80)
    ]
    texts = chain + templated + mutated
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_matches_brute_force(spark, medium_dir):
    assert_same_rows(
        queries.near_duplicates(spark, medium_dir).collect(),
        expected_groups(read_rows(medium_dir)),
    )


def test_edge_cases_match_brute_force_with_salted_keys(spark, odd_corpus, salted):
    assert_same_rows(
        queries.near_duplicates(spark, odd_corpus).collect(),
        expected_groups(read_rows(odd_corpus)),
    )


def test_finds_similar_pairs_that_do_not_match_bucket_leader(spark):
    at_threshold = [
        (1000, make_numbered_words(1000, 1079)),
        (1001, make_numbered_words(1000, 1104)),
    ]
    below_threshold = [
        (1002, make_numbered_words(2000, 2078)),
        (1003, make_numbered_words(2000, 2104)),
    ]
    docs = make_borderline_documents() + at_threshold + below_threshold
    rows = near_duplicate_groups(create_df(spark, docs)).collect()
    assert_same_rows(rows, expected_groups(docs))
    assert sorted(row.component_id for row in rows if row.doc_id >= 1000) == [
        1000,
        1000,
        1002,
        1003,
    ]


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    docs = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
        (9, generate_text(2, 9)),
    ]
    assert_same_rows(
        drop_near_duplicates(create_df(spark, docs)).collect(), [docs[0], *docs[4:]]
    )


@pytest.mark.parametrize("ends", [("node", "other"), ("other", "node")])
def test_hot_key_candidates_are_verified_across_multiple_tasks(spark, salted, ends):
    text_col = F.when(F.col("id") % 2 == 0, generate_text(1, 30)).otherwise(
        generate_text(2, 30)
    )
    nodes = spark.range(601).select(F.col("id").alias("node"), text_col.alias("text"))
    with ScratchSpace(spark) as scratch:
        candidates = scratch.store(
            spark.range(1, 601).selectExpr("id", "0L").toDF(*ends)
        )
        edges = verify_candidate_pairs(candidates, nodes, SimilarityConfig())
        with recorded(spark) as metrics:
            assert_same_rows(
                edges.select(*ends).collect(),
                [(neighbor, 0) for neighbor in range(2, 601, 2)],
            )
    assert metrics.most_rows_in_a_task < 600
