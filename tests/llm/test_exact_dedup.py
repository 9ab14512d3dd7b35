"""Test word-level and byte-level exact deduplication against brute-force n-gram counts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm import queries
from cohortlab.llm.run_length_index import RunLengthIndex
from cohortlab.llm.substring_dedup import remove_repeated_passages
from cohortlab.llm.suffix_dedup import remove_repeated_bytes
from cohortlab.llm.texts import Texts
from tests.llm.support import (
    assert_matches_reference_sql,
    create_df,
    sha256_hex,
    generate_text,
    find_repeated_positions,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows


def expected_passages(docs, window=35):
    texts = [tuple(split_words(text)) for _, text in docs]
    return [
        (
            doc_id,
            len(words),
            len(removed_positions),
            sha256_hex(
                " ".join(
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                )
            ),
        )
        for (doc_id, _), words, removed_positions in zip(
            docs, texts, find_repeated_positions(texts, window)
        )
    ]


def expected_bytes(docs, window=200):
    texts = [(text or "").encode() for _, text in docs]
    return [
        (
            doc_id,
            len(content),
            len(removed_positions),
            sum(pos - 1 not in removed_positions for pos in removed_positions),
            sha256_hex(
                bytes(
                    byte
                    for pos, byte in enumerate(content)
                    if pos not in removed_positions
                )
            ),
        )
        for (doc_id, _), content, removed_positions in zip(
            docs, texts, find_repeated_positions(texts, window)
        )
    ]


CASES = [
    (queries.repeated_passages, expected_passages),
    (queries.repeated_bytes, expected_bytes),
]


@pytest.mark.parametrize("query, expected", CASES)
def test_edge_cases_match_brute_force(spark, odd_corpus, any_scale, query, expected):
    assert_same_rows(
        query(spark, odd_corpus).collect(), expected(read_rows(odd_corpus))
    )


@pytest.mark.parametrize("query, expected", CASES)
def test_sample_matches_brute_force(spark, small_dir, query, expected):
    assert_same_rows(query(spark, small_dir).collect(), expected(read_rows(small_dir)))


def test_passages_match_reference_sql(spark, small_dir):
    assert_matches_reference_sql(spark, queries.repeated_passages, small_dir)


def test_small_alphabet_matches_brute_force(spark, any_scale):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(["a ", "b "], rng.integers(0, 120))) for _ in range(60)]
    docs = create_df(spark, enumerate(texts))

    def get_removed_positions(result):
        rows = result.orderBy("doc_id").collect()
        return [
            {pos for start, end in row.removed_spans for pos in range(start, end)}
            for row in rows
        ]

    assert get_removed_positions(
        remove_repeated_bytes(docs, 29)
    ) == find_repeated_positions(texts, 29)
    assert get_removed_positions(
        remove_repeated_passages(docs, 15, 3)
    ) == find_repeated_positions([text[::2] for text in texts], 15)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = create_df(
        spark, [(1, "Keep\tthis a b  c\nand  this\n"), (2, "a b c"), (3, " a b\n")]
    )
    assert [
        tuple(row)
        for row in remove_repeated_passages(docs, window=3).orderBy("doc_id").collect()
    ] == [
        (1, "Keep\tthis and  this\n", 7, 3, [(2, 5)]),
        (2, "", 3, 3, [(0, 3)]),
        (3, " a b\n", 2, 0, []),
    ]


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    docs = create_df(
        spark,
        [
            (1, "abcd"),
            (2, "efgh"),
            (3, "-cdef-"),
            (4, "1abcd2"),
            (5, "zzzzz"),
            (6, "yyyy"),
        ],
    )
    remaining_bytes = [
        row.kept_bytes
        for row in remove_repeated_bytes(docs, min_length=4).orderBy("doc_id").collect()
    ]
    assert remaining_bytes == [b"", b"efgh", b"-cdef-", b"12", b"", b"yyyy"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), max_size=25).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [
        max(
            n
            for n in range(min(len(suffix), 6) + 1)
            if n == 0 or sum(s.startswith(suffix[:n]) for s in suffixes) > 1
        )
        for suffix in suffixes
    ]
    assert (
        np.maximum(
            *RunLengthIndex.build(Texts.joined(texts)).matching_statistics(cap=6)
        ).tolist()
        == expected
    )


def test_near_duplicates_add_little_to_index_size():
    text = generate_text(1, 300).encode()
    run_counts = [
        len(
            RunLengthIndex.build(
                Texts.joined([text + b"%d" % n for n in range(n_copies)])
            ).heads
        )
        for n_copies in (1, 40)
    ]
    assert run_counts[1] < 1.2 * run_counts[0]
