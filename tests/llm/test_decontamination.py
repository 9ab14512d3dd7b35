"""Test winnowing-based benchmark decontamination against a brute-force n-gram search."""

import re

from cohortlab.llm import queries
from cohortlab.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    ascii_lower,
    assert_matches_reference_sql,
    create_df,
    sha256_hex,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows


def expected_findings(data_dir):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in read_rows(data_dir, "benchmark"):
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in read_rows(data_dir):
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        item_ids_hash = sha256_hex(",".join(sorted(map(str, item_ids))))
        yield doc_id, len(words), len(hit_positions), len(
            item_ids
        ), item_ids_hash, bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def test_sample_matches_brute_force(spark, medium_dir):
    assert_same_rows(
        queries.contamination(spark, medium_dir).collect(),
        expected_findings(medium_dir),
    )


def test_sample_matches_reference_sql(spark, small_dir):
    assert_matches_reference_sql(spark, queries.contamination, small_dir)


def test_edge_cases_match_brute_force(spark, odd_corpus, any_scale):
    assert_same_rows(
        queries.contamination(spark, odd_corpus).collect(),
        expected_findings(odd_corpus),
    )


def test_detects_all_shared_13_grams_and_ignores_shorter_overlaps(spark):
    item_words = [f"q{i}" for i in range(80)]
    spans = [(start, length) for start in range(60) for length in (12, 13)]
    docs = [
        (
            n,
            f"{generate_text(n, n % 17)} {' '.join(item_words[start : start + length])} end",
        )
        for n, (start, length) in enumerate(spans)
    ]
    result = find_contamination(
        create_df(spark, docs),
        create_df(spark, [(1, " ".join(item_words))], "benchmark"),
    )
    assert [row.n_hit for row in result.orderBy("doc_id").collect()] == [0, 13] * 60


def test_short_benchmark_items_require_full_match(spark):
    items = [(n, " ".join(f"i{n}w{i}" for i in range(n))) for n in range(1, 14)]
    docs = [(n, f"{generate_text(n, 20)}; {text}") for n, text in items] + [
        (-n, text.rpartition(" ")[0]) for n, text in items
    ]
    result = find_contamination(
        create_df(spark, docs), create_df(spark, items, "benchmark")
    ).where("n_hit > 0")
    assert sorted(
        (row.doc_id, row.n_hit, row.item_ids) for row in result.collect()
    ) == [(n, n, [n]) for n, _ in items]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = [
        (1, f"needle {generate_text(1, 19)}"),
        (2, f"needle {generate_text(2, 20)}"),
        (1, generate_text(3, 5)),
        (None, "needle"),
    ]
    result = drop_contaminated(
        create_df(spark, docs), create_df(spark, [(1, "Needle")], "benchmark")
    )
    assert_same_rows(result.collect(), docs[1:3])
