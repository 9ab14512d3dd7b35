"""Tests for encoding, the token store and the separator scan, against the tokenizers library and direct file reads."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cohortlab.llm import bpe, queries, token_store, tokenizing
from cohortlab.llm.arrays import sizes_to_offsets
from cohortlab.llm.merges import MergeTable
from cohortlab.llm.token_counts import document_lengths
from tests.llm.support import create_df, sha256_hex, generate_text, read_rows
from tests.support import assert_same_rows

BYTE_BPE, WORD_BPE = map(
    tokenizing.tokenizer_file, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
)
_EDGE_CASE_FRAGMENTS = [
    *"aAé1,.'<\n\t\x1c\x00\x7f\u0085     　́Σİ😀—",
    " ",
    " ",
    " ",
    "'s",
    "the",
]


def make_edge_case_texts(n):
    rng = np.random.default_rng(0)
    fragments = [*_EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|startoftext|>"]
    return [
        "".join(
            fragments[i] for i in rng.integers(len(fragments), size=rng.integers(12))
        )
        for _ in range(n)
    ]


@pytest.mark.parametrize("corpus", ["odd_corpus", "small_dir"])
def test_round_trip_matches_reference_tokenizer(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    tokenizer = Tokenizer.from_file(WORD_BPE)

    def expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(decoded),
        )

    assert_same_rows(
        queries.token_round_trip(spark, data_dir).collect(),
        [expected_row(*r) for r in read_rows(data_dir)],
    )


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_unicode_whitespace_and_special_tokens_match_reference_tokenizer(spark, path):
    texts = make_edge_case_texts(5000)
    tokenizer = Tokenizer.from_file(path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    rows = (
        bpe.decode(bpe.encode(create_df(spark, enumerate(texts)), path), path)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]
    assert (
        tokenizing.build_library_encoder(tokenizing.read_tokenizer_definition(path))(
            pa.array(texts)
        ).to_pylist()
        == expected
    )


def test_full_cache_with_hash_collisions_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_MEMO_SLOT_BITS", 4)
    encode = tokenizing.build_library_encoder(
        tokenizing.read_tokenizer_definition(BYTE_BPE)
    )
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    for text in (generate_text(seed, 20) for seed in range(8)):
        assert encode(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]


def test_decode_skips_unknown_and_null_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, [0, 10**6, None, -4, 1]), (2, None)], "doc_id long, ids array<int>"
    )
    assert [
        row.decoded
        for row in bpe.decode(encoded_df, WORD_BPE).orderBy("doc_id").collect()
    ] == ['! "', ""]


def test_rejects_tokenizer_whose_tokens_span_words(spark, tmp_path):
    definition = json.loads(tokenizing.read_tokenizer_definition(BYTE_BPE))
    definition["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="end a word at a space"):
        bpe.encode(create_df(spark, []), str(tmp_path / "unsplit.json"))


def test_verification_flags_only_incorrectly_tokenized_words():
    a, b, c, bc, ab = range(5)
    merges = MergeTable([(b, c, bc), (a, b, ab)], 5)
    char_ids = np.array([a, b, c, a, b, a])
    offsets = np.array([0, 3, 6])
    proposed_ids, proposed_offsets = merges.propose(char_ids, offsets)
    assert proposed_ids.tolist() == [ab, c, ab, a]
    assert merges.failing_words(proposed_ids, proposed_offsets).tolist() == [0]
    assert merges.encode(char_ids, offsets)[0].tolist() == [a, bc, ab, a]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.lists(
        st.lists(st.integers(0, 1), min_size=1, max_size=90), min_size=1, max_size=6
    ),
)
def test_encode_matches_naive_bpe_for_any_merge_list(raw_pairs, words):
    pair_to_id = {}
    for left, right in raw_pairs:
        vocab_size = len(pair_to_id) + 2
        pair_to_id.setdefault((left % vocab_size, right % vocab_size), vocab_size)

    def encode_naive(word):
        while candidates := [
            (pair_to_id[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in pair_to_id
        ]:
            merged_id, i = min(candidates)
            word = [*word[:i], merged_id, *word[i + 2 :]]
        return word

    merges = MergeTable(
        [(*pair, merged_id) for pair, merged_id in pair_to_id.items()],
        len(pair_to_id) + 2,
    )
    tokens, offsets = merges.encode(
        np.concatenate(words), sizes_to_offsets(list(map(len, words)))
    )
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])
    ] == list(map(encode_naive, words))


@pytest.mark.parametrize("corpus", ["odd_corpus", "small_dir"])
def test_store_returns_reference_token_ids_in_order(spark, request, salted, corpus):
    data_dir = request.getfixturevalue(corpus)
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    docs = sorted(
        read_rows(data_dir),
        key=lambda doc: (doc[0] is None, doc[0] or 0, (doc[1] or "").encode()),
    )
    id_arrays = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for _, text in docs
    ]
    offsets = accumulate(map(len, id_arrays), initial=0)
    expected = [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, id_arrays)
    ]
    assert_same_rows(queries.stored_tokens(spark, data_dir).collect(), expected)


def test_single_store_file_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "_STRETCH_BITS", 10)
    texts = [generate_text(seed, 40) for seed in range(200)]
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    token_store.write_store(create_df(spark, enumerate(texts)), str(tmp_path), BYTE_BPE)
    rows = (
        token_store.read_store(spark, str(tmp_path))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len(list(tmp_path.glob("*.ids"))) == 1 < len({row.task for row in rows})
    assert [row.ids for row in sorted(rows)] == [
        [*tokenizer.encode(text).ids, 0] for text in texts
    ]


def test_store_reads_documents_by_offset_and_detects_corruption(spark, tmp_path):
    texts = [generate_text(seed, 40) for seed in range(400)]
    store_dir = str(tmp_path / "a store+1")
    token_store.write_store(
        create_df(spark, enumerate(texts)), store_dir, BYTE_BPE, end_id=70_000
    )
    index_df = token_store.read_index(spark, store_dir)
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    selected_df = token_store.read_store(
        spark, store_dir, index_df.where("doc_id IN (3, 4, 250)")
    )
    assert {row.doc_id: row.ids for row in selected_df.collect()} == {
        doc_id: [*tokenizer.encode(texts[doc_id]).ids, 70_000] for doc_id in (3, 4, 250)
    }
    assert index_df.selectExpr("sum(n_bytes) / sum(n_tokens)").first()[0] < 1.6

    with pytest.raises(FileExistsError):
        token_store.write_store(create_df(spark, []), store_dir, BYTE_BPE)
    (tmp_path / "a store+1" / "dictionary.zstd").write_bytes(b"made-up damage")
    with pytest.raises(ValueError, match="dictionary"):
        token_store.read_store(spark, store_dir)


@pytest.mark.parametrize("id_bytes, block_tokens", [(2, 1), (4, 3), (2, 1000)])
def test_document_lengths_span_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    # In the second file, the separator's byte pattern appears unaligned across two adjacent ids.
    files = {
        "a b+c": [1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 1, 9, 5, 5],
        "d": [9, 0x0900, 0, 9],
        "e": [4] * 7,
        "f": [],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / f"{name}.bin")
    rows = document_lengths(
        spark, str(tmp_path), 9, id_bytes, block_tokens=block_tokens
    ).collect()
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows) == [
        ("a b+c.bin", 0, 0, 2, True),
        ("a b+c.bin", 1, 3, 0, True),
        ("a b+c.bin", 2, 4, 7, True),
        ("a b+c.bin", 3, 12, 2, False),
        ("d.bin", 0, 0, 0, True),
        ("d.bin", 1, 1, 2, True),
        ("e.bin", 0, 0, 7, False),
    ]


def test_document_lengths_accepts_empty_directory_and_rejects_truncated_id(
    spark, tmp_path
):
    assert document_lengths(spark, str(tmp_path), 0).collect() == []
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(PythonException, match="no whole number"):
        document_lengths(spark, str(tmp_path), 0)
