"""Byte-level exact substring deduplication using matching statistics over run-length indexes.

A corpus-wide index would not fit on one machine, and streaming every shard against every other would be quadratic.
Instead, the corpus is sharded so that all occurrences of a string are co-located in one small index:

1. A window's *anchor* is the minimum hash of its half-length substrings. If an anchor occurs only once, its window
   cannot repeat and is not indexed.
2. Every other anchor is assigned a bucket (``home``): one of the text blocks that contain it. Adjacent anchors usually
   get the same bucket, so a passage is shuffled there in one piece, as are all its duplicates and near duplicates.
3. The highly repetitive pieces of several buckets are indexed together and streamed through that index.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.anchors import find_anchored_spans
from cohortlab.llm.arrays import (
    Spans,
    changes,
    count_flags,
    flags_to_spans,
    list_sizes,
    parent_indices,
    window_starts,
)
from cohortlab.llm.corpus import (
    ROW_KEY,
    Columns,
    select_keyed_texts,
    map_arrow_batches,
    working_tables,
)
from cohortlab.llm.repeats import (
    PIECE_SCHEMA,
    SPANS_SCHEMA,
    Packer,
    WindowMatches,
    apply_spans,
    span_coverage_mask,
    split_long_spans,
    build_piece_rows,
    find_repeated_spans,
    spans_to_list_array,
    remove_bytes,
)
from cohortlab.llm.run_length_index import RunLengthIndex
from cohortlab.llm.texts import Texts

_BUCKET_BYTES = 2048


def remove_repeated_bytes(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document. Matches never span documents.
    Matching runs on the original input, so a duplicate row is emptied unless it is shorter than ``min_length``.

    Returns every row with ``kept_bytes`` in place of ``text``, since a removal may split a character, and with
    ``n_bytes``, ``n_removed`` and ``removed_spans`` (maximal half-open byte ranges). Null text is treated as empty.
    """
    if min_length < 1:
        raise ValueError("A match needs at least one byte.")
    texts = select_keyed_texts(docs)
    packer = Packer.fit(docs)

    def pack_pieces(batch: pa.RecordBatch) -> Columns:
        spans, buckets, salts = _merge_adjacent_spans(batch["routes"], min_length)
        content = Texts.of(batch["text"])
        base_offsets = content.offsets[spans.owner]
        return build_piece_rows(
            batch,
            spans,
            content.slices(base_offsets + spans.start, base_offsets + spans.end),
            buckets,
            salts,
            packer,
        )

    with working_tables(docs.sparkSession):
        routed = texts.join(
            _assign_span_buckets(find_anchored_spans(texts, min_length)), ROW_KEY
        )
        pieces = map_arrow_batches(routed, pack_pieces, PIECE_SCHEMA)
        repeated_spans = find_repeated_spans(
            pieces, _find_long_matches, min_length, packer
        )
    schema = f"text binary, n_bytes long, n_removed long, removed_spans {SPANS_SCHEMA}"
    deduplicated = apply_spans(
        docs.drop("kept_bytes"), repeated_spans, _remove_covered_bytes, schema
    )
    return deduplicated.withColumnRenamed("text", "kept_bytes")


def _assign_span_buckets(anchors: DataFrame) -> DataFrame:
    """Return each document's candidate duplicate spans, sorted by position, with their assigned buckets."""
    anchor_window = Window.partitionBy("anchor", "salt")
    block_id = F.shiftright("text_key", 1) + F.floor(F.col("start") / _BUCKET_BYTES)
    is_salted = F.col("salt") > 0
    bucketed = anchors.withColumns(
        {
            "home": F.when(is_salted, F.col("anchor")).otherwise(
                F.min(block_id).over(anchor_window)
            ),
            "may_repeat": is_salted
            | F.col("recurs")
            | (F.count("*").over(anchor_window) > 1),
        }
    )
    routes = F.sort_array(F.collect_set(F.struct("start", "end", "home", "salt")))
    return bucketed.where("may_repeat").groupBy(*ROW_KEY).agg(routes.alias("routes"))


def _merge_adjacent_spans(
    routes: pa.ListArray, window: int
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Merge consecutive spans with the same bucket and salt. Return the piece spans, their buckets and their salts."""
    doc_idx = parent_indices(list_sizes(routes))
    start, end, bucket, salt = (
        field.to_numpy() for field in routes.flatten().flatten()
    )
    is_start = changes(doc_idx, bucket, salt)
    is_start[1:] |= start[1:] != end[:-1] - window + 1
    spans, source_idx = split_long_spans(
        Spans(doc_idx[is_start], start[is_start], end[np.roll(is_start, -1)]), window
    )
    return spans, bucket[is_start][source_idx], salt[is_start][source_idx]


def _find_long_matches(pieces: Texts, window: int) -> WindowMatches:
    prev_lcp, next_lcp = RunLengthIndex.build(pieces).matching_statistics(cap=window)
    starts, offsets = window_starts(pieces.offsets, window)
    matches_prev = prev_lcp[starts] == window
    matches_next = next_lcp[starts] == window
    return WindowMatches(
        offsets, starts, starts + window, matches_prev | matches_next, ~matches_prev
    )


def _remove_covered_bytes(texts: Texts, stretches: pa.ListArray) -> Columns:
    is_removed = span_coverage_mask(stretches, texts.offsets)
    return {
        "text": remove_bytes(texts, is_removed).column(),
        "n_bytes": np.diff(texts.offsets),
        "n_removed": count_flags(is_removed, texts.offsets),
        "removed_spans": spans_to_list_array(
            flags_to_spans(is_removed, texts.offsets), len(texts)
        ),
    }
