"""Assign each byte window an *anchor*: a minimiser hash shared by identical windows and by most adjacent ones.

The anchor is the minimum hash of the window's half-length n-grams. If that hash is a hot key, the window may be
entirely boilerplate or only overlap some. The minimum hash of its nearly full-length n-grams distinguishes the two
cases, and becomes the anchor unless it is also hot. This keeps the many distinct windows at the boundaries of a common
passage from adding to the skew on its key.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.arrays import (
    Spans,
    changes,
    count_flags,
    minimiser_spans,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from cohortlab.llm.corpus import (
    ROW_KEY_SCHEMA,
    Columns,
    take_row_keys,
    map_arrow_batches,
)
from cohortlab.llm.crowds import SkewedKeys, find_skewed_keys
from cohortlab.llm.repeats import hash_span_positions
from cohortlab.llm.texts import Texts

# Anchoring allocates several 8-byte values per byte of text, so it uses smaller batches than word-level transforms.
_BATCH_BYTES = 2**17
# The number of nearly full-length n-grams in a window.
_LONG_GRAMS = 12


class _AnchoredSpans(NamedTuple):
    spans: Spans
    anchors: np.ndarray
    # Whether the anchor occurs again within the span, as it does in periodic text.
    recurs: np.ndarray


def find_anchored_spans(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Return one row per span of consecutive windows with the same ``anchor``. Hot anchors get a ``salt`` above 0."""

    def compute_short_anchors(batch: pa.RecordBatch) -> Columns:
        return {
            "anchor": _anchor_by_short_ngrams(
                Texts.of(batch["text"]), window_size
            ).anchors
        }

    def compute_long_anchors(batch: pa.RecordBatch) -> Columns:
        texts = Texts.of(batch["text"])
        spans, anchors, _ = _anchor_by_short_ngrams(texts, window_size)
        return {
            "anchor": _anchor_by_long_ngrams(
                texts, spans.where(hot_keys.contains(anchors)), window_size
            ).anchors
        }

    def compute_span_columns(batch: pa.RecordBatch) -> Columns:
        spans, anchors, recurs = _compute_anchored_spans(
            Texts.of(batch["text"]), window_size, hot_keys, long_hot_keys
        )
        return {
            "anchor": anchors,
            "salt": hot_keys.salts(anchors, hash_span_positions(batch, spans)),
            **take_row_keys(batch, spans.owner),
            "start": spans.start,
            "end": spans.end,
            "recurs": recurs,
        }

    hot_keys = long_hot_keys = find_skewed_keys(
        texts_df,
        "anchor",
        lambda df: map_arrow_batches(df, compute_short_anchors, "anchor long"),
    )
    if len(hot_keys.keys):
        long_hot_keys = find_skewed_keys(
            texts_df,
            "anchor",
            lambda df: map_arrow_batches(df, compute_long_anchors, "anchor long"),
        )
    schema = (
        f"anchor long, salt int, {ROW_KEY_SCHEMA}, start int, end int, recurs boolean"
    )
    return map_arrow_batches(texts_df, compute_span_columns, schema, limit=_BATCH_BYTES)


def _compute_anchored_spans(
    texts: Texts, window_size: int, hot_keys: SkewedKeys, long_hot_keys: SkewedKeys
) -> _AnchoredSpans:
    initial = _anchor_by_short_ngrams(texts, window_size)
    is_hot = hot_keys.contains(initial.anchors)
    hot_spans = initial.spans.where(is_hot)
    subspans, long_anchors, recurs = _anchor_by_long_ngrams(
        texts, hot_spans, window_size
    )
    anchors = np.where(
        long_hot_keys.contains(long_anchors),
        initial.anchors[is_hot][subspans.owner],
        long_anchors,
    )

    is_run_start = changes(subspans.owner, anchors)
    parents = hot_spans.where(subspans.owner[is_run_start])
    refined = Spans(
        parents.owner,
        parents.start + subspans.start[is_run_start],
        parents.start + subspans.end[np.roll(is_run_start, -1)],
    )
    return _AnchoredSpans(
        Spans(*map(np.append, initial.spans.where(~is_hot), refined)),
        np.append(initial.anchors[~is_hot], anchors[is_run_start]),
        np.append(initial.recurs[~is_hot], recurs[is_run_start]),
    )


def _anchor_by_short_ngrams(texts: Texts, window_size: int) -> _AnchoredSpans:
    return _anchor_by_minimiser(texts, window_size, (window_size + 1) // 2)


def _anchor_by_long_ngrams(
    texts: Texts, spans: Spans, window_size: int
) -> _AnchoredSpans:
    """Split spans by their long n-gram anchors. Each subspan's ``owner`` and positions refer to its parent span."""
    text_starts = texts.offsets[spans.owner]
    span_texts = Texts.joined(
        texts.slices(text_starts + spans.start, text_starts + spans.end)
    )
    return _anchor_by_minimiser(
        span_texts,
        window_size,
        max(window_size - _LONG_GRAMS + 1, (window_size + 1) // 2),
    )


def _anchor_by_minimiser(
    texts: Texts, window_size: int, ngram_size: int
) -> _AnchoredSpans:
    hashes = rolling_hashes(texts.data, ngram_size)
    spans, anchors = minimiser_spans(hashes, texts.offsets, window_size, ngram_size)
    n_slides = spans.end - spans.start - window_size
    incoming_hashes = hashes[
        concat_ranges(
            texts.offsets[spans.owner] + spans.start + window_size - ngram_size + 1,
            n_slides,
        )
    ]
    recurs = (
        count_flags(
            incoming_hashes.view(np.int64) == np.repeat(anchors, n_slides),
            sizes_to_offsets(n_slides),
        )
        > 0
    )
    return _AnchoredSpans(spans, anchors, recurs)
