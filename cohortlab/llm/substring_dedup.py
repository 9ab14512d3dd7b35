"""Word-level exact substring deduplication using super-k-mer partitioning.

This applies the method of disk-based k-mer counters (Li and Yan, "MSPKmerCounter", 2015; Deorowicz et al., "KMC 2",
2015) to words. Consecutive windows that share a minimiser are shuffled to its bucket as one compressed string,
so a word is shuffled about three times rather than once for every window that contains it. Each bucket is then sorted
to count its windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.arrays import (
    Spans,
    changes,
    count_flags,
    coverage_mask,
    factorize,
    flags_to_spans,
    is_first,
    minimiser_spans,
    rolling_hashes,
    window_starts,
)
from cohortlab.llm.corpus import (
    Columns,
    select_keyed_texts,
    map_arrow_batches,
    working_tables,
)
from cohortlab.llm.crowds import find_skewed_keys
from cohortlab.llm.repeats import (
    PIECE_SCHEMA,
    SPANS_SCHEMA,
    Packer,
    WindowMatches,
    apply_spans,
    span_coverage_mask,
    split_long_spans,
    build_piece_rows,
    hash_span_positions,
    find_repeated_spans,
    spans_to_list_array,
    remove_bytes,
)
from cohortlab.llm.texts import Texts, Words


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, minimiser_words: int = 5
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including the first and
    those within one document. Matching runs on the original input, so a duplicate row loses all its words unless it is
    shorter than a window. ``minimiser_words`` affects only bucket skew.

    Returns every row with ``text`` replaced by the remaining text, in its original spacing, and with ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based, half-open word ranges). Null text is returned as an empty string.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("A window and a minimiser need at least one word.")
    ngram_size = min(minimiser_words, window)

    def find_super_kmers(words: Words) -> tuple[Spans, np.ndarray]:
        spans, minimisers = minimiser_spans(
            rolling_hashes(words.hashes(), ngram_size),
            words.offsets,
            window,
            ngram_size,
        )
        spans, source_idx = split_long_spans(spans, window)
        return spans, minimisers[source_idx]

    def compute_bucket_keys(batch: pa.RecordBatch) -> Columns:
        return {"bucket": find_super_kmers(Texts.of(batch["text"]).words())[1]}

    texts = select_keyed_texts(docs)
    skewed_keys = find_skewed_keys(
        texts,
        "bucket",
        lambda sample: map_arrow_batches(sample, compute_bucket_keys, "bucket long"),
    )
    packer = Packer.fit(docs)

    def pack_super_kmers(batch: pa.RecordBatch) -> Columns:
        words = Texts.of(batch["text"]).words().single_spaced()
        spans, buckets = find_super_kmers(words)
        first_word = words.offsets[spans.owner]
        pieces = words.phrases(first_word + spans.start, first_word + spans.end)
        return build_piece_rows(
            batch,
            spans,
            pieces,
            buckets,
            skewed_keys.salts(buckets, hash_span_positions(batch, spans)),
            packer,
        )

    with working_tables(docs.sparkSession):
        pieces = map_arrow_batches(texts, pack_super_kmers, PIECE_SCHEMA)
        repeated_spans = find_repeated_spans(pieces, _count_windows, window, packer)
    schema = f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
    return apply_spans(docs, repeated_spans, _remove_covered_words, schema)


def _count_windows(pieces: Texts, window: int) -> WindowMatches:
    """Find duplicate windows by sorting on their hashes, comparing ties by text to rule out hash collisions."""
    words = pieces.words()
    first_words, offsets = window_starts(words.offsets, window)
    starts = words.starts[first_words]
    ends = words.ends[first_words + window - 1]
    hashes = rolling_hashes(words.hashes(), window)[first_words]
    order = np.argsort(hashes)
    is_group_start = np.append(changes(hashes[order]), True)
    tied = np.sort(order[~(is_group_start[:-1] & is_group_start[1:])])

    codes, _ = factorize(
        pa.array(pieces.slices(starts[tied], ends[tied]), pa.large_binary())
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_representative = np.ones(len(hashes), bool)
    is_repeated[tied], is_representative[tied] = np.bincount(codes)[
        codes
    ] > 1, is_first(codes)
    return WindowMatches(offsets, starts, ends, is_repeated, is_representative)


def _remove_covered_words(texts: Texts, stretches: pa.ListArray) -> Columns:
    """Remove each run of covered words along with its trailing whitespace."""
    words = texts.words()
    is_removed = span_coverage_mask(stretches, words.offsets)
    spans = flags_to_spans(is_removed, words.offsets)
    first_word = words.offsets[spans.owner]
    next_word_start = np.append(words.starts, len(texts.raw))[first_word + spans.end]
    byte_ranges = words.starts[first_word + spans.start], np.minimum(
        next_word_start, texts.offsets[spans.owner + 1]
    )
    return {
        "text": remove_bytes(texts, coverage_mask(*byte_ranges, len(texts.raw)))
        .column()
        .view(pa.large_string()),
        "n_words": words.per_text,
        "n_removed": count_flags(is_removed, words.offsets),
        "removed_spans": spans_to_list_array(spans, len(texts)),
    }
