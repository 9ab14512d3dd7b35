"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of each sliding window as a
fingerprint, so two texts that share a whole window share its fingerprint. Document fingerprints are joined to those
of the benchmark, and each hit is expanded to the surrounding windows, which are compared by their words. A fixed-size
bit filter limits the scan output to likely hits, so the full texts are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import (
    Spans,
    to_list_array,
    to_struct_array,
    minimiser_spans,
    parent_indices_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    scramble,
)
from cohortlab.llm.corpus import (
    ROW_KEY,
    Columns,
    annotate,
    select_keyed_rows,
    map_arrow_batches,
    row_key_columns,
    working_tables,
)
from cohortlab.llm.texts import Texts, Words, byte_class
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.relational.skew import join_lookup
from cohortlab.sources.scratch import materialize

# Digits, a-z and all non-ASCII bytes.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# The filter takes 8 MB regardless of benchmark size. Saturation only sends more false positives to the join.
_FILTER_BITS = 26


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Measure how much of each document overlaps with the benchmark.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits, with A-Z lowercased.
    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A document word counts
    as a match if it lies within any occurrence of a benchmark window.

    Returns, for each row, ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``,
    which is true if at least one word and at least ``percent`` percent of the words match. Null texts have no words.
    Duplicate items are listed once. Items with a null id count towards ``n_hit`` but are not listed.
    """
    return _compute_contamination(docs, benchmark, window, percent).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = (
        _compute_contamination(docs, benchmark, window, percent)
        .where("contaminated")
        .select(ROW_KEY)
    )
    return (
        select_keyed_rows(docs)
        .join(broadcast_if_small(contaminated_keys), ROW_KEY, "left_anti")
        .select("row.*")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, percent: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    with working_tables(docs.sparkSession) as scratch:
        benchmark_windows = scratch.store(_build_benchmark_windows(benchmark, window))
        scanned = scratch.store(_scan(docs, benchmark_windows, window))
        candidate_windows = scratch.store(
            _expand_hits_to_windows(scanned, benchmark_windows)
        )
        item_lookup = benchmark_windows.select("key", "digest", "item_id").distinct()
        matches_by_doc = join_lookup(
            candidate_windows, item_lookup, "key", also_on=["digest"]
        ).groupBy(*ROW_KEY)
        match_stats = matches_by_doc.agg(
            _count_covered_words(F.collect_set(F.struct("start", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        result = scanned.join(match_stats, ROW_KEY, "left").select(
            *ROW_KEY,
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
        return materialize(result)


def _words(texts: pa.Array) -> Words:
    return Texts.of(texts).lower().words(_WORD_BYTES)


def _compute_fingerprints(
    hashes: np.ndarray, offsets: np.ndarray, guarantee: int
) -> tuple[Spans, np.ndarray]:
    """Compute winnowing fingerprints such that texts sharing ``guarantee`` consecutive words share a fingerprint."""
    ngram_size = (guarantee + 1) // 2
    spans, min_hashes = minimiser_spans(
        rolling_hashes(hashes, ngram_size), offsets, guarantee, ngram_size
    )
    # Minima are skewed towards low values, so rehash them to fill the filter uniformly.
    return spans, scramble(min_hashes + guarantee).view(np.int64)


def _with_digest(df: DataFrame, phrase: Column) -> DataFrame:
    """Add a SHA-256 ``digest`` that identifies the window's words, and a short hash ``key`` for salting."""
    return df.withColumns(
        {"digest": F.unhex(F.sha2(phrase, 256)), "key": F.xxhash64(phrase)}
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return every window of every benchmark item, with its fingerprint.

    Short items are fingerprinted on a power-of-two prefix (1, 2, 4, 8 ... words) to limit the winnowing passes.
    """

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"]).single_spaced()
        n_windows = np.where(
            words.per_text > 0, np.maximum(words.per_text - window, 0) + 1, 0
        )
        item_idx = parent_indices(n_windows)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        lengths = np.minimum(words.per_text, window)[item_idx]
        guarantees = np.where(
            lengths == window, window, 2 ** np.log2(lengths).astype(np.int64)
        )
        hashes = words.hashes()
        fingerprints = np.zeros(len(item_idx), np.int64)
        for guarantee in np.unique(guarantees).tolist():
            spans, span_fingerprints = _compute_fingerprints(
                hashes, words.offsets, guarantee
            )
            mask = guarantees == guarantee
            span_idx = (
                np.searchsorted(
                    words.offsets[spans.owner] + spans.start, starts[mask], "right"
                )
                - 1
            )
            fingerprints[mask] = span_fingerprints[span_idx]
        return {
            "item_id": batch["item_id"].take(item_idx),
            "guarantee": guarantees,
            "length": lengths,
            "fingerprint": fingerprints,
            "phrase": words.phrases(starts, starts + lengths),
        }

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {id_type}, guarantee int, length int, fingerprint long, phrase binary"
    )
    return _with_digest(
        map_arrow_batches(benchmark.select("item_id", "text"), extract_windows, schema),
        F.col("phrase"),
    ).drop("phrase")


def _build_bit_filter(windows: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit cells, indexed by the top ``_FILTER_BITS`` bits of each fingerprint."""
    bits = windows.select(
        F.shiftrightunsigned("fingerprint", 64 - _FILTER_BITS).cast("int").alias("bit")
    )
    cells = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits")
    )
    nonzero_cells = cells.toArrow()
    bitmap = np.zeros(2**_FILTER_BITS // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _scan(docs: DataFrame, benchmark_windows: DataFrame, window: int) -> DataFrame:
    """Return each row's word count and ``hits``: the fingerprints that pass the filter, with their context words."""
    guarantees = {
        window,
        *(
            row.guarantee
            for row in benchmark_windows.select("guarantee").distinct().collect()
        ),
    }
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(benchmark_windows)
    )

    def find_hits(texts: pa.Array) -> Columns:
        words, candidates = _words(texts), []
        hashes = words.hashes()
        for guarantee in guarantees:
            spans, fingerprints = _compute_fingerprints(
                hashes, words.offsets, guarantee
            )
            bit = (fingerprints >> (64 - _FILTER_BITS)) & (2**_FILTER_BITS - 1)
            in_filter = (bit_filter.value[bit >> 6] >> (bit & 63)) & 1 == 1
            candidates.append(
                np.stack(
                    [spans.owner, spans.start, spans.end - guarantee, fingerprints]
                )[:, in_filter]
            )
        candidates = np.concatenate(candidates, axis=1)
        doc_idx, first, last, fingerprints = candidates[
            :, np.argsort(candidates[0], kind="stable")
        ]
        doc_starts = words.offsets[doc_idx]
        contexts = words.phrases(
            doc_starts + first,
            doc_starts + np.minimum(last + window, words.per_text[doc_idx]),
        )
        contexts = (
            Texts.joined(contexts)
            .words(_WORD_BYTES)
            .single_spaced()
            .texts.column()
            .view(pa.large_string())
        )
        hits = to_struct_array(
            fingerprint=fingerprints, first=first, last=last, context=contexts
        )
        return {
            "n_words": words.per_text,
            "hits": to_list_array(hits, parent_indices_to_offsets(doc_idx, len(texts))),
        }

    schema = "n_words long, hits array<struct<fingerprint: long, first: int, last: int, context: string>>"
    return annotate(
        docs.select(*row_key_columns(), "doc_id", "text"),
        find_hits,
        schema,
        consume=True,
    )


def _expand_hits_to_windows(
    scanned: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Return the document windows that match a benchmark window on fingerprint and length."""
    hits = scanned.select(*ROW_KEY, F.inline("hits"))
    matched = join_lookup(
        hits,
        benchmark_windows.select("fingerprint", "length").distinct(),
        "fingerprint",
    )
    exploded = matched.withColumn("words", F.split("context", " ")).withColumn(
        "start", F.explode(F.sequence("first", "last"))
    )
    words = F.slice("words", F.col("start") - F.col("first") + 1, F.col("length"))
    windows = _with_digest(
        exploded.where(F.size(words) == F.col("length")),
        F.array_join(words, " ").cast("binary"),
    )
    return windows.select(
        *ROW_KEY,
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        "key",
        "digest",
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the word positions covered by the union of the spans."""

    def add_span(acc: Column, span: Column) -> Column:
        new_words = F.greatest(
            span["end"] - F.greatest(span["start"], acc["reached"]), F.lit(0)
        )
        max_end = F.greatest(span["end"], acc["reached"])
        return F.struct(
            (acc["total"] + new_words).alias("total"), max_end.alias("reached")
        )

    initial = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reached"))
    return F.aggregate(F.sort_array(spans), initial, add_span)["total"]
