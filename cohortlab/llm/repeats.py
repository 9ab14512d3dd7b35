"""Shared logic for both exact deduplicators: co-locating identical windows and aggregating the matches.

Texts are split into overlapping *pieces*, so that every window lies in one piece and identical windows go to the same
*bucket*. Each task passes its buckets to the operator's *detector* in chunks of bounded size. A bucket that is salted,
or too large for a chunk, is *split*: the detector sees only one part of it at a time. Each distinct window in such a
part is emitted as a 128-bit digest, and the digests are counted to find duplicates across parts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.llm.arrays import (
    Spans,
    to_list_array,
    to_struct_array,
    count_flags,
    coverage_mask,
    factorize,
    flags_to_spans,
    is_first,
    list_sizes,
    sizes_to_offsets,
    parent_indices_to_offsets,
    parent_indices,
    concat_ranges,
    scramble,
)
from cohortlab.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    as_struct,
    take_row_keys,
    map_arrow_partitions,
    map_arrow_batches,
    row_key_columns,
)
from cohortlab.llm.dictionaries import train_dictionary
from cohortlab.llm.texts import Texts
from cohortlab.settings import SizeThreshold
from cohortlab.sources.scratch import materialize

# Maximum bytes of text passed to a detector in one call.
CHUNK_BYTES = SizeThreshold("spark.cohortlab.chunkBytes", 2**19)
# Maximum windows per piece. Only highly repetitive text approaches this limit.
PIECE_WINDOWS = 4096

PIECE_SCHEMA = f"bucket long, salt int, {ROW_KEY_SCHEMA}, start int, end int, n_bytes int, has_copy boolean, packed binary"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_MATCH_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start int, end int, is_repeated boolean, digest binary"
)

# Number and length of the excerpts used to train the compression dictionary. They affect only compressed size.
_PACKING_EXCERPTS, _EXCERPT_CHARS = 4000, 1000


class WindowMatches(NamedTuple):
    """Detector results for every window in a batch of distinct pieces, in input order."""

    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    is_repeated: np.ndarray
    # True for exactly one representative of each set of identical windows.
    is_witness: np.ndarray


RepeatDetector = Callable[[Texts, int], WindowMatches]


@dataclass(frozen=True)
class Packer:
    """Losslessly compresses short pieces of text as magicless Zstandard frames with a shared dictionary."""

    dictionary: bytes

    @classmethod
    def fit(cls, docs: DataFrame) -> "Packer":
        excerpts = docs.select(
            F.substring("text", 1, _EXCERPT_CHARS).cast("binary")
        ).take(_PACKING_EXCERPTS)
        return cls(
            train_dictionary([bytes(excerpt) for excerpt, in excerpts if excerpt])
        )

    def pack(self, pieces: list[bytes]) -> list[bytes]:
        params = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_dict_id=False
        )
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return list(
            map(
                zstandard.ZstdCompressor(
                    dict_data=zstd_dict, compression_params=params
                ).compress,
                pieces,
            )
        )

    def unpack(self, frames: list[bytes]) -> list[bytes]:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return list(
            map(
                zstandard.ZstdDecompressor(
                    zstd_dict, format=zstandard.FORMAT_ZSTD1_MAGICLESS
                ).decompress,
                frames,
            )
        )


def hash_span_positions(batch: pa.RecordBatch, spans: Spans) -> np.ndarray:
    """Hash each span's row key and start into a pseudorandom value that is stable across task retries."""
    doc_key, text_key = take_row_keys(batch, spans.owner).values()
    return scramble(scramble(doc_key ^ text_key).view(np.int64) ^ spans.start).view(
        np.int64
    )


def split_long_spans(spans: Spans, window: int) -> tuple[Spans, np.ndarray]:
    """Split spans into parts of at most ``PIECE_WINDOWS`` windows. Also return each part's source span index."""
    n_parts = (spans.end - spans.start - window) // PIECE_WINDOWS + 1
    source_idx = parent_indices(n_parts)
    start = spans.start[source_idx] + PIECE_WINDOWS * concat_ranges(0, n_parts)
    return (
        Spans(
            spans.owner[source_idx],
            start,
            np.minimum(start + PIECE_WINDOWS + window - 1, spans.end[source_idx]),
        ),
        source_idx,
    )


def build_piece_rows(
    batch: pa.RecordBatch,
    spans: Spans,
    pieces: list[bytes],
    buckets: np.ndarray,
    salts: np.ndarray,
    packer: Packer,
) -> Columns:
    """Build ``PIECE_SCHEMA`` rows. Only a piece's first occurrence in the batch sends its text to the bucket."""
    codes, distinct = factorize(pa.array(pieces, pa.binary()))
    has_payload = is_first(codes)
    return {
        "bucket": np.where(has_payload, buckets, hash_span_positions(batch, spans)),
        "salt": salts,
        **take_row_keys(batch, spans.owner),
        "start": spans.start,
        "end": spans.end,
        "n_bytes": np.fromiter(map(len, pieces), np.int64, len(pieces)),
        "has_copy": np.bincount(codes)[codes] > 1,
        "packed": pa.array(packer.pack(distinct.to_pylist()), pa.binary()).take(
            pa.array(codes, mask=~has_payload)
        ),
    }


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by bucket into size-bounded chunks, each with a mask of the rows in split buckets."""
    buffer, split_bucket = None, []

    def with_split_mask(chunk: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return chunk, (chunk["salt"].to_numpy() > 0) | np.isin(
            chunk["bucket"].to_numpy(), split_bucket
        )

    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            max_rows := max(
                np.searchsorted(np.cumsum(buffer["n_bytes"].to_numpy()), max_bytes), 1
            )
        ) < buffer.num_rows:
            buckets = buffer["bucket"].to_numpy()
            n_rows = np.searchsorted(buckets, buckets[max_rows])
            if n_rows == 0:
                n_rows, split_bucket = max_rows, [buckets[0]]
            yield with_split_mask(buffer.slice(0, n_rows))
            buffer = buffer.slice(n_rows)
    if buffer is not None:
        yield with_split_mask(buffer)


def _detect_chunk_repeats(
    chunk: pa.RecordBatch,
    is_split: np.ndarray,
    detector: RepeatDetector,
    window: int,
    packer: Packer,
) -> list[Columns]:
    """Return a chunk's repeated spans, plus a digest of each distinct window in its split buckets."""
    piece_starts = chunk["start"].to_numpy()
    piece_ends = chunk["end"].to_numpy()

    def build_match_rows(
        spans: Spans,
        is_repeated: np.ndarray | bool = True,
        digests: list[bytes] | None = None,
    ) -> Columns:
        return {
            **take_row_keys(chunk, spans.owner),
            "start": piece_starts[spans.owner] + spans.start,
            "end": piece_starts[spans.owner] + spans.end,
            "is_repeated": np.full(len(spans.owner), is_repeated),
            "digest": digests or pa.nulls(len(spans.owner)),
        }

    payload_rows = np.flatnonzero(chunk["packed"].is_valid())
    codes, frames = factorize(chunk["packed"].drop_null())
    has_copy = np.array(chunk["has_copy"])
    has_copy[payload_rows] |= np.bincount(codes)[codes] > 1
    duplicate_rows = np.flatnonzero(has_copy)
    distinct_rows = payload_rows[is_first(codes)]

    pieces = Texts.joined(packer.unpack(frames.to_pylist()))
    matches = detector(pieces, window)
    runs = flags_to_spans(matches.is_repeated, matches.offsets)
    repeated_spans = Spans(distinct_rows[runs.owner], runs.start, runs.end + window - 1)

    representatives = np.flatnonzero(
        matches.is_witness
        & np.repeat(is_split[distinct_rows], np.diff(matches.offsets))
    )
    piece_idx = np.searchsorted(matches.offsets, representatives, "right") - 1
    position = representatives - matches.offsets[piece_idx]
    contents = pieces.slices(
        matches.byte_starts[representatives], matches.byte_ends[representatives]
    )
    return [
        build_match_rows(
            Spans(
                duplicate_rows,
                0,
                piece_ends[duplicate_rows] - piece_starts[duplicate_rows],
            )
        ),
        build_match_rows(repeated_spans.where(~has_copy[repeated_spans.owner])),
        build_match_rows(
            Spans(distinct_rows[piece_idx], position, position + window),
            matches.is_repeated[representatives] | has_copy[distinct_rows[piece_idx]],
            [blake2b(content, digest_size=16).digest() for content in contents],
        ),
    ]


def find_repeated_spans(
    pieces: DataFrame, detector: RepeatDetector, window: int, packer: Packer
) -> DataFrame:
    """Return the possibly overlapping spans (``stretches``) covered by repeated windows, per row key that has any."""
    max_bytes = CHUNK_BYTES.get(pieces.sparkSession)

    def detect_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for chunk, is_split in _iter_chunks(batches, max_bytes):
            yield from _detect_chunk_repeats(chunk, is_split, detector, window, packer)

    partitioned = pieces.repartition("bucket", "salt").sortWithinPartitions("bucket")
    matches = materialize(
        map_arrow_partitions(partitioned, detect_partition_repeats, _MATCH_SCHEMA)
    )
    duplicate_digests = (
        matches.where("digest IS NOT NULL").groupBy("digest").count().where("count > 1")
    )
    cross_chunk_matches = matches.where("NOT is_repeated").join(
        duplicate_digests, "digest", "left_semi"
    )
    repeated = matches.where("is_repeated").unionByName(cross_chunk_matches)
    return repeated.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("stretches")
    )


def apply_spans(
    docs: DataFrame,
    spans: DataFrame,
    transform: Callable[[Texts, pa.ListArray], Columns],
    schema: str,
) -> DataFrame:
    """Join documents to their spans and add or replace the columns that ``transform`` computes from them."""
    added_schema = StructType.fromDDL(schema)
    passthrough = docs.drop(*added_schema.names)
    keyed_docs = docs.select(
        *row_key_columns(), "text", as_struct(passthrough.columns).alias("row")
    )

    def transform_batch(batch: pa.RecordBatch) -> Columns:
        row = batch["row"]
        return {
            **dict(zip(row.type.names, row.flatten())),
            **transform(Texts.of(batch["text"]), batch["stretches"]),
        }

    return map_arrow_batches(
        keyed_docs.join(spans, ROW_KEY, "left"),
        transform_batch,
        StructType([*passthrough.schema, *added_schema]),
    )


def span_coverage_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words or bytes in a batch that are covered by their text's spans."""
    base_offsets = np.repeat(offsets[:-1], list_sizes(spans))
    starts, ends = (
        base_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return coverage_mask(starts, ends, offsets[-1])


def spans_to_list_array(spans: Spans, n_texts: int) -> pa.ListArray:
    return to_list_array(
        to_struct_array(start=spans.start, end=spans.end),
        parent_indices_to_offsets(spans.owner, n_texts),
    )


def remove_bytes(texts: Texts, is_removed: np.ndarray) -> Texts:
    sizes = np.diff(texts.offsets) - count_flags(is_removed, texts.offsets)
    return Texts(texts.data[~is_removed].tobytes(), sizes_to_offsets(sizes))
