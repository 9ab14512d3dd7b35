"""Batches of texts and their words, backed by one UTF-8 buffer to avoid a Python object per text or word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlab.llm.arrays import (
    find_flag_runs,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    scramble,
    sums,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table marking the byte values that match a regex character class."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Texts:
    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        if not len(column):
            return cls.joined([])
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b"",
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, texts: list[bytes]) -> "Texts":
        return cls(
            b"".join(texts),
            sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts))),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def column(self) -> pa.LargeBinaryArray:
        return self.split_at(self.offsets)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(self.raw.lower(), self.offsets)

    def matches(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def split_at(self, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Return the byte slices between consecutive offsets, which must be in ascending order."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        raw = self.raw
        return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def words(self, lookup_table: bytes = NOT_SPACE) -> "Words":
        """Split the texts into words, defined as maximal runs of bytes in a ``byte_class``."""
        starts, ends = find_flag_runs(self.matches(lookup_table), self.offsets)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Start and end byte positions of each word in ``texts``. ``offsets`` marks text boundaries as word indices."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.LargeBinaryArray:
        gaps_and_words = self.texts.split_at(
            np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return gaps_and_words.take(np.arange(1, 2 * len(self), 2))

    def single_spaced(self) -> "Words":
        """Return the same words with each text rebuilt by joining them with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.offsets, self.column())
        texts = Texts.of(pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())))
        sizes = self.ends - self.starts
        padded_offsets = sizes_to_offsets(sizes + 1)
        starts = padded_offsets[:-1] + np.repeat(
            texts.offsets[:-1] - padded_offsets[self.offsets[:-1]], self.per_text
        )
        return Words(texts, starts, starts + sizes, self.offsets)

    def phrases(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the text of each half-open word range ``[start, stop)``."""
        return self.texts.slices(self.starts[start], self.ends[stop - 1])

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte blocks."""
        raw = self.texts.raw
        sizes = self.ends - self.starts
        blocks = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))

        def hash_block(start: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(bytes_left, 8)).astype(np.uint64)
            return scramble(
                scramble(blocks[start] << unused_bits) + bytes_left.astype(np.uint64)
            )

        hashes = hash_block(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_words] - 1) // 8
        word_idx = long_words[parent_indices(n_extra_blocks)]
        byte_offset = 8 * concat_ranges(1, n_extra_blocks)
        hashes[long_words] += sums(
            hash_block(
                self.starts[word_idx] + byte_offset, sizes[word_idx] - byte_offset
            ),
            sizes_to_offsets(n_extra_blocks),
        )
        return hashes
