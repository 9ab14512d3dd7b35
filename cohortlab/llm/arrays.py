"""NumPy helpers for flattened ragged arrays. ``offsets`` holds each sequence's start, followed by the final end."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and its odd increment, which serves as the base of rolling hashes.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_HASH_BASE = 0x9E3779B97F4A7C15


class Spans(NamedTuple):
    """Ordered half-open intervals, with positions relative to the parent sequence indexed by ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, indexer: np.ndarray) -> "Spans":
        return Spans(self.owner[indexer], self.start[indexer], self.end[indexer])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(sizes)), sizes)


def parent_indices_to_offsets(parents: np.ndarray, n_parents: int) -> np.ndarray:
    """Convert sorted parent indices to sequence offsets."""
    return sizes_to_offsets(np.bincount(parents, minlength=n_parents))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_flags(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence independently of the others. Empty sequences sum to 0."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_flag_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of set flags. Runs never cross sequence boundaries."""
    continues_run = np.zeros(len(flags) + 1, bool)
    np.logical_and(flags[1:], flags[:-1], out=continues_run[1 : len(flags)])
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags > continues_run[:-1]),
        np.flatnonzero(flags > continues_run[1:]) + 1,
    )


def flags_to_spans(flags: np.ndarray, offsets: np.ndarray) -> Spans:
    starts, ends = find_flag_runs(flags, offsets)
    parents = np.searchsorted(offsets, starts, "right") - 1
    return Spans(parents, starts - offsets[parents], ends - offsets[parents])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any span. Spans may overlap and need not be sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    boundaries = np.column_stack(
        [starts, np.minimum(ends, np.append(starts, size)[1:])]
    ).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with a bijective mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_HASH_BASE)
    for multiplier in _HASH_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram starting at each position, ignoring sequence boundaries."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[n:] - prefix_sums[:-n]
    hashes *= np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
    return scramble(hashes)


def window_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every length-``n`` window within a sequence, and the per-sequence window offsets."""
    window_counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), sizes_to_offsets(window_counts)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def minimiser_spans(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> tuple[Spans, np.ndarray]:
    """Return the spans of consecutive windows that share a minimiser, and each span's minimiser.

    A window's minimiser is the minimum of its n-grams' ``rolling_hashes``, so identical windows have the same one.
    Every window belongs to exactly one span. Adjacent spans overlap by ``window_size - 1`` elements.
    """
    minimisers = sliding_minimum(hashes, window_size - ngram_size + 1).view(np.int64)
    is_span_start = changes(minimisers)
    is_span_start[offsets[offsets < len(is_span_start)]] = True
    starts = np.flatnonzero(is_span_start)
    parents = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(minimisers))[1:] + window_size - 1, offsets[parents + 1]
    )
    has_window = ends - starts >= window_size
    spans = Spans(parents, starts - offsets[parents], ends - offsets[parents])
    return spans.where(has_window), minimisers[starts[has_window]]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance. Return the codes and the distinct values."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_first(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code from ``factorize``."""
    return changes(np.maximum.accumulate(codes))
