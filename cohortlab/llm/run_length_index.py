"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2020) over one chunk of texts. Its size scales with the number of
runs, which barely grows when near-duplicate texts are added. Matching statistics are streamed as in Boucher et al.,
"PHONI" (2021): a match extends by one within a run, and is recomputed from a sample at a run boundary.
"""

from dataclasses import dataclass

import numpy as np

from cohortlab.llm.arrays import changes, sizes_to_offsets
from cohortlab.llm.texts import Texts

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
# Sentinel appended to every text. It sorts before all bytes and matches nothing, not even another terminator.
_TERMINATOR = 0


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    if len(symbols) > 2**_POSITION_BITS:
        raise ValueError(f"One index holds at most {2**_POSITION_BITS:,} symbols.")
    rank = sizes_to_offsets(np.bincount(symbols))[symbols]
    terminators = np.flatnonzero(symbols == _TERMINATOR)
    rank[terminators] = np.arange(len(terminators))
    tied, prefix_len = np.flatnonzero(symbols), 1
    while len(tied):
        keys = (
            rank[tied] << _POSITION_BITS | rank[tied + prefix_len]
        ) << _POSITION_BITS | tied
        keys.sort()
        tied, old_rank, indices = (
            keys & (2**_POSITION_BITS - 1),
            keys >> 2 * _POSITION_BITS,
            np.arange(len(keys)),
        )
        is_group_start = changes(keys >> _POSITION_BITS)
        old_start, new_start = (
            np.maximum.accumulate(indices * mask)
            for mask in (changes(old_rank), is_group_start)
        )
        rank[tied] = old_rank + new_start - old_start
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_len = 2 * prefix_len
    suffix_array = np.empty_like(rank)
    suffix_array[rank] = np.arange(len(rank))
    return suffix_array


@dataclass(frozen=True)
class RunLengthIndex:
    """Stores each BWT run's symbol, first row, and first and last suffix array samples (positions in ``symbols``)."""

    symbols: np.ndarray
    heads: np.ndarray
    run_offsets: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, texts: Texts) -> "RunLengthIndex":
        symbols = np.insert(
            texts.data.astype(np.int16) + 1, texts.offsets[1:], _TERMINATOR
        )
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_offsets = np.append(np.flatnonzero(changes(bwt)), len(bwt))
        first_rows = run_offsets[:-1]
        last_rows = run_offsets[1:] - 1
        return cls(
            symbols,
            bwt[first_rows],
            run_offsets,
            suffix_array[first_rows],
            suffix_array[last_rows],
        )

    def matching_statistics(self, cap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest match lengths, up to ``cap``, with suffixes sorted before and after its own.

        The larger of the two is the length of the longest substring starting there that also occurs elsewhere. All
        texts are processed in lockstep, from their last byte to their first.
        """
        lf_starts, lcp_above, lcp_below = self._run_links(cap)
        terminators = np.flatnonzero(self.symbols == _TERMINATOR)
        ends = terminators - np.arange(len(terminators))
        sizes = np.diff(ends, prepend=0)
        # The terminator of text i is in row i. Sort longest first so that the active texts always form a prefix.
        rows = np.argsort(-sizes)
        ends = ends[rows]
        above = np.zeros(len(rows), np.int32)
        below = np.zeros(len(rows), np.int32)
        prev_lcp, next_lcp = np.zeros((2, sizes.sum()), np.int32)
        for step, n_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1], 1
        ):
            rows = rows[:n_active]
            run = self.run_offsets.searchsorted(rows, "right") - 1
            offset_in_run = rows - self.run_offsets[run]
            above = np.where(offset_in_run == 0, lcp_above[run], above[:n_active] + 1)
            below = np.where(
                rows + 1 == self.run_offsets[run + 1],
                lcp_below[run],
                below[:n_active] + 1,
            )
            rows = lf_starts[run] + offset_in_run
            positions = ends[:n_active] - step
            prev_lcp[positions], next_lcp[positions] = above, below
        return np.minimum(prev_lcp, cap), np.minimum(next_lcp, cap)

    def _run_links(self, cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the LF mapping of each run's first row and the longest common prefix (LCP) lengths at its ends."""
        order = np.argsort(self.heads, kind="stable")
        lf_starts = np.empty_like(order)
        lf_starts[order] = sizes_to_offsets(np.diff(self.run_offsets)[order])[:-1]
        prev_runs, next_runs = order[:-1], order[1:]
        lcp_above, lcp_below = np.zeros((2, len(order)), np.int32)
        lcp = self._common_prefixes(
            self.last_samples[prev_runs] - 1, self.first_samples[next_runs] - 1, cap
        )
        lcp_above[next_runs] = lcp_below[prev_runs] = lcp
        return lf_starts, lcp_above, lcp_below

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, cap: int
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int32)
        active = np.arange(len(left))
        for length in range(1, cap + 1):
            symbol = self.symbols[left]
            matched = np.flatnonzero(
                (symbol == self.symbols[right]) & (symbol != _TERMINATOR)
            )
            if not len(matched):
                break
            active = active[matched]
            left = left[matched] + 1
            right = right[matched] + 1
            lengths[active] = length
        return lengths
