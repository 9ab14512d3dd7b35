"""Vectorised byte-pair encoding (BPE) using speculation and verification.

A token sequence is a word's correct encoding if and only if every adjacent pair, concatenated and encoded alone,
yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A greedy longest match
proposes tokens, all adjacent pairs are validated in one batch, and only words with an invalid pair fall back to
sequential merging. Words are passed as a flat array of character ids.
"""

import heapq

import numpy as np
import pandas as pd

from cohortlab.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

_NO_MERGE_RANK = np.iinfo(np.int32).max


class _PairTable:
    """A mapping keyed by pairs of small integers, with vectorised lookup."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        self._index = pd.Index(
            np.array([left << 32 | right for left, right in entries], np.int64)
        )
        self._values = np.array([*entries.values(), default], np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(left << 32 | right)]


class MergeTable:
    """A vocabulary's BPE merges, as ``(left, right, merged)`` ids in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]], vocab_size: int):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._rank_of_token, self._left, self._right = np.full((3, vocab_size), -1)
        self._rank_of_token[merged], self._left[merged], self._right[merged] = (
            np.arange(len(merged)),
            left,
            right,
        )
        max_part_rank = np.maximum(
            self._rank_of_token[left], self._rank_of_token[right]
        )
        if (
            len(set(merged)) < len(merged)
            or (max_part_rank >= np.arange(len(merged))).any()
        ):
            raise ValueError(
                "Every token must be made by one merge, after the merges that make its parts."
            )
        self._merged = merged.tolist()
        self._ranks = {
            (left_id, right_id): rank
            for rank, (left_id, right_id, _) in enumerate(merges)
        }
        self._rank_table = _PairTable(self._ranks, _NO_MERGE_RANK)
        self._build_trie(
            merges, vocab_size, self._stay_apart(left, right, np.arange(len(merged)))
        )

    def _build_trie(
        self,
        merges: list[tuple[int, int, int]],
        vocab_size: int,
        valid_merge_mask: np.ndarray,
    ) -> None:
        """Build a trie of the tokens that encode to themselves. A single character's node id is its token id."""
        token_chars = {
            token: (token,)
            for token in np.flatnonzero(self._rank_of_token < 0).tolist()
        }
        children, tokens = {}, list(range(vocab_size))
        for (left, right, merged), is_valid in zip(merges, valid_merge_mask):
            if is_valid and left in token_chars and right in token_chars:
                node, *rest = token_chars[merged] = (
                    token_chars[left] + token_chars[right]
                )
                for character in rest:
                    node = children.setdefault((node, character), len(tokens))
                    if node == len(tokens):
                        tokens.append(-1)
                tokens[node] = merged
        self._children, self._token_at = _PairTable(children, -1), np.array(tokens)

    def encode(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return their tokens and offsets."""
        tokens, token_offsets = self.propose(characters, offsets)
        invalid = self.failing_words(tokens, token_offsets)
        reencoded = [
            self.merge_exactly(characters[offsets[word] : offsets[word + 1]].tolist())
            for word in invalid
        ]
        starts = token_offsets[:-1].copy()
        sizes = np.diff(token_offsets)
        sizes[invalid] = list(map(len, reencoded))
        starts[invalid] = len(tokens) + sizes_to_offsets(sizes[invalid])[:-1]
        all_tokens = np.append(
            tokens, np.array([token for word in reencoded for token in word], np.int64)
        )
        return all_tokens[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)

    def propose(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Propose tokens for all words at once using greedy longest match."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = characters.copy()
        lengths = np.ones(len(characters), np.int64)
        pos = np.arange(len(characters))
        nodes = characters
        depth = 1
        while len(pos):
            active = pos + depth < word_ends[pos]
            pos, nodes = pos[active], nodes[active]
            nodes = self._children.get(nodes, characters[pos + depth])
            pos = pos[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            is_token = self._token_at[nodes] >= 0
            longest_match[pos[is_token]], lengths[pos[is_token]] = (
                self._token_at[nodes[is_token]],
                depth,
            )

        is_start = np.zeros(len(characters), bool)
        pos = offsets[:-1]
        while len(pos):
            is_start[pos] = True
            pos = (pos + lengths[pos])[pos + lengths[pos] < word_ends[pos]]
        starts = np.flatnonzero(is_start)
        return longest_match[starts], np.searchsorted(starts, offsets)

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        word_idx = parent_indices(np.diff(offsets))
        pairs = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_valid = self._stay_apart(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NO_MERGE_RANK)
        )
        return np.unique(word_idx[pairs[~is_valid]])

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``rank_limit`` crosses the token boundary.

        Merges are undone in reverse order. At each step, the two parts at the boundary must not have a merge that
        precedes the one just undone. For equal ranks, the leftmost merge is applied first.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._rank_table.get(left, right) < rank_limit
            is_valid[pending[crosses_boundary]] = False
            left_rank = self._rank_of_token[left]
            right_rank = self._rank_of_token[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_valid

    def merge_exactly(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-ranked merge until none remain. A heap avoids quadratic time on very long words."""
        get_rank, end = self._ranks.get, len(tokens)
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(tokens, tokens[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        tokens, prev_pos, next_pos = (
            [*tokens, -1],
            list(range(-1, end)),
            list(range(1, end + 2)),
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._merged[rank], -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((tokens[left], tokens[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token >= 0]
