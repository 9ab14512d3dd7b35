"""Encode and decode a corpus with a byte-level BPE tokenizer file, matching the output of the tokenizers library.

Uncached segments are split into words by the library's own normaliser and pre-tokeniser, since that depends on its
Unicode tables. ``merges`` then proposes tokens greedily and verifies them pair by pair. Neither direction shuffles.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlab.llm.arrays import (
    to_list_array,
    factorize,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
)
from cohortlab.llm.corpus import Columns, WorkerLocal, annotate
from cohortlab.llm.merges import MergeTable
from cohortlab.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    SegmentCache,
    has_plain_added_tokens,
    read_tokenizer_definition,
)

# Pairs of adjacent segments, used to check that a tokenizer splits at each kind of segment boundary.
_SPLIT_PROBES = (
    ("A", " b"),
    ("1", " 2"),
    (".", " ."),
    (".", "\nb"),
    ("é", " \n é"),
    ("a", ",b"),
    ("a", ".b"),
)


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without adding special tokens, truncating or padding.

    Special tokens that appear literally in the text are encoded as their ids. Null text produces no ids. Tokenizers
    that are not byte-level BPE, or whose tokens can span words, are rejected.
    """
    cache = _create_segment_cache(docs_df, read_tokenizer_definition(tokenizer_path))

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": cache.value.encode(texts)}

    return annotate(
        docs_df,
        encode_batch,
        "ids array<int>",
        limit=ENCODING_BATCH_BYTES,
        consume=True,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Unknown ids are skipped; null ids give ''.

    If the tokenizer file has no decoder, tokens are joined with spaces, as in the library.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    decoder = WorkerLocal(encoded_df.sparkSession, lambda: _Decoder(definition))
    return annotate(
        encoded_df,
        lambda ids: {"decoded": decoder.value(ids)},
        "decoded string",
        column="ids",
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, to avoid serializing the ids through the JVM in between."""
    definition = read_tokenizer_definition(tokenizer_path)
    cache = _create_segment_cache(docs_df, definition)
    decoder = WorkerLocal(docs_df.sparkSession, lambda: _Decoder(definition))

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = cache.value.encode(texts)
        return {"ids": ids, "decoded": decoder.value(ids)}

    return annotate(
        docs_df,
        round_trip_batch,
        "ids array<int>, decoded string",
        limit=ENCODING_BATCH_BYTES,
        consume=True,
    )


def _create_segment_cache(
    docs_df: DataFrame, definition: str
) -> WorkerLocal[SegmentCache]:
    # Build an encoder on the driver so that an unsupported tokenizer fails before any task starts.
    _SegmentEncoder(definition)
    return WorkerLocal(
        docs_df.sparkSession, lambda: SegmentCache(_SegmentEncoder(definition))
    )


def _build_tokenizer_without_model(config: dict) -> Tokenizer:
    """Build a tokenizer with only its text processing components: no vocabulary, merges or added tokens."""
    empty_model = config["model"] | {"vocab": {}, "merges": []}
    return Tokenizer.from_str(
        json.dumps(config | {"model": empty_model, "added_tokens": []})
    )


class _SegmentEncoder:
    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or not is_byte_level
            or any(map(model.get, unsupported))
        ):
            raise ValueError(
                f"The tokenizer must be a byte-level BPE without any of {unsupported}."
            )
        tokenizer = _build_tokenizer_without_model(config)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        splits_segments = all(
            self._words(a + b) == self._words(a) + self._words(b)
            for a, b in _SPLIT_PROBES
        )
        if not splits_segments or not has_plain_added_tokens(config):
            raise ValueError(
                "The tokenizer must end a word at a space or punctuation, and have plain added tokens."
            )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(merges, max(vocabulary.values()) + 1)
        alphabet = ByteLevel.alphabet()
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(alphabet)) + 1), np.int64
        )
        for char in alphabet:
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _items(self, segment: str) -> Iterator[str | int]:
        """Yield a segment's words and the ids of any added tokens, in order."""
        for i, part in enumerate(self._around_added(segment)):
            yield from [self._added[part]] if i % 2 else self._words(part)

    def __call__(self, segments: list[str]) -> pa.ListArray:
        items_per_segment = [list(self._items(segment)) for segment in segments]
        items = [item for segment_items in items_per_segment for item in segment_items]
        is_word = np.array([isinstance(item, str) for item in items], bool)
        codes, words = factorize(
            pa.array([item for item in items if isinstance(item, str)], pa.string())
        )
        tokens, token_offsets = self._merges.encode(
            *self._characters(words.to_pylist())
        )

        added_ids = np.array(
            [item for item in items if isinstance(item, int)], np.int64
        )
        starts = np.zeros(len(items), np.int64)
        sizes = np.ones(len(items), np.int64)
        starts[is_word], sizes[is_word] = (
            token_offsets[codes],
            np.diff(token_offsets)[codes],
        )
        starts[~is_word] = len(tokens) + np.arange(len(added_ids))
        segment_offsets = sizes_to_offsets(sizes)[
            sizes_to_offsets(list(map(len, items_per_segment)))
        ]
        return to_list_array(
            np.append(tokens, added_ids)[concat_ranges(starts, sizes)], segment_offsets
        )

    def _characters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        char_ids = self._inner_ids[code_points]
        offsets = sizes_to_offsets(list(map(len, words)))
        char_ids[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        return char_ids, offsets


class _Decoder:
    def __init__(self, definition: str):
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        # The trailing null is a sentinel for unknown ids.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
        )
        self._finish = _build_tokenizer_without_model(config).decoder

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        valid_offsets = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_lists = to_list_array(
            tokens.drop_null(), valid_offsets[sizes_to_offsets(list_sizes(ids))]
        )
        if self._finish is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._finish.decode, token_lists.to_pylist()), pa.string())
