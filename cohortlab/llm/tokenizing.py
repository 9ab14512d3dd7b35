"""Batch tokenization with a cache that avoids re-encoding repeated words.

Texts are split into *segments*: before a space or line feed that follows a visible character, and before a comma or
full stop that follows a letter from a to z. The supported tokenizers never merge across these boundaries, so a text's
ids are the concatenation of its segments' ids. Segments repeat heavily, so a bounded cache saves most of the work.
"""

import json
import os
from array import array
from collections.abc import Callable, Iterable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortlab.llm.arrays import (
    to_list_array,
    factorize,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
)
from cohortlab.llm.texts import Texts, Words, byte_class

# Larger than for other steps, because a larger batch has a lower proportion of distinct segments.
ENCODING_BATCH_BYTES = 2**21
_MEMO_BYTES, _MEMO_SLOT_BITS = 2**26, 23
_SEGMENT_DELIMITERS = byte_class(rb"[ \n,.]")
_SEGMENTS_PER_CALL = 256
# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

Encoder = Callable[[list[str]], pa.ListArray]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON with truncation and padding disabled. Only the submitting process needs the file."""
    return json.dumps(
        json.loads(Path(path).read_text(encoding="utf-8"))
        | {"truncation": None, "padding": None}
    )


def has_plain_added_tokens(definition: dict) -> bool:
    """Return whether all added tokens are matched literally and never cross a segment boundary."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        any(token["content"].encode().translate(_SEGMENT_DELIMITERS))
        or any(map(token.get, options))
        for token in definition["added_tokens"]
    )


def _split_segments(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    data = texts.data
    delimiter_positions = np.flatnonzero(texts.matches(_SEGMENT_DELIMITERS)[2:]) + 2
    prev_bytes = data[delimiter_positions - 1]
    follows_visible = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80)
        | ~np.isin(data[delimiter_positions - 2], _UNICODE_SPACE_BYTES)
    )
    follows_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_positions] = follows_letter | (
        follows_visible & (data[delimiter_positions] <= 0x20)
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts.split_at(boundaries), np.searchsorted(boundaries, texts.offsets)


class SegmentCache:
    """Encodes texts by caching the results of a segment encoder. The cache is cleared when full.

    The cache is direct-mapped: a segment hashes to a slot pointing to the last entry stored there, and a byte
    comparison confirms the hit. This uses a third of the memory of a dict and creates no Python object on a hit.
    """

    def __init__(self, encode_segments: Encoder):
        self._encode_segments = encode_segments
        self._forget()

    def _forget(self) -> None:
        """Clear the cache by pointing every slot to entry 0, an empty sentinel that matches no segment."""
        self._slots = np.zeros(2**_MEMO_SLOT_BITS, np.int32)
        self._text, self._text_offsets = bytearray(), array("q", [0, 0])
        self._ids, self._id_offsets = array("i"), array("q", [0, 0])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if (
            len(self._text) + 4 * len(self._ids) + 16 * len(self._id_offsets)
            > _MEMO_BYTES
        ):
            self._forget()
        segments, text_offsets = _split_segments(Texts.of(texts))
        codes, distinct_segments = factorize(segments)
        entries = self._entries(distinct_segments)
        id_offsets = np.asarray(self._id_offsets)
        starts = id_offsets[entries]
        sizes = (id_offsets[entries + 1] - starts)[codes]
        return to_list_array(
            np.asarray(self._ids)[concat_ranges(starts[codes], sizes)],
            sizes_to_offsets(sizes)[text_offsets],
        )

    def _entries(self, segments: pa.Array) -> np.ndarray:
        content = Texts.of(segments)
        hashes = Words(
            content,
            content.offsets[:-1],
            content.offsets[1:],
            np.arange(len(content) + 1),
        ).hashes()
        slots = (hashes >> np.uint64(64 - _MEMO_SLOT_BITS)).view(np.int64)
        entries = self._slots[slots]
        cached_segments = (
            Texts(self._text, np.asarray(self._text_offsets)).column().take(entries)
        )
        cache_misses = np.flatnonzero(pc.not_equal(cached_segments, segments))
        if len(cache_misses):
            entries[cache_misses] = self._slots[slots[cache_misses]] = self._add(
                segments.take(cache_misses)
            )
        return entries

    def _add(self, segments: pa.Array) -> np.ndarray:
        content = Texts.of(segments)
        n_entries = len(self._id_offsets) - 1
        raw_segments = content.slices(content.offsets[:-1], content.offsets[1:])
        encoded = self._encode_segments(
            [segment.decode(errors="replace") for segment in raw_segments]
        )
        self._text_offsets.frombytes((len(self._text) + content.offsets[1:]).tobytes())
        self._text += content.raw
        self._id_offsets.frombytes(
            (len(self._ids) + sizes_to_offsets(list_sizes(encoded))[1:]).tobytes()
        )
        self._ids.frombytes(encoded.flatten().to_numpy().astype(np.int32).tobytes())
        return n_entries + np.arange(len(segments))


def build_library_encoder(
    definition: str, special_tokens_as_text: bool = False
) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder that uses the tokenizers library and adds no special tokens.

    Byte-level BPE with the default split pattern uses a segment cache. Other tokenizers encode whole texts.
    """
    # A task has one core, so the library's own thread pool would only compete with the other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_tokens_as_text

    def encode(texts: Iterable[str]) -> pa.ListArray:
        ids = [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    if not _supports_segment_encoding(json.loads(definition)):
        return lambda texts: encode(texts.fill_null("").to_pylist())

    # Each character of a byte-level token represents one input byte.
    sizes_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    sizes_by_id |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = np.array(
        [sizes_by_id.get(token_id, 0) for token_id in range(max(sizes_by_id) + 1)]
    )

    def encode_segments(segments: list[str]) -> pa.ListArray:
        """Encode segments, concatenating them where safe to reduce call overhead, then split the ids by byte length."""
        can_concat = np.array(
            [segment[0] in " \n" and not segment[-1].isspace() for segment in segments]
        )
        order = np.argsort(~can_concat, kind="stable")
        n_concat = can_concat.sum()
        ordered = [segments[i] for i in order.tolist()]
        inputs = chain(
            map("".join, batched(ordered[:n_concat], _SEGMENTS_PER_CALL)),
            ordered[n_concat:],
        )
        ids = encode(inputs).flatten().to_numpy()
        byte_offsets = sizes_to_offsets(pc.binary_length(pa.array(ordered)).to_numpy())
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(token_bytes[ids]), byte_offsets)
        ).take(np.argsort(order))

    return SegmentCache(encode_segments).encode


def _supports_segment_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_default_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_unsupported_options = (
        pre_tokenizer.get("add_prefix_space")
        or definition["normalizer"]
        or definition["model"].get("dropout")
    )
    return (
        is_default_byte_level
        and not has_unsupported_options
        and has_plain_added_tokens(definition)
    )


def append_end_id(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document and return the flattened ids and the document offsets."""
    sizes = list_sizes(ids)
    return np.insert(
        ids.flatten().to_numpy(), np.cumsum(sizes), end_id
    ), sizes_to_offsets(sizes + 1)


def id_width(definition: str, end_id: int) -> int:
    """Return the number of bytes needed per token id: 2 or 4."""
    return (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else 4
    )
