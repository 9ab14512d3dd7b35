"""Shared utilities for the two quality models: hashed word features and bounded sampling of labelled rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.arrays import (
    changes,
    parent_indices,
    rolling_hashes,
    scramble,
    window_starts,
)
from cohortlab.llm.corpus import sample_by_id
from cohortlab.llm.texts import Words
from cohortlab.sources.scratch import materialize

FEATURE_BITS = 20

# Word shapes preserve punctuation and map other bytes to four classes: lowercase, uppercase, digit and non-ASCII.
_BYTE_KINDS = np.arange(256)
for _low, _high in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_KINDS[_low : _high + 1] = _low


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Flag a deterministic third of the ids as the holdout set for evaluation. Null ids are never held out."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return (F.crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a training sample."""

    rows: int = 10_000
    text_bytes: int = 2**25

    def draw(self, docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
        """Return the ``label`` and full ``text`` of a deterministic random sample of labelled documents.

        Labels other than 0 and 1, and labels for unknown documents, are ignored. Multiple labels for one id are
        resolved by majority vote, and ties are dropped. Duplicate documents count once.
        """
        votes = (
            labels.where(F.col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(label_col).alias("share"))
        )
        valid = votes.where("share <> 0.5").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        sampled = sample_by_id(
            valid.selectExpr("doc_id", "int(round(share)) AS label"),
            self.rows,
            valid.count(),
        )
        rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
            F.broadcast(sampled), "doc_id"
        )
        rows = materialize(
            rows.withColumns(
                {"text_key": F.xxhash64("text"), "size": F.octet_length("text")}
            )
        )

        # Apply the limits using only the sizes, so that no task ever holds more text than the limits allow.
        join_keys = ["doc_id", "text_key"]
        sort_keys = [F.xxhash64("doc_id"), *join_keys]
        sizes = (
            rows.where(F.col("size") <= self.text_bytes)
            .select(*join_keys, "size")
            .distinct()
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy(F.lit(0)).orderBy(*sort_keys)
        )
        first_rows = (
            sizes.orderBy(*sort_keys)
            .limit(self.rows)
            .withColumn("used", cumulative_bytes)
        )
        within_limits = F.broadcast(first_rows.where(F.col("used") <= self.text_bytes))
        return (
            rows.join(within_limits, join_keys, "left_semi")
            .distinct()
            .orderBy(*sort_keys)["label", "text"]
        )


def hash_to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def extract_word_ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return feature indices and offsets for word unigrams, word bigrams, shape unigrams and shape bigrams.

    A word shape encodes the classes of the first and last byte, the bucketed length and whether the word repeats
    the previous one. Shapes let a model generalise to out-of-vocabulary words.
    """
    hashes, data = words.hashes(), words.texts.data
    is_new = changes(hashes, parent_indices(words.per_text))
    length_bin = np.minimum(words.ends - words.starts, 24) // 4
    shapes = (
        _BYTE_KINDS[data[words.starts]] << 12
        | _BYTE_KINDS[data[words.ends - 1]] << 4
        | length_bin << 1
        | is_new
    )
    bigram_starts, bigram_offsets = window_starts(words.offsets, 2)
    ngrams = []
    for unigrams in (hashes, scramble(shapes)):
        ngrams += [
            (hash_to_feature_indices(unigrams), words.offsets),
            (
                hash_to_feature_indices(rolling_hashes(unigrams, 2)[bigram_starts]),
                bigram_offsets,
            ),
        ]
    return ngrams


def list_views(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each row of a list column."""
    return [row.values.to_numpy() for row in lists]


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
