"""Count tokens per document in flat, unindexed token files.

Each file holds token ids as little-endian unsigned integers, with a separator after each document. Files are split
into blocks, which tasks scan independently with one vectorised comparison each. A document can span many blocks, so
a prefix scan over one summary row per block gives each block the number of preceding documents and the end position
of the last one. Tokens are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.arrays import to_list_array
from cohortlab.llm.corpus import Columns, map_arrow_partitions
from cohortlab.llm.files import list_files, open_input
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.session import get_shuffle_partitions
from cohortlab.sources.scratch import materialize


def document_lengths(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_bytes: int = 2,
    pattern: str = "*.bin",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return each document's ``file``, zero-based ``ordinal`` and ``start`` within that file, and ``n_tokens``.

    The count excludes the separator, so consecutive separators produce a document with 0 tokens. Tokens after a
    file's last separator form a document with ``is_terminated`` set to false; documents never span files. Empty
    files produce no rows. A file whose size is not a multiple of ``id_bytes`` raises an error.
    """
    block_bytes = block_tokens * id_bytes

    def find_document_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            path = block["path"]
            length = block["length"]
            offset = block["offset"]
            if length % id_bytes:
                raise ValueError(
                    f"{path} has {length} bytes, which is no whole number of {id_bytes}-byte ids."
                )
            with open_input(path) as stream:
                ids = np.frombuffer(
                    stream.read_at(min(block_bytes, length - offset), offset),
                    f"<u{id_bytes}",
                )
            end_positions = offset // id_bytes + np.flatnonzero(ids == separator)
            if offset + block_bytes >= length and ids[-1] != separator:
                end_positions = np.append(end_positions, length // id_bytes)
            yield {
                "file": [path],
                "file_tokens": [length // id_bytes],
                "offset": [offset],
                "stops": to_list_array(
                    end_positions, np.array([0, len(end_positions)])
                ),
            }

    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes)))
    blocks = (
        list_files(spark, folder, pattern)
        .where("length > 0")
        .withColumn("offset", offsets)
    )
    repartitioned = blocks.repartition(get_shuffle_partitions(spark), "path", "offset")
    scanned_blocks = materialize(
        map_arrow_partitions(
            repartitioned,
            find_document_ends,
            "file string, file_tokens long, offset long, stops array<long>",
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = scanned_blocks.select(
        "file",
        "offset",
        F.size("stops").alias("n_stops"),
        F.array_max("stops").alias("last"),
    )
    cumulative_stats = block_stats.select(
        "file",
        "offset",
        F.coalesce(F.sum("n_stops").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias(
            "stop_before"
        ),
    )
    blocks_with_stats = scanned_blocks.join(
        broadcast_if_small(cumulative_stats), ["file", "offset"]
    )
    documents = blocks_with_stats.select(
        "*", F.posexplode("stops").alias("number", "stop")
    )
    start = F.coalesce(F.get("stops", F.col("number") - 1), "stop_before") + 1
    return documents.select(
        "file",
        (F.col("documents_before") + F.col("number")).alias("ordinal"),
        start.alias("start"),
        (F.col("stop") - start).alias("n_tokens"),
        (F.col("stop") < F.col("file_tokens")).alias("is_terminated"),
    )
