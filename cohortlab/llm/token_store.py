"""A token id store that compresses each document independently with a shared zstandard dictionary.

Any document can be read with one seek, and short documents still compress well. A store is a folder containing:

- ``dictionary.zstd``: trained on the serialised ids of a bounded sample of documents.
- ``part-N.ids``: one frame per document, sorted by ascending ``doc_id`` across files. A frame holds the ids as
  little-endian unsigned integers, and a checksum.
- ``index``: Parquet with each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``file``,
  ``offset`` and ``n_bytes``.
- ``manifest.json``: the id width in bytes and the SHA-256 of the dictionary. It is written last, so a store without
  it is incomplete.
"""

import json
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.arrays import to_list_array, changes, factorize, sizes_to_offsets
from cohortlab.llm.corpus import (
    Columns,
    WorkerLocal,
    annotate,
    split_batches,
    sample_by_id,
    map_arrow_partitions,
    working_tables,
)
from cohortlab.llm.dictionaries import train_dictionary
from cohortlab.llm.files import (
    create_output_folder,
    open_input,
    published,
    task_file_name,
)
from cohortlab.llm.texts import Texts
from cohortlab.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    id_width,
    build_library_encoder,
    read_tokenizer_definition,
    append_end_id,
)
from cohortlab.relational.lookups import broadcast_if_small
from cohortlab.session import get_shuffle_partitions
from cohortlab.sources import folders

_DICTIONARY = "dictionary.zstd"
_INDEX = "index"
_MANIFEST = "manifest.json"
# Train the dictionary only on documents up to this size: it targets short documents, and this caps the sample's bytes.
_SHORT_DOCUMENT_BYTES = 2**14
_IDS_PER_READ = 2**20
# Partition reads into 4 MB ranges so that a large file is spread across tasks.
_STRETCH_BITS = 22


def write_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    sample_size: int = 1000,
    level: int = 3,
) -> None:
    """Tokenize each text, append ``end_id``, and write the store to a new or empty folder.

    A null text is encoded as just ``end_id``. Rows are sorted by ``doc_id`` with nulls last, and ties broken by text.
    """
    spark = docs.sparkSession
    folder, definition = create_output_folder(spark, folder), read_tokenizer_definition(
        tokenizer_path
    )
    id_bytes = id_width(definition, end_id)
    encoder = WorkerLocal(spark, lambda: build_library_encoder(definition))
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )

    def tokenize_to_bytes(column: pa.Array) -> Texts:
        ids, offsets = append_end_id(encoder.value(column), end_id)
        return Texts(ids.astype(f"<u{id_bytes}").tobytes(), id_bytes * offsets)

    short_texts = texts.where(F.octet_length("text") <= _SHORT_DOCUMENT_BYTES)
    sample = sample_by_id(short_texts, sample_size, texts.count())
    encoded_sample = annotate(
        sample,
        lambda column: {"ids": tokenize_to_bytes(column).column()},
        "ids binary",
        consume=True,
    )
    dictionary = train_dictionary(encoded_sample.toArrow()["ids"].to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        ).compress
        file_name = task_file_name(".ids")
        byte_offset = 0
        token_offset = 0
        with published(f"{folder}/{file_name}") as stream:
            for batch in split_batches(
                chain([first_batch], batches), "text", ENCODING_BATCH_BYTES
            ):
                encoded = tokenize_to_bytes(batch["text"])
                frames = Texts.joined(
                    list(
                        map(
                            compress,
                            encoded.slices(encoded.offsets[:-1], encoded.offsets[1:]),
                        )
                    )
                )
                stream.write(frames.raw)
                yield {
                    "doc_id": batch["doc_id"],
                    "start": token_offset + encoded.offsets[:-1] // id_bytes,
                    "n_tokens": np.diff(encoded.offsets) // id_bytes,
                    "file": pa.repeat(file_name, len(frames)),
                    "offset": byte_offset + frames.offsets[:-1],
                    "n_bytes": np.diff(frames.offsets),
                }
                byte_offset, token_offset = (
                    byte_offset + len(frames.raw),
                    token_offset + len(encoded.raw) // id_bytes,
                )

    # Including a text prefix lets rows with the same id span files without using whole documents as range bounds.
    partition_keys = [F.asc_nulls_last("doc_id"), F.substring("text", 1, 64)]
    sorted_texts = texts.repartitionByRange(*partition_keys).sortWithinPartitions(
        partition_keys[0], "text"
    )
    schema = (
        "doc_id long, start long, n_tokens long, file string, offset long, n_bytes long"
    )
    with working_tables(spark) as scratch:
        entries = scratch.store(
            map_arrow_partitions(sorted_texts, write_partition, schema)
        )
        _with_global_offsets(entries).write.parquet(f"{folder}/{_INDEX}")
    manifest = {
        "id_bytes": id_bytes,
        "end_id": end_id,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
    }
    for file_name, content in (
        (_DICTIONARY, dictionary),
        (_MANIFEST, json.dumps(manifest).encode()),
    ):
        with published(f"{folder}/{file_name}") as stream:
            stream.write(content)


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Add the token count of all preceding files to ``start``. The window processes only one row per file."""
    file_totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(
        Window.partitionBy(F.lit(0)).orderBy("file")
    ) - F.col("total")
    joined = entries.join(
        broadcast_if_small(
            file_totals.select("file", preceding_tokens.alias("earlier"))
        ),
        "file",
    )
    return joined.withColumn("start", F.col("start") + F.col("earlier")).select(
        entries.columns
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folders.join_path(folder, _INDEX))


def read_store(
    spark: SparkSession,
    folder: str,
    entries: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all documents, or for the given ``entries`` from ``read_index``.

    ``ids`` is an array, or binary little-endian 32-bit integers if ``packed`` is true. Only the requested frames are
    read. A mismatched dictionary or a corrupt frame raises an error.
    """
    folder = folders.qualify_path(spark, folder)
    with open_input(f"{folder}/{_MANIFEST}") as manifest_file, open_input(
        f"{folder}/{_DICTIONARY}"
    ) as dictionary_file:
        manifest = json.load(manifest_file)
        dictionary = dictionary_file.read()
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that its documents were compressed with."
        )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for group in chain.from_iterable(map(_group_adjacent_entries, batches)):
            frame_offsets = sizes_to_offsets(group["n_bytes"].to_numpy())
            with open_input(f"{folder}/{group['file'][0].as_py()}") as stream:
                frames = Texts(
                    stream.read_at(frame_offsets[-1], group["offset"][0].as_py()),
                    frame_offsets,
                )
            decompressed = Texts.joined(
                list(
                    map(
                        decompress, frames.slices(frame_offsets[:-1], frame_offsets[1:])
                    )
                )
            )
            ids = np.frombuffer(decompressed.raw, f"<u{manifest['id_bytes']}").astype(
                "<i4"
            )
            token_offsets = decompressed.offsets // manifest["id_bytes"]
            ids_column = (
                Texts(ids.tobytes(), 4 * token_offsets).column()
                if packed
                else to_list_array(ids, token_offsets)
            )
            yield {
                "doc_id": group["doc_id"],
                "start": group["start"],
                "ids": ids_column,
            }

    entries = read_index(spark, folder) if entries is None else entries
    # Each index row expands to a whole document, so partitioning by the index's size would give far too few tasks.
    repartitioned = entries.repartition(
        get_shuffle_partitions(spark), "file", F.shiftright("offset", _STRETCH_BITS)
    )
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return map_arrow_partitions(
        repartitioned.sortWithinPartitions("file", "offset"), read_frames, schema
    )


def _group_adjacent_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group entries whose frames are contiguous in the same file, so each group takes one read of bounded size."""
    offset, n_bytes, n_tokens = (
        entries[name].to_numpy() for name in ("offset", "n_bytes", "n_tokens")
    )
    is_group_start = changes(
        factorize(entries["file"])[0], np.cumsum(n_tokens) // _IDS_PER_READ
    )
    is_group_start[1:] |= offset[1:] != (offset + n_bytes)[:-1]
    bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    return (
        entries.slice(start, stop - start) for start, stop in zip(bounds, bounds[1:])
    )
