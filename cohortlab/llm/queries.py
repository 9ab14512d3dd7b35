"""Queries that run the corpus operators on a directory of tables and return one summary row per document or page.

Large outputs are reduced to digests so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import bpe, token_store, warc
from cohortlab.llm.decontamination import find_contamination
from cohortlab.llm.labelled import is_held_out
from cohortlab.llm.near_duplicates import near_duplicate_groups
from cohortlab.llm.quality_classifier import QualityClassifier
from cohortlab.llm.quality_rules import STATISTICS, QualityModel, apply_rules
from cohortlab.llm.substring_dedup import remove_repeated_passages
from cohortlab.llm.suffix_dedup import remove_repeated_bytes
from cohortlab.llm.tables import read_table, read_texts, read_training_labels
from cohortlab.llm.token_counts import document_lengths
from cohortlab.llm.tokenizing import tokenizer_file
from cohortlab.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Token ID of <|endoftext|> in the byte-level tokenizer.
END_OF_TEXT = 50256


def _joined_sha256(values: Column, separator: str) -> Column:
    return F.sha2(F.array_join(values, separator), 256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_texts(spark, data_dir)
    scored = QualityClassifier.fit(docs, read_training_labels(spark, data_dir)).score(
        docs
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read back each page's record metadata."""
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    pages = warc.resolve_revisits(warc.list_records(spark, archive_dir))
    return pages[
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "status",
    ]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_texts(spark, data_dir))


def flat_token_counts(
    spark: SparkSession, data_dir: str, separator: int = END_OF_TEXT, id_bytes: int = 2
) -> DataFrame:
    """Return the position and length of each document in a directory of flat ``.bin`` token files."""
    return document_lengths(spark, data_dir, separator, id_bytes)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules and the model."""
    docs = read_texts(spark, data_dir)
    evaluated = apply_rules(
        docs, QualityModel.fit(docs, read_training_labels(spark, data_dir))
    )
    return evaluated.select("doc_id", *STATISTICS, "base_failed", "kept", "probability")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark text, and the benchmark items matched."""
    matches = find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _joined_sha256(
            F.sort_array(F.col("item_ids").cast("array<string>")), ","
        ).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the compressed token store, then read back each document's offset, length and checksum."""
    store_dir = out_dir or new_scratch_path(spark, "tokens")
    token_store.write_store(
        read_texts(spark, data_dir),
        store_dir,
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
    )
    stored = token_store.read_store(spark, store_dir, packed=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    single_spaced = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(read_texts(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _joined_sha256(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
