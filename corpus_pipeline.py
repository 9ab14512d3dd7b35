"""From raw documents to token ids: quality, near duplicates, repeated passages, benchmark text, and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The ``labels`` and
``benchmark`` tables are read from ``sf_dir``. All stages except the last preserve their input columns. Null text is
treated as an empty string, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import bpe
from cohortlab.llm.corpus import apply_text_operator
from cohortlab.llm.decontamination import drop_contaminated
from cohortlab.llm.near_duplicates import drop_near_duplicates
from cohortlab.llm.quality_classifier import QualityClassifier
from cohortlab.llm.queries import WORD_TOKENIZER
from cohortlab.llm.substring_dedup import remove_repeated_passages
from cohortlab.llm.tables import read_table, read_training_labels
from cohortlab.llm.tokenizing import tokenizer_file
from cohortlab.session import build_session
from cohortlab.sources.scratch import ScratchSpace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if there are no training labels."""
    classifier = QualityClassifier.fit(docs, read_training_labels(spark, sf_dir))
    return apply_text_operator(
        docs, lambda texts: classifier.score(texts).where("predicted = 1")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that become empty. Recompute ``n_chars`` if present."""
    deduped_docs = apply_text_operator(
        docs,
        lambda texts: remove_repeated_passages(texts).where(
            "n_removed = 0 OR n_removed < n_words"
        ),
    )
    return (
        deduped_docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_docs
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, where at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its ``ids``, ``n_tokens`` and the SHA-256 hash of the decoded text."""
    encoded = bpe.round_trip(
        docs.select("doc_id", "text"), tokenizer_file(WORD_TOKENIZER)
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)
