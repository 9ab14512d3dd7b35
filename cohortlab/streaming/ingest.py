"""Streaming ingestion of raw CSV lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.csv_records import header_line, is_valid_record
from cohortlab.operators.prepare.landed import SOURCE_SCHEMAS
from cohortlab.relational.lookups import union_by_name
from cohortlab.session import cached, run_concurrently
from cohortlab.sources.schemas import (
    BOOLEAN,
    INT,
    LANDED_LINES_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from cohortlab.streaming.job import StreamJob

FILE_KEYS = ["file_name", "source_table"]
FIELDS_PER_RECORD = 7
LEDGER_SCHEMA = build_schema(
    file_name=STRING,
    source_table=STRING,
    header_ok=BOOLEAN,
    data_lines=LONG,
    sound_lines=LONG,
    malformed_lines=LONG,
    first_malformed_line=INT,
)


class FileIngest(StreamJob):
    """Stages valid lines by source, quarantines malformed lines, and maintains a per-file ledger.

    A file's lines may arrive out of order, so each line is validated on its structure alone. The ledger
    records whether a valid header has arrived for the file.
    """

    name = "file_ingest"
    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self.staging = self.appended(
            "staged_lines", LANDED_LINES_SCHEMA, partition_by=["source_table"]
        )
        self.quarantine = self.appended("malformed_lines", LANDED_LINES_SCHEMA)
        self.ledger = self.versioned("file_ledger", LEDGER_SCHEMA, FILE_KEYS)

    def prepare(self, lines: DataFrame) -> DataFrame:
        text = F.col("line_text")
        line_no = F.col("line_no")
        headers = [
            F.when(F.col("source_table") == source, header_line(schema))
            for source, schema in SOURCE_SCHEMAS.items()
        ]
        is_valid_header = (
            (line_no == 1) & text.isNotNull() & text.eqNullSafe(F.coalesce(*headers))
        )
        is_valid_line = (line_no > 1) & is_valid_record(text, FIELDS_PER_RECORD)
        flagged = lines.withColumns(
            {"header_ok": is_valid_header, "is_sound": is_valid_line}
        )
        return flagged.withColumn("is_malformed", (line_no > 1) & ~F.col("is_sound"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_entries = batch.selectExpr(
            *FILE_KEYS,
            "header_ok",
            "bigint(line_no > 1) AS data_lines",
            "bigint(is_sound) AS sound_lines",
            "bigint(is_malformed) AS malformed_lines",
            "if(is_malformed, line_no, NULL) AS first_malformed_line",
        )
        existing = self.ledger.read(
            before=batch_id, keys=batch.select(FILE_KEYS).distinct()
        )
        ledger = (
            union_by_name([new_entries, existing])
            .groupBy(*FILE_KEYS)
            .agg(
                F.max("header_ok").alias("header_ok"),
                *(
                    F.sum(name).alias(name)
                    for name in ("data_lines", "sound_lines", "malformed_lines")
                ),
                F.min("first_malformed_line").alias("first_malformed_line"),
            )
        )
        writes = [
            partial(self.staging.append, batch.where("is_sound"), batch_id),
            partial(self.quarantine.append, batch.where("is_malformed"), batch_id),
            partial(self.ledger.upsert, ledger, batch_id),
        ]
        with cached(batch):
            run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.ledger.read()
