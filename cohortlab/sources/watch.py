"""Change detection for the input tables that stored state is derived from."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.relational.lookups import create_local_df
from cohortlab.sources.schemas import STRING, build_schema
from cohortlab.sources.versioned import VersionedTable

_FINGERPRINT_SCHEMA = build_schema(fingerprint=STRING)


def _compute_fingerprint(rows: DataFrame) -> str:
    """Compute an order-independent fingerprint in a single scan, without shuffling the rows."""
    # Spark's hash functions skip nulls, so add null flags to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    return "{}:{}".format(
        *rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first()
    )


class InputChangeDetector:
    def __init__(self, spark: SparkSession, path: str):
        self._marks = VersionedTable(spark, path, _FINGERPRINT_SCHEMA)

    def if_changed(
        self, inputs: Sequence[DataFrame], rebuild: Callable[[], None]
    ) -> None:
        """Call ``rebuild`` unless its last run completed successfully on the same input rows."""
        current = " ".join(map(_compute_fingerprint, inputs))
        stored = self._marks.read().first()
        if stored and stored.fingerprint == current:
            return
        if stored:
            self._mark(None)
        rebuild()
        self._mark(current)

    def _mark(self, fingerprint: str | None) -> None:
        self._marks.replace(
            create_local_df(self._marks.spark, [(fingerprint,)], _FINGERPRINT_SCHEMA)
        )
