"""Business defaults, and tuning thresholds read from the Spark session configuration."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

# Shop-specific defaults, used by queries over a warehouse directory unless overridden.
AS_OF = date(2026, 12, 31)
SHOP_PROSPECT_FLOOR = 9_000_000_000

# IDs at or above this value were originally assigned to mail prospects, who may order without a customer record.
DEFAULT_PROSPECT_FLOOR = 90_000

# Channel codes and audience types with special meaning in the business logic.
PAID_SOCIAL = "paid_social"
DIRECT_MAIL = "direct_mail"
BUYER_FILE = "buyer_file"
PROSPECT = "prospect"
SOCIAL_SUBTYPES = ("acquisition", "buyer_file")

# Experiment design parameters for direct mail tests.
RESPONSE_DAYS = 45
MIN_TENURE_DAYS = 90
MAILED_SHARE = 0.8
SAMPLE_SIZE = 400
SEED = 42


@dataclass(frozen=True)
class SizeThreshold:
    """A size at which a job switches execution strategy. Thresholds affect speed and memory use, never results."""

    conf_key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.conf_key, str(self.default)))


# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = SizeThreshold("spark.cohortlab.broadcastRows", 500_000)
# Row count at which a key is considered hot and distributed across several tasks.
HOT_KEY_ROWS = SizeThreshold("spark.cohortlab.hotKeyRows", 100_000)
# Maximum number of rows that a task holds in memory, or generates from a single input row.
CHUNK_ROWS = SizeThreshold("spark.cohortlab.chunkRows", 1_000_000)
# Target number of rows per task when grouping, sorting or joining a large table.
TASK_ROWS = SizeThreshold("spark.cohortlab.taskRows", 250_000)
