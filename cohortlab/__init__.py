"""Marketing analytics on Spark: customer acquisition and lifetime value for a consumer business."""

from cohortlab.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
