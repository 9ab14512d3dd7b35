"""Collect the executed plans and row-count metrics for a block of code from a Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from cohortlab.sources.scratch import new_scratch_path


@dataclass
class JobMetrics:
    nodes: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_in_a_task: int = 0
    most_rows_fetched: int = 0
    most_rows_sent: int = 0
    most_rows_broadcast: int = 0

    def nodes_like(self, *substrings: str) -> list[str]:
        return [
            node
            for node in self.nodes
            if all(substring in node for substring in substrings)
        ]

    def add_plan(self, plan: dict, accumulators: dict[int, int]) -> None:
        self.nodes.append(plan["simpleString"])
        for metric in plan["metrics"]:
            if (plan["nodeName"], metric["name"]) == (
                "BroadcastExchange",
                "number of output rows",
            ):
                self.most_rows_broadcast = max(
                    self.most_rows_broadcast,
                    accumulators.get(metric["accumulatorId"], 0),
                )
        for child in plan["children"]:
            self.add_plan(child, accumulators)

    def add_task(self, metrics: dict) -> None:
        input_rows = metrics["Input Metrics"]["Records Read"]
        shuffle_read_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
        shuffle_write_rows = metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        self.rows_read += input_rows
        self.rows_shuffled += shuffle_write_rows
        self.rows_written += metrics["Output Metrics"]["Records Written"]
        self.most_rows_in_a_task = max(
            self.most_rows_in_a_task, input_rows + shuffle_read_rows
        )
        self.most_rows_fetched = max(self.most_rows_fetched, shuffle_read_rows)
        self.most_rows_sent = max(self.most_rows_sent, shuffle_write_rows)


@contextmanager
def recorded(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics that are populated when the block exits, including writes, probe queries and micro-batches."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_dir = Path(new_scratch_path(spark, "events"))
    metrics = JobMetrics()
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    final_plans, accumulators = {}, {}
    for event in map(json.loads, (log_dir / "work").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            final_plans[event["executionId"]] = event["sparkPlanInfo"]
        elif "accumUpdates" in event:
            accumulators.update(event["accumUpdates"])
        elif event.get("Task Metrics"):
            metrics.add_task(event["Task Metrics"])
    for plan in final_plans.values():
        metrics.add_plan(plan, accumulators)
