"""Collect execution metrics for a block of test code from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Aggregated task metrics, plus the nodes, scanned paths and read schemas of all executed plans."""

    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    nodes: set[str] = field(default_factory=set)
    scanned: set[str] = field(default_factory=set)
    read_schemas: set[str] = field(default_factory=set)

    @property
    def python_nodes(self) -> set[str]:
        return {
            name
            for name in self.nodes
            if any(keyword in name for keyword in ("Python", "Pandas", "Arrow"))
        }

    def add(self, event: dict) -> None:
        if metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.rows_written += metrics["Output Metrics"]["Records Written"]
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
        plans = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for plan in plans:
            self.nodes.add(plan["nodeName"])
            self.scanned.add(plan["metadata"].get("Location", ""))
            self.read_schemas.add(plan["metadata"].get("ReadSchema", ""))
            plans += plan["children"]

    def has_scanned(self, folder: str) -> bool:
        return any(folder in location for location in self.scanned)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics for the block, including streaming queries. The metrics are populated on exit."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid.uuid4().hex}"
    metrics = ExecutionMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        yield metrics
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().splitlines():
        metrics.add(json.loads(line))
