"""Helpers for comparing results and inspecting query plans."""

import io
import itertools
import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from revloom.sources.folders import Folder


def parse_utc(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and floats rounded to 12 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return list(zip(*columns, strict=True))


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(rows(result))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows = to_row_multiset(df)
    expected_rows = to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@dataclass
class ExecutionMetrics:
    """Counts of rows that Spark read from files and shuffled, and the physical plans it executed."""

    rows_read: int = 0
    rows_shuffled: int = 0
    plans: list[str] = field(default_factory=list)

    def ran(self, *markers: str) -> bool:
        """Return whether any executed plan contains any of the given substrings."""
        return any(marker in plan for plan in self.plans for marker in markers)


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture a block's execution metrics from a Spark event log. Metrics are populated on exit."""
    metrics = ExecutionMetrics()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        attempt_id = jvm.scala.Option.empty()
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    metrics.rows_read = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    shuffle_metrics = (task["Shuffle Write Metrics"] for task in task_metrics)
    metrics.rows_shuffled = sum(
        shuffle["Shuffle Records Written"] for shuffle in shuffle_metrics
    )
    metrics.plans = list(
        filter(None, (event.get("physicalPlanDescription") for event in events))
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.getAll.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def stop_at_commit(number: int = 1) -> Iterator[None]:
    """Fail the nth commit between writing and publishing its data, and expect the block to raise."""
    original_publish = Folder.publish_text
    attempts = itertools.count(1)

    def publish_or_fail(*args):
        if next(attempts) >= number:
            raise OSError("stopped by the test")
        original_publish(*args)

    with patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value
