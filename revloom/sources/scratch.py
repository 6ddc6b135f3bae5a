"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a result and reading it back truncates its lineage in a way that survives executor loss,
and gives the optimizer accurate size statistics for the next step. Tables are kept until they are
discarded, their scope exits, or the application ends.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from revloom.sources.folders import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    metrics: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the data. ``rows`` and DataFrames derived from it must not be used afterwards."""
        self.folder.remove()


def snapshot(df: DataFrame, label: str, **metrics: Column) -> Snapshot:
    """Materialize ``df`` to scratch storage, computing the given aggregates in the same pass."""
    return _write_snapshot(df, create_scratch_folder(df.sparkSession, label), metrics)


def snapshot_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> Snapshot:
    """Materialize the result of ``compute`` and delete the scratch folders it created."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_snapshot(compute(), folder, {})


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read multiple snapshots with the same schema in a single scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(s.folder.path for s in snapshots)
    )


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new scratch folder that is accessible to all executors."""
    parent = f"{_get_shared_root(spark).rstrip('/')}/revloom-{spark.sparkContext.applicationId}"
    folder = ManagedFolder(spark, parent, label)
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within this context when it exits.

    DataFrames are lazy and may read from scratch storage, so consume them inside the context.
    """
    folders: list[ManagedFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.remove()


def _write_snapshot(
    df: DataFrame, folder: ManagedFolder, metrics: dict[str, Column]
) -> Snapshot:
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    df.observe(observation, count("*").alias("n_rows"), *aggregates).write.parquet(
        folder.path
    )
    folder.remove_on_exit()
    observed_metrics = dict(observation.get)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    return Snapshot(
        materialized_df, observed_metrics.pop("n_rows"), observed_metrics, folder
    )


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_root().name


@cache
def _get_local_temp_root() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that Python deletes on process exit."""
    return tempfile.TemporaryDirectory(prefix="revloom-", ignore_cleanup_errors=True)
