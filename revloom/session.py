"""SparkSession builders with tuned settings for batch and streaming jobs."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Unlike Spark's default INT96 encoding, TIMESTAMP_MICROS has statistics for predicate pushdown.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Streaming jobs accept arbitrarily late data, so their state is unbounded. Use RocksDB to keep it
# on disk instead of the heap, and changelog checkpointing to write only each batch's changes.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **_TIMESTAMP_PUSHDOWN_SETTINGS,
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(app_name: str = "revloom") -> SparkSession:
    """Get or create the CLI session, leaving master and resource settings to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=_TIMESTAMP_PUSHDOWN_SETTINGS)
        .getOrCreate()
    )


def build_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` and streaming defaults for any unset keys."""
    session = spark.newSession()
    sc = spark.sparkContext
    # Cap file listing parallelism so a batch of many small files doesn't launch one task per file.
    parallelism_settings = {
        _LISTING_PARALLELISM_KEY: str(max(sc.defaultParallelism, 8))
    }
    if sc.master.startswith("local"):
        # Each state partition has its own RocksDB instance, so keep the count low in local mode.
        parallelism_settings["spark.sql.shuffle.partitions"] = str(
            sc.defaultParallelism
        )
    inherited_settings = session.conf.getAll
    for key, value in (
        STREAMING_SETTINGS | parallelism_settings | spark.conf.getAll
    ).items():
        if inherited_settings.get(key) != value:
            # Application-level configs can't be set at runtime; the new session shares them anyway.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session
