"""Streaming file sources. Files must be fully written when they appear in the input folder."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Maximum input size of one micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = 128 * 2**20

# By default Spark skips files last modified over a week before the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that processes each file exactly once, in micro-batches of bounded size."""
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    n_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)
