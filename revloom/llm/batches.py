"""Arrow batch size limits and memory management for Python workers."""

import ctypes
import platform

import pyarrow as pa
from pyspark.sql import SparkSession

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    Full texts fill Spark's default of 64 MB, and every task holds several off-heap copies of a
    batch. The limit does not affect results: a longer text is never truncated. The setting is not
    restored, because results are evaluated lazily.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, str(TEXT_BATCH_BYTES))


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses workers across stages. The Arrow and libc allocators both retain freed memory, so
    a worker would otherwise stay at its peak memory usage through all later stages.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
