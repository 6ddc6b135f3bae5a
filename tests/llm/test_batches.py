"""Tests that Arrow batches are size-limited, texts are never split, and memory is released."""

import tracemalloc

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf, col, rpad

from revloom.llm import tokens
from revloom.llm.batches import (
    MAX_BATCH_BYTES_KEY,
    TEXT_BATCH_BYTES,
    limit_arrow_batch_size,
)
from tests.support import rows


def measure_python_batch_sizes(spark, n_texts, n_bytes):
    """Return the byte sizes of the largest text and largest batch sent to a UDF in one task."""

    @arrow_udf("array<bigint>")
    def measure_batch(texts: pa.Array) -> pa.Array:
        lengths = pc.binary_length(texts).to_pylist()
        return pa.array([[max(lengths), sum(lengths)]] * len(texts))

    text = rpad(col("id").cast("string"), n_bytes, "a")
    sizes_df = spark.range(0, n_texts, 1, 1).select(measure_batch(text).alias("sizes"))
    (max_sizes,) = rows(sizes_df.selectExpr("max(sizes[0])", "max(sizes[1])"))
    return max_sizes


def test_batch_exceeds_limit_by_at_most_one_text(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    _, batch_bytes = measure_python_batch_sizes(session, n_texts=200, n_bytes=50_000)
    assert batch_bytes <= TEXT_BATCH_BYTES + 50_000


def test_oversized_text_is_not_split(spark):
    session = spark.newSession()
    n_bytes = TEXT_BATCH_BYTES + 1
    limit_arrow_batch_size(session)
    assert measure_python_batch_sizes(session, n_texts=2, n_bytes=n_bytes) == (
        n_bytes,
        n_bytes,
    )


def test_existing_session_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000"


def test_discarded_encoder_releases_memory_after_freeing_word_cache(monkeypatch):
    memory_samples = []

    def record_memory_usage():
        memory_samples.append(tracemalloc.get_traced_memory())

    monkeypatch.setattr(tokens, "release_memory", record_memory_usage)
    tracemalloc.start()
    tokens.CachingEncoder(definition="{}")
    tracemalloc.stop()
    ((current_bytes, peak_bytes),) = memory_samples
    assert current_bytes < peak_bytes / 100
