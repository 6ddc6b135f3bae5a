"""Exact substring deduplication: remove every repeated passage from a corpus (Lee et al., 2022).

The search in ``repeat_search`` sorts suffixes. Two lossless prefilters prune most of its input.
First, identical texts are deduplicated. Second, windows with a unique fingerprint are skipped,
since they cannot match any other window. Only the remaining candidate spans are searched.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    first,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from revloom.functions.expressions import bind, or_empty
from revloom.llm.documents import ROW_COLUMN, wrap_rows, content_hash, unwrap_rows
from revloom.llm.lookups import LookupTable
from revloom.llm.phrases import winnow
from revloom.llm.repeat_search import SHARD_BYTES, find_repeats
from revloom.sources.scratch import Snapshot, snapshot

_SPANS_TYPE = "array<struct<start:int,end:int>>"
_MIN_WINDOW_BYTES = 8
_CHUNK_BYTES = 1 << 16
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = 1 << 17
) -> DataFrame:
    """Add ``removed_spans`` (maximal UTF-8 byte ranges) and ``kept_bytes`` for each ``text``.

    A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs elsewhere in the
    input, in the same text or another, overlapping or not. All occurrences are removed, matches
    never cross documents, and a span may split a multi-byte character. ``bucket_size`` is the number
    of suffixes a task sorts at a time and does not affect the result.

    Null text is treated as empty. Duplicate rows match each other, so their whole text is removed
    unless it is shorter than ``min_bytes``. IDs are ignored. All rows and columns are preserved,
    except that existing columns with the two output names are replaced.
    """
    if min_bytes < _MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {_MIN_WINDOW_BYTES}")
    with _shuffle_cleanup_enabled(docs.sparkSession):
        removals = _find_removal_spans(
            docs.select(_to_binary("text").alias("data")), min_bytes, bucket_size
        )

    # Short texts have no lookup entry. Key them by partition so their duplicates don't skew the join.
    is_long = octet_length("text") >= min_bytes
    join_key = when(is_long, content_hash(_to_binary("text"))).otherwise(
        content_hash(spark_partition_id())
    )
    with_spans = removals.attach(wrap_rows(docs, owner=join_key), spread_by="owner")
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    kept_bytes = _remove_spans(_to_binary(col(ROW_COLUMN)["text"]), spans)
    return unwrap_rows(with_spans, removed_spans=spans, kept_bytes=kept_bytes)


def _find_removal_spans(texts: DataFrame, window: int, bucket_size: int) -> LookupTable:
    """Return the ``spans`` to remove from each affected text, keyed by content hash (``owner``)."""
    texts = texts.filter(octet_length("data") >= window).withColumn(
        "owner", content_hash("data")
    )
    candidate_spans = _find_candidate_spans(texts, window)
    n_rows = count("*").alias("n_rows")
    distinct_texts = texts.groupBy("owner").agg(first("data").alias("data"), n_rows)
    candidates = snapshot(
        distinct_texts.join(candidate_spans.rows, "owner", "left")
        .filter("n_rows > 1 OR spans IS NOT NULL")
        .select(
            "owner",
            "n_rows",
            octet_length("data").alias("end"),
            _extract_passages(window),
        ),
        "suspects",
    ).rows
    candidate_spans.discard()

    repeats = find_repeats(
        candidates.select("owner", inline("passages")), window, bucket_size
    )
    full_span = array(struct(lit(0).alias("start"), "end"))
    spans = when(col("n_rows") > 1, full_span).otherwise(col("spans")).alias("spans")
    removals = candidates.join(_merge_spans(repeats), "owner", "left").select(
        "owner", "n_rows", spans
    )
    return LookupTable(removals.filter("spans IS NOT NULL"), ["owner"], uses="n_rows")


def _find_candidate_spans(texts: DataFrame, window: int) -> Snapshot:
    """Return, per ``owner``, the ``spans`` of windows whose fingerprint also occurs elsewhere."""
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = (
        f"owner {owner_type}, start int, end int, fingerprint bigint, recurs boolean"
    )
    runs = snapshot(
        texts.mapInArrow(partial(_fingerprint_batches, window=window), schema),
        "fingerprints",
    )
    location_key = col("owner.high").bitwiseXOR(col("start"))
    duplicates = (
        runs.rows.groupBy("fingerprint")
        .agg(
            count("*").alias("n_runs"),
            (F.min(location_key) < F.max(location_key)).alias("is_shared"),
        )
        .filter("n_runs > 1")
    )
    flagged = LookupTable(duplicates, ["fingerprint"], uses="n_runs").attach(
        runs.rows, spread_by=location_key
    )
    candidate_spans = snapshot(
        _merge_spans(flagged.filter("is_shared OR recurs")), "stretches"
    )
    runs.discard()
    return candidate_spans


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = []
        for row_index, text in enumerate(batch["data"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for offset in range(0, len(data) - window + 1, _CHUNK_BYTES):
                chunk = data[offset : offset + _CHUNK_BYTES + window - 1]
                starts, ends, *rest = winnow(chunk, window)
                runs.append(
                    (
                        np.full(len(starts), row_index),
                        starts + offset,
                        ends + offset,
                        *rest,
                    )
                )
        row_indices, *columns = map(np.concat, zip(*runs, strict=True))
        names = ["owner", "start", "end", "fingerprint", "recurs"]
        yield pa.record_batch([batch["owner"].take(row_indices), *columns], names=names)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` per ``owner``. Input spans must not be nested."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            previous = get(sorted_spans, i - 1)
            current = get(sorted_spans, i)
            return coalesce(previous["end"] < current["start"], lit(True))

        starts = F.filter(sorted_spans, lambda span, i: has_gap_before(i))["start"]
        ends = F.filter(sorted_spans, lambda span, i: has_gap_before(i + 1))["end"]
        return arrays_zip(starts, ends).cast(_SPANS_TYPE)

    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy("owner").agg(bind(sorted_spans, merge).alias("spans"))


def _extract_passages(window: int) -> Column:
    """Split the ``data`` in ``spans`` into bounded chunks, with each window in exactly one chunk."""

    def split_span(span: Column) -> Column:
        def extract_chunk(start: Column) -> Column:
            length = least(span["end"] - start, lit(SHARD_BYTES + window - 1))
            data = substring("data", start + 1, length)
            return struct(start.alias("start"), data.alias("data"))

        starts = sequence(span["start"], span["end"] - window, lit(SHARD_BYTES))
        return transform(starts, extract_chunk)

    return flatten(transform("spans", split_span)).alias("passages")


def _remove_spans(data: Column, spans: Column) -> Column:
    def drop_spans(data: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
        return b"".join(data[start:end] for start, end in batched(bounds, 2))

    @arrow_udf("binary")
    def drop_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [data and drop_spans(data, row_spans) for data, row_spans in pairs],
            pa.binary(),
        )

    # Only texts with spans to remove are sent to the Python worker.
    return coalesce(drop_spans_udf(when(size(spans) > 0, data), spans), data)


def _to_binary(text: Column | str) -> Column:
    return or_empty(text).cast("binary")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, which is safe as each step is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
