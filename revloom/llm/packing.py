"""Pack tokenized documents into fixed-capacity sequences, splitting only oversized documents.

Only the histogram of chunk lengths is collected to the driver, and only the resulting plan is
broadcast. The size of both is bounded by the capacity. Each chunk is then assigned a slot by its
rank among chunks of the same length::

    chunks_df = chunk_documents(docs_df, Vocabulary(spark))
    sequences_df = assemble_sequences(pack_chunks(chunks_df))
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from revloom.functions.expressions import evaluate_once, floor_div
from revloom.llm.documents import wrap_rows, unwrap_rows
from revloom.llm.packing_plan import PackingPattern, plan_sequences
from revloom.llm.tokens import ID_TYPE, Vocabulary
from revloom.skew.windows import SlicedWindow, row_number
from revloom.sources.scratch import snapshot

CAPACITY = 2048

# Starting at ``first_rank``, a run assigns ``each`` chunks per sequence from ``first_sequence`` on.
_RUN_TYPE = pa.struct(
    dict.fromkeys(["first_rank", "each", "first_sequence", "offset"], pa.int64())
)


def chunk_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (``ID_TYPE`` values as bytes).
    ``end_id`` is appended to every document, so null or empty text yields only that token. Every
    chunk except a document's last is full. Duplicate rows and rows with a null id each produce
    their own chunks; other columns are ignored. Empty input produces empty output.
    """
    bytes_per_token = ID_TYPE.itemsize
    end_token = lit(np.array([end_id], ID_TYPE).tobytes())
    tokenized_df = docs_df.select(
        "doc_id", evaluate_once(concat(vocabulary.ids("text"), end_token)).alias("ids")
    )
    starts = sequence(lit(1), octet_length("ids"), lit(capacity * bytes_per_token))
    chunks = transform(
        starts, lambda start: substring("ids", start, capacity * bytes_per_token)
    )
    return tokenized_df.select(
        "doc_id", posexplode_outer(chunks).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        floor_div(octet_length("ids"), bytes_per_token).alias("length"),
        "ids",
    )


def pack_chunks(
    chunks_df: DataFrame, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    The input needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises an error. Chunks of equal length are assigned in a random order determined by ``seed``,
    and duplicates each get their own slot. Existing ``sequence_id`` and ``offset`` columns are
    overwritten; all other columns are preserved.
    """
    sort_hash = xxhash64(lit(seed), "doc_id", "piece")
    length = coalesce(col("length").cast("bigint"), lit(0))
    # The unique row id breaks ties so that identical chunks can be distributed across tasks.
    chunk_snapshot = snapshot(
        wrap_rows(
            chunks_df,
            length=length,
            draw=sort_hash,
            serial=monotonically_increasing_id(),
        ),
        "pieces",
    )
    # Collect at most one row per valid length, plus one to detect an invalid length.
    histogram = dict(
        chunk_snapshot.rows.groupBy("length").count().limit(capacity + 1).collect()
    )
    runs_df = _build_runs_by_length(
        chunks_df.sparkSession, plan_sequences(histogram, capacity)
    )

    length_window = SlicedWindow(
        chunk_snapshot.rows, ["length"], ["draw", "serial"], chunk_snapshot.n_rows
    )
    ranked_df = length_window.with_columns(chunk_snapshot.rows, rank=row_number())
    matching_run = element_at(
        F.filter("runs", lambda run: run["first_rank"] <= col("rank")), -1
    )
    assigned_df = ranked_df.join(broadcast(runs_df), "length").withColumn(
        "run", matching_run
    )
    index_in_run = col("rank") - col("run.first_rank")
    chunks_per_sequence = col("run.each")
    return unwrap_rows(
        assigned_df,
        sequence_id=col("run.first_sequence")
        + call_function("div", index_in_run, chunks_per_sequence),
        offset=col("run.offset") + index_in_run % chunks_per_sequence * col("length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunks by ``sequence_id`` into unpadded ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_runs_by_length(
    spark: SparkSession, patterns: Sequence[PackingPattern]
) -> DataFrame:
    runs = defaultdict(list)
    n_assigned = Counter()
    first_sequence = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, group in groupby(lengths):
            chunks_per_sequence = len(list(group))
            runs[length].append(
                (n_assigned[length] + 1, chunks_per_sequence, first_sequence, offset)
            )
            n_assigned[length] += chunks_per_sequence * repeats
            offset += chunks_per_sequence * length
        first_sequence += repeats
    columns = [
        pa.array(list(runs), pa.int64()),
        pa.array(list(runs.values()), pa.list_(_RUN_TYPE)),
    ]
    return spark.createDataFrame(pa.table(columns, names=["length", "runs"]))
