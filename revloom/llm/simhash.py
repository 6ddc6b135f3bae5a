"""SimHash near-duplicate detection with no false negatives.

Similar texts have fingerprints with a small Hamming distance. These pairs are found with covering
locality-sensitive hashing (Pagh, 2016): fingerprints are bucketed under several bit masks, chosen
so that at least one mask excludes all the bits in which a close pair differs.

Exact duplicates share a fingerprint and are deduplicated before comparison. Oversized buckets are
split recursively on the bits their mask excluded, which bounds the work per task without losing
any matches. Tasks emit spanning forests rather than all pairs.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from revloom.functions.expressions import ColumnOrName, as_column
from revloom.llm.documents import ROW_COLUMN, wrap_rows, document_key, unwrap_rows
from revloom.llm.groups import UnionFind, with_group_representatives
from revloom.llm.lookups import LookupTable
from revloom.sources.scratch import snapshot

FINGERPRINT_BITS = 64
HASH_SEED = 42

# The number of masks doubles with each additional bit of distance.
_MAX_HAMMING_DISTANCE = 8
_SHINGLE_BATCH_SIZE = 1 << 16


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, its group's minimum ID.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and groups
    are the resulting connected components. ``bucket_size`` bounds the work per bucket and does not
    affect the result.

    Returns one row per input row, including duplicates; other columns are ignored. Null and blank
    texts have fingerprint 0 and are matched normally. Rows with a null ID are grouped too, and
    ``component_id`` is null only if every ID in the group is null. Texts are never truncated.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the smallest ID is kept. Null IDs sort last, and ties are broken by row content.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    tombstones = grouped.filter(col("key") != col("leader")).select("key")
    row_hash = xxhash64(to_json(col(ROW_COLUMN).dropFields("text")))
    keyed = wrap_rows(docs, key=document_key()).withColumn("content", row_hash)
    # A tombstone has null content, so it sorts first and suppresses all rows with its key. Using a
    # join instead would shuffle the texts a second time.
    candidates = keyed.unionByName(tombstones, allowMissingColumns=True)
    # Spark applies this limit in each task before the shuffle, so heavily duplicated rows cause no skew.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("content"))
    return unwrap_rows(
        candidates.withColumn("place", row_number).filter(
            "place = 1 AND content IS NOT NULL"
        )
    )


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(as_column(text).cast("binary"))


def covering_masks(max_distance: int, agreed: int = 0) -> list[int]:
    """Return signed masks such that any ``max_distance`` free bits are all excluded by some mask.

    Free bits are those outside the ``agreed`` mask. Each is labelled with a non-zero binary vector
    of length ``max_distance + 1``. Each non-zero vector defines a mask of the bits whose labels are
    not orthogonal to it. The labels of ``max_distance`` bits cannot span the space, so some vector
    is orthogonal to all of them.
    """
    # Put the unit vectors first so that every mask gains at least one bit while enough are free.
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not agreed >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}

    def build_mask(vector: int) -> int:
        selected = sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        return agreed | (
            selected - (selected >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
        )

    return sorted(set(map(build_mask, vectors)))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges give the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_HAMMING_DISTANCE}")
    # Any larger bucket has more than max_distance free bits, so splitting it again makes progress.
    is_small = col("size") <= max(bucket_size, 1 << max_distance)

    @arrow_udf("array<bigint>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        cached_covering_masks = cache(partial(covering_masks, max_distance))
        return pa.array(
            map(cached_covering_masks, masks.to_pylist()), pa.list_(pa.int64())
        )

    buckets, masks = [], lit(covering_masks(max_distance)).cast("array<bigint>")
    while True:
        masked = fingerprints.select("fingerprint", explode(masks).alias("mask"))
        candidates = _drop_singleton_buckets(masked)
        members = snapshot(candidates, "buckets", n_crowded=count_if(~is_small))
        small_buckets = members.rows.filter(is_small).groupBy("mask", "bits")
        buckets.append(
            small_buckets.agg(collect_list("fingerprint").alias("members")).select(
                "members"
            )
        )
        if not members.metrics.get("n_crowded"):
            break
        fingerprints, masks = members.rows.filter(~is_small), refine_masks_udf("mask")
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    return reduce(DataFrame.union, buckets).mapInArrow(find_edges, "a bigint, b bigint")


def _drop_singleton_buckets(masked: DataFrame) -> DataFrame:
    """Drop single-row buckets and add the bucket ``size`` to the remaining rows."""
    bucket_keys = ["mask", "bits"]
    bucketed = masked.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
    sizes = (
        bucketed.groupBy(bucket_keys)
        .count()
        .filter("count > 1")
        .withColumn("size", col("count"))
    )
    return LookupTable(sizes, bucket_keys, uses="count").attach(
        bucketed, "fingerprint", "inner"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's minimum key as ``leader``."""
    vertex = simhash("text", shingle_words).alias("vertex")
    hashed = docs.select(document_key().alias("key"), vertex)
    rows = snapshot(hashed, "fingerprints").rows
    deduplicated = rows.groupBy("vertex").agg(
        F.min("key").alias("leader"), count("*").alias("n_rows")
    )
    vertices = snapshot(deduplicated, "distinct").rows
    fingerprints = vertices.select(col("vertex").alias("fingerprint"))
    edges = link_fingerprints(fingerprints, max_distance, bucket_size)
    representatives = with_group_representatives(vertices, edges)
    grouped = LookupTable(representatives, ["vertex"], uses="n_rows").attach(
        rows, spread_by="key"
    )
    return grouped.withColumnRenamed("vertex", "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the same-bucket pairs within ``max_distance``.

    Each member is compared with those 1, 2, ... positions later, vectorized across a batch's buckets.
    """
    for batch in batches:
        values = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        distinct_values, nodes = np.unique(values, return_inverse=True)
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        forest, positions = UnionFind(len(distinct_values)), np.arange(len(values))
        for offset in range(1, sizes.max(initial=0)):
            positions = positions[positions + offset < bucket_ends[positions]]
            differing_bits = (values[positions] ^ values[positions + offset]).view(
                np.uint64
            )
            matches = positions[np.bitwise_count(differing_bits) <= max_distance]
            forest.link(nodes[matches], nodes[matches + offset])
        yield pa.record_batch(
            [distinct_values[endpoints] for endpoints in forest.edges()],
            names=["a", "b"],
        )
