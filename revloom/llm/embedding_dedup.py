"""Find near-duplicate vectors with random hyperplane LSH, verified by exact cosine similarity.

Two vectors fall on the same side of a random hyperplane with a probability that depends only on
their angle (Charikar, 2002). The signs for several hyperplanes form a hash code, and vectors that
collide in any hash table become candidate pairs. Code length grows with the corpus to keep random
collisions rare, and tables are added to maintain the target miss rate.

Identical vectors are deduplicated first. Large buckets are split into block pairs (tiles) of
bounded size, distributed across tasks. Tasks emit edge counts and spanning forests, never all
pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    xxhash64,
)

from revloom.functions.expressions import null_to_zero
from revloom.llm.documents import content_hash
from revloom.llm.groups import UnionFind, with_group_representatives
from revloom.llm.lookups import LookupTable
from revloom.skew.sampling import get_shuffle_parallelism
from revloom.sources.scratch import snapshot

_BUCKET_KEYS = ["label", "n_dims", "table", "code"]
_MIN_BITS, _MAX_BITS = 12, 48
# Cap the code length so a pair at the threshold collides in a table with at least this probability.
_MIN_COLLISION_RATE = 0.05


@dataclass(frozen=True)
class HyperplaneTables:
    """``n_tables`` LSH tables, each using ``n_bits`` random hyperplanes generated from ``seed``."""

    n_bits: int
    n_tables: int
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> Self:
        """Size the tables for a false negative rate of at most ``miss_rate`` at ``min_cosine``."""
        bit_match_prob = 1 - math.acos(min(min_cosine, 1 - 1e-9)) / math.pi
        target_bits = min(max(n_vectors.bit_length() + 2, _MIN_BITS), _MAX_BITS)
        n_bits = min(target_bits, int(math.log(_MIN_COLLISION_RATE, bit_match_prob)))
        return cls(
            n_bits, math.ceil(math.log(miss_rate, 1 - bit_match_prob**n_bits)), seed
        )

    def codes(self, vector: Column) -> Column:
        """Compute one hash code per table for a valid vector."""

        @arrow_udf("array<bigint>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            lengths = vectors.value_lengths().to_numpy()
            codes = np.empty((len(vectors), self.n_tables), np.int64)
            for n_dims in np.unique(lengths):
                mask = lengths == n_dims
                matrix = _rescale_vectors(
                    vectors.filter(mask).flatten().to_numpy().reshape(-1, n_dims)
                )
                rng = np.random.default_rng([self.seed, n_dims])
                for table in range(self.n_tables):
                    signs = matrix @ rng.standard_normal((n_dims, self.n_bits)) >= 0
                    codes[mask, table] = signs @ (1 << np.arange(self.n_bits))
            offsets = np.arange(len(codes) + 1) * self.n_tables
            return pa.ListArray.from_arrays(offsets, codes.ravel())

        return hash_vectors(vector)


def group_similar_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-6,
    block_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding``, in double precision, is at least ``min_cosine``. There are no false positives,
    and a matching pair is missed with probability at most ``miss_rate``. ``block_size`` bounds the
    size of a block pair and does not affect the result.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in
    the component) and ``kept``; other input columns are ignored. A row is never linked if its label
    is null, or if its vector is null, empty, all zeros or contains a null or non-finite value.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row
    with a null id can be linked but is never kept.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and miss_rate between 0 and 1"
        )
    double_vector = col("embedding").cast("array<double>")
    df = vectors_df.select("vec_id", "label", double_vector.alias("vector"))
    df = df.withColumn("digest", content_hash("label", "vector"))
    deduped_df = (
        df.filter(_is_valid_vector())
        .groupBy("digest")
        .agg(
            *(first(name).alias(name) for name in ("label", "vector")),
            F.min("vec_id").alias("leader"),
            count("*").alias("n_rows"),
        )
    )
    distinct = snapshot(
        deduped_df.withColumn("vertex", monotonically_increasing_id()), "distinct"
    )

    tables = HyperplaneTables.for_corpus(distinct.n_rows, min_cosine, miss_rate, seed)
    compare = partial(_compare_block_pairs, min_cosine=min_cosine)
    matches_df = _build_block_pairs(distinct.rows, tables, block_size).mapInArrow(
        compare, "vertex bigint, root bigint, n_links bigint"
    )
    links_df = snapshot(matches_df, "links").rows

    degrees_df = links_df.groupBy("vertex").agg(F.sum("n_links").alias("n_links"))
    edges_df = links_df.select(col("vertex").alias("a"), col("root").alias("b"))
    groups_df = with_group_representatives(distinct.rows, edges_df).join(
        degrees_df, "vertex", "left"
    )
    n_links = (null_to_zero("n_links") + col("n_rows") - 1).alias("n_links")
    group_lookup = LookupTable(
        groups_df.select("digest", "leader", "n_rows", n_links),
        ["digest"],
        uses="n_rows",
    )
    valid_df = group_lookup.attach(
        df.filter(_is_valid_vector()).select("vec_id", "digest"), spread_by="vec_id"
    )
    invalid_df = df.filter(~_is_valid_vector()).select("vec_id")
    combined_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    component_id = coalesce("leader", "vec_id")
    return combined_df.select(
        "vec_id",
        null_to_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _is_valid_vector() -> Column:
    # Spark sorts NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _build_block_pairs(
    distinct_df: DataFrame, tables: HyperplaneTables, block_size: int
) -> DataFrame:
    """Build one row per block pair in each bucket, shuffling no vectors to singleton buckets."""
    n_dims = size("vector").alias("n_dims")
    codes = tables.codes(col("vector")).alias("codes")
    codes_df = snapshot(
        distinct_df.select("vertex", "label", n_dims, codes), "codes"
    ).rows
    entries_df = codes_df.select("*", posexplode("codes").alias("table", "code")).drop(
        "codes"
    )
    collisions_df = entries_df.groupBy(_BUCKET_KEYS).count().filter("count > 1")
    n_blocks = ceil(col("count") / block_size)
    bucket_lookup = LookupTable(
        collisions_df.withColumn("n_blocks", n_blocks), _BUCKET_KEYS, uses="count"
    )
    members_df = (
        bucket_lookup.attach(entries_df, "vertex", "inner")
        .join(codes_df.select("vertex", "codes"), "vertex")
        .join(distinct_df.select("vertex", "vector", "n_rows"), "vertex")
        .withColumn("block", pmod(xxhash64("vertex"), "n_blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumn("blocks", sort_array(array("block", "partner")))
    )
    side = signum(col("block") - col("partner")).cast("tinyint").alias("side")
    earlier_codes = F.slice("codes", 1, col("table")).alias("earlier_codes")
    member = struct("vertex", "n_rows", side, "vector", earlier_codes)
    # Comparisons dominate the cost, so Spark must not coalesce these partitions by input size.
    repartitioned_df = members_df.repartition(
        get_shuffle_parallelism(distinct_df.sparkSession), *_BUCKET_KEYS, "blocks"
    )
    tiles_df = repartitioned_df.groupBy(*_BUCKET_KEYS, "blocks").agg(
        collect_list(member).alias("tile")
    )
    return tiles_df.select("tile")


def _compare_block_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched vertex's union-find root and number of linked rows within each batch."""
    for batch in batches:
        members = batch["tile"].flatten()
        vertices, nodes = np.unique(
            members.field("vertex").to_numpy(), return_inverse=True
        )
        n_rows = members.field("n_rows").to_numpy()
        union_find = UnionFind(len(vertices))
        n_links = np.zeros(len(vertices), np.int64)
        for start, end in pairwise(
            [0, *np.cumsum(batch["tile"].value_lengths().to_numpy())]
        ):
            src, dst = start + _find_new_edges(members[start:end], min_cosine)
            np.add.at(n_links, nodes[src], n_rows[dst])
            np.add.at(n_links, nodes[dst], n_rows[src])
            union_find.link(nodes[src], nodes[dst])
        roots = vertices.copy()
        child_nodes, root_nodes = union_find.edges()
        roots[child_nodes] = vertices[root_nodes]
        result = pa.record_batch(
            [vertices, roots, n_links], names=["vertex", "root", "n_links"]
        )
        yield result.filter(pa.array(n_links > 0))


def _find_new_edges(tile: pa.StructArray, min_cosine: float) -> np.ndarray:
    """Return indices of similar pairs in a tile, skipping pairs that collided in earlier tables."""

    def to_matrix(name: str) -> np.ndarray:
        return tile.field(name).flatten().to_numpy().reshape(len(tile), -1)

    sides = tile.field("side").to_numpy()
    vectors = _rescale_vectors(to_matrix("vector"))
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    rows, columns = np.nonzero(is_similar if sides.any() else np.triu(is_similar, 1))
    pairs = np.stack([left[rows], right[columns]])
    for codes in to_matrix("earlier_codes").T:
        if not pairs.size:
            break
        pairs = pairs[:, codes[pairs[0]] != codes[pairs[1]]]
    return pairs


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) to avoid overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
