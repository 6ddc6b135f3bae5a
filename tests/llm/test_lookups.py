"""Tests for the union-find and lookup table helpers shared by the corpus operators."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from revloom.llm.groups import UnionFind
from revloom.llm.lookups import MAX_BROADCAST_BYTES_KEY, LookupTable
from tests.llm.corpus import compute_component_ids
from tests.support import to_row_multiset, get_physical_plan, rows, setting


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find_maps_each_node_to_component_minimum(edges):
    union_find = UnionFind(30)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 3):
        union_find.link(*batch.T)
    roots = compute_component_ids(range(30), edges)
    assert dict(zip(*union_find.edges())) == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.mark.parametrize(
    ("most_bytes", "is_shuffled"), [("100000", False), ("100", True)]
)
def test_lookup_broadcasts_when_small_and_salts_hot_keys_otherwise(
    spark, most_bytes, is_shuffled
):
    skewed_df = spark.range(0, 9_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )
    stats_df = skewed_df.groupBy("key").agg(
        count("*").alias("uses"), F.max("id").alias("last")
    )
    with (
        setting(spark, MAX_BROADCAST_BYTES_KEY, most_bytes),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        joined_df = LookupTable(stats_df, ["key"], "uses").attach(
            skewed_df, spread_by="id"
        )
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == is_shuffled
        assert (
            max(
                size
                for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
            )
            < 1_200
        )
        assert to_row_multiset(joined_df) == to_row_multiset(
            skewed_df.join(stats_df.drop("uses"), "key")
        )
