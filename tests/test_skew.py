"""Test that sliced windows and salted joins match native Spark while distributing hot keys."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lead,
    spark_partition_id,
    when,
)

from revloom.operators.chunks import group_by_year
from revloom.operators.ranking import rank_all, top_k
from revloom.skew import windows
from revloom.skew.joins import HotKeys, blocked_join
from revloom.skew.ranges import explode_range
from revloom.sources.scratch import snapshot
from tests.support import to_row_multiset, rows, setting

N_ROWS = 9_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: a third of rows have key 0 and a fifth of the rest have a null key.

    Some values are also null.
    """
    return spark.range(N_ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 500 END AS key",
        "concat('t', pmod(hash(id), 40)) AS coarse",
        "id",
        "nullif(pmod(hash(id, 1), 1000), id % 1000) AS value",
    )


@pytest.fixture
def plain_shuffle_joins(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        yield


def get_largest_share(df, *group_cols):
    sizes = [size for *_, size in rows(df.groupBy(*group_cols).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], ["key", "coarse"], []])
def test_sliced_window_matches_native_window(skewed, tiny_slices, keys):
    skewed = skewed.withColumn("value", when(col("id") % 4 > 0, col("value")))
    order_cols = [name for name in ("coarse", "id") if name not in keys]
    sample_df = skewed.filter("coarse IN ('t1', 't2')") if "coarse" in keys else skewed
    sliced = windows.SlicedWindow(sample_df, keys, order_cols).with_columns(
        skewed,
        place=windows.row_number(),
        before=windows.lag("value"),
        after=windows.lead("value"),
        total=windows.running_sum("id"),
        peak=windows.running_max("value"),
    )
    window_spec = Window.partitionBy(*keys).orderBy(*order_cols)
    native_exprs = [
        F.row_number(),
        lag("value"),
        lead("value"),
        F.sum("id"),
        F.max("value"),
    ]
    assert to_row_multiset(sliced) == to_row_multiset(
        skewed.select("*", *(expr.over(window_spec) for expr in native_exprs))
    )


def test_only_hot_key_is_split_into_small_slices(skewed, tiny_slices):
    non_null_df = skewed.dropna(subset="key")
    window = windows.SlicedWindow(non_null_df, ["key"], ["id"])
    sliced = window.sliced(non_null_df)
    assert rows(sliced.dropna(subset=windows.SLICE).select("key").distinct()) == [(0,)]
    assert get_largest_share(sliced, "key", windows.SLICE) < 0.06
    assert not window.crowded


def numbered_once(some_rows, window):
    return window.with_columns(some_rows.distinct(), place=windows.row_number())


def test_splitting_hot_and_non_skewed_keys_preserves_results(skewed, tiny_slices):
    duplicated = skewed.union(skewed)
    actual = windows.SlicedWindow(duplicated, ["key"], ["id"]).apply(
        duplicated, numbered_once
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert to_row_multiset(actual) == to_row_multiset(skewed.select("*", row_number))
    counts = HotKeys(skewed, ["key"]).apply(
        skewed, lambda df: df.groupBy("key").count()
    )
    assert to_row_multiset(counts) == to_row_multiset(skewed.groupBy("key").count())


def test_task_retries_do_not_change_results(skewed, tiny_slices):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")

    flaky = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    flaky_snapshot = snapshot(flaky, "flaky")
    assert flaky_snapshot.n_rows == N_ROWS and to_row_multiset(
        flaky_snapshot.rows
    ) == to_row_multiset(skewed)
    window = windows.SlicedWindow(flaky, ["key"], ["id"])
    assert to_row_multiset(window.apply(flaky, numbered_once)) == to_row_multiset(
        window.apply(skewed, numbered_once)
    )


def test_chunking_is_exact_with_heavily_duplicated_row(spark, tiny_slices):
    revisions = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 1500, id) AS rid",
        "'a' AS contributor",
        "timestamp_seconds(0) AS ts",
    )
    assert windows.SlicedWindow(revisions, ["contributor"], ["rid"]).crowded
    chunks = [
        entries
        for _, _, entries in sorted(rows(group_by_year(revisions, chunk_size=70)))
    ]
    assert {len(chunk) for chunk in chunks[:-1]} == {70}
    assert [entry for chunk in chunks for entry in chunk] == sorted(rows(revisions))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, tiny_slices, how):
    lookup = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS found")
    salted = HotKeys(skewed, ["key"]).join(skewed, lookup, how)
    assert to_row_multiset(salted) == to_row_multiset(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, tiny_slices, plain_shuffle_joins
):
    lookup = spark.range(500).selectExpr("id AS key")
    partition_id = spark_partition_id()
    assert get_largest_share(skewed.join(lookup, "key"), partition_id) > 0.33
    assert (
        get_largest_share(HotKeys(skewed, ["key"]).join(skewed, lookup), partition_id)
        < 0.15
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        HotKeys(skewed, ["key"]).join(skewed, skewed, "full")


def test_blocked_join_emits_each_pair_once_and_limits_skew(skewed, plain_shuffle_joins):
    with_key_counts = skewed.withColumn(
        "size", count("*").over(Window.partitionBy("key"))
    )
    left = with_key_counts.select("key", "size", "id")
    right = with_key_counts.filter("id < 100").select(
        "key", "size", col("id").alias("other")
    )
    pairs = blocked_join(left, right, "key", "size")
    assert to_row_multiset(pairs) == to_row_multiset(
        left.join(right.drop("size"), "key")
    )
    assert get_largest_share(pairs, spark_partition_id()) < 0.3


def test_duplicate_rows_get_consecutive_ranks(spark):
    scored = spark.range(2_000).selectExpr(
        "if(id % 2 = 0, 1000, id) AS score", "'x' AS name"
    )
    ranked = sorted(rows(rank_all(scored, "score", ["name"])))
    assert ranked == [
        (i, *row) for i, row in enumerate(sorted(rows(scored), reverse=True), 1)
    ]


@pytest.mark.parametrize("k", [0, 2, 1_500])
def test_top_k_is_prefix_of_full_ranking(skewed, tiny_slices, k):
    top = top_k(skewed.filter("key = 0"), k, "id", [], ["key"])
    expected = list(enumerate(range(N_ROWS - 3, -1, -3), 1))[:k]
    assert sorted(rows(top.select("place", "id"))) == expected


def test_large_range_is_exploded_across_partitions(spark):
    ranges = spark.createDataFrame(
        [(5, 5), (1, 1_000_000)], "first bigint, last bigint"
    )
    exploded = explode_range(ranges, "n", col("first"), col("last"))
    totals = exploded.groupBy("first").agg(count_distinct("n"), F.sum("n"))
    assert sorted(rows(totals)) == [(1, 1_000_000, 500_000_500_000), (5, 1, 5)]
    assert get_largest_share(exploded, spark_partition_id()) < 0.5
