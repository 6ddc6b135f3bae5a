"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from revloom.operators.filters import with_year
from revloom.operators.histories import compute_edit_gaps

# Distinct-count sketches use 2**14 buckets, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

# The frequent items sketch's count error is at most about this factor * rows / `max_items_tracked`.
_FREQUENT_ITEMS_ERROR = 3.5


def build_contributor_sketches(revisions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` (at most 16 KB) of the contributors per dump and year."""
    yearly = with_year(revisions).groupBy("dump_no", "year")
    return yearly.agg(
        hll_sketch_agg(_hash_contributor(), HLL_LG_CONFIG_K).alias("sketch")
    )


def rollup_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contributors per dump and year, per dump, per year and overall."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("n_contributors")
    groups = sketches.groupingSets(
        [["dump_no", "year"], ["dump_no"], ["year"]], "dump_no", "year"
    )
    return groups.agg(estimate).unionByName(
        sketches.agg(estimate), allowMissingColumns=True
    )


def estimate_common_contributors(tagged_revisions: DataFrame) -> DataFrame:
    """Estimate the union and intersection of both sides' contributors, per year and overall.

    Theta sketches intersect directly, avoiding inclusion-exclusion. The overall row has a null year.
    """

    def build_sketch(condition: Column) -> Column:
        return theta_sketch_agg(when(condition, _hash_contributor()), HLL_LG_CONFIG_K)

    is_left = col("is_left")
    yearly = (
        with_year(tagged_revisions)
        .groupBy("year")
        .agg(build_sketch(is_left).alias("left"), build_sketch(~is_left).alias("right"))
    )
    overall = yearly.agg(
        *(theta_union_agg(s, HLL_LG_CONFIG_K).alias(s) for s in ("left", "right"))
    )
    union_size = theta_sketch_estimate(theta_union("left", "right", HLL_LG_CONFIG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("left", "right"))
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        "year",
        union_size.alias("n_either"),
        least(intersection_size, union_size).alias("n_both"),
    )


def find_heavy_hitters(revisions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all contributors above ``min_share`` of total revisions, and none below half of it.

    Runs in a single pass with fixed memory. The count error is under a tenth of ``min_share``.
    """
    max_results = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(10 * _FREQUENT_ITEMS_ERROR / min_share))
    top_items = call_function(
        "approx_top_k", col("contributor"), max_results, max_items_tracked
    )
    return (
        revisions.agg(top_items.alias("frequent"), count("*").alias("total"))
        .select("total", inline("frequent").alias("contributor", "n_revisions"))
        .filter(col("n_revisions") >= 0.75 * min_share * col("total"))
        .drop("total")
    )


def estimate_edit_gap_quantiles(
    revisions: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate yearly percentiles of the time between an article's consecutive edits.

    The relative rank error within each year is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx(
        "gap_seconds", [p / 100 for p in percentiles], accuracy
    )
    percentile = lit(list(percentiles))[col("nth")]
    return (
        with_year(compute_edit_gaps(revisions))
        .groupBy("year")
        .agg(count("*").alias("n_gaps"), quantiles.alias("quantiles"))
        .select("*", posexplode("quantiles").alias("nth", "gap_seconds"))
        .select("year", percentile.alias("percent"), "n_gaps", "gap_seconds")
    )


def _hash_contributor() -> Column:
    """Hash names so that hidden contributors are counted, since sketches skip empty strings."""
    return xxhash64("contributor")
