"""Yearly activity aggregations over flat revisions, with partial aggregation before any shuffle.

Years are calendar years in ``zone``, regardless of the session time zone.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_get,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
)

from revloom.functions.expressions import floor_div, or_empty, null_to_zero
from revloom.functions.instants import month_bitmask, revision_year, utc_date
from revloom.operators.filters import filter_by_key, with_year
from revloom.operators.measures import Measure, aggregate
from revloom.skew.windows import SlicedWindow, row_number
from revloom.sources.scratch import snapshot


def compute_year_totals(
    revisions: DataFrame, by: Sequence[str] = (), zone: str = "UTC"
) -> DataFrame:
    """Count revisions and distinct contributors per group and year, omitting empty years."""
    return (
        with_year(revisions, zone)
        .groupBy(*by, "year")
        .agg(*_build_activity_aggregates())
    )


def compute_totals_for_year(
    revisions: DataFrame, year: int, zone: str = "UTC"
) -> DataFrame:
    """Return the single ``compute_year_totals`` row for one year, with zeros if it has no data."""
    year_revisions = filter_by_key(revisions, year=year, zone=zone)
    return year_revisions.agg(lit(year).alias("year"), *_build_activity_aggregates())


def count_revisions_per_local_year(
    revisions: DataFrame, zones: Sequence[str] = ("UTC",)
) -> DataFrame:
    """Count revisions per local calendar year for each time zone, in a single pass."""
    zone_years = [
        struct(lit(zone).alias("zone"), revision_year("ts", zone).alias("year"))
        for zone in dict.fromkeys(zones)
    ]
    exploded = revisions.select(inline(array(*zone_years)))
    return exploded.groupBy("zone", "year").agg(count("*").alias("n_revisions"))


def count_revisions_per_contributor_year(
    revisions: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Count revisions per contributor and year."""
    yearly = with_year(revisions, zone).groupBy("year", "contributor")
    return yearly.agg(count("*").alias("n_revisions"))


def count_contributor_revisions_in_year(
    revisions: DataFrame,
    contributor: str,
    year: int,
    by: Sequence[str] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Count one contributor's revisions in one year per group, omitting groups with none."""
    filtered = filter_by_key(revisions, contributor=contributor, year=year, zone=zone)
    contributor_col = or_empty("contributor").alias("contributor")
    return filtered.groupBy(*by, contributor_col).agg(count("*").alias("n_revisions"))


def build_count_maps(counts: DataFrame, max_entries: int = 100_000) -> DataFrame:
    """Collect ``count_revisions_per_contributor_year`` output into a ``counts`` map per year.

    Maps are keyed by contributor. A year with more than ``max_entries`` contributors is split into
    multiple rows in name order, numbered from 0 by ``chunk_no``.
    """
    materialized = snapshot(counts, "year-counts")
    window = SlicedWindow(
        materialized.rows, ["year"], ["contributor"], materialized.n_rows
    )
    entries = sort_array(collect_list(struct("contributor", "n_revisions")))
    return (
        window.with_columns(materialized.rows, nth=row_number())
        .groupBy("year", floor_div(col("nth") - 1, max_entries).alias("chunk_no"))
        .agg(map_from_entries(entries).alias("counts"))
    )


def explode_map_keys(count_maps: DataFrame) -> DataFrame:
    """Explode each year's map into one row per contributor."""
    return count_maps.select("year", explode(map_keys("counts")).alias("contributor"))


def explode_map_entries(count_maps: DataFrame) -> DataFrame:
    """Explode each year's map into one row per entry; the inverse of ``build_count_maps``."""
    return count_maps.select(
        "year", explode("counts").alias("contributor", "n_revisions")
    )


def aggregate_by_year(
    revisions: DataFrame, zone: str = "UTC", **measures: Measure | Column
) -> DataFrame:
    """Return one row per year, with a column for each given measure or aggregate expression."""
    yearly = with_year(revisions, zone)
    results = [
        (aggregate(measure) if isinstance(measure, Column) else measure)
        .compute(yearly, ["year"])
        .select("year", col("value").alias(name))
        for name, measure in measures.items()
    ]
    if not results:
        raise ValueError("name at least one measure")
    agg_exprs = [any_value(name, ignoreNulls=True).alias(name) for name in measures]
    return _union_by_name(results).groupBy("year").agg(*agg_exprs)


def rollup_activity(revisions: DataFrame) -> DataFrame:
    """Count revisions, articles and contributors per dump and month, with exact subtotals.

    Subtotals are computed per dump and year, per dump and overall. Rolled-up columns are null.
    """
    group_cols = ["dump_no", "year", "month"]
    dated = with_year(revisions).withColumn("month", F.month(utc_date("ts")))

    def rollup_distinct_counts(column: str, alias: str) -> list[DataFrame]:
        # Encode months as a bitmask so that only one row per value and year is shuffled.
        month = col("month")
        yearly = dated.groupBy("dump_no", "year", column).agg(
            month_bitmask(month).alias("months")
        )
        all_months = yearly.withColumn("month", explode(sequence(lit(1), lit(12))))
        monthly = all_months.filter(bit_get("months", month) == 1)
        return [
            monthly.groupBy(group_cols).agg(count("*").alias(alias)),
            yearly.rollup("dump_no", "year").agg(count_distinct(column).alias(alias)),
        ]

    count_dfs = [
        dated.groupBy(group_cols)
        .count()
        .rollup(group_cols)
        .agg(F.sum("count").alias("n_revisions")),
        *rollup_distinct_counts("aid", "n_articles"),
        *rollup_distinct_counts("contributor", "n_contributors"),
        # Spark's rollup omits the grand total row when the input is empty.
        dated.limit(0).agg(count("*").alias("n_revisions")),
    ]
    count_cols = ["n_revisions", "n_articles", "n_contributors"]
    return (
        _union_by_name(count_dfs)
        .groupBy(group_cols)
        .agg(*(null_to_zero(F.sum(c)).alias(c) for c in count_cols))
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_activity_aggregates() -> list[Column]:
    return [
        count("*").alias("n_revisions"),
        count_distinct("contributor").alias("n_contributors"),
    ]
