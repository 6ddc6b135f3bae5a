"""Contributor retention and churn metrics. Hidden contributors are excluded.

Revisions are first reduced to each contributor's distinct active years, months or days. This bounds
the rows per contributor, so high-volume bots do not skew the later stages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    try_element_at,
    when,
)

from revloom.functions.expressions import null_to_zero
from revloom.functions.instants import revision_year, utc_date, utc_month
from revloom.operators.filters import filter_attributed


def compute_cohort_retention(revisions: DataFrame) -> DataFrame:
    """Compute yearly retention for contributor cohorts, defined by first active year."""
    cohorts = (
        _get_active_periods(revisions, revision_year("ts").alias("year"))
        .withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("contributor"))
        )
        .groupBy("cohort_year", "year")
        .agg(count("*").alias("n_active"))
    )
    # All members are active in the cohort's first year, so the maximum is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", col("n_active") / col("cohort_size")
    )


def compute_monthly_turnover(revisions: DataFrame) -> DataFrame:
    """Count new, continuing, returning and lapsed contributors per month, including empty months."""
    month = col("month")
    previous_month = col("previous")
    active_months = _get_active_periods(
        revisions, utc_month("ts").alias("month")
    ).withColumn(
        "previous", lag(month).over(Window.partitionBy("contributor").orderBy(month))
    )
    monthly_counts = active_months.groupBy(month).agg(
        struct(
            count("*").alias("active"),
            count_if(previous_month.isNull()).alias("new"),
            count_if(previous_month == add_months(month, -1)).alias("continuing"),
        ).alias("counts")
    )
    # One entry per month is small enough for a lookup map. Months with no activity have no entry.
    month_lookup = monthly_counts.agg(
        map_from_entries(collect_list(struct(month, "counts"))).alias("by_month"),
        F.min(month).alias("first"),
        months_between(F.max(month), F.min(month)).cast("int").alias("span"),
    )
    month_spine = month_lookup.withColumn(
        "nth", explode(sequence(lit(0), "span"))
    ).withColumn("month", add_months("first", col("nth")))

    def get_count(metric: str, target_month: Column = month) -> Column:
        return null_to_zero(try_element_at("by_month", target_month)[metric])

    return month_spine.select(
        month,
        get_count("active").alias("n_active"),
        get_count("new").alias("n_new"),
        get_count("continuing").alias("n_continuing"),
        (get_count("active") - get_count("new") - get_count("continuing")).alias(
            "n_returning"
        ),
        (get_count("active", add_months(month, -1)) - get_count("continuing")).alias(
            "n_lapsed"
        ),
    )


def count_rolling_active_contributors(
    revisions: DataFrame, days: int = 30
) -> DataFrame:
    """Count exact distinct contributors for each active day and its trailing ``days``-day window.

    Each active day starts an interval that lasts until the contributor's next active day, capped at
    ``days`` days. A contributor's intervals never overlap, so a sum replaces the distinct count.
    """
    next_active_day = lead("day").over(Window.partitionBy("contributor").orderBy("day"))
    intervals = (
        _get_active_periods(revisions, utc_date("ts").alias("day"))
        .withColumn("length", least(datediff(next_active_day, "day"), lit(days)))
        .groupBy("day", "length")
        .count()
    )
    exploded = intervals.withColumn(
        "offset", explode(sequence(lit(0), col("length") - 1))
    )
    return (
        exploded.groupBy(date_add("day", "offset").alias("day"))
        .agg(
            F.sum(when(col("offset") == 0, col("count"))).alias("n_day"),
            F.sum("count").alias(f"n_{days}_days"),
        )
        .filter(col("n_day").isNotNull())
    )


def _get_active_periods(revisions: DataFrame, period: Column) -> DataFrame:
    return filter_attributed(revisions).select("contributor", period).distinct()
