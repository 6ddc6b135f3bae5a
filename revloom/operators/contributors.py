"""Contributor metrics: rankings, profiles, contributor kinds and edit concentration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    when,
)

from revloom.functions.expressions import floor_div
from revloom.functions.fields import is_ip_address
from revloom.functions.instants import utc_date
from revloom.operators.filters import filter_attributed
from revloom.operators.ranking import rank_all, top_k
from revloom.operators.years import count_revisions_per_contributor_year


def count_contributor_revisions(
    revisions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count revisions per contributor within each group."""
    return revisions.groupBy(*by, "contributor").agg(count("*").alias("n_revisions"))


def rank_contributors(revisions: DataFrame) -> DataFrame:
    """Rank contributors by revision count, breaking ties by name in ascending order."""
    ranked = rank_all(
        count_contributor_revisions(revisions), "n_revisions", ["contributor"]
    )
    return ranked.select("contributor", "place", "n_revisions")


def top_contributors(
    revisions: DataFrame, k: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` contributors per group, ordered as in ``rank_contributors``."""
    return top_k(
        count_contributor_revisions(revisions, by),
        k,
        "n_revisions",
        ["contributor"],
        by,
    )


def top_contributors_per_year(revisions: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` contributors per year, with their ``share`` of that year's revisions."""
    counts = count_revisions_per_contributor_year(revisions)
    totals = counts.groupBy("year").agg(F.sum("n_revisions").alias("total"))
    top_per_year = top_k(counts, k, "n_revisions", ["contributor"], ["year"]).join(
        totals, "year"
    )
    return top_per_year.withColumn("share", col("n_revisions") / col("total")).drop(
        "total"
    )


def build_contributor_profiles(revisions: DataFrame) -> DataFrame:
    """Return each contributor's activity counts, first and last edit times, and top article."""
    most_edited_article = F.min(struct((-col("count")).alias("negated"), "aid"))
    article_stats = (
        revisions.groupBy("contributor", "aid")
        .count()
        .groupBy("contributor")
        .agg(
            F.sum("count").alias("n_revisions"),
            count("*").alias("n_articles"),
            most_edited_article.alias("favourite"),
        )
    )
    dump_stats = revisions.groupBy("contributor").agg(
        count_distinct("dump_no").alias("n_dumps")
    )
    time_stats = revisions.groupBy("contributor").agg(
        count_distinct(utc_date("ts")).alias("n_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    top_article_cols = {
        "top_aid": col("favourite.aid"),
        "top_revisions": -col("favourite.negated"),
    }
    # Three aggregations over few columns shuffle less than one with three distinct counts. Their
    # results are co-partitioned, so the joins need no further shuffle.
    profiles = article_stats.join(dump_stats, "contributor").join(
        time_stats, "contributor"
    )
    return profiles.withColumns(top_article_cols).drop("favourite")


def contributor_kinds_per_year(revisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate yearly activity by contributor kind: hidden, anonymous, bot or registered.

    Bots are the accounts flagged ``is_bot`` in ``labels``, which must have one row per contributor.
    """
    kind = (
        when(col("contributor") == "", "hidden")
        .when(is_ip_address("contributor"), "anonymous")
        .when(col("is_bot"), "bot")
        .otherwise("registered")
    )
    bots = labels.filter("is_bot").select("contributor", "is_bot")
    counts_by_kind = (
        count_revisions_per_contributor_year(revisions)
        .join(bots, "contributor", "left")
        .groupBy("year", kind.alias("kind"))
        .agg(
            F.sum("n_revisions").alias("n_revisions"),
            count("*").alias("n_contributors"),
        )
    )
    yearly_total = F.sum("n_revisions").over(Window.partitionBy("year"))
    return counts_by_kind.withColumn("share", col("n_revisions") / yearly_total)


def compute_edit_concentration(revisions: DataFrame) -> DataFrame:
    """Measure how concentrated each year's attributed revisions are among contributors.

    Returns the Gini coefficient, the share of the top 1%, the fewest contributors who account for
    half of the revisions, and the median. All are exact, but use a histogram of revision counts
    instead of sorting the contributors: T revisions produce at most sqrt(2T) bins.
    """
    histogram = (
        count_revisions_per_contributor_year(filter_attributed(revisions))
        .groupBy("year", col("n_revisions").alias("each"))
        .agg(count("*").alias("people"))
    )
    bin_value = col("each")
    frequency = col("people")
    year_window = Window.partitionBy("year")
    cumulative_window = year_window.orderBy(bin_value.desc())
    histogram = histogram.withColumns(
        {
            "n": F.sum(frequency).over(year_window),
            "total": F.sum(frequency * bin_value).over(year_window),
            "people_above": F.sum(frequency).over(cumulative_window) - frequency,
            "revisions_above": F.sum(frequency * bin_value).over(cumulative_window)
            - frequency * bin_value,
        }
    )
    n = col("n")
    total = col("total")
    n_above = col("people_above")

    def clamp_to_frequency(n_needed: Column) -> Column:
        return greatest(lit(0), least(frequency, n_needed))

    def get_count_at_rank(rank: Column) -> Column:
        return F.max(when(rank.between(n_above + 1, n_above + frequency), bin_value))

    # Every count is added once per smaller count and subtracted once per larger one.
    pairwise_diff_sum = F.sum(
        (frequency * bin_value).cast("decimal(19, 0)") * (n - frequency - 2 * n_above)
    )
    top_percentile_revisions = F.sum(
        bin_value * clamp_to_frequency(floor_div(n + 99, 100) - n_above)
    )
    remaining_to_half = floor_div(total + 1, 2) - col("revisions_above")
    n_for_half = F.sum(
        clamp_to_frequency(
            call_function("div", remaining_to_half + bin_value - 1, bin_value)
        )
    )
    median = (
        get_count_at_rank(floor_div(n + 1, 2)) + get_count_at_rank(floor_div(n + 2, 2))
    ) / 2
    return histogram.groupBy("year").agg(
        F.max(n).alias("n_contributors"),
        (pairwise_diff_sum.cast("double") / F.max(n) / F.max(total)).alias("gini"),
        (top_percentile_revisions / F.max(total)).alias("top_share"),
        n_for_half.alias("n_for_half"),
        median.alias("median_revisions"),
    )
