"""Reports built directly from XML dump files. Each job parses its dumps once."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from revloom.functions import revision_lists as lists
from revloom.functions.expressions import null_to_zero
from revloom.functions.instants import in_year
from revloom.operators import articles as article_operators
from revloom.operators.articles import flatten_revisions
from revloom.operators.compare import common_contributors, tag_dump_sides
from revloom.operators.contributors import top_contributors
from revloom.operators.filters import filter_by_key
from revloom.sources.dumps import LENIENT, Dumps, Location, OnBadRecords, load_dumps


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for the history report. All years are calendar years in time zone ``zone``."""

    contributor: str
    contributor_year: int = 2013
    headcount_year: int = 2014
    shared_year: int = 2013
    min_revisions: int = 100
    min_contributors: int = 10
    k: int = 3
    zone: str = "UTC"


def build_history_report(
    spark: SparkSession,
    first_dump: Location,
    second_dump: Location,
    settings: ReportSettings,
    on_bad: OnBadRecords = LENIENT,
) -> DataFrame:
    """Load two dumps and run ``answer_questions`` on them."""
    return answer_questions(
        _load_dump_pair(spark, first_dump, second_dump, on_bad), settings
    )


def answer_questions(articles: DataFrame, settings: ReportSettings) -> DataFrame:
    """Compute report metrics for dumps 1 and 2 as rows of ``question``, ``item`` and ``value``.

    For the first dump:

    * Q1: total ``revisions`` and ``articles``.
    * Q2: contributor counts, summed ``per_article`` and ``distinct`` overall.
    * Q3: number of articles created per year, based on their first listed revision.
    * Q4: number of articles that meet both ``min_revisions`` and ``min_contributors``.
    * Q5, Q6: revision counts for the top k articles and the top k contributors.
    * Q7: number of revisions per year.
    * Q8: number of distinct contributors in ``headcount_year``.
    * Q9: number of revisions by ``contributor`` in ``contributor_year``, omitted if zero.

    Across both dumps:

    * Q10: number of common contributors.
    * Q11: number of contributors who edited both dumps in ``shared_year``.
    """
    first_dump = filter_by_key(articles, dump_no=1)
    top_articles = article_operators.top_articles(first_dump, settings.k)
    revisions = flatten_revisions(first_dump, settings.zone)
    sections = [
        _compute_article_metrics(first_dump, settings),
        _compute_contributor_metrics(
            tag_dump_sides(flatten_revisions(articles)), settings
        ),
        _compute_yearly_metrics(revisions),
        _to_report_rows("Q5", top_articles, "title", "n_revisions"),
        _to_report_rows(
            "Q6", top_contributors(revisions, settings.k), "contributor", "n_revisions"
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def build_year_report(
    spark: SparkSession,
    first_dump: Location,
    second_dump: Location,
    contributor: str,
    zone: str = "UTC",
    on_bad: OnBadRecords = LENIENT,
) -> DataFrame:
    """Compute metrics for every year present in either dump, using time zone ``zone``.

    ``n_created``, ``n_revisions``, ``n_contributors`` and ``n_by_chosen`` (revisions by
    ``contributor``) cover the first dump only. ``n_common`` counts contributors who edited both
    dumps in that year.
    """
    revisions = flatten_revisions(
        _load_dump_pair(spark, first_dump, second_dump, on_bad), zone
    )
    in_first = col("dump_no") == 1
    contributor_stats = revisions.groupBy("year", "contributor").agg(
        count_if(in_first & (col("pos") == 0)).alias("n_created"),
        count_if(in_first).alias("n_first"),
        bool_or(~in_first).alias("in_second"),
    )
    n_first = col("n_first")
    is_target = col("contributor") == contributor
    return contributor_stats.groupBy("year").agg(
        F.sum("n_created").alias("n_created"),
        F.sum(n_first).alias("n_revisions"),
        count_if(n_first > 0).alias("n_contributors"),
        F.sum(when(is_target, n_first).otherwise(0)).alias("n_by_chosen"),
        count_if((n_first > 0) & col("in_second")).alias("n_common"),
    )


def get_top_contributors_per_dump(
    spark: SparkSession, dumps: Dumps, k: int = 3, on_bad: OnBadRecords = LENIENT
) -> DataFrame:
    """Return the top ``k`` contributors by revision count in each dump."""
    articles = load_dumps(spark, dumps, on_bad).articles
    return top_contributors(flatten_revisions(articles), k, by=["dump_no"])


def compare_dumps(
    spark: SparkSession,
    first_dump: Location,
    second_dump: Location,
    year: int,
    on_bad: OnBadRecords = LENIENT,
    zone: str = "UTC",
) -> DataFrame:
    """Return the contributors common to two dumps, flagging those who edited both in ``year``."""
    articles = _load_dump_pair(spark, first_dump, second_dump, on_bad)
    return common_contributors(tag_dump_sides(flatten_revisions(articles)), year, zone)


def _load_dump_pair(
    spark: SparkSession,
    first_dump: Location,
    second_dump: Location,
    on_bad: OnBadRecords,
) -> DataFrame:
    return load_dumps(spark, {1: first_dump, 2: second_dump}, on_bad).articles


def _compute_article_metrics(
    articles: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Aggregate the article metrics in a single scan."""
    is_active = lists.is_active(settings.min_revisions, settings.min_contributors)
    return _aggregate_metrics(
        article_operators.drop_empty_articles(articles),
        ("Q1", "revisions", F.sum(lists.revision_count())),
        ("Q1", "articles", count("*")),
        ("Q2", "per_article", F.sum(lists.distinct_contributor_count())),
        ("Q4", "", count_if(is_active)),
    )


def _compute_contributor_metrics(
    tagged_revisions: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Aggregate the contributor metrics with one scan and one shuffle."""
    years = (settings.headcount_year, settings.contributor_year, settings.shared_year)
    in_headcount_year, in_contributor_year, in_shared_year = (
        in_year("ts", year, settings.zone) for year in years
    )
    in_first = col("is_left")
    contributor_stats = tagged_revisions.groupBy("contributor").agg(
        bool_or(in_first).alias("in_first"),
        bool_or(~in_first).alias("in_second"),
        bool_or(in_first & in_headcount_year).alias("in_headcount"),
        count_if(in_first & in_contributor_year).alias("n_that_year"),
        bool_or(in_first & in_shared_year).alias("in_first_then"),
        bool_or(~in_first & in_shared_year).alias("in_second_then"),
    )
    is_target = col("contributor") == settings.contributor
    return _aggregate_metrics(
        contributor_stats,
        ("Q2", "distinct", count_if("in_first")),
        ("Q8", "", count_if("in_headcount")),
        ("Q9", settings.contributor, F.sum(when(is_target, col("n_that_year")))),
        ("Q10", "", count_if(col("in_first") & col("in_second"))),
        ("Q11", "", count_if(col("in_first_then") & col("in_second_then"))),
    ).filter("question != 'Q9' OR value > 0")


def _compute_yearly_metrics(revisions: DataFrame) -> DataFrame:
    """Count created articles and revisions per year in a single scan."""
    yearly_counts = revisions.groupBy("year").agg(
        count_if(col("pos") == 0).alias("Q3"), count("*").alias("Q7")
    )
    metrics = yearly_counts.unpivot("year", ["Q3", "Q7"], "question", "value").filter(
        "value > 0"
    )
    return metrics.select("question", col("year").cast("string").alias("item"), "value")


def _aggregate_metrics(df: DataFrame, *metrics: tuple[str, str, Column]) -> DataFrame:
    metric_structs = [
        struct(
            lit(question).alias("question"),
            lit(item).alias("item"),
            null_to_zero(agg_expr).alias("value"),
        )
        for question, item, agg_expr in metrics
    ]
    return df.agg(array(*metric_structs).alias("answers")).select(inline("answers"))


def _to_report_rows(
    question: str, df: DataFrame, item_col: str, value_col: str
) -> DataFrame:
    return df.select(
        lit(question).alias("question"),
        col(item_col).cast("string").alias("item"),
        col(value_col).alias("value"),
    )
