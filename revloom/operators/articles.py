"""Operators on nested articles.

Each row is one article: rows with the same id or title are never merged. Per-article values are
computed from the row's revision array, without a shuffle.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from revloom.functions import revision_lists as lists
from revloom.functions.expressions import or_empty, null_to_zero
from revloom.functions.instants import utc_month
from revloom.functions.rendering import format_article
from revloom.operators.chunks import LISTED_ORDER
from revloom.operators.filters import with_year
from revloom.operators.ranking import rank_all, top_k
from revloom.skew.windows import SLICE, SlicedWindow

DUMP_KEYS = ("dump_no",)
_TIE_BREAK_COLUMNS = ("title", "aid", "dump_no")


def drop_empty_articles(articles: DataFrame) -> DataFrame:
    """Drop articles that have no revisions."""
    return articles.filter(lists.has_revisions())


def flatten_revisions(articles: DataFrame, zone: str = "UTC") -> DataFrame:
    """Explode to one row per revision: article columns, ``pos``, revision fields and ``year``."""
    article_cols = [name for name in articles.columns if name != "revisions"]
    exploded = articles.select(
        *article_cols, posexplode("revisions").alias("pos", "entry")
    )
    flattened = exploded.select(*article_cols, "pos", "entry.*")
    return with_year(flattened.withColumn("contributor", or_empty("contributor")), zone)


def revisions_by_contributor(articles: DataFrame) -> DataFrame:
    """Return one row per revision: ``dump_no``, ``contributor`` and the ``revision`` struct."""
    return articles.select("dump_no", inline(lists.contributor_revision_pairs()))


def nest_revisions(revisions: DataFrame) -> DataFrame:
    """Rebuild articles from flat revisions, preserving listed order and taking the maximum title.

    A long history is sorted in slices across tasks, and the slices are then concatenated. Each
    article is a single row, so it must fit in one task, just as when it is read from XML.
    Use ``chunks.nest_in_chunks`` to avoid that limit.
    """
    page_keys = ["dump_no", "aid"]
    max_title = F.max("title").alias("title")

    def collect_revisions(df: DataFrame, window: SlicedWindow) -> DataFrame:
        sorted_entries = sort_array(collect_list(struct(*LISTED_ORDER)))
        slices = (
            window.sliced(df)
            .groupBy(*page_keys, SLICE)
            .agg(max_title, sorted_entries.alias("listed"))
        )
        concatenated = flatten(
            sort_array(collect_list(struct(SLICE, "listed")))["listed"]
        )
        return slices.groupBy(page_keys).agg(max_title, concatenated.alias("listed"))

    projected = revisions.select(*page_keys, "title", *LISTED_ORDER)
    pages = SlicedWindow(projected, page_keys, LISTED_ORDER).apply(
        projected, collect_revisions
    )
    return pages.select(
        *page_keys, "title", lists.select_entry_fields("listed").alias("revisions")
    )


def build_article_profiles(articles: DataFrame) -> DataFrame:
    """Return each article's counts, with its contributors and revision years in listed order."""
    return drop_empty_articles(articles).select(
        "dump_no",
        "aid",
        "title",
        lists.revision_count().alias("n_revisions"),
        lists.distinct_contributor_count().alias("n_contributors"),
        lists.contributors().alias("contributors"),
        lists.revision_years().alias("years"),
    )


def compute_article_ownership(articles: DataFrame) -> DataFrame:
    """Return each article's first listed, last listed and most frequent contributor."""
    first_revision = col("revisions")[0]
    last_revision = element_at("revisions", -1)
    return (
        drop_empty_articles(articles)
        .withColumn("main", lists.main_contributor())
        .select(
            "dump_no",
            "aid",
            or_empty(first_revision["contributor"]).alias("creator"),
            first_revision["ts"].alias("created_ts"),
            or_empty(last_revision["contributor"]).alias("last_contributor"),
            last_revision["ts"].alias("last_ts"),
            col("main.contributor").alias("main_contributor"),
            (col("main.n_revisions") / lists.revision_count()).alias("main_share"),
        )
    )


def compute_totals(articles: DataFrame, by: Sequence[str] = DUMP_KEYS) -> DataFrame:
    """Count revisions, articles and contributors per group in a single pass.

    ``n_article_contributors`` counts a contributor once per article edited, while
    ``n_contributors`` counts distinct contributors across the group.
    """
    article_contributors = articles.withColumn("n", lists.revision_count()).select(
        *by,
        "n",
        posexplode_outer(array_distinct(lists.contributors())).alias("nth", "name"),
    )
    is_first_contributor = col("nth") == 0
    return article_contributors.groupBy(*by).agg(
        null_to_zero(F.sum(when(is_first_contributor, col("n")))).alias("n_revisions"),
        count_if(is_first_contributor).alias("n_articles"),
        count("name").alias("n_article_contributors"),
        count_distinct("name").alias("n_contributors"),
    )


def count_by_creation_year(
    articles: DataFrame, by: Sequence[str] = DUMP_KEYS, zone: str = "UTC"
) -> DataFrame:
    """Count articles per creation year, both by first listed revision and by earliest revision."""
    creation_timestamps = array(lists.created_at(), array_min("revisions.ts"))
    created = drop_empty_articles(articles).select(
        *by, posexplode(creation_timestamps).alias("reading", "ts")
    )
    return (
        with_year(created, zone)
        .groupBy(*by, "year")
        .agg(
            count_if(col("reading") == 0).alias("n_first_listed"),
            count_if(col("reading") == 1).alias("n_earliest"),
        )
    )


def filter_active_articles(
    articles: DataFrame, min_revisions: int = 100, min_contributors: int = 10
) -> DataFrame:
    """Keep non-empty articles that meet both ``min_revisions`` and ``min_contributors``."""
    return drop_empty_articles(articles).filter(
        lists.is_active(min_revisions, min_contributors)
    )


def count_active_articles(
    articles: DataFrame,
    min_revisions: Sequence[int] = (100,),
    min_contributors: Sequence[int] = (10,),
    by: Sequence[str] = DUMP_KEYS,
) -> DataFrame:
    """Count active articles for every combination of thresholds in a single pass."""
    article_counts = articles.select(
        *by,
        lists.revision_count().alias("n_revisions"),
        lists.distinct_contributor_count().alias("n_contributors"),
    )
    threshold_aggs = [
        struct(
            lit(revision_threshold).alias("min_revisions"),
            lit(contributor_threshold).alias("min_contributors"),
            count_if(
                (col("n_revisions") >= max(revision_threshold, 1))
                & (col("n_contributors") >= contributor_threshold)
            ).alias("n_articles"),
        )
        for revision_threshold, contributor_threshold in product(
            min_revisions, min_contributors
        )
    ]
    return (
        article_counts.groupBy(*by)
        .agg(array(*threshold_aggs).alias("grid"))
        .select(*by, inline("grid"))
    )


def rank_articles(articles: DataFrame) -> DataFrame:
    """Rank articles by revision count, breaking ties by title, then id, then dump."""
    return rank_all(
        _count_article_revisions(articles), "n_revisions", _TIE_BREAK_COLUMNS
    )


def top_articles(articles: DataFrame, k: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most revised articles per group, ordered as in ``rank_articles``."""
    return top_k(
        _count_article_revisions(articles), k, "n_revisions", _TIE_BREAK_COLUMNS, by
    )


def top_articles_per_year(
    articles: DataFrame, k: int = 3, zone: str = "UTC"
) -> DataFrame:
    """Return the ``k`` most revised articles per year."""
    revisions_in_year = size("years") - size(array_remove("years", col("year")))
    yearly_counts = (
        articles.withColumn("years", lists.revision_years(zone=zone))
        .withColumn("year", explode(array_distinct("years")))
        .select(
            "year",
            "dump_no",
            "aid",
            "title",
            revisions_in_year.cast("bigint").alias("n_revisions"),
        )
    )
    return top_k(yearly_counts, k, "n_revisions", _TIE_BREAK_COLUMNS, ["year"])


def compute_monthly_growth(articles: DataFrame) -> DataFrame:
    """Count new articles and revisions per dump and month, with running totals."""
    monthly_counts = (
        articles.select("dump_no", posexplode("revisions.ts").alias("pos", "ts"))
        .groupBy("dump_no", utc_month("ts").alias("month"))
        .agg(
            count_if(col("pos") == 0).alias("n_created"),
            count("*").alias("n_revisions"),
        )
    )
    cumulative_window = Window.partitionBy("dump_no").orderBy("month")
    return monthly_counts.withColumns(
        {
            "total_articles": F.sum("n_created").over(cumulative_window),
            "total_revisions": F.sum("n_revisions").over(cumulative_window),
        }
    )


def render_articles(articles: DataFrame) -> DataFrame:
    """Render each non-empty article as plain text in the ``rendered`` column."""
    return drop_empty_articles(articles).select(
        "dump_no", "aid", format_article().alias("rendered")
    )


def preview_articles(articles: DataFrame, order_by: str = "aid") -> DataFrame:
    """Render each dump's first non-empty article, ordered by the ``order_by`` column."""
    first_article = min_by(struct("aid", "title", "revisions"), order_by).alias("first")
    first_per_dump = drop_empty_articles(articles).groupBy("dump_no").agg(first_article)
    return render_articles(first_per_dump.select("dump_no", "first.*"))


def _count_article_revisions(articles: DataFrame) -> DataFrame:
    return drop_empty_articles(articles).select(
        "dump_no", "aid", "title", lists.revision_count().alias("n_revisions")
    )
