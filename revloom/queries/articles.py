"""Queries on the stored table of nested articles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import articles
from revloom.plans import exports
from revloom.queries.common import create_output_folder
from revloom.queries.sql_parts import (
    RENDERED_ARTICLE,
    REVISION_ROWS,
    flat_sql,
    utc_sql,
    year_sql,
)
from revloom.sources.tables import read_articles, read_revisions

# Articles with at least one revision, each with a unique row number, counts and contributor list.
_ARTICLES = """(
    SELECT *, len(revisions) AS n_revisions, len(list_distinct(contributors)) AS n_contributors
    FROM (SELECT row_number() OVER () AS row_no, dump_no, aid, coalesce(title, '') AS title,
              revisions, [coalesce(r.contributor, '') FOR r IN revisions] AS contributors
          FROM articles WHERE len(revisions) > 0))"""
_ENTRIES = flat_sql(f"(SELECT row_no, dump_no, aid, title, revisions FROM {_ARTICLES})")
_RANKING_ORDER = "ORDER BY n_revisions DESC, title, aid, dump_no"


def flatten_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten articles to one row per revision, including its contributor and year."""
    return articles.flatten_revisions(read_articles(spark, data_dir))


FLATTEN_REVISIONS_SQL = f"SELECT * EXCLUDE (row_no) FROM {_ENTRIES}"


def nest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the flat revisions table into nested articles for use with per-article operators."""
    return articles.nest_revisions(read_revisions(spark, data_dir))


NEST_REVISIONS_SQL = f"""
SELECT dump_no, aid, max(title) AS title,
    list(struct_pack(rid, contributor, ts) ORDER BY pos, rid, ts, contributor) AS revisions
FROM {REVISION_ROWS} GROUP BY dump_no, aid"""


def export_articles_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all articles to plain text files and return the rendered text."""
    return exports.export_articles(
        read_articles(spark, data_dir), create_output_folder(spark, "export")
    )


EXPORT_ARTICLES_TEXT_SQL = (
    f"SELECT dump_no, aid, {RENDERED_ARTICLE} AS rendered FROM {_ARTICLES}"
)


def article_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's revision and contributor counts, contributors and revision years."""
    return articles.build_article_profiles(read_articles(spark, data_dir))


ARTICLE_PROFILES_SQL = f"""
SELECT dump_no, aid, title, n_revisions, n_contributors, contributors,
    [{year_sql("r.ts")} FOR r IN revisions] AS years
FROM {_ARTICLES}"""


def article_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's creator, last editor, and top contributor with their revision share."""
    return articles.compute_article_ownership(read_articles(spark, data_dir))


ARTICLE_OWNERSHIP_SQL = f"""
WITH pages AS MATERIALIZED {_ARTICLES},
leaders AS (
    SELECT row_no, name, count(*) AS n FROM (SELECT row_no, unnest(contributors) AS name FROM pages)
    GROUP BY row_no, name QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY n DESC, name) = 1)
SELECT dump_no, aid, contributors[1] AS creator, revisions[1].ts AS created_ts,
    contributors[-1] AS last_contributor, revisions[-1].ts AS last_ts,
    name AS main_contributor, n / n_revisions AS main_share
FROM pages JOIN leaders USING (row_no)"""


def dump_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions, articles and contributors per dump."""
    return articles.compute_totals(read_articles(spark, data_dir))


DUMP_TOTALS_SQL = f"""
SELECT dump_no, coalesce(sum(n_revisions), 0)::BIGINT AS n_revisions, count(aid) AS n_articles,
    coalesce(sum(n_contributors), 0)::BIGINT AS n_article_contributors,
    coalesce(len(list_distinct(flatten(list(contributors)))), 0) AS n_contributors
FROM (SELECT DISTINCT dump_no FROM articles) LEFT JOIN {_ARTICLES} USING (dump_no)
GROUP BY dump_no"""


def creation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by dump and creation year."""
    return articles.count_by_creation_year(read_articles(spark, data_dir))


CREATION_YEARS_SQL = f"""
WITH created AS (
    SELECT dump_no, arg_min(year, pos) AS listed, min(year) AS earliest
    FROM {_ENTRIES} GROUP BY dump_no, row_no)
SELECT dump_no, year, coalesce(a.n, 0) AS n_first_listed, coalesce(b.n, 0) AS n_earliest
FROM (SELECT dump_no, listed AS year, count(*) AS n FROM created GROUP BY ALL) a
FULL JOIN (SELECT dump_no, earliest AS year, count(*) AS n FROM created GROUP BY ALL) b
USING (dump_no, year)"""


def filter_active_articles(
    spark: SparkSession,
    data_dir: str,
    min_revisions: int = 100,
    min_contributors: int = 10,
) -> DataFrame:
    """Return articles that meet both the revision and contributor thresholds."""
    all_articles = read_articles(spark, data_dir)
    active = articles.filter_active_articles(
        all_articles, min_revisions, min_contributors
    )
    return articles.build_article_profiles(active).drop("contributors", "years")


FILTER_ACTIVE_ARTICLES_SQL = f"""
SELECT dump_no, aid, title, n_revisions, n_contributors
FROM {_ARTICLES} WHERE n_revisions >= 100 AND n_contributors >= 10"""


def count_active_articles(
    spark: SparkSession,
    data_dir: str,
    min_revisions: Sequence[int] = (1, 10, 30, 100),
    min_contributors: Sequence[int] = (1, 3, 10, 30),
) -> DataFrame:
    """Count active articles per dump for each combination of thresholds."""
    all_articles = read_articles(spark, data_dir)
    return articles.count_active_articles(all_articles, min_revisions, min_contributors)


COUNT_ACTIVE_ARTICLES_SQL = f"""
SELECT *, (SELECT count(*) FROM {_ARTICLES} a WHERE a.dump_no = grid.dump_no
           AND n_revisions >= min_revisions AND n_contributors >= min_contributors) AS n_articles
FROM (SELECT *, unnest([1, 3, 10, 30]) AS min_contributors
      FROM (SELECT DISTINCT dump_no, unnest([1, 10, 30, 100]) AS min_revisions
            FROM articles)) grid"""


def rank_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all articles by revision count."""
    return articles.rank_articles(read_articles(spark, data_dir))


RANK_ARTICLES_SQL = f"""
SELECT row_number() OVER ({_RANKING_ORDER}) AS place, dump_no, aid, title, n_revisions
FROM {_ARTICLES}"""


def top_articles(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` articles by revision count in each dump."""
    return articles.top_articles(read_articles(spark, data_dir), k, by=["dump_no"])


TOP_ARTICLES_SQL = f"""
SELECT dump_no, (row_number() OVER (PARTITION BY dump_no {_RANKING_ORDER}))::INT AS place,
    aid, title, n_revisions
FROM {_ARTICLES} QUALIFY place <= 3"""


def top_articles_per_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` articles by revision count in each year."""
    return articles.top_articles_per_year(read_articles(spark, data_dir), k)


TOP_ARTICLES_PER_YEAR_SQL = f"""
SELECT year, (row_number() OVER (PARTITION BY year {_RANKING_ORDER}))::INT AS place,
    dump_no, aid, title, n_revisions
FROM (SELECT row_no, dump_no, aid, title, year, count(*) AS n_revisions
      FROM {_ENTRIES} GROUP BY ALL)
QUALIFY place <= 3"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative article and revision counts per dump."""
    return articles.compute_monthly_growth(read_articles(spark, data_dir))


MONTHLY_GROWTH_SQL = f"""
SELECT *, (sum(n_created) OVER so_far)::BIGINT AS total_articles,
    (sum(n_revisions) OVER so_far)::BIGINT AS total_revisions
FROM (SELECT dump_no, date_trunc('month', {utc_sql()})::DATE AS month,
          count(*) FILTER (pos = 0) AS n_created, count(*) AS n_revisions
      FROM {_ENTRIES} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY dump_no ORDER BY month)"""
