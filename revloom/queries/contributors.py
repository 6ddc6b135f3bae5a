"""Queries on contributor activity, retention and sessions."""

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import contributors, retention, sessions
from revloom.queries.sql_parts import ATTRIBUTED_ROWS, REVISION_ROWS, sessions_sql
from revloom.sources.tables import read_revisions, read_table


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contributors by revision count."""
    return contributors.rank_contributors(read_revisions(spark, data_dir))


RANK_CONTRIBUTORS_SQL = f"""
SELECT contributor, row_number() OVER (ORDER BY count(*) DESC, contributor) AS place,
    count(*) AS n_revisions
FROM {REVISION_ROWS} GROUP BY contributor"""


def top_contributors_per_year(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` contributors per year, with their share of that year's revisions."""
    return contributors.top_contributors_per_year(read_revisions(spark, data_dir), k)


TOP_CONTRIBUTORS_PER_YEAR_SQL = f"""
SELECT year,
    (row_number() OVER (PARTITION BY year ORDER BY n_revisions DESC, contributor))::INT AS place,
    contributor, n_revisions, n_revisions / sum(n_revisions) OVER (PARTITION BY year) AS share
FROM (SELECT year, contributor, count(*) AS n_revisions FROM {REVISION_ROWS} GROUP BY ALL)
QUALIFY place <= 3"""


def contributor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per contributor."""
    return contributors.build_contributor_profiles(read_revisions(spark, data_dir))


CONTRIBUTOR_PROFILES_SQL = f"""
SELECT contributor, count(*) AS n_revisions, count(DISTINCT aid) AS n_articles,
    count(DISTINCT dump_no) AS n_dumps, count(DISTINCT day) AS n_days,
    min(ts) AS first_ts, max(ts) AS last_ts,
    first(aid ORDER BY on_article DESC, aid) AS top_aid, max(on_article) AS top_revisions
FROM (SELECT *, count(*) OVER (PARTITION BY contributor, aid) AS on_article FROM {REVISION_ROWS})
GROUP BY contributor"""


def contributor_kinds_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly activity by contributor kind: bot, registered, anonymous or hidden."""
    labels = read_table(spark, data_dir, "contributor_labels")
    return contributors.contributor_kinds_per_year(
        read_revisions(spark, data_dir), labels
    )


CONTRIBUTOR_KINDS_PER_YEAR_SQL = f"""
WITH kinds AS (
    SELECT year, contributor, CASE
        WHEN contributor = '' THEN 'hidden'
        WHEN regexp_full_match(contributor || '.', '([0-9]{{1,3}}[.]){{4}}')
          OR regexp_full_match(contributor || ':', '([0-9a-fA-F]{{1,4}}:){{8}}') THEN 'anonymous'
        WHEN contributor IN (SELECT contributor FROM contributor_labels WHERE is_bot) THEN 'bot'
        ELSE 'registered' END AS kind
    FROM {REVISION_ROWS})
SELECT year, kind, count(*) AS n_revisions, count(DISTINCT contributor) AS n_contributors,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM kinds GROUP BY year, kind"""


def edit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly edit concentration across contributors, including the Gini coefficient."""
    return contributors.compute_edit_concentration(read_revisions(spark, data_dir))


EDIT_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(x) OVER busiest - x AS above,
        count(*) OVER (PARTITION BY year) AS n, sum(x) OVER (PARTITION BY year) AS total
    FROM (SELECT year, contributor, count(*) AS x FROM {ATTRIBUTED_ROWS} GROUP BY ALL)
    WINDOW busiest AS (PARTITION BY year ORDER BY x DESC, contributor))
SELECT year, n AS n_contributors, sum((n + 1 - 2 * place) * x) / (n * total) AS gini,
    sum(x) FILTER (place <= ceil(n / 100)) / total AS top_share,
    count(*) FILTER (above < total / 2) AS n_for_half, median(x)::DOUBLE AS median_revisions
FROM ranked GROUP BY year, n, total"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for contributor cohorts defined by first active year."""
    return retention.compute_cohort_retention(read_revisions(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM (SELECT contributor, min(year) AS cohort_year FROM {ATTRIBUTED_ROWS} GROUP BY ALL))
SELECT cohort_year, year, count(DISTINCT contributor) AS n_active, cohort_size,
    n_active / cohort_size AS retention
FROM {ATTRIBUTED_ROWS} JOIN members USING (contributor) GROUP BY cohort_year, year, cohort_size"""


def monthly_contributor_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and lapsed contributors per month."""
    return retention.compute_monthly_turnover(read_revisions(spark, data_dir))


MONTHLY_CONTRIBUTOR_TURNOVER_SQL = f"""
WITH active AS (
    SELECT *, month = min(month) OVER (PARTITION BY contributor) AS is_new, true AS now
    FROM (SELECT DISTINCT contributor, date_trunc('month', day)::DATE AS month
          FROM {ATTRIBUTED_ROWS})),
shifted AS (SELECT contributor, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was FROM active),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM active)
SELECT month, count(now) AS n_active, count(*) FILTER (is_new) AS n_new,
    count(*) FILTER (now AND was) AS n_continuing,
    count(*) FILTER (NOT is_new AND was IS NULL) AS n_returning,
    count(*) FILTER (was AND now IS NULL) AS n_lapsed
FROM calendar LEFT JOIN (FROM active FULL JOIN shifted USING (contributor, month)) USING (month)
GROUP BY month"""


def rolling_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct contributors per day and over a trailing 30-day window."""
    return retention.count_rolling_active_contributors(read_revisions(spark, data_dir))


ROLLING_ACTIVE_CONTRIBUTORS_SQL = f"""
WITH active AS (SELECT DISTINCT contributor, day FROM {ATTRIBUTED_ROWS})
SELECT d.day, count(*) FILTER (a.day = d.day) AS n_day, count(DISTINCT contributor) AS n_30_days
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day"""


def edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each contributor's edits; an inactivity gap of over an hour ends a session."""
    return sessions.build_edit_sessions(read_revisions(spark, data_dir))


EDIT_SESSIONS_SQL = f"""
SELECT contributor, session_no, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT rid) AS n_revisions, count(DISTINCT aid) AS n_articles
FROM {sessions_sql(ATTRIBUTED_ROWS)} GROUP BY contributor, session_no"""
