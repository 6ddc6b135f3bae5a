"""Yearly aggregations and lookups on the flat revision table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from revloom.operators import chunks, measures, years
from revloom.operators.filters import filter_by_key
from revloom.plans import summaries
from revloom.queries.common import DEFAULT_CONTRIBUTOR, DEFAULT_YEAR, create_store
from revloom.queries.sql_parts import REVISION_ROWS
from revloom.sources.tables import fill_null_strings, read_revisions, read_table

_ZONES = ("UTC", "Pacific/Auckland", "America/Los_Angeles")


def year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions and distinct contributors per dump and year."""
    return years.compute_year_totals(read_revisions(spark, data_dir), by=["dump_no"])


YEAR_TOTALS_SQL = f"""
SELECT dump_no, year, count(*) AS n_revisions, count(DISTINCT contributor) AS n_contributors
FROM {REVISION_ROWS} GROUP BY ALL"""


def count_contributors_in_year(
    spark: SparkSession, data_dir: str, year: int = 2014
) -> DataFrame:
    """Count revisions and distinct contributors in ``year``, returning zeros if there are none."""
    return years.compute_totals_for_year(read_revisions(spark, data_dir), year)


COUNT_CONTRIBUTORS_IN_YEAR_SQL = f"""
SELECT 2014 AS year, count(*) AS n_revisions, count(DISTINCT contributor) AS n_contributors
FROM {REVISION_ROWS} r WHERE r.year = 2014"""


def revisions_per_local_year(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = _ZONES
) -> DataFrame:
    """Count revisions per calendar year in each of the given time zones."""
    return years.count_revisions_per_local_year(read_revisions(spark, data_dir), zones)


REVISIONS_PER_LOCAL_YEAR_SQL = f"""
SELECT zone, year(timezone(zone, ts))::INT AS year, count(*) AS n_revisions
FROM (SELECT ts, unnest({list(_ZONES)}) AS zone FROM revisions) GROUP BY ALL"""


def group_revisions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each year's revisions in timestamp order into arrays of up to 500."""
    return chunks.group_by_year(read_revisions(spark, data_dir))


GROUP_REVISIONS_BY_YEAR_SQL = f"""
SELECT year, nth // 500 AS chunk_no,
    list(struct_pack(rid, contributor, ts) ORDER BY nth) AS revisions
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY ts, rid, contributor) - 1 AS nth
      FROM {REVISION_ROWS})
GROUP BY ALL"""


def contributor_counts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions per contributor and year."""
    return years.count_revisions_per_contributor_year(read_revisions(spark, data_dir))


CONTRIBUTOR_COUNTS_PER_YEAR_SQL = f"""
SELECT year, contributor, count(*) AS n_revisions FROM {REVISION_ROWS} GROUP BY ALL"""


def contributor_count_maps(
    spark: SparkSession, data_dir: str, max_entries: int = 500
) -> DataFrame:
    """Return yearly contributor-to-count maps as JSON objects of up to ``max_entries`` entries."""
    maps_df = years.build_count_maps(
        contributor_counts_per_year(spark, data_dir), max_entries
    )
    return maps_df.withColumn("counts", to_json("counts"))


CONTRIBUTOR_COUNT_MAPS_SQL = f"""
SELECT year, nth // 500 AS chunk_no,
    to_json(map(list(contributor ORDER BY nth), list(n_revisions ORDER BY nth)))::VARCHAR AS counts
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY contributor) - 1 AS nth
      FROM ({CONTRIBUTOR_COUNTS_PER_YEAR_SQL}))
GROUP BY ALL"""


def query_year_maps(
    spark: SparkSession,
    data_dir: str,
    keys_year: int = 2014,
    entries_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Compare ``keys_year`` contributors with ``entries_year`` counts, using the stored maps."""
    store = create_store(spark, "maps")
    summaries.store_year_maps(read_revisions(spark, data_dir), store)
    return summaries.compare_year_maps(store, keys_year, entries_year)


QUERY_YEAR_MAPS_SQL = f"""
SELECT contributor, bool_or(year = 2014) AS in_keys,
    nullif(count(*) FILTER (year = {DEFAULT_YEAR}), 0) AS n_revisions
FROM {REVISION_ROWS} WHERE year IN ({DEFAULT_YEAR}, 2014) GROUP BY contributor"""


def contributor_revisions_in_year(
    spark: SparkSession,
    data_dir: str,
    contributor: str = DEFAULT_CONTRIBUTOR,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Count a contributor's revisions in ``year``, returning no rows if there are none."""
    revisions_df = read_table(spark, data_dir, "revisions")
    return years.count_contributor_revisions_in_year(revisions_df, contributor, year)


CONTRIBUTOR_REVISIONS_IN_YEAR_SQL = f"""
SELECT contributor, count(*) AS n_revisions FROM {REVISION_ROWS}
WHERE contributor = '{DEFAULT_CONTRIBUTOR}' AND year = {DEFAULT_YEAR} GROUP BY contributor"""


def lookup_contributor_year(
    spark: SparkSession,
    data_dir: str,
    contributor: str = DEFAULT_CONTRIBUTOR,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Return a contributor's revisions in ``year``."""
    revisions_df = read_table(spark, data_dir, "revisions")
    filtered_df = filter_by_key(revisions_df, contributor=contributor, year=year)
    return fill_null_strings(filtered_df).select("dump_no", "aid", "title", "rid", "ts")


LOOKUP_CONTRIBUTOR_YEAR_SQL = f"""
SELECT dump_no, aid, title, rid, ts FROM {REVISION_ROWS}
WHERE contributor = '{DEFAULT_CONTRIBUTOR}' AND year = {DEFAULT_YEAR}"""


def aggregate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's contributor h-index and longest edit gap using pluggable measures."""
    return years.aggregate_by_year(
        read_revisions(spark, data_dir),
        h_index=measures.h_index(),
        longest_pause=measures.longest_gap(),
    )


AGGREGATE_BY_YEAR_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_revisions DESC) AS place
    FROM ({CONTRIBUTOR_COUNTS_PER_YEAR_SQL})),
pauses AS (
    SELECT year, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY year ORDER BY ts) AS micros
    FROM {REVISION_ROWS})
SELECT * FROM (SELECT year, max(place) AS h_index FROM ranked WHERE n_revisions >= place GROUP BY 1)
JOIN (SELECT year, coalesce(max(micros), 0) // 1000000 AS longest_pause FROM pauses GROUP BY 1)
USING (year)"""


def longest_streak_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's longest streak of consecutive edit days using a Python measure."""
    revisions_df = read_revisions(spark, data_dir)
    return years.aggregate_by_year(revisions_df, n_days=measures.longest_streak())


LONGEST_STREAK_PER_YEAR_SQL = f"""
WITH days AS (
    SELECT year, day - (row_number() OVER (PARTITION BY year ORDER BY day))::INT AS streak
    FROM (SELECT DISTINCT year, day FROM {REVISION_ROWS}))
SELECT year, max(n) AS n_days FROM (SELECT year, streak, count(*) AS n FROM days GROUP BY ALL)
GROUP BY year"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions, articles and contributors per month, with exact rollup subtotals."""
    return years.rollup_activity(read_revisions(spark, data_dir))


ACTIVITY_ROLLUP_SQL = f"""
SELECT dump_no, year, month, count(*) AS n_revisions, count(DISTINCT aid) AS n_articles,
    count(DISTINCT contributor) AS n_contributors
FROM (SELECT *, month(day)::INT AS month FROM {REVISION_ROWS})
GROUP BY ROLLUP (dump_no, year, month)"""
