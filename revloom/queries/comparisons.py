"""Queries that compare contributors between dump 1 (left) and dump 2 (right)."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import compare, measures
from revloom.queries.common import DEFAULT_YEAR, read_dump_pair
from revloom.queries.sql_parts import REVISION_ROWS

_BOTH_DUMPS = f"(SELECT * FROM {REVISION_ROWS} WHERE dump_no IN (1, 2))"
_SIDE_COUNTS = (
    "count(*) FILTER (dump_no = 1) AS n_left, count(*) FILTER (dump_no = 2) AS n_right"
)
_PRESENCE = "bool_or(dump_no = 1) AS on_left, bool_or(dump_no = 2) AS on_right"
_OVERLAP = """count(*) FILTER (on_left) AS n_left, count(*) FILTER (on_right) AS n_right,
    count(*) FILTER (on_left AND on_right) AS n_both"""


def cogroup_by_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup revisions from both dumps by contributor, in chunks of up to 500 per side."""
    return compare.cogroup_by_contributor(read_dump_pair(spark, data_dir))


COGROUP_BY_CONTRIBUTOR_SQL = f"""
SELECT contributor, nth // 500 AS chunk_no,
    coalesce(list(entry ORDER BY nth) FILTER (dump_no = 1), []) AS left_revisions,
    coalesce(list(entry ORDER BY nth) FILTER (dump_no = 2), []) AS right_revisions
FROM (SELECT *, struct_pack(rid, contributor, ts) AS entry,
          row_number() OVER (PARTITION BY contributor, dump_no ORDER BY ts, rid) - 1 AS nth
      FROM {_BOTH_DUMPS})
GROUP BY ALL"""


def filter_cogrouped(
    spark: SparkSession, data_dir: str, max_pause_days: int = 180
) -> DataFrame:
    """Return contributors with no gap between edits over ``max_pause_days`` in either dump."""
    predicate = measures.no_gap_over(max_pause_days)
    return compare.filter_cogrouped(read_dump_pair(spark, data_dir), predicate)


FILTER_COGROUPED_SQL = f"""
SELECT contributor, {_SIDE_COUNTS}
FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER side AS pause
      FROM {_BOTH_DUMPS} WINDOW side AS (PARTITION BY contributor, dump_no ORDER BY ts))
GROUP BY contributor HAVING coalesce(max(pause), 0) <= 180 * 86400000000"""


def steady_contributor_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup revisions of contributors who, per dump, made at most half their edits in any year.

    The predicate is a custom Python aggregation that reduces each side's revisions to one boolean.
    """
    no_majority_year = measures.fold(
        summarise=lambda batch: Counter(batch["ts"].to_numpy("datetime64[Y]").tolist()),
        merge=lambda acc, counts: acc + counts,
        finish=lambda year_counts: 2 * max(year_counts.values()) <= year_counts.total(),
        result_type="boolean",
        if_empty=True,
    )
    return compare.cogroup_matching(read_dump_pair(spark, data_dir), no_majority_year)


STEADY_CONTRIBUTOR_HISTORIES_SQL = f"""
SELECT * FROM ({COGROUP_BY_CONTRIBUTOR_SQL}) WHERE contributor NOT IN (
    SELECT contributor
    FROM (SELECT contributor, dump_no, year, count(*) AS n FROM {_BOTH_DUMPS} GROUP BY ALL)
    GROUP BY contributor, dump_no HAVING 2 * max(n) > sum(n))"""


def cogrouped_in_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return contributors with at least one revision from ``year`` in each dump."""
    return compare.filter_cogrouped(
        read_dump_pair(spark, data_dir), measures.any_revision_in(year)
    )


COGROUPED_IN_YEAR_SQL = f"""
SELECT contributor, {_SIDE_COUNTS} FROM {_BOTH_DUMPS}
GROUP BY contributor HAVING count(DISTINCT dump_no) FILTER (year = {DEFAULT_YEAR}) = 2"""


def weekend_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributors with at least one weekend revision in each dump."""
    predicate = measures.any_revision_on_a_weekend()
    return compare.filter_cogrouped(read_dump_pair(spark, data_dir), predicate)


WEEKEND_CONTRIBUTORS_SQL = f"""
SELECT contributor, {_SIDE_COUNTS} FROM {_BOTH_DUMPS}
GROUP BY contributor HAVING count(DISTINCT dump_no) FILTER (isodow(day) >= 6) = 2"""


def count_common_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct contributors in each dump and in their intersection."""
    return compare.count_common_contributors(read_dump_pair(spark, data_dir))


COUNT_COMMON_CONTRIBUTORS_SQL = f"""
SELECT {_OVERLAP} FROM (SELECT {_PRESENCE} FROM {_BOTH_DUMPS} GROUP BY contributor)"""


def count_common_contributors_in_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count distinct contributors in each dump and in their intersection for ``year``."""
    return compare.count_common_contributors(read_dump_pair(spark, data_dir), year)


COUNT_COMMON_CONTRIBUTORS_IN_YEAR_SQL = f"""
SELECT {_OVERLAP}
FROM (SELECT {_PRESENCE} FROM {_BOTH_DUMPS} WHERE year = {DEFAULT_YEAR} GROUP BY contributor)"""


def common_contributors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contributors common to both dumps, per year and overall."""
    return compare.common_contributors_per_year(read_dump_pair(spark, data_dir))


COMMON_CONTRIBUTORS_PER_YEAR_SQL = f"""
SELECT year, {_OVERLAP}
FROM (SELECT year, {_PRESENCE} FROM {_BOTH_DUMPS} GROUP BY year, contributor) GROUP BY year
UNION ALL SELECT NULL, * FROM ({COUNT_COMMON_CONTRIBUTORS_SQL})"""
