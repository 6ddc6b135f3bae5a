"""Queries on the collaboration and revision lineage graphs."""

from pyspark.sql import DataFrame, SparkSession

from revloom.graph import (
    communities,
    components,
    core,
    distance,
    influence,
    lineage,
    overlaps,
)
from revloom.queries.common import DEFAULT_CONTRIBUTOR
from revloom.queries.sql_parts import ATTRIBUTED_ROWS, UNIQUE_REVISIONS
from revloom.sources.tables import read_revisions

_REGULAR_LINKS = f"""(
    SELECT contributor, aid FROM {ATTRIBUTED_ROWS} GROUP BY ALL HAVING count(DISTINCT rid) >= 2)"""


def coeditor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of contributors who regularly edit the same articles."""
    return overlaps.coeditor_pairs(read_revisions(spark, data_dir))


COEDITOR_PAIRS_SQL = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY contributor) AS n FROM {_REGULAR_LINKS})
SELECT a.contributor AS contributor_a, b.contributor AS contributor_b, count(*) AS n_shared,
    n_shared / (a.n + b.n - n_shared) AS jaccard
FROM links a JOIN links b ON a.aid = b.aid AND a.contributor < b.contributor
GROUP BY a.contributor, b.contributor, a.n, b.n HAVING n_shared >= 2"""


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of articles whose contributor sets have high Jaccard similarity."""
    return overlaps.similar_articles(read_revisions(spark, data_dir))


SIMILAR_ARTICLES_SQL = f"""
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY aid) AS n
    FROM (SELECT DISTINCT contributor, aid FROM {ATTRIBUTED_ROWS}) QUALIFY n >= 5)
SELECT a.aid AS aid_a, b.aid AS aid_b, count(*) AS n_shared,
    n_shared / (a.n + b.n - n_shared) AS jaccard
FROM links a JOIN links b ON a.contributor = b.contributor AND a.aid < b.aid
GROUP BY a.aid, b.aid, a.n, b.n HAVING jaccard >= 0.5"""


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of contributors linked by co-edited articles."""
    return components.find_collaboration_components(read_revisions(spark, data_dir))


def collaboration_core(
    spark: SparkSession, data_dir: str, min_links: int = 3
) -> DataFrame:
    """Return the contributors in the k-core of the graph of articles and their regular editors."""
    return core.collaboration_core(read_revisions(spark, data_dir), min_links)


def collaboration_distance(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_CONTRIBUTOR
) -> DataFrame:
    """Compute each contributor's shortest-path distance from ``source`` in co-editing hops."""
    return distance.collaboration_distance(read_revisions(spark, data_dir), source)


def contributor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contributors by how much others build on their revisions."""
    return influence.compute_contributor_influence(read_revisions(spark, data_dir))


def contributor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of contributors who edit the same articles."""
    return communities.detect_contributor_communities(read_revisions(spark, data_dir))


def revision_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each revision's root and depth by following parent links."""
    return lineage.compute_revision_lineage(read_revisions(spark, data_dir))


REVISION_LINEAGE_SQL = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT r.aid, r.rid, p.rid AS parent
    FROM {UNIQUE_REVISIONS} r
    LEFT JOIN {UNIQUE_REVISIONS} p ON p.aid = r.aid AND p.rid = r.parent_rid AND p.rid < r.rid),
descent AS (
    SELECT aid, rid, rid AS root_rid, 0::BIGINT AS depth FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.aid, n.rid, d.root_rid, d.depth + 1
    FROM descent d JOIN nodes n ON n.aid = d.aid AND n.parent = d.rid)
SELECT * FROM descent"""
