"""Queries on raw page XML."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revloom.operators import differences, pages
from revloom.plans import loads, previews
from revloom.queries.common import create_store
from revloom.queries.sql_parts import (
    LOADED_ARTICLES,
    RENDERED_ARTICLE,
    contributor_sql,
    elements_sql,
    flat_sql,
    parsed_sql,
    text_sql,
)
from revloom.sources.dumps import select_valid_articles, parse_pages
from revloom.sources.tables import read_raw_pages, read_table

_PAGE_ELEMENTS = ("title", "ns", "id", "restrictions", "username", "ip")


def validate_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each record's validation status and failure reason, quarantining invalid records."""
    results_df = loads.validate_records(
        read_raw_pages(spark, data_dir), create_store(spark, "checked")
    )
    return results_df.drop("file_name")


VALIDATE_DUMP_RECORDS_SQL = f"""
SELECT record_id, dump_no, status, len(revisions) AS n_revisions, bad_value,
    contains(page_xml, '<page>') AND NOT contains(page_xml, '</page>') AS cut_off
FROM {parsed_sql("raw_pages")}"""


def build_revision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a resumable load of the dumps into a flat table partitioned by dump and year."""
    return loads.build_revision_table(
        read_raw_pages(spark, data_dir), create_store(spark, "flat")
    )


BUILD_REVISION_TABLE_SQL = f"""
SELECT dump_no, year, aid, title, pos, rid, contributor, ts FROM {flat_sql(LOADED_ARTICLES)}"""


def preview_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the first article of each dump as text to spot-check a load."""
    return previews.preview_records(read_table(spark, data_dir, "raw_pages"))


PREVIEW_DUMP_SQL = f"""
SELECT dump_no, aid, {RENDERED_ARTICLE} AS rendered FROM {LOADED_ARTICLES}
QUALIFY record_id = min(record_id) OVER (PARTITION BY dump_no)"""


def extract_xml_elements(
    spark: SparkSession, data_dir: str, name: str = "contributor"
) -> DataFrame:
    """Extract all XML elements with the given name from each record, including their tags."""
    return pages.extract_elements(_read_page_records(spark, data_dir), name)


EXTRACT_XML_ELEMENTS_SQL = f"""
SELECT record_id, (generate_subscripts(found, 1) - 1)::INT AS pos, unnest(found) AS element
FROM (SELECT record_id, {elements_sql("page_xml", "contributor")} AS found FROM raw_pages)"""


def extract_xml_text(
    spark: SparkSession, data_dir: str, names: Sequence[str] = _PAGE_ELEMENTS
) -> DataFrame:
    """Extract the text of the named XML elements from each record into columns."""
    return pages.extract_texts(_read_page_records(spark, data_dir), names)


EXTRACT_XML_TEXT_SQL = f"""
SELECT record_id, {", ".join(f"{text_sql('page_xml', name)} AS {name}" for name in _PAGE_ELEMENTS)}
FROM raw_pages"""


def extract_revision_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each revision's parent, anonymity, minor flag, comment, checksum and text length."""
    return pages.revision_details(_read_page_records(spark, data_dir))


_REVISION_ELEMENTS = f"""(
    SELECT record_id, (generate_subscripts(found, 1) - 1)::INT AS pos, unnest(found) AS x
    FROM (SELECT record_id, {elements_sql("page_xml", "revision")} AS found FROM raw_pages))"""

EXTRACT_REVISION_DETAILS_SQL = f"""
SELECT record_id, pos,
    CASE WHEN regexp_full_match({text_sql("x", "parentid")}, '[0-9]{{1,18}}')
         THEN {text_sql("x", "parentid")}::BIGINT END AS parent_rid,
    {text_sql("x", "username")} = '' AND {text_sql("x", "ip")} <> '' AS anonymous,
    contains(x, '<minor') AS minor, {text_sql("x", "comment")} AS summary,
    {text_sql("x", "sha1")} AS sha1, length({text_sql("x", "text")}) AS text_chars
FROM {_REVISION_ELEMENTS}"""


def convert_dump_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the dumps into the full revision table schema used by the history analyses."""
    parsed_df = parse_pages(read_raw_pages(spark, data_dir), **pages.HISTORY_FIELDS)
    return pages.flatten_history(select_valid_articles(parsed_df))


CONVERT_DUMP_REVISIONS_SQL = f"""
SELECT rid, dump_no, aid, title, pos, contributor, ts, parent_rid, minor,
    nullif(summary, '') AS summary,
    TRY_CAST(regexp_extract(x, '<text[^>]* bytes="([0-9]+)"', 1) AS INT) AS text_bytes,
    nullif(sha1, '') AS sha1
FROM {flat_sql(LOADED_ARTICLES)}
JOIN ({EXTRACT_REVISION_DETAILS_SQL}) USING (record_id, pos)
JOIN {_REVISION_ELEMENTS} USING (record_id, pos)"""


def namespace_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly activity by namespace (content, talk, user and other pages)."""
    return pages.aggregate_namespace_activity(_read_page_records(spark, data_dir))


NAMESPACE_ACTIVITY_SQL = f"""
SELECT ns, year, count(*) AS n_revisions, count(DISTINCT record_id) AS n_articles,
    count(DISTINCT contributor) AS n_contributors
FROM {flat_sql(LOADED_ARTICLES)} GROUP BY ns, year"""


def surviving_word_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each contributor introduced that remain in each article's last revision."""
    return pages.attribute_surviving_words(_read_page_records(spark, data_dir))


SURVIVING_WORD_CREDIT_SQL = rf"""
WITH words AS (
    SELECT record_id, pos, pos = len(revisions) - 1 AS in_last,
        {contributor_sql("x")} AS contributor,
        unnest(regexp_split_to_array({text_sql("x", "text")}, '[ \t\r\n]')) AS word
    FROM {_REVISION_ELEMENTS} JOIN {LOADED_ARTICLES} USING (record_id))
SELECT contributor, count(*) AS n_words, count(DISTINCT record_id) AS n_articles
FROM (SELECT record_id, arg_min(contributor, pos) AS contributor
      FROM words WHERE word <> '' GROUP BY record_id, word HAVING bool_or(in_last))
GROUP BY contributor"""


def diff_revision_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each revision kept, added and removed relative to the previous revision."""
    return differences.diff_revision_texts(_read_page_records(spark, data_dir))


def _read_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_pages(spark, data_dir).select("record_id", "page_xml")
