"""Jobs that export articles, revisions, rankings and pages as text, partitioned by dump.

Each job returns the rows it wrote. See ``sources.text`` for the target directory and the
``overwrite`` semantics.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    col,
    concat,
    greatest,
    instr,
    lit,
    size,
    struct,
    substr,
    substring_index,
    when,
)

from revloom.functions.expressions import bind, evaluate_once
from revloom.functions.fields import parse_timestamp
from revloom.functions.rendering import (
    format_pair,
    format_revision,
    format_revision_line,
)
from revloom.functions.revision_lists import revision_count
from revloom.functions.xml import xml_text_prefix_first
from revloom.operators.articles import (
    flatten_revisions,
    render_articles,
    revisions_by_contributor,
)
from revloom.operators.contributors import count_contributor_revisions
from revloom.operators.ranking import rank_all
from revloom.operators.years import count_contributor_revisions_in_year
from revloom.sources.dumps import (
    LENIENT,
    PAGE_END,
    Dumps,
    OnBadRecords,
    load_dumps,
    load_records,
    scan_dumps,
)
from revloom.sources.scratch import snapshot
from revloom.sources.text import check_target, write_text


def export_articles(
    articles: DataFrame, target: str, overwrite: bool = False
) -> DataFrame:
    """Write each article's heading and revisions, followed by a blank line."""
    rendered = render_articles(articles)
    write_text(rendered, "rendered", target, ["dump_no"], overwrite)
    return rendered


def export_year_groups(
    spark: SparkSession,
    dumps: Dumps,
    target: str,
    overwrite: bool = False,
    bad_record_policy: OnBadRecords = LENIENT,
) -> DataFrame:
    """Load dumps and write one line per revision, partitioned by year without a shuffle."""
    check_target(spark, target, overwrite)
    revisions = flatten_revisions(load_dumps(spark, dumps, bad_record_policy).articles)
    line = format_revision_line(struct("rid", "contributor", "ts"))
    lines = revisions.select("dump_no", "year", line.alias("line"))
    write_text(lines, "line", target, ["dump_no", "year"], overwrite)
    return lines


def export_contributor_revisions(
    spark: SparkSession,
    dumps: Dumps,
    target: str,
    overwrite: bool = False,
    bad_record_policy: OnBadRecords = LENIENT,
) -> DataFrame:
    """Load dumps and write each revision as a ``(contributor,revision)`` pair."""
    check_target(spark, target, overwrite)
    keyed = revisions_by_contributor(
        load_dumps(spark, dumps, bad_record_policy).articles
    )
    entry = format_pair("contributor", format_revision(col("revision")))
    entries = keyed.select("dump_no", "contributor", entry.alias("entry"))
    write_text(entries, "entry", target, ["dump_no"], overwrite)
    return entries


def export_contributor_year_count(
    spark: SparkSession,
    dumps: Dumps,
    contributor: str,
    year: int,
    target: str,
    overwrite: bool = False,
    bad_record_policy: OnBadRecords = LENIENT,
) -> DataFrame:
    """Load dumps and write ``(contributor,count)`` for each one the contributor edited that year."""
    check_target(spark, target, overwrite)
    revisions = flatten_revisions(load_dumps(spark, dumps, bad_record_policy).articles)
    counts = count_contributor_revisions_in_year(
        revisions, contributor, year, by=["dump_no"]
    )
    lines = counts.withColumn("line", format_pair("contributor", "n_revisions"))
    write_text(lines, "line", target, ["dump_no"], overwrite)
    return lines


def export_rankings(
    spark: SparkSession,
    dumps: Dumps,
    target: str,
    overwrite: bool = False,
    bad_record_policy: OnBadRecords = LENIENT,
) -> DataFrame:
    """Load dumps and write all articles and contributors as ``(name,revisions)``, highest first.

    Output is partitioned by dump and ``ranking``. Read the files in name order to get rank order.
    """
    check_target(spark, target, overwrite)
    articles = load_dumps(spark, dumps, bad_record_policy).articles
    partition_cols = ["dump_no", "ranking"]
    contributors = count_contributor_revisions(
        flatten_revisions(articles), by=["dump_no"]
    )
    entries = (
        articles.select("dump_no", lit("articles"), "title", revision_count())
        .union(
            contributors.select(
                "dump_no", lit("contributors"), "contributor", "n_revisions"
            )
        )
        .toDF(*partition_cols, "name", "n_revisions")
    )
    line = format_pair("name", "n_revisions").alias("line")
    ranked = rank_all(entries, "n_revisions", ["name"], partition_cols)
    lines = snapshot(
        ranked.select(*partition_cols, "place", "name", "n_revisions", line), "lines"
    ).rows
    write_text(
        lines.orderBy(*partition_cols, "place"),
        "line",
        target,
        partition_cols,
        overwrite,
    )
    return lines


def extract_sub_dump(
    spark: SparkSession,
    dumps: Dumps,
    namespace: str,
    cutoff: datetime,
    target: str,
    overwrite: bool = False,
    bad_record_policy: OnBadRecords = LENIENT,
) -> DataFrame:
    """Write smaller dumps containing one namespace's pages and their revisions before ``cutoff``.

    Each page keeps its XML header (everything before the first revision) and the full XML of each
    retained revision, so the output loads like any dump. Pages with no revisions left are dropped.
    """

    def get_retained_xml(revision_xml: Column) -> Column:
        is_before_cutoff = (
            parse_timestamp(xml_text_prefix_first(revision_xml, "timestamp")) < cutoff
        )
        return when(col("head").isNotNull() & is_before_cutoff, revision_xml)

    def strip_preamble(text: Column) -> Column:
        return substr(text, greatest(instr(text, "<page>"), lit(1)))

    check_target(spark, target, overwrite)
    header = bind(substring_index("page_xml", "<revision", 1), strip_preamble)
    matched_header = evaluate_once(
        when(xml_text_prefix_first("page_xml", "ns") == namespace, header)
    )
    records = scan_dumps(spark, dumps).withColumn("head", matched_header)
    articles = load_records(records, bad_record_policy, xml=get_retained_xml).articles

    retained = array_compact("revisions.xml")
    n_retained = size(retained).cast("bigint")
    body = array_join(array_append(retained, PAGE_END), "\n")
    pages = articles.filter(n_retained > 0).select(
        "dump_no",
        "aid",
        n_retained.alias("n_kept"),
        (revision_count() - n_retained).alias("n_dropped"),
        concat("head", body).alias("page_xml"),
    )
    write_text(pages, "page_xml", target, ["dump_no"], overwrite)
    return pages
