"""Diff the text of consecutive revisions, and incoming articles against stored ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    transform,
)

from revloom.functions.expressions import or_empty
from revloom.functions.fields import MISSING_ID
from revloom.functions.revision_lists import ENTRY_FIELDS
from revloom.functions.words import count_word_changes
from revloom.functions.xml import xml_text
from revloom.operators.articles import flatten_revisions
from revloom.skew.joins import salted_join
from revloom.sources.dumps import select_valid_articles, parse_pages
from revloom.sources.scratch import snapshot

_PAGE_KEY = ["dump_no", "aid"]


def diff_revision_texts(records: DataFrame) -> DataFrame:
    """Count the words kept, added and removed by each article revision in the page records.

    Each revision is compared with the previous one in the same record, so no shuffle is needed.
    """

    def with_previous_text(revision: Column, pos: Column) -> Column:
        return revision.withField("before", or_empty(get("revisions", pos - 1)["text"]))

    passthrough_cols = [name for name in records.columns if name != "page_xml"]
    articles = select_valid_articles(
        parse_pages(records, text=lambda xml: xml_text(xml, "text"))
    )
    edits = posexplode(transform("revisions", with_previous_text)).alias("pos", "edit")
    return (
        articles.select(*passthrough_cols, edits)
        .withColumn("changes", count_word_changes("edit.before", "edit.text"))
        .select(*passthrough_cols, "pos", "edit.rid", "edit.contributor", "changes.*")
    )


def diff_articles(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace the revisions of each ``incoming`` article (one row per page) with a change summary.

    All ``stored`` rows for a page are combined. ``is_new`` is true if there are none, and
    ``renamed`` if they all have a different title. Revisions are matched by id and counted as added,
    removed, unchanged, or altered in contributor or timestamp. Those without an id cannot be
    matched and are excluded.
    """
    titles = incoming.select(*_PAGE_KEY, col("title").alias("fresh_title"))
    existing = snapshot(salted_join(stored, titles, _PAGE_KEY), "held").rows
    rename_flags = existing.groupBy(_PAGE_KEY).agg(
        expr("bool_and(title != fresh_title) AS renamed")
    )
    counts = _diff_revisions(incoming, existing)
    joined = incoming.join(rename_flags, _PAGE_KEY, "left").join(
        counts, _PAGE_KEY, "left"
    )
    count_cols = [name for name in counts.columns if name not in _PAGE_KEY]
    return joined.fillna(0, count_cols).select(
        *(name for name in incoming.columns if name != "revisions"),
        col("renamed").isNull().alias("is_new"),
        col("renamed").eqNullSafe(True).alias("renamed"),
        *count_cols,
    )


def _diff_revisions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    def flatten_and_tag(articles: DataFrame, is_incoming: bool) -> DataFrame:
        tagged = articles.select(
            *_PAGE_KEY, lit(is_incoming).alias("is_fresh"), "revisions"
        )
        return flatten_revisions(tagged).filter(col("rid") != MISSING_ID)

    in_incoming = col("in_fresh")
    in_existing = col("in_held")
    is_same = col("is_same")
    return (
        flatten_and_tag(incoming, True)
        .unionByName(flatten_and_tag(existing, False))
        .groupBy(*_PAGE_KEY, *ENTRY_FIELDS)
        .agg(
            expr("bool_or(is_fresh) AS in_fresh"),
            expr("bool_or(NOT is_fresh) AS in_held"),
        )
        .groupBy(*_PAGE_KEY, "rid")
        .agg(
            bool_and(in_incoming & in_existing).alias("is_same"),
            bool_or(in_incoming).alias("in_fresh"),
            bool_or(in_existing).alias("in_held"),
        )
        .groupBy(_PAGE_KEY)
        .agg(
            count_if(~in_existing).alias("n_added"),
            count_if(~in_incoming).alias("n_removed"),
            count_if(in_incoming & in_existing & ~is_same).alias("n_altered"),
            count_if(is_same).alias("n_same"),
        )
    )
