"""Operators on raw page records that extract XML fields the standard load does not parse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    element_at,
    explode,
    inline,
    length,
    lit,
    map_zip_with,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from revloom import schemas
from revloom.functions.expressions import bind
from revloom.functions.fields import is_minor, parse_parent_id, parse_text_bytes
from revloom.functions.revision_lists import revision_years
from revloom.functions.words import WORD_PATTERN
from revloom.functions.xml import xml_text_prefix_first, xml_elements, xml_text
from revloom.operators.articles import flatten_revisions
from revloom.sources.dumps import select_valid_articles, parse_pages

# Parsers for the fields that the flat revisions table adds to those of a standard load.
HISTORY_FIELDS = {
    "parent_rid": parse_parent_id,
    "minor": is_minor,
    "summary": lambda xml: nullif(xml_text(xml, "comment"), lit("")),
    "text_bytes": parse_text_bytes,
    "sha1": lambda xml: nullif(xml_text(xml, "sha1"), lit("")),
}


def extract_elements(records: DataFrame, tag: str) -> DataFrame:
    """Explode ``page_xml`` into one row per ``element`` with the given tag, indexed by ``pos``."""
    elements = posexplode(xml_elements("page_xml", tag)).alias("pos", "element")
    return records.select("*", elements).drop("page_xml")


def extract_texts(records: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Replace ``page_xml`` with one column per tag, holding the text of its first occurrence."""
    text_cols = [xml_text_prefix_first("page_xml", tag).alias(tag) for tag in tags]
    return records.select("*", *text_cols).drop("page_xml")


def revision_details(records: DataFrame) -> DataFrame:
    """Return one row per revision element, valid or not, with the fields a standard load drops."""
    xml = col("element")
    details = extract_elements(records, "revision").withColumns(
        {
            "parent_rid": parse_parent_id(xml),
            "anonymous": (xml_text(xml, "username") == "")
            & (xml_text(xml, "ip") != ""),
            "minor": is_minor(xml),
            "summary": xml_text(xml, "comment"),
            "sha1": xml_text(xml, "sha1"),
            "text_chars": length(xml_text(xml, "text")).cast("bigint"),
        }
    )
    return details.drop("element")


def flatten_history(articles: DataFrame) -> DataFrame:
    """Flatten articles parsed with ``HISTORY_FIELDS`` to the revisions table schema."""
    return flatten_revisions(articles).select(
        StructType.fromDDL(schemas.REVISIONS).names
    )


def aggregate_namespace_activity(records: DataFrame) -> DataFrame:
    """Count revisions, edited articles and distinct contributors per namespace and year."""
    articles = select_valid_articles(
        parse_pages(records.withColumn("ns", xml_text_prefix_first("page_xml", "ns")))
    )
    # Emit one entry per revision, plus a null-contributor entry per distinct year to count articles.
    years = bind(revision_years(), lambda arr: concat(arr, array_distinct(arr)))
    entries = arrays_zip(
        years.alias("year"), col("revisions.contributor").alias("contributor")
    )
    return (
        articles.select("ns", inline(entries))
        .groupBy("ns", "year")
        .agg(
            count("contributor").alias("n_revisions"),
            count_if(col("contributor").isNull()).alias("n_articles"),
            count_distinct("contributor").alias("n_contributors"),
        )
    )


def attribute_surviving_words(records: DataFrame) -> DataFrame:
    """Attribute each distinct word in an article's last revision to whoever first added it.

    Revision texts are processed map-side, so only the counts are shuffled.
    """
    articles = select_valid_articles(
        parse_pages(records, text=lambda xml: xml_text(xml, "text"))
    )
    return (
        articles.select(
            explode(_count_words_by_contributor(col("revisions"))).alias(
                "contributor", "n"
            )
        )
        .groupBy("contributor")
        .agg(F.sum("n").alias("n_words"), count("*").alias("n_articles"))
    )


def _count_words_by_contributor(revisions: Column) -> Column:
    """Build a map from contributor to surviving word count for one article."""

    def tokenize(revision: Column) -> Column:
        return regexp_extract_all(revision["text"], lit(WORD_PATTERN), 0)

    def build_state(unattributed: Column, word_counts: Column) -> Column:
        return struct(unattributed.alias("unclaimed"), word_counts.alias("credits"))

    def attribute_words(state: Column, revision: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            n_attributed = size(state["unclaimed"]) - size(remaining)
            word_counts = map_zip_with(
                state["credits"],
                create_map(revision["contributor"], n_attributed),
                lambda contributor, old, new: coalesce(old + new, old, new),
            )
            return when(
                n_attributed > 0, build_state(remaining, word_counts)
            ).otherwise(state)

        next_state = bind(
            array_except(state["unclaimed"], tokenize(revision)), update_state
        )
        return when(size(state["unclaimed"]) > 0, next_state).otherwise(state)

    surviving_words = array_distinct(tokenize(element_at(revisions, -1)))
    initial_state = build_state(surviving_words, create_map().cast("map<string,int>"))
    return aggregate(revisions, initial_state, attribute_words)["credits"]
