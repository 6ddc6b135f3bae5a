"""Queries that run each corpus operator on its full table, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat_ws,
    crc32,
    format_string,
    octet_length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from revloom.functions.expressions import null_to_zero
from revloom.llm import settings
from revloom.llm.batches import limit_arrow_batch_size
from revloom.llm.embedding_dedup import group_similar_vectors
from revloom.llm.lookups import LookupTable
from revloom.llm.mixing import apply_mixture, plan_mixture
from revloom.llm.packing import chunk_documents, pack_chunks
from revloom.llm.personal_data import IDENTIFIER, SEED_MATCHERS, find_personal_data
from revloom.llm.quality_classifier import train_classifier
from revloom.llm.quality_rules import apply_quality_rules
from revloom.llm.repeated_passages import remove_repeated_passages
from revloom.llm.simhash import group_near_duplicates
from revloom.llm.tables import read_table
from revloom.llm.text_features import text_features
from revloom.llm.tokens import Vocabulary
from revloom.llm.url_filter import classify_urls, url_path
from revloom.sources.scratch import snapshot
from revloom.sources.tables import ensure_min_parallelism


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source's rules."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "outliers")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed 2048-token sequences and its token id checksum."""
    chunks = chunk_documents(_load_documents(spark, data_dir), Vocabulary(spark))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default data mixture, with one row per document for each epoch that uses it."""
    docs = _load_documents(spark, data_dir).withColumns(
        {
            "domain": settings.source_domain(),
            "n_tokens": Vocabulary(spark).count("text"),
        }
    )
    token_counts = snapshot(
        docs.select("doc_id", "domain", "lang", "source", "n_tokens"), "sized"
    ).rows
    return apply_mixture(
        token_counts, plan_mixture(token_counts, settings.MIXTURE_CONFIG)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the rules, falling back to host reputation.

    A page whose path ends in the id of a labelled document inherits that document's label. It is
    flagged as bad if any label marks the document as toxic or low quality.
    """
    url_doc_id = regexp_extract(url_path("url"), r"/([0-9]+)(?:\.[a-z]+|/)?\z", 1)
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", url_doc_id.alias("number")
    )
    labels = read_table(spark, data_dir, "labels")
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    doc_labels = labels.groupBy(col("doc_id").cast("string").alias("number")).agg(
        is_bad
    )
    doc_stats = pages.groupBy("number").count().join(doc_labels, "number", "left")
    labelled = snapshot(
        LookupTable(doc_stats, ["number"], "count").attach(pages, "page_id"), "labelled"
    )
    return classify_urls(labelled.rows, settings.URL_RULES).drop(
        "url", "number", "is_bad"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on repeats of 200+ bytes and a checksum of the remaining bytes."""
    cleaned = remove_repeated_passages(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = null_to_zero(octet_length("text")).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, seed span checksum and serialised spans."""
    annotated = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *map(span.getField, fields))
        )
        return array_join(formatted, ",")

    seed_spans = F.filter("spans", lambda span: span["kind"] != IDENTIFIER)
    return annotated.select(
        "doc_id",
        *map(count_spans, SEED_MATCHERS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(IDENTIFIER),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's similarity links, duplicate group and keep flag within its label."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a classifier trained without held-out rows or negative labels."""
    featurised = _load_documents(spark, data_dir).select(
        "doc_id", text_features("text").alias("features")
    )
    docs = snapshot(featurised, "features").rows.withColumn(
        "held_out", settings.is_held_out()
    )
    trusted_ids = settings.get_trusted_ids(read_table(spark, data_dir, "labels"))
    classifier = train_classifier(
        docs.filter("NOT held_out").join(trusted_ids, "doc_id", "left")
    )
    score = classifier.probability(col("features"))
    scored = docs.select("doc_id", "held_out", score.alias("score"))
    is_accepted = col("score") >= settings.MIN_QUALITY_SCORE
    return scored.withColumn("predicted", is_accepted.cast("int"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents for Python UDFs, capping Arrow batch size and ensuring enough partitions."""
    limit_arrow_batch_size(spark)
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))
