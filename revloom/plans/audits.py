"""Audit the XML files in a directory to detect corrupt and duplicate files before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    bit_xor,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from revloom.functions.expressions import null_to_zero
from revloom.skew.joins import salted_join
from revloom.skew.windows import SlicedWindow, row_number
from revloom.sources import dumps
from revloom.sources.scratch import scratch_scope, snapshot
from revloom.sources.store import Store, Table

AUDITED_FILES = Table(
    "audited_files",
    "file_name string, file_id bigint, n_bytes bigint, state string, n_bad bigint, "
    "n_articles bigint, n_revisions bigint, first_ts timestamp, last_ts timestamp, "
    "copy_of bigint, original string",
)

_PAGE_START = "<page>"
_DUMP_END = "</mediawiki>"


def audit_files(
    location: dumps.Location,
    store: Store,
    name_pattern: str = dumps.EXPORT_NAME_PATTERN,
) -> DataFrame:
    """Overwrite ``AUDITED_FILES`` with one row per file at ``location``, and return the table.

    ``state`` is ``empty``, ``cut_off`` (truncated mid-page), ``unclosed`` or ``complete``, and
    ``n_bytes`` is the uncompressed size. Among files with identical content, the first by id and
    path is the original; duplicates store its id in ``copy_of`` and its path in ``original``. Ids
    are extracted with ``name_pattern`` and are null if the name does not match. As in a load, a
    byte order mark is excluded from a file's content and size.

    Files of any size are supported: they are read page by page, in parallel splits unless gzipped.
    """
    with scratch_scope(), store.commit() as commit:
        files = _summarise_files(store.spark, location)
        file_stats = snapshot(dumps.with_file_numbers(files, name_pattern), "files")
        originals = file_stats.rows.groupBy("digest").agg(
            expr("min((file_id, file_name)) AS first")
        )
        joined = salted_join(
            file_stats.rows, originals, ["digest"], n_rows=file_stats.n_rows
        )
        original = when(
            expr("n_bytes > 0 AND file_name != first.file_name"), col("first")
        )
        original_cols = {
            "copy_of": original["file_id"],
            "original": original["file_name"],
        }
        commit.replace(AUDITED_FILES, joined.withColumns(original_cols))
    return store.read(AUDITED_FILES)


def _summarise_files(spark: SparkSession, location: dumps.Location) -> DataFrame:
    """Compute each file's size, state, counts and content hash (``digest``)."""
    content_stats = _contents(
        dumps.scan_delimited_text(spark, location, dumps.PAGE_END)
    )
    # A scan cannot detect a trailing delimiter, so rescan with another: no file ends in both.
    start_tag_scan = dumps.scan_delimited_text(spark, location, _PAGE_START).groupBy(
        "file_name"
    )
    other_sizes = start_tag_scan.agg(
        _sum_file_bytes(octet_length("text"), _PAGE_START).alias("other_size")
    )
    scanned = content_stats.join(other_sizes, "file_name")
    files = scanned.join(dumps.list_all_files(spark, location), "file_name", "full")

    n_bytes = null_to_zero(greatest("size", "other_size"))
    ends_with_page = col("size") < n_bytes
    state = (
        when(n_bytes == 0, "empty")
        .when(col("last_opens_page") & ~ends_with_page, "cut_off")
        .when(~col("closes_dump"), "unclosed")
        .otherwise("complete")
    )
    digest = concat_ws(":", n_bytes, "high_bits", "low_bits")
    file_stats = files.fillna(0, ["n_bad", "n_articles", "n_revisions"])
    return file_stats.withColumns(
        {"n_bytes": n_bytes, "state": state, "digest": digest}
    )


def _contents(chunks: DataFrame) -> DataFrame:
    """Aggregate page stats per file. The hash depends on page order but not on input splits."""
    pages = snapshot(_compute_page_stats(chunks), "pages")
    file_window = SlicedWindow(pages.rows, ["file_name"], ["order"], pages.n_rows)
    hashes = [
        bit_xor(xxhash64(lit(hash_col), "place", "sha256")).alias(hash_col)
        for hash_col in ("high_bits", "low_bits")
    ]
    numbered = file_window.with_columns(pages.rows, place=row_number())
    return numbered.groupBy("file_name").agg(
        *hashes,
        _sum_file_bytes(col("size"), dumps.PAGE_END).alias("size"),
        max_by("opens_page", "place").alias("last_opens_page"),
        bool_or("closes_dump").alias("closes_dump"),
        count_if("is_bad").alias("n_bad"),
        count("n_revisions").alias("n_articles"),
        F.sum("n_revisions").alias("n_revisions"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _compute_page_stats(chunks: DataFrame) -> DataFrame:
    """Reduce each page's text to summary statistics, so that no XML is stored or shuffled."""
    text = col("text")
    parsed = dumps.parse_pages(
        chunks.withColumn("page_xml", concat(text, lit(dumps.PAGE_END)))
    )
    timestamps = when(col("status") == dumps.OK, col("revisions.ts"))
    return parsed.select(
        "file_name",
        "order",
        octet_length(text).alias("size"),
        sha2(text, 256).alias("sha256"),
        text.contains(_PAGE_START).alias("opens_page"),
        text.contains(_DUMP_END).alias("closes_dump"),
        dumps.is_bad_record().alias("is_bad"),
        array_size(timestamps).alias("n_revisions"),
        array_min(timestamps).alias("first_ts"),
        array_max(timestamps).alias("last_ts"),
    )


def _sum_file_bytes(chunk_size: Column, delimiter: str) -> Column:
    """Sum the byte sizes of a file's chunks and the delimiters between them."""
    return F.sum(chunk_size) + len(delimiter) * (count("*") - 1)
