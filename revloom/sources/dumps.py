"""Read XML history dumps into page records and parse the records into articles.

A record is the text up to and including one ``</page>``. Reading and parsing run as one narrow
stage in the JVM, so dumps are never shuffled. Plain and bzip2 files are read in parallel splits.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    get,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from revloom.functions.expressions import bind, evaluate_once
from revloom.functions.fields import parse_contributor, parse_id, parse_timestamp
from revloom.functions.xml import xml_text_prefix_first, xml_elements
from revloom.sources.arrivals import build_file_stream_reader
from revloom.sources.scratch import snapshot
from revloom.sources.store import Store, Table

PAGE_END = "</page>"

# Default pattern for export file names, e.g. ``dump_1_file_17.xml``.
EXPORT_NAME_PATTERN = r"dump_(-?\d+)_file_(-?\d+)[^/]*$"

# Parse statuses. A bad record gets the status of its first validation error.
OK = "ok"
NO_REVISIONS = "no_revisions"
BAD_PAGE_ID = "bad_page_id"
BAD_REVISION_ID = "bad_revision_id"
BAD_TIMESTAMP = "bad_timestamp"
BAD_FILE_NAME = "bad_file_name"
ERROR_STATUSES = (BAD_PAGE_ID, BAD_REVISION_ID, BAD_TIMESTAMP, BAD_FILE_NAME)

# Maximum number of characters of an invalid value to include in a log message.
_EXCERPT_CHARS = 100

BAD_RECORDS = Table(
    "bad_records",
    "dump_no int, file_name string, status string, bad_value string, page_xml string",
)

# A file, folder or glob, or a list of them.
Location = str | Sequence[str]

# Maps each dump number to its location.
Dumps = Mapping[int, Location]

# Extracts an additional field from a revision's XML.
FieldReader = Callable[[Column], Column]

log = logging.getLogger(__name__)


class BadRecordsError(ValueError):
    """Raised when a strict load finds records with an invalid id or timestamp."""


@dataclass(frozen=True)
class OnBadRecords:
    """How a load handles bad records, beyond dropping them entirely and logging a summary.

    If ``strict`` is set, bad records fail the load. If ``quarantine`` is set to a store path, they
    are written to its ``BAD_RECORDS`` table regardless of ``strict``.
    """

    strict: bool = False
    quarantine: str | None = None


LENIENT = OnBadRecords()


@dataclass(frozen=True)
class LoadedDumps:
    """The valid articles and rejected records from a single pass over the dumps."""

    articles: DataFrame
    bad_records: DataFrame
    n_bad_records: int


def scan_pages(spark: SparkSession, location: Location) -> DataFrame:
    """Read the XML files at ``location`` into one ``(file_name, page_xml)`` row per record.

    Folders are read recursively.
    """
    raw_df = spark.read.text(
        _normalise_paths(location), lineSep=PAGE_END, recursiveFileLookup=True
    )
    return _restore_page_records(raw_df)


def read_page_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records, as in ``scan_pages``, from files arriving anywhere under ``folder``."""
    reader = build_file_stream_reader(spark, files_per_batch)
    return _restore_page_records(
        reader.text(folder, lineSep=PAGE_END, recursiveFileLookup=True)
    )


def scan_dumps(spark: SparkSession, dumps: Dumps) -> DataFrame:
    """Read records from multiple dumps, tagging each with its key in ``dumps`` as ``dump_no``."""
    if not dumps:
        raise ValueError("name at least one dump")
    scans = [
        scan_pages(spark, location).select(
            lit(dump_no).alias("dump_no"), "file_name", "page_xml"
        )
        for dump_no, location in dumps.items()
    ]
    return reduce(DataFrame.unionByName, scans)


def list_dump_files(spark: SparkSession, dumps: Dumps) -> DataFrame:
    """List ``dump_no`` and ``file_name`` as in ``scan_dumps``, without reading file contents."""
    listings = [
        spark.read.load(
            _normalise_paths(location), format="binaryFile", recursiveFileLookup=True
        ).select(
            lit(dump_no).alias("dump_no"), col("_metadata.file_path").alias("file_name")
        )
        for dump_no, location in dumps.items()
    ]
    return reduce(DataFrame.unionByName, listings)


def list_all_files(spark: SparkSession, location: Location) -> DataFrame:
    """List the ``file_name`` of every file, including empty files, which scans omit."""
    paths = spark.read.text(
        _normalise_paths(location), recursiveFileLookup=True
    ).inputFiles()
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    return paths_df.select(
        regexp_replace("path", r"^(\w+):///", "$1:/").alias("file_name")
    )


def scan_delimited_text(
    spark: SparkSession, location: Location, delimiter: str
) -> DataFrame:
    """Read each delimited record as ``text``, with its ``file_name`` and ``order`` in the file.

    Empty records are kept, but a trailing delimiter does not produce an extra record.
    """
    raw_df = spark.read.text(
        _normalise_paths(location), lineSep=delimiter, recursiveFileLookup=True
    )
    order = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("serial")
    )
    return raw_df.select(
        col("_metadata.file_path").alias("file_name"),
        order.alias("order"),
        col("value").alias("text"),
    )


def with_file_numbers(
    records_df: DataFrame, name_pattern: str = EXPORT_NAME_PATTERN
) -> DataFrame:
    """Add ``dump_no`` and ``file_id`` from the pattern's two groups in ``file_name``, or null."""
    dump_no, file_id = (
        regexp_extract("file_name", name_pattern, group) for group in (1, 2)
    )
    return records_df.withColumns(
        {"dump_no": dump_no.try_cast("int"), "file_id": file_id.try_cast("bigint")}
    )


def split_pages(files_df: DataFrame, column: str = "file_xml") -> DataFrame:
    """Split a column of whole-file XML into records, indexed within each file by ``piece``."""
    other_cols = [name for name in files_df.columns if name != column]
    return (
        files_df.select(
            *other_cols, posexplode(split(column, PAGE_END)).alias("piece", "page_xml")
        )
        .filter(col("page_xml") != "")
        .withColumn("page_xml", concat("page_xml", lit(PAGE_END)))
    )


def parse_pages(records_df: DataFrame, **extra_fields: FieldReader) -> DataFrame:
    """Add ``aid``, ``title``, ``revisions``, ``status`` and ``bad_value`` to every record.

    ``bad_value`` is the raw text that failed validation. Each revision has ``rid``,
    ``contributor``, ``ts`` and any ``extra_fields``.
    """
    entries = transform(
        xml_elements("page_xml", "revision"),
        lambda xml: _parse_revision(xml, extra_fields),
    )
    parsed_df = records_df.withColumn("_entries", evaluate_once(entries))
    parsed_df = parsed_df.withColumn(
        "_id_text", evaluate_once(xml_text_prefix_first("page_xml", "id"))
    )
    aid = parse_id("_id_text")
    invalid_values = {
        BAD_PAGE_ID: when(aid.isNull(), col("_id_text")),
        BAD_REVISION_ID: _get_first_invalid_value("rid"),
        BAD_TIMESTAMP: _get_first_invalid_value("ts"),
    }
    status = coalesce(
        *(when(text.isNotNull(), error) for error, text in invalid_values.items()),
        when(size("_entries") > 0, OK).otherwise(NO_REVISIONS),
    )
    return parsed_df.withColumns(
        {
            "aid": aid,
            "title": xml_text_prefix_first("page_xml", "title"),
            "revisions": col("_entries.value"),
            "status": status,
            "bad_value": coalesce(*invalid_values.values()),
        }
    ).drop("_entries", "_id_text")


def is_bad_record() -> Column:
    """Return whether a parsed record has an error status, such as an invalid id or timestamp."""
    return col("status").isin(*ERROR_STATUSES)


def select_valid_articles(parsed_df: DataFrame) -> DataFrame:
    """Return valid articles, excluding bad records, file trailers and pages without revisions."""
    return parsed_df.filter(col("status") == OK).drop("page_xml", "status", "bad_value")


def load_records(
    records_df: DataFrame, policy: OnBadRecords = LENIENT, **extra_fields: FieldReader
) -> LoadedDumps:
    """Parse and materialize records in a single pass, keeping raw XML only for bad records."""
    return load_parsed(parse_pages(records_df, **extra_fields), policy)


def load_parsed(records_df: DataFrame, policy: OnBadRecords = LENIENT) -> LoadedDumps:
    """Materialize the output of ``parse_pages`` and apply the bad record policy."""
    xml_if_bad = when(is_bad_record(), col("page_xml"))
    excerpt = concat(lit("'"), left("bad_value", lit(_EXCERPT_CHARS)), lit("'"))
    parsed = snapshot(
        records_df.withColumn("page_xml", xml_if_bad),
        "parsed-pages",
        example=F.min(concat(excerpt, lit(" in "), "file_name")),
        **{error: count_if(col("status") == error) for error in ERROR_STATUSES},
    )
    bad_records_df = parsed.rows.filter(is_bad_record()).drop(
        "aid", "title", "revisions"
    )
    if policy.quarantine is not None:
        with Store(records_df.sparkSession, policy.quarantine).commit() as commit:
            commit.replace(BAD_RECORDS, bad_records_df)
    error_counts = {
        error: parsed.metrics[error]
        for error in ERROR_STATUSES
        if parsed.metrics[error]
    }
    if error_counts:
        message = (
            f"bad records: {error_counts}, for example {parsed.metrics['example']}"
        )
        if policy.strict:
            raise BadRecordsError(message)
        log.warning("left out %s", message)
    return LoadedDumps(
        select_valid_articles(parsed.rows), bad_records_df, sum(error_counts.values())
    )


def load_dumps(
    spark: SparkSession, dumps: Dumps, policy: OnBadRecords = LENIENT
) -> LoadedDumps:
    """Read the XML files of the given dumps and load them with ``load_records``."""
    return load_records(scan_dumps(spark, dumps), policy)


def _normalise_paths(location: Location) -> list[str]:
    return [location] if isinstance(location, str) else list(location)


def _restore_page_records(raw_df: DataFrame) -> DataFrame:
    """Drop empty records and restore the ``</page>`` delimiter stripped by the text source."""
    return raw_df.filter(octet_length("value") > 0).select(
        col("_metadata.file_path").alias("file_name"),
        concat("value", lit(PAGE_END)).alias("page_xml"),
    )


def _parse_revision(xml: Column, extra_fields: Mapping[str, FieldReader]) -> Column:
    """Parse a revision into its typed ``value`` and the raw ``text`` of its id and timestamp."""

    def parse_fields(text: Column) -> Column:
        value = struct(
            parse_id(text["rid"]).alias("rid"),
            parse_contributor(xml).alias("contributor"),
            parse_timestamp(text["ts"]).alias("ts"),
            *(read_field(xml).alias(name) for name, read_field in extra_fields.items()),
        )
        return struct(value.alias("value"), text.alias("text"))

    rid, ts = (xml_text_prefix_first(xml, name) for name in ("id", "timestamp"))
    return bind(struct(rid.alias("rid"), ts.alias("ts")), parse_fields)


def _get_first_invalid_value(field: str) -> Column:
    invalid_entries = F.filter("_entries", lambda entry: entry["value"][field].isNull())
    return get(invalid_entries, 0)["text"][field]
