"""Helpers for building document keys and passing input columns through a transform unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

ROW_COLUMN = "row"


def document_key() -> Column:
    """Build a key for joining results back to documents, even with null or duplicate ids.

    Rows with the same ``doc_id`` and ``text`` share a key. Keys sort by id, with null ids last.
    """
    return struct(
        col("doc_id").isNull().alias("no_id"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def content_hash(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, to join duplicates without shuffling their content."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest input columns in the ``ROW_COLUMN`` struct and add ``columns`` without name clashes."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias(ROW_COLUMN), *aliased_columns)


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``ROW_COLUMN`` struct and add ``columns``, replacing fields of the same name."""
    row = col(ROW_COLUMN)
    for name, column in columns.items():
        row = row.withField(name, col(name))
        df = df.withColumn(name, column)
    return df.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")
