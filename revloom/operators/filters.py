"""Common filters and derived keys for operators on flat revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revloom.functions.expressions import or_empty
from revloom.functions.instants import in_year, revision_year


def filter_by_key(
    revisions: DataFrame,
    *,
    year: int | None = None,
    contributor: str | None = None,
    dump_no: int | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Keep revisions matching every given key. Supports predicate pushdown on stored tables."""
    if year is not None:
        revisions = revisions.filter(in_year("ts", year, zone))
    if contributor is not None:
        contributor_col = col("contributor") if contributor else or_empty("contributor")
        revisions = revisions.filter(contributor_col == contributor)
    if dump_no is not None:
        revisions = revisions.filter(col("dump_no") == dump_no)
    return revisions


def filter_attributed(revisions: DataFrame) -> DataFrame:
    """Keep revisions whose contributor is not hidden."""
    return revisions.filter(col("contributor") != "")


def with_year(revisions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add a ``year`` column derived from ``ts`` in the time zone ``zone``."""
    return revisions.withColumn("year", revision_year("ts", zone))
