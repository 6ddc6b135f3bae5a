"""Column expressions for arrays of revisions, such as an article's history."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    exists,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from revloom.functions.expressions import ColumnOrName, as_column, or_empty
from revloom.functions.instants import in_year, revision_year

ENTRY_FIELDS = ("rid", "contributor", "ts")


def revision_count(revisions: ColumnOrName = "revisions") -> Column:
    """Count revisions using a single nested field so Parquet scans can prune the others."""
    return size(as_column(revisions)["ts"]).cast("bigint")


def select_entry_fields(revisions: str = "revisions") -> Column:
    """Project each revision to ``rid``, ``contributor`` and ``ts``, in that order."""
    return arrays_zip(*(f"{revisions}.{field}" for field in ENTRY_FIELDS))


def contributors(revisions: ColumnOrName = "revisions") -> Column:
    """Return contributors in revision order, including duplicates; hidden ones become ``''``."""
    return transform(as_column(revisions)["contributor"], or_empty)


def distinct_contributor_count(revisions: ColumnOrName = "revisions") -> Column:
    """Count distinct contributors, treating all hidden contributors as one."""
    return size(array_distinct(contributors(revisions))).cast("bigint")


def contributor_revision_pairs(revisions: ColumnOrName = "revisions") -> Column:
    """Map each revision to a ``(contributor, revision)`` struct."""
    return transform(
        revisions,
        lambda revision: struct(
            or_empty(revision["contributor"]).alias("contributor"),
            revision.alias("revision"),
        ),
    )


def revision_years(revisions: ColumnOrName = "revisions", zone: str = "UTC") -> Column:
    """Return each revision's year, preserving order and duplicates."""
    return transform(as_column(revisions)["ts"], lambda ts: revision_year(ts, zone))


def created_at(revisions: ColumnOrName = "revisions") -> Column:
    """Return the timestamp of the first revision in the array, which may not be the earliest."""
    return get(as_column(revisions)["ts"], 0)


def main_contributor(revisions: ColumnOrName = "revisions") -> Column:
    """Return the top contributor as ``(contributor, n_revisions)``; ties go to the smallest name."""

    def update_state(acc: Column, name: Column) -> Column:
        run_length = when(name == acc["previous"], acc["run"] + 1).otherwise(1)
        top_name = when(run_length > acc["n_revisions"], name).otherwise(
            acc["contributor"]
        )
        return build_state(
            name, run_length, top_name, greatest(run_length, acc["n_revisions"])
        )

    def build_state(
        prev_name: Column, run_length: Column, top_name: Column, max_run: Column
    ) -> Column:
        return struct(
            prev_name.alias("previous"),
            run_length.alias("run"),
            top_name.alias("contributor"),
            max_run.alias("n_revisions"),
        )

    null_name = lit(None).cast("string")
    return aggregate(
        sort_array(contributors(revisions)),
        build_state(null_name, lit(0), null_name, lit(0)),
        update_state,
        lambda acc: acc.dropFields("previous", "run"),
    )


def is_active(
    min_revisions: int, min_contributors: int, revisions: ColumnOrName = "revisions"
) -> Column:
    """Check whether both activity thresholds are met, evaluating the cheaper condition first."""
    return (revision_count(revisions) >= min_revisions) & (
        distinct_contributor_count(revisions) >= min_contributors
    )


def has_revisions(revisions: ColumnOrName = "revisions") -> Column:
    """Check whether the revision array is non-empty."""
    return revision_count(revisions) > 0


def has_revision_in_year(
    revisions: ColumnOrName, year: int, zone: str = "UTC"
) -> Column:
    """Check whether any revision falls within ``year`` in ``zone``; false for an empty array."""
    return exists(as_column(revisions)["ts"], lambda ts: in_year(ts, year, zone))
