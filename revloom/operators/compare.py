"""Compare the contributors of two dumps.

The operators take ``sides``: the flat revisions of both dumps, combined by ``union_sides`` or
selected from one table by ``tag_dump_sides``. Aggregating them together replaces a full outer join
and allows map-side partial aggregation of a high-volume contributor's rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from revloom.functions.expressions import null_to_zero
from revloom.functions.instants import in_year
from revloom.functions.revision_lists import ENTRY_FIELDS
from revloom.operators.chunks import (
    CHUNK_SIZE,
    TIME_ORDER,
    assign_chunks,
    collect_chunk,
)
from revloom.operators.filters import filter_by_key, with_year
from revloom.operators.measures import Measure
from revloom.skew.joins import salted_join
from revloom.sources.scratch import snapshot

_CONTRIBUTOR_SIDE_KEYS = ["contributor", "is_left"]


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the revisions of two tables, tagging each row's source with ``is_left``."""
    return left.select(*ENTRY_FIELDS, lit(True).alias("is_left")).unionByName(
        right.select(*ENTRY_FIELDS, lit(False).alias("is_left"))
    )


def tag_dump_sides(
    revisions: DataFrame, left_dump: int = 1, right_dump: int = 2
) -> DataFrame:
    """Tag two different dumps in one table as ``union_sides`` would, using a single scan."""
    filtered = revisions.filter(col("dump_no").isin(left_dump, right_dump))
    return filtered.select(
        *ENTRY_FIELDS, (col("dump_no") == left_dump).alias("is_left")
    )


def cogroup_by_contributor(sides: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Collect each contributor's ``left_revisions`` and ``right_revisions`` in time-ordered chunks.

    A contributor present on only one side gets an empty array for the other.
    """
    is_left = col("is_left")
    chunked = assign_chunks(sides, _CONTRIBUTOR_SIDE_KEYS, TIME_ORDER, chunk_size)
    return chunked.groupBy("contributor", "chunk_no").agg(
        collect_chunk(TIME_ORDER, only=is_left).alias("left_revisions"),
        collect_chunk(TIME_ORDER, only=~is_left).alias("right_revisions"),
    )


def filter_cogrouped(sides: DataFrame, predicate: Measure) -> DataFrame:
    """Return contributors who satisfy ``predicate`` on each side separately, with revision counts.

    The predicate is evaluated over a side's full history. An empty side uses ``if_empty``.
    """
    by_side = sides.groupBy(_CONTRIBUTOR_SIDE_KEYS)
    if predicate.column is None:
        side_results = by_side.count().join(
            predicate.compute(sides, _CONTRIBUTOR_SIDE_KEYS),
            _CONTRIBUTOR_SIDE_KEYS,
            "left",
        )
    else:
        side_results = by_side.agg(count("*").alias("count"), predicate.column)
    is_left = col("is_left")
    n_revisions = col("count")
    present_sides_pass = bool_and(coalesce("value", lit(False)))
    missing_sides_pass = lit(bool(predicate.if_empty)) | (count("*") == 2)
    contributor_results = side_results.groupBy("contributor").agg(
        null_to_zero(F.sum(when(is_left, n_revisions))).alias("n_left"),
        null_to_zero(F.sum(when(~is_left, n_revisions))).alias("n_right"),
        (present_sides_pass & missing_sides_pass).alias("passes"),
    )
    return contributor_results.filter("passes").drop("passes")


def cogroup_matching(
    sides: DataFrame, predicate: Measure, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Apply ``cogroup_by_contributor`` to the contributors selected by ``filter_cogrouped``.

    The predicate is applied first, so no arrays are built for contributors who fail it.
    """
    matching_contributors = filter_cogrouped(sides, predicate).select("contributor")
    matching_revisions = snapshot(
        salted_join(sides, matching_contributors, ["contributor"], "left_semi"),
        "passing",
    )
    return cogroup_by_contributor(matching_revisions.rows, chunk_size)


def common_contributors(sides: DataFrame, year: int, zone: str = "UTC") -> DataFrame:
    """Return contributors on both sides, with counts and a flag for editing both in ``year``."""
    is_left = col("is_left")
    is_in_year = in_year("ts", year, zone)
    both_in_year = bool_or(is_left & is_in_year) & bool_or(~is_left & is_in_year)
    presence = sides.groupBy("contributor").agg(
        count_if(is_left).alias("n_left"),
        count_if(~is_left).alias("n_right"),
        both_in_year.alias("both_in_year"),
    )
    return presence.filter("n_left > 0 AND n_right > 0")


def count_common_contributors(
    sides: DataFrame, year: int | None = None, zone: str = "UTC"
) -> DataFrame:
    """Return one row counting contributors on each side and on both, for ``year`` or all time."""
    return _count_overlap(
        _flag_side_presence(filter_by_key(sides, year=year, zone=zone), []), []
    )


def common_contributors_per_year(sides: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return ``count_common_contributors`` for each year, plus an all-time row with a null year."""
    yearly_presence = _flag_side_presence(with_year(sides, zone), ["year"])
    all_time_presence = yearly_presence.groupBy("contributor").agg(
        bool_or("on_left").alias("on_left"), bool_or("on_right").alias("on_right")
    )
    return _count_overlap(yearly_presence, ["year"]).unionByName(
        _count_overlap(all_time_presence, []), allowMissingColumns=True
    )


def _flag_side_presence(sides: DataFrame, by: Sequence[str]) -> DataFrame:
    return sides.groupBy(*by, "contributor").agg(
        bool_or("is_left").alias("on_left"), bool_or(~col("is_left")).alias("on_right")
    )


def _count_overlap(presence: DataFrame, by: Sequence[str]) -> DataFrame:
    return presence.groupBy(*by).agg(
        count_if("on_left").alias("n_left"),
        count_if("on_right").alias("n_right"),
        count_if(col("on_left") & col("on_right")).alias("n_both"),
    )
