"""Detection of reverts and edit wars, based on repeated text checksums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, struct

from revloom.operators.histories import apply_timeline_window, deduplicate_revisions
from revloom.skew.windows import SlicedWindow, lag, row_number


def find_identity_reverts(revisions: DataFrame) -> DataFrame:
    """Find revisions that restore an earlier text of their article, with no lookback limit.

    ``restored_rid`` is the latest earlier revision with that text. ``n_undone`` counts the revisions
    in between, and ``undone_contributor`` is the author of the last of them.
    """
    return apply_timeline_window(revisions, _find_reverts)


def find_edit_wars(revisions: DataFrame) -> DataFrame:
    """Find pairs of non-hidden contributors who reverted each other on the same article."""
    reverter = col("contributor")
    reverted = col("undone_contributor")
    reverts = find_identity_reverts(revisions).filter(
        (reverter != "") & (reverted != "") & (reverter != reverted)
    )
    pairs = reverts.groupBy(
        "aid",
        least(reverter, reverted).alias("contributor_a"),
        greatest(reverter, reverted).alias("contributor_b"),
    ).agg(
        count_if(reverter < reverted).alias("n_by_a"),
        count_if(reverter > reverted).alias("n_by_b"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return pairs.filter("n_by_a > 0 AND n_by_b > 0")


def _find_reverts(revisions: DataFrame, timeline: SlicedWindow) -> DataFrame:
    has_sha1 = col("sha1") != ""
    numbered = timeline.with_columns(
        deduplicate_revisions(revisions, "ts", "contributor", "sha1"),
        seq=row_number(),
        undone_contributor=lag("contributor"),
    )
    sha1_window = timeline.narrowed(revisions.filter(has_sha1), "sha1")
    return (
        sha1_window.with_columns(
            numbered.filter(has_sha1), restored=lag(struct("seq", "rid"))
        )
        .select(
            "aid",
            "rid",
            "contributor",
            "ts",
            col("restored.rid").alias("restored_rid"),
            (col("seq") - col("restored.seq") - 1).alias("n_undone"),
            "undone_contributor",
        )
        .filter("n_undone > 0")
    )
