"""Data quality checks on flat revisions, to run before relying on their counts and ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from revloom.operators.histories import deduplicate_revisions
from revloom.skew.joins import salted_join
from revloom.skew.windows import SlicedWindow, lag

_DISTINCT_COUNT_ALIASES = {
    "dump_no": "n_dumps",
    "aid": "n_articles",
    "title": "n_titles",
    "contributor": "n_contributors",
    "ts": "n_times",
}


def find_duplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Return duplicated revision ids with their row counts and per-column distinct counts."""
    # Find duplicates by id first, so the expensive distinct counts run on only those few rows.
    duplicate_ids = revisions.groupBy("rid").count().filter("count > 1").select("rid")
    duplicates = salted_join(
        revisions.select("rid", *_DISTINCT_COUNT_ALIASES),
        duplicate_ids,
        ["rid"],
        "left_semi",
    )
    return duplicates.groupBy("rid").agg(
        count("*").alias("n_rows"),
        *(
            count_distinct(column).alias(name)
            for column, name in _DISTINCT_COUNT_ALIASES.items()
        ),
    )


def audit_histories(revisions: DataFrame) -> DataFrame:
    """Find articles whose history has out-of-order timestamps, missing parents or forks."""
    anomalies = SlicedWindow(revisions, ["aid"], ["pos", "rid"]).apply(
        revisions, _count_anomalies
    )
    return anomalies.filter("n_backward + n_missing_parents + n_forks > 0")


def _count_anomalies(revisions: DataFrame, listing: SlicedWindow) -> DataFrame:
    deduplicated = deduplicate_revisions(revisions, "pos", "ts", "parent_rid")
    with_previous_ts = listing.with_columns(deduplicated, previous_ts=lag("ts"))

    def build_reference(id_col: str, is_self: bool, is_backward: Column) -> Column:
        return struct(
            col(id_col).alias("id"),
            lit(is_self).alias("itself"),
            is_backward.alias("backward"),
        )

    # Each revision references its own id and its parent's. Grouping by id avoids a self-join.
    references = array(
        build_reference("rid", True, col("ts") < col("previous_ts")),
        build_reference("parent_rid", False, lit(False)),
    )
    id_stats = (
        with_previous_ts.select("aid", inline(references))
        .filter(col("id").isNotNull())
        .groupBy("aid", "id")
        .agg(
            bool_or("itself").alias("present"),
            bool_or("backward").alias("backward"),
            count_if(~col("itself")).alias("children"),
        )
    )
    return id_stats.groupBy("aid").agg(
        count_if("present").alias("n_revisions"),
        count_if("backward").alias("n_backward"),
        F.sum(when(col("present"), 0).otherwise(col("children"))).alias(
            "n_missing_parents"
        ),
        count_if(col("children") > 1).alias("n_forks"),
    )
