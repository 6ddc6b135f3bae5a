"""Ranking operators. Rows are ordered by descending score, then by ascending ``tiebreakers``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from revloom.skew.windows import SlicedWindow, row_number
from revloom.sources.scratch import snapshot


def rank_all(
    df: DataFrame,
    score_col: str,
    tiebreakers: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a unique 1-based rank as ``place``, without sorting a whole ranking in a single task."""
    materialized = snapshot(df, "ranked")
    keyed = materialized.rows.withColumn("_negated", -col(score_col))
    window = SlicedWindow(
        keyed, partition_by, ["_negated", *tiebreakers], materialized.n_rows
    )
    if window.crowded:
        # Break any remaining ties with a hash of the row's position in the snapshot.
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        keyed = keyed.withColumn("_stored_at", position_hash)
        window = SlicedWindow(
            keyed, partition_by, [*window.order, "_stored_at"], materialized.n_rows
        )
    return window.with_columns(keyed, place=row_number()).select("place", *df.columns)


def top_k(
    df: DataFrame,
    k: int,
    score_col: str,
    tiebreakers: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank as ``place``.

    Each task keeps its local top ``k`` per group, so only those rows are shuffled.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, not {k}")
    sort_cols = [(-col(score_col)).alias("_negated"), *tiebreakers]
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold, Spark does not prune rows before the shuffle.
        ranked = rank_all(df, score_col, tiebreakers, partition_by)
    elif partition_by:
        rank = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*sort_cols)
        )
        ranked = df.withColumn("place", rank)
    else:
        sorted_rows = sort_array(
            collect_list(struct(*sort_cols, struct("*").alias("_row")))
        )
        top_rows = df.orderBy(*sort_cols).limit(k).agg(sorted_rows.alias("best"))
        ranked = top_rows.select(posexplode("best._row")).selectExpr(
            "pos + 1 AS place", "col.*"
        )
    other_cols = [name for name in df.columns if name not in partition_by]
    return ranked.filter(col("place") <= k).select(
        *partition_by, col("place").cast("int"), *other_cols
    )
