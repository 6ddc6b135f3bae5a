"""Predict the probability that a revision is reverted by the next edit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from revloom.functions.fields import is_ip_address
from revloom.functions.instants import seconds_between, year_start
from revloom.models.regression import Metrics, fit, evaluate_ranking
from revloom.operators.histories import apply_timeline_window, deduplicate_revisions
from revloom.skew.windows import SlicedWindow, lag, lead
from revloom.sources.scratch import snapshot

# Each size-change and time-gap threshold becomes a separate indicator feature.
_BYTE_THRESHOLDS = (-1024, -256, -64, -16, 0, 16, 32, 64, 256)
_SECONDS_THRESHOLDS = (100, 1_000, 10_000, 1_000_000)


def predict_reverts(revisions: DataFrame, from_year: int) -> DataFrame:
    """Score each revision from ``from_year`` onwards with a model trained on earlier revisions.

    ``score`` depends on the revision and the two before it. ``undone`` is the ground-truth label.
    """
    edits = snapshot(apply_timeline_window(revisions, _with_edit_context), "edits").rows
    features = _build_features()
    features_df = edits.withColumns(features)
    cutoff = year_start(from_year)
    reverted_before_cutoff = col("undone") & (col("next_ts") < cutoff)
    train_df = features_df.filter(col("ts") < cutoff).withColumn(
        "label", reverted_before_cutoff
    )
    model = fit(train_df, list(features), "binomial", penalty=1e-4)
    scored = model.transform(features_df.filter(col("ts") >= cutoff))
    return scored.select("aid", "rid", col("prediction").alias("score"), "undone")


def evaluate(scores: DataFrame) -> Metrics:
    """Compute the ROC AUC of the scores against actual reverts."""
    return evaluate_ranking(scores, col("undone"))


def _with_edit_context(revisions: DataFrame, window: SlicedWindow) -> DataFrame:
    flagged = revisions.withColumn("explained", col("summary").isNotNull())
    columns = ["ts", "contributor", "sha1", "text_bytes"]
    edits = window.sliced(
        deduplicate_revisions(flagged, *columns, "minor", "explained")
    )
    edits = window.extend(
        edits, before=lag(struct(*columns)), after=lead(struct("ts", "sha1"))
    )
    edits = window.extend(edits, sha1_two_before=lag("before.sha1"))

    def is_revert(first: str, middle: str, last: str) -> Column:
        hashes_match = (col(first) == col(last)) & (col(first) != "")
        return coalesce(hashes_match, lit(False)) & ~col(middle).eqNullSafe(col(first))

    return edits.select(
        "aid",
        "rid",
        "ts",
        "minor",
        "explained",
        "text_bytes",
        is_ip_address("contributor").alias("anonymous"),
        (col("contributor") == col("before.contributor")).alias("same_hand"),
        (col("text_bytes").cast("bigint") - col("before.text_bytes")).alias("growth"),
        seconds_between("before.ts", "ts").alias("gap"),
        is_revert("sha1_two_before", "before.sha1", "sha1").alias("undoes"),
        is_revert("before.sha1", "sha1", "after.sha1").alias("undone"),
        col("after.ts").alias("next_ts"),
    )


def _build_features() -> dict[str, Column]:
    size_delta, gap = col("growth"), col("gap")
    flags = [
        *(
            col(name)
            for name in ("anonymous", "minor", "explained", "same_hand", "undoes")
        ),
        col("text_bytes") == 0,
        col("text_bytes") < -size_delta,
        size_delta.isNull(),
        gap.isNull(),
        *(size_delta >= threshold for threshold in _BYTE_THRESHOLDS),
        *(gap >= threshold for threshold in _SECONDS_THRESHOLDS),
    ]
    return {f"sign_{i}": when(flag, 1.0).otherwise(0.0) for i, flag in enumerate(flags)}
