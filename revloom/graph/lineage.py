"""Revision lineage within each article, derived from parent revision ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from revloom.functions.expressions import null_to_zero
from revloom.operators.histories import deduplicate_revisions
from revloom.skew.joins import salted_join
from revloom.skew.windows import SlicedWindow, lag, row_number, running_max
from revloom.sources.scratch import Snapshot, snapshot


def compute_revision_lineage(revisions: DataFrame) -> DataFrame:
    """Return each revision's ``root_rid`` and its ``depth`` below that root.

    A parent is valid if it belongs to the same article and has a smaller id. The parent is nearly
    always the preceding revision, so one window collapses the history into consecutive runs, and
    only the few edges between runs have to be resolved with joins.
    """
    runs = snapshot(
        SlicedWindow(revisions, ["aid"], ["rid"]).apply(revisions, _assign_runs), "runs"
    )
    roots = _find_run_roots(runs)
    return salted_join(runs.rows, roots, ["aid", "run"], "left", runs.n_rows).select(
        "aid",
        "rid",
        coalesce("ancestor", "run").alias("root_rid"),
        (col("offset") + null_to_zero("steps")).alias("depth"),
    )


def _assign_runs(revisions: DataFrame, window: SlicedWindow) -> DataFrame:
    """Assign each revision a ``run`` (the run's first revision id) and an ``offset`` within it.

    ``parent`` is set only on the first revision of a run.
    """
    by_id = window.sliced(deduplicate_revisions(revisions, "parent_rid"))
    by_id = window.extend(by_id, seq=row_number(), previous_rid=lag("rid"))
    continues_run = col("parent_rid") == col("previous_rid")
    run_start = when(continues_run, None).otherwise(struct("rid", "seq"))
    by_id = window.extend(by_id, start=running_max(run_start))
    offset = col("seq") - col("start.seq")
    is_branch_start = (offset == 0) & (col("parent_rid") < col("rid"))
    return by_id.select(
        "aid",
        "rid",
        col("start.rid").alias("run"),
        offset.alias("offset"),
        when(is_branch_start, col("parent_rid")).alias("parent"),
    )


def _find_run_roots(runs: Snapshot) -> DataFrame:
    """Return the root ``ancestor`` and its distance in ``steps`` for each run that has a parent.

    Uses pointer jumping: each iteration replaces a run's ancestor with that ancestor's own
    ancestor, doubling the distance covered.
    """
    branches = runs.rows.filter(col("parent").isNotNull()).select(
        "aid", "run", "parent"
    )
    parents = runs.rows.select(
        "aid",
        col("rid").alias("parent"),
        col("run").alias("ancestor"),
        (col("offset") + 1).alias("steps"),
    )
    with_parents = salted_join(branches, parents, ["aid", "parent"])
    pointers = snapshot(with_parents.select("aid", "run", "ancestor", "steps"), "jumps")
    n_updated = pointers.n_rows
    while n_updated:
        ancestors = pointers.rows.select("aid", "run", "ancestor", "steps")
        next_ancestors = ancestors.toDF("aid", "ancestor", "further", "more_steps")
        updated = salted_join(
            ancestors, next_ancestors, ["aid", "ancestor"], "left", pointers.n_rows
        ).select(
            "aid",
            "run",
            coalesce("further", "ancestor").alias("ancestor"),
            (col("steps") + null_to_zero("more_steps")).alias("steps"),
            col("further").isNotNull().alias("moved"),
        )
        previous = pointers
        pointers = snapshot(updated, "jumps", n_moved=count_if("moved"))
        previous.discard()
        n_updated = pointers.metrics["n_moved"]
    return pointers.rows
