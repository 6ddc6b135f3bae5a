"""Sample a weighted data mixture over a hierarchy of domain, language and source.

Each node allocates its token budget to its children by weight. If a child has too few tokens, the
shortfall is redistributed to its siblings, and only what they cannot cover goes to the parent's
siblings. Each leaf then samples its documents, with a separate seeded shuffle per epoch, until it
reaches its budget::

    plan_df = plan_mixture(
        docs_df, MixtureConfig({"domain": {"web": 6, "books": 3}}, total_tokens=10**12)
    )
    mixed_df = apply_mixture(docs_df, plan_df)

The plan has one row per leaf, so applying it is a filter that does not shuffle document text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from revloom.functions.expressions import or_empty, null_to_zero
from revloom.llm.documents import wrap_rows, unwrap_rows
from revloom.llm.lookups import LookupTable
from revloom.skew.windows import SlicedWindow, running_sum
from revloom.sources.scratch import Snapshot, snapshot

LEVELS = ("domain", "lang", "source")
_PATH_COLUMNS = ("root", *LEVELS)


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``weights`` sets, for each level, a node's weight relative to its siblings. Nodes are keyed by
    name or by full path, such as ``("books", "de")``; paths take precedence. Weights default to 1,
    and a weight of 0 excludes the node. ``total_tokens`` defaults to the corpus size. No document
    is used more than ``max_epochs`` times, even if the mixture then falls short of the total.
    """

    weights: Mapping[str, Mapping[str | tuple[str, ...], float]] = field(
        default_factory=dict
    )
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"the levels of the tree are {', '.join(LEVELS)}")
        all_weights = [
            weight
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ]
        if not all(
            0 <= value < math.inf for value in (*all_weights, self.total_tokens or 0)
        ):
            raise ValueError("weights and the total must be finite and not negative")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")


def map_source_to_domain(
    source: Column, domains: Mapping[str, Sequence[str]], otherwise: str
) -> Column:
    """Map ``source`` to its domain in ``domains``, falling back to ``otherwise``."""
    cases = [when(source.isin(*sources), domain) for domain, sources in domains.items()]
    return coalesce(*cases, lit(otherwise))


def plan_mixture(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build a sampling plan with one row per leaf.

    The input needs ``doc_id``, the ``LEVELS`` columns and ``n_tokens``; other columns are ignored.
    Each leaf gets ``n_docs``, ``n_tokens``, ``budget``, ``full_epochs``, ``seed`` and
    ``last_draw``. After its full epochs, a leaf samples a partial epoch up to the hash cutoff
    ``last_draw``. The cutoff gives the total closest to the budget, within half a document.

    Null names become ``''``, and null or negative token counts become 0. Leaves without tokens get
    no budget. Within a leaf, rows with the same id (including null) all count and are included or
    excluded together. Empty input produces an empty plan.
    """
    n_tokens = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("n_tokens")
    level_columns = [or_empty(level).alias(level) for level in LEVELS]
    doc_sizes = snapshot(docs_df.select("doc_id", *level_columns, n_tokens), "sizes")

    budget = col("budget")
    tokens_per_epoch = greatest("n_tokens", lit(1))
    leaves = _allocate_leaf_budgets(doc_sizes.rows, config).withColumns(
        {
            "full_epochs": call_function("div", budget, tokens_per_epoch).cast("int"),
            "remainder": budget % tokens_per_epoch,
            "seed": lit(config.seed).cast("bigint"),
        }
    )
    leaves = LookupTable(leaves, LEVELS, uses="n_docs")

    candidates_df = leaves.attach(
        doc_sizes.rows.withColumnRenamed("n_tokens", "own"), spread_by="doc_id"
    )
    candidates_df = candidates_df.filter("remainder > 0").select(
        *LEVELS, "own", "remainder", _sampling_hash("full_epochs")
    )
    # Aggregate rows with the same id so they enter the running sum together.
    doc_totals_df = candidates_df.groupBy(*LEVELS, "remainder", "draw").agg(
        F.sum("own").alias("own")
    )
    window = SlicedWindow(candidates_df, LEVELS, ["draw"], doc_sizes.n_rows)
    cutoffs_df = (
        window.with_columns(doc_totals_df, reached=running_sum("own"))
        .filter("2 * reached - own <= 2 * remainder")
        .groupBy(*LEVELS)
        .agg(F.max("draw").alias("last_draw"))
    )
    return leaves.rows.join(cutoffs_df, list(LEVELS), "left").drop("remainder")


def apply_mixture(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Sample documents according to the plan, returning one row per sampled document and epoch.

    Adds a zero-based ``epoch`` and ``draw``, the sort key within that epoch, overwriting columns
    with those names. All other columns are preserved. The input needs ``doc_id`` and the ``LEVELS``
    columns. Documents whose leaf is not in the plan are dropped.
    """
    keyed_df = wrap_rows(
        docs_df, doc_id=col("doc_id"), **{level: or_empty(level) for level in LEVELS}
    )
    planned_df = LookupTable(plan_df, LEVELS, uses="n_docs").attach(
        keyed_df, "doc_id", "inner"
    )
    in_partial_epoch = null_to_zero(
        (_sampling_hash("full_epochs") <= col("last_draw")).cast("int")
    )
    sampled_df = planned_df.withColumn(
        "n_uses", col("full_epochs") + in_partial_epoch
    ).filter("n_uses > 0")
    exploded_df = sampled_df.withColumn(
        "epoch", explode(sequence(lit(0), col("n_uses") - 1))
    )
    return unwrap_rows(exploded_df, epoch=col("epoch"), draw=_sampling_hash("epoch"))


def _sampling_hash(epoch_column: str) -> Column:
    return xxhash64("seed", epoch_column, "doc_id").alias("draw")


def _allocate_leaf_budgets(doc_sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Aggregate available tokens bottom-up, then allocate the budget top-down."""
    leaves_df = doc_sizes_df.groupBy(lit("").alias("root"), *LEVELS).agg(
        count("*").alias("n_below"), F.sum("n_tokens").alias("n_tokens")
    )
    nodes_df = leaves_df.withColumn("supply", col("n_tokens") * config.max_epochs)
    levels: list[Snapshot] = []
    for depth in range(len(LEVELS), 0, -1):
        weighted_df = nodes_df.withColumn(
            "weight", _resolve_weight(config, LEVELS[:depth])
        )
        levels.insert(0, snapshot(weighted_df, "nodes"))
        usable_supply = when(col("weight") > 0, col("supply")).otherwise(0)
        sums = [
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(usable_supply).alias("supply"),
        ]
        nodes_df = (
            levels[0]
            .rows.groupBy(*_PATH_COLUMNS[:depth])
            .agg(count("*").alias("n_below"), *sums)
        )

    target_tokens = (
        col("n_tokens") if config.total_tokens is None else lit(config.total_tokens)
    )
    nodes_df = nodes_df.withColumn(
        "budget", least(target_tokens, "supply").cast("double")
    )
    for depth, children in enumerate(levels, 1):
        nodes_df = _share(nodes_df, children, list(_PATH_COLUMNS[:depth]))
    budget = F.round("budget").cast("bigint").alias("budget")
    return nodes_df.select(*LEVELS, col("n_below").alias("n_docs"), "n_tokens", budget)


def _share(parents_df: DataFrame, children: Snapshot, keys: list[str]) -> DataFrame:
    """Allocate each parent's ``budget`` to its children by weighted water-filling.

    Each child gets min(supply, level * weight), at the level that exhausts the parent's budget.
    Children with the most supply per unit of weight saturate last. Assuming the first k of them are
    unsaturated gives a lower bound on the level, which is exact for the correct k. The level is
    therefore the maximum over all k, so no iteration is needed.
    """
    slack = (col("supply") - col("budget")).alias("slack")
    parent_lookup = LookupTable(
        parents_df.select(*keys, "n_below", slack), keys, uses="n_below"
    )
    child_key = _PATH_COLUMNS[len(keys)]
    weight_per_token = try_divide("weight", "supply")
    eligible_df = children.rows.withColumn("need", weight_per_token).filter("need > 0")
    cumulative_df = SlicedWindow(
        eligible_df, keys, ["need", child_key], children.n_rows
    ).with_columns(
        eligible_df,
        open_supply=running_sum("supply"),
        open_weight=running_sum("weight"),
    )
    fill_level = F.max((col("open_supply") - col("slack")) / col("open_weight")).alias(
        "level"
    )
    fill_levels_df = (
        parent_lookup.attach(cumulative_df, child_key)
        .groupBy(keys)
        .agg(fill_level, count("*").alias("n_children"))
    )
    joined_df = LookupTable(fill_levels_df, keys, uses="n_children").attach(
        children.rows, child_key
    )
    return joined_df.withColumn(
        "budget", least("supply", null_to_zero("level") * col("weight"))
    )


def _resolve_weight(config: MixtureConfig, path: Sequence[str]) -> Column:
    level_weights = config.weights.get(path[-1], {})

    def build_weight_case(key: str | tuple[str, ...]) -> Column:
        names = [key] if isinstance(key, str) else list(key)
        is_match = array(*path[-len(names) :]) == lit(names)
        return when(is_match, float(level_weights[key]))

    keys_by_precedence = sorted(level_weights, key=lambda key: isinstance(key, str))
    return coalesce(*map(build_weight_case, keys_by_precedence), lit(1.0))
