"""Communities of contributors who work on the same articles.

Contributors and articles are clustered to maximise bipartite modularity (Barber, 2007): the
fraction of edge weight within communities, minus the fraction expected in a random graph.
Subtracting the expected weight stops a bot that edits everything from merging all communities.

Each iteration moves the articles and then the contributors to their best community. In between,
it merges communities where that improves modularity (Liu and Murata, 2010). Every step is linear
in the number of edges.

Edges are partitioned into blocks of bounded size, with high-degree vertices salted across blocks.
Spark shuffles arrays between blocks, and each task joins and aggregates its block with pandas.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from revloom.graph.blocks import RoutedFrames, BlockedTables, filter_tables
from revloom.graph.links import build_weighted_edges
from revloom.skew.joins import salted_join
from revloom.skew.sampling import SLICES_PER_PARTITION
from revloom.sources.scratch import Snapshot, snapshot

_LINKS_PER_BLOCK = 500_000

# ``degree`` is a vertex's total edge weight, and ``inside`` is the part within a given community.
# A label's volume on one side, ``people`` or ``pages``, is the summed degree of its vertices there.
_LINK = ["source", "vertex", "degree", "inside"]
_OPTION = ["vertex", "degree", "label", "volume", "inside"]
_VOLUMES = ["people", "pages"]
_PARTNER_VOLUMES = ["partner_people", "partner_pages"]
_COLUMNS = {
    "to_people": _LINK,
    "to_pages": _LINK,
    "options": _OPTION,
    "choices": _OPTION,
    "labels": ["vertex", "degree", "label", "inside"],
    "reached": ["vertex", "label", "inside"],
    # Partial label volumes from block ``asker``. The totals are routed back to that block.
    "parts": ["asker", "known_as", "label", *_VOLUMES],
    "volumes": ["known_as", "label", *_VOLUMES],
    "ties": ["label", "partner", "tie"],
    "weighed_ties": ["label", "partner", "tie", *_VOLUMES, *_PARTNER_VOLUMES],
    "gains": ["whole", "remainder"],
}

log = logging.getLogger(__name__)


def detect_contributor_communities(revisions: DataFrame) -> DataFrame:
    """Return each contributor's ``community``, identified by the id of its seed article.

    ``n_members`` is the number of contributors in the community, and ``loyalty`` is the fraction
    of the contributor's revisions made to its articles.
    """
    edges = snapshot(build_weighted_edges(revisions).drop("last_ts"), "links")
    members = find_communities(edges)
    sizes = members.rows.groupBy("label").agg(F.count("*").alias("n_members"))
    with_sizes = salted_join(members.rows, sizes, ["label"], n_rows=members.n_rows)
    return with_sizes.select(
        "contributor", col("label").alias("community"), "n_members", "loyalty"
    )


def find_communities(links: Snapshot, min_gain: float = 0.01) -> Snapshot:
    """Compute each contributor's ``label`` and ``loyalty`` from ``build_weighted_edges`` output.

    Stops once an iteration improves modularity by no more than ``min_gain``. The result depends
    only on the edges, not on their order or partitioning.
    """
    graph = _BipartiteGraph(links)
    labels = graph.first_choices()
    modularity = graph.modularity(labels)
    for iteration in count():
        new_labels = graph.improve(labels, seed=iteration)
        new_modularity = graph.modularity(new_labels)
        gain = new_modularity - modularity
        modularity = max(new_modularity, modularity)
        labels, stale_labels = (
            (new_labels, labels) if gain > 0 else (labels, new_labels)
        )
        log.info("modularity after iteration %d: %.3f", iteration + 1, modularity)
        stale_labels.discard()
        if gain <= max(min_gain, 0):
            break
    members = snapshot(graph.members(labels), "members")
    for intermediate in (labels, graph.links, graph.names):
        intermediate.discard()
    return members


class _BipartiteGraph:
    """A contributor-article graph with integer vertex ids, and the Spark jobs that label it."""

    def __init__(self, links: Snapshot):
        contributors = links.rows.groupBy("contributor").agg(
            F.sum("weight").alias("degree"),
            F.sum(when(col("aid").isNotNull(), col("weight"))).alias("linked"),
        )
        contributors = contributors.withColumn("vertex", monotonically_increasing_id())
        self.names = snapshot(contributors, "people", total=F.sum("linked"))
        cores = links.rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = cores * math.ceil(max(links.n_rows, 1) / _LINKS_PER_BLOCK / cores)
        self._blocks = blocks = BlockedTables(n_blocks, _COLUMNS)
        self._steps = steps = _BlockOperations(
            n_blocks, self.names.metrics["total"] or 1
        )

        vertex_lookup = self.names.rows.drop("linked").hint("shuffle_hash")
        valid_edges = links.rows.selectExpr(
            "contributor", "aid AS source", "weight AS inside"
        ).dropna()
        indexed_edges = salted_join(
            valid_edges, vertex_lookup, ["contributor"], n_rows=links.n_rows
        )
        partitioned_edges = blocks.pack(indexed_edges.select(_LINK), steps.deal)
        with_partials = snapshot(
            blocks.apply(steps.ask_for_degrees, partitioned_edges), "links"
        )
        degrees = blocks.apply(steps.add_up, filter_tables(with_partials.rows, "parts"))
        bidirectional_edges = blocks.apply(
            steps.link, filter_tables(with_partials.rows, "to_people"), degrees
        )
        self.links = snapshot(bidirectional_edges, "links")
        with_partials.discard()

    def modularity(self, contributor_labels: Snapshot) -> float:
        """Compute modularity right after a contributor label update, using exact integer sums."""
        gains = self._blocks.collect(contributor_labels.rows, "gains").sum()
        total = self._steps.total
        return (int(gains["whole"]) * total + int(gains["remainder"])) / total**2

    def first_choices(self) -> Snapshot:
        """Return the initial contributor labels, with each article in its own community."""
        candidates = filter_tables(self.links.rows, "choices")
        return snapshot(
            self._blocks.apply(self._steps.settle_people, candidates), "labels"
        )

    def improve(self, contributor_labels: Snapshot, seed: int) -> Snapshot:
        """Relabel articles, merge communities, and return the updated contributor labels."""
        apply, steps = self._blocks.apply, self._steps
        (hash_seed,) = contributor_labels.rows.sparkSession.sql(
            "VALUES (xxhash64(?))", [seed]
        ).first()
        volumes = apply(steps.add_up, filter_tables(contributor_labels.rows, "parts"))
        candidates = self._offers(contributor_labels, volumes, "to_pages", "people")
        best_candidates = apply(partial(steps.choose, keep_reached=True), candidates)
        article_labels = snapshot(
            apply(partial(steps.settle_pages, seed=hash_seed), best_candidates),
            "labels",
        )

        partials = filter_tables(article_labels.rows, "parts")
        volumes = apply(
            steps.add_up, filter_tables(contributor_labels.rows, "parts"), partials
        )
        ties = apply(
            steps.weigh_ties, filter_tables(article_labels.rows, "ties"), volumes
        )
        merged = apply(
            partial(steps.merge, seed=hash_seed),
            apply(steps.choose_partners, ties),
            partials,
        )
        candidates = self._offers(
            article_labels, apply(steps.add_up, merged), "to_people", "pages"
        )
        new_labels = snapshot(
            apply(steps.settle_people, apply(steps.choose, candidates)), "labels"
        )
        article_labels.discard()
        return new_labels

    def members(self, contributor_labels: Snapshot) -> DataFrame:
        """Return each ``contributor`` with their ``label`` and ``loyalty``."""
        labels = self._blocks.unpack(contributor_labels.rows, "labels").dropDuplicates(
            ["vertex"]
        )
        loyalty = (col("inside") / col("degree")).alias("loyalty")
        with_names = labels.join(
            self.names.rows.select("vertex", "contributor"), "vertex"
        )
        return with_names.select("contributor", "label", loyalty)

    def _offers(
        self, source_labels: Snapshot, volumes: DataFrame, links: str, side: str
    ) -> DataFrame:
        propagate_labels = partial(self._steps.offer, links=links, side=side)
        labels = filter_tables(source_labels.rows, "labels")
        return self._blocks.apply(
            propagate_labels, filter_tables(self.links.rows, links), labels, volumes
        )


@dataclass(frozen=True)
class _BlockOperations:
    """Per-block pandas operations for a graph whose edge weights sum to ``total``.

    Every vertex and label hashes to a primary block. Hot keys are sharded across that block and
    the ones that follow it.
    """

    n_blocks: int
    total: int

    def deal(self, links: pd.DataFrame) -> RoutedFrames:
        """Partition edges by contributor."""
        yield "to_people", links.assign(
            block=self._share(links.vertex, links.degree, links.source)
        )

    def ask_for_degrees(self, block: int, tables: dict) -> RoutedFrames:
        """Emit partial article degrees as the volumes of single-article communities."""
        edges = tables["to_people"]
        yield "to_people", edges.assign(block=block)
        yield "parts", self._parts(
            block, edges.inside.groupby(edges.source).sum(), "pages"
        )

    def link(self, block: int, tables: dict) -> RoutedFrames:
        """Route each edge to both endpoints, and emit the contributors' initial candidate labels."""
        edges = tables["to_people"]
        degrees = edges.source.map(tables["volumes"].set_index("known_as").pages)
        reverse = {"source": edges.vertex, "vertex": edges.source, "degree": degrees}
        yield "to_pages", edges.assign(**reverse, block=block)
        yield "to_people", edges.assign(
            block=self._share(edges.source, degrees, edges.vertex)
        )
        yield "choices", self._to_all_shares(
            edges.assign(label=edges.source, volume=degrees)
        )

    def add_up(self, block: int, tables: dict) -> RoutedFrames:
        """Sum partial volumes by label and route the totals back to the requesting blocks."""
        partials = tables["parts"]
        totals = partials.groupby("label", sort=False)[_VOLUMES].transform("sum")
        routed_totals = partials.assign(**totals, block=partials.asker)
        yield "volumes", routed_totals.drop_duplicates(["asker", "known_as"])

    def offer(self, block: int, tables: dict, links: str, side: str) -> RoutedFrames:
        """Propagate one ``side``'s labels along ``links`` as candidates for its neighbours."""
        labels, links = tables["labels"], tables[links]
        volumes = tables["volumes"].set_index("known_as")[["label", side]]
        candidates = (
            volumes.reindex(labels.label).set_axis(labels.vertex).reindex(links.source)
        )
        links["label"], links["volume"] = (
            candidates.label.to_numpy(),
            candidates[side].to_numpy(),
        )
        links["block"] = self._share(links.vertex, links.degree, links.label)
        yield "options", links

    def choose(
        self, block: int, tables: dict, keep_reached: bool = False
    ) -> RoutedFrames:
        """Select each vertex's best candidate. Rows for a (vertex, label) pair share a block."""
        candidates = _sum_weights_by_pair(
            tables["options"], "vertex", "label", "inside"
        )
        yield "choices", self._to_all_shares(candidates)
        if keep_reached:
            yield "reached", candidates.assign(block=block)

    def settle_people(self, block: int, tables: dict) -> RoutedFrames:
        """Assign contributor labels and emit their gain as ``whole + remainder / total``."""
        labels = self._best_options(tables["choices"])
        primary_rows = labels[self._home(labels.vertex) == block]
        scaled_expected = primary_rows.degree.to_numpy(
            object
        ) @ primary_rows.volume.to_numpy(object)
        quotient, remainder = divmod(
            int(primary_rows.inside.sum()) * self.total - scaled_expected, self.total
        )
        yield "labels", labels.assign(block=block)
        yield "parts", self._parts(
            block, self._volumes_at_home(block, labels), "people"
        )
        yield "gains", pd.DataFrame(
            [{"whole": quotient, "remainder": remainder, "block": block}]
        )

    def settle_pages(self, block: int, tables: dict, seed: int) -> RoutedFrames:
        """Assign article labels and compute the edge weight (``tie``) between communities."""
        labels = self._best_options(tables["choices"])
        neighbour_labels = tables["reached"]
        assigned_labels = neighbour_labels.vertex.map(labels.set_index("vertex").label)
        ties = pd.DataFrame(
            {
                "label": neighbour_labels.label,
                "partner": assigned_labels,
                "tie": neighbour_labels.inside,
            }
        )
        ties = ties[ties.label != ties.partner]
        ties = pd.concat(
            [ties, ties.rename(columns={"label": "partner", "partner": "label"})]
        )
        ties = _sum_weights_by_pair(
            ties[_is_move_eligible(ties.label, seed)], "label", "partner", "tie"
        )
        required_labels = pd.concat([labels.label, ties.label, ties.partner]).unique()
        volumes = self._volumes_at_home(block, labels).reindex(
            required_labels, fill_value=0
        )
        yield "labels", labels.assign(block=block)
        yield "parts", self._parts(block, volumes, "pages")
        yield "ties", ties.assign(block=block)

    def weigh_ties(self, block: int, tables: dict) -> RoutedFrames:
        """Add both endpoints' volumes to each inter-community edge and partition by label."""
        ties = tables["ties"]
        volumes = tables["volumes"].set_index("known_as")[_VOLUMES]
        ties[_VOLUMES] = volumes.reindex(ties.label).to_numpy()
        ties[_PARTNER_VOLUMES] = volumes.reindex(ties.partner).to_numpy()
        ties["block"] = self._share(ties.label, ties.people + ties.pages, ties.partner)
        yield "weighed_ties", ties

    def choose_partners(self, block: int, tables: dict) -> RoutedFrames:
        """Select each label's best merge partner. Rows for a (label, partner) pair share a block."""
        best = self._best_partners(
            _sum_weights_by_pair(tables["weighed_ties"], "label", "partner", "tie")
        )
        yield "weighed_ties", best.assign(block=self._home(best.label))

    def merge(self, block: int, tables: dict, seed: int) -> RoutedFrames:
        """Merge communities into their highest-gain partner and relabel their partial volumes.

        A seeded hash splits communities into merge sources and targets, so merges never chain.
        """
        best = self._best_partners(tables["weighed_ties"])
        partials = tables["parts"]
        merge_targets = (
            best[~_is_move_eligible(best.partner, seed)].set_index("label").partner
        )
        is_merging = partials.label.isin(merge_targets.index)
        partials.loc[is_merging, "label"] = merge_targets.reindex(
            partials.label[is_merging]
        ).to_numpy()
        yield "parts", partials.assign(block=self._home(partials.label))

    def _best_options(self, options: pd.DataFrame) -> pd.DataFrame:
        gain = options.inside - self._by_chance(options.degree, options.volume)
        return _select_max_gain(options, gain, "vertex", "label")

    def _best_partners(self, ties: pd.DataFrame) -> pd.DataFrame:
        gain = (
            ties.tie
            - self._by_chance(ties.people, ties.partner_pages)
            - self._by_chance(ties.partner_people, ties.pages)
        )
        return _select_max_gain(ties[gain > 0], gain[gain > 0], "label", "partner")

    def _by_chance(self, weight_a: pd.Series, weight_b: pd.Series) -> pd.Series:
        return weight_a.astype(float) * weight_b / self.total

    def _volumes_at_home(self, block: int, labels: pd.DataFrame) -> pd.Series:
        """Sum this block's degrees by label. A sharded vertex counts only in its primary block."""
        degrees = labels.degree.where(self._home(labels.vertex) == block, 0)
        return degrees.groupby(labels.label).sum()

    def _parts(self, block: int, volumes: pd.Series, side: str) -> pd.DataFrame:
        labels = volumes.index
        volume_cols = dict.fromkeys(_VOLUMES, 0) | {side: volumes.to_numpy()}
        routing_cols = {
            "asker": block,
            "known_as": labels,
            "label": labels,
            "block": self._home(labels),
        }
        return pd.DataFrame(routing_cols | volume_cols)

    def _to_all_shares(self, options: pd.DataFrame) -> pd.DataFrame:
        """Replicate each vertex's local best to all its shards so they agree on the global best."""
        best = self._best_options(options)
        replicas = best.take(
            np.repeat(np.arange(len(best)), self._n_shares(best.degree))
        )
        shard = replicas.groupby("vertex", sort=False).cumcount().to_numpy()
        return replicas.assign(
            block=(self._home(replicas.vertex) + shard) % self.n_blocks
        )

    def _share(
        self, keys: pd.Series, weights: pd.Series, spread_by: pd.Series
    ) -> np.ndarray:
        shard = _hash_to_bucket(spread_by, self._n_shares(weights), 0xBF58476D1CE4E5B9)
        return (self._home(keys) + shard) % self.n_blocks

    def _n_shares(self, weights: pd.Series) -> np.ndarray:
        """Return shard counts that keep each shard small relative to a block.

        Every edge has a weight of at least 1, so weight is an upper bound on the edge count.
        """
        block_weight = min(self.total / self.n_blocks, _LINKS_PER_BLOCK)
        n_shards = np.ceil(weights.to_numpy() * (SLICES_PER_PARTITION / block_weight))
        return n_shards.clip(1, self.n_blocks).astype(np.int64)

    def _home(self, keys: pd.Series) -> np.ndarray:
        return _hash_to_bucket(keys, self.n_blocks, 0x9E3779B97F4A7C15)


def _hash_to_bucket(
    numbers: pd.Series, n_buckets: np.ndarray | int, multiplier: int
) -> np.ndarray:
    """Bucket integers evenly by multiplicative hashing, which avoids slow division."""
    bits = np.asarray(numbers, np.int64).view(np.uint64) * multiplier
    return ((bits ^ bits >> 32) * multiplier >> 32).view(np.int64) * n_buckets >> 32


def _sum_weights_by_pair(
    df: pd.DataFrame, first: str, second: str, weight_col: str
) -> pd.DataFrame:
    """Return one row per (``first``, ``second``) pair, with ``weight_col`` summed."""
    (first_codes, _), (second_codes, second_uniques) = pd.factorize(
        df[first]
    ), pd.factorize(df[second])
    pair_codes, _ = pd.factorize(first_codes * len(second_uniques) + second_codes)
    weights = np.bincount(pair_codes, df[weight_col]).astype(np.int64)
    row_indices = np.empty(len(weights), np.int64)
    row_indices[pair_codes] = np.arange(len(pair_codes))
    return df.take(row_indices).assign(**{weight_col: weights})


def _select_max_gain(
    df: pd.DataFrame, gain: pd.Series, key: str, label: str
) -> pd.DataFrame:
    """Return each key's highest-gain row, breaking ties with a label-hash jitter below 1e-6."""
    scores = gain.to_numpy() + _xxhash64(df[label]) * 1e-25
    key_codes, unique_keys = pd.factorize(df[key])
    max_scores = np.full(len(unique_keys), -np.inf)
    np.maximum.at(max_scores, key_codes, scores)
    return df[scores == max_scores[key_codes]].sort_values(label).drop_duplicates(key)


def _is_move_eligible(labels: pd.Series, seed: int) -> np.ndarray:
    return _xxhash64(labels, seed) < 0


def _xxhash64(numbers: pd.Series, seed: int = 42) -> np.ndarray:
    """Hash each 64-bit integer with XXH64. The default seed matches Spark's ``xxhash64``."""
    p1 = 0x9E3779B185EBCA87
    p2 = 0xC2B2AE3D27D4EB4F
    p3 = 0x165667B19E3779F9
    p4, p5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
    bits = np.asarray(numbers, np.int64).view(np.uint64) * p2
    bits = (bits << 31 | bits >> 33) * p1 ^ (seed + p5 + 8) % 2**64
    bits = (bits << 27 | bits >> 37) * p1 + p4
    bits = (bits ^ bits >> 33) * p2
    bits = (bits ^ bits >> 29) * p3
    return (bits ^ bits >> 32).view(np.int64)
