"""Recommend articles to contributors based on what their community edits.

Communities are detected in the contributor-article graph. Each ranks all articles: first those its
members edited, by editor count and recency, then the rest by global interest. For a contributor
who has edited n articles, the top k unseen ones are within the top n + k of each ranking, so the
results are exact without scoring every contributor-article pair.

Most contributors' edited articles fit in a small array, which is subtracted from the top candidates
of both rankings within one row. Contributors with more, such as bots, are exploded to one row per
rank and joined to the rankings across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    concat,
    count,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from revloom.functions.expressions import null_to_zero
from revloom.functions.instants import DAY, seconds_between, year_start
from revloom.graph.communities import find_communities
from revloom.graph.links import build_edit_edges, build_weighted_edges
from revloom.models.regression import Metrics
from revloom.operators.ranking import rank_all, top_k
from revloom.skew.joins import HotKeys, salted_join
from revloom.skew.ranges import explode_range
from revloom.sources.scratch import Snapshot, snapshot

# Half-life of the interest score, which decays from the time of the last edit.
_HALF_LIFE = 730 * DAY

# Interest is scaled to integers so that sums and ties do not depend on summation order.
_FULL_INTEREST = 1_000

# Maximum number of articles per contributor to collect into one row. Does not affect the result.
_LONGEST_LIST = 1_000


class Recommender:
    """Train on revisions before ``year``, for contributors who edited at least ``min_articles``."""

    def __init__(self, revisions: DataFrame, year: int, min_articles: int = 5):
        self._now = year_start(year)
        self._later = revisions.filter(col("ts") >= self._now)
        self._links = snapshot(
            build_weighted_edges(revisions.filter(col("ts") < self._now)), "links"
        )
        article_counts = self._links.rows.groupBy("contributor").agg(
            count("*").alias("n_own")
        )
        self._reach = snapshot(article_counts, "reach").rows
        self._is_served = col("n_own") >= min_articles
        self._audience = self._reach.filter(self._is_served)

    def suggest(self, k: int = 10) -> DataFrame:
        """Recommend up to ``k`` articles each contributor has not edited, ranked by ``place``."""
        edges = self._links
        members = find_communities(edges).rows.select("contributor", "label")
        members = members.join(self._reach, "contributor")
        half_lives = seconds_between("last_ts", self._now) / _HALF_LIFE
        scored_edges = edges.rows.select(
            "contributor",
            "aid",
            ceil(_FULL_INTEREST * F.pow(0.5, half_lives)).alias("interest"),
        )
        labelled = salted_join(
            scored_edges,
            members.hint("shuffle_hash"),
            ["contributor"],
            n_rows=edges.n_rows,
        )
        interactions = snapshot(labelled, "edited").rows
        total_interest = F.sum("interest").alias("interest")
        community_scores = interactions.groupBy("label", "aid").agg(total_interest)
        community_ranks = snapshot(
            rank_all(community_scores, "interest", ["aid"], ["label"]), "local"
        )
        global_scores = community_ranks.rows.groupBy("aid").agg(total_interest)
        global_ranks = snapshot(rank_all(global_scores, "interest", ["aid"]), "general")

        seen = interactions.filter(self._is_served)
        fits_in_row = col("n_own") <= _LONGEST_LIST
        heavy_editors = members.filter(self._is_served & ~fits_in_row)
        return _recommend_from_top_candidates(
            seen.filter(fits_in_row), community_ranks, global_ranks, k
        ).unionByName(
            _recommend_by_rank(
                heavy_editors,
                seen.filter(~fits_in_row),
                community_ranks,
                global_ranks,
                k,
            )
        )

    def evaluate(self, suggestions: DataFrame, k: int = 10) -> Metrics:
        """Count recommendation hits in later edits, and the expected hits of a random baseline."""
        edges = self._links
        join_keys = ["contributor", "aid"]
        catalogue = snapshot(edges.rows.select("aid").distinct(), "catalogue")
        new_edges = snapshot(
            build_edit_edges(self._later).join(edges.rows, join_keys, "left_anti"),
            "later",
        )
        actuals = salted_join(
            new_edges.rows, catalogue.rows, ["aid"], "left_semi", new_edges.n_rows
        )
        actuals = HotKeys(new_edges.rows, ["contributor"], new_edges.n_rows).join(
            actuals, self._audience
        )
        random_hit_prob = least(lit(1.0), k / (catalogue.n_rows - col("n_own")))
        metrics = actuals.join(suggestions, join_keys, "left").agg(
            count("place").alias("hits"),
            null_to_zero(F.sum(random_hit_prob)).alias("random_hits"),
            count("*").alias("n_taken_up"),
        )
        return metrics.first().asDict()


def _recommend_from_top_candidates(
    seen: DataFrame, community_ranks: Snapshot, global_ranks: Snapshot, k: int
) -> DataFrame:
    """Recommend articles to contributors with at most ``_LONGEST_LIST`` articles in ``seen``."""

    def collect_top(ranking: Snapshot, name: str, *keys: str) -> DataFrame:
        ranked_ids = sort_array(collect_list(struct("place", "aid")))["aid"]
        top_ranked = ranking.rows.filter(col("place") <= _LONGEST_LIST + k)
        return top_ranked.groupBy(*keys).agg(ranked_ids.alias(name))

    def slice_candidates(column: str) -> Column:
        return F.slice(column, 1, size("own") + k)

    unseen = array_except(
        concat(slice_candidates("local"), slice_candidates("general")), "own"
    )
    grouped = seen.groupBy("contributor", "label").agg(collect_list("aid").alias("own"))
    seen_lists = snapshot(grouped, "lists")
    return (
        salted_join(
            seen_lists.rows,
            collect_top(community_ranks, "local", "label"),
            ["label"],
            n_rows=seen_lists.n_rows,
        )
        .withColumn("general", collect_top(global_ranks, "general").scalar())
        .select("contributor", posexplode(F.slice(unseen, 1, k)).alias("before", "aid"))
        .select("contributor", (col("before") + 1).alias("place"), "aid")
    )


def _recommend_by_rank(
    contributors: DataFrame,
    seen: DataFrame,
    community_ranks: Snapshot,
    global_ranks: Snapshot,
    k: int,
) -> DataFrame:
    """Recommend articles to ``contributors`` with any number of articles in ``seen``."""
    exploded = explode_range(contributors, "place", lit(1), col("n_own") + k)
    candidate_ranks = snapshot(exploded.drop("n_own"), "wanted-places")

    def get_candidates(ranking: Snapshot, keys: list[str], offset: int) -> DataFrame:
        joined = salted_join(
            candidate_ranks.rows, ranking.rows, keys, n_rows=candidate_ranks.n_rows
        )
        return joined.select(
            "contributor", "aid", (-col("place") - offset).alias("merit")
        )

    # Candidates always have negative ``merit``, so 0 marks articles the contributor already edited.
    unseen = (
        get_candidates(community_ranks, ["label", "place"], offset=0)
        .unionByName(
            get_candidates(global_ranks, ["place"], offset=community_ranks.n_rows)
        )
        .unionByName(seen.select("contributor", "aid", lit(0).alias("merit")))
        .groupBy("contributor", "aid")
        .agg(F.max("merit").alias("merit"))
        .filter("merit < 0")
    )
    return top_k(unseen, k, "merit", ["aid"], ["contributor"]).drop("merit")
