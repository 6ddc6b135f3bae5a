"""Contributors who share articles, and articles that share contributors.

Both are exact set similarity joins with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If
all sets are sorted by ascending member frequency, two sets with c members in common must match
before the last c - 1 members of either. Candidates are therefore generated only from rarer members,
so a popular page, or a bot that edits everything, does not produce a quadratic number of pairs.

When no member is rare, joining on single members still yields many false positives. Small sets are
therefore joined on signatures of two or three members, which dissimilar sets seldom share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from revloom.functions.expressions import floor_div, null_to_zero
from revloom.graph.links import build_edit_edges, build_repeat_editor_edges
from revloom.skew.joins import HotKeys, blocked_join, salted_join
from revloom.skew.windows import SlicedWindow, row_number
from revloom.sources.scratch import Snapshot, snapshot

# Require one extra match, in slightly longer prefixes, per this many members of required overlap
# (Wang, Li and Feng, 2012). This prunes false positives among large sets before verification.
_MEMBERS_PER_EXTRA_MEETING = 6

# Contributors with at most this many articles are joined to each other on article pairs.
_FEW_ARTICLES = 16

# Signature width -> maximum number of extra members a larger match can have for that width to apply.
_MOST_EXTRA_MEMBERS = {3: 7, 2: 20}

# Tolerance that stops floating-point error from rounding up an integer bound.
_SLACK = 1e-9


def coeditor_pairs(revisions: DataFrame) -> DataFrame:
    """Return pairs of contributors who are repeat editors of at least two common articles.

    ``n_shared`` counts those articles; ``jaccard`` divides it by the size of their articles' union.
    """
    edges = _with_key_count(
        snapshot(build_repeat_editor_edges(revisions), "links"), "aid", "n_regulars"
    )
    contributor_stats = edges.rows.groupBy("contributor").agg(
        count("*").alias("n"), F.max(struct("n_regulars", "aid")).alias("largest")
    )
    with_stats = salted_join(
        edges.rows, contributor_stats, ["contributor"], n_rows=edges.n_rows
    )
    eligible_edges = snapshot(
        with_stats.filter("n > 1 AND n_regulars > 1"), "links"
    ).rows
    n_shared = col("n_shared")
    pair_cols = ("contributor_a", "contributor_b")
    return (
        _find_low_degree_coeditors(eligible_edges)
        .unionByName(_find_high_degree_coeditors(eligible_edges))
        .select(
            least(*pair_cols).alias("contributor_a"),
            greatest(*pair_cols).alias("contributor_b"),
            n_shared,
            (n_shared / (col("n_together") - n_shared)).alias("jaccard"),
        )
    )


def similar_articles(
    revisions: DataFrame, min_jaccard: float = 0.5, min_contributors: int = 5
) -> DataFrame:
    """Return article pairs whose contributor sets have Jaccard similarity >= ``min_jaccard``.

    Only articles with at least ``min_contributors`` contributors are compared. The result is exact.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    edges = snapshot(build_edit_edges(revisions), "links")
    members = _with_key_count(edges, "aid", "size", at_least=min_contributors)
    members = _with_key_count(members, "contributor", "frequency")
    candidates = snapshot(
        _find_candidate_pairs(members, min_jaccard, min_contributors), "candidates"
    )

    small_members = members.rows.select(
        col("aid").alias("small"), col("size").alias("n_small"), "contributor"
    )
    large_members = members.rows.select(col("aid").alias("large"), "contributor")
    small_ids = candidates.rows.select("small").distinct()
    candidate_members = salted_join(
        small_members, small_ids, ["small"], "left_semi", members.n_rows
    )
    n_shared = col("count")
    jaccard = n_shared / (col("n_small") + col("n_large") - n_shared)
    hot_keys = HotKeys(candidates.rows, ["large"], candidates.n_rows)
    probe_rows = blocked_join(candidate_members, candidates.rows, "small", "n_small")
    return (
        hot_keys.join(probe_rows, large_members, also_on=["contributor"])
        .groupBy(*candidates.rows.columns)
        .count()
        .filter(jaccard >= min_jaccard)
        .select(
            least("small", "large").alias("aid_a"),
            greatest("small", "large").alias("aid_b"),
            n_shared.alias("n_shared"),
            jaccard.alias("jaccard"),
        )
    )


def _find_low_degree_coeditors(links: DataFrame) -> DataFrame:
    """Find pairs of low-degree contributors. Every match is a result and needs no verification."""
    low_degree = links.filter(col("n") <= _FEW_ARTICLES).groupBy("contributor", "n")
    article_lists = low_degree.agg(sort_array(collect_list("aid")).alias("members"))
    signatures = snapshot(
        _explode_combinations(article_lists, 2).drop("place"), "signatures"
    )
    shared_signatures = _with_key_count(
        signatures, "signature", "frequency", at_least=2
    ).rows
    a, b = (
        _add_column_suffix(shared_signatures, suffix, "contributor", "n")
        for suffix in "ab"
    )
    # Contributors who share m articles match on m(m - 1) / 2 signatures.
    n_shared = ceil(sqrt(2 * count("*"))).alias("n_shared")
    return (
        blocked_join(a, b, "signature", "frequency")
        .filter("contributor_a < contributor_b")
        .groupBy("contributor_a", "contributor_b", expr("n_a + n_b AS n_together"))
        .agg(n_shared)
    )


def _find_high_degree_coeditors(links: DataFrame) -> DataFrame:
    """Find pairs that include a high-degree contributor.

    The join excludes each contributor's article with the most repeat editors. Of a pair's two
    excluded articles, only the smaller can be shared, which is verified by looking up the
    (``contributor``, ``aid``) edge.
    """
    prefixes = links.filter("aid != largest.aid")
    a, b = (
        _add_column_suffix(prefixes, suffix, "contributor", "n", "largest")
        for suffix in "ab"
    )
    matches = (
        blocked_join(b, a.filter(col("n_a") > _FEW_ARTICLES), "aid", "n_regulars")
        .filter(f"contributor_a < contributor_b OR n_b <= {_FEW_ARTICLES}")
        .groupBy(
            "contributor_a",
            "contributor_b",
            expr("n_a + n_b AS n_together"),
            expr("least(largest_a, largest_b).aid AS aid"),
            expr(
                "if(largest_a <= largest_b, contributor_b, contributor_a) AS contributor"
            ),
        )
    )
    candidates = snapshot(matches.count(), "candidates")
    edge_lookup = links.select("contributor", "aid", lit(1).alias("confirmed"))
    n_shared = (col("count") + null_to_zero("confirmed")).alias("n_shared")
    return (
        salted_join(
            candidates.rows,
            edge_lookup,
            ["contributor", "aid"],
            "left",
            candidates.n_rows,
        )
        .select("contributor_a", "contributor_b", "n_together", n_shared)
        .filter("n_shared >= 2")
    )


def _find_candidate_pairs(
    members: Snapshot, min_jaccard: float, min_size: int
) -> DataFrame:
    """Find (``small``, ``large``) article pairs with enough prefix matches to be candidates.

    The join key is a signature of ``width`` members. The width falls as the small article grows.
    """
    size = col("size")
    position = col("place")
    width = col("width")

    def required_overlap(size_a: Column, size_b: Column) -> Column:
        return ceil((size_a + size_b) * (min_jaccard / (1 + min_jaccard) - _SLACK))

    def signature_width(n_small: Column) -> Column:
        n_extra = n_small * (1 / min_jaccard - 1)
        allowed_widths = [
            when(n_extra <= max_extra, n)
            for n, max_extra in _MOST_EXTRA_MEMBERS.items()
        ]
        min_overlap = required_overlap(lit(min_size), lit(min_size))
        return least(coalesce(*allowed_widths, lit(1)), min_overlap)

    def required_matches(overlap: Column) -> Column:
        return when(width > 1, 1).otherwise(
            1 + floor_div(overlap, _MEMBERS_PER_EXTRA_MEETING)
        )

    def in_prefix(position: Column, size: Column, overlap: Column) -> Column:
        return position < size - overlap + width + required_matches(overlap)

    frequency_window = SlicedWindow(
        members.rows, ["aid"], ["frequency", "contributor"], members.n_rows
    )
    min_match_size = greatest(ceil(size * (min_jaccard - _SLACK)), lit(min_size))
    prefixes = (
        frequency_window.with_columns(members.rows, place=row_number())
        .withColumn(
            "width",
            explode(sequence(signature_width(size), signature_width(min_match_size))),
        )
        .filter(
            in_prefix(position, size, required_overlap(size, min_match_size))
            & (col("frequency") > 1)
        )
    )
    large_signatures = _find_shared_signatures(
        snapshot(prefixes.drop("frequency"), "prefixes").rows
    )
    in_small_prefix = (width == signature_width(size)) & in_prefix(
        position, size, required_overlap(size, size)
    )
    small_signatures = large_signatures.filter(in_small_prefix).drop("width")

    def rename_side(df: DataFrame, name: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"aid": name, "size": f"n_{name}", "place": f"at_{name}"}
        )

    n_small = col("n_small")
    n_large = col("n_large")
    overlap = required_overlap(n_small, n_large)
    return (
        blocked_join(
            rename_side(large_signatures, "large"),
            rename_side(small_signatures, "small"),
            "signature",
            "frequency",
        )
        .filter(
            (n_small < n_large) | ((n_small == n_large) & (col("small") < col("large")))
        )
        .filter(overlap <= n_small)
        .filter(in_prefix(col("at_small"), n_small, overlap))
        .filter(in_prefix(col("at_large"), n_large, overlap))
        .groupBy("small", "large", "n_small", "n_large")
        .agg((count("*") >= F.min(required_matches(overlap))).alias("often_enough"))
        .filter("often_enough")
        .drop("often_enough")
    )


def _find_shared_signatures(prefixes: DataFrame) -> DataFrame:
    """Return the signatures of ``width`` members that occur in at least two prefixes.

    ``place`` is the position of the signature's last member.
    """
    article_cols = ["aid", "size", "width"]
    hashed = prefixes.filter("width = 1").select(
        *article_cols, "place", xxhash64("contributor")
    )
    sorted_members = sort_array(collect_list(struct("place", "contributor")))[
        "contributor"
    ]
    for width in _MOST_EXTRA_MEMBERS:
        by_article = prefixes.filter(col("width") == width).groupBy(article_cols)
        member_lists = by_article.agg(
            sorted_members.alias("members"), (F.min("place") - 1).alias("n_skipped")
        )
        combinations = _explode_combinations(member_lists, width).withColumn(
            "place", expr("n_skipped + place")
        )
        hashed = hashed.union(
            combinations.select(*article_cols, "place", xxhash64("signature"))
        )
    signatures = snapshot(
        hashed.toDF(*article_cols, "place", "signature"), "signatures"
    )
    return _with_key_count(signatures, "signature", "frequency", at_least=2).rows


def _explode_combinations(df: DataFrame, length: int) -> DataFrame:
    """Explode ``members`` into one ``signature`` row per combination of ``length`` elements.

    ``place`` is the position of the combination's last element.
    """
    position = col("place")
    n_members = F.size("members")
    combinations = df.withColumns(
        {"place": lit(0), "signature": F.slice("members", 1, 0)}
    )
    for _ in range(length):
        combinations = (
            combinations.filter(position < n_members)
            .withColumn("place", explode(sequence(position + 1, n_members)))
            .withColumn(
                "signature", array_append("signature", element_at("members", position))
            )
        )
    return combinations.drop("members")


def _add_column_suffix(df: DataFrame, suffix: str, *names: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})


def _with_key_count(
    links: Snapshot, key: str, name: str, at_least: int = 1
) -> Snapshot:
    """Add the row count per ``key`` as column ``name``, dropping keys with under ``at_least`` rows."""
    counts = (
        links.rows.groupBy(key)
        .agg(count("*").alias(name))
        .filter(col(name) >= at_least)
    )
    return snapshot(
        salted_join(links.rows, counts, [key], n_rows=links.n_rows), "links"
    )
