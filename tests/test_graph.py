"""Tests comparing graph algorithms with brute-force results on edge-case rows and topologies."""

import logging
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise

import pandas as pd
import pytest

from revloom.graph import communities, components, core, distance, lineage, overlaps
from revloom.graph.blocks import BlockedTables
from revloom.queries import graph
from revloom.queries.sql_parts import ATTRIBUTED_ROWS, UNIQUE_REVISIONS
from revloom.sources.scratch import snapshot
from revloom.sources.tables import read_revisions
from tests import made_up
from tests.support import (
    assert_matches_sql,
    parse_utc,
    to_row_multiset,
    measured_work,
    rows,
    run_sql,
    setting,
)


def links_to_revisions(links):
    """Return two revisions per (contributor, aid) so that each counts as a regular contributor."""
    repeated_links = [link for link in links for _ in range(2)]
    return [
        {
            "rid": rid,
            "contributor": contributor,
            "aid": aid,
            "ts": parse_utc("2013-01-01T00:00:00"),
        }
        for rid, (contributor, aid) in enumerate(repeated_links)
    ]


@pytest.fixture(scope="module")
def shapes_dir(spark, tmp_path_factory):
    """Write a chain, a biclique with an iteratively pruned tail, a star and an isolated edge."""
    chain = [(f"link{i}", 100 - i - step) for i in range(7) for step in (0, 1)]
    biclique = [(f"core{i}", 200 + j) for i in range(3) for j in range(3)]
    tail = [(f"tail{i}", 201 + i + j) for i in range(5) for j in range(3)]
    star = [(f"fan{i}", -5) for i in range(40)]
    links = [
        ("Quorvelith", 100),
        *chain,
        *biclique,
        *tail,
        *star,
        ("alone", 300),
        (None, 300),
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("shapes"), revisions=links_to_revisions(links)
    )


@pytest.fixture(params=["odd_dir", "shapes_dir", "sample_dir"])
def data_dir(request):
    if request.param != "sample_dir":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)


def build_adjacency_list(data_dir):
    """Build the bipartite graph of regular contributors (strings) and articles (integers)."""
    sql = f"""SELECT contributor, aid FROM {ATTRIBUTED_ROWS}
        GROUP BY ALL HAVING count(DISTINCT rid) > 1"""
    neighbours = defaultdict(set)
    for contributor, aid in rows(run_sql(data_dir, sql)):
        neighbours[contributor].add(aid)
        neighbours[aid].add(contributor)
    return dict(neighbours)


def compute_hop_distances(source, neighbours):
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in neighbours[vertex] - hops.keys():
            hops[neighbour] = hops[vertex] + 1
            queue.append(neighbour)
    return hops


def filter_contributors(vertices):
    return {vertex for vertex in vertices if isinstance(vertex, str)}


def test_connected_components(spark, data_dir):
    neighbours = build_adjacency_list(data_dir)
    expected, unvisited = Counter(), set(neighbours)
    while unvisited:
        members = set(compute_hop_distances(unvisited.pop(), neighbours))
        contributors = filter_contributors(members)
        articles = members - contributors
        expected.update(
            (name, min(articles), len(contributors), len(articles))
            for name in contributors
        )
        unvisited -= members
    assert to_row_multiset(graph.collaboration_components(spark, data_dir)) == expected


def test_connected_components_of_long_chains(spark):
    edges = spark.range(4_000).where("id != 1999").selectExpr("id AS a", "id + 1 AS b")
    labels = components.label_connected_components(edges)
    assert sorted(size for _, size in rows(labels.groupBy("label").count())) == [
        2_000,
        2_001,
    ]


def test_k_core(spark, data_dir):
    neighbours = build_adjacency_list(data_dir)
    k_core = set(neighbours)
    while low_degree := {
        vertex for vertex in k_core if len(neighbours[vertex] & k_core) < 3
    }:
        k_core -= low_degree
    expected = [
        (v, len(neighbours[v] & k_core), len(neighbours[v]))
        for v in filter_contributors(k_core)
    ]
    assert expected and to_row_multiset(
        graph.collaboration_core(spark, data_dir)
    ) == Counter(expected)


def test_distance_matches_bfs(spark, data_dir):
    neighbours = build_adjacency_list(data_dir)
    source = "Quorvelith" if "Quorvelith" in neighbours else "Bot"
    hops = compute_hop_distances(source, neighbours)
    expected = Counter((name, hops[name] // 2) for name in filter_contributors(hops))
    assert (
        to_row_multiset(graph.collaboration_distance(spark, data_dir, source))
        == expected
    )


def test_distance_is_empty_for_source_without_links(spark, odd_dir):
    assert rows(graph.collaboration_distance(spark, odd_dir, "Unseen")) == []


def test_influence_matches_weighted_pagerank(spark, data_dir):
    sql = f"""SELECT aid, contributor FROM {UNIQUE_REVISIONS}
        WHERE contributor <> '' ORDER BY aid, ts, rid"""
    edits = rows(run_sql(data_dir, sql))
    out_edges = {name: Counter() for _, name in edits}
    for (aid, contributor), (next_aid, next_contributor) in pairwise(edits):
        if aid == next_aid and contributor != next_contributor:
            out_edges[next_contributor][contributor] += 1
    scores = dict.fromkeys(out_edges, 1 / len(out_edges))
    for _ in range(20):
        dangling_mass = sum(
            score for name, score in scores.items() if not out_edges[name]
        )
        next_scores = dict.fromkeys(
            out_edges, (0.15 + 0.85 * dangling_mass) / len(out_edges)
        )
        for src, weights in out_edges.items():
            total_weight = weights.total()
            for dst, weight in weights.items():
                next_scores[dst] += 0.85 * scores[src] * weight / total_weight
        scores = next_scores
    actual = rows(graph.contributor_influence(spark, data_dir))
    assert len(actual) == len(scores) and dict(actual) == pytest.approx(
        scores, rel=1e-9
    )


def test_lineage_of_long_and_interleaved_chains(spark, tiny_slices):
    revisions = spark.range(12_000).selectExpr(
        "id div 6000 AS aid",
        "id % 6000 AS rid",
        "id % 6000 - if(id < 6000, 1, 3) AS parent_rid",
    )
    expected = [(0, rid, 0, rid) for rid in range(6_000)]
    expected += [(1, rid, rid % 3, rid // 3) for rid in range(6_000)]
    assert sorted(rows(lineage.compute_revision_lineage(revisions))) == expected


@pytest.fixture(scope="module")
def teams():
    """Map article IDs to contributor sets of varying size, mostly drawn from a few base sets."""
    rng = random.Random(5)
    contributors = [f"user{i}" for i in range(150)]
    base_sets = [
        rng.sample(contributors, size) for size in (4, 5, 6, 8, 12, 20, 45, 90)
    ]
    return {
        aid: {name for name in rng.choice(base_sets) if rng.random() < 0.8}
        | set(rng.sample(["Bot", "Bot2", *contributors[:4]], rng.randrange(4)))
        for aid in range(160)
    }


@pytest.fixture(scope="module")
def teams_dir(spark, teams, tmp_path_factory):
    links = [(name, aid) for aid, team in teams.items() for name in sorted(team)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("teams"), revisions=links_to_revisions(links)
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(0.5, 5), (0.2, 1), (0.8, 3), (1.0, 2)]
)
def test_similar_articles_finds_all_pairs(
    spark, teams, teams_dir, tiny_slices, threshold, min_size
):
    eligible_teams = {aid: team for aid, team in teams.items() if len(team) >= min_size}
    expected = Counter(
        (a, b, len(team_a & team_b))
        for (a, team_a), (b, team_b) in combinations(eligible_teams.items(), 2)
        if len(team_a & team_b) / len(team_a | team_b) >= threshold
    )
    actual_df = overlaps.similar_articles(
        read_revisions(spark, teams_dir), threshold, min_size
    )
    assert expected and to_row_multiset(actual_df.drop("jaccard")) == expected


def test_coeditors_of_overlapping_teams(spark, teams_dir, tiny_slices):
    assert_matches_sql(
        graph.coeditor_pairs(spark, teams_dir), teams_dir, graph.COEDITOR_PAIRS_SQL
    )


def test_coeditor_pairs_avoids_join_explosion_on_hot_key(spark):
    """A self-join on the page that every contributor edits would produce five billion pairs."""
    revisions = spark.range(400_000).selectExpr(
        "id AS rid",
        "concat('user', id div 4) AS contributor",
        "if(id % 4 < 2, -1, id div 8) AS aid",
    )
    pairs = overlaps.coeditor_pairs(revisions)
    assert rows(pairs.groupBy("n_shared", "jaccard").count()) == [(2, 1.0, 50_000)]


@pytest.mark.parametrize(
    ("find_pairs", "set_size", "must_share"),
    [(overlaps.similar_articles, 5, 4), (overlaps.coeditor_pairs, 2, 2)],
    ids=["articles", "contributors"],
)
def test_candidate_count_is_bounded_for_uniform_member_frequencies(
    spark, monkeypatch, find_pairs, set_size, must_share
):
    def snapshot_and_count(df, label):
        materialized = snapshot(df, label)
        row_counts[label] += materialized.n_rows
        return materialized

    rng, row_counts = random.Random(1), Counter()
    monkeypatch.setattr(overlaps, "snapshot", snapshot_and_count)
    sets = [sorted(rng.sample(range(100), set_size)) for _ in range(6_000)]
    links = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    if find_pairs is overlaps.similar_articles:
        links = [link[::-1] for link in links]
    revisions = made_up.create_revisions_df(
        spark, links_to_revisions((str(user_id), aid) for user_id, aid in links)
    )

    set_ids_by_subset = defaultdict(list)
    for set_id, members in enumerate(sets):
        for subset in combinations(members, must_share):
            set_ids_by_subset[subset].append(set_id)
    n_pairs = len(
        {
            pair
            for set_ids in set_ids_by_subset.values()
            for pair in combinations(set_ids, 2)
        }
    )
    assert find_pairs(revisions).count() == n_pairs
    assert row_counts["candidates"] <= len(sets) + n_pairs


@pytest.mark.parametrize(
    "walk",
    [
        partial(distance.collaboration_distance, source="link0"),
        partial(core.collaboration_core, min_links=2),
    ],
    ids=["distance", "core"],
)
def test_additional_iterations_do_not_reshuffle_links(spark, walk):
    def count_shuffled_rows(chain_length):
        chain = [
            (f"link{i}", -1 - i - step) for i in range(chain_length) for step in (0, 1)
        ]
        revisions = made_up.create_revisions_df(
            spark, links_to_revisions(biclique + chain)
        )
        with measured_work(spark) as metrics:
            walk(revisions)
        return metrics.rows_shuffled

    biclique = [(f"user{i}", aid) for i in range(100) for aid in range(100)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            count_shuffled_rows(chain_length=6) - count_shuffled_rows(chain_length=2)
            < len(biclique) / 5
        )


def test_community_detection_recovers_planted_groups_despite_bot(spark, tiny_slices):
    rng = random.Random(2)
    links = [("Bot", aid) for aid in range(80)] + [("", 0), (None, 1)]
    for user_id in range(120):
        group_aids = range(user_id % 4 * 20, user_id % 4 * 20 + 20)
        links += [
            (str(user_id), aid)
            for aid in [*rng.sample(group_aids, 6), rng.randrange(80)]
        ]
    revisions = made_up.create_revisions_df(spark, links_to_revisions(links) * 2)
    actual = rows(communities.detect_contributor_communities(revisions))
    labels = {name: label for name, label, _, _ in actual}
    assert len(actual) == len(labels) == 121

    pairs = list(combinations(range(120), 2))
    n_correct = sum(
        (labels[str(a)] == labels[str(b)]) == (a % 4 == b % 4) for a, b in pairs
    )
    assert n_correct / len(pairs) > 0.95
    sizes = Counter(labels.values())
    assert all(
        size == sizes[label] and 0 < loyalty <= 1 for _, label, size, loyalty in actual
    )


def test_community_detection_iterates_until_convergence(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, communities.log.name):
        graph.contributor_communities(spark, sample_dir)
    scores = [
        record.args[1]
        for record in caplog.records
        if record.name == communities.log.name
    ]
    *gains, last_gain = (after - before for before, after in pairwise(scores))
    assert min(gains) > 0.01 >= last_gain


def test_community_detection_shuffles_individual_links_only_once(spark):
    links = spark.range(20_000).selectExpr(
        "string(id % 500) AS contributor", "pmod(xxhash64(id), 200) * 4 + id % 4 AS aid"
    )
    links_snapshot = snapshot(links.distinct().selectExpr("*", "1L AS weight"), "links")
    with measured_work(spark) as metrics:
        assert communities.find_communities(links_snapshot).n_rows == 500
    assert metrics.rows_shuffled < 1.5 * links_snapshot.n_rows


def test_communities_are_independent_of_hub_partitioning(spark, monkeypatch):
    rng = random.Random(4)
    aids = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    links = [("Bot", aid) for aid in aids] + [
        (str(user_id), aids[0]) for user_id in range(60)
    ]
    links += [(str(n % 60), rng.choice(aids[n % 3 :: 3])) for n in range(240)]
    revisions = made_up.create_revisions_df(spark, links_to_revisions(links))
    expected = to_row_multiset(communities.detect_contributor_communities(revisions))
    assert len(expected) == 61 and {label for _, label, _, _ in expected} < set(aids)
    monkeypatch.setattr(communities, "_LINKS_PER_BLOCK", 50)
    assert (
        to_row_multiset(communities.detect_contributor_communities(revisions))
        == expected
    )


def test_community_tie_breaking_hash_matches_spark_xxhash64(spark):
    labels = spark.range(100).selectExpr("xxhash64(id) AS label")
    hashed = labels.selectExpr(
        "label", "xxhash64(label)", "xxhash64(3)", "xxhash64(3, label) < 0"
    )
    labels, hashes, seeds, move_eligibility = zip(*rows(hashed))
    assert tuple(communities._xxhash64(pd.Series(labels))) == hashes
    assert (
        tuple(communities._is_move_eligible(pd.Series(labels), seeds[0]))
        == move_eligibility
    )


def test_packed_values_are_routed_to_blocks_unchanged(spark):
    blocks = BlockedTables(3, {"sent": ["id"], "arrived": ["id", "at"]})
    numbers = spark.range(-60_000, 60_000).union(spark.range(2**62, 2**62 + 5))

    def tag_with_block_id(block, tables):
        yield "arrived", tables["sent"].assign(at=block, block=block)

    packed = blocks.pack(
        numbers, lambda batch: [("sent", batch.assign(block=batch.id % 3))]
    )
    unpacked = blocks.unpack(blocks.apply(tag_with_block_id, packed), "arrived")
    assert to_row_multiset(unpacked) == to_row_multiset(
        numbers.selectExpr("id", "pmod(id, 3)")
    )
