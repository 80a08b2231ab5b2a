import random
from collections import Counter

import pytest

from postlytics.operators.graph import connected_components, forest_roots
from postlytics.operators.network import mention_influence
from postlytics.plans import network as jobs
from postlytics.sources.tables import read_tweets
from tests.archives import make_mention_entities, make_tweet, write_archive
from tests.compare import run_sql

MENTIONS_SQL = """
    SELECT *
    FROM (SELECT screen_name AS source, unnest(entities.user_mentions).screen_name AS target FROM tweets)
    WHERE source <> target
"""


def mention_weights(input_dir):
    return Counter(
        (row["source"], row["target"])
        for row in run_sql(input_dir, MENTIONS_SQL).to_pylist()
    )


def reference_pagerank(input_dir, iterations):
    weights = mention_weights(input_dir)
    authors = run_sql(input_dir, "FROM tweets")["screen_name"].to_pylist()
    nodes = {*authors, *(target for _, target in weights)}
    out_degree = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contribs = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contribs[target] += scores[source] * weight / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contrib
            for node, contrib in contribs.items()
        }
    return scores


def modularity(weights, community):
    total_weight = sum(weights.values())
    volumes = Counter(community[node] for edge in weights.elements() for node in edge)
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
def test_influence_matches_pagerank_after_twenty_iterations(spark, request, archive):
    input_dir = request.getfixturevalue(archive)
    scores = dict(jobs.mention_influence(spark, input_dir).collect())
    assert scores == pytest.approx(reference_pagerank(input_dir, 20), rel=1e-11)


def test_influence_matches_pagerank_with_shuffle_joins(spark, awkward_dir, as_if_huge):
    scores = dict(
        mention_influence(read_tweets(spark, awkward_dir), iterations=7).collect()
    )
    assert scores == pytest.approx(reference_pagerank(awkward_dir, 7), rel=1e-11)


def test_graph_without_edges_has_uniform_influence_and_no_communities(spark, tmp_path):
    posts = [
        make_tweet(1, entities=make_mention_entities("ann")),
        make_tweet(2, screen_name="bob"),
    ]
    input_dir = write_archive(tmp_path, tweets=posts)
    assert dict(jobs.mention_influence(spark, input_dir).collect()) == pytest.approx(
        {"ann": 0.5, "bob": 0.5}
    )
    assert jobs.mention_communities(spark, input_dir).collect() == []


def test_influence_is_empty_for_empty_input(spark, empty_dir):
    assert jobs.mention_influence(spark, empty_dir).collect() == []


def test_connected_components_on_long_path_and_star(spark, at_any_size):
    path = list(range(200))
    random.Random(1).shuffle(path)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    result = dict(
        connected_components(
            spark.createDataFrame(edges, ["source", "target"])
        ).collect()
    )
    assert result == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_forest_roots_on_deep_and_wide_tree(spark, at_any_size):
    parents = [(node, node - 1) for node in range(1, 300)] + [
        (node, 150) for node in range(1_000, 1_200)
    ]
    result = forest_roots(spark.createDataFrame(parents, ["node", "parent"])).collect()
    assert sorted(result) == [
        (node, 0, node if node < 300 else 151) for node, _ in parents
    ]


def test_recovers_planted_communities_with_shared_hub(spark, tmp_path):
    rng = random.Random(3)
    communities = [
        [f"{name}{i}" for i in range(15)] for name in ("red", "blue", "green", "gold")
    ]

    def make_post(member, community):
        mentions = make_mention_entities(
            *rng.sample(community, 8), "hub", rng.choice(rng.choice(communities))
        )
        return make_tweet(0, screen_name=member, entities=mentions)

    posts = [
        make_post(member, community)
        for community in communities
        for member in community
    ]
    result = jobs.mention_communities(
        spark, write_archive(tmp_path, tweets=posts)
    ).toPandas()
    groups = [
        sorted(set(members) - {"hub"})
        for _, members in result.groupby("community").screen_name
    ]
    assert sorted(filter(None, groups)) == sorted(map(sorted, communities))


def test_sample_communities_have_high_modularity_and_correct_counts(spark, sample_dir):
    weights = mention_weights(sample_dir)
    result = jobs.mention_communities(spark, sample_dir).collect()
    community = {row.screen_name: row.community for row in result}
    assert modularity(weights, community) > 0.28
    sizes = Counter(community.values())
    degree = Counter(node for edge in weights.elements() for node in edge)
    internal_degree = Counter(
        node
        for a, b in weights.elements()
        if community[a] == community[b]
        for node in (a, b)
    )
    assert len(result) == len(degree)
    for handle, leader, size, mentions, inside_share in result:
        assert community[leader] == leader and degree[leader] >= mentions
        assert (size, mentions, inside_share) == (
            sizes[leader],
            degree[handle],
            internal_degree[handle] / degree[handle],
        )
