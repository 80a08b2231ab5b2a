import random
from collections import Counter
from unittest import mock

from postlytics.operators import diffusion
from postlytics.operators.diffusion import get_candidate_tags
from postlytics.operators.graph import descendant_counts
from postlytics.plans.network import hashtag_spread
from postlytics.sources.tables import read_tweets, create_small_table
from tests.archives import make_tweet, write_archive
from tests.compare import assert_matches_sql_definition


def make_post(user_id, created_at, tags=(), mentions=()):
    entities = {
        "hashtags": list(tags),
        "user_mentions": [{"id": mentioned_id} for mentioned_id in mentions],
    }
    return make_tweet(
        created_at, user_id=user_id, created_at=created_at, entities=entities
    )


def test_tag_source_is_latest_prior_adopter_already_mentioned(spark, tmp_path):
    posts = [
        make_post(1, 10, ["Tax"]),
        make_post(2, 10, ["TAX"], [1]),
        make_post(3, 5, [], [1, 2]),
        make_post(3, 20, ["tax"]),
        make_post(4, 30, ["tax", None], [1, 3, 4, None]),
        make_post(5, 40, ["tax"]),
        make_post(5, 41, ["tax"], [4]),
    ]
    result = hashtag_spread(spark, write_archive(tmp_path, tweets=posts * 2)).drop(
        "tag", "adopted_at"
    )
    assert sorted(result.collect()) == [
        (1, None, 1, 0, 2),
        (2, None, 2, 0, 0),
        (3, 1, 1, 1, 1),
        (4, 3, 1, 2, 0),
        (5, None, 5, 0, 0),
    ]


def test_random_cascades_match_sql_definition(spark, tmp_path, as_if_huge):
    rng = random.Random(2)
    posts = [
        make_post(
            rng.randrange(25),
            rng.randrange(6),
            rng.sample("abcdef", 2),
            rng.sample(range(25), 3),
        )
        for _ in range(80)
    ]
    input_dir = write_archive(tmp_path, tweets=posts)
    assert_matches_sql_definition(
        hashtag_spread(spark, input_dir), input_dir, "hashtag_spread"
    )


def test_descendant_counts_on_deep_and_wide_trees(spark):
    rng = random.Random(3)
    parents = {
        node: node - 1 if node < 100 else rng.choice([50, rng.randrange(node)])
        for node in range(1, 400)
    }
    expected = Counter()
    for node in sorted(parents, reverse=True):
        expected[parents[node]] += expected[node] + 1
    forest = create_small_table(
        spark, list(parents.items()), "node bigint, parent bigint"
    )
    assert dict(descendant_counts(forest).collect()) == expected


def test_candidate_tags_avoid_cross_product_of_hub_tags_and_contacts(spark):
    hub_adoptions = spark.range(300).selectExpr(
        "struct(string(id) AS tag, -1L AS user_id) AS node", "0L AS adopted_at"
    )
    leaf_adoptions = spark.range(300).selectExpr(
        "struct(string(id) AS tag, id AS user_id)", "1L"
    )
    edges_to_hub = spark.range(300).selectExpr(
        "id AS user_id", "-1L AS other", "0L AS known_since"
    )
    contacts = edges_to_hub.union(
        edges_to_hub.select("other", "user_id", "known_since")
    )
    assert (
        get_candidate_tags(hub_adoptions.union(leaf_adoptions), contacts).count() == 600
    )


def test_tags_adopted_before_first_mention_are_pruned_before_join(spark, tmp_path):
    posts = [
        make_post(1, 10, "abcdef"),
        make_post(2, 20, "abcd"),
        make_post(2, 30, "e", [1]),
    ]
    with mock.patch.object(
        diffusion, "lookup_join", wraps=diffusion.lookup_join
    ) as join_spy:
        tweets = read_tweets(spark, write_archive(tmp_path, tweets=posts))
        result = diffusion.cascades.__wrapped__(
            diffusion.get_first_adoptions(tweets), diffusion.get_first_contacts(tweets)
        )
    assert [
        call.args[0].count()
        for call in join_spy.call_args_list
        if call.args[2] == "node"
    ] == [1]
    assert result.filter("depth > 0").select(
        "tag", "user_id", "source_user_id"
    ).collect() == [("e", 2, 1)]
