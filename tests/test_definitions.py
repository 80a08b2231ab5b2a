"""Check that every job with a reference SQL definition returns the same result as that query."""

import pytest

from postlytics.catalog import discover_jobs
from tests.compare import DEFINITIONS, assert_matches_sql_definition, get_expected_rows
from tests.parallel import run_for_selected_names
from tests.sizes import lowered_limits

JOBS = discover_jobs()

ORDERED_BY = {
    "account_table_store": "retweet_count",
    "mention_counts": "mention_count",
    "most_retweeted": "rank",
    "negative_tweets": "rank",
    "nonnegative_tweets": "rank",
    "preview_tweets": "id",
    "profiles_by_replies": "rank",
    "public_counts": "public_count",
    "replies_received": "replies_received",
    "reply_handle_counts": "cnt",
    "retweet_source_counts": "retweet_count",
    "stored_account_ranking": "rank",
    "tweets_per_user": "tweet_count",
}


def assert_job_result(result, input_dir, name):
    assert_matches_sql_definition(result, input_dir, name)
    if column := ORDERED_BY.get(name):
        assert result[column].to_pylist() == [
            row[column] for row in get_expected_rows(input_dir, name)
        ]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, input_dir):
    return run_for_selected_names(
        request, lambda name: JOBS[name](spark, input_dir).toArrow()
    )


@pytest.fixture(scope="module")
def results_as_if_huge(request, spark, awkward_dir):
    with lowered_limits():
        return run_for_selected_names(
            request, lambda name: JOBS[name](spark, awkward_dir).toArrow()
        )


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(results, input_dir, name):
    assert_job_result(results[name].result(), input_dir, name)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_large_table_code_paths_match_sql_definition(
    results_as_if_huge, awkward_dir, name
):
    assert_job_result(results_as_if_huge[name].result(), awkward_dir, name)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_sql_definition_returns_rows_for_test_archives(sample_dir, awkward_dir, name):
    assert get_expected_rows(sample_dir, name)
    assert get_expected_rows(awkward_dir, name)
