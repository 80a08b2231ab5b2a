"""Compare column expressions with their plain Python equivalents. All sample text is synthetic."""

from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlytics.functions import dates, handles, text
from postlytics.operators.sentiment import with_sentiment
from postlytics.operators.terms import clean_text, doc_term_matrix
from postlytics.operators.tweets import tweets_in_year
from postlytics.sources.english import english_stopwords
from postlytics.sources.tables import create_small_table
from tests.archives import (
    LEXICON,
    START_OF_2009,
    STOPWORDS,
    YEAR,
    make_dataframe,
    make_tweet,
)
from tests.compare import collect_sorted_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
bounds = st.none() | st.integers(-12, 12) | st.integers(-(2**63), 2**63 - 1)


def apply_to_values(spark, function, values, data_type="string"):
    df = create_small_table(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@few_examples
@given(
    cases=st.lists(
        st.tuples(st.none() | st.text(max_size=10), bounds, bounds), min_size=40
    )
)
def test_slice_text_matches_python_slicing(spark, cases):
    df = create_small_table(spark, cases, "text string, start bigint, stop bigint")
    sliced = df.select(text.slice_text(*map(F.col, df.columns))).collect()
    assert [row[0] for row in sliced] == [
        None if None in (s, i, j) else s[i:j] for s, i, j in cases
    ]


@few_examples
@given(seconds=st.lists(st.integers(-(10**10), 10**10), min_size=40))
def test_date_parts_use_utc(spark, seconds):
    seconds = [*seconds, START_OF_2009 - 1, START_OF_2009]

    def format_date_parts(column):
        month = dates.month_label(dates.utc_month_number(column))
        return F.concat_ws(" ", *dates.date_parts(column).values(), month)

    expected = [
        f"{datetime.fromtimestamp(second, UTC):%H %m %Y %Y-%m}" for second in seconds
    ]
    assert apply_to_values(spark, format_date_parts, seconds, "bigint") == expected


def test_whitespace_split_matches_python(spark):
    all_characters = "x".join(chr(code) for code in range(0xD800))
    assert apply_to_values(spark, text.split_on_white_space, [all_characters]) == [
        all_characters.split()
    ]


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            handles.public_target,
            {
                ".@bob, hi": "bob,",
                ".@bob\nhi x": "bob\nhi",
                ".@ hi": "",
                " .@bob": None,
            },
        ),
        (
            handles.retweet_source,
            {"RT @bob: hi": "bob", "RT @bob hi: x": "bob", "RT @bob:hi x": "bob:hi"},
        ),
        (
            handles.retweet_source,
            {"RT @bob:": "bob:", "RT @: hi": "", "rt @bob: hi": None, None: None},
        ),
        (
            handles.typed_handles,
            {
                "@ann @bob hi\n@ann!": ["@ann", "@bob", "@ann!"],
                "@a at @ 5": ["@a", "@"],
            },
        ),
        (handles.tweet_kind, {"RT @a": "retweet", ".@a": "public", "@a": "reply"}),
        (handles.tweet_kind, {"a @b": "other", None: "other"}),
        (
            text.without_filler_words,
            {"It is a a cat": "it a cat", "a b, a. an": "a b, a. an", None: None},
        ),
        (text.lower_pieces, {"ΟΔΟΣ ΣΑΣ  İ": "ΟΔΟΣ ΣΑΣ  İ".lower().split(" ")}),
        (text.model_terms, {"https://t.co/x1 a_b": ["https", "co", "x1", "a_b"]}),
        (text.model_terms, {"𝐀 ae\u0301bc": ["ae", "bc"]}),
    ],
)
def test_text_functions_return_expected_values(spark, function, examples):
    assert apply_to_values(spark, function, examples) == list(examples.values())


def test_sentiment_rules(spark, at_any_size):
    examples = {
        "Good": 0.6,
        "very good": 0.9,
        "not good": -0.3,
        "isn't very... good": -0.45,
        "not not good": -0.3,
        "never table good": 0.6,
        "isn’t good": 0.6,
        "good!": 0.75,
        "great!": 1.0,
        "awfully good": 0.19,
        "fine fair poor": 0.0,
        "good2bad": 0.0,
        "": 0.0,
        None: None,
    }
    tweets = make_dataframe(
        spark, "tweets", [make_tweet(1, example) for example in examples]
    )
    scored = with_sentiment(tweets, make_dataframe(spark, "sentiment_lexicon", LEXICON))
    assert dict(scored.select("text", "sentiment").collect()) == examples
    assert scored.columns == [*tweets.columns, "sentiment"]


def test_stopwords_match_whole_tokens_including_special_characters(spark, at_any_size):
    stopword_rows = [
        *STOPWORDS,
        *({"stopword": word} for word in ("\\", "${x}", "'", "東京")),
    ]
    tweets = make_dataframe(
        spark,
        "tweets",
        [make_tweet(1, "RT The  tax, &amp; the\nplan \\ ${x} ' 東京 it's tax,")],
    )
    stopwords = make_dataframe(spark, "stopwords", stopword_rows)
    assert clean_text(tweets, stopwords).first().tokens == ["tax,", "the\nplan", "tax,"]
    assert collect_sorted_rows(doc_term_matrix(tweets, stopwords)) == [
        (1, "plan", 1),
        (1, "tax", 2),
        (1, "the", 1),
    ]


def test_english_stopwords_exclude_contractions_and_modal_verbs(spark):
    words = {row.stopword for row in english_stopwords(spark).collect()}
    assert len(words) == 134 and {"i", "the", "now", "rt", ""} <= words
    assert not {"don't", "would"} & words


def test_year_filter_includes_first_and_last_second(spark):
    offsets = [-1, 0, YEAR - 1, YEAR]
    tweets = make_dataframe(
        spark,
        "tweets",
        [make_tweet(offset, created_at=START_OF_2009 + offset) for offset in offsets],
    )
    assert collect_sorted_rows(tweets_in_year(tweets, 2009).select("id")) == [
        (0,),
        (YEAR - 1,),
    ]
