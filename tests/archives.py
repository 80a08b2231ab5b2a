"""Helpers that build small input folders for tests. All posts, handles and ratings are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from postlytics.sources.tables import SCHEMAS

START_OF_2009 = 1_230_768_000
DAY = 86_400
YEAR = 365 * DAY

STOPWORDS = [
    {"stopword": word}
    for word in ("the", "a", "is", "not", "rt", "&amp;", "very", "it's")
]
LEXICON = [
    {"word": word, "polarity": Decimal(polarity), "intensity": Decimal(intensity)}
    for word, polarity, intensity in [
        ("good", "0.60", "1.00"),
        ("great", "0.90", "1.00"),
        ("bad", "-0.60", "1.00"),
        ("fine", "0.10", "1.00"),
        ("fair", "0.20", "1.00"),
        ("poor", "-0.30", "1.00"),
        ("very", "0.00", "1.50"),
        ("awfully", "-0.40", "1.30"),
        ("schön", "0.70", "1.00"),
        ("table", "0.00", "1.00"),
    ]
]

# Covers malformed prefixes, unusual whitespace, non-Latin scripts and combining marks.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "RT @",
    "RT @ann: good plan",
    "RT @ann:hi there",
    "RT @bob hi: there",
    "RT @ann:",
    "RT @null: bad",
    "RT @zed: great!",
    "rt @ann: lower case",
    ".@",
    ".@ann hello",
    ".@ann, hello",
    ".@zed\nhello there",
    " .@ann indented",
    "@ann @bob\u00a0@ann! thanks\x1c@ @cy\u2003x\x85@bob",
    "It is a a cat an it is",
    "The  tax, &amp; the\nplan the, it's",
    "not very good! isn't awfully bad, never table good",
    "fine fair poor",
    "😀 SCHÖN e\u0301te\u0301 𝐀𝐁 ａｂ 東京 ½² a_b https://t.example/x1",
]
MALFORMED_RANGES = [None, [], [3], [None, 4], [2, None], [0, 5, 9]]
EDGE_CASE_RANGES = [
    *MALFORMED_RANGES,
    [9, 2],
    [-6, -1],
    [-99, 2**40],
    [-(2**63), 2**63 - 1],
]
HANDLES = ["ann", "Ann", "bob", "cy", "dee", "", "null", "NULL", "pool", "ａ", "𝐀"]
WORDS = "tax jobs vote school farm port good bad very not great ! the a".split()


def make_mention_entities(*handles):
    """Build an ``entities`` value that mentions the given handles."""
    mentions = [
        {"id": 1, "name": f"Name {handle}", "screen_name": handle} for handle in handles
    ]
    return {"user_mentions": mentions}


def make_tweet(id, text="", **overrides):
    """Build a valid ``tweets`` row whose display range covers the full text, then apply any overrides."""
    defaults = {
        "id": id,
        "user_id": 1,
        "screen_name": "ann",
        "created_at": START_OF_2009,
        "text": text,
        "display_text_range": [0, len(text or "")],
        "retweet_count": 0,
        "favorite_count": 0,
    }
    return defaults | overrides


def make_tweet_update(id, text="", minute=0, **overrides):
    """Build a ``tweet_updates`` row fetched ``minute`` minutes after the start of 2018 (UTC)."""
    fetched_at = datetime(2018, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    return make_tweet(id, text, fetched_at=fetched_at, **overrides)


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def make_dataframe(spark, table, rows):
    """Create a DataFrame from the rows, using the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_archive(folder: Path, **tables) -> str:
    """Write all input tables. Omitted tables are empty, except for the stopwords and sentiment lexicon."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"stopwords": STOPWORDS, "sentiment_lexicon": LEXICON} | tables
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_edge_case_archive(folder: Path, seed: int = 7) -> str:
    """Write an archive with nulls, duplicates, reused ids, extreme values and skewed author and post keys."""
    rng = random.Random(seed)
    ids = [-(2**63), -5, 0, 2**53 + 1, 2**63 - 1, *range(1, 220)]
    tweets = [_make_edge_case_tweet(rng, ids) for _ in range(330)]
    tweets += [
        make_tweet(
            5, "RT @ann: tax vote good", entities=make_mention_entities("ann", "bob")
        )
    ] * 160
    rng.shuffle(tweets)
    updates = [
        make_tweet_update(
            **_make_edge_case_tweet(rng, [5, *range(200, 240)]), minute=minute
        )
        for minute in range(60)
    ]
    profiles = [
        {
            "screen_name": rng.choice([*HANDLES, None, "gone"]),
            "name": rng.choice([None, "Old Name"]),
            "retweet_count": rng.choice([None, 0, 7, 7, 9]),
        }
        for _ in range(40)
    ]
    labels = ["negative", "neutral", "positive", "Positive", None]
    ratings = [
        {
            "tweet_id": rng.choice([*ids, 999]),
            "rater": "r1",
            "label": rng.choice(labels),
        }
        for _ in range(300)
    ]
    return write_archive(
        folder,
        tweets=tweets,
        tweet_updates=updates + updates[:20],
        tweet_user=profiles,
        tweet_ratings=ratings,
    )


def _make_edge_case_tweet(rng: random.Random, ids: list[int]) -> dict:
    choice = rng.choice

    def sample(values):
        return choice([None, rng.choices(values, k=rng.randrange(4))])

    text = choice(
        [
            choice(EDGE_CASE_TEXTS),
            choice(EDGE_CASE_TEXTS),
            " ".join(rng.choices(WORDS, k=rng.randrange(14))),
        ]
    )
    counts = [None, -3, 0, 0, 0, 1, 2, 2, 40, 2**62, 2**63 - 1]
    mentions = [
        None,
        {"id": 2},
        {"screen_name": "ann"},
        *make_mention_entities(*HANDLES, "zed")["user_mentions"],
    ]
    entities = {
        "hashtags": sample(["tax", "Tax", None]),
        "urls": sample([""]),
        "user_mentions": sample(mentions),
    }
    base_time = START_OF_2009 + choice([-40 * YEAR, 0, 0, 0, 29 * DAY, YEAR, 3 * YEAR])
    return make_tweet(
        choice(ids),
        text,
        user_id=choice([1, 1, 1, 2, 3, -4, 2**63 - 1, rng.randrange(10, 40)]),
        screen_name=choice(HANDLES),
        created_at=base_time
        + choice([-1, 0, 1_800, 3_601, DAY, DAY + 1, rng.randrange(DAY)]),
        display_text_range=(
            choice(EDGE_CASE_RANGES) if rng.random() < 0.2 else [0, len(text or "")]
        ),
        retweet_count=choice(counts),
        favorite_count=choice(counts),
        favorited=choice([None, True, False]),
        in_reply_to_screen_name=choice([None, "zed", *HANDLES]),
        in_reply_to_status_id=choice([None, 5, 777, choice(ids), choice(ids)]),
        in_reply_to_status_id_str=choice(
            [None, "", "null", "None", "nan", "NaN", "12"]
        ),
        in_reply_to_user_id=choice([None, 2**53 + 1]),
        quoted_status_id_str=choice([None, "nan", " "]),
        entities=entities if rng.random() < 0.8 else None,
    )
