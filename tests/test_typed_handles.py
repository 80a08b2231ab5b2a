import random
import re

from postlytics.operators.typed_handles import (
    resolve_typed_handles,
    extract_typed_handles,
)
from tests.archives import DAY, make_dataframe, make_tweet


def test_extracted_handles_and_positions_match_python_regex(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("@@@aZ_9 .é😀\n", k=rng.randrange(30))) for _ in range(300)
    ]
    texts += ["@a " * 2_000, None]
    actual_df = extract_typed_handles(
        make_dataframe(
            spark,
            "tweets",
            [make_tweet(*id_and_text) for id_and_text in enumerate(texts)],
        )
    )
    expected = [
        (tweet_id, match.start(), match[1])
        for tweet_id, text in enumerate(texts)
        for match in re.finditer(r"(?<!\w)@(\w+)", text or "", re.ASCII)
    ]
    assert sorted(actual_df.select("id", "pos", "typed").collect()) == expected


def test_handle_resolves_to_owner_as_of_tweet_time(spark, at_any_size):
    def make_user_tweet(tweet_id, day, user_id, handle, text="", mentions=()):
        user_mentions = [
            {"id": account_id, "screen_name": screen_name}
            for account_id, screen_name in mentions
        ]
        return make_tweet(
            tweet_id,
            text,
            created_at=day * DAY,
            user_id=user_id,
            screen_name=handle,
            entities={"user_mentions": user_mentions},
        )

    min_bigint = -(2**63)
    tweets = [
        make_user_tweet(1, 10, 5, "Mayor"),
        make_user_tweet(
            2,
            20,
            5,
            "ex_mayor",
            mentions=[
                (5, "Retired"),
                (6, "MAYOR"),
                (min_bigint, "mayor"),
                (None, "ghost"),
            ],
        ),
        make_user_tweet(3, 20, 7, "\N{KELVIN SIGN}im"),
        *(
            make_user_tweet(100 + day, day, 9, "reader", "Dear @mAyOr, hello")
            for day in (0, 10, 19, 20, 400)
        ),
        make_user_tweet(900, 30, 9, "reader", "@ghost @kim"),
    ]
    assert sorted(
        resolve_typed_handles(make_dataframe(spark, "tweets", tweets)).collect()
    ) == [
        *((100 + day, 5, "mAyOr", 5, "Retired") for day in (0, 10, 19)),
        *((100 + day, 5, "mAyOr", min_bigint, "mayor") for day in (20, 400)),
        (900, 0, "ghost", None, None),
        (900, 7, "kim", None, None),
    ]
