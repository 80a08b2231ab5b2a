"""Match replies to their parent posts, regardless of arrival order.

A stream-stream join would keep all replies to a popular post under one state key, in one task. Instead,
previously seen posts are stored in a narrow table, and each batch is matched with joins that split hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions import dates
from postlytics.operators.joins import grid_join, lookup_join
from postlytics.operators.statistics import union_distinct
from postlytics.sources.locations import Location
from postlytics.sources.workspace import LoopState
from postlytics.streaming.table import StreamTable

POST_COLUMNS = ("id", "user_id", "created_at", "in_reply_to_status_id")
MATCH_COLUMNS = (
    "reply_id",
    "reply_user_id",
    "parent_id",
    "parent_user_id",
    "delay_seconds",
)
POSTS_SCHEMA = ", ".join(f"{name} bigint" for name in POST_COLUMNS)
MATCHES_SCHEMA = ", ".join(f"{name} bigint" for name in MATCH_COLUMNS)


def reply_matches(
    replies: DataFrame, parents: DataFrame, within: int = dates.DAY
) -> DataFrame:
    """Return distinct (reply, parent) pairs where the reply follows by at most ``within`` seconds."""
    reply_df = replies.filter("in_reply_to_status_id IS NOT NULL").selectExpr(
        "id AS reply_id",
        "user_id AS reply_user_id",
        "in_reply_to_status_id AS parent_id",
        "created_at",
    )
    parent_df = parents.selectExpr(
        "id AS parent_id", "user_id AS parent_user_id", "created_at AS posted_at"
    )
    return (
        grid_join(reply_df, parent_df, "parent_id")
        .withColumn("delay_seconds", F.expr("created_at - posted_at"))
        .filter(f"delay_seconds BETWEEN 0 AND {within}")
        .select(*MATCH_COLUMNS)
        .distinct()
    )


class ReplyMatcher:
    """Incrementally computes new rows for the ``matches`` table from each batch of posts.

    Seen posts are clustered by day, and matches by reply id range (ids increase over time), so each
    batch reads only the relevant days and id ranges.
    """

    def __init__(self, folder: Location, within: int = dates.DAY) -> None:
        self.matches = StreamTable(
            folder, MATCHES_SCHEMA, zone=F.shiftright("reply_id", 48)
        )
        self._seen = StreamTable(folder / "seen_posts", POSTS_SCHEMA, zone=_day(0))
        self._within = within
        self._arrived = LoopState()
        self._related = LoopState()
        self._found = LoopState()

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's posts and return the matches involving them that are not yet stored."""
        new_posts = self._arrived.advance(batch.select(*POST_COLUMNS).distinct())
        self._seen.commit(new_posts, batch_id)
        if self.matches.is_empty():
            return reply_matches(new_posts, new_posts, self._within)
        related = self._related.advance(self._related_to(new_posts))
        matches_by_direction = (
            reply_matches(*sides, self._within)
            for sides in [(new_posts, related), (related, new_posts)]
        )
        matches = self._found.advance(union_distinct(*matches_by_direction))
        candidates = self.matches.read(zones=matches.select(self.matches.zone))
        existing = lookup_join(
            candidates,
            matches.select("reply_id"),
            "reply_id",
            "left_semi",
            matches.count(),
        )
        return matches.join(existing, list(MATCH_COLUMNS), "left_anti")

    def _related_to(self, batch: DataFrame) -> DataFrame:
        """Return the stored parents of and replies to the batch's posts, scanning the relevant days once."""

        def link_keys(parent_key: str, reply_key: str) -> Column:
            keys = f"struct(true AS parent, {parent_key} AS post), struct(false AS parent, {reply_key} AS post)"
            return F.expr(
                f"explode(filter(array({keys}), link -> link.post IS NOT NULL)) AS link"
            )

        days = batch.select(
            F.explode(F.sequence(_day(-self._within), _day(self._within)))
        )
        candidates = self._seen.read(zones=days).select(
            "*", link_keys("id", "in_reply_to_status_id")
        )
        join_keys = batch.select(link_keys("in_reply_to_status_id", "id")).distinct()
        return (
            lookup_join(candidates, join_keys, "link", "left_semi", 2 * batch.count())
            .drop("link")
            .distinct()
        )


def _day(offset_seconds: int) -> Column:
    return dates.period_number(F.col("created_at") + offset_seconds, dates.DAY)
