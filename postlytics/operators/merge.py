"""Idempotent upserts of refetched posts and updated profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.joins import lookup_join
from postlytics.operators.ranking import sort_with_salted_ties, top_per_group
from postlytics.operators.terms import yearly_token_counts
from postlytics.operators.tweets import rename_conflicting_columns
from postlytics.sources.stored import StoredTable
from postlytics.sources.workspace import materialize


def get_latest_fetches(updates: DataFrame) -> DataFrame:
    """Deduplicate by post id, keeping one row with the latest ``fetched_at``."""
    return top_per_group(updates, ["id"], [F.desc("fetched_at")], 1, "_age").drop(
        "_age"
    )


class Upsert:
    """An upsert in which each update, unique per key, replaces all target rows with that key.

    The target table is not shuffled as long as the update keys are small enough to broadcast.
    """

    def __init__(self, target: DataFrame, updates: DataFrame, key: str) -> None:
        self.stored, self.key = target, key
        self.fresh = materialize(updates)
        self._size = self.fresh.count()

    def replaced(self) -> DataFrame:
        """Return the target rows that the updates replace."""
        return self._match("left_semi")

    def arrivals(self) -> DataFrame:
        """Return the incoming rows with ``action`` set to ``updated`` or ``inserted``."""
        matched_keys = (
            self.replaced()
            .select(self.key)
            .distinct()
            .withColumn("action", F.lit("updated"))
        )
        return self.fresh.join(matched_keys, self.key, "left").fillna(
            {"action": "inserted"}
        )

    def merged(self) -> DataFrame:
        """Return the merged table: the incoming rows, plus unmatched target rows with action ``kept``."""
        unchanged = self._match("left_anti").withColumn("action", F.lit("kept"))
        return unchanged.unionByName(self.arrivals(), allowMissingColumns=True)

    def _match(self, how: str) -> DataFrame:
        return lookup_join(
            self.stored, self.fresh.select(self.key), self.key, how, self._size
        )


def upsert_tweet_updates(
    table: StoredTable, tweets: DataFrame, updates: DataFrame, label: str
) -> DataFrame:
    """Upsert each post's latest fetch into ``table``, recording its ``fetched_at`` and ``action``.

    The table is rebuilt from ``tweets``, range-partitioned by id, unless it already has that dataset's
    ``label``. Later runs rewrite only the files that contain a post with a newer fetch. All columns of
    ``tweets`` are preserved, and are null for updates that lack them.
    """
    tweets = rename_conflicting_columns(tweets, "action", "fetched_at")
    updates = rename_conflicting_columns(updates, "action")
    latest = get_latest_fetches(
        updates.drop(*set(updates.columns) - {*tweets.columns, "fetched_at"})
    )
    if table.label() != label:
        return table.replace(
            sort_with_salted_ties(Upsert(tweets, latest, "id").merged(), "id"),
            label=label,
        )

    target, latest = table.read(), materialize(latest)
    file_index = target.selectExpr(
        "id", "action", "fetched_at AS stored_at", "_metadata.file_name AS file"
    )
    file_index = materialize(
        lookup_join(
            file_index, latest.select("id", "fetched_at"), "id", size=latest.count()
        ).distinct()
    )
    is_stale = "coalesce(stored_at < fetched_at, true)"
    actions = file_index.selectExpr(
        "id",
        f"if({is_stale}, if(action = 'kept', 'updated', action), 'none') AS action",
    )
    classified = latest.join(actions.distinct(), "id", "left").fillna(
        {"action": "inserted"}
    )
    changes = classified.filter("action != 'none'")
    if not (size := changes.count()):
        return target
    # Safe to collect: these names are a subset of the file listing Spark already holds for any table scan.
    stale_files = {
        row.file
        for row in file_index.filter(is_stale).select("file").distinct().collect()
    }
    unchanged = lookup_join(
        table.read_files(stale_files), changes.select("id"), "id", "left_anti", size
    )
    merged = (
        target.limit(0)
        .unionByName(unchanged)
        .unionByName(changes, allowMissingColumns=True)
    )
    return table.replace_files(stale_files, sort_with_salted_ties(merged, "id"))


def token_count_changes(upsert: Upsert, stopwords: DataFrame) -> DataFrame:
    """Compute yearly token count deltas for an upsert of posts, tokenising only the affected rows."""
    added = yearly_token_counts(upsert.fresh, stopwords).withColumnRenamed(
        "cnt", "delta"
    )
    removed = yearly_token_counts(upsert.replaced(), stopwords).selectExpr(
        "year", "term", "-cnt AS delta"
    )
    return added.unionByName(removed)


def apply_count_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the updated yearly token counts with their net ``delta``, including counts that drop to 0."""
    return (
        counts.withColumn("delta", F.lit(0))
        .unionByName(changes.withColumn("cnt", F.col("delta")))
        .groupBy("year", "term")
        .agg(F.sum("cnt").alias("cnt"), F.sum("delta").alias("delta"))
    )
