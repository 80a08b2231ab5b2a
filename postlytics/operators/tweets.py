"""Row-level transformations of the nested tweet table. None of them requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions import dates, handles
from postlytics.functions.text import display_text, range_bounds
from postlytics.functions.values import null_if_missing

ENTITY_LISTS = ("hashtags", "media", "symbols", "urls", "user_mentions")
REFERENCE_ID_COLUMNS = (
    "in_reply_to_status_id",
    "in_reply_to_user_id",
    "quoted_status_id",
)

# Validation errors and the SQL conditions that detect them, most severe first.
VALIDATION_ERRORS = {
    "no_text": "text IS NULL",
    "malformed_range": """
        display_text_range IS NULL OR size(display_text_range) != 2
        OR get(display_text_range, 0) IS NULL OR get(display_text_range, 1) IS NULL""",
    "range_outside_text": """
        display_text_range[0] NOT BETWEEN 0 AND display_text_range[1]
        OR display_text_range[1] > length(text)""",
    "bad_counter": "coalesce(retweet_count, -1) < 0 OR coalesce(favorite_count, -1) < 0",
    "bad_mention": "exists(entities.user_mentions.screen_name, handle -> handle IS NULL)",
}
STATUS_OK = "ok"


def prepare(tweets: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the flat working table, converting epoch times to timestamps and extracting the display text.

    ``extra_columns`` names additional columns of ``tweets`` to keep.
    """
    start, stop = range_bounds("display_text_range")
    return tweets.select(
        "id",
        "screen_name",
        dates.epoch_to_timestamp("created_at").alias("created_at"),
        "favorite_count",
        "favorited",
        "retweet_count",
        F.col("text").alias("full_text"),
        start.alias("text_start"),
        stop.alias("text_stop"),
        display_text().alias("just_text"),
        *extra_columns,
    )


def preview(df: DataFrame, n: int = 25) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns so the result is deterministic."""
    return df.orderBy(*df.columns).limit(n)


def flatten_entities(tweets: DataFrame) -> DataFrame:
    """Select each post's id and its five entity arrays as top-level columns."""
    return tweets.select("id", *(f"entities.{name}" for name in ENTITY_LISTS))


def mention_arrays(tweets: DataFrame) -> DataFrame:
    """Extract parallel arrays of mention ids, names and handles for each post with mentions."""
    return tweets.filter("size(entities.user_mentions) > 0").selectExpr(
        "id",
        "entities.user_mentions.id AS mention_ids",
        "entities.user_mentions.name AS names",
        "entities.user_mentions.screen_name AS screen_names",
    )


def numbered_mentions(tweets: DataFrame) -> DataFrame:
    """Return one row per mention, with its position. Name and handle come from the same array element."""
    # Exploding the original structs would prevent the scan from pruning their ids.
    zipped_mentions = (
        "arrays_zip(entities.user_mentions.name, entities.user_mentions.screen_name)"
    )
    mentions = tweets.selectExpr(
        "id", f"posexplode({zipped_mentions}) AS (pos, mention)"
    )
    return mentions.select("id", "pos", "mention.name", "mention.screen_name")


def normalize_ids(tweets: DataFrame) -> DataFrame:
    """Cast reply and quote ids to bigint, and convert missing values in their ``_str`` columns to null."""
    normalized = _normalized_ids()
    return tweets.withColumns(normalized).select("id", *normalized)


def column_conversions() -> dict[str, Column]:
    """Return the conversion expressions of :func:`normalize_ids` and :func:`prepare`, by column name."""
    start, stop = range_bounds("display_text_range")
    return _normalized_ids() | {
        "created_at": dates.epoch_to_timestamp("created_at"),
        "text_start": start,
        "text_stop": stop,
    }


def public_tweets(tweets: DataFrame) -> DataFrame:
    """Return posts that start with ``.@``, with the addressed handle as ``target``."""
    text = F.col("text")
    return tweets.filter(handles.is_public_address(text)).select(
        "id",
        "screen_name",
        text.alias("full_text"),
        handles.public_target(text).alias("target"),
    )


def reply_tweets(tweets: DataFrame) -> DataFrame:
    """Return posts that start with ``@``, with all ``handles`` found in their text."""
    text = F.col("text")
    return tweets.filter(handles.is_reply(text)).select(
        "id",
        "screen_name",
        text.alias("full_text"),
        handles.typed_handles(text).alias("handles"),
    )


def retweets(tweets: DataFrame) -> DataFrame:
    """Return posts that start with ``RT @``, with the reposted handle as ``source``."""
    text = F.col("text")
    return tweets.filter(handles.is_retweet(text)).select(
        "id",
        "screen_name",
        text.alias("full_text"),
        handles.retweet_source(text).alias("source"),
    )


def texts_by_year(tweets: DataFrame) -> DataFrame:
    """Select each row's UTC year, id and display text."""
    year = dates.utc_year(F.col("created_at"))
    return tweets.select(year.alias("year"), "id", display_text().alias("just_text"))


def as_posts(texts: DataFrame) -> DataFrame:
    """Adapt :func:`texts_by_year` rows for the text operators, with a display range covering the full text."""
    full_range = F.array(F.lit(0), F.length("just_text"))
    return texts.withColumns(
        {"text": F.col("just_text"), "display_text_range": full_range}
    ).drop("just_text")


def tweets_in_year(tweets: DataFrame, year: int) -> DataFrame:
    """Filter posts to one UTC year. Predicate pushdown skips the row groups of other years."""
    return tweets.filter(dates.in_year(F.col("created_at"), year))


def with_status(tweets: DataFrame) -> DataFrame:
    """Add ``status``: the row's first matching error in :data:`VALIDATION_ERRORS`, or ``ok``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{error}'"
        for error, condition in VALIDATION_ERRORS.items()
    )
    return rename_conflicting_columns(tweets, "status").withColumn(
        "status", F.expr(f"CASE {when_clauses} ELSE '{STATUS_OK}' END")
    )


def rename_conflicting_columns(df: DataFrame, *reserved_names: str) -> DataFrame:
    """Prefix columns that collide with ``reserved_names`` with ``input_`` so they are not overwritten."""
    for column in df.columns:
        if column.lower() in reserved_names:
            new_name = f"input_{column}"
            df = rename_conflicting_columns(df, new_name.lower()).withColumnRenamed(
                column, new_name
            )
    return df


def _normalized_ids() -> dict[str, Column]:
    columns = {}
    for name in REFERENCE_ID_COLUMNS:
        columns[name] = F.col(name).try_cast("bigint")
        columns[f"{name}_str"] = null_if_missing(F.col(f"{name}_str").cast("string"))
    return columns
