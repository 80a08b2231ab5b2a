"""Jobs that write, validate and refresh tables. Inputs are never modified, and each job is safe to rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import accounts, merge, terms, tweets
from postlytics.operators.ranking import sort_with_salted_ties
from postlytics.operators.sentiment import with_sentiment
from postlytics.operators.statistics import histogram
from postlytics.sources import schemas, tables
from postlytics.sources.stored import StoredTable
from postlytics.sources.workspace import materialize, output_folder

ARCHIVE_YEARS = tuple(range(2008, 2018))


def validate_tweets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every row against the analyses' assumptions and quarantine invalid rows.

    Writes ``checked_tweets`` in one step. The ``quarantined=false`` partition holds valid rows, and
    ``quarantined=true`` holds invalid rows, with the reason in ``status``. Input columns named
    ``quarantined`` or ``status`` are preserved with an ``input_`` prefix.
    """
    raw = tables.read_with_inferred_schema(spark, input_dir, "tweets")
    schemas.require_schema(raw.schema, schemas.TWEETS, "tweets")
    validated = tweets.with_status(
        tweets.rename_conflicting_columns(raw, "quarantined")
    )
    validated = validated.withColumn(
        "quarantined", (F.col("status") != tweets.STATUS_OK).cast("string")
    )
    table = StoredTable(output_folder(spark, output_dir) / "checked_tweets")
    return table.replace(validated, partition_by=["quarantined"]).select("id", "status")


def yearly_text_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write display texts to ``yearly_texts``, partitioned by year to allow partition pruning.

    An existing table built from the same input is reused.
    """
    return StoredTable(output_folder(spark, output_dir) / "yearly_texts").read_or_build(
        tables.input_fingerprint(spark, input_dir, "tweets"),
        lambda: tweets.texts_by_year(tables.read_tweets(spark, input_dir)),
        partition_by=["year"],
    )


def stored_year_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = ARCHIVE_YEARS,
) -> DataFrame:
    """Report word cloud terms and sentiment distributions for ``years``, using only their stored texts."""
    yearly_texts = yearly_text_store(spark, input_dir, output_dir)
    posts = tweets.as_posts(yearly_texts.filter(F.col("year").isin(list(years))))
    cloud_terms = terms.word_cloud_terms(
        terms.token_counts(posts, tables.read_stopwords(spark, input_dir), ["year"])
    )
    scored_posts = with_sentiment(posts, tables.read_lexicon(spark, input_dir))
    score_counts = materialize(scored_posts.groupBy("year", "sentiment").count())
    bins = histogram(score_counts, "sentiment", by="year", weight="count")

    def collect_by_year(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("year").agg(
            F.sort_array(F.collect_list(F.struct(*df.columns))).alias(output_column)
        )

    return (
        tables.create_small_table(
            spark, [(year,) for year in sorted(set(years))], "year int"
        )
        .join(
            score_counts.groupBy("year").agg(F.expr("sum(count) AS posts")),
            "year",
            "left",
        )
        .join(collect_by_year(cloud_terms, "cloud"), "year", "left")
        .join(collect_by_year(bins, "bins"), "year", "left")
        .selectExpr(
            "year",
            "coalesce(posts, 0) AS tweet_count",
            "coalesce(cloud.term, array()) AS cloud_terms",
            "coalesce(cloud.cnt, array()) AS cloud_counts",
            "array_min(bins.lo) AS sentiment_lo",
            "array_max(bins.hi) AS sentiment_hi",
            "coalesce(bins.cnt, array()) AS sentiment_counts",
        )
    )


def account_table_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiles to ``account_table`` and return those with a handle, by descending repost count."""
    profile = accounts.account_profile(tables.read_tweets(spark, input_dir))
    stored_profiles = StoredTable(
        output_folder(spark, output_dir) / "account_table"
    ).replace(profile)
    return sort_with_salted_ties(
        accounts.filter_profiles_with_handle(stored_profiles),
        F.desc_nulls_last("retweet_count"),
    )


def account_table_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert current profiles into the stored accounts, retaining accounts that no longer appear.

    Writes ``refreshed_accounts``, with each row's merge outcome in ``action``.
    """
    stored_profiles = accounts.filter_profiles_with_handle(
        tables.read_profiles(spark, input_dir)
    )
    current_profiles = accounts.merged_profile(tables.read_tweets(spark, input_dir))
    table = StoredTable(output_folder(spark, output_dir) / "refreshed_accounts")
    return table.replace(
        merge.Upsert(stored_profiles, current_profiles, "screen_name").merged()
    )


def tweet_table_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the tweet table, inserting new posts and replacing refetched ones.

    Writes ``merged_tweets`` with all columns, plus each row's merge outcome in ``action``. Later runs on
    the same base snapshot are incremental and rewrite only the files affected by newer updates.
    """
    merged = merge.upsert_tweet_updates(
        StoredTable(output_folder(spark, output_dir) / "merged_tweets"),
        tables.read_with_inferred_schema(spark, input_dir, "tweets"),
        tables.read_with_inferred_schema(spark, input_dir, "tweet_updates"),
        tables.input_fingerprint(spark, input_dir, "tweets"),
    )
    return merged.select(
        "id",
        "user_id",
        "screen_name",
        "created_at",
        "text",
        "retweet_count",
        "favorite_count",
        "action",
    )


def term_counts_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the yearly term counts, processing only updated posts.

    The base snapshot is counted once, into ``harvest_term_counts``. Each run applies the updates to
    those counts and writes ``term_counts``, excluding terms that no longer occur. The returned
    DataFrame includes those terms, along with each count's ``delta``.
    """
    folder = output_folder(spark, output_dir)
    base_counts = StoredTable(folder / "harvest_term_counts").read_or_build(
        tables.input_fingerprint(spark, input_dir, "tweets", "stopwords"),
        lambda: terms.yearly_token_counts(*tables.read_corpus(spark, input_dir)),
    )
    deltas = merge.token_count_changes(
        _build_tweet_upsert(spark, input_dir), tables.read_stopwords(spark, input_dir)
    )
    refreshed_counts = materialize(merge.apply_count_changes(base_counts, deltas))
    StoredTable(folder / "term_counts").replace(
        refreshed_counts.filter("cnt > 0").drop("delta")
    )
    return refreshed_counts


def _build_tweet_upsert(spark: SparkSession, input_dir: str) -> merge.Upsert:
    latest_updates = merge.get_latest_fetches(
        tables.read_updates(spark, input_dir)
    ).drop("fetched_at")
    return merge.Upsert(tables.read_tweets(spark, input_dir), latest_updates, "id")
