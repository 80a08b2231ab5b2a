"""Lexicon-based sentiment scoring of posts, and reports on the scores.

The rules follow the style of De Smedt and Daelemans, "Pattern for Python" (JMLR 13, 2012): a text's
score is the mean polarity of its lexicon words, each adjusted for the surrounding tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions import dates, handles
from postlytics.functions.text import display_text
from postlytics.functions.values import prevent_inlining, sql_string, zero_if_negligible
from postlytics.operators.ranking import with_global_rank
from postlytics.operators.statistics import MEDIAN, histogram
from postlytics.operators.tweets import prepare
from postlytics.operators.value_counts import ValueCounts
from postlytics.operators.wordlists import with_word_lookups
from postlytics.sources.workspace import materialize

# Matches a word (including apostrophes) or an exclamation mark.
TOKEN = r"[\p{L}']+|!"

# A token negates what follows if it is one of these words or ends with the suffix.
NEGATIONS = ("no", "not", "never")
NEGATION_SUFFIX = "n't"

# Word scores are fixed-point integers in units of 1/80,000, so opposite scores sum to exactly 0.
# The scale factors are 100 for polarity, 100 for intensity, 2 for negation and 4 for exclamation.
_SCORE_SCALE = 100 * 100 * 2 * 4


def _is_negation_sql(position: str) -> str:
    token_sql = f"get(_tokens, {position})"
    negations_sql = ", ".join(map(sql_string, NEGATIONS))
    return f"({token_sql} IN ({negations_sql}) OR endswith({token_sql}, {sql_string(NEGATION_SUFFIX)}))"


# Multipliers applied to the polarity of the token at position i.
_INTENSITY_FACTOR_SQL = "coalesce(get(_entries, i - 1).intensity, 100)"
_NEGATION_FACTOR_SQL = f"if({_is_negation_sql('i - 1')} OR ({_INTENSITY_FACTOR_SQL} != 100 AND {_is_negation_sql('i - 2')}), -1, 2)"
_EXCLAMATION_FACTOR_SQL = "if(get(_tokens, i + 1) = '!', 5, 4)"

_WORD_SCORE_SQL = f"greatest(-{_SCORE_SCALE}L, least({_SCORE_SCALE}L, entry.polarity * {_INTENSITY_FACTOR_SQL} * {_NEGATION_FACTOR_SQL} * {_EXCLAMATION_FACTOR_SQL}))"
_WORD_SCORES_SQL = f"array_compact(transform(_entries, (entry, i) -> if(entry.polarity != 0, {_WORD_SCORE_SQL}, NULL)))"
_MEAN_SCORE_SQL = f"aggregate(_hits, 0L, (total, hit) -> total + hit) / ({_SCORE_SCALE}L * greatest(size(_hits), 1))"


def sentiment_tokens(text: Column) -> Column:
    """Tokenize text into lowercase words and exclamation marks, keeping stop words."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def with_sentiment(
    tweets: DataFrame, lexicon: DataFrame, tokens_as: str = "_tokens"
) -> DataFrame:
    """Add a ``sentiment`` score in [-1, 1]: 0 if no lexicon word matches, null if the display text is null.

    A word's polarity is multiplied by the intensity of the preceding word, by -0.5 if a negation
    precedes it or its intensifier, and by 1.25 before an exclamation mark. Scoring is row-local,
    so a lexicon of typical size needs no shuffle. Set ``tokens_as`` to keep the tokens in that column.
    """
    scaled_lexicon = lexicon.selectExpr(
        "word",
        """struct(bigint(round(polarity * 100)) AS polarity,
                  bigint(round(intensity * 100)) AS intensity) AS entry""",
    )
    tokenized = tweets.withColumn("_tokens", sentiment_tokens(display_text()))
    return (
        with_word_lookups(tokenized, "_tokens", scaled_lexicon, "_entries")
        .withColumn("_hits", F.expr(_WORD_SCORES_SQL))
        .withColumn("sentiment", prevent_inlining(F.expr(_MEAN_SCORE_SQL)))
        .withColumnRenamed("_tokens", tokens_as)
        .drop("_tokens", "_entries", "_hits")
    )


def mean_sentiment() -> Column:
    """Return the ``mean_sentiment`` aggregate expression, which ignores null scores."""
    return zero_if_negligible(F.avg("sentiment")).alias("mean_sentiment")


def scored_texts(scored: DataFrame) -> DataFrame:
    """Select each score with its post id, author, timestamp and display text for manual review."""
    columns = ("id", "screen_name", "created_at", "just_text", "sentiment")
    return prepare(scored, "sentiment").select(*columns)


def nonnegative_tweets(scored: DataFrame) -> DataFrame:
    """Return the positive and neutral rows, ranked by descending sentiment."""
    nonnegative = materialize(scored_texts(scored.filter("sentiment >= 0")))
    return with_global_rank(nonnegative, "sentiment", descending=True)


def negative_tweets(scored: DataFrame) -> DataFrame:
    """Return the negative rows, ranked by ascending sentiment."""
    return with_global_rank(
        materialize(scored_texts(scored.filter("sentiment < 0"))), "sentiment"
    )


def sentiment_histogram(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Count the scores in equal-width bins between their minimum and maximum."""
    counts = materialize(scored.groupBy("sentiment").count())
    return histogram(counts, "sentiment", bins, weight="count")


def sentiment_histogram_by_year(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Count each year's scores in equal-width bins over that year's score range."""
    counts = materialize(_with_year(scored).groupBy("year", "sentiment").count())
    return histogram(counts, "sentiment", bins, by="year", weight="count")


def account_sentiment(scored: DataFrame) -> DataFrame:
    """Compute each author's positive, neutral and negative row counts and mean sentiment."""
    return scored.groupBy("user_id").agg(
        F.expr("count(*) AS tweet_count"),
        F.expr("count_if(sentiment > 0) AS positive"),
        F.expr("count_if(sentiment = 0) AS neutral"),
        F.expr("count_if(sentiment < 0) AS negative"),
        mean_sentiment(),
    )


def sentiment_toward_handles(scored: DataFrame) -> DataFrame:
    """Aggregate sentiment by mentioned handle, deduplicating mentions within each row."""
    mentions_sql = (
        "explode(array_distinct(entities.user_mentions.screen_name)) AS screen_name"
    )
    mentions = (
        scored.filter(
            "size(entities.user_mentions.screen_name) > 0 AND sentiment IS NOT NULL"
        )
        .selectExpr("user_id", "sentiment", mentions_sql)
        .filter("screen_name IS NOT NULL")
    )
    return mentions.groupBy("screen_name").agg(
        F.expr("count(*) AS tweet_count"),
        F.expr("count(DISTINCT user_id) AS authors"),
        F.expr("count_if(sentiment < 0) AS negative"),
        mean_sentiment(),
    )


def monthly_trend(scored: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute monthly volume, mean score and a rolling mean over ``window_months``, including empty months."""
    monthly = materialize(
        scored.groupBy(dates.utc_month_number(F.col("created_at")).alias("number")).agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(sentiment) AS scores"),
            F.expr("sum(sentiment) AS total"),
        )
    )
    calendar = monthly.selectExpr(
        "explode(sequence(min(number), max(number))) AS number"
    )
    rolling_stats = (
        monthly.withColumn("age", F.expr(f"explode(sequence(0, {window_months - 1}))"))
        .groupBy(F.expr("number + age AS number"))
        .agg(
            F.expr("max(row_count) FILTER (WHERE age = 0) AS tweet_count"),
            F.expr("max(scores) FILTER (WHERE age = 0) AS scored"),
            F.expr("max(try_divide(total, scores)) FILTER (WHERE age = 0) AS own_mean"),
            F.expr("try_divide(sum(total), sum(scores)) AS trailing_mean"),
        )
    )
    return (
        calendar.join(rolling_stats, "number", "left")
        .fillna(0, ["tweet_count", "scored"])
        .orderBy("number")
        .select(
            dates.month_label(F.col("number")).alias("month"),
            "tweet_count",
            "scored",
            zero_if_negligible(F.col("own_mean")).alias("mean_sentiment"),
            zero_if_negligible(F.col("trailing_mean")).alias("trailing_sentiment"),
        )
    )


def engagement_by_sentiment(scored: DataFrame) -> DataFrame:
    """Summarize the repost and like counts of original posts by year and sentiment label."""
    sentiment_label_sql = "CASE WHEN sentiment < 0 THEN 'negative' WHEN sentiment > 0 THEN 'positive' ELSE 'neutral' END"
    value_counts = materialize(
        _with_year(scored)
        .filter(F.col("sentiment").isNotNull() & ~handles.is_retweet(F.col("text")))
        .groupBy(
            "year",
            F.expr(f"{sentiment_label_sql} AS tone"),
            F.expr("retweet_count AS value"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(favorite_count) AS with_likes"),
            F.expr("sum(double(favorite_count)) AS likes"),
        )
    )
    return ValueCounts(value_counts, ["year", "tone"]).summary(
        {"median_retweets": MEDIAN["median"]},
        "sum(n) AS tweet_count",
        "sum(double(value) * n) / sum(if(value IS NULL, NULL, n)) AS mean_retweets",
        "try_divide(sum(likes), sum(with_likes)) AS mean_favorites",
    )


def _with_year(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("year", dates.utc_year(F.col("created_at")))
