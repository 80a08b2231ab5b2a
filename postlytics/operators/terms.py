"""Tokenization and term frequencies for tweet display text.

A *token* is a lowercased, space-delimited string that is neither empty nor a stop word; punctuation is
preserved. The topic model splits tokens further into *terms* of letters, numbers and underscores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions import dates, text
from postlytics.operators.joins import lookup_join
from postlytics.operators.ranking import top_n_by_count, top_per_group, with_position
from postlytics.operators.wordlists import remove_listed_words
from postlytics.sources.workspace import materialize


def strip_filler_words(tweets: DataFrame) -> DataFrame:
    """Lowercase each row's display text and remove space-delimited filler words."""
    return tweets.select(
        "id", text.without_filler_words(text.display_text()).alias("stripped")
    )


def clean_text(tweets: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each row's ordered ``tokens`` and their space-joined form, ``text_no_sw``."""
    return _token_lists(tweets, stopwords, ["id"]).withColumn(
        "text_no_sw", F.array_join("tokens", " ")
    )


def word_counts(df: DataFrame, column: str = "text") -> DataFrame:
    """Count the occurrences of each word per ``id``, without normalization."""
    words = df.select("id", F.explode(text.split_on_white_space(column)).alias("word"))
    return (
        words.filter("word != ''").groupBy("id", "word").agg(F.expr("count(*) AS cnt"))
    )


def tokens(
    tweets: DataFrame, stopwords: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token occurrence, with the token as ``term`` alongside ``keep_columns``."""
    stop_terms = stopwords.selectExpr("stopword AS term")
    return lookup_join(
        _explode_raw_tokens(tweets, keep_columns),
        stop_terms,
        "term",
        "left_anti",
        size=stop_terms.count(),
    )


def token_counts(
    tweets: DataFrame, stopwords: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count token occurrences per group, returning the token as ``term`` and its count as ``cnt``."""
    # Remove stop words after aggregating, when each is a single row and no longer a hot join key.
    return without_stopwords(raw_token_counts(tweets, by), stopwords)


def raw_token_counts(tweets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`token_counts` without removing stop words."""
    return (
        _explode_raw_tokens(tweets, by)
        .groupBy(*by, "term")
        .agg(F.expr("count(*) AS cnt"))
    )


def without_stopwords(counts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Filter out rows whose ``term`` is a stop word."""
    return counts.join(stopwords, F.expr("term = stopword"), "left_anti")


def yearly_token_counts(tweets: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Compute :func:`token_counts` per UTC ``year``."""
    tweets_with_year = tweets.withColumn("year", dates.utc_year(F.col("created_at")))
    return token_counts(tweets_with_year, stopwords, ["year"])


def sum_token_counts(counts: DataFrame) -> DataFrame:
    """Sum grouped :func:`token_counts` into one total per token."""
    return counts.groupBy("term").agg(F.expr("sum(cnt) AS cnt"))


def top_terms(counts: DataFrame, n: int = 20) -> DataFrame:
    """Rank the ``n`` most frequent tokens from :func:`token_counts`."""
    return top_n_by_count(counts, "cnt", "term", n)


def top_terms_per(counts: DataFrame, group_column: str, n: int) -> DataFrame:
    """Rank the ``n`` most frequent tokens per group, breaking ties in code point order."""
    ranked = top_per_group(counts, [group_column], [F.desc("cnt"), "term"], n)
    return ranked.select(group_column, "rank", "term", "cnt")


def word_cloud_terms(yearly_counts: DataFrame, n: int = 200) -> DataFrame:
    """Return the top ``n`` tokens per year, with a ``weight`` relative to that year's highest count."""
    weight = F.col("cnt") / F.max("cnt").over(Window.partitionBy("year"))
    return top_terms_per(yearly_counts, "year", n).withColumn("weight", weight)


def rising_terms(
    yearly_counts: DataFrame, n: int = 20, threshold: int = 5
) -> DataFrame:
    """Rank each year's top ``n`` tokens by year-over-year growth, among counts above ``threshold``."""
    counts = materialize(yearly_counts)
    previous_counts = counts.selectExpr("year + 1 AS year", "term", "cnt AS prev_cnt")
    term_growth = (
        counts.filter(f"cnt > {threshold}")
        .join(previous_counts, ["year", "term"], "left")
        .fillna({"prev_cnt": 0})
        .withColumn("growth", F.expr("cnt / (prev_cnt + 1)"))
    )
    return (
        top_per_group(term_growth, ["year"], [F.desc("growth"), "term"], n)
        .join(previous_counts.select("year").distinct(), "year", "left_semi")
        .select("year", "rank", "term", "cnt", "prev_cnt", "growth")
    )


def top_terms_per_account(
    tweets: DataFrame, stopwords: DataFrame, n: int = 20
) -> DataFrame:
    """Return each author's top ``n`` tokens, with their ``share`` of the author's total token count."""
    counts = token_counts(tweets, stopwords, ["user_id"])
    totals = counts.groupBy("user_id").agg(F.expr("sum(cnt) AS total"))
    ranked = top_terms_per(counts, "user_id", n).join(totals, "user_id")
    return ranked.withColumn("share", F.expr("cnt / total")).drop("total")


def term_occurrences(
    tweets: DataFrame, stopwords: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per occurrence of a topic model ``term``, alongside ``keep_columns``."""
    terms = text.model_terms(F.array_join("tokens", " "))
    return _token_lists(tweets, stopwords, keep_columns).select(
        *keep_columns, F.explode(terms).alias("term")
    )


def term_bags(
    tweets: DataFrame, stopwords: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``id`` and space-joined ``terms``, the unaggregated :func:`doc_term_matrix`."""
    terms = F.array_join(text.model_terms(F.array_join("tokens", " ")), " ")
    return _token_lists(tweets, stopwords, [*by, "id"]).select(
        *by, "id", terms.alias("terms")
    )


def doc_term_matrix(tweets: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Build a sparse document-term matrix with one count ``cnt`` per ``id`` and ``term``."""
    return (
        term_occurrences(tweets, stopwords, ["id"])
        .groupBy("id", "term")
        .agg(F.expr("count(*) AS cnt"))
    )


def vocabulary(terms: DataFrame) -> DataFrame:
    """Assign each distinct ``term`` a zero-based ``term_id`` in code point order."""
    indexed_terms, _ = with_position(
        terms.select("term").distinct(), ["term"], "term_id"
    )
    return indexed_terms.select("term_id", "term")


def _token_lists(
    tweets: DataFrame, stopwords: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    tokenized = tweets.select(
        *keep_columns, text.lower_pieces(text.display_text()).alias("tokens")
    )
    return remove_listed_words(
        tokenized, "tokens", stopwords.selectExpr("stopword AS word")
    )


def _explode_raw_tokens(tweets: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    raw_tokens = F.explode(text.lower_pieces(text.display_text()))
    return tweets.select(*keep_columns, raw_tokens.alias("term")).filter("term != ''")
