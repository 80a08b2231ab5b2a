"""Extend a sentiment lexicon with words learned from human ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import display_text
from postlytics.operators.classifier import LABELS
from postlytics.operators.joins import lookup_join
from postlytics.operators.sentiment import NEGATION_SUFFIX, NEGATIONS, sentiment_tokens
from postlytics.sources.workspace import materialize


def extended_lexicon(
    tweets: DataFrame,
    labels: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    min_evidence: int = 9,
) -> DataFrame:
    """Return the original lexicon plus ``added`` words, each with its count of labelled ``posts``.

    A post's ``label`` maps to -1, 0 or 1, and its words are taken from all of its rows. Let d be the mean
    value of the posts containing a word minus the mean of all labelled posts. The word is added with
    polarity d if ``posts * d * d`` exceeds ``min_evidence``; 9 requires at least three standard errors.
    Stop words, negations and the exclamation mark are never added. The significance test and the rounding
    to two decimal places use exact integer arithmetic.
    """
    values = labels.select(
        "id", (F.array_position(F.lit(list(LABELS)), F.col("label")) - 2).alias("value")
    )
    labelled = lookup_join(
        tweets.select("id", display_text().alias("text")), values, "id"
    )
    words = materialize(
        labelled.select(
            "id", "value", F.explode_outer(sentiment_tokens("text")).alias("word")
        ).distinct()
    )
    posts = words.select("id", "value").distinct()
    post_count, value_sum = posts.selectExpr(
        "count(*)", "coalesce(sum(value), 0)"
    ).first()
    word_stats = materialize(
        words.dropna()
        .groupBy("word")
        .agg(F.expr("count(*) AS posts"), F.expr("sum(value) AS worth"))
    )

    # d = scaled_diff / scale
    post_count_sql = f"CAST({post_count} AS decimal(38, 0))"
    scaled_diff = (
        f"(worth * {post_count_sql} - posts * CAST({value_sum} AS decimal(38, 0)))"
    )
    scale = f"(posts * {post_count_sql})"
    hundredths = f"int(signum({scaled_diff})) * least((200 * abs({scaled_diff}) + {scale}) div (2 * {scale}), 100)"
    word = F.col("word")
    new_entries = (
        word_stats.filter(
            f"{scaled_diff} * {scaled_diff} > {min_evidence:d} * {scale} * {post_count_sql}"
        )
        .filter(~word.isin("!", *NEGATIONS) & ~word.endswith(NEGATION_SUFFIX))
        .join(
            lexicon.select("word").union(stopwords.select("stopword")),
            "word",
            "left_anti",
        )
        .selectExpr(
            "word",
            f"CAST({hundredths} * 0.01 AS decimal(4, 2))",
            "1.00",
            "posts",
            "true",
        )
    )
    existing = lexicon.join(word_stats, "word", "left").fillna({"posts": 0})
    return existing.selectExpr(
        "word", "polarity", "intensity", "posts", "false AS added"
    ).union(new_entries)
