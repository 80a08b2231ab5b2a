"""A naive Bayes sentiment classifier trained on human ratings.

Features are the display text's tokens and its binned lexicon score, so the model learns both how reliable
the lexicon is and which words it is missing. The model is a plain table of integer log-likelihoods derived
from counts: it has no vocabulary limit, and training is deterministic.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.operators.joins import lookup_join
from postlytics.operators.sentiment import with_sentiment
from postlytics.sources.tables import create_small_table
from postlytics.sources.workspace import materialize

LABELS = ("negative", "neutral", "positive")

# Labelled posts whose id is a multiple of this are held out of training for evaluation.
HOLD_OUT_EVERY = 5

# Every post has this feature, so its weights are the prior. No word starts with '#'.
_PRIOR = "#prior"
_SCORE_BAND = "'#score ' || coalesce(string(int(signum(sentiment) * ceil(abs(sentiment) * 10))), 'none')"
_LOG_SCALE = 1_000_000


def consensus_labels(ratings: DataFrame) -> DataFrame:
    """Return each rated post's most frequent ``label`` and ``held_out`` flag. Ties use ``LABELS`` order."""
    return (
        ratings.filter(F.col("label").isin(*LABELS))
        .groupBy(F.expr("tweet_id AS id"))
        .agg(*(F.expr(f"count_if(label = '{label}') AS {label}") for label in LABELS))
        .selectExpr(
            "id",
            f"{_argmax_label_sql()} AS label",
            f"id % {HOLD_OUT_EVERY} = 0 AS held_out",
        )
    )


def train(
    tweets: DataFrame, lexicon: DataFrame, labels: DataFrame, shrinkage: float = 100.0
) -> DataFrame:
    """Train on the posts in ``labels``, returning one row per ``feature`` with a weight for each label.

    The vocabulary is not pruned. Each word is smoothed with ``shrinkage`` pseudo-counts that follow the
    overall label distribution, which keeps the weights of rare words near 0.
    """
    labelled = lookup_join(tweets, labels.select("id", "label"), "id")
    counts = materialize(
        _extract_features(labelled, lexicon, "id", "label")
        .distinct()
        .groupBy("feature")
        .agg(*(F.expr(f"count_if(label = '{label}') AS {label}") for label in LABELS))
    )
    totals = [(total or 0) + 1 for total in counts.select(*map(F.sum, LABELS)).first()]
    pseudo_count = f"if(startswith(feature, '#'), {len(LABELS)}, {shrinkage}D)"

    def build_weight_sql(label: str, base_rate: float) -> str:
        smoothed = f"({label} + {pseudo_count} * {base_rate}D) / ({' + '.join(LABELS)} + {pseudo_count})"
        return f"bigint(ln({smoothed} / if(feature = '{_PRIOR}', 1, {base_rate}D)) * {_LOG_SCALE}) AS {label}"

    return counts.selectExpr(
        "feature", *map(build_weight_sql, LABELS, (n / sum(totals) for n in totals))
    )


def predict(tweets: DataFrame, lexicon: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted`` label for each distinct id, using a materialized ``model``."""
    features = _extract_features(tweets, lexicon, "id")
    model_size = model.count()
    if model_size > limits.BROADCAST_ROWS:
        # The salted join scans its input twice; materialize to avoid scoring it twice.
        features = materialize(features)
    return (
        lookup_join(features, model, "feature", "left", model_size)
        .groupBy("id")
        .agg(
            *(
                F.expr(f"coalesce(sum(double({label})), 0) AS {label}")
                for label in LABELS
            )
        )
        .selectExpr("id", f"{_argmax_label_sql()} AS predicted")
    )


def lexicon_agreement(
    tweets: DataFrame, lexicon: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the confusion matrix of human ``label`` against lexicon ``tone``, with Cohen's kappa.

    Each cell has its count of ``posts`` and its ``share`` of the label. A post's tone is the sign of the
    lowest score among its rows. Only labelled posts are scored.
    """
    scored = with_sentiment(
        lookup_join(tweets, labels.select("id", "label"), "id"), lexicon
    )
    signs = (
        scored.groupBy("id", "label")
        .agg(F.expr("int(signum(min(sentiment))) AS sign"))
        .dropna()
    )
    confusion_matrix = np.zeros((len(LABELS), len(LABELS)), np.int64)
    for label, sign, count in signs.groupBy("label", "sign").count().collect():
        confusion_matrix[LABELS.index(label), sign + 1] = count

    row_sums = confusion_matrix.sum(axis=1).tolist()
    col_sums = confusion_matrix.sum(axis=0).tolist()
    total = sum(row_sums)
    expected = sum(a * b for a, b in zip(row_sums, col_sums, strict=True))
    numerator = int(confusion_matrix.trace()) * total - expected
    denominator = total**2 - expected
    kappa = numerator / denominator if denominator else None
    rows = [
        (
            LABELS[label],
            LABELS[tone],
            count,
            count / row_sums[label] if row_sums[label] else None,
            kappa,
        )
        for (label, tone), count in np.ndenumerate(confusion_matrix)
    ]
    schema = "label string, tone string, posts bigint, share double, kappa double"
    return create_small_table(tweets.sparkSession, rows, schema)


def with_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join predictions to their ground-truth labels."""
    joined = predictions.join(labels, "id", "left").fillna({"held_out": False})
    return joined.select("id", "label", "held_out", "predicted")


def held_out_accuracy(labelled: DataFrame) -> DataFrame:
    """Return one row with the held-out post count, accuracy and majority-class baseline."""
    label_counts_sql = ", ".join(f"count_if(label = '{label}')" for label in LABELS)
    return labelled.filter("held_out").selectExpr(
        "count(*) AS posts",
        "try_divide(count_if(predicted = label), count(*)) AS accuracy",
        f"try_divide(greatest({label_counts_sql}), count(*)) AS majority_share",
    )


def _extract_features(
    tweets: DataFrame, lexicon: DataFrame, *passthrough_cols: str
) -> DataFrame:
    features_sql = (
        f"array_union(array('{_PRIOR}', {_SCORE_BAND}), coalesce(words, array()))"
    )
    return with_sentiment(tweets, lexicon, tokens_as="words").selectExpr(
        *passthrough_cols, f"explode({features_sql}) AS feature"
    )


def _argmax_label_sql() -> str:
    """Build SQL for the argmax over the label columns. Ties use ``LABELS`` order."""
    cases = " ".join(f"WHEN {label} THEN '{label}'" for label in LABELS)
    return f"CASE greatest({', '.join(LABELS)}) {cases} END"
