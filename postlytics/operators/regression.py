"""Least-squares regression with one fixed effect per group, computed in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions import dates, handles
from postlytics.functions.values import ZERO_TOLERANCE
from postlytics.sources.tables import create_small_table

# The pseudoinverse treats singular values below this fraction of the largest as zero.
_RANK_TOLERANCE = 1e-13


def fit_fixed_effects(
    rows: DataFrame, outcome: str, features: Sequence[str], group: str
) -> tuple[np.ndarray, int]:
    """Fit least squares on values demeaned within each ``group``. Return the coefficients and row count.

    Rank-deficient fits use the minimum-norm solution. Cross products are aggregated map-side, so skewed
    groups add no cost, and only the scatter matrix is collected to the driver.
    """
    columns = [*features, outcome]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    values = rows.select(
        group,
        *(F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(columns)),
    )
    sum_exprs = [
        *(f"sum(x{i}) AS s{i}" for i in range(len(columns))),
        *(f"sum(x{i} * x{j}) AS p{i}_{j}" for i, j in pairs),
    ]
    row_count, *centred_products = (
        values.groupBy(group)
        .agg(F.expr("count(*) AS n"), *map(F.expr, sum_exprs))
        .selectExpr(
            "coalesce(sum(n), 0)",
            *(f"coalesce(sum((n * p{i}_{j} - s{i} * s{j}) / n), 0)" for i, j in pairs),
        )
        .first()
    )
    scatter = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, centred_products, strict=True):
        scatter[i, j] = scatter[j, i] = value
    return (
        np.linalg.pinv(scatter[:-1, :-1], _RANK_TOLERANCE, hermitian=True)
        @ scatter[:-1, -1],
        row_count,
    )


def engagement_drivers(scored: DataFrame) -> DataFrame:
    """Regress ``ln(1 + retweet_count)`` of original posts, returning one ``coefficient`` per ``feature``."""
    text = F.col("text")
    features = {
        "negative": F.col("sentiment") < 0,
        "positive": F.col("sentiment") > 0,
        "reply": handles.is_reply(text),
        "public": handles.is_public_address(text),
        **{
            name: F.expr(f"coalesce(size(entities.{name}) > 0, false)")
            for name in ("hashtags", "media", "urls", "user_mentions")
        },
        # The offset does not affect the coefficients and keeps the sums of squares small enough to be exact.
        "year": dates.utc_year(F.col("created_at")) - 2000,
    }
    originals = scored.filter(
        F.col("sentiment").isNotNull()
        & (F.col("retweet_count") >= 0)
        & ~handles.is_retweet(text)
    )
    training_rows = originals.withColumns(
        features | {"reposts": F.log1p("retweet_count")}
    )
    coefficients, row_count = fit_fixed_effects(
        training_rows, "reposts", list(features), "user_id"
    )
    coefficients[np.abs(coefficients) < ZERO_TOLERANCE] = 0
    report = [
        (name, coefficient, row_count)
        for name, coefficient in zip(features, coefficients, strict=True)
        if row_count
    ]
    return create_small_table(
        scored.sparkSession,
        report,
        "feature string, coefficient double, tweet_count bigint",
    )
