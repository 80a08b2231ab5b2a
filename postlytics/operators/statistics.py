"""Exact descriptive statistics and histograms for tables of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from postlytics.operators.joins import lookup_join
from postlytics.operators.ranking import tile_end_sql
from postlytics.operators.value_counts import ValueCounts
from postlytics.sources.workspace import materialize

STATS = ("count", "mean", "median", "mode", "min", "max")

# SQL for the one-based ascending ranks of the upper median and the last value of each non-empty quartile.
MEDIAN = {"median": "total div 2 + 1"}
QUARTILE_ENDS = {
    f"q{k}": f"if(total >= {k}, {tile_end_sql(k)}, NULL)" for k in (1, 2, 3, 4)
}


def counts_above(
    rows: DataFrame, keys: Sequence[str], threshold: int = 10, count_column: str = "cnt"
) -> DataFrame:
    """Return the keys that occur in more than ``threshold`` rows, with the row count in ``count_column``."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias(count_column))
        .filter(F.col(count_column) > threshold)
    )


def union_distinct(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name and deduplicate the rows."""
    return reduce(DataFrame.unionByName, tables).distinct()


def summarize(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    rank_exprs: Mapping[str, str] = MEDIAN,
) -> DataFrame:
    """Compute the ``row_count`` and exact statistics of an integer column per group.

    Nulls are excluded from ``count``, ``mean`` (truncated toward zero), ``mode`` (the smallest on ties),
    ``min``, ``max`` and the order statistics defined by ``rank_exprs``.
    """
    return _summarize_value_counts(ValueCounts.of(rows, column, by), rank_exprs)


def _summarize_value_counts(
    counts: ValueCounts, rank_exprs: Mapping[str, str]
) -> DataFrame:
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return counts.summary(
        rank_exprs,
        "sum(n) AS row_count",
        f"coalesce(sum(n) {non_null_filter}, 0) AS count",
        f"sum(CAST(value AS decimal(19, 0)) * n) div (sum(n) {non_null_filter}) AS mean",
        f"min_by(value, struct(-n, value)) {non_null_filter} AS mode",
        "min(value) AS min",
        "max(value) AS max",
    )


def unpivot_stats(
    summary: DataFrame, by: Sequence[str], stats: Sequence[str] = STATS
) -> DataFrame:
    """Unpivot the output of :func:`summarize` into rows of an uppercase ``stat`` name and its ``value``."""
    return summary.unpivot(
        list(by), [F.col(s).alias(s.upper()) for s in stats], "stat", "value"
    )


def descriptive_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute six statistics per integer column in one scan, as ``measure``, ``stat`` and ``value`` rows."""
    return unpivot_stats(
        summarize(_unpivot_with_null_rows(rows, columns), "value", ["measure"]),
        ["measure"],
    )


def column_report(
    rows: DataFrame, columns: Sequence[str], threshold: int = 10
) -> DataFrame:
    """Report the :func:`descriptive_stats`, quartile bounds and frequent values of integer columns.

    Each value that occurs more than ``threshold`` times produces a ``FREQUENT`` row with its count in ``cnt``.
    """
    counts = ValueCounts.of(
        _unpivot_with_null_rows(rows, columns), "value", ["measure"]
    )
    stats = unpivot_stats(
        _summarize_value_counts(counts, MEDIAN | QUARTILE_ENDS),
        ["measure"],
        [*STATS, *QUARTILE_ENDS],
    )
    frequent_values = counts.table.filter(F.col("n") > threshold).selectExpr(
        "measure", "'FREQUENT' AS stat", "value", "n AS cnt"
    )
    return stats.unionByName(frequent_values, allowMissingColumns=True).filter(
        "value IS NOT NULL"
    )


def quartile_bounds(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the maximum value in each non-empty quartile of each column (``measure``)."""
    counts = ValueCounts.of(_unpivot_measures(rows, columns), "value", ["measure"])
    return (
        counts.summary(QUARTILE_ENDS)
        .select(
            "measure", F.posexplode(F.array(*QUARTILE_ENDS)).alias("pos", "last_val")
        )
        .filter("last_val IS NOT NULL")
        .selectExpr(
            "measure", "pos + 1 AS tile", "(pos + 1) * 0.25D AS pct", "last_val"
        )
    )


def describe(rows: DataFrame) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and interpolated quartiles of each numeric column.

    Unlike ``DataFrame.summary``, the quartiles are exact. ``rows`` is scanned several times, but for a
    large table only the values near a quartile are shuffled.
    """
    columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    moments = rows.selectExpr(f"inline(array({', '.join(map(_moments_sql, columns))}))")
    rank_exprs, quartile_exprs = {}, []
    for percent in (25, 50, 75):
        lower = f"below_{percent}"
        upper = f"above_{percent}"
        rank_exprs[lower] = f"(total - 1) * {percent} div 100 + 1"
        rank_exprs[upper] = f"least(total, (total - 1) * {percent} div 100 + 2)"
        fraction_sql = f"(cnt - 1) * {percent} % 100 / 100D"
        quartile_exprs.append(
            f"{lower} + ({fraction_sql}) * (double({upper}) - {lower}) AS p{percent}"
        )
    entries = _unpivot_measures(rows, columns).withColumn("n", F.lit(1))
    order_stats = ValueCounts(entries, ["measure"], most_entries=rows.count()).summary(
        rank_exprs
    )
    return moments.join(order_stats, "measure", "left").selectExpr(
        "measure AS column_name",
        "cnt",
        "mean",
        "std",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return the data type and non-null count of every top-level column."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("dtype"),
            F.expr(f"count(`{field.name}`) AS non_null"),
        )
        for field in rows.schema
    ]
    totals = rows.agg(
        F.array(*profiles).alias("columns"), F.expr("count(*) AS row_count")
    )
    return totals.selectExpr("inline(columns)", "row_count")


def compare_column_profiles(
    rows: DataFrame, transformations: Mapping[str, Column]
) -> DataFrame:
    """Compare the :func:`column_profile` before (``raw_*``) and after replacing or adding columns."""
    raw_dtypes = dict(rows.dtypes)
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("dtype"),
            F.count(transformations.get(name, f"`{name}`")).alias("non_null"),
            F.lit(raw_dtypes.get(name)).cast("string").alias("raw_dtype"),
            (
                F.count(f"`{name}`")
                if name in raw_dtypes
                else F.lit(None).cast("bigint")
            ).alias("raw_non_null"),
        )
        for name, dtype in rows.withColumns(dict(transformations)).dtypes
    ]
    totals = rows.agg(
        F.array(*profiles).alias("columns"), F.expr("count(*) AS row_count")
    )
    return totals.selectExpr("inline(columns)", "row_count")


def histogram(
    rows: DataFrame,
    column: str,
    bins: int = 10,
    by: str | None = None,
    weight: str = "1",
) -> DataFrame:
    """Count a column's non-null values in equal-width bins between its min and max, per ``by`` group.

    As in NumPy, bins are half-open except the last, empty bins are included, and a constant column's
    range is extended by 0.5 on each side. ``rows`` is scanned twice, and only counts are shuffled.
    Each row is weighted by the SQL expression ``weight``.
    """
    keys = [by] if by else []
    values = rows.filter(F.col(column).isNotNull()).selectExpr(
        *keys, f"double(`{column}`) AS _value", f"bigint({weight}) AS _weight"
    )
    edges = materialize(_bin_edges(values, keys, bins))
    num_groups = edges.count() if by else None

    def with_edges(table: DataFrame) -> DataFrame:
        if by:
            return lookup_join(table, edges, by, size=num_groups)
        return table.withColumn("edges", edges.scalar())

    # Compare against the edges instead of dividing by the bin width, so boundary values are binned exactly.
    bin_index_sql = " + ".join(
        ["0", *(f"int(_value >= edges[{k}])" for k in range(1, bins))]
    )
    bin_counts = (
        with_edges(values)
        .selectExpr(*keys, f"{bin_index_sql} AS bin", "_weight")
        .groupBy(*keys, "bin")
        .agg(F.expr("sum(_weight) AS cnt"))
        .groupBy(*keys)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, cnt))) AS counts"))
        .filter("size(counts) > 0")
    )
    output_exprs = (
        "edges[bin] AS lo",
        "edges[bin + 1] AS hi",
        "coalesce(counts[bin], 0) AS cnt",
    )
    return (
        with_edges(bin_counts)
        .withColumn("bin", F.expr(f"explode(sequence(0, {bins - 1}))"))
        .selectExpr(*keys, "bin", *output_exprs)
        .orderBy(*keys, "bin")
    )


def _bin_edges(values: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    margin_sql = "if(min(_value) = max(_value), 0.5D, 0D)"
    lower_edges_sql = ", ".join(
        f"low + {k} * ((high - low) / {bins})" for k in range(bins)
    )
    return (
        values.groupBy(*keys)
        .agg(
            F.expr(f"min(_value) - {margin_sql} AS low"),
            F.expr(f"max(_value) + {margin_sql} AS high"),
        )
        .selectExpr(*keys, f"array({lower_edges_sql}, high) AS edges")
    )


def _unpivot_measures(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.unpivot([], list(columns), "measure", "value")


def _unpivot_with_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Append an all-null row so every measure is reported even for empty input. The statistics ignore it.
    null_row = rows.sparkSession.range(1, numPartitions=1).select()
    return _unpivot_measures(
        rows.select(*columns).unionByName(null_row, allowMissingColumns=True), columns
    )


def _moments_sql(column: str) -> str:
    value = f"double(`{column}`)"
    return f"""struct(
        '{column}' AS measure, count({value}) AS cnt, avg({value}) AS mean,
        stddev_samp({value}) AS std, min({value}) AS min_value, max({value}) AS max_value
    )"""
