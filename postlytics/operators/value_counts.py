"""Exact order statistics, such as medians, for groups of any size.

Spark's built-in ``percentile`` and ``mode`` hold all distinct values of a group in one task's memory.
Here, small groups use a single cumulative window. Large groups are aggregated map-side into equal-width
buckets over their own value range, and only buckets containing a requested rank are refined further.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from postlytics import limits
from postlytics.operators.joins import lookup_join
from postlytics.sources.workspace import materialize

# A range with too many values for one window is split into approximately this many buckets.
_RANGE_SPLITS = 2**14

_RANGE_AGGREGATES = (
    "min(value) AS low",
    "max(value) AS high",
    "count(*) AS size",
    "sum(n) AS n",
)


class ValueCounts:
    """Per-group frequency table for a numeric column.

    ``table`` contains the grouping columns ``by``, the ``value`` and its row count ``n``. A value may have
    multiple entries. The table is read more than once, so it should be materialized or cheap to compute.
    ``most_entries`` is a known upper bound on entries per group; it defaults to the table's row count.
    """

    def __init__(
        self, table: DataFrame, by: Sequence[str] = (), most_entries: int | None = None
    ) -> None:
        self.table = table
        self.by = list(by)
        self._most_entries = table.count() if most_entries is None else most_entries

    @classmethod
    def of(cls, rows: DataFrame, column: str, by: Sequence[str] = ()) -> Self:
        """Compute and materialize the value counts of ``column``, including nulls, in a single pass."""
        counts = rows.groupBy(*by, F.col(column).alias("value")).agg(
            F.expr("count(*) AS n")
        )
        return cls(materialize(counts), by)

    def summary(self, ranks: Mapping[str, str], *aggregates: str) -> DataFrame:
        """Return one row per group, with the non-null values at the given ranks in ascending order.

        ``ranks`` maps each output column to a one-based rank, as SQL over the non-null count ``total``.
        ``aggregates`` are additional output columns, as SQL over the columns of ``table``. If none are
        given, groups containing only nulls are omitted.
        """
        conditions = {
            name: f"({rank}) - below BETWEEN 1 AND n" for name, rank in ranks.items()
        }
        value_columns = (
            F.expr(f"if({condition}, value, NULL)").alias(name)
            for name, condition in conditions.items()
        )
        matches = self._find(" OR ".join(conditions.values())).select(
            "group.*", *value_columns
        )
        if aggregates:
            matches = self.table.unionByName(matches, allowMissingColumns=True)
        return matches.groupBy(*self.by).agg(
            *map(F.expr, aggregates), *(F.max(name).alias(name) for name in ranks)
        )

    def _find(self, wanted: str) -> DataFrame:
        """Return values matching a SQL predicate on ``n``, the count ``below`` them and the group ``total``."""
        # A struct key makes group equality null-safe.
        group_key = F.struct(*self.by, F.lit(0).alias("_never_empty")).alias("group")
        entries = self.table.filter("value IS NOT NULL").select(group_key, "value", "n")
        if self._most_entries <= limits.WINDOW_ROWS:
            return _cumulative_counts_by_group(entries).filter(wanted)

        range_aggs = [F.expr(aggregate) for aggregate in _RANGE_AGGREGATES]
        needs_split = f"size > {limits.WINDOW_ROWS} AND low < high"
        large_groups = entries.groupBy("group").agg(*range_aggs).filter(needs_split)
        ranges = materialize(large_groups.selectExpr("*", "0L AS below", "n AS total"))
        small_group_entries = lookup_join(
            entries, ranges.select("group"), "group", "left_anti", ranges.count()
        )
        levels = [ranges]
        while range_count := (large_ranges := ranges.filter(needs_split)).count():
            buckets = _within(entries, large_ranges, range_count).groupBy(
                "group", "offset", "total", F.expr(self._part())
            )
            ranges = materialize(
                _with_count_below(buckets.agg(*range_aggs), "low")
                .filter(wanted)
                .select(*ranges.columns)
            )
            levels.append(ranges)
        leaf_ranges = reduce(DataFrame.union, levels).filter(f"NOT ({needs_split})")
        leaf_counts = _with_count_below(
            _merge_value_counts(
                _within(entries, leaf_ranges, leaf_ranges.count()).drop("low", "high")
            ),
            "value",
        )
        return (
            _cumulative_counts_by_group(small_group_entries)
            .unionByName(leaf_counts)
            .filter(wanted)
        )

    def _part(self) -> str:
        """Return SQL for a bucket index that is non-decreasing in ``value`` and separates ``low`` from ``high``."""
        if isinstance(self.table.schema["value"].dataType, IntegralType):
            return f"value div (high div {_RANGE_SPLITS} - low div {_RANGE_SPLITS} + 1)"
        # Halving avoids overflow. An infinite or NaN bound gets its own bucket, leaving a finite range.
        fraction = "coalesce(nanvl(try_divide(value / 2D - low / 2D, high / 2D - low / 2D), 0D), 0D)"
        return f"CASE value WHEN low THEN -1 WHEN high THEN {_RANGE_SPLITS + 1} ELSE floor({fraction} * {_RANGE_SPLITS}) END"


def _within(entries: DataFrame, ranges: DataFrame, count: int) -> DataFrame:
    """Return entries within the ``count`` ranges, with the group's row count before each range as ``offset``."""
    bounds = ranges.selectExpr("group", "low", "high", "below AS offset", "total")
    return lookup_join(entries, bounds, "group", size=count).filter(
        "value BETWEEN low AND high"
    )


def _merge_value_counts(entries: DataFrame) -> DataFrame:
    """Sum counts into one entry per value, since a single-value range can have arbitrarily many entries."""
    return entries.groupBy(*entries.drop("n").columns).agg(F.expr("sum(n) AS n"))


def _cumulative_counts_by_group(entries: DataFrame) -> DataFrame:
    counts = _merge_value_counts(entries).selectExpr(
        "*", "0L AS offset", "sum(n) OVER (PARTITION BY `group`) AS total"
    )
    return _with_count_below(counts, "value")


def _with_count_below(counts: DataFrame, order_by: str) -> DataFrame:
    cumulative_window = (
        Window.partitionBy("group", "offset")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumn(
        "below", F.col("offset") + F.sum("n").over(cumulative_window) - F.col("n")
    )
