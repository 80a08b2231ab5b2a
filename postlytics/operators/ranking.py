"""Exact ranks, row numbers and ntiles that never move a table or a large group into a single task.

An unpartitioned window would do that. Instead, each partition of a distributed sort numbers its rows
locally and adds an offset computed from per-partition totals collected on the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.values import collection_literal
from postlytics.operators.joins import lookup_join
from postlytics.sources.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def sort_with_salted_ties(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally, salting ties with the partition id so that a skewed key can span several partitions."""
    return rows.orderBy(*order, F.spark_partition_id())


def with_global_rank(
    rows: DataFrame, column: str, *, descending: bool = False
) -> DataFrame:
    """Sort all rows by a column and add their ``rank``. Ties share a rank, and null is the lowest value.

    Ranks are computed on the distinct values and joined back, so the full rows are shuffled only
    by the final sort. ``rows`` is scanned more than once.
    """
    counts = rows.groupBy(column).agg(F.expr("count(*) AS _ties"))
    sorted_counts = sort_with_salted_ties(
        counts, F.desc(column) if descending else column
    )
    values, num_values = _materialize_with_offsets(sorted_counts, "_ties")
    preceding_window = (
        Window.partitionBy("_offset")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (
        F.col("_offset")
        + F.coalesce(F.sum("_ties").over(preceding_window), F.lit(0))
        + 1
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(column).alias("_value")
    ranks = values.select(join_key, rank.alias("rank"))
    ranked = lookup_join(rows.select("*", join_key), ranks, "_value", size=num_values)
    return sort_with_salted_ties(ranked.drop("_value"), "rank")


def with_position(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in the given order. Return the result and its row count."""
    return with_row_number(sort_with_salted_ties(rows, *order), name)


def with_row_number(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Number rows like :func:`with_position`, but in their existing order, without a shuffle.

    The result is materialized, so row numbers are stable across scans.
    """
    materialized, row_count = _materialize_with_offsets(rows)
    return (
        materialized.withColumn(name, F.expr("_offset + _place")).drop(
            "_offset", "_place"
        ),
        row_count,
    )


def tile_end_sql(tile: int, tiles: int = 4, total: int | str = "total") -> str:
    """Return SQL for the one-based position of a tile's last row. Larger tiles come first."""
    return f"{tile} * ({total} div {tiles}) + least({tile}, {total} % {tiles})"


def with_tiles(rows: DataFrame, order: Sequence[str], tiles: int = 4) -> DataFrame:
    """Add ``tile``, equivalent to ``ntile(tiles) OVER (ORDER BY order)`` but computed in parallel."""
    numbered, row_count = with_position(rows, order, "_position")
    cases = (
        f"WHEN _position < {tile_end_sql(k, tiles, row_count)} THEN {k}"
        for k in range(1, tiles + 1)
    )
    return numbered.withColumn("tile", F.expr(f"CASE {' '.join(cases)} END")).drop(
        "_position"
    )


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based row number in column ``name``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so a skewed group
    shuffles at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).filter(f"{name} <= {n}")


def top_n_by_count(rows: DataFrame, count: str, label: str, n: int) -> DataFrame:
    """Return the top ``n`` labels by count with a one-based ``rank``, breaking ties by label."""
    sorted_array_sql = f"sort_array(collect_list(struct(-{count}, {label}, {count})))"
    return (
        rows.orderBy(F.desc(count), label)
        .limit(n)
        .selectExpr(f"posexplode({sorted_array_sql})")
        .selectExpr("pos + 1 AS rank", f"col.{label}", f"col.{count}")
    )


def _materialize_with_offsets(
    rows: DataFrame, weight: str = "1"
) -> tuple[DataFrame, int]:
    """Materialize the rows with partition offsets. Return the result and its row count.

    ``_place`` is the row's index within its partition, and ``_offset`` the total weight of prior partitions.
    """
    materialized = materialize(
        rows.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(shiftright(_place, {_ROW_BITS}))")
    partition_totals = (
        materialized.groupBy(partition_id)
        .agg(F.expr(f"sum({weight})"), F.expr("count(*)"))
        .collect()
    )
    weights = {index: total for index, total, _ in partition_totals}
    offsets = [
        0,
        *accumulate(weights.get(index, 0) for index in range(max(weights, default=0))),
    ]
    position_columns = {
        "_offset": F.get(collection_literal(offsets, "array<bigint>"), partition_id),
        "_place": F.expr(f"_place % {1 << _ROW_BITS}"),
    }
    return materialized.withColumns(position_columns), sum(
        row_count for *_, row_count in partition_totals
    )
