"""Joins that handle skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is
not the case when one side is aggregated on the join key. These joins salt hot keys explicitly.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.sources.workspace import (
    cache_eagerly,
    materialize,
    materialize_with_bytes,
)

# Above this many keys per word, false positives let most rows through the Bloom filter.
_MAX_KEYS_PER_BLOOM_WORD = 40


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a lookup table with few rows per key: a broadcast join if it is small, otherwise a salted join.

    ``size`` is a known upper bound on the row count of a narrow ``lookup``. If omitted, the table is
    materialized and both its row count and its size in bytes are checked.
    """
    lookup, size, is_small = _prepare_lookup(lookup, size)
    return (
        rows.join(F.broadcast(lookup), key, how)
        if is_small
        else salted_join(rows, lookup, key, how)
    )


def sparse_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup_join` optimized for wide rows with a low match rate.

    The join key must have the same type on both sides. If the lookup is too large to broadcast, a Bloom
    filter on its keys prefilters ``rows`` so that only possible matches are shuffled. The filter's size is
    capped, so it is skipped when it would be saturated.
    """
    lookup, size, is_small = _prepare_lookup(lookup)
    if is_small:
        return rows.join(F.broadcast(lookup), key, how)
    if size > _MAX_KEYS_PER_BLOOM_WORD * limits.BLOOM_FILTER_WORDS:
        return salted_join(rows, lookup, key, how)
    key_hash = f"xxhash64(`{key}`)"
    word_count = min(size // 4 + 1, limits.BLOOM_FILTER_WORDS)
    word_index = F.expr(f"pmod({key_hash}, {word_count}) AS _word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom = materialize(
        lookup.groupBy(word_index).agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    probed = rows.select("*", word_index).join(F.broadcast(bloom), "_word", "left")
    may_match = F.expr(f"({mask}) & ~coalesce(_bits, 0) = 0")
    candidates, unmatched = (
        probed.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
    joined = salted_join(candidates, lookup, key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _prepare_lookup(
    lookup: DataFrame, size: int | None = None
) -> tuple[DataFrame, int, bool]:
    """Return the lookup (materialized if ``size`` is unknown), its row count and if it can be broadcast."""
    size_bytes = 0
    if size is None:
        lookup, size_bytes = materialize_with_bytes(lookup)
        size = lookup.count()
    return (
        lookup,
        size,
        size <= limits.BROADCAST_ROWS and size_bytes <= limits.BROADCAST_BYTES,
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to spread them across tasks.

    ``rows`` is scanned a second time to detect hot keys, unless ``counts`` provides each key's ``count``.
    Spark can still auto-broadcast a small side, unless ``may_broadcast`` is false.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join copies lookup rows, so it cannot be a {how} join."
        )
    hot_keys = (
        find_hot_keys(rows, key) if counts is None else _slices_by_bucket(counts, key)
    )
    replicated = replicate_for_salts(lookup, hot_keys, key)
    if not may_broadcast:
        replicated = replicated.hint("merge")
    return (
        with_salt(rows, hot_keys, key)
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a fragment-and-replicate inner join that handles skew on either or both sides.

    Each side is salted independently and replicated across the other side's salts, forming a grid per key.
    Every pair of slices is joined in exactly one cell, and no cell holds an entire side of a hot key.
    Other keys use a single cell. Both sides are scanned twice.
    """
    left_hot_keys = find_hot_keys(left, key)
    right_hot_keys = find_hot_keys(right, key)
    salted_left = with_salt(left, left_hot_keys, key).withColumnRenamed(
        "_salt", "_line"
    )
    salted_right = with_salt(right, right_hot_keys, key).withColumnRenamed(
        "_salt", "_column"
    )
    left = replicate_for_salts(salted_left, right_hot_keys, key).withColumnRenamed(
        "_salt", "_column"
    )
    right = replicate_for_salts(salted_right, left_hot_keys, key).withColumnRenamed(
        "_salt", "_line"
    )
    return left.join(right, [key, "_line", "_column"]).drop("_line", "_column")


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Find keys too large for one task and return their salt count (``_slices``) per hash ``_bucket``.

    Bucketing bounds the result size regardless of the number of hot keys. Keys in a bucket share its count.
    """
    return _slices_by_bucket(rows.groupBy(key).count(), key)


def _slices_by_bucket(counts: DataFrame, key: str) -> DataFrame:
    return (
        counts.filter(f"count > {limits.ROWS_PER_KEY_SLICE}")
        .groupBy(_bucket(key).alias("_bucket"))
        .agg(F.expr(f"ceil(max(count) / {limits.ROWS_PER_KEY_SLICE}) AS _slices"))
    )


def with_salt(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add a ``_salt`` column that assigns each row to one slice of its key.

    The salt is derived from the input partition id. This spreads even exact duplicates and, unlike a random
    salt, is stable across task retries. Null keys never match, so they can take any salt.
    """
    slice_count_sql = f"if(`{key}` IS NULL, {2**31}, coalesce(_slices, 1))"
    salt = F.expr(f"spark_partition_id() % {slice_count_sql}")
    return (
        _with_slice_counts(rows, hot_keys, key)
        .withColumn("_salt", salt)
        .drop("_slices")
    )


def replicate_for_salts(lookup: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Replicate each row once per salt value of its key, for joining to the output of :func:`with_salt`."""
    salts = F.expr("explode(sequence(0L, coalesce(_slices, 1) - 1))")
    return (
        _with_slice_counts(lookup, hot_keys, key)
        .withColumn("_salt", salts)
        .drop("_slices")
    )


def _with_slice_counts(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    return (
        rows.withColumn("_bucket", _bucket(key))
        .join(F.broadcast(hot_keys), "_bucket", "left")
        .drop("_bucket")
    )


def _bucket(key: str) -> Column:
    # Cast to string so that equal int and bigint keys hash to the same bucket.
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(limits.HOT_KEY_BUCKETS))


def with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the row count of each non-null ``key`` as column ``name``, without using a window function.

    ``rows`` is scanned more than once, so it should be materialized or cheap to compute.
    """
    duplicate_counts = (
        rows.groupBy(key).agg(F.count("*").alias(name)).filter(F.col(name) > 1)
    )
    return lookup_join(rows, duplicate_counts, key, "left").withColumn(
        name, F.coalesce(name, F.lit(1))
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, size: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins ``rows`` to a lookup of at most ``size`` rows.

    ``rows`` is shuffled at most once, however often an iterative job calls the function.
    """
    if size <= limits.BROADCAST_ROWS:
        yield lambda lookup: rows.join(F.broadcast(lookup), key)
        return
    hot_keys = materialize(find_hot_keys(rows, key))
    salted = with_salt(rows, hot_keys, key)
    cached = cache_eagerly(
        salted.repartition(key, "_salt").sortWithinPartitions(key, "_salt")
    )

    def join(lookup: DataFrame) -> DataFrame:
        return cached.join(
            replicate_for_salts(lookup, hot_keys, key).hint("merge"), [key, "_salt"]
        ).drop("_salt")

    try:
        yield join
    finally:
        cached.unpersist()
