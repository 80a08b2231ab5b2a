"""Match word arrays against a lookup table, preserving rows and word order.

Small tables are inlined into the query plan to avoid a shuffle. Larger tables are joined to the
distinct texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.functions.values import collection_literal, sql_string
from postlytics.operators.joins import salted_join
from postlytics.sources.workspace import materialize


def with_word_lookups(
    df: DataFrame, words_column: str, lookup: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, an array parallel to ``words_column`` with each word's entry or null.

    ``lookup`` has a unique ``word`` column and an ``entry`` column.
    """
    lookup_rows = _collect_if_small(
        lookup.selectExpr("word", "entry", "hash(word) AS code")
    )
    if lookup_rows is None:
        entries = F.transform(
            words_column, lambda word: F.try_element_at("_known", word)
        )
        return _with_lookup_map(df, words_column, lookup).select(
            *df.columns, entries.alias(output_column)
        )
    # Spark map lookups are linear scans, so hash the words into buckets of about one entry each.
    buckets = [{} for _ in range(len(lookup_rows) + 1)]
    for row in lookup_rows:
        buckets[row["code"] % len(buckets)][row["word"]] = row["entry"]
    bucket_maps = collection_literal(
        buckets, f"array<map<string, {lookup.schema['entry'].dataType.simpleString()}>>"
    )

    def get_entry(word: Column) -> Column:
        return F.try_element_at(bucket_maps[F.pmod(F.hash(word), len(buckets))], word)

    return df.withColumn(output_column, F.transform(words_column, get_entry))


def remove_listed_words(
    df: DataFrame, words_column: str, lookup: DataFrame
) -> DataFrame:
    """Remove empty strings and every ``word`` in ``lookup`` from the ``words_column`` array."""
    lookup_rows = _collect_if_small(lookup.select("word"))
    if lookup_rows is None:
        filtered_words = F.expr(
            f"filter({words_column}, word -> word != '' AND try_element_at(_known, word) IS NULL)"
        )
        joined = _with_lookup_map(
            df, words_column, lookup.withColumn("entry", F.lit(True))
        )
        return joined.withColumn(words_column, filtered_words).select(*df.columns)
    literals = ", ".join(["''", *(sql_string(row["word"]) for row in lookup_rows)])
    return df.withColumn(
        words_column,
        F.expr(f"filter({words_column}, word -> word NOT IN ({literals}))"),
    )


def _collect_if_small(df: DataFrame) -> list[dict] | None:
    arrow_table = df.limit(limits.INLINE_WORDS + 1).toArrow()
    return arrow_table.to_pylist() if len(arrow_table) <= limits.INLINE_WORDS else None


def _with_lookup_map(df: DataFrame, words_column: str, lookup: DataFrame) -> DataFrame:
    """Add ``_known``, a map of the lookup entries that match the row's words."""
    keyed = df.withColumn("_text", F.unhex(F.sha2(F.to_json(words_column), 256)))
    occurrences = materialize(
        keyed.select("_text", F.explode_outer(words_column).alias("word")).distinct()
    )
    lookup_maps = (
        salted_join(occurrences, lookup, "word")
        .groupBy("_text")
        .agg(F.expr("map_from_entries(collect_list(struct(word, entry))) AS _known"))
    )
    return salted_join(keyed, lookup_maps, "_text", "left")
