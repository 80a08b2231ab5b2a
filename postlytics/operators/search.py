"""Full-text search over a persisted inverted index of posts, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import display_text
from postlytics.operators.joins import lookup_join
from postlytics.operators.terms import term_bags, term_occurrences
from postlytics.operators.tweets import as_posts
from postlytics.sources.locations import Location
from postlytics.sources.stored import StoredTable
from postlytics.sources.tables import create_small_table
from postlytics.sources.workspace import materialize


def postings(tweets: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each ``term``'s frequency ``cnt`` per document, with its ``id``, ``user_id`` and ``length``.

    A document combines the distinct display texts of one id and is assigned their smallest ``user_id``.
    Counting terms requires a shuffle only for documents with multiple texts.
    """
    texts = tweets.groupBy("id", display_text().alias("just_text")).agg(
        F.min("user_id").alias("user_id")
    )
    sorted_terms = F.expr(
        "sort_array(array_remove(split(coalesce(terms, ''), ' '), ''))"
    )
    bags = materialize(
        term_bags(as_posts(texts), stopwords, ["user_id"]).withColumn(
            "terms", sorted_terms
        )
    )
    document_stats = bags.groupBy("id").agg(
        F.expr("count(*) AS texts"),
        F.expr("min(user_id) AS author"),
        F.expr("sum(size(terms)) AS length"),
    )
    bags_with_stats = lookup_join(
        bags.filter("size(terms) > 0"), document_stats.filter("texts > 1"), "id", "left"
    )
    multi_text_postings = (
        _term_frequencies(
            bags_with_stats.filter("texts > 1").selectExpr(
                "id", "author AS user_id", "length", "terms"
            )
        )
        .groupBy("id", "term", "user_id", "length")
        .agg(F.expr("sum(cnt) AS cnt"))
    )
    single_text_bags = bags_with_stats.filter("texts IS NULL").withColumn(
        "length", F.size("terms").cast("bigint")
    )
    return _term_frequencies(single_text_bags).unionByName(multi_text_postings)


def _term_frequencies(bags: DataFrame) -> DataFrame:
    """Compute term frequencies without a shuffle by run-length encoding each row's sorted ``terms``."""
    run_starts_sql = "filter(sequence(0, size(terms) - 1), i -> i = 0 OR terms[i] != terms[i - 1]) AS starts"
    runs = bags.selectExpr("*", run_starts_sql).selectExpr(
        "*", "posexplode_outer(starts) AS (run, start)"
    )
    run_length_sql = (
        "bigint(coalesce(get(starts, run + 1), size(terms)) - start) AS cnt"
    )
    return runs.selectExpr(
        "id", "terms[start] AS term", run_length_sql, "user_id", "length"
    )


@dataclass(frozen=True)
class SearchIndex:
    """Persisted :func:`postings`, with the total counts of ``documents`` and term ``occurrences``.

    Postings are sorted by term and id, so a query can skip the row groups of unrelated terms while a
    high-frequency term is still distributed across many files.
    """

    postings: DataFrame
    documents: int
    occurrences: int

    @classmethod
    def open_or_build(
        cls, folder: Location, label: str, tweets: DataFrame, stopwords: DataFrame
    ) -> Self:
        """Load the index from ``folder``, building it from ``tweets`` only if none exists for ``label``."""
        stored_postings = StoredTable(folder / "postings").read_or_build(
            label, lambda: postings(tweets, stopwords).orderBy("term", "id")
        )
        # A document's term frequencies sum to its length, so documents can be counted without shuffling ids.
        counts_by_length = stored_postings.groupBy("length").agg(
            F.expr("sum(cnt) AS cnt")
        )
        totals = StoredTable(folder / "totals").read_or_build(
            label,
            lambda: counts_by_length.selectExpr(
                "coalesce(sum(cnt div length), 0) AS documents",
                "coalesce(sum(cnt), 0) AS occurrences",
            ),
        )
        return cls(stored_postings, *totals.first())

    def search(
        self,
        queries: Sequence[str],
        stopwords: DataFrame,
        k1: float = 1.2,
        b: float = 0.75,
    ) -> DataFrame:
        """Return the documents matching any term of each distinct query (``search``), by descending ``score``.

        Queries are tokenized like posts, and ``matched`` is the number of distinct matching terms.
        The BM25 parameters ``k1`` and ``b`` control term frequency saturation and length normalization.
        """
        spark = self.postings.sparkSession
        query_texts = create_small_table(
            spark,
            [(query, query) for query in queries],
            "search string, just_text string",
        )
        query_term_rows = (
            term_occurrences(as_posts(query_texts), stopwords, ["search"])
            .distinct()
            .collect()
        )
        hits = self.postings.filter(
            F.col("term").isin({row.term for row in query_term_rows})
        )

        idf = F.expr(
            f"ln(1 + ({self.documents}L - count(*) + 0.5D) / (count(*) + 0.5D)) AS rarity"
        )
        query_terms = create_small_table(
            spark, query_term_rows, "search string, term string"
        )
        terms_with_idf = hits.groupBy("term").agg(idf).join(query_terms, "term")
        relative_length = F.col("length") * (self.documents / max(self.occurrences, 1))
        length_norm = k1 * (1 - b + b * relative_length)
        term_score = (
            F.col("rarity") * (k1 + 1) * F.col("cnt") / (F.col("cnt") + length_norm)
        )
        # Sum in sorted order so that identical documents get identical floating-point scores.
        score = F.aggregate(
            F.sort_array(F.collect_list(term_score)), F.lit(0.0), lambda acc, x: acc + x
        )
        return (
            hits.join(F.broadcast(terms_with_idf), "term")
            .groupBy("search", "id", "user_id")
            .agg(F.expr("int(count(*)) AS matched"), score.alias("score"))
            .orderBy("search", F.desc("score"), "id")
        )
