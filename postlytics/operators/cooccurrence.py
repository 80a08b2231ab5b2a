"""Term co-occurrence counts: the large entries of the sparse product ``X'X``.

The cost is quadratic in document length. These optimizations reduce it while keeping results exact:

* Terms in too few documents cannot be part of a frequent pair, so they are pruned first.
* A pair must occur in more than ``threshold`` documents, so up to that many very long documents can be
  excluded from pair generation without missing a frequent pair. Each term's code has a bitmask of the
  excluded documents that contain it, and the number of shared bits is added to each pair's count.
* Other long documents are split into tiles of bounded size, which are distributed across tasks.

Most pairs occur once, so map-side aggregation saves little and is used only for pairs of two common terms.
Other pairs are shuffled by the rarer term, as one list of partners per document, and counted afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.functions.values import collection_literal
from postlytics.operators.joins import lookup_join, salted_join
from postlytics.operators.ranking import with_position
from postlytics.sources.workspace import materialize

# Number of low bits in a term's code reserved for the bitmask of excluded documents.
_LONG_DOCUMENT_BITS = 16

# Documents with fewer parts than this are cheap enough to generate pairs for.
_LONG_DOCUMENT_PARTS = 8

_TILES_PER_TASK = 64
_PAIRS_PER_TASK = 3_000_000


def term_pairs(matrix: DataFrame, threshold: int = 10) -> DataFrame:
    """Return term pairs that co-occur in more than ``threshold`` documents, given ``(id, term)`` entries.

    ``docs`` is the co-occurrence count, and ``lift`` is its ratio to the count expected under independence.
    """
    entries = materialize(matrix.select("id", "term"))
    part_count = F.expr(f"ceil(count(*) / {limits.TERMS_PER_TILE}) AS parts")
    documents = materialize(entries.groupBy("id").agg(part_count))
    long_documents = documents.filter(f"parts >= {_LONG_DOCUMENT_PARTS}").orderBy(
        F.desc("parts"), "id"
    )
    excluded_ids = [
        row.id for row in long_documents.take(min(threshold, _LONG_DOCUMENT_BITS))
    ]
    entries = entries.withColumn(
        "bit",
        F.array_position(
            collection_literal(excluded_ids, "array<bigint>"), F.col("id")
        ),
    )

    per_term = entries.groupBy("term").agg(
        F.expr("count(*) AS own_docs"),
        F.expr("bit_or(if(bit > 0, shiftleft(1L, int(bit) - 1), 0)) AS bits"),
    )
    terms, term_count = with_position(
        per_term.filter(f"own_docs > {threshold}"), ["own_docs", "term"], "code"
    )
    terms = terms.withColumn(
        "code", F.expr(f"shiftleft(code, {_LONG_DOCUMENT_BITS}) | bits")
    )
    encoded = lookup_join(
        entries.filter("bit = 0"), terms.select("term", "code"), "term", size=term_count
    )
    min_common_code = (term_count - limits.COMMON_TERMS) << _LONG_DOCUMENT_BITS
    pair_counts = _count_pairs(
        encoded.select("id", "code"), documents.filter("parts > 1"), min_common_code
    )

    doc_count_sql = (
        f"count + bit_count(code_a & code_b & {(1 << _LONG_DOCUMENT_BITS) - 1}) AS docs"
    )
    pairs = materialize(
        pair_counts.selectExpr("code_a", "code_b", doc_count_sql).filter(
            f"docs > {threshold}"
        )
    )
    for side in ("a", "b"):
        term_lookup = terms.selectExpr(
            f"code AS code_{side}", f"struct(term, own_docs) AS {side}"
        )
        pairs = lookup_join(pairs, term_lookup, f"code_{side}", size=term_count)
    lift_sql = (
        f"docs * {documents.count()}D / (double(a.own_docs) * b.own_docs) AS lift"
    )
    ordered_terms = (
        "least(a.term, b.term) AS term_a",
        "greatest(a.term, b.term) AS term_b",
    )
    return pairs.selectExpr(*ordered_terms, "docs", lift_sql)


def _count_pairs(
    encoded: DataFrame, long_documents: DataFrame, min_common_code: int
) -> DataFrame:
    """Count the documents for each pair with ``code_a < code_b``. Codes increase with document frequency."""
    parts = materialize(
        lookup_join(encoded, long_documents, "id", "left", long_documents.count())
        .fillna({"parts": 1})
        .groupBy("id", "parts", F.expr("pmod(hash(code), parts) AS part"))
        .agg(F.expr("sort_array(collect_list(code)) AS codes"))
    )
    within_parts = parts.selectExpr(
        "codes", "posexplode(codes) AS (pos, code_a)"
    ).selectExpr("code_a", "slice(codes, pos + 2, size(codes)) AS partners")
    multipart = parts.filter("parts > 1")
    tiles = salted_join(
        multipart,
        multipart.selectExpr("id", "part AS other_part", "codes AS others"),
        "id",
    )
    tile_count, pair_count = parts.selectExpr(
        "coalesce(sum(parts - 1), 0)",
        "coalesce(sum(parts * size(codes) * size(codes)) div 2, 0)",
    ).first()
    across_parts = (
        tiles.filter("part != other_part")
        .repartition(tile_count // _TILES_PER_TASK + 1, "id", "part", "other_part")
        .selectExpr("explode(codes) AS code_a", "others")
        .selectExpr("code_a", "filter(others, other -> other > code_a) AS partners")
    )

    def count_partners(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("code_a", "explode(partners) AS code_b")
            .groupBy("code_a", "code_b")
            .count()
        )

    partner_lists = within_parts.union(across_parts)
    is_common = F.col("code_a") >= min_common_code
    num_partitions = max(
        pair_count // _PAIRS_PER_TASK,
        encoded.sparkSession.sparkContext.defaultParallelism,
    )
    rare_term_lists = partner_lists.filter(~is_common).repartition(
        num_partitions, "code_a"
    )
    return count_partners(partner_lists.filter(is_common)).union(
        count_partners(rare_term_lists)
    )
