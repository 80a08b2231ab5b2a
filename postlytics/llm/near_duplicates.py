"""Group near-duplicate documents with bottom-k MinHash sketches.

Each document's shingles are hashed with a single function, and its sketch keeps the k smallest hashes. An
inverted index on those hashes finds overlapping sketches. The k smallest values in the union of two sketches
estimate their Jaccard similarity, and pairs that may reach the threshold are verified on the full sets.

Three optimizations avoid generating all pairs for frequent shingles and large groups:

- Identical shingle sets are deduplicated first.
- Prefix filtering: similar sketches share most values, so a document is indexed only by its rarest ones.
- Documents in a long posting list form a cluster (``crowd``) and are compared only with its leader, the most
  central document. Outliers (``stray``) that do not match the leader and are not pruned by an exact bound are
  compared with the rest of their cluster in bounded-size tiles, which return a spanning forest instead of pairs.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.expressions import (
    document_key,
    let,
    pack_rows,
    deduplicate_documents,
)
from postlytics.llm.shingles import ShingleConfig
from postlytics.operators.graph import connected_components, forest_roots
from postlytics.operators.joins import lookup_join, salted_join, sparse_lookup_join
from postlytics.sources.workspace import (
    limit_arrow_batch_size,
    leaves_only_its_result,
    materialize,
)

# Probability that the sketches miss a pair exactly at the threshold. It drops quickly at higher similarity.
FALSE_NEGATIVE_RATE = 1e-6

# Posting lists with more documents than this use leader clustering.
LONG_POSTING_LIST_SIZE = 16

# Shingles per side of a tile. Each document counts as at least 256, which also bounds the document count.
TILE_SHINGLES = 300_000

_PARITY_WORDS = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard
    similarity of their full shingle sets is at least ``threshold``; shingles are compared by 64-bit hash.
    ``component_id`` is the smallest id in the connected component, and that document is the one kept.

    Text with fewer than ``shingle_words`` words forms a single shingle. Rows with null text, no words or a
    null id are never linked and always kept. There is one output row per input row, and rows with the same
    id belong to the same component. Other columns are ignored.
    """
    return _compute_duplicate_groups(docs, shingle_words, threshold, sketch_size).drop(
        "document"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 128,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, unmodified and deduplicated by id and text.

    Line deduplication reduces a near duplicate to just the lines that differ. If ``docs`` has already been
    line-deduplicated, pass the original corpus as ``uncut``. Rows whose original texts were in the same
    group are then also grouped together, and the smallest id present in ``docs`` is kept.
    """
    settings = shingle_words, threshold, sketch_size
    known = (
        None
        if uncut is None
        else _link_by_original_text(
            docs, uncut, _compute_duplicate_groups(uncut, *settings)
        )
    )
    groups = _compute_duplicate_groups(docs, *settings, known)
    duplicate_ids = groups.filter("NOT kept").select("doc_id").distinct()
    retained_docs = sparse_lookup_join(
        pack_rows(docs, F.expr("bigint(doc_id) AS doc_id")),
        duplicate_ids,
        "doc_id",
        "left_anti",
    )
    return deduplicate_documents(retained_docs.select("row.*"), groups.filter("kept"))


def _link_by_original_text(
    docs: DataFrame, uncut: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return edges between rows of ``docs`` whose original texts belong to the same group.

    A row matches an original text if it has the same id and its first line is one of that text's lines.
    """
    members = groups.filter("NOT kept").withColumn(
        "doc_id", F.explode(F.array("doc_id", "component_id"))
    )
    line_hashes_sql = "transform(split(text, chr(10)), line -> xxhash64(line)) AS lines"
    line_hashes = uncut.selectExpr("bigint(doc_id) AS doc_id", line_hashes_sql)
    original_lines = (
        sparse_lookup_join(
            line_hashes, members.select("doc_id", "component_id").distinct(), "doc_id"
        )
        .selectExpr("*", "explode(lines) AS line")
        .selectExpr("struct(doc_id, line) AS opening", "component_id")
    )
    first_line_sql = "xxhash64(substring_index(text, chr(10), 1)) AS line"
    first_lines = docs.selectExpr(
        f"struct(bigint(doc_id) AS doc_id, {first_line_sql}) AS opening"
    )
    matched = lookup_join(original_lines, first_lines.distinct(), "opening")
    matched_ids = materialize(matched.select("opening.doc_id", "component_id"))
    min_ids = matched_ids.groupBy("component_id").agg(F.min("doc_id").alias("target"))
    return lookup_join(matched_ids, min_ids, "component_id").selectExpr(
        "doc_id AS source", "target"
    )


def min_sketch_overlap(sketch_size: int, threshold: float) -> int:
    """Return the minimum overlap in a matching pair's full union sketch, subject to ``FALSE_NEGATIVE_RATE``."""
    k, p = sketch_size, Fraction(threshold)
    binomial_pmf = (
        math.comb(k, hits) * p**hits * (1 - p) ** (k - hits) for hits in range(k)
    )
    return sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))


@leaves_only_its_result
def _compute_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    sketch_size: int,
    known: DataFrame | None = None,
) -> DataFrame:
    if (
        shingle_words < 1
        or not 0 < threshold <= 1
        or not min_sketch_overlap(sketch_size, threshold)
    ):
        raise ValueError(
            "Shingles need a word, and the sketch must be large enough for the threshold."
        )
    config = ShingleConfig(
        shingle_words, Fraction(threshold).limit_denominator(10_000), sketch_size
    )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), "text")
    key_type = dict(texts.dtypes)["document"]
    schema = f"document {key_type}, n_shingles bigint, fingerprint binary, sketch array<bigint>"
    sketches = materialize(
        texts.mapInArrow(config.sketch, schema).selectExpr(
            "*",
            "bigint(document.doc_id) AS doc_id",
            "monotonically_increasing_id() AS row",
        )
    )

    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_rows = eligible.groupBy("fingerprint").agg(
        F.expr("min(struct(doc_id, row)) AS original"), F.count("*").alias("n")
    )
    eligible = sparse_lookup_join(
        eligible, canonical_rows.filter("n > 1").drop("n"), "fingerprint", "left"
    )
    exact_edges = eligible.filter("row != original.row").selectExpr(
        "doc_id AS source", "original.doc_id AS target"
    )
    distinct_sets = eligible.filter("original IS NULL OR row = original.row")

    prefixes = materialize(_build_prefix_index(distinct_sets, config))
    clusters, main_clusters = _cluster_by_leader(prefixes)
    leader_pairs = clusters.filter("row != crowd").selectExpr(
        "row", "crowd AS other", "true AS to_leader"
    )
    candidates = materialize(
        leader_pairs.union(_find_cross_cluster_pairs(prefixes, clusters, main_clusters))
    )
    candidate_docs = materialize(_get_candidate_documents(candidates, sketches, texts))
    verified = materialize(_verify_candidates(candidates, candidate_docs, config))
    members = _members(clusters, verified, candidate_docs, config)
    edges = verified.select("source", "target").union(
        _link_cluster_outliers(members, config)
    )
    edges = edges if known is None else edges.union(known)

    components = connected_components(edges.union(exact_edges)).withColumnRenamed(
        "node", "doc_id"
    )
    rows = sketches.select("document", "doc_id", "n_shingles")
    return lookup_join(rows, components, "doc_id", "left").selectExpr(
        *rows.columns,
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def _build_prefix_index(sketches: DataFrame, config: ShingleConfig) -> DataFrame:
    """Return the ``prefix`` of sketch values used to index each ``row``, with a ``summary`` of its sketch.

    A match shares at least ``needed`` values, so two remain after dropping the ``needed - 2`` most frequent.
    Values that occur in only one sketch are excluded, as are rows with too few remaining values.
    """
    k, (num, denom) = config.sketch_size, config.threshold.as_integer_ratio()
    # A union sketch is either the full union or a sample whose overlap is bounded by union size and probability.
    full_bound = f"(n_shingles * {num} + {denom - 1}) div {denom}"
    sampled_bound = f"greatest({k} - (n_shingles * {denom - num}) div {num}, {min_sketch_overlap(k, num / denom)})"
    min_overlap_sql = f"least({full_bound}, {sampled_bound})"
    postings = sketches.selectExpr(
        "row", f"int({min_overlap_sql}) AS needed", "explode(sketch) AS value"
    )
    frequencies = materialize(
        postings.groupBy("value")
        .agg(F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    bit_mask_sql = "shiftleft(1L, int(value & 63))"
    parity_sql = ", ".join(
        f"bit_xor(if(pmod(shiftright(value, 6), {_PARITY_WORDS}) = {word}, {bit_mask_sql}, 0)) AS parity{word}"
        for word in range(_PARITY_WORDS)
    )
    return (
        salted_join(
            postings, frequencies, "value", counts=frequencies.toDF("value", "count")
        )
        .repartition("row")
        .groupBy("row", "needed")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, value))).value AS rarest_first"
            ),
            F.expr("sum(1000000 div holders) AS rarity"),
            F.expr(f"struct(int(count(*)) AS held, needed, {parity_sql}) AS summary"),
        )
        .filter("summary.held >= needed")
        .selectExpr(
            "row",
            "summary",
            f"rarity + 1000000L * ({k} - summary.held) AS rarity",
            "slice(rarest_first, 1, summary.held - needed + 2) AS prefix",
        )
    )


def _passes_overlap_filter(left: str, right: str, share: float = 1.0) -> Column:
    """Check whether two sketch summaries can reach ``share`` of the required overlap.

    Each differing parity bit implies at least one unshared value.
    """
    hamming_distance_sql = " + ".join(
        f"bit_count({left}.parity{word} ^ {right}.parity{word})"
        for word in range(_PARITY_WORDS)
    )
    min_overlap_sql = f"{share}D * greatest({left}.needed, {right}.needed)"
    return F.expr(
        f"{left}.held + {right}.held - ({hamming_distance_sql}) >= 2 * {min_overlap_sql}"
    )


def _cluster_by_leader(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cluster of each ``row`` similar to a leader, and the main cluster of each long posting list.

    A list's leader is the document with the fewest rare values, which is the closest to a common original.
    Any clustering gives the same links, but related documents should end up in one cluster. A weaker
    match is therefore included if it appears in two of the leader's lists, and when a leader is assigned
    to a better one, their clusters are merged.
    """
    postings = prefixes.selectExpr(
        "row", "rarity", "summary", "explode(prefix) AS value"
    )
    long_lists = (
        postings.groupBy("value")
        .count()
        .filter(f"count > {LONG_POSTING_LIST_SIZE}")
        .select("value")
    )
    postings = lookup_join(postings, long_lists, "value")
    leaders = materialize(
        postings.groupBy("value").agg(
            F.expr("min(struct(rarity, row, summary)) AS leader")
        )
    )
    assignments = materialize(
        lookup_join(postings, leaders, "value", size=leaders.count())
        .filter(_passes_overlap_filter("summary", "leader.summary", share=0.6))
        .groupBy(
            "row",
            "leader",
            _passes_overlap_filter("summary", "leader.summary").alias("close"),
        )
        .count()
        .filter("close OR count > 1")
        .groupBy("row")
        .agg(F.expr("min(struct(leader.rarity, leader.row)).row AS node"))
    )
    leader_edges = assignments.join(
        leaders.select("leader.row"), "row", "left_semi"
    ).filter("row != node")
    roots = forest_roots(leader_edges.toDF("node", "parent"))
    resolved = lookup_join(assignments, roots, "node", "left", roots.count())
    clusters = materialize(resolved.selectExpr("row", "coalesce(root, node) AS crowd"))
    main_clusters = leaders.select("value", "leader.row").join(clusters, "row")
    return clusters, main_clusters.selectExpr("value", "crowd AS main_crowd")


def _find_cross_cluster_pairs(
    prefixes: DataFrame, clusters: DataFrame, main_clusters: DataFrame
) -> DataFrame:
    """Return cross-cluster pairs that share enough posting lists. Unclustered rows count as singleton clusters."""
    rows = lookup_join(prefixes, clusters, "row", "left", clusters.count())
    postings = rows.selectExpr(
        "row", "coalesce(crowd, row) AS crowd", "summary", "explode(prefix) AS value"
    )
    postings = lookup_join(postings, main_clusters, "value", "left").selectExpr(
        "value", "row", "crowd", "summary", "crowd <=> main_crowd AS in_main"
    )
    non_main_postings = postings.filter("NOT in_main").select(
        "value", F.struct("row", "crowd", "summary").alias("other")
    )
    return (
        salted_join(postings, non_main_postings, "value")
        .filter("crowd != other.crowd AND (in_main OR row < other.row)")
        .filter(_passes_overlap_filter("summary", "other.summary"))
        .selectExpr(
            "least(row, other.row) AS row",
            "greatest(row, other.row) AS other",
            "least(2, greatest(summary.needed, other.summary.needed)) AS needed",
        )
        .groupBy("row", "other", "needed")
        .count()
        .filter("count >= needed")
        .selectExpr("row", "other", "false AS to_leader")
    )


def _get_candidate_documents(
    candidates: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the sketch and text of each row that appears in a candidate pair."""
    candidate_ids = candidates.selectExpr(
        "explode(array(row, other)) AS row"
    ).distinct()
    rows = sparse_lookup_join(sketches, candidate_ids, "row")
    row_texts = sparse_lookup_join(
        texts, rows.select("document", "row"), "document"
    ).select("row", "text")
    return rows.select("row", "doc_id", "n_shingles", "sketch").join(
        row_texts.dropDuplicates(["row"]), "row"
    )


def _verify_candidates(
    candidates: DataFrame, candidate_docs: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Filter candidate pairs by their union sketch estimate, then by exact Jaccard similarity."""
    k, (num, denom) = config.sketch_size, config.threshold.as_integer_ratio()
    other_docs = candidate_docs.toDF(
        "other", *(f"other_{name}" for name in candidate_docs.columns[1:])
    )
    exact_filter_sql = f"shared * {denom} >= size(smallest) * {num}"
    sketch_filter_sql = let(
        f"if(size(smallest) < {k}, {exact_filter_sql}, shared >= {min_sketch_overlap(k, num / denom)})",
        smallest=f"slice(sort_array(array_union(sketch, other_sketch)), 1, {k})",
        shared="size(array_intersect(array_intersect(smallest, sketch), other_sketch))",
    )
    sizes_sql = "n_shingles, other_n_shingles"
    pairs = salted_join(candidates, candidate_docs, "row")
    return (
        salted_join(
            pairs, other_docs, "other", counts=candidates.groupBy("other").count()
        )
        .filter(f"least({sizes_sql}) * {denom} >= greatest({sizes_sql}) * {num}")
        .filter(sketch_filter_sql)
        .selectExpr(
            "row",
            "to_leader",
            "doc_id AS source",
            "other_doc_id AS target",
            "text",
            "other_text",
        )
        .mapInArrow(
            config.verify, "row bigint, to_leader boolean, source bigint, target bigint"
        )
    )


def _members(
    clusters: DataFrame,
    verified: DataFrame,
    candidate_docs: DataFrame,
    config: ShingleConfig,
) -> DataFrame:
    """Return the non-leader members of each cluster, flagging outliers as ``stray``.

    An outlier did not match the leader but may match another member. Shingles unique to one member of a
    cluster (``alone``) add to every union but to no intersection. This bound prunes most unmatched members,
    such as pages that share only a template.
    """
    num, denom = config.threshold.as_integer_ratio()
    member_docs = clusters.filter("row != crowd").join(candidate_docs, "row")
    unique_counts = (
        member_docs.select("row", "crowd", "text")
        .mapInArrow(config.count_holders, "shingle bigint, row bigint, holders bigint")
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("alone"))
    )
    leader_matches = verified.filter("to_leader").select("row", "to_leader")
    members = (
        member_docs.drop("sketch")
        .join(leader_matches, "row", "left")
        .join(unique_counts, "row", "left")
    )
    members = materialize(members.fillna({"alone": 0}))
    cluster_minimums = members.groupBy("crowd").agg(
        F.min("n_shingles").alias("smallest"), F.min("alone").alias("fewest")
    )
    can_match_sql = f"(n_shingles - alone) * {denom} >= greatest(n_shingles + fewest, smallest + alone) * {num}"
    return lookup_join(
        members, cluster_minimums, "crowd", size=members.count()
    ).selectExpr(
        "crowd",
        "doc_id",
        "text",
        f"to_leader IS NULL AND {can_match_sql} AS stray",
        "greatest(n_shingles, 256) AS weight",
    )


def _link_cluster_outliers(members: DataFrame, config: ShingleConfig) -> DataFrame:
    """Link outliers to matching members of their cluster, using one tile per (outlier block, member block) pair."""
    block_counts = members.groupBy("crowd").agg(
        F.expr(f"ceil(sum(if(stray, weight, 0)) / {TILE_SHINGLES}) AS stray_blocks"),
        F.expr(f"ceil(sum(weight) / {TILE_SHINGLES}) AS blocks"),
    )
    member_tiles = "transform(sequence(0L, stray_blocks - 1), i -> struct(i AS i, pmod(lot, blocks) AS j))"
    outlier_tiles = "transform(sequence(0L, blocks - 1), j -> struct(pmod(lot, stray_blocks) AS i, j AS j))"
    return (
        lookup_join(members, block_counts.filter("stray_blocks > 0"), "crowd")
        .withColumn("lot", F.xxhash64("text"))
        .selectExpr(
            "*",
            f"explode(if(stray, array_union({member_tiles}, {outlier_tiles}), {member_tiles})) AS tile",
        )
        .selectExpr(
            "crowd",
            "tile",
            "doc_id",
            "text",
            "stray AND tile.i = pmod(lot, stray_blocks) AS asking",
        )
        .groupBy("crowd", "tile")
        .applyInArrow(
            lambda tile: config.link_tile(tile), "source bigint, target bigint"
        )
    )
