"""Exact edit-distance self-join using built-in SQL functions, based on Pass-Join (Li et al., VLDB 2011).

If a string is split into k + 1 segments, at least one segment is unchanged after k edits. Strings are
therefore indexed by segment, and each string probes the indexes for its own and slightly shorter lengths
with the few substrings that could be an unchanged segment. Candidate pairs are verified with the banded
bit-parallel algorithm of Hyyrö (2003).

Only hashes are shuffled for the many strings that have no candidate match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.values import prevent_inlining
from postlytics.llm.expressions import let
from postlytics.operators.joins import lookup_join, salted_join, sparse_lookup_join
from postlytics.sources.workspace import leaves_only_its_result, materialize

# Number of strings per side of a tile. Larger index buckets are split across multiple tasks.
TILE_STRINGS = 2_000

# The band of 2 * max_edits + 1 cells, plus a carry bit, must fit in a signed 64-bit integer.
MAX_SUPPORTED_EDITS = 30

_INITIAL_ATTEMPTS = 3


@dataclass(frozen=True)
class _EditBudget:
    """Edit distance limit for a string: one edit per ``length_per_edit`` characters, capped at ``most``."""

    most: int
    length_per_edit: int

    def at(self, length: str) -> str:
        """Return a SQL expression for the number of edits allowed at the given length."""
        if not self.length_per_edit:
            return str(self.most)
        return f"least({length} div {self.length_per_edit}, {self.most})"


@leaves_only_its_result
def similar_pairs(
    lines: DataFrame, max_edits: int, every_pair: bool = True, length_per_edit: int = 0
) -> DataFrame:
    """Find pairs of distinct strings within ``max_edits`` of each other, with their edit ``distance``.

    ``lines`` must have a string ``line`` and a unique, sortable ``id``, and is scanned twice. Duplicate strings
    are represented by their smallest id, and each pair's ids are returned as ``earlier`` and ``later``. Null
    strings are ignored. An edit inserts, deletes or replaces one code point. The shorter string of a pair
    must have at least ``length_per_edit`` characters per edit.

    If ``every_pair`` is false, every string with an earlier match still appears as ``later``, but a few
    likely candidates are verified first, and the rest only if none of those match. This avoids quadratic
    output for clusters of similar strings such as numbered footers.
    """
    if not 1 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(
            f"The number of edits must lie between 1 and {MAX_SUPPORTED_EDITS}."
        )
    lines = lines.filter("line IS NOT NULL").select(
        "id", "line", F.xxhash64("line").alias("digest")
    )
    budget = _EditBudget(max_edits, length_per_edit)
    postings = materialize(_build_matching_postings(lines, budget))
    strings = materialize(
        sparse_lookup_join(lines, postings.select("digest").distinct(), "digest")
        .groupBy("digest", "line")
        .agg(F.min("id").alias("id"))
        .select("*", prevent_inlining(F.expr(_code_points_sql("line"))).alias("codes"))
        .select("digest", "id", "line", _projection_hashes(max_edits), _bigram_parity())
    )
    tiled_postings = _assign_tiles(postings.join(strings, "digest"))
    if every_pair:
        return _verify_candidates(
            _generate_candidate_pairs(tiled_postings, max_edits).drop("gap").distinct(),
            strings,
            budget,
        )
    candidate_groups = _generate_candidate_pairs(tiled_postings, max_edits).groupBy(
        "later", F.pmod("earlier", _INITIAL_ATTEMPTS)
    )
    best_candidates = candidate_groups.agg(
        F.min_by("earlier", "gap").alias("earlier")
    ).select("earlier", "later")
    initial_matches = materialize(_verify_candidates(best_candidates, strings, budget))
    matched_ids = initial_matches.selectExpr(
        "later AS id", "true AS settled"
    ).distinct()
    remaining_candidates = _generate_candidate_pairs(
        lookup_join(
            tiled_postings.drop("settled"),
            matched_ids,
            "id",
            "left",
            initial_matches.count(),
        ),
        max_edits,
    )
    return initial_matches.union(
        _verify_candidates(remaining_candidates.drop("gap").distinct(), strings, budget)
    )


def banded_distance(left_col: str, right_col: str, max_edits: int) -> Column:
    """Return the edit distance of two string columns if at most ``max_edits``, otherwise some larger value.

    Each column of the distance matrix's band is encoded as two bit vectors, ``up`` and ``down``, which mark
    the rows where the distance increases and decreases. Each character updates them with a few bitwise
    operations, and the distance is tracked along the diagonal that ends in the last cell of the matrix.
    """
    band_width = 2 * max_edits + 1
    band_mask = f"{(1 << band_width) - 1}L"
    padding_mask = f"{(1 << max_edits) - 1}L"
    match_mask = " | ".join(
        f"if(get(a, j + {bit - max_edits}) = b[j], {1 << bit}L, 0L)"
        for bit in range(band_width)
    )
    horizontal_pos = "(s.down | ~(free | s.up))"
    horizontal_neg = "(free & s.up)"
    shifted_diagonal = "shiftright(free, 1)"
    next_state = let(
        f"""struct(({horizontal_neg} | ~({shifted_diagonal} | {horizontal_pos})) & {band_mask} AS up, {shifted_diagonal} & {horizontal_pos} AS down,
            s.distance + 1 - getbit(free, {max_edits} + size(a) - size(b)) AS distance)""",
        equal=match_mask,
        free=f"((((equal & s.up) + s.up) ^ s.up) | equal | s.down) & {band_mask}",
    )
    initial_state = f"struct({band_mask} ^ {padding_mask} AS up, {padding_mask} AS down, abs(size(a) - size(b)) AS distance)"
    step_sql = f"if(s.distance > {max_edits}, s, {next_state})"
    final_state = (
        f"aggregate(transform(b, (c, j) -> j), {initial_state}, (s, j) -> {step_sql})"
    )
    return F.expr(
        let(
            f"{final_state}.distance",
            a=_code_points_sql(left_col),
            b=_code_points_sql(right_col),
        )
    )


def _enumerate_probes(budgets: range) -> list[tuple[int, int, int, int]]:
    """List every ``(edits, length_diff, segment, shift)`` probe for a string, with its own segments first.

    At least one unchanged segment has no more edits than segments before it, and likewise after it. This
    bounds its shift from both ends of the string.
    """
    probes = [
        (edits, length_diff, segment, shift)
        for edits in budgets
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= edits - segment
    ]
    return sorted(probes, key=lambda probe: (probe[1], probe[3]) != (0, 0))


def _build_matching_postings(lines: DataFrame, budget: _EditBudget) -> DataFrame:
    """Return ``(digest, key, indexed)`` postings for keys indexed by one string and probed by another.

    The number of segments indexed for each string length depends on the edit budget at that length.
    """

    def build_key_sql(edits: int, length_diff: int, segment: int, shift: int) -> str:
        length = f"(length - {length_diff})"
        boundaries = (
            f"int({length} * {i}L div {edits + 1})" for i in range(1, edits + 1)
        )
        start, stop = ["0", *boundaries, length][segment : segment + 2]
        segment_length = f"{stop} - {start}" if segment else stop
        segment_hash = f"xxhash64({length}, {segment}, substr(line, {start} + {shift + 1}, {segment_length}))"
        min_length = edits * budget.length_per_edit + length_diff
        upper_bound_check = (
            "true"
            if edits == budget.most
            else f"length < {min_length + budget.length_per_edit}"
        )
        return (
            f"if(length >= {min_length} AND {upper_bound_check}, {segment_hash}, NULL)"
        )

    probes = _enumerate_probes(
        range(1 if budget.length_per_edit else budget.most, budget.most + 1)
    )
    num_index_keys = sum(
        length_diff == shift == 0 for _, length_diff, _, shift in probes
    )
    keys_sql = f"array({', '.join(build_key_sql(*probe) for probe in probes)}) AS keys"
    line_keys = materialize(
        lines.withColumn("length", F.length("line"))
        .selectExpr("digest", keys_sql)
        .distinct()
    )
    postings = (
        line_keys.selectExpr("digest", "posexplode(keys) AS (probe, key)")
        .filter("key IS NOT NULL")
        .selectExpr("digest", "key", f"probe < {num_index_keys} AS indexed")
    )
    matched_keys = (
        postings.groupBy("key")
        .agg(F.expr("bool_or(indexed) AND count(*) > 1 AS met"))
        .filter("met")
    )
    return sparse_lookup_join(postings, matched_keys.select("key"), "key")


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Split buckets by projection hash and add each bucket's tile counts for the index and probe sides.

    Variants of the same long line share most segments but few projections.
    """
    bucket_key_sql = (
        "explode(transform(projections, projection -> projection ^ key)) AS key"
    )
    postings = materialize(
        postings.selectExpr("digest", "id", "indexed", "parity", bucket_key_sql)
    )
    tile_counts = postings.groupBy("key").agg(
        F.expr(f"ceil(count_if(indexed) / {TILE_STRINGS}) AS index_tiles"),
        F.expr(f"ceil(count(*) / {TILE_STRINGS}) AS probe_tiles"),
    )
    tiled_postings = lookup_join(
        postings,
        tile_counts.filter("index_tiles > 0 AND probe_tiles > 1"),
        "key",
        "left",
    )
    return tiled_postings.fillna(1, ["index_tiles", "probe_tiles"]).withColumn(
        "settled", F.lit(False)
    )


def _generate_candidate_pairs(tiled_postings: DataFrame, max_edits: int) -> DataFrame:
    """Return digest pairs that share a tile, with the Hamming distance (``gap``) of their bigram parities.

    The result may contain duplicates. Pairs are excluded if their gap is too large for ``max_edits`` or if
    their later string is already matched (``settled``).
    """
    posting = F.struct("digest", "id", "indexed", "parity", "settled")
    index = tiled_postings.filter("indexed").select(
        "key",
        F.expr("pmod(digest, index_tiles) AS i"),
        F.expr("explode(sequence(0L, probe_tiles - 1)) AS j"),
        posting.alias("other"),
    )
    probes = tiled_postings.select(
        "key",
        F.expr("explode(sequence(0L, index_tiles - 1)) AS i"),
        F.expr("pmod(digest, probe_tiles) AS j"),
        posting.alias("one"),
    )
    return (
        probes.join(index, ["key", "i", "j"])
        .withColumn("gap", F.expr("bit_count(one.parity ^ other.parity)"))
        .filter(f"gap <= {4 * max_edits}")
        .filter(
            "if(one.indexed, one.digest < other.digest, one.digest != other.digest)"
        )
        .filter("if(one.id > other.id, one.settled, other.settled) IS NOT TRUE")
        .selectExpr(
            "if(one.id > other.id, other.digest, one.digest) AS earlier",
            "if(one.id > other.id, one.digest, other.digest) AS later",
            "gap",
        )
    )


def _verify_candidates(
    candidates: DataFrame, strings: DataFrame, budget: _EditBudget
) -> DataFrame:
    """Keep the digest pairs whose strings are within the edit budget, and return them as id pairs."""
    pairs = candidates = materialize(candidates)
    for side in ("earlier", "later"):
        texts = strings.selectExpr(
            f"digest AS {side}", f"id AS {side}_id", f"line AS {side}_line"
        )
        pairs = salted_join(pairs, texts, side, counts=candidates.groupBy(side).count())
    distance = prevent_inlining(
        banded_distance("earlier_line", "later_line", budget.most)
    ).alias("distance")
    allowed_edits = budget.at("least(length(earlier_line), length(later_line))")
    matches = pairs.select("*", distance).filter(f"distance <= {allowed_edits}")
    return matches.selectExpr("earlier_id AS earlier", "later_id AS later", "distance")


def _projection_hashes(max_edits: int) -> Column:
    """Partition characters into classes and hash the string's projection onto each class.

    An edit affects at most two classes, so similar strings share at least one of these hashes.
    """
    num_classes = 2 * max_edits + 1
    hashes = (
        f"xxhash64({class_id}, filter(codes, c -> c % {num_classes} = {class_id}))"
        for class_id in range(num_classes)
    )
    return F.expr(f"array({', '.join(hashes)}) AS projections")


def _bigram_parity() -> Column:
    """Build a signature by flipping one bit per character bigram. An edit changes at most four bits."""
    bits = "transform(codes, (c, i) -> shiftleft(1L, hash(c, get(codes, i - 1)) & 63))"
    return F.expr(f"aggregate({bits}, 0L, (parity, bit) -> parity ^ bit) AS parity")


def _code_points_sql(column: str) -> str:
    return f"if({column} = '', array(), transform(split({column}, ''), c -> ascii(c)))"
