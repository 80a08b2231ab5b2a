"""Mix corpus sources according to target weights, producing shards of fixed-length token blocks.

Each source's documents are shuffled and concatenated into a token stream, which is split into blocks. A
``MixSchedule`` samples a source for every slot of every shard, :func:`~.mix_schedule.drawn_blocks` maps each
draw to a block index, and a join on that index fills the slots. Planning uses only token counts; text is
moved once, in the final step. Sources stay in a DataFrame, so this scales to one source per web host.
Tokens here are words delimited by ASCII whitespace.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.values import collection_literal, sql_string
from postlytics.llm.expressions import (
    document_key,
    let,
    array_slice_sql,
    deduplicate_documents,
)
from postlytics.llm.mix_schedule import (
    DRAWS_PER_BATCH,
    MixSchedule,
    drawn_blocks,
    tokens_per_weight,
)
from postlytics.operators.joins import lookup_join
from postlytics.operators.ranking import with_position
from postlytics.sources.tables import create_small_table
from postlytics.sources.workspace import materialize

# Maximum number of pools, whose quotas are collected to the driver. Above this count, sources share pools.
POOLS = 4_096

# Matches a word and its trailing whitespace, so concatenating tokens preserves the original formatting.
_TOKEN_PATTERN = sql_string(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_TOKENS_SQL = f"regexp_extract_all(coalesce(text, ''), {_TOKEN_PATTERN}, 0)"


@dataclass(frozen=True)
class MixPlan:
    """Each row's offset in its source's token stream, and the assignment of its tokens to slots.

    Each row of ``placements`` assigns ``tokens`` tokens of a ``document``, starting at ``first_token``, to a
    ``position`` within a ``slot`` of a ``shard``.
    """

    layout: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and tokens ``taken``, with its source's size and ``target``."""
        join_keys = ["source_number", "offset", "size"]
        token_usage = self.placements.groupBy(*join_keys).agg(
            F.sum("tokens").alias("taken")
        )
        return self.layout.join(token_usage, join_keys, "left").selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the training data: the ``doc_ids`` and ``texts`` of each slot.

        ``docs`` must be the corpus used to build the plan. Each partition holds complete shards, in order.
        """
        spans = self.placements.groupBy("document", "source", "offset").agg(
            F.expr(
                "collect_list(struct(shard, slot, position, first_token, tokens)) AS cuts"
            )
        )
        chunk_text_sql = f"array_join({array_slice_sql('words', 'cut.first_token', 'cut.tokens')}, '') AS text"
        chunks_sql = let(
            f"transform(cuts, cut -> struct(cut.shard, cut.slot, cut.position, cut.tokens, {chunk_text_sql}))",
            words=_TOKENS_SQL,
        )
        texts = deduplicate_documents(
            docs.select("doc_id", "text"), self.layout
        ).select(document_key(), "text")
        return (
            lookup_join(texts, spans.drop("offset"), "document")
            .selectExpr("source", "document.doc_id", f"inline({chunks_sql})")
            .repartition("shard")
            .groupBy("shard", "slot", "source")
            .agg(
                F.sum("tokens").alias("n_tokens"),
                F.expr(
                    "sort_array(collect_list(struct(position, doc_id, text))) AS pieces"
                ),
            )
            .selectExpr(
                "shard",
                "slot",
                "source",
                "n_tokens",
                "pieces.doc_id AS doc_ids",
                "pieces.text AS texts",
            )
            .sortWithinPartitions("shard", "slot")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix weighted by ``source``, with a token budget of ``share`` times the corpus size.

    ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``, rounded to 18 decimal places.
    Each source is capped at ``max_epochs`` epochs, and the excess is redistributed by weight. Each source
    meets its token target exactly, and the usage counts of its tokens differ by at most one. Only a
    source's last block and the last block sampled from it can be partial. The result depends on the
    rows and the seed, but not on row order or partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Null text has size 0.
    All rows are counted, including duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weights = create_small_table(
            spark, list(weights.items()), "source string, weight double"
        )
    has_negative_input = (
        min(share, seed) < 0 or not weights.filter("weight < 0").isEmpty()
    )
    if min(max_epochs, block_tokens, shard_blocks) < 1 or has_negative_input:
        raise ValueError(
            "Sizes and epochs must be positive, and share, seed and weights not negative."
        )
    doc_sizes = materialize(
        docs.select(
            document_key(),
            F.col("source").cast("string"),
            F.expr(f"bigint(size({_TOKENS_SQL})) AS size"),
        )
        .groupBy(
            "document", "source", "size", F.spark_partition_id().alias("partition")
        )
        .agg(F.count("*").alias("copies"))
    )
    targets, num_sources = _compute_source_targets(
        doc_sizes, weights, share, max_epochs
    )
    keyed = doc_sizes.withColumn("name", F.struct("source"))
    layout = materialize(
        _assign_stream_offsets(
            lookup_join(keyed, targets, "name", size=num_sources), seed
        )
    )
    slots = _assign_slots(
        targets, -(-num_sources // POOLS), block_tokens, shard_blocks, seed
    )
    block_range_sql = f"explode(sequence(offset div {block_tokens}, (offset + size - 1) div {block_tokens}))"
    placements = (
        layout.filter("size > 0")
        .withColumn("block", F.expr(block_range_sql))
        .join(slots.hint("merge"), ["source_number", "block"])
        .withColumn(
            "first_token", F.expr(f"greatest(block * {block_tokens} - offset, 0)")
        )
        .withColumn("position", F.expr(f"greatest(offset - block * {block_tokens}, 0)"))
        .withColumn("tokens", F.expr("least(size - first_token, length - position)"))
        .filter("tokens > 0")
    )
    return MixPlan(layout, placements)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with null last."""
    sources, _ = _index_sources(docs.select(F.col("source").cast("string")).distinct())
    weight = F.get(
        collection_literal(list(pattern), "array<double>"),
        (F.col("source_number") % len(pattern)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _index_sources(sources: DataFrame) -> tuple[DataFrame, int]:
    return with_position(sources, [F.asc_nulls_last("source")], "source_number")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return per-source index, size, row count and ``target``, keyed by non-null ``name``, and the source count."""
    sizes_and_weights = doc_sizes.unionByName(
        weights.selectExpr("string(source) AS source", "weight"),
        allowMissingColumns=True,
    )
    source_stats = sizes_and_weights.groupBy("source").agg(
        F.expr("sum(size * copies) AS source_size"),
        F.expr("sum(copies) AS source_rows"),
        # Decimal sums are order-independent, which keeps reruns deterministic.
        F.expr("coalesce(sum(CAST(weight AS decimal(38, 18))), 0) AS weight"),
    )
    sources, num_sources = _index_sources(source_stats.filter("source_rows > 0"))
    cap = F.col("source_size") * max_epochs

    def get_cap_totals(rate: float) -> tuple[int, Fraction]:
        exceeds_cap = F.col("weight") * rate > cap
        sums = F.sum(F.when(exceeds_cap, cap)), F.sum(
            F.when(~exceeds_cap, F.col("weight"))
        )
        capped_tokens, uncapped_weight = sources.select(*sums).first()
        return capped_tokens or 0, Fraction(uncapped_weight or 0)

    token_budget = Fraction(share) * (
        sources.select(F.sum("source_size")).first()[0] or 0
    )
    target = F.least(
        F.col("weight") * tokens_per_weight(token_budget, get_cap_totals), cap
    ).alias("target")
    join_key = F.struct("source").alias("name")
    return (
        sources.select(join_key, "source_number", "source_size", "source_rows", target),
        num_sources,
    )


def _assign_slots(
    targets: DataFrame, pool_size: int, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``source_number``, ``block`` and ``length`` for each ``slot`` of each ``shard``."""

    def num_blocks_sql(tokens_sql: str) -> str:
        return f"(({tokens_sql} + {block_tokens - 1}) div {block_tokens})"

    draws_sql = f"wanted div source_size * {num_blocks_sql('source_size')} + {num_blocks_sql('wanted % source_size')}"
    quotas = (
        targets.selectExpr(
            "source_number", "source_size", "bigint(rint(target)) AS wanted"
        )
        .filter("wanted > 0")
        .withColumn("draws", F.expr(draws_sql))
        .withColumn("pool", F.expr(f"source_number div {max(pool_size, 1)}"))
    )
    draws_by_pool = dict(quotas.groupBy("pool").sum("draws").collect())
    draws = np.array(
        [
            draws_by_pool.get(pool, 0)
            for pool in range(max(draws_by_pool, default=0) + 1)
        ]
    )
    schedule = MixSchedule(draws, pool_size, shard_blocks, seed)
    slots = targets.sparkSession.range(schedule.runs).mapInArrow(
        schedule.slots, "shard bigint, slot bigint, pool bigint, draw bigint"
    )
    sampled_blocks = (
        quotas.withColumn(
            "draws_before", _exclusive_prefix_sum("draws", ["pool"], "source_number")
        )
        .withColumn(
            "start", F.expr(f"explode(sequence(0L, draws - 1, {DRAWS_PER_BATCH}))")
        )
        .repartition(
            targets.sparkSession.sparkContext.defaultParallelism,
            "source_number",
            "start",
        )
        .mapInArrow(
            partial(drawn_blocks, block_tokens=block_tokens, seed=seed),
            "pool bigint, draw bigint, source_number bigint, block bigint, length bigint",
        )
    )
    return (
        slots.hint("merge").join(sampled_blocks, ["pool", "draw"]).drop("pool", "draw")
    )


def _exclusive_prefix_sum(
    column: str, partition_by: Sequence[str], *order_by: str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _assign_stream_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return one row per document copy, with the ``offset`` of its first token in its source's stream.

    A source with n rows is hashed into sqrt(n) buckets, which keeps the window partitions small for both
    running sums: within each bucket and across buckets.
    """
    rows = (
        doc_sizes.withColumn(
            "first_copy",
            _exclusive_prefix_sum("copies", ["document", "source_number"], "partition"),
        )
        .repartition("document", "partition")
        .withColumn(
            "copy", F.expr("explode(sequence(first_copy, first_copy + copies - 1))")
        )
        .withColumn("lot", F.xxhash64("document", "copy", F.lit(seed)))
        .withColumn("bucket", F.expr("pmod(lot, ceil(sqrt(source_rows)))"))
    )
    bucket_keys = ["source_number", "bucket"]
    buckets = rows.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    starts = buckets.select(
        *bucket_keys,
        _exclusive_prefix_sum("size", ["source_number"], "bucket").alias("start"),
    )
    offset = F.col("start") + _exclusive_prefix_sum(
        "size", bucket_keys, "lot", "document", "copy"
    )
    return rows.join(starts, bucket_keys).select(
        "document",
        "size",
        "source",
        "source_number",
        "source_size",
        "target",
        offset.alias("offset"),
    )
