"""Detect benchmark questions in a corpus, including variants with different numbers, names or units.

Both sides are normalized to templates with typed slots and hash-joined on sliding windows. Verbatim windows
are also joined, to catch copies that differ in case. Each match is a *seed* that aligns a document with an
item. :mod:`.template_alignment` then compares the two over the full alignment. Slots must be filled
consistently: each value in the item maps to one value in the document, and distinct names remain distinct.

Windows that contain only slots are not used as seeds, since all lists of numbers share the same template. A
size-limited Bloom filter discards almost all non-matching corpus windows before they are emitted as rows, so
the benchmark itself can be of any size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlytics.llm.arrays import text_slices
from postlytics.llm.expressions import document_key, pack_rows
from postlytics.llm.question_templates import (
    FUNCTION_WORDS,
    Tokens,
    tokenize,
    tokenize_items,
)
from postlytics.llm.template_alignment import TemplateAligner
from postlytics.operators.joins import lookup_join, sparse_lookup_join
from postlytics.sources.workspace import limit_arrow_batch_size, materialize

# Maximum Bloom filter size in 64-bit words. Each key sets the bits selected by three of its 6-bit slices.
_MAX_BLOOM_FILTER_WORDS = 2**22
_BIT_SLICES = (40, 46, 52)

# Words with fewer occurrences than this are never treated as common, even in a small corpus.
_MIN_COMMON_WORD_COUNT = 20

# Maximum number of items compared with a document in one batch.
_ITEM_BATCH_SIZE = 1_000

_MATCH_SCHEMA = (
    "matched_words bigint, coverage double, reparameterized boolean, first_word bigint"
)


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.8,
    min_rare_words: int = 2,
    common_word_threshold: float = 0.001,
) -> DataFrame:
    """Return one row for each ``document`` and each benchmark item ``(item_id, text)`` that it contains.

    ``matched_words`` counts the item's words in consistent windows, and ``coverage`` is their fraction of the
    item. A hit must reach ``min_words`` or ``min_coverage``. It is ``reparameterized`` if a slot value changed,
    and ``first_word`` is its start position in the document. Items shorter than the window must match in full.
    For scripts without spaces, windows, positions and coverage are measured in characters, and
    ``matched_words`` is estimated from the typical word length.

    Modified windows count only if their alignment preserves half a window of the item's wording, including
    ``min_rare_words`` words that are neither English function words nor above ``common_word_threshold`` in
    relative frequency in the rest of the corpus. For example, ``Who is the President of France?`` only
    matches verbatim.

    No item is skipped. Terse items, as defined by :func:`~.question_templates.tokenize_items`, only match
    verbatim, including their symbols, which then count as words.

    Texts are never truncated, and null or empty texts on either side match nothing. Null ids are treated
    like any other id, rows are deduplicated by id and text, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), "text")
    items = benchmark.select("item_id", "text").distinct()
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    index = materialize(_build_item_index(items, window_size))
    bloom_matches = materialize(_scan_with_bloom_filter(texts, index))

    seeds = index.where("width > 0").selectExpr(
        "key", "item", "position AS item_position"
    )
    alignment_shifts = (
        lookup_join(bloom_matches.where("uses IS NULL"), seeds, "key")
        .groupBy("document", "item")
        .agg(F.expr("collect_set(position - item_position) AS shifts"))
    )
    candidates = (
        lookup_join(materialize(alignment_shifts), items, "item")
        .groupBy("document", F.expr(f"item div {_ITEM_BATCH_SIZE}"))
        .agg(F.expr("collect_list(struct(item_id, text, shifts)) AS items"))
        .select("document", "items")
    )
    aligner = TemplateAligner(
        window_size,
        min_rare_words,
        _find_common_words(
            bloom_matches.where("uses IS NOT NULL"), common_word_threshold
        ),
    )
    matches = _align_candidates(
        sparse_lookup_join(texts, candidates, "document"), aligner
    )
    is_hit = (F.col("matched_words") >= min_words) | (F.col("coverage") >= min_coverage)
    return matches.where(is_hit).distinct()


def contamination_report(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Report the ``contaminated`` flag, matched item count ``n_items`` and longest hit for each row of ``docs``.

    Ties are broken by the smallest ``item_id``.
    """
    longest_hit_sql = "min(struct(-matched_words, item_id, matched_words, coverage, reparameterized)) AS longest"
    summary = hits.groupBy("document").agg(
        F.count("*").alias("n_items"), F.expr(longest_hit_sql)
    )
    return lookup_join(
        docs.select(document_key()), summary, "document", "left"
    ).selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "longest.item_id",
        "coalesce(longest.matched_words, 0) AS matched_words",
        "coalesce(longest.coverage, 0) AS coverage",
        "coalesce(longest.reparameterized, false) AS reparameterized",
    )


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Drop rows flagged by :func:`find_benchmark_hits`. Other rows are unchanged, including duplicates."""
    rows = pack_rows(docs, document_key())
    contaminated_keys = hits.select("document").distinct()
    return sparse_lookup_join(rows, contaminated_keys, "document", "left_anti").select(
        "row.*"
    )


def _build_item_index(items: DataFrame, window_size: int) -> DataFrame:
    """Index the ``key`` and ``position`` of every seed and word of each ``item``. Words have a ``width`` of 0."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chunks = []
            tokenized_items = tokenize_items(batch["text"])
            for item, (words, is_terse) in zip(
                batch["item"].to_pylist(), tokenized_items, strict=True
            ):
                width = max(min(len(words), window_size), 1)
                verbatim_keys, template_keys = words.window_keys(width)
                template_seeds = (
                    width,
                    template_keys,
                    words.mixed_windows(width) & (not is_terse),
                )
                for key_width, keys, mask in (
                    (0, words.values, True),
                    (width, verbatim_keys, True),
                    template_seeds,
                ):
                    positions = np.flatnonzero(np.broadcast_to(mask, len(keys)))
                    chunks.append(
                        np.broadcast_arrays(
                            item,
                            keys[positions].view(np.int64),
                            positions,
                            key_width,
                            is_terse,
                        )
                    )
            columns = list(map(np.concatenate, zip(*chunks, strict=True)))
            yield pa.record_batch(
                columns, ["item", "key", "position", "width", "terse"]
            )

    return items.mapInArrow(
        index_batches,
        "item bigint, key bigint, position bigint, width bigint, terse boolean",
    )


def _scan_with_bloom_filter(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the seeds (with ``position``) and word counts (``uses``) that pass a Bloom filter of the index.

    Occurrences inside a seed are excluded, so that many copies of an item cannot make its words look common.
    The null key holds the total word count.
    """
    width_exprs = (
        f"collect_set(width) FILTER (WHERE width > 0 AND terse = {is_terse})"
        for is_terse in (False, True)
    )
    num_keys, *widths = index.selectExpr("count(*)", *width_exprs).first()
    filter_words = np.zeros(
        min(1 << (4 * num_keys).bit_length(), _MAX_BLOOM_FILTER_WORDS), np.int64
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SLICES
    )
    bitmasks = (
        index.groupBy(F.expr(f"key & {len(filter_words) - 1}"))
        .agg(F.expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    filter_words[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    bloom = texts.sparkSession.sparkContext.broadcast(filter_words)
    schema = StructType(
        [
            texts.schema["document"],
            *StructType.fromDDL("key bigint, position bigint, uses bigint"),
        ]
    )
    arrow_schema = to_arrow_schema(schema.toNullable())

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_counts = Counter()
        for batch in text_slices(batches):
            for include_symbols in (mode for mode in (False, True) if widths[mode]):
                tokens = tokenize(batch["text"], include_symbols)
                hashes = tokens.words.values
                in_seed = np.zeros(len(tokens.words), bool)
                for width in widths[include_symbols]:
                    keys, starts, rows = _find_candidate_seeds(
                        tokens, width, bloom.value
                    )
                    in_seed[np.add.outer(starts, np.arange(width))] = True
                    seed_columns = (
                        batch["document"].take(rows),
                        keys.view(np.int64),
                        starts - tokens.bounds[rows],
                    )
                    yield pa.record_batch(
                        [*seed_columns, pa.nulls(len(keys), pa.int64())],
                        schema=arrow_schema,
                    )
                if not include_symbols:
                    batch_counts = np.unique_counts(
                        hashes[
                            _bloom_might_contain(bloom.value, hashes) & ~in_seed
                        ].view(np.int64)
                    )
                    word_counts.update(
                        dict(zip(*map(np.ndarray.tolist, batch_counts), strict=True))
                        | {None: len(hashes)}
                    )
        yield pa.RecordBatch.from_pylist(
            [{"key": key, "uses": n} for key, n in word_counts.items()], arrow_schema
        )

    return texts.mapInArrow(scan_batches, schema.toNullable())


def _find_candidate_seeds(
    tokens: Tokens, width: int, bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, start positions and row indices of candidate seed windows.

    Verbatim windows are deduplicated per text, since they cover the same item words wherever they occur.
    """
    verbatim_keys, template_keys = tokens.words.window_keys(width)
    verbatim_starts, verbatim_rows = tokens.within_one_text(
        np.flatnonzero(_bloom_might_contain(bloom, verbatim_keys)), width
    )
    row_key_pairs = np.column_stack(
        [verbatim_rows, verbatim_keys[verbatim_starts].view(np.int64)]
    )
    _, first_indices = np.unique(row_key_pairs, axis=0, return_index=True)
    verbatim_starts = verbatim_starts[first_indices]
    verbatim_rows = verbatim_rows[first_indices]
    mixed_starts = np.flatnonzero(tokens.words.mixed_windows(width))
    starts, rows = tokens.within_one_text(
        mixed_starts[_bloom_might_contain(bloom, template_keys[mixed_starts])], width
    )
    return (
        np.append(verbatim_keys[verbatim_starts], template_keys[starts]),
        np.append(verbatim_starts, starts),
        np.append(verbatim_rows, rows),
    )


def _bloom_might_contain(filter_words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.int64)
    word = filter_words.take(keys & (len(filter_words) - 1))
    present = 1
    for shift in _BIT_SLICES:
        present &= word >> ((keys >> shift) & 63)
    return present.astype(bool)


def _find_common_words(word_counts: DataFrame, threshold: float) -> frozenset[int]:
    """Return hashes of the function words and of up to ``1 / threshold`` benchmark words frequent in the corpus."""
    totals = word_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    top_counts = dict(
        totals.orderBy(F.desc("uses"), "key").take(int(1 / threshold) + 1)
    )
    count_cutoff = max(threshold * top_counts.pop(None, 0), _MIN_COMMON_WORD_COUNT)
    function_word_hashes = tokenize(pa.array(FUNCTION_WORDS)).words.values.tolist()
    return frozenset(
        [
            *function_word_hashes,
            *(key % 2**64 for key, count in top_counts.items() if count > count_cutoff),
        ]
    )


def _align_candidates(candidates: DataFrame, aligner: TemplateAligner) -> DataFrame:
    """Align each ``document`` with its candidate ``items`` and return the metrics of each match."""
    key_fields = (
        candidates.schema["document"],
        candidates.schema["items"].dataType.elementType["item_id"],
    )
    schema = StructType([*key_fields, *StructType.fromDDL(_MATCH_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokenized_items = tokenize_items(batch["items"].flatten().field("text"))
            tokens_by_mode = {
                mode: tokenize(batch["text"], mode)
                for mode in {is_terse for _, is_terse in tokenized_items}
            }
            item_iter, matches = iter(tokenized_items), []
            for row_index, row in enumerate(
                batch.select(["document", "items"]).to_pylist()
            ):
                for item in row["items"]:
                    words, is_terse = next(item_iter)
                    if match := aligner.match(
                        words,
                        tokens_by_mode[is_terse].of_text(row_index),
                        item["shifts"],
                        is_terse,
                    ):
                        matches.append(
                            match
                            | {"document": row["document"], "item_id": item["item_id"]}
                        )
            yield pa.RecordBatch.from_pylist(matches, arrow_schema)

    return candidates.mapInArrow(align_batches, schema)
