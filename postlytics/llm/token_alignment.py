"""Align the output of two tokenizers over a corpus, for cross-tokenizer model distillation.

Each text is split into *groups* at the byte offsets where both tokenizations have a token boundary. Within a
group, each pair of tokens with overlapping bytes forms a *link*. Counting links per id pair over the corpus
gives the best mapping from the ids of one vocabulary to those of the other.

Texts are tokenized once and their token ids are materialized. Only the id pair counts are shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics import limits
from postlytics.llm.arrays import list_array, lengths_to_offsets, text_slices
from postlytics.llm.token_groups import Alignment, Stream, id_labels, tokenize
from postlytics.llm.vocabularies import Vocabulary
from postlytics.operators.joins import salted_join
from postlytics.sources.workspace import limit_arrow_batch_size, materialize

# Tokenization batches are large so that more words repeat. Alignment batches are sized to fit in cache.
_TEXT_BYTES = 4_000_000
_ID_BYTES = 100_000

_SUMMARY_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"


class CorpusAlignment:
    """Aligns vocabularies A and B over each full ``text`` in ``docs_df``, prefixed with a space.

    Special token names are treated as plain text. A text has no tokens if it is null or empty, or if either
    tokenization does not round-trip to the original bytes. Every row is counted and produces a result,
    including duplicates and rows with a null id. Other columns are ignored.
    """

    def __init__(self, docs_df: DataFrame, a: Vocabulary, b: Vocabulary) -> None:
        limit_arrow_batch_size(docs_df.sparkSession)
        self._context = docs_df.sparkSession.sparkContext
        self._ids = max(len(a.token_bytes), len(b.token_bytes))
        self._shapes = self._context.broadcast(
            [(vocab.id_type, vocab.token_lengths) for vocab in (a, b)]
        )
        vocabularies_bc = self._context.broadcast([a, b])

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text", _TEXT_BYTES):
                streams = tokenize(batch["text"], vocabularies_bc.value)
                yield pa.record_batch(
                    [batch["doc_id"], *map(Stream.pack, streams)], ["doc_id", "a", "b"]
                )

        texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
        encoded_df = texts_df.mapInArrow(encode, "doc_id bigint, a binary, b binary")
        self._tokens = materialize(
            encoded_df.withColumn("row", F.monotonically_increasing_id())
        )

    def documents(self) -> DataFrame:
        """Return each row's ``doc_id``, token ids (``a_ids`` and ``b_ids``), groups and links.

        Group ``g`` ends at positions ``a_stops[g]`` and ``b_stops[g]`` (exclusive). Link ``n`` connects the
        tokens at ``a_links[n]`` and ``b_links[n]``. Positions are zero-based.
        """

        def build_list_columns(batch: pa.RecordBatch, alignment: Alignment) -> dict:
            def split_by_document(
                positions: np.ndarray, offsets: np.ndarray, stream: Stream
            ) -> pa.Array:
                counts = np.diff(offsets)
                return list_array(
                    counts,
                    (positions - np.repeat(stream.bounds[:-1], counts)).astype(
                        np.int32
                    ),
                )

            columns = {"doc_id": batch["doc_id"]}
            sides = zip(
                "ab",
                (alignment.a, alignment.b),
                (alignment.a_cuts, alignment.b_cuts),
                alignment.links(),
                strict=True,
            )
            for side, stream, boundaries, links in sides:
                columns[f"{side}_ids"] = list_array(
                    np.diff(stream.bounds), stream.ids.astype(np.int32)
                )
                columns[f"{side}_stops"] = split_by_document(
                    boundaries[1:], alignment.group_bounds, stream
                )
                columns[f"{side}_links"] = split_by_document(
                    links, alignment.link_bounds, stream
                )
            return columns

        list_fields = (
            f"{side}_{name} array<int>"
            for side in "ab"
            for name in ("ids", "stops", "links")
        )
        return self._map(build_list_columns, ", ".join(["doc_id bigint", *list_fields]))

    def pair_counts(self) -> DataFrame:
        """Return the link ``count`` for each (``a_id``, ``b_id``) pair.

        ``best`` flags the pairs with the highest count for their ``b_id``, including ties.
        """
        vocab_size = self._ids

        def count_pairs(_: pa.RecordBatch, alignment: Alignment) -> dict:
            pairs, counts = (
                _encode_link_pairs(alignment, vocab_size).value_counts().flatten()
            )
            return {"pair": pairs, "count": counts}

        partial_counts_df = self._map(count_pairs, "pair bigint, count bigint")
        totals_df = partial_counts_df.groupBy("pair").agg(F.expr("sum(count) AS count"))
        pairs_df = totals_df.selectExpr(
            f"int(pair div {vocab_size}) AS a_id",
            f"int(pair % {vocab_size}) AS b_id",
            "count",
        )
        return pairs_df.withColumn(
            "best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, its token, group and link counts, and link frequency statistics.

        ``n_best`` counts the links whose pair is ``best``, and ``count_sum`` sums the pair counts of all
        links. ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``, and is empty for a text without tokens.
        """
        pair_key_expr = f"a_id * {self._ids}L + b_id AS pair"
        pairs_df = materialize(
            self.pair_counts().selectExpr(pair_key_expr, "count", "best")
        )
        # Stored as sorted arrays, the pairs need a quarter of the memory of a join's hash table.
        can_broadcast = pairs_df.count() <= 4 * limits.BROADCAST_ROWS
        report_df = (
            self._report_by_broadcast(pairs_df)
            if can_broadcast
            else self._report_by_join(pairs_df)
        )
        return report_df.select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups",
        )

    def _report_by_broadcast(self, pairs_df: DataFrame) -> DataFrame:
        lookup_bc = self._context.broadcast(
            [column.to_numpy() for column in pairs_df.toArrow().sort_by("pair")]
        )
        vocab_size = self._ids
        summarize = self._summarizer()

        def build_report_columns(batch: pa.RecordBatch, alignment: Alignment) -> dict:
            keys, counts, is_best = lookup_bc.value
            link_keys = _encode_link_pairs(alignment, vocab_size).dictionary_encode()
            positions = np.searchsorted(keys, link_keys.dictionary.to_numpy())

            def sum_by_document(values: np.ndarray) -> np.ndarray:
                return np.diff(
                    lengths_to_offsets(
                        values[positions].take(link_keys.indices.to_numpy())
                    )[alignment.link_bounds]
                )

            return summarize(batch, alignment) | {
                "n_best": sum_by_document(is_best),
                "count_sum": sum_by_document(counts),
            }

        return self._map(
            build_report_columns, f"{_SUMMARY_SCHEMA}, n_best bigint, count_sum bigint"
        )

    def _report_by_join(self, pairs_df: DataFrame) -> DataFrame:
        vocab_size = self._ids
        summarize = self._summarizer()

        def count_pairs_by_row(batch: pa.RecordBatch, alignment: Alignment) -> dict:
            row_ids = np.repeat(batch["row"].to_numpy(), np.diff(alignment.link_bounds))
            links = pa.table(
                {"row": row_ids, "pair": _encode_link_pairs(alignment, vocab_size)}
            )
            counts = links.group_by(["row", "pair"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            return {
                name: counts[name].combine_chunks()
                for name in ("row", "pair", "count_all")
            }

        row_pairs_df = self._map(
            count_pairs_by_row, "row bigint, pair bigint, count_all bigint"
        )
        capped_counts_df = pairs_df.withColumn(
            "count", F.least("count", F.lit(self._tokens.count()))
        )
        totals_df = (
            salted_join(row_pairs_df, pairs_df, "pair", counts=capped_counts_df)
            .groupBy("row")
            .agg(
                F.expr("sum(if(best, count_all, 0)) AS n_best"),
                F.expr("sum(count_all * count) AS count_sum"),
            )
        )
        summaries_df = self._map(
            lambda batch, alignment: summarize(batch, alignment)
            | {"row": batch["row"]},
            f"{_SUMMARY_SCHEMA}, row bigint",
        )
        return summaries_df.join(totals_df, "row", "left").fillna(
            0, ["n_best", "count_sum"]
        )

    def _summarizer(self) -> Callable[[pa.RecordBatch, Alignment], dict]:
        labels_bc = self._context.broadcast(id_labels(self._ids))
        return lambda batch, alignment: {
            "doc_id": batch["doc_id"],
            "n_a": np.diff(alignment.a.bounds),
            "n_b": np.diff(alignment.b.bounds),
            "n_groups": np.diff(alignment.group_bounds),
            "n_links": np.diff(alignment.link_bounds),
            "groups": alignment.written_out(labels_bc.value),
        }

    def _map(
        self, build_columns: Callable[[pa.RecordBatch, Alignment], dict], schema: str
    ) -> DataFrame:
        """Align the stored token ids, and apply ``build_columns`` to each batch and its alignment."""
        vocab_metadata_bc = self._shapes

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (a_type, a_lengths), (b_type, b_lengths) = vocab_metadata_bc.value
            for batch in text_slices(batches, "a", _ID_BYTES):
                a = Stream.unpack(batch["a"], a_type)
                b = Stream.unpack(batch["b"], b_type)
                alignment = Alignment(
                    a, b, a_lengths.take(a.ids), b_lengths.take(b.ids)
                )
                yield pa.record_batch(build_columns(batch, alignment))

        return self._tokens.mapInArrow(align, schema)


def _encode_link_pairs(alignment: Alignment, vocab_size: int) -> pa.Array:
    """Encode each link's pair of token ids as a single int64 key."""
    a_indices, b_indices = alignment.links()
    return pa.array(
        alignment.a.ids.take(a_indices).astype(np.int64) * vocab_size
        + alignment.b.ids.take(b_indices)
    )
