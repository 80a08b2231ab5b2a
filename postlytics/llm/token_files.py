"""Write flat token files, and count the tokens per document in unindexed token files.

A flat token file contains only little-endian token ids, with a separator id after each document. This
is the corpus format that trainers read. Tasks open the files through ``pyarrow.fs``, so they can be
stored on a shared disk, HDFS, S3 or GCS.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.arrays import text_slices
from postlytics.llm.vocabularies import encode
from postlytics.sources.locations import Location
from postlytics.sources.workspace import limit_arrow_batch_size, materialize


def id_type(encoding: tiktoken.Encoding) -> str:
    """Return the smallest NumPy dtype that token files can use for this vocabulary's ids."""
    return "<u2" if encoding.n_vocab <= 2**16 else "<u4"


def write_token_files(
    docs: DataFrame, folder: str, encoding: tiktoken.Encoding
) -> DataFrame:
    """Tokenise each full ``text`` and write one flat file per non-empty partition to a new folder.

    Returns each row's ``doc_id``, ``file`` and ``ordinal`` within that file. Every row is written, including
    duplicates and rows with a null id; a null text becomes an empty document. Text never encodes to the
    separator. The ids match the encoder's output regardless of the length of a text or of a character run
    in it. Other columns are ignored.

    Writes are idempotent across task retries: a file is named by its content hash and moved into place only
    when complete. Orphan files missing from the result can occur only if the row order of ``docs`` is
    non-deterministic.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    uri = Location(spark, folder).make_folder().uri
    broadcast_encoding = spark.sparkContext.broadcast(encoding)
    id_dtype = id_type(encoding)
    separator = encoding.eot_token

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches)
        if (first_batch := next(slices, None)) is None:
            return
        filesystem, root = _file_system(uri)
        task_context = TaskContext.get()
        digest = xxhash.xxh3_64()
        doc_id_chunks = []
        temp_path = f"{root}/_attempt-{task_context.taskAttemptId()}"
        with filesystem.open_output_stream(temp_path) as stream:
            for batch in chain([first_batch], slices):
                texts = batch["text"].fill_null("").to_pylist()
                encoded_docs = (
                    [*encode(text, broadcast_encoding.value), separator]
                    for text in texts
                )
                tokens = np.concatenate(
                    [np.array(token_ids, id_dtype) for token_ids in encoded_docs]
                )
                stream.write(tokens)
                digest.update(tokens)
                doc_id_chunks.append(pa.concat_arrays([batch["doc_id"]]))
        file_name = f"tokens-{task_context.partitionId():06d}-{digest.hexdigest()}.bin"
        filesystem.move(temp_path, f"{root}/{file_name}")
        doc_ids = pa.concat_arrays(doc_id_chunks)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "file": pa.repeat(file_name, len(doc_ids)),
                "ordinal": np.arange(len(doc_ids)),
            }
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return materialize(
        texts.mapInArrow(write_partition, "doc_id bigint, file string, ordinal bigint")
    )


def scan_token_files(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_dtype: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Locate every document in a folder of flat token files without using an index.

    Returns ``file``, the document's ``ordinal`` within it, the ``start`` offset of its first token,
    ``n_tokens`` excluding the separator, and whether it is ``terminated`` by a separator. Consecutive
    separators delimit an empty document, tokens after the last separator form an unterminated document, and
    an empty file has no documents. Trailing bytes that do not form a complete id are ignored, as are files
    whose names start with ``_`` or ``.``.

    Files are scanned in parallel blocks, so neither a file nor a document has to fit in a task's memory.
    """
    location = Location(spark, folder)
    bytes_per_token = np.dtype(id_dtype).itemsize
    uri = location.uri

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = _file_system(uri)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            count = min(block_tokens, block["total"] - block["offset"])
            with filesystem.open_input_file(f"{root}/{block['file']}") as stream:
                tokens = np.frombuffer(
                    stream.read_at(
                        count * bytes_per_token, block["offset"] * bytes_per_token
                    ),
                    id_dtype,
                )
            ends = block["offset"] + np.flatnonzero(tokens == separator)
            if block["offset"] + count == block["total"] and tokens[-1] != separator:
                ends = np.append(ends, block["total"])
            yield pa.RecordBatch.from_pylist([block | {"ends": ends}])

    files = spark.read.format("binaryFile").load(location.path)
    blocks = (
        files.selectExpr(
            "substring_index(path, '/', -1) AS file",
            f"length div {bytes_per_token} AS total",
        )
        .filter("total > 0")
        .withColumn(
            "offset", F.expr(f"explode(sequence(0L, total - 1, {block_tokens}))")
        )
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "file string, total bigint, offset bigint, ends array<bigint>"
    return _blocks_to_documents(
        materialize(
            blocks.repartition(num_partitions, "file", "offset").mapInArrow(
                find_document_ends, schema
            )
        )
    )


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    """Expand each block's ``ends`` offsets into one row per document.

    A prefix scan over two summary values per block gives the number of documents that end before the block
    and the end offset of the last one, which may be any number of blocks earlier.
    """
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.selectExpr(
        "file", "offset", "size(ends) AS found", "array_max(ends) AS last_end"
    )
    prefix_stats = summaries.select(
        "file",
        "offset",
        F.coalesce(F.sum("found").over(preceding_blocks), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    spans_sql = """transform(ends, (stop, i) -> struct(
        documents_before + i AS ordinal, if(i = 0, end_before, ends[i - 1]) + 1 AS start, stop AS stop))"""
    return (
        blocks.join(prefix_stats, ["file", "offset"])
        .selectExpr("file", "total", f"inline({spans_sql})")
        .selectExpr(
            "file",
            "ordinal",
            "start",
            "stop - start AS n_tokens",
            "stop < total AS terminated",
        )
    )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
