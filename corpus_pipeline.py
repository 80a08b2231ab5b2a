"""Convert raw documents into training blocks: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage consumes the full output of the previous one. All stages except the last preserve their input
columns, and every stage returns an empty result for empty input. Texts are never truncated, regardless
of length.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import decontamination, language, mixing
from postlytics.llm.expressions import pack_rows
from postlytics.llm.jobs import SOURCE_WEIGHTS
from postlytics.llm.line_dedup import deduplicate_lines
from postlytics.llm.near_duplicates import drop_near_duplicates
from postlytics.llm.tables import read_benchmark, read_documents
from postlytics.sources.workspace import LoopState

logger = logging.getLogger(__name__)


def identify_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Train a language classifier on rows with a ``lang`` label and keep confidently classified texts.

    Drops texts that are null, empty, without letters, tied or ambiguous, or in an unknown script. Long texts
    are scored on all of their n-grams, and duplicate rows get the same result. If no row is labelled there is
    no training data, so the stage logs a warning and keeps every text that contains a letter.
    """
    model = language.train(docs)
    if not model.languages:
        logger.warning(
            "No document has a language label, so none is rejected for its language."
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.filter_by_language(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, and drop documents that become blank as a result.

    The first occurrence is kept, in ascending id order. ``n_chars`` is recomputed for modified texts. Rows
    with no removed lines are unchanged, including null and empty ones. Lines are compared in full regardless
    of length, and duplicate rows get the same result.
    """
    deduplicated = deduplicate_lines(
        pack_rows(docs, "doc_id").withColumn("text", F.col("row.text"))
    )
    is_modified = F.size("removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        deduplicated.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per group.

    Line deduplication reduces a near-duplicate to only the lines that differ, so both the current texts and
    the originals in the ``documents`` table are compared, using all of their shingles. Duplicate rows are
    kept once. Rows with a null id, or with null or empty text, are not grouped and are always kept.
    """
    return drop_near_duplicates(
        docs, shingle_words=5, threshold=0.8, uncut=read_documents(spark, input_dir)
    )


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop every row that contains an item from the ``benchmark`` table anywhere in its full text.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    hits = decontamination.find_benchmark_hits(docs, read_benchmark(spark, input_dir))
    return decontamination.drop_contaminated(docs, hits)


def mix_into_blocks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pack words into blocks and assign the blocks to shards, cycling source weights through 5, 2 and 1.

    The null source sorts last. All rows are included, but rows without words add nothing to a block. A long
    text spans as many blocks as it needs.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).blocks(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("source_mixing", mix_into_blocks),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, input_dir)
    state = LoopState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, input_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of training blocks."
    )
    parser.add_argument(
        "input_dir", help="folder with the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the blocks")
    arguments = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), arguments.input_dir).write.parquet(arguments.output_dir)
