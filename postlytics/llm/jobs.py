"""Jobs that apply the corpus operators to the :mod:`.tables` in an input directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.values import collection_literal
from postlytics.llm import (
    decontamination,
    language,
    mixing,
    secret_scan,
    vocabularies,
    whitening,
)
from postlytics.llm.embedding_dedup import embedding_groups
from postlytics.llm.license_scan import scan_licenses
from postlytics.llm.line_dedup import deduplicate_lines
from postlytics.llm.near_duplicates import near_duplicate_groups
from postlytics.llm.neighbours import nearest_neighbours
from postlytics.llm.pseudonyms import pseudonymize
from postlytics.llm.tables import read_benchmark, read_documents, read_embeddings
from postlytics.llm.token_alignment import CorpusAlignment
from postlytics.llm.token_files import scan_token_files, write_token_files
from postlytics.llm.vectors import IS_FINITE
from postlytics.sources.stored import StoredTable
from postlytics.sources.workspace import materialize, output_folder

logger = logging.getLogger(__name__)

# Spark redacts config values whose key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.postlytics.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "public key for trials"

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


def pseudonymized_texts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace card numbers, phone numbers, addresses and dates with format-preserving pseudonyms.

    The key is read from ``spark.postlytics.pseudonym.secret``. If it is unset, a public demo key is used and
    the job refuses to write its output.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        if output_dir is not None:
            raise ValueError(f"Set {PSEUDONYM_KEY_SETTING} before storing pseudonyms.")
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    texts = pseudonymize(
        read_documents(spark, input_dir).select("doc_id", "text"), key
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(pseudonyms)) AS n_pseudonyms",
        "array_join(sort_array(array_distinct(pseudonyms.kind)), ',') AS kinds",
    )
    if output_dir is None:
        return texts
    return StoredTable(
        output_folder(spark, output_dir) / "pseudonymized_texts"
    ).replace(texts)


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and flag one per group to keep."""
    return near_duplicate_groups(
        read_documents(spark, input_dir), shingle_words=2, threshold=0.8
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are ``held_out`` from training to measure accuracy."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true) AS held_out")
    docs = read_documents(spark, input_dir).select("doc_id", held_out, "text", "lang")
    model = language.train(docs.filter("NOT held_out"))
    return language.with_language(docs.drop("lang"), model).drop("text")


def export_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    vocabulary: str = "byte_bpe_multi_50k.tiktoken",
) -> DataFrame:
    """Write all documents as flat token files for training, in a new ``tokens`` directory.

    Writes and returns ``token_order``, which maps each document to its file and its ordinal in that file.
    """
    folder = output_folder(spark, output_dir)
    encoding = vocabularies.load_encoding(vocabulary)
    token_order = write_token_files(
        read_documents(spark, input_dir), (folder / "tokens").path, encoding
    )
    return StoredTable(folder / "token_order").replace(token_order)


def token_counts(
    spark: SparkSession, input_dir: str, separator: int = 50_256, id_bytes: int = 2
) -> DataFrame:
    """Count tokens per document in a directory of unindexed flat token files."""
    return scan_token_files(spark, input_dir, separator, f"<u{id_bytes}")


def document_secrets(
    spark: SparkSession, input_dir: str, min_length: int = 16
) -> DataFrame:
    """List the credential spans in each document, with counts and a digest of the rule-based matches."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    rule_matches = f"filter(secrets, s -> s.kind IN {tuple(secret_scan.RULES)})"
    return secret_scan.find_secrets(
        read_documents(spark, input_dir), min_length=min_length
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in secret_scan.RULES
        ),
        f"sha2({format_spans_sql(rule_matches)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with the licences that it mentions or whose notice it contains.

    The ``base`` columns cover name mentions only. ``score`` is the highest notice containment, or 0.
    """

    def format_labels_sql(labels: str) -> str:
        return f"array_join(sort_array(array_distinct({labels})), ',')"

    return scan_licenses(read_documents(spark, input_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        f"{format_labels_sql('mentions.label')} AS base_labels",
        f"{format_labels_sql('concat(mentions.label, notices.label)')} AS labels",
        "coalesce(array_max(notices.containment), 0) AS score",
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    docs = read_documents(spark, input_dir)
    hits = decontamination.find_benchmark_hits(docs, read_benchmark(spark, input_dir))
    return decontamination.contamination_report(docs, hits)


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within an edit distance of two."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    return deduplicate_lines(docs).selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed_lines"
    )


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.98, and flag which to keep."""
    return embedding_groups(read_embeddings(spark, input_dir), threshold=0.98)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the words used per document in a mix with round-robin source weights of 5, 2 and 1."""
    docs = read_documents(spark, input_dir)
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).usage()


def whitened_embeddings(
    spark: SparkSession, input_dir: str, components: int = 4
) -> DataFrame:
    """Project each embedding onto the leading principal components, scaled to unit variance.

    Vectors are first quantized by rounding down to multiples of 1/256. The model is fitted to the ``n``
    distinct vectors so that duplicates do not bias it. ``deviation`` is n squared times a vector's squared
    distance from their mean. It is exact, or null on 64-bit overflow.
    """
    quantize_sql = "transform(embedding, x -> floor(256 * double(x))) AS embedding"
    quantized = (
        read_embeddings(spark, input_dir)
        .filter(IS_FINITE)
        .selectExpr("vec_id", quantize_sql)
    )
    distinct = materialize(quantized.select("embedding").distinct())
    model = whitening.fit_whitening(distinct).leading(components)

    entries = distinct.filter(F.size("embedding") == len(model.mean)).select(
        F.posexplode("embedding")
    )
    totals = sorted(entries.groupBy("pos").agg(F.try_sum("col")).collect())
    n = F.lit(model.count).cast("bigint")
    sums = collection_literal([total for _, total in totals], "array<bigint>")
    offsets = F.zip_with(
        "embedding", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        offsets, n * 0, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    return (
        whitening.whiten(quantized, model)
        .select("vec_id", "whitened", deviation.alias("deviation"))
        .select("vec_id", "deviation", F.posexplode_outer("whitened"))
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            F.expr("pos + 1 AS component"),
            n.alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(
                collection_literal(model.explained.tolist(), "array<double>"), "pos"
            ).alias("explained"),
            F.lit(whitening.identity_error(distinct, model))
            .cast("double")
            .alias("identity_error"),
        )
    )


def export_whitened(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    components: int | None = None,
) -> DataFrame:
    """Write the embeddings with their whitened vectors, using all or only the leading principal components.

    The first run that fits at least one component saves its ``whitening_model``. Later runs with the same
    output directory reuse it, so that new embeddings and search queries are projected into the same space.
    """
    folder = output_folder(spark, output_dir)
    embeddings = read_embeddings(spark, input_dir)
    model_table = StoredTable(folder / "whitening_model")
    if model_table.current() is not None:
        model = whitening.WhiteningModel.load(model_table)
    elif len((model := whitening.fit_whitening(embeddings)).variances):
        model.save(model_table)
    whitened = whitening.whiten(
        embeddings, model if components is None else model.leading(components)
    )
    return StoredTable(folder / "whitened").replace(whitened)


def embedding_neighbours(
    spark: SparkSession, input_dir: str, top: int = 20, every: int = 20
) -> DataFrame:
    """Find the ``top`` neighbours by inner product for each embedding whose id is a multiple of ``every``."""
    embeddings = read_embeddings(spark, input_dir)
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % every == 0), top
    )


def tokenizer_alignment(
    spark: SparkSession,
    input_dir: str,
    byte_level: str = "byte_bpe_50k.json",
    sentencepiece: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and report how common its alignments are in the corpus.

    Each tokenizer is given as a path or as a file name in ``TOKENIZER_DIR``.
    """
    alignment = CorpusAlignment(
        read_documents(spark, input_dir),
        vocabularies.byte_level_vocabulary(byte_level),
        vocabularies.sentencepiece_vocabulary(sentencepiece),
    )
    digest = F.expr("if(groups = '', '', sha2(groups, 256))")
    return alignment.report().withColumn("groups_sha256", digest).drop("groups")
