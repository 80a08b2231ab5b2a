"""Remove exact and near-duplicate lines across a corpus, using only built-in SQL functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.values import prevent_inlining, sql_string
from postlytics.llm.edit_join import similar_pairs
from postlytics.llm.expressions import document_key, let, pack_rows
from postlytics.operators.joins import sparse_lookup_join
from postlytics.sources.workspace import materialize

_NEWLINE = sql_string("\n")
_TRIM_CHARACTERS = " \t\r"


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 10, length_per_edit: int = 10
) -> DataFrame:
    """Remove lines from each ``text`` that are identical or similar to an earlier line in the corpus.

    Adds the zero-based indexes of those lines as ``removed_lines``. Lines are split on line feeds, trimmed,
    and compared in full using a 128-bit hash. Two lines are similar if their edit distance is at most
    ``max_edits`` and the shorter has at least ``length_per_edit`` characters per edit. Lines shorter than
    ``min_length`` with no letters or digits are always kept, because blank lines and brackets are formatting.

    The corpus is ordered by ``doc_id`` (nulls first), with ties broken by text hash. Every input row is
    returned. Rows with the same id and text are treated as one document and get the same result. Null
    text stays null, and text with all lines removed becomes an empty string. Other columns pass through,
    except that an existing ``removed_lines`` column is overwritten.
    """
    # Compute the key in a separate select to avoid rehashing the full text for every exploded line.
    texts = docs.select(document_key(), "text")
    raw_lines = texts.selectExpr(
        "document", f"posexplode(split(text, {_NEWLINE})) AS (number, raw)"
    )
    trimmed = prevent_inlining(F.btrim("raw", F.lit(_TRIM_CHARACTERS)))
    lines = raw_lines.select(
        F.struct("document", "number").alias("id"), trimmed.alias("line")
    )
    lines = lines.filter(
        F.expr(_min_length_sql(min_length)) | F.col("line").rlike(r"[\p{L}\p{N}]")
    )
    duplicate_ids = _find_exact_duplicates(lines)
    if max_edits:
        fuzzy_matches = similar_pairs(
            lines, max_edits, every_pair=False, length_per_edit=length_per_edit
        )
        duplicate_ids = duplicate_ids.union(fuzzy_matches.select("later"))
    removals = duplicate_ids.groupBy("id.document").agg(
        F.expr("sort_array(collect_set(id.number)) AS cuts")
    )

    deduplicated_text_sql = let(
        f"array_join(transform(array_except(sequence(0, size(lines) - 1), cuts), i -> lines[i]), {_NEWLINE})",
        lines=f"split(row.text, {_NEWLINE})",
    )
    row = F.col("row").withField(
        "text", F.expr(f"if(cuts IS NULL, row.text, {deduplicated_text_sql})")
    )
    row = row.withField("removed_lines", F.expr("coalesce(cuts, array())"))
    rows = sparse_lookup_join(
        pack_rows(docs, document_key()), removals, "document", "left"
    )
    return rows.select(row.alias("row")).select("row.*")


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the ``id`` of every occurrence of a line except the first."""
    hashes = materialize(
        lines.selectExpr("id", "struct(xxhash64(line), xxhash64(1, line)) AS digest")
    )
    first_ids = (
        hashes.groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        sparse_lookup_join(hashes, first_ids.drop("n"), "digest")
        .filter("id != first")
        .select("id")
    )


def _min_length_sql(min_length: int) -> str:
    # A character is at most four bytes, so check the byte length first: it does not require a scan.
    return f"octet_length(line) >= {4 * min_length} OR length(line) >= {min_length}"
