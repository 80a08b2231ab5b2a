"""SQL expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.operators.joins import sparse_lookup_join


def let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, and then ``body`` with the bindings in scope.

    Spark does not eliminate common subexpressions inside a lambda, but it evaluates the argument only once.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def array_slice_sql(array: str, start: str, length: str | int) -> str:
    """Build SQL to slice one or more array elements from a zero-based start; out-of-bounds elements are null.

    Avoids Spark's ``slice``, which copies the whole array on every call inside a lambda.
    """
    return f"transform(sequence({start}, {start} + {length} - 1), item -> get({array}, int(item)))"


def document_key() -> Column:
    """Return a ``document`` key that tolerates null or duplicate ids and sorts by ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("document")


def pack_rows(docs: DataFrame, key: Column | str) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(key, F.struct("*").alias("row"))


def deduplicate_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``document`` key, given a narrow table with every row's key.

    Only rows with duplicate keys are shuffled.
    """
    duplicate_keys = keys.groupBy("document").count().filter("count > 1")
    rows = sparse_lookup_join(
        pack_rows(docs, document_key()), duplicate_keys, "document", "left"
    )
    deduplicated = rows.filter("count > 1").dropDuplicates(["document"])
    return rows.filter("count IS NULL").union(deduplicated).select("row.*")
