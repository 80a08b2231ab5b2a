"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from pathlib import Path

import duckdb

from postlytics.sources.tables import create_small_table

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "count",
    "size",
    "kept",
    "value",
    "key",
    "result",
    "cuts",
    "_salt",
    "a.b",
)


def make_random_text(seed, num_words=60, alphabet=string.ascii_lowercase):
    """Generate a string of random words. Texts from different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with conflicting extra columns. Bare texts get their index as id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    df = create_small_table(spark, rows, schema).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(result, key="doc_id"):
    return {row[key]: row for row in result.collect()}


def run_reference_sql(input_dir, statement):
    """Run a SQL statement in DuckDB against an input folder's documents table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(input_dir) / "documents.parquet")).create_view(
            "documents"
        )
        return sorted(connection.sql(statement).fetchall())


def reference_connected_components(nodes, edges):
    """Map each node to the smallest id in its connected component, using naive relabelling."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
