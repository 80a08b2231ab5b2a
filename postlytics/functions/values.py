"""Helper expressions for numbers, ids and literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for a missing id in exported data.
NULL_STRINGS = ("", "null", "None", "nan")

ZERO_TOLERANCE = 1e-9


def null_if_missing(text: Column) -> Column:
    """Replace missing-value placeholder strings with null."""
    return F.when(~text.isin(*NULL_STRINGS), text)


def zero_if_negligible(value: Column) -> Column:
    """Replace near-zero values with 0 to remove the rounding error left by floating-point cancellation."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM as one JSON string and constant-folded during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_string(text: str) -> str:
    """Return a SQL expression for any string, hex-encoded so it needs no escaping under any parser setting."""
    return f"string(X'{text.encode().hex()}')"


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections reuse its result.

    Catalyst otherwise inlines the expression into each filter on it. Use at the top level of a ``select``.
    """
    return F.explode(F.array(value))
