"""Column expressions for slicing and tokenizing post text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break spaces and the separators U+001C to U+001F.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"

# A topic model term: two or more letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Stop words, in the order in which they are removed.
FILLER_WORDS = ("a", "is", "it", "an")


def range_bounds(text_range: Column | str) -> tuple[Column, Column]:
    """Return the start and stop of a ``[start, stop)`` array, with null for a missing element."""
    return F.get(text_range, 0), F.get(text_range, 1)


def slice_text(text: Column, start: Column, stop: Column) -> Column:
    """Return ``text[start:stop]`` with Python slice semantics, in code points; null if any argument is null."""
    length, zero = F.length(text), F.lit(0)

    def normalize_index(bound: Column) -> Column:
        return (
            F.when(bound < 0, F.greatest(bound + length, zero))
            .when(bound >= 0, F.least(bound, length))
            .cast("int")
        )

    start_index = normalize_index(start)
    return F.substr(text, start_index + 1, normalize_index(stop) - start_index)


def display_text(text: str = "text", text_range: str = "display_text_range") -> Column:
    """Extract the visible part of a post, excluding leading handles and any trailing media link."""
    return slice_text(F.col(text), *range_bounds(text_range))


def split_on_white_space(text: Column | str) -> Column:
    """Split the text on runs of whitespace. The first and last tokens may be empty."""
    return F.split(text, WHITESPACE_PATTERN)


def lower_pieces(text: Column | str) -> Column:
    """Lowercase the text and split it on single spaces. Tokens keep their punctuation and newlines."""
    return F.split(F.lower(text), " ")


def model_terms(text: Column | str) -> Column:
    """Extract the terms for the topic model, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def without_filler_words(text: Column | str) -> Column:
    """Lowercase the text and remove each stop word that has a space on both sides."""
    stripped = F.lower(text)
    for word in FILLER_WORDS:
        stripped = F.replace(stripped, F.lit(f" {word} "), F.lit(" "))
    return stripped
