"""Find licence notices by an exact set-similarity join of text blocks with templates, in built-in SQL.

Blocks are sliding windows of words, twice as long as the longest template and with 50% overlap, so a
notice always fits in one block regardless of line wrapping. A block matches a template if it contains
at least a threshold fraction of the template's distinct tokens. Tokens are word bigrams, so a short
notice does not match when its words are merely scattered across a block.

The join follows PPJoin (Xiao et al., WWW 2008). Tokens are sorted by ascending frequency across all
blocks in the corpus. A matching block must contain one of the template's first few tokens (prefix
filter) and enough tokens after it (positional filter). These filters produce no false negatives, and the
texts are read once and never shuffled.
"""

import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.values import collection_literal, prevent_inlining, sql_string
from postlytics.llm.license_notices import PHRASES, TEMPLATES
from postlytics.sources.tables import create_small_table
from postlytics.sources.workspace import materialize

# After lowercasing A-Z, a word is a run of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan each full ``text`` and return its ``doc_id``, ``n_words``, licence ``mentions`` and ``notices``.

    ``mentions`` has a ``(start, label)`` for each occurrence of a phrase as consecutive words.
    ``notices`` has a ``(start, template, label, containment)`` for each matching pair of block and ``(label,
    text)`` template, so tied and overlapping matches are all retained. Word and template indices are
    zero-based.

    There is one output row per input row, including duplicates and null ids. Null text is treated as
    empty. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    tokenized = [
        (label, list(map(" ".join, pairwise(_split_words(text)))))
        for label, text in templates
    ]
    if (
        not tokenized
        or not all(tokens for _, tokens in tokenized)
        or not all(map(_split_words, phrases))
    ):
        raise ValueError(
            "The scan needs a template. Every template needs two words, and every phrase one."
        )
    vocabulary = {token for _, tokens in tokenized for token in tokens}
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    words = prevent_inlining(F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0))
    scanned = materialize(
        docs.select("doc_id", words.alias("words")).selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            "bigint(size(words)) AS n_words",
            f"{_mentions_sql(phrases)} AS mentions",
            f"{_known_tokens_sql(vocabulary)} AS known",
        )
    )
    blocks = materialize(
        _build_token_blocks(
            scanned, stride=max(len(tokens) + 1 for _, tokens in tokenized)
        )
    )
    notices_agg = F.expr(
        "sort_array(collect_list(struct(start, template, label, containment))) AS notices"
    )
    return (
        scanned.drop("known")
        .join(
            _containment_join(blocks, tokenized, threshold)
            .groupBy("row")
            .agg(notices_agg),
            "row",
            "left",
        )
        .selectExpr(
            "doc_id", "n_words", "mentions", "coalesce(notices, array()) AS notices"
        )
    )


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_TO_LOWER))


def _to_sql_list(words: Iterable[str]) -> str:
    return ", ".join(map(sql_string, words))


def _mentions_sql(phrases: Mapping[str, str]) -> str:
    mention_arrays = ["CAST(array() AS array<struct<start: bigint, label: string>>)"]
    for phrase, label in phrases.items():
        phrase_words = _split_words(phrase)
        is_match = " AND ".join(
            f"get(words, i + {n}) = {sql_string(word)}"
            for n, word in enumerate(phrase_words)
        )
        starts = f"filter(sequence(0, size(words) - 1), i -> {is_match})"
        mentions = f"transform({starts}, i -> struct(bigint(i) AS start, {sql_string(label)} AS label))"
        mention_arrays.append(
            f"if(array_contains(words, {sql_string(phrase_words[-1])}), {mentions}, array())"
        )
    return f"sort_array(concat({', '.join(mention_arrays)}))"


def _known_tokens_sql(vocabulary: set[str]) -> str:
    """Build SQL that returns ``(place, token)`` for each bigram of ``words`` in the template vocabulary."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})
    token = "concat(get(words, i), ' ', get(words, i + 1))"
    is_known = f"get(words, i) IN ({_to_sql_list(first_words)}) AND {token} IN ({_to_sql_list(sorted(vocabulary))})"
    positions = f"filter(sequence(0, size(words) - 1), i -> {is_known})"
    return f"transform({positions}, i -> struct(i AS place, {token} AS token))"


def _build_token_blocks(scanned: DataFrame, stride: int) -> DataFrame:
    """Return the ``row``, ``start`` and distinct ``tokens`` of each block in which a vocabulary token starts."""
    starts = f"explode(array(place div {stride} * {stride}, (place div {stride} - 1) * {stride})) AS start"
    return (
        scanned.selectExpr("row", "n_words", "inline(known)")
        .selectExpr("*", starts)
        .filter(f"start = 0 OR start > 0 AND start < n_words - {stride}")
        .groupBy("row", "start")
        .agg(F.collect_set("token").alias("tokens"))
    )


def _containment_join(
    blocks: DataFrame, templates: list[tuple[str, list[str]]], threshold: float
) -> DataFrame:
    """Return one row per matching block and template, with the template's ``containment`` score."""
    # Safe to collect: at most one row per distinct template token.
    frequency = dict(
        blocks.selectExpr("explode(tokens) AS token").groupBy("token").count().collect()
    )

    def sort_by_frequency(tokens: Iterable[str]) -> list[str]:
        return sorted(set(tokens), key=lambda token: (frequency.get(token, 0), token))

    prefix_index = []
    for template_id, (label, tokens) in enumerate(templates):
        sorted_tokens = sort_by_frequency(tokens)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(sorted_tokens))
        prefix = sorted_tokens[: len(sorted_tokens) - min_overlap + 1]
        prefix_index += [
            (
                token,
                len(sorted_tokens) - position,
                template_id,
                label,
                sorted_tokens,
                min_overlap,
            )
            for position, token in enumerate(prefix)
        ]
    schema = "token string, remaining int, template int, label string, wanted array<string>, needed int"

    # array_intersect preserves the order of its first argument.
    ordered_tokens = F.array_intersect(
        collection_literal(sort_by_frequency(frequency), "array<string>"), "tokens"
    )
    probes = (
        blocks.filter(
            f"exists(tokens, token -> token IN ({_to_sql_list(sorted({entry[0] for entry in prefix_index}))}))"
        )
        .select("row", "start", prevent_inlining(ordered_tokens).alias("tokens"))
        .selectExpr("*", "posexplode(tokens) AS (place, token)")
    )
    length_filter = "size(tokens) >= needed"
    positional_filter = "least(size(tokens) - place, remaining) >= needed"
    return (
        probes.join(
            F.broadcast(create_small_table(blocks.sparkSession, prefix_index, schema)),
            "token",
        )
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("shared", F.array_intersect("tokens", "wanted"))
        .filter("size(shared) >= needed AND get(shared, 0) = token")
        .selectExpr(
            "row",
            "start",
            "template",
            "label",
            "size(shared) / size(wanted) AS containment",
        )
    )
