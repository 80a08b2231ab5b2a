"""Classify posts by their prefix and extract the handles they refer to.

The three handle extractors intentionally use different rules. None of them normalizes case or strips
punctuation: handles are returned exactly as typed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.text import split_on_white_space

# Prefixes that identify a retweet, a public address and a reply.
RETWEET_PREFIX = "RT @"
PUBLIC_PREFIX = ".@"
REPLY_PREFIX = "@"

# Placeholder for a missing handle in the harvested data.
MISSING_HANDLE = "null"


def is_retweet(text: Column) -> Column:
    """Check whether the text is a retweet; false for null text."""
    return text.isNotNull() & text.startswith(RETWEET_PREFIX)


def is_public_address(text: Column) -> Column:
    """Check whether the text starts with a ``.@`` mention, visible to all followers; false for null text."""
    return text.isNotNull() & text.startswith(PUBLIC_PREFIX)


def is_reply(text: Column) -> Column:
    """Check whether the text starts with a handle; false for null text."""
    return text.isNotNull() & text.startswith(REPLY_PREFIX)


def tweet_kind(text: Column) -> Column:
    """Classify the text as ``retweet``, ``public``, ``reply`` or ``other``."""
    return (
        F.when(is_retweet(text), "retweet")
        .when(is_public_address(text), "public")
        .when(is_reply(text), "reply")
        .otherwise("other")
    )


def is_valid_handle(handle: Column) -> Column:
    """Check that the handle is neither null nor the ``MISSING_HANDLE`` placeholder."""
    return handle.isNotNull() & (handle != MISSING_HANDLE)


def retweet_source(text: Column) -> Column:
    """Extract the retweeted handle, up to the first ``": "`` or space; null for other posts."""
    before_colon = F.substring_index(_strip_prefix(text, RETWEET_PREFIX), ": ", 1)
    return F.when(
        text.startswith(RETWEET_PREFIX), F.substring_index(before_colon, " ", 1)
    )


def retweet_body(text: Column) -> Column:
    """Extract the retweeted text after the ``": "`` or space that ends the handle; null for other posts."""
    after_prefix = _strip_prefix(text, RETWEET_PREFIX)
    body = F.substr(after_prefix, F.length(F.substring_index(after_prefix, " ", 1)) + 2)
    return F.when(text.startswith(RETWEET_PREFIX), body)


def public_target(text: Column) -> Column:
    """Extract the publicly addressed handle, up to the first space; null for other posts."""
    target = F.substring_index(_strip_prefix(text, PUBLIC_PREFIX), " ", 1)
    return F.when(text.startswith(PUBLIC_PREFIX), target)


def typed_handles(text: Column) -> Column:
    """Extract all words that start with ``@``, keeping the ``@``, the original order and duplicates."""
    return F.filter(split_on_white_space(text), lambda word: word.startswith("@"))


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))
