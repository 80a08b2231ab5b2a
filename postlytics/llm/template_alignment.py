"""Compare a benchmark item with a text word by word, at the candidate offsets produced by a join."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from postlytics.llm.question_templates import (
    LITERAL,
    NAME,
    NUMBER,
    FULL_WORD_WEIGHT,
    Words,
    window_coverage_mask,
    window_sums,
)


@dataclass(frozen=True)
class TemplateAligner:
    """Finds the words of an item that a text repeats. Hashes in ``common`` do not count as rare words."""

    window: int
    min_rare_words: int
    common: frozenset[int]

    def match(
        self, item: Words, text: Words, offsets: Iterable[int], exact_only: bool
    ) -> dict | None:
        """Return match statistics over all offsets, or None. ``exact_only`` requires a full verbatim copy."""
        covered = np.zeros(len(item), bool)
        match_starts = []
        reparameterized = False
        for offset in offsets:
            start = max(-offset, 0)
            stop = min(len(item), len(text) - offset)
            item_span = item[start:stop]
            text_span = text[start + offset : stop + offset]
            width = len(item) if exact_only else min(len(item), self.window)
            is_equal = item_span.values == text_span.values
            matched = window_coverage_mask(
                window_sums(is_equal, width) == width, width, len(is_equal)
            )
            if not exact_only and not is_equal.all():
                matched |= self._template_matches(item_span, text_span, matched, width)
            if matched.any():
                covered[start:stop] |= matched
                match_starts.append(start + offset + matched.argmax())
                reparameterized |= not is_equal[matched].all()
        if not match_starts:
            return None
        return {
            "matched_words": -(-int(item.shares[covered].sum()) // FULL_WORD_WEIGHT),
            "coverage": covered.mean(),
            "reparameterized": reparameterized,
            "first_word": min(match_starts),
        }

    def _template_matches(
        self, item: Words, text: Words, verbatim: np.ndarray, width: int
    ) -> np.ndarray:
        """Flag words in template-matching windows with consistent slots, given enough lexical overlap."""
        empty_mask = np.zeros(len(item), bool)
        window_matches = window_sums(item.template == text.template, width) == width
        if not (window_matches & item.mixed_windows(width)).any():
            return empty_mask
        slots = np.flatnonzero(
            (window_coverage_mask(window_matches, width, len(item)) | verbatim)
            & (item.kinds != LITERAL)
        )
        old = item.values[slots]
        new = text.values[slots]
        conflicts = empty_mask.copy()
        conflicts[slots] = _has_multiple_values(old, new) | (
            _has_multiple_values(new, old) & (item.kinds[slots] == NAME)
        )
        matched = (
            window_coverage_mask(
                window_matches & (window_sums(conflicts, width) == 0), width, len(item)
            )
            | verbatim
        )

        # Exclude numbers from the lexical overlap because they match by chance too often.
        unchanged = matched & (item.values == text.values) & (item.kinds != NUMBER)
        is_literal = item.kinds == LITERAL
        overlap = (unchanged & is_literal).sum() + len(
            set(item.values[unchanged & ~is_literal])
        )
        rare_words = set(item.values[unchanged].tolist()) - self.common
        return (
            matched
            if 2 * overlap >= width and len(rare_words) >= self.min_rare_words
            else empty_mask
        )


def _has_multiple_values(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that map to more than one distinct value."""
    _, first_indices, key_ids = np.unique(keys, return_index=True, return_inverse=True)
    return np.isin(key_ids, key_ids[values != values[first_indices][key_ids]])
