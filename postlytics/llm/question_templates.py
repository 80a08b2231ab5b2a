"""Normalize texts into templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlytics.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    window_hashes,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English function words, which are not names even when capitalized at the start of a sentence.
FUNCTION_WORDS = """a about after all an and any are as at be before between but by can could did do does
each for from had has have he her here his how i if in into is it its many much my no not of on or our she
should so some than that the their then there these they this those to was we were what when where which
while who whom whose why with would you your""".split()

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen""".split()

# Units of length, mass, volume, time, speed, temperature, money and data. A trailing "s" is optional.
UNITS = """mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches
foot feet ft yard mile mg kg milligram gram kilogram ounce oz pound lb ton tonne ml milliliter millilitre
liter litre cup pint quart gallon second minute hour day week month year mph kph degree celsius fahrenheit
kelvin cent dollar euro yen rupee usd eur percent byte kb mb gb tb""".split()

# In scripts without spaces, each character is a token weighted as a fraction of a word, in twelfths. A word
# averages about 1.5 characters in Chinese and Japanese, and 4 in Southeast Asian scripts.
FULL_WORD_WEIGHT = 12
_UNSPACED_SCRIPT_WEIGHTS = {
    r"\p{Han}\p{Hiragana}\p{Katakana}ー": 8,
    r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}": 3,
}
_PUNCTUATION_OR_UNSPACED = (
    rf"[^\x00-\x7F\pL\pM\pN]|([{''.join(_UNSPACED_SCRIPT_WEIGHTS)}])"
)
_SYMBOL_OR_UNSPACED = rf"([\n\pP\pS{''.join(_UNSPACED_SCRIPT_WEIGHTS)}])|[^ \pL\pM\pN]"

# An item is short if it is below all three thresholds: non-numeric words, letters, and total words.
_FEW_WORDS, _FEW_LETTERS, _FEW_NUMBERS = 4, 20, 13

_PLACEHOLDERS = splitmix64(np.arange(1, 5, dtype=np.uint64))

# Character class of each UTF-8 byte, after non-ASCII punctuation has been replaced with spaces.
_GAP, _LETTER, _DIGIT = range(3)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if code > 127 or chr(code).isalpha()
        else _DIGIT if chr(code).isdigit() else _GAP
    )
    for code in range(256)
)
# Variant that treats symbols as tokens, after they have been padded with spaces.
_CLASSES_WITH_SYMBOLS = bytes(
    _GAP if code == 32 else byte_class or _LETTER
    for code, byte_class in enumerate(_BYTE_CLASSES)
)


@dataclass(frozen=True)
class Words:
    """A word sequence. ``values`` are hashes of the lowercased words, and ``kinds`` mark template slots.

    ``shares`` holds each word's weight, where ``FULL_WORD_WEIGHT`` is one full word.
    """

    values: np.ndarray
    kinds: np.ndarray
    shares: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, span: slice) -> "Words":
        return Words(self.values[span], self.kinds[span], self.shares[span])

    @property
    def template(self) -> np.ndarray:
        """The word hashes, with each slot replaced by its typed placeholder."""
        return np.where(self.kinds == LITERAL, self.values, _PLACEHOLDERS[self.kinds])

    def window_keys(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the verbatim and template hashes of each sliding window, indexed by start position."""
        return window_hashes(self.values, width), window_hashes(self.template, width)

    def mixed_windows(self, width: int) -> np.ndarray:
        """Return a mask of the windows that contain both a slot and a literal word."""
        slot_counts = window_sums(self.kinds != LITERAL, width)
        return (slot_counts > 0) & (slot_counts < width)


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenized texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` in ``words``."""

    bounds: np.ndarray
    words: Words

    def of_text(self, index: int) -> Words:
        """Return the words of the text at ``index``."""
        return self.words[self.bounds[index] : self.bounds[index + 1]]

    def within_one_text(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and text indices of the windows that do not cross a text boundary."""
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        in_bounds = starts + width <= self.bounds[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]


def window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the flags set in each sliding window, indexed by start position."""
    prefix_sums = lengths_to_offsets(flags)
    return prefix_sums[width:] - prefix_sums[:-width]


def window_coverage_mask(
    window_mask: np.ndarray, width: int, length: int
) -> np.ndarray:
    """Return a mask over ``length`` words marking those covered by at least one selected window."""
    starts = np.flatnonzero(window_mask)
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        starts + width, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def tokenize_items(texts: pa.Array) -> list[tuple[Words, bool]]:
    """Return the search tokens for each benchmark item, and whether the item is *short*.

    A short item, such as ``12 + 35 = ?``, has fewer than 13 words, 4 non-numeric words and 20 letters.
    Its words alone could match by chance, so its symbols are included. If it still has fewer than 4 tokens,
    the surrounding line breaks are included too, so it only matches a full line.
    """
    words_only = tokenize(texts)
    with_symbols = tokenize(texts, symbols=True)
    n_letters = pc.count_substring_regex(texts.fill_null(""), r"[\pL\pM]").to_pylist()

    def select_search_tokens(index: int) -> tuple[Words, bool]:
        words = words_only.of_text(index)
        line = with_symbols.of_text(index)
        n_non_numeric = words.shares[words.kinds != NUMBER].sum() / FULL_WORD_WEIGHT
        has_enough_words = words.shares.sum() >= _FEW_NUMBERS * FULL_WORD_WEIGHT
        if (
            np.ceil(n_non_numeric) >= _FEW_WORDS
            or n_letters[index] >= _FEW_LETTERS
            or has_enough_words
            or len(line) == 2
        ):
            return words, False
        return (line if len(line) - 2 < _FEW_WORDS else line[1:-1]), True

    return list(map(select_search_tokens, range(len(texts))))


def tokenize(texts: pa.Array, symbols: bool = False) -> Tokens:
    """Split texts into letter sequences and numbers such as ``1,250.5``, dropping punctuation.

    Every capitalized word except a function word is classified as a name, even at the start of a sentence.
    This makes classification independent of context, so a question has the same template wherever it
    appears. For the same reason, scripts without spaces between words are split into single characters.

    With ``symbols``, symbols and line breaks are also tokens, and each text is wrapped in line breaks.
    """
    texts = texts.cast(pa.string()).fill_null("")
    if symbols:
        texts = pc.binary_join_element_wise(
            "", pc.utf8_trim_whitespace(texts), "", "\n"
        )
    normalized = pc.replace_substring_regex(
        texts, _SYMBOL_OR_UNSPACED if symbols else _PUNCTUATION_OR_UNSPACED, r" \1 "
    )
    encoded = normalized.cast(pa.large_binary()).to_pylist()
    stream = b" ".join([b"", *encoded, b""])
    data = np.frombuffer(stream, np.uint8)
    class_table = _CLASSES_WITH_SYMBOLS if symbols else _BYTE_CLASSES
    classes = np.frombuffer(stream.translate(class_table), np.uint8).copy()
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    classes[between_digits[np.isin(data[between_digits], list(b".,"))]] = _DIGIT

    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    is_word_start = classes[boundaries[:-1]] != _GAP
    starts = boundaries[:-1][is_word_start]
    lengths = np.diff(boundaries)[is_word_start]
    buffers = pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(
        data[classes != _GAP]
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    hashes, kinds = _classify_words(words.dictionary)
    codes = words.indices.to_numpy()
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return Tokens(
        offsets,
        Words(
            hashes[codes], kinds[codes], _compute_word_weights(words.dictionary)[codes]
        ),
    )


def _compute_word_weights(words: pa.Array) -> np.ndarray:
    matches = (
        pc.match_substring_regex(words, f"^[{scripts}]")
        for scripts in _UNSPACED_SCRIPT_WEIGHTS
    )
    masks = [match.to_numpy(zero_copy_only=False) for match in matches]
    return np.select(
        masks, list(_UNSPACED_SCRIPT_WEIGHTS.values()), FULL_WORD_WEIGHT
    ).astype(np.int8)


def _classify_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowered = pc.utf8_lower(words)
    singular = pc.ascii_rtrim(lowered, "s")
    is_unit = pc.is_in(singular, pc.ascii_rtrim(pa.array(UNITS), "s"))
    is_number = pc.or_(
        pc.utf8_is_digit(pc.utf8_slice_codeunits(words, 0, 1)),
        pc.is_in(lowered, pa.array(NUMBER_WORDS)),
    )
    masks = [
        mask.to_numpy(zero_copy_only=False)
        for mask in (is_number, is_unit, pc.utf8_is_title(words))
    ]
    kinds = np.select(masks, [NUMBER, UNIT, NAME], LITERAL).astype(np.int8)
    return hash_strings(pc.if_else(is_unit, singular, lowered)), kinds
