"""Format-preserving pseudonyms for personal data, as one built-in expression over each text.

A value that passes its format's validation is written as a list of symbols, each below a radix, such
that every list stands for exactly one valid value. A keyed Feistel network permutes the lists, and the
result is written back in the layout of the original. So a pseudonym is as valid as the value was, equal
values get equal pseudonyms in all documents, different ones never collide, and the key undoes it all.
No lookup table or shuffle is needed.

Pseudonyms are not anonymity: small domains such as dates stay open to frequency analysis.
"""

import datetime
import hashlib
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.values import prevent_inlining, sql_string
from postlytics.llm.expressions import let

FEISTEL_ROUNDS = 12

# A value is no part of a longer number. Letters may touch it, as some scripts have no spaces.
_NUMBER_STARTS = r"(?<!\d)(?<!\d\.)"
_NUMBER_ENDS = r"(?!\.?\d)"

# Four or more groups of four digits, without the year of a date that follows them.
_DIGIT_GROUPS = rf"\d{{4}}(?:[ -]\d{{4}}{_NUMBER_ENDS}(?![-/]\d\d[-/]\d)){{3,}}+"

_MONTHS = "January February March April May June July August September October November December".split()


@dataclass(frozen=True)
class _PiiFormat:
    """One way to write a kind of value. All but ``kind`` and ``pattern`` is SQL.

    The SQL sees the matched ``value`` and its ``digits``; ``radices`` and ``written`` also see ``symbols``.
    A pattern never depends on a symbol, so it matches a pseudonym just where it matched the value.
    """

    kind: str
    pattern: str
    symbols: str
    written: str
    valid: str = "true"
    radices: str = "array_repeat(10, size(symbols))"
    tweak: str = "''"


def _replace_characters_sql(replacements: str, places: str = "[0-9]") -> str:
    """``value`` with the characters that match ``places`` replaced, in order."""
    pieces = f"zip_with(split(value, '{places}'), {replacements}, (gap, new) -> concat_ws('', gap, new))"
    return f"array_join({pieces}, '')"


def _email_format() -> _PiiFormat:
    """Letters and digits before the ``@`` change within their class. Case and domain stay."""
    in_name = "[A-Za-zÀ-ɏ0-9._%+-]"
    domain = r"(?:[\p{L}\p{N}-]{1,63}+\.){1,8}(?:[A-Za-z]{2,63}|\p{L}{2,63})"
    name = "regexp_extract_all(substring_index(value, '@', 1), '[A-Za-z0-9]', 0)"
    first_of_class = "CASE WHEN c >= 'a' THEN 97 WHEN c >= 'A' THEN 65 ELSE 48 END"
    characters = "regexp_extract_all(value, '[A-Za-z0-9]', 0)"
    changed = f"zip_with({characters}, symbols, (c, s) -> coalesce(chr({first_of_class} + s), c))"
    return _PiiFormat(
        "email",
        rf"(?<!{in_name}){in_name}{{1,64}}+@{domain}",
        symbols=f"transform({name}, c -> ascii(c) - {first_of_class})",
        radices=f"transform({name}, c -> if(c >= 'A', 26, 10))",
        written=_replace_characters_sql(changed, "[A-Za-z0-9]"),
        tweak="lower(substring_index(value, '@', -1))",
    )


def _luhn_checksum_sql(digits: str) -> str:
    """The remainder by ten that Luhn's test wants to be 0."""
    terms = f"transform(reverse({digits}), (d, i) -> if(i % 2 = 0, d, if(d > 4, 2 * d - 9, 2 * d)))"
    return f"(aggregate({terms}, 0, (total, term) -> total + term) % 10)"


def _extract_digits_sql(text: str) -> str:
    return f"transform(regexp_extract_all({text}, '[0-9]', 0), d -> int(d))"


def _card_format() -> _PiiFormat:
    """The first digit, which names the network, stays. The last one is set so that the Luhn sum does too.

    Sixteen digits keep the sum of each of their four groups in this way. Where a card stands among other
    groups of digits, the same four then pass the test before and after, which :func:`_cut_at_cards` needs.
    """
    width = "if(size(digits) = 16, 4, size(digits))"
    completed = let(
        f"array_append(head, pmod({_luhn_checksum_sql('slice(digits, n * width + 1, width)')} - open, 10))",
        head="slice(payload, n * (width - 1) + 1, width - 1)",
        open=_luhn_checksum_sql("array_append(head, 0)"),
    )
    groups = f"flatten(transform(sequence(0, int(size(digits) div width) - 1), n -> {completed}))"
    return _PiiFormat(
        "card",
        rf"(?<![A-Za-z])(?:[2-6]\d{{12,18}}|\d{{16}})|{_DIGIT_GROUPS}|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}",
        valid=f"{_luhn_checksum_sql('digits')} = 0",
        symbols=f"filter(digits, (d, i) -> i > 0 AND (i + 1) % {width} != 0)",
        written=let(
            _replace_characters_sql(groups),
            payload="array_prepend(symbols, digits[0])",
            width=width,
        ),
    )


def _split_card_numbers_sql(match: str) -> str:
    """A match as a list of values. Only a run of over four groups of digits is cut: around its cards.

    From left to right, any four groups that open with a network's digit and pass Luhn's test are a card.
    """
    four = [f"get({{0}}, i + {n})" for n in range(4)]
    is_card = f"left(part, 1) BETWEEN '2' AND '6' AND ({' + '.join(four).format('sums')}) % 10 = 0"
    card = let(
        "array(left(card, 19), substr(card, 20))",
        card=f"concat({', '.join(four).format('groups')})",
    )
    piece = (
        f"CASE roles[i] WHEN 'C' THEN {card} WHEN '-' THEN array(part) ELSE array() END"
    )
    cut = let(
        f"flatten(transform(groups, (part, i) -> {piece}))",
        groups=f"regexp_extract_all({match}, '[0-9]+.?', 0)",
        sums=f"transform(groups, part -> {_luhn_checksum_sql(_extract_digits_sql('part'))})",
        openings=f"array_join(transform(groups, (part, i) -> if({is_card}, 'C', '-')), '')",
        roles="split(regexp_replace(openings, 'C...', 'Cxxx'), '')",
    )
    is_long_run = (
        f"length({match}) > 19 AND {match} RLIKE {sql_string(f'^{_DIGIT_GROUPS}$')}"
    )
    return f"if({is_long_run}, {cut}, array({match}))"


def _iban_format() -> _PiiFormat:
    """Letters stay. The two check digits are worked out anew, modulo 97."""

    def check_number(iban: str) -> str:
        characters = f"regexp_extract_all(concat(substr({iban}, 5), left({iban}, 2), '00'), '[A-Z0-9]', 0)"
        step = (
            "if(c >= 'A', rest * 100 + ascii(c) - 55, rest * 10 + ascii(c) - 48) % 97"
        )
        return f"lpad(98 - aggregate({characters}, 0, (rest, c) -> {step}), 2, '0')"

    draft = _replace_characters_sql("concat(array(0, 0), symbols)")
    return _PiiFormat(
        "iban",
        r"(?<![A-Za-z])[A-Z]{2}\d{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?)(?![A-Za-z])",
        valid=f"{check_number('value')} = substr(value, 3, 2)",
        symbols="slice(digits, 3, size(digits))",
        written=let(
            f"overlay(draft PLACING {check_number('draft')} FROM 3)", draft=draft
        ),
    )


def _ssn_format() -> _PiiFormat:
    """Areas run from 001 to 899 without 666, and neither group nor serial is all zeros."""
    area = "int(left(value, 3))"
    group = "int(substr(value, 5, 2))"
    serial = "int(right(value, 4))"
    new_area = "symbols[0] + if(symbols[0] < 665, 1, 2)"
    return _PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        valid=f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        symbols=f"array({area} - if({area} < 666, 1, 2), {group} - 1, {serial} - 1)",
        radices="array(898, 99, 9999)",
        written=f"format_string('%03d-%02d-%04d', {new_area}, symbols[1] + 1, symbols[2] + 1)",
    )


def _phone_format() -> _PiiFormat:
    """North American numbers, and international ones of 8 to 15 digits. The country's digits stay."""
    kept = "CASE WHEN left(value, 1) != '+' THEN size(digits) - 10 WHEN digits[0] IN (1, 7) THEN 1 ELSE 2 END"
    return _PiiFormat(
        "phone",
        r"(?:\+?1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        r"|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        symbols=f"slice(digits, {kept} + 1, size(digits))",
        written=_replace_characters_sql(f"concat(slice(digits, 1, {kept}), symbols)"),
    )


def _ip_address_format() -> _PiiFormat:
    """Each octet keeps its number of digits."""
    octets = "split(value, '[.]')"
    lowest = "element_at(array(0, 10, 100), length(octet))"
    return _PiiFormat(
        "ipv4",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        valid=f"forall({octets}, octet -> int(octet) >= {lowest} AND int(octet) <= 255)",
        symbols=f"transform({octets}, octet -> int(octet) - {lowest})",
        radices=f"transform({octets}, octet -> element_at(array(10, 90, 156), length(octet)))",
        written=f"array_join(zip_with({octets}, symbols, (octet, s) -> string({lowest} + s)), '.')",
    )


def _date_layouts(day_first: bool) -> dict[str, str]:
    """Patterns with their layouts. Where two fit a date, the first counts."""
    layouts = {
        r"\d{4}-\d{2}-\d{2}": "yyyy-MM-dd",
        r"\d{4}/\d{2}/\d{2}": "yyyy/MM/dd",
        r"\d{2}\.\d{2}\.\d{4}": "dd.MM.yyyy",
        r"\d{1,2}\.\d{1,2}\.\d{4}": "d.M.yyyy",
        r"\d{2}/\d{2}/\d{4}": "dd/MM/yyyy" if day_first else "MM/dd/yyyy",
        r"\d{1,2}/\d{1,2}/\d{4}": "d/M/yyyy" if day_first else "M/d/yyyy",
    }
    for month, names in (
        ("MMMM", "|".join(_MONTHS)),
        ("MMM", "|".join(name[:3] for name in _MONTHS)),
    ):
        for day, number in (("dd", r"0\d"), ("d", r"\d{1,2}")):
            layouts[rf"(?<![A-Za-z])(?:{names}) {number}, \d{{4}}"] = (
                f"{month} {day}, yyyy"
            )
            layouts[rf"{number} (?:{names}) \d{{4}}"] = f"{day} {month} yyyy"
    return layouts


def _date_format(day_first: bool) -> _PiiFormat:
    """A day from 1900 to 2099 has one pseudonym in every layout.

    Day and month keep their number of digits, and May, which has no short name, stays May. So a pseudonym
    shows its layout as clearly as the date did. A leap day moves among the 7 x 7 leap years.
    """
    layouts = _date_layouts(day_first)
    alike = defaultdict(list)
    for day in (datetime.date(1900, 1, 1) + datetime.timedelta(n) for n in range(365)):
        alike[day.day < 10, day.month < 10, day.month == 5].append(
            100 * day.month + day.day
        )
    classes = ", ".join(f"array{tuple(days)}" for days in alike.values())
    cases = " ".join(
        f"WHEN value RLIKE {sql_string(f'^{each}$')} THEN '{layouts[each]}'"
        for each in layouts
    )

    def parsed(body: str) -> str:
        return let(
            body,
            layout=f"CASE {cases} END",
            given="try_to_date(value, layout)",
            in_year="100 * month(given) + day(given)",
            peers=f"get(filter(array({classes}), days -> array_contains(days, in_year)), 0)",
        )

    ordinary = "array(year(given) - 1900, int(array_position(peers, in_year)) - 1)"
    leap = let("array(int(n div 7), n % 7)", n="int((year(given) - 1904) div 4)")
    moved = """if(peers IS NULL, make_date(1904 + 4 * (7 * symbols[0] + symbols[1]), 2, 29),
        make_date(1900 + symbols[0], int(peers[symbols[1]] div 100), peers[symbols[1]] % 100))"""
    return _PiiFormat(
        "date",
        "|".join(layouts),
        valid=parsed("year(given) >= 1900 AND year(given) <= 2099"),
        symbols=parsed(f"if(peers IS NULL, {leap}, {ordinary})"),
        radices=parsed("if(peers IS NULL, array(7, 7), array(200, size(peers)))"),
        written=parsed(f"date_format({moved}, layout)"),
    )


def pseudonymize(docs: DataFrame, key: str, *, day_first: bool = False) -> DataFrame:
    """Replace the personal data in ``text``, and list the ``pseudonyms`` as ``(kind, value)`` in order.

    Covered are payment cards (Luhn), IBANs (modulo 97), US social security numbers, phone numbers, IPv4
    addresses, calendar dates from 1900 to 2099, and the ASCII letters and digits in the name of an
    e-mail address. What fails validation is left alone. ``day_first`` says how to read ``01/02/2003``.
    Values are found also where letters touch them, but for a bare run of digits after an ASCII letter.

    Each row is handled alone and whole, so repeated rows stay repeated. A null text stays null and has
    no pseudonyms. Other columns pass through, but one named ``pseudonyms`` is replaced.

    A digest of ``key`` is part of the query plan, so guard plans and event logs like the key itself.
    """
    return _permute_texts(docs, key, day_first, direction=1)


def depseudonymize(docs: DataFrame, key: str, *, day_first: bool = False) -> DataFrame:
    """Undo :func:`pseudonymize`. Only a date padded in part, such as ``05/1/1980``, comes back unpadded."""
    return _permute_texts(docs, key, day_first, direction=-1).drop("pseudonyms")


def _permute_texts(
    docs: DataFrame, key: str, day_first: bool, direction: int
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    formats = [
        _email_format(),
        _iban_format(),
        _card_format(),
        _ssn_format(),
        _phone_format(),
        _ip_address_format(),
        _date_format(day_first),
    ]
    digest = hashlib.sha256(key.encode()).hexdigest()
    email, *others = (f.pattern for f in formats)
    # The look-ahead spares most positions a try of every format.
    anywhere = sql_string(
        rf"{email}|(?=[0-9A-Z(+]){_NUMBER_STARTS}(?:{'|'.join(others)}){_NUMBER_ENDS}"
    )
    cases = " ".join(
        f"WHEN value RLIKE {sql_string(f'^(?:{f.pattern})$')} THEN {_pseudonym_sql(f, digest, direction)}"
        for f in formats
    )
    judged = let(
        f"struct(value AS old, CASE {cases} END AS new)",
        digits=_extract_digits_sql("value"),
    )
    rewritten = let(
        "struct(array_join(pieces, '') AS text, array_compact(flatten(changed).new) AS pseudonyms)",
        matched=f"regexp_extract_all(text, {anywhere}, 0)",
        changed=f"transform(matched, found -> transform({_split_card_numbers_sql('found')}, value -> {judged}))",
        shown="transform(changed, parts -> transform(parts, part -> coalesce(part.new.value, part.old)))",
        pieces=f"zip_with(split(text, {anywhere}), shown, (gap, value) -> concat_ws('', gap, value))",
    )
    result = F.expr(
        f"if(text RLIKE '[0-9@]', {rewritten}, struct(text, array() AS pseudonyms))"
    )
    rows = docs.select(
        F.struct("*").alias("row"), prevent_inlining(result).alias("result")
    )
    row = F.col("row").withField("text", F.col("result.text"))
    return rows.select(
        row.withField("pseudonyms", F.col("result.pseudonyms")).alias("row")
    ).select("row.*")


def _pseudonym_sql(form: _PiiFormat, key_digest: str, direction: int) -> str:
    """SQL for the ``(kind, value)`` that replaces ``value``; null if that is not valid."""
    permuted = let(
        _feistel_sql(direction),
        symbols=form.symbols,
        radices=form.radices,
        secret=f"concat_ws(':', '{key_digest}', '{form.kind}', {form.tweak}, size(symbols))",
    )
    written = let(form.written, symbols=permuted)
    return f"if({form.valid}, struct('{form.kind}' AS kind, {written} AS value), NULL)"


def _feistel_sql(direction: int) -> str:
    """SQL that permutes ``symbols`` within their ``radices`` under a ``secret``, or with -1 undoes that.

    The halves are the symbols at even and at odd places. Each round adds to one half, symbol by symbol,
    a keyed hash of the other, so no result ever falls outside the format.
    """
    rounds = ", ".join(map(str, range(FEISTEL_ROUNDS)[::direction]))
    rests = "(place + turn) % 2 = 1"
    shift = "bigint(conv(left(sha2(concat_ws(':', seed, place), 256), 15), 16, 10))"
    shifted = f"int(pmod(s + {direction} * {shift}, radices[place]))"
    one_round = let(
        f"transform(state, (s, place) -> if({rests}, s, {shifted}))",
        seed=f"concat_ws(':', secret, turn, string(filter(state, (s, place) -> {rests})))",
    )
    return f"aggregate(array({rounds}), symbols, (state, turn) -> {one_round})"
