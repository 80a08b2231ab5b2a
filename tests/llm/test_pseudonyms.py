import datetime
import hashlib
import random
import re

import pytest

from postlytics.llm import jobs, tables
from postlytics.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    make_random_text,
)

# The key and all PII in this file are synthetic test data.
KEY = "a key for tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "219-09-9999": "ssn",
    "+1 (555) 555-0123": "phone",
    "555.555.0188": "phone",
    "(415) 555 2671": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "Jo.Doe-78@mail.example.com": "email",
    "2020-02-29": "date",
    "31.12.1999": "date",
    "07/04/1976": "date",
    "5.1.1980": "date",
    "Jan 5, 1980": "date",
    "09 Nov 1989": "date",
}


def pseudonymize_texts(spark, texts, key=KEY, **options):
    rows_by_id = collect_by_id(pseudonymize(documents(spark, texts), key, **options))
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    return (
        int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", "")))
        % 97
        == 1
    )


def test_pseudonyms_differ_but_preserve_format_and_checksums(spark):
    def to_format_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    rows = pseudonymize_texts(spark, [f"See ({value})." for value in PII_SAMPLES])
    for (value, pii_type), row in zip(PII_SAMPLES.items(), rows, strict=True):
        ((detected_type, pseudonym),) = row.pseudonyms
        assert (detected_type, row.text, to_format_mask(pseudonym)) == (
            pii_type,
            f"See ({pseudonym}).",
            to_format_mask(value),
        )
        assert pseudonym != value
        assert {"card": passes_luhn, "iban": passes_mod_97}.get(pii_type, bool)(
            pseudonym
        )


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    pairs = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (555) 555-0123",
        "555-555-0123",
    ]
    dates = ["2001-03-05", "March 5, 2001", "5 March 2001", "5/3/2001"]
    texts = [
        row.text for row in pseudonymize_texts(spark, pairs + dates, day_first=True)
    ]
    card, spaced_card, phone, local_phone = (
        re.sub(r"\D", "", text) for text in texts[:4]
    )
    assert (card, phone) == (spaced_card, "1" + local_phone)
    date_formats = ["%Y-%m-%d", "%B %d, %Y", "%d %B %Y", "%d/%m/%Y"]
    assert len(set(map(datetime.datetime.strptime, texts[4:], date_formats))) == 1
    assert pseudonymize_texts(spark, pairs[:1], "another key")[0].text != texts[0]


def test_ip_addresses_and_dates_are_permuted_within_their_domains(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    dates = [
        str(datetime.date(1900, 1, 1) + datetime.timedelta(n))
        for n in (*range(0, 73_049, 31), 73_048)
    ]
    new_addresses, new_dates = (
        row.text.split()
        for row in pseudonymize_texts(spark, [" ".join(addresses), " ".join(dates)])
    )
    assert sorted(new_addresses) == addresses
    assert sum(map(str.__eq__, addresses, new_addresses)) < 10
    assert len(set(new_dates)) == len(dates)
    assert all(
        1900 <= datetime.date.fromisoformat(iso_date).year <= 2099
        for iso_date in new_dates
    )


def test_depseudonymize_restores_original_texts(spark):
    texts = [
        *PII_SAMPLES,
        ", ".join(PII_SAMPLES),
        "x@example.org\n001-01-0001 899-99-9999 667-01-0001 😀 1 May 1950",
        "",
        None,
    ]
    restored = collect_by_id(
        depseudonymize(pseudonymize(documents(spark, texts), KEY), KEY)
    )
    assert [restored[doc_id].text for doc_id in range(len(texts))] == texts


def reference_feistel(pii_type, symbols, radices):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    state = list(symbols)
    for round_index in range(12):
        seed = f"{sha256_hex(KEY)}:{pii_type}::{len(state)}:{round_index}:{state[1 - round_index % 2 :: 2]}"
        for i in range(round_index % 2, len(state), 2):
            state[i] = (state[i] + int(sha256_hex(f"{seed}:{i}")[:15], 16)) % radices[i]
    return state


def reference_pseudonym_digits(pii_type, digits):
    """Return the pseudonymized digits of a 16-digit card number, US phone number or SSN."""
    if pii_type == "phone":
        return digits[:-10] + "".join(
            map(str, reference_feistel(pii_type, map(int, digits[-10:]), [10] * 10))
        )
    if pii_type == "ssn":
        areas = [area for area in range(1, 900) if area != 666]
        symbols = [
            areas.index(int(digits[:3])),
            int(digits[3:5]) - 1,
            int(digits[5:]) - 1,
        ]
        area, group, serial = reference_feistel(pii_type, symbols, [898, 99, 9999])
        return f"{areas[area]:03d}{group + 1:02d}{serial + 1:04d}"
    groups = re.findall("....", digits)
    encrypted_digits = reference_feistel(
        pii_type, map(int, "".join(group[:3] for group in groups)[1:]), [10] * 11
    )
    prefixes = re.findall("...", digits[0] + "".join(map(str, encrypted_digits)))
    for n, prefix in enumerate(prefixes):
        groups[n] = next(
            prefix + d
            for d in "0123456789"
            if passes_luhn("".join([*groups[:n], prefix, d, *groups[n + 1 :]]))
        )
    return "".join(groups)


def plain_scan(text):
    """Pseudonymize text by trying each format mask at every position; 9 in a mask matches any digit."""
    pii_types_by_mask = {
        "9999999999999999": "card",
        "9999 9999 9999 9999": "card",
        "999-99-9999": "ssn",
        "999-999-9999": "phone",
        "(999) 999 9999": "phone",
        "+99999999999": "phone",
    }
    text_mask, start = re.sub("[0-9]", "9", text), 0
    while start < len(text):
        for mask, pii_type in pii_types_by_mask.items():
            end = start + len(mask)
            digits = re.sub(r"\D", "", text[start:end])
            is_standalone_match = (
                text_mask[start:end] == mask
                and "9" not in text_mask[start - 1 : start] + text_mask[end : end + 1]
            )
            if is_standalone_match and (
                pii_type != "card" or digits[0] in "23456" and passes_luhn(digits)
            ):
                text = (
                    text[:start]
                    + mask.replace("9", "{}").format(
                        *reference_pseudonym_digits(pii_type, digits)
                    )
                    + text[end:]
                )
                start = end - 1
                break
        start += 1
    return text


def test_matches_reference_scanner_regardless_of_surrounding_text(spark):
    rng = random.Random(0)

    def make_random_pii():
        payload = str(rng.randrange(3 * 10**14, 6 * 10**14))
        card = next(filter(passes_luhn, (payload + digit for digit in "0123456789")))
        before, after = (
            [str(rng.randrange(1990, 2030))] * rng.randrange(3) for _ in range(2)
        )
        card_with_years = " ".join([*before, *re.findall("....", card), *after])
        a = rng.randrange(200, 600)
        b = rng.randrange(10, 99)
        c = rng.randrange(1000, 9999)
        phones = [f"{a}-555-{c}", f"({a}) 555 {c}", f"tel+1{a}555{c}"]
        return rng.choice([card, card_with_years, f"{a}-{b}-{c}", *phones])

    separators = ["卡号", "です", " ssn_", ", ", "\n", ": é", ") or (", "😀", "; №"]
    texts = [
        "".join(rng.choice(separators) + make_random_pii() for _ in range(5))
        for _ in range(60)
    ]
    texts += [
        "卡号4111111111111111",
        "電話は415-555-2671です",
        "ssn_123-45-6789",
        "paid in 2024 4111 1111 1111 1111",
    ]
    pseudonymized = [row.text for row in pseudonymize_texts(spark, texts)]
    assert pseudonymized == list(map(plain_scan, texts)) and not set(
        pseudonymized
    ) & set(texts)
    assert [
        row.text
        for row in depseudonymize(documents(spark, pseudonymized), KEY)
        .orderBy("doc_id")
        .collect()
    ] == texts


def test_dates_round_trip_in_original_format(spark):
    dates = [datetime.date(1980, 1, 1) + datetime.timedelta(n) for n in range(366)]
    texts = [
        f"{d.day}.{d.month}.1980 or {d:%d.%m.%Y}, {d:%b} {d.day}, 1980; {d:%d %B %Y}"
        for d in dates
    ]
    pseudonymized_df = pseudonymize(documents(spark, texts), KEY)
    assert {len(row.pseudonyms) for row in pseudonymized_df.collect()} == {4}
    assert [
        row.text
        for row in depseudonymize(pseudonymized_df, KEY).orderBy("doc_id").collect()
    ] == texts


def test_job_refuses_to_write_output_without_secret_key(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        jobs.pseudonymized_texts(spark, small_dir, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_values_that_fail_validation_are_unchanged(spark):
    texts = [
        "4111111111111112 DE00370400440532013000 666-12-3456 123-00-4567",
        "256.1.1.1 01.2.3.4 1.2.3.4.5 2021-02-29 1899-12-31 13/13/2013",
        "version 2.0, 3.14159265358979, id a4111111111111111, @handle, 1,000,000",
    ]
    assert [(row.text, row.pseudonyms) for row in pseudonymize_texts(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_handles_edge_case_inputs_and_rejects_empty_key(spark):
    long_text = make_random_text(1, 100_000) + " 192.0.2.17"
    docs_df = documents(spark, [(None, None), (1, ""), (2, long_text), (2, long_text)])
    result_df = pseudonymize(docs_df.selectExpr("*", "1 AS pseudonyms"), KEY)
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "pseudonyms"]
    null_row, empty_row, long_row, duplicate_row = result_df.orderBy("doc_id").collect()
    assert (
        null_row.text,
        null_row.pseudonyms,
        empty_row.text,
        empty_row.pseudonyms,
    ) == (None, [], "", [])
    assert long_row == duplicate_row
    assert long_row.text == long_text[:-10] + long_row.pseudonyms[0].value != long_text
    assert pseudonymize(documents(spark, []), KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(docs_df, "")


def test_job_pseudonymizes_pii_and_preserves_other_text(spark, sample_dir):
    result = collect_by_id(jobs.pseudonymized_texts(spark, sample_dir))
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\b(?:\d+\.){3}\d+"
    )
    for doc in tables.read_documents(spark, sample_dir).collect():
        pseudonymized = result[doc.doc_id].text
        for value in pii_pattern.findall(doc.text):
            assert (value in pseudonymized) == (
                value.isdigit() and not passes_luhn(value)
            )
        assert pii_pattern.sub("", pseudonymized) == pii_pattern.sub("", doc.text)
    assert sum(row.n_pseudonyms for row in result.values()) > 20
