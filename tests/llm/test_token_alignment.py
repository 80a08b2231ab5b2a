import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postlytics.llm import jobs, tables, vocabularies
from postlytics.llm.token_alignment import CorpusAlignment
from postlytics.llm.token_groups import Alignment, Stream, id_labels, tokenize
from tests.llm.corpora import documents, make_random_text

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    *"ab1 \n\t.'é語😀▁\x00\x1c\x85\xa0 　。",
    "  ",
    " the",
    "'s",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  two  gaps  ",
    "has ▁ inside",
    "<s><|endoftext|></s>",
    "東京 😀\n\tnaïve 12345",
]


@pytest.fixture(scope="module")
def pair():
    return vocabularies.byte_level_vocabulary(
        A_FILE
    ), vocabularies.sentencepiece_vocabulary(B_FILE)


@pytest.fixture(scope="module")
def plain_tokens(pair):
    """Return a function that encodes a whole text into ``(id, start, end)`` tuples with each tokenizer's native library."""
    a_tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], A_FILE))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], B_FILE)
    )
    token_bytes_by_vocab = [vocabulary.token_bytes.to_pylist() for vocabulary in pair]

    def encode_with_offsets(text):
        encodings = (
            (
                a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
                b_tokenizer.encode(text),
            )
            if text
            else ([], [])
        )
        tokenizations = []
        for ids, token_bytes in zip(encodings, token_bytes_by_vocab, strict=True):
            pieces = [token_bytes[token_id] for token_id in ids]
            if b"".join(pieces) != f" {text}".encode():
                return [], []
            spans = pairwise([0, *accumulate(map(len, pieces))])
            tokenizations.append(
                [(token_id, *span) for token_id, span in zip(ids, spans, strict=True)]
            )
        return tokenizations

    return encode_with_offsets


def reference_token_links(a, b):
    """Return the sorted, distinct index pairs of tokens whose byte spans overlap."""
    byte_to_token = (
        [i for i, (_, start, end) in enumerate(tokens) for _ in range(start, end)]
        for tokens in (a, b)
    )
    return sorted(set(zip(*byte_to_token, strict=True)))


def reference_token_groups(a, b):
    shared_boundaries = {end for *_, end in a} & {end for *_, end in b}
    serialized = (
        "".join(
            f"{token_id};" if end in shared_boundaries else f"{token_id},"
            for token_id, _, end in tokens
        )
        for tokens in (a, b)
    )
    return [
        "|".join(group)
        for group in zip(
            *(sequence.split(";")[:-1] for sequence in serialized), strict=True
        )
    ]


def reference_alignment_report(rows, encode_with_offsets):
    tokens = [encode_with_offsets(text) for _, text in rows]
    links = [
        [(a[i][0], b[j][0]) for i, j in reference_token_links(a, b)] for a, b in tokens
    ]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (a, b), doc_links in zip(rows, tokens, links, strict=True):
        groups = reference_token_groups(a, b)
        num_best_links = sum(counts[link] == max_counts[link[1]] for link in doc_links)
        count_sum = sum(map(counts.get, doc_links))
        yield doc_id, len(a), len(b), len(groups), len(
            doc_links
        ), num_best_links, count_sum, ";".join(groups)


def test_alignment_matches_hand_computed_example():
    a = Stream(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    b = Stream(np.arange(5, 10), np.array([0, 3, 3, 5]))
    alignment = Alignment(
        a, b, a_lengths=np.array([2, 2, 1, 4]), b_lengths=np.array([1, 3, 1, 2, 2])
    )
    assert alignment.written_out(id_labels(10)).to_pylist() == [
        "1,2|5,6;3|7",
        "",
        "4|8,9",
    ]
    assert list(zip(*alignment.links(), strict=True)) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
        (3, 4),
    ]
    assert alignment.link_bounds.tolist() == [0, 4, 4, 6]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(pair, plain_tokens, texts):
    for vocab_index, stream in enumerate(tokenize(pa.array(texts, pa.string()), pair)):
        actual = [
            stream.ids[start:stop].tolist() for start, stop in pairwise(stream.bounds)
        ]
        assert actual == [
            [token[0] for token in plain_tokens(text)[vocab_index]] for text in texts
        ]


def test_document_groups_and_links_match_reference(spark, pair, plain_tokens):
    alignment = CorpusAlignment(
        documents(spark, [*EDGE_CASE_TEXTS, make_random_text(1)]), *pair
    )
    rows = alignment.documents().orderBy("doc_id").collect()
    for row, text in zip(rows, [*EDGE_CASE_TEXTS, make_random_text(1)], strict=True):
        a, b = plain_tokens(text)
        assert (row.a_ids, row.b_ids) == (
            [token[0] for token in a],
            [token[0] for token in b],
        )
        assert list(
            zip(row.a_links, row.b_links, strict=True)
        ) == reference_token_links(a, b)
        expected_stops = [
            (i + 1, j + 1) for i, j in reference_token_links(a, b) if a[i][2] == b[j][2]
        ]
        assert list(zip(row.a_stops, row.b_stops, strict=True)) == expected_stops
    assert [row.doc_id for row in rows if not row.a_ids] == [0, 1, 5]


def test_report_matches_reference_on_edge_case_rows(
    spark, pair, plain_tokens, at_any_size
):
    long_texts = [
        make_random_text(2, 30_000),
        "x" * 30_000,
        f"a{' ' * 30_000}b\n{'\n' * 20_000} ",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "1 AS a", "2 AS groups")
    report = CorpusAlignment(docs_df, *pair).report().collect()
    assert Counter(map(tuple, report)) == Counter(
        reference_alignment_report(rows, plain_tokens)
    )


def test_all_tied_pairs_are_marked_best(spark, pair):
    pair_counts = (
        CorpusAlignment(documents(spark, ["語"]), *pair).pair_counts().collect()
    )
    assert len(pair_counts) > len({row.b_id for row in pair_counts}) and all(
        row.best for row in pair_counts
    )


def test_empty_input_returns_no_rows(spark, pair):
    assert CorpusAlignment(documents(spark, []), *pair).report().collect() == []


def test_byte_level_vocabulary_rejects_other_tokenizer_types():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        vocabularies.byte_level_vocabulary("word_bpe_49k.json")


def test_job_matches_reference_implementation(spark, small_dir, plain_tokens):
    rows = tables.read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in reference_alignment_report(rows, plain_tokens)
    ]
    assert sorted(jobs.tokenizer_alignment(spark, small_dir).collect()) == sorted(
        expected
    )
