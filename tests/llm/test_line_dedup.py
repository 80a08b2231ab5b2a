import random
from itertools import combinations

import pytest

from postlytics.llm import edit_join, jobs, tables
from postlytics.llm.edit_join import banded_distance, similar_pairs
from postlytics.llm.line_dedup import deduplicate_lines
from postlytics.sources.tables import create_small_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    make_random_text,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def mutate_text(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "é", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.fixture(scope="module")
def strings():
    rng = random.Random(0)
    bases = [
        "",
        "ab",
        "abab",
        "aaaaaaaaa",
        "😀é" * 6,
        *(make_random_text(seed, seed, "abcdefg") for seed in range(1, 5)),
    ]
    return sorted(
        {mutate_text(base, rng.randint(0, 5), rng) for base in bases for _ in range(18)}
    )


@pytest.fixture(scope="module")
def distances(strings):
    return {
        (i, j): edit_distance(a, b)
        for (i, a), (j, b) in combinations(enumerate(strings), 2)
    }


@pytest.mark.parametrize("max_edits", [1, 3, 30])
def test_banded_distance_is_exact_up_to_max_edits(spark, strings, distances, max_edits):
    rows = [
        (strings[i], strings[j], distance) for (i, j), distance in distances.items()
    ][:: max_edits // 3 + 1]
    pairs_df = create_small_table(spark, rows, "one string, other string, expected int")
    for expected, actual in pairs_df.select(
        "expected", banded_distance("one", "other", max_edits)
    ).collect():
        assert min(actual, max_edits + 1) == min(expected, max_edits + 1)


@pytest.mark.parametrize(
    ("max_edits", "per_edit", "huge"),
    [(1, 0, False), (2, 0, True), (4, 0, False), (3, 4, False)],
)
def test_similarity_join_matches_brute_force(
    request, spark, monkeypatch, strings, distances, max_edits, per_edit, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(edit_join, "TILE_STRINGS", 4)
    lines_df = create_small_table(
        spark, list(enumerate([*strings, *strings[:20], None])), "id int, line string"
    )
    expected = [
        (i, j, distance)
        for (i, j), distance in distances.items()
        if distance <= max_edits
        and distance * per_edit <= min(len(strings[i]), len(strings[j]))
    ]
    assert (
        sorted(similar_pairs(lines_df, max_edits, length_per_edit=per_edit).collect())
        == expected
    )


def test_disabling_every_pair_limits_pairs_without_missing_near_duplicates(
    spark, strings, distances
):
    footers = [
        f"You are visitor number {number:04d} of this page" for number in range(1_000)
    ]
    lines_df = create_small_table(
        spark, list(enumerate(strings + footers)), "id int, line string"
    )
    pairs = similar_pairs(lines_df, 2, every_pair=False).collect()
    expected = {
        later_id for (_, later_id), distance in distances.items() if distance <= 2
    }
    assert {pair.later for pair in pairs} == expected | set(
        range(len(strings) + 1, len(strings) + 1_000)
    )
    assert sum(pair.later > len(strings) for pair in pairs) < 10 * len(footers)


def test_keeps_first_occurrence_of_near_duplicate_lines(spark, at_any_size):
    footer = "Subscribe to our newsletter today"
    unique_lines = [make_random_text(seed, 8) for seed in range(3)]
    long_line = make_random_text("long", 4_000)
    rows = [
        (None, f"}}\n\n{footer}\nShort line 1"),
        (
            1,
            f"{unique_lines[0]}\n  {footer}\r\n}}\n\n{unique_lines[0]}\nShort line 1\nShort line 2\nShort line 34\n",
        ),
        (
            2,
            f"Subscribe to your newsletter today!\n{unique_lines[1]}\nSubscribe to a newsletter today",
        ),
        (3, footer),
        (4, f"{unique_lines[2]}\n{long_line}"),
        (4, f"{unique_lines[2]}\n{long_line}"),
        (5, f"x{long_line[:-1]}"),
        (6, None),
        (7, ""),
    ]
    result_df = deduplicate_lines(documents(spark, rows))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_lines",
    ]
    assert result_df.orderBy("doc_id").select("text", "removed_lines").collect() == [
        (rows[0][1], []),
        (f"{unique_lines[0]}\n}}\n\nShort line 34\n", [1, 4, 5, 6]),
        (f"{unique_lines[1]}\nSubscribe to a newsletter today", [0]),
        ("", [0]),
        *[(rows[4][1], [])] * 2,
        ("", [0]),
        (None, []),
        ("", []),
    ]


def test_removes_short_lines_only_if_exact_duplicates_with_alphanumerics(spark):
    first_text = "Reply\n7\n是\n});\n\n----------"
    result_df = deduplicate_lines(
        documents(spark, [first_text, f"{first_text}\nReplay\n8\n 8\r"])
    )
    assert result_df.orderBy("doc_id").select("text", "removed_lines").collect() == [
        (first_text, []),
        ("});\n\nReplay\n8", [0, 1, 2, 5, 8]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_job_removes_duplicates_and_keeps_unique_lines(spark, small_dir):
    def get_content_lines(rows_by_id):
        lines = (
            line.strip() for row in rows_by_id.values() for line in row.text.split("\n")
        )
        return [
            line for line in lines if len(line) >= 10 or any(map(str.isalnum, line))
        ]

    before = get_content_lines(collect_by_id(tables.read_documents(spark, small_dir)))
    result = collect_by_id(jobs.deduplicated_lines(spark, small_dir))
    after = get_content_lines(result)
    assert (
        len(after)
        == len(set(after))
        == len(before) - sum(row.n_removed_lines for row in result.values())
    )
    for removed in set(before) - set(after):
        assert any(
            0 < edit_distance(removed, line) <= 2
            for line in before
            if abs(len(line) - len(removed)) <= 2
        )


def test_job_matches_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        mutate_text(
            make_random_text(seed := rng.randrange(9), seed % 4 + 1), n % 3, rng
        ).strip()
        for n in range(120)
    ]
    documents(
        spark, ["\n".join(lines[n : n + 4]) for n in range(0, 120, 4)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        line
        for n, line in enumerate(lines)
        if all(
            edit_distance(line, other) > min(2, len(line) // 10, len(other) // 10)
            for other in lines[:n]
        )
    ]
    result = jobs.deduplicated_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [line for row in result for line in row.text.splitlines()] == expected
    assert len(expected) < len(set(lines)) - 10
