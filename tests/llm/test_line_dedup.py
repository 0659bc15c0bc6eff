"""Line deduplication matches a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.llm.edit_distance import edit_distance
from martwright.llm.line_dedup import dedup_lines
from martwright.llm.segment_index import HOT_KEY_THRESHOLD, split_hot_keys
from martwright.operators.joins import BROADCAST_LIMIT_SETTING
from martwright.session import session_settings
from tests.helpers import multiset, physical_plan
from tests.llm.helpers import (
    DOC_SCHEMA,
    levenshtein,
    random_words,
    random_text,
    with_conflicting_columns,
)

ALPHABET = "abcé😀 "


def apply_random_edits(line: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *ALPHABET]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(rows, max_edits, min_length):
    def is_similar(a: str, b: str) -> bool:
        passes_length_filter = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return passes_length_filter and levenshtein(a, b) <= max_edits

    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        repeated_lines = []
        similar_lines = []
        for line_no, line in enumerate(text.split("\n")):
            if line in seen:
                repeated_lines.append(line_no)
            elif line.strip() and any(
                is_similar(line, seen_line) for seen_line in seen
            ):
                similar_lines.append(line_no)
            else:
                retained_lines.append(line)
            seen.update([line] if line.strip() else [])
        yield doc_id, "\n".join(retained_lines), repeated_lines, similar_lines


def as_documents(lines: list[str], rng: random.Random) -> list[tuple[int, str]]:
    rng.shuffle(lines)
    return [
        (-start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_full_levenshtein(frame, limit):
    rng = random.Random(limit)
    left_strings = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 4, 9, 80])))
        for _ in range(1_500)
    ]
    pairs = [
        (left, apply_random_edits(left, rng.randint(0, 2 * limit + 2), rng))
        for left in left_strings
    ]
    distance = edit_distance(col("a"), col("b"), limit)
    actual = (
        frame([*pairs, (None, "a")], "a string, b string").select(distance).collect()
    )
    assert [row[0] for row in actual] == [
        *[min(levenshtein(*p), limit + 1) for p in pairs],
        None,
    ]


@pytest.mark.parametrize("edits, min_length", [(0, 1), (1, 2), (2, 20), (3, 8)])
def test_dedup_matches_brute_force(frame, edits, min_length):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices(ALPHABET, k=rng.randint(1, 40))) for _ in range(70)
    ]
    lines = [
        apply_random_edits(base, rng.randint(0, 4), rng) for base in base_lines * 6
    ] + ["", " \t"] * 5
    rows = as_documents(lines, rng)
    deduped_df = dedup_lines(
        frame(rows, DOC_SCHEMA), max_edits=edits, min_length=min_length
    )
    assert sorted(deduped_df.collect()) == list(
        brute_force_line_dedup(rows, edits, min_length)
    )


def test_finds_all_duplicates_in_templated_lines(frame, either_join):
    rng = random.Random(0)
    lines = [
        f"Page of item {rng.randrange(10 ** rng.randint(5, 7))}, thanks"
        for _ in range(250)
    ]
    rows = as_documents(lines + ["All rights reserved by nobody"] * 120, rng)
    expected = list(brute_force_line_dedup(rows, 2, 20))
    assert sum(len(similar_lines) for *_, similar_lines in expected) > 20
    assert sorted(dedup_lines(frame(rows, DOC_SCHEMA)).collect()) == expected


def test_key_prefilter_has_no_false_negatives(spark, frame):
    rng = random.Random(0)
    lines = [random_text(6, seed) for seed in range(400)]
    rows = as_documents(
        lines
        + [apply_random_edits(line, rng.randint(0, 3), rng) for line in lines[:40]],
        rng,
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "500"}):
        deduped_df = dedup_lines(with_conflicting_columns(frame(rows, DOC_SCHEMA)))
    assert "_filter_block" in physical_plan(deduped_df)
    deduped_df = deduped_df.select("doc_id", "text", "repeated_lines", "similar_lines")
    assert sorted(deduped_df.collect()) == list(brute_force_line_dedup(rows, 2, 20))


def test_finds_all_duplicates_in_hot_key_with_scattered_edits(frame):
    rng = random.Random(0)
    prefix = "The start that all of them share"
    suffix = random_text(5, 1)
    rows = as_documents(
        [
            prefix + apply_random_edits(suffix, rng.randint(1, 4), rng)
            for _ in range(160)
        ],
        rng,
    )
    expected = list(brute_force_line_dedup(rows, 2, 20))
    assert sorted(dedup_lines(frame(rows, DOC_SCHEMA)).collect()) == expected


def test_splits_hot_key_when_lines_differ_in_one_short_field(frame):
    names = {name[:7] for name in random_words(5_000, seed=0) if len(name) >= 7}
    hot_key_rows = [
        (n, f"This was posted by {name} a while ago", 0, 0)
        for n, name in enumerate(names)
    ]
    split_df = split_hot_keys(
        frame(hot_key_rows, "place int, line string, key bigint, probe int"), edits=2
    )
    assert (
        split_df.groupBy("key").count().agg(F.max("count")).first()[0]
        <= HOT_KEY_THRESHOLD
    )


def test_long_lines_are_compared_without_truncation(frame):
    line = random_text(15_000, 1)
    rows = [(1, line), (2, f"X{line[1:-1]}X"), (3, f"{line[:500]}YY{line[502:-1]}Y")]
    assert multiset(
        dedup_lines(frame(rows, DOC_SCHEMA)).select("doc_id", "text")
    ) == multiset([rows[0], (2, ""), rows[2]])


def test_handles_edge_case_rows(frame):
    rows = [
        (None, "one\ntwo"),
        (1, None),
        (2, ""),
        (3, "one\n\none"),
        (3, "one\n\none"),
        (4, "one"),
    ]
    deduped_df = dedup_lines(with_conflicting_columns(frame(rows, DOC_SCHEMA)))
    expected_texts = ["two", None, "", "one\n", "one\n", ""]
    assert multiset(deduped_df.select("doc_id", "text", "line", "doc")) == multiset(
        (doc_id, text, "line", "doc") for (doc_id, _), text in zip(rows, expected_texts)
    )
    assert dedup_lines(frame([], DOC_SCHEMA)).collect() == []


def test_deduplicates_shared_line_across_texts_with_same_id(frame):
    texts = [
        row.text
        for row in dedup_lines(frame([(1, "a\nx"), (1, "b\nx")], DOC_SCHEMA)).collect()
    ]
    assert sorted(texts) in (["a", "b\nx"], ["a\nx", "b"])
