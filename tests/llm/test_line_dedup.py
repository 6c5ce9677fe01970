"""Tests for fuzzy line deduplication: edit distance, SimHash fingerprints and clustering."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    documents,
    brute_force_components,
    generate_words,
    generate_text,
    replace_words,
    add_conflicting_columns,
)
from tractwise.llm.edits import edit_distance, is_within_edit_distance
from tractwise.llm.line_dedup import (
    LineMatchConfig,
    _count_set_bits,
    dedup_lines,
    compute_simhashes,
)
from tractwise.llm.texts import Texts


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def compute_simhash_blocks(lines: list[str]) -> np.ndarray:
    return compute_simhashes(Texts.normalized(pa.array(lines)))


@given(st.text("abé ", max_size=25), st.text("abé ", max_size=25))
@settings(database=None, deadline=None, max_examples=1_000)
def test_edit_distance_and_threshold_check_match_reference(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)
    assert all(
        is_within_edit_distance(left, right, limit) == (distance <= limit)
        for limit in range(26)
    )


def test_count_set_bits_handles_any_segment_length():
    values = np.random.default_rng(0).integers(
        2**64, size=2_000, dtype=np.uint64
    ) | np.uint64(1)
    bounds = np.array([0, 1, 255, 256, 1_300, 2_000])
    bits = (
        np.unpackbits(values.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .astype(int)
    )
    assert np.array_equal(
        _count_set_bits(values, bounds), np.add.reduceat(bits, bounds[:-1])
    )


@pytest.mark.parametrize(("words", "recall"), [(10, 0.75), (20, 0.9), (60, 0.95)])
def test_simhash_block_recall_with_one_word_changed(words, recall):
    lines = [generate_text(words, seed) for seed in range(1_000)]
    original = compute_simhash_blocks(lines)
    edited = compute_simhash_blocks([replace_words(line, [3], line) for line in lines])
    assert (original == edited).any(axis=1).mean() >= recall
    assert not (original[1:] == original[:-1]).any()


@pytest.mark.parametrize("words", [60, 120, 300])
def test_simhash_block_recall_for_long_lines_with_five_percent_of_words_changed(words):
    lines = [generate_text(words, seed) for seed in range(300)]
    edited = [replace_words(line, range(0, words, 20), line) for line in lines]
    assert (compute_simhash_blocks(lines) == compute_simhash_blocks(edited)).any(
        axis=1
    ).mean() >= 0.95


def test_clusters_match_brute_force_with_small_block_size(spark):
    rng, lines = random.Random(3), []
    for seed, n_words in enumerate([6, 12, 25, 40]):
        base = " ".join(generate_words(n_words, seed))
        edits = (rng.sample(range(n_words), rng.randint(0, 3)) for _ in range(45))
        lines += [
            replace_words(base, positions, rng.randint(0, 3)) for positions in edits
        ]
    rng.shuffle(lines)
    blocks = compute_simhash_blocks(lines)

    def is_match(a: int, b: int) -> bool:
        hamming_distances = np.bitwise_count(blocks[a] ^ blocks[b]).astype(int)
        if hamming_distances.min() > 0 or hamming_distances.sum() > 80:
            return False
        return 5 * edit_distance(lines[a], lines[b]) <= max(
            len(lines[a]), len(lines[b])
        )

    representatives = set(brute_force_components(range(len(lines)), is_match).values())
    rows = [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    actual = dedup_lines(
        documents(spark, rows), LineMatchConfig(block_texts=4)
    ).collect()
    assert 4 < len(representatives) < len(set(lines)) / 2
    assert {row.doc_id: row.text for row in actual} == {
        start: "\n".join(
            lines[i] for i in range(start, start + 4) if i in representatives
        )
        for start, _ in rows
    }


def test_removes_only_duplicate_lines_from_edge_case_rows(spark):
    reordered = " ".join(sorted(generate_text(30, "twice").split(" ")))
    extra_cases = {
        (8, "Share this page!\n\n---\nshare, THIS  page\n---\nOwn words\n"): (
            "Share this page!\n\n---\n---\nOwn words\n"
        ),
        (
            9,
            f"{generate_text(30, 'no id')}\n{reordered}",
        ): f"{generate_text(30, 'no id')}\n{reordered}",
        (10, f"Preface\n{replace_words(LONG_TEXT, [5, 149_000])}"): "Preface",
    }
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + list(extra_cases)), "removed_lines"
    )
    actual = dedup_lines(docs).collect()
    expected = [
        (doc_id, "" if doc_id is None else text) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected += [(doc_id, text) for (doc_id, _), text in extra_cases.items()]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    removed = {row.doc_id: row.removed_lines for row in actual if row.removed_lines}
    assert removed == {None: [0], 8: [3], 10: [1]}
    assert conflicting_columns_preserved(actual)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_input_without_content_lines_is_unchanged(spark, rows):
    assert (
        sorted(row[:2] for row in dedup_lines(documents(spark, rows)).collect()) == rows
    )
