"""Tests that spaced-seed search finds the same overlaps as a brute-force sliding-window search."""

import random
from itertools import combinations

import pytest

from tests.builders import count_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    documents,
    generate_words,
    generate_text,
    replace_words,
    add_conflicting_columns,
)
from tractwise.llm import queries
from tractwise.llm.decontamination import (
    SeedSearch,
    drop_contaminated,
    flag_contaminated,
)


def benchmark(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def has_overlap(text: str, item: str) -> bool:
    doc_words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == w
            for i, w in enumerate(item_words)
        ]
        if max(sum(matches[i : i + 13]) for i in range(len(matches))) >= min(
            10, len(item_words)
        ):
            return len(item_words) >= 6
    return False


def test_seed_masks_tolerate_any_three_mismatches():
    search = SeedSearch()
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in search.masks
        for start in range(search.window - len(mask) + 1)
    ]
    for mismatches in combinations(
        range(search.window), search.window - search.min_matches
    ):
        assert any(seed.isdisjoint(mismatches) for seed in placements)


def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(5)
    items = [
        " ".join(generate_words(size, ("item", size))) for size in (3, 7, 13, 16, 30)
    ]
    texts = []
    for seed in range(150):
        item = rng.choice(items)
        size = len(item.split())
        passage = replace_words(
            item, rng.sample(range(size), rng.randint(0, size // 2)), seed
        )
        prefix, suffix = (
            generate_words(rng.choice([0, 9]), (seed, side)) for side in "ab"
        )
        texts.append(" ".join([*prefix, passage, *suffix]))
    docs = documents(spark, list(enumerate(texts)))
    flagged_df = flag_contaminated(docs, benchmark(spark, list(enumerate(items))))
    expected = {
        doc_id: [i for i, item in enumerate(items) if has_overlap(text, item)]
        for doc_id, text in enumerate(texts)
    }
    assert 40 < sum(map(bool, expected.values())) < 110
    assert {row.doc_id: row.item_ids for row in flagged_df.collect()} == expected


def test_searches_full_text_of_edge_case_rows_and_preserves_columns(spark):
    item = generate_text(20, "item")
    null_id_item = generate_text(30, "twice")
    items = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (None, null_id_item)]
    )
    extra_rows = [(8, f"{LONG_TEXT} {item}"), (9, item.upper().replace(" ", ",\n"))]
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + extra_rows), "seed", "item_id"
    )
    flagged = flag_contaminated(
        docs.withColumn("contaminated", docs.seed), items
    ).collect()
    hits = [
        (row.doc_id, row.item_ids, row.matched_words)
        for row in flagged
        if row.contaminated
    ]
    assert sorted(hits) == [(4, [], 30), (4, [], 30), (8, [1], 20), (9, [1], 20)]
    assert len(flagged) == len(EDGE_CASE_ROWS) + 2 and conflicting_columns_preserved(
        flagged
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert count_rows(clean_df, "doc_id") == dict.fromkeys([None, *range(1, 8)], 1)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(20, 1))]), ([(1, generate_text(20, 1))], [])],
)
def test_empty_corpus_or_benchmark_flags_nothing(spark, rows, items):
    flagged_df = flag_contaminated(documents(spark, rows), benchmark(spark, items))
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(rows)


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [
        normalize(row.text)
        for row in queries.read(spark, sample_dir, "benchmark").collect()
    ]
    docs = queries.read(spark, sample_dir, "documents").collect()
    texts = {row.doc_id: normalize(row.text) for row in docs}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_overlaps(spark, sample_dir).filter("contaminated")
    flagged_ids = set(count_rows(flagged_df, "doc_id"))
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(has_overlap(texts[doc_id], item) for item in items)
        for doc_id in flagged_ids - exact_match_ids
    )
