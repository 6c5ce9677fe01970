"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from functools import cache

import pyarrow as pa
from pyspark.sql import functions as F

from tests.builders import count_rows
from tests.comparison import diff_tables
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_reference_sql,
    conflicting_columns_preserved,
    documents,
    brute_force_components,
    generate_text,
    replace_words,
    add_conflicting_columns,
    words_of,
)
from tractwise.llm import linking, near_duplicates, queries
from tractwise.llm.near_duplicates import (
    JaccardConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


@cache
def shingles(text: str | None) -> frozenset:
    words = words_of(text, lower=True)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
    )


def resemble(one: tuple, other: tuple) -> bool:
    a, b = shingles(one[1]), shingles(other[1])
    return bool(a) and 100 * len(a & b) >= 85 * len(a | b)


def generate_variants(base: str, count: int, max_edits: int) -> list[str]:
    rng = random.Random(base)
    n_spaces = base.count(" ")
    edits = (
        rng.sample(range(n_spaces), rng.randint(1, max_edits)) for _ in range(count)
    )
    return [
        replace_words(base, positions, seed) for seed, positions in enumerate(edits)
    ]


def test_clusters_match_brute_force_when_large_buckets_are_split_into_blocks(spark):
    base = generate_text(150, "crowd")
    chain = [generate_text(100, "chain")]
    boundary_words = generate_text(104, "edge").split(" ")
    for step in range(12):
        chain.append(replace_words(chain[-1], [8 * step], step))
    # Pairs too dissimilar to join the large cluster, which co-occur only in its posting lists.
    outlier_pairs = [
        replace_words(base, [n, n + 40, n + 80], (n, t))
        for n in range(10, 30)
        for t in "ab"
    ]
    at_threshold = [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
    ]
    short_texts = [
        "a b",
        "A  b",
        "b a",
        "a b c d e",
        "a b c d e a b c d e",
        "É",
        "é",
        "",
        None,
        "",
    ]
    texts = [
        base,
        base,
        *generate_variants(base, 120, 4),
        *chain,
        *outlier_pairs,
        *at_threshold,
        *short_texts,
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), JaccardConfig(block_texts=8)
    )
    assert set(
        count_rows(result_df, "doc_id", "n_shingles", "component_id", "kept")
    ) == {
        (row[0], len(shingles(row[1])), representative[0], row == representative)
        for row, representative in brute_force_components(rows, resemble).items()
    }


def test_dense_cluster_needs_no_cross_block_comparisons(spark, monkeypatch):
    tile_counts = []
    original_fn = linking._outsider_tiles
    monkeypatch.setattr(
        linking,
        "_outsider_tiles",
        lambda *args: tile_counts.append(original_fn(*args).count())
        or original_fn(*args),
    )
    docs = documents(
        spark, list(enumerate(generate_variants(generate_text(400, "crowd"), 600, 1)))
    )
    result_df = find_near_duplicates(docs, JaccardConfig(block_texts=50))
    assert count_rows(result_df, "component_id") == {0: 600}
    assert tile_counts == [0]


def test_passage_shared_by_all_documents_generates_no_candidates(spark, monkeypatch):
    posting_counts = []
    original_fn = near_duplicates.pool_members
    monkeypatch.setattr(
        near_duplicates,
        "pool_members",
        lambda df, store: posting_counts.append(df.count()) or original_fn(df, store),
    )
    docs = documents(
        spark,
        [
            (n, f"{generate_text(200, n)} {generate_text(60, 'quote')}")
            for n in range(300)
        ],
    )
    assert find_near_duplicates(docs).filter("kept").count() == 300
    assert posting_counts == [0]


def test_sketches_of_similar_sets_meet_min_overlap():
    config = JaccardConfig()
    base_texts = [generate_text(1_000, seed) for seed in range(200)]
    texts = base_texts + [replace_words(text, range(0, 960, 60)) for text in base_texts]
    sketches = (
        near_duplicates._compute_sketches(config, pa.array(texts))
        .field("sketch")
        .to_pylist()
    )
    overlaps = [len(set(a) & set(b)) for a, b in zip(sketches[:200], sketches[200:])]
    assert config.min_overlap <= min(overlaps) and {len(s) for s in sketches} == {64}


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    extra_rows = [
        (9, generate_text(30, "no id")),
        (8, replace_words(LONG_TEXT, [5])),
        (10, LONG_TEXT[:600_000]),
    ]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    assert count_rows(deduped_df, "doc_id") == {
        1: 1,
        2: 1,
        3: 1,
        4: 3,
        5: 1,
        6: 1,
        7: 1,
        9: 1,
        10: 1,
    }
    assert conflicting_columns_preserved(
        deduped_df.filter(F.col("doc_id") < 5).collect()
    )


def test_empty_input_has_no_clusters(spark):
    assert (
        find_near_duplicates(documents(spark, [])).select("component_id").collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert (
        diff_tables(actual, run_reference_sql(sample_dir, "near_duplicate_groups"))
        == []
    )
