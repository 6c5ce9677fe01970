"""Tests that vectorized text splitting and hashing match plain Python."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words_of
from tractwise.llm import tables
from tractwise.llm.texts import CHUNK_BYTES, Texts, pieces

TEXT_BATCHES = st.lists(
    st.none() | st.text("abA é🚧\0\n\t\r\x0b\x1c\x85", max_size=40), min_size=1
)


@given(TEXT_BATCHES)
@settings(database=None, deadline=None)
def test_span_hashes_are_equal_iff_bytes_are_equal(batch):
    texts = Texts(pa.array(["sliced off", *batch], pa.string())[1:])
    for spans, split in [
        (texts.words, words_of),
        (texts.lines, lambda t: (t or "").split("\n")),
    ]:
        expected = [
            (index, part) for index, text in enumerate(batch) for part in split(text)
        ]
        parts = [
            bytes(texts.data[start:end]).decode()
            for start, end in zip(spans.starts, spans.ends)
        ]
        assert list(zip(spans.owners, parts)) == expected
        assert (
            len(set(parts))
            == len(set(spans.hashes))
            == len(set(zip(parts, spans.hashes)))
        )


def test_windows_respect_text_boundaries_and_word_order():
    start_indices, hashes = Texts(pa.array(["a b a b", "a", "b x a"])).words.windows(
        (0, 1)
    )
    assert start_indices.tolist() == [0, 1, 2, 5, 6]
    assert hashes[0] == hashes[2] != hashes[1]


def test_normalization_lowercases_and_strips_unicode_punctuation():
    texts = Texts.normalized(pa.array(["«Ärger», ДОМ—it’s a。b!"]))
    assert bytes(texts.data).decode().split() == ["ärger", "дом", "it", "s", "a", "b"]


def test_chunks_cover_batch_without_splitting_texts():
    batch = ["x" * (CHUNK_BYTES // 3)] * 7 + [None, "y" * 3 * CHUNK_BYTES, ""]
    chunks = list(pieces(pa.array(batch)))
    assert (
        len(chunks) > 3 and [text for chunk in chunks for text in batch[chunk]] == batch
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_join_to_documents_matches_rows_with_either_join_strategy(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", limit)
    docs = documents(spark, EDGE_CASE_ROWS[:7])
    results_df = tables.create_persistent_store(spark).store(
        docs.select(*tables.document_key_columns(), "text").distinct()
    )
    joined_df = tables.join_to_documents(docs, results_df, "fact")
    assert join in physical_plan(joined_df)
    assert [row.text == row.fact.text for row in joined_df.collect()] == [True] * 7
