"""Tests that each corpus pipeline stage takes effect and handles edge-case input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import count_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    documents,
    generate_words,
    generate_text,
    add_conflicting_columns,
)
from tractwise.llm.tables import create_persistent_store
from tractwise.operators.joins import broadcast_if_few


def write_corpus_dir(spark, corpus_dir, rows: list[tuple]) -> str:
    metadata_columns = {
        "lang": F.when(F.col("doc_id") > 4, "en"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    docs = add_conflicting_columns(
        documents(spark, rows).withColumns(metadata_columns), "kept", "removed_lines"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = documents(spark, [(1, generate_text(20, "item"))]).toDF(
        "item_id", "text"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def wrap_words(words: list[str], width: int) -> str:
    return "\n".join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    footer = generate_text(12, "footer")
    story = generate_words(120, "story")
    extra_rows = [
        (10, f"{generate_text(40, 10)}\n{footer}"),
        (11, f"{generate_text(40, 11)}\n{footer.upper()}"),
        (12, f"{generate_text(40, 10)}\n{footer}"),
        (13, wrap_words(story, 40)),
        (14, wrap_words(story, 15)),
        (15, f"{generate_text(40, 15)} {generate_text(20, 'item')}"),
    ]
    corpus_dir = write_corpus_dir(spark, tmp_path, EDGE_CASE_ROWS + extra_rows)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = create_persistent_store(spark).store(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = set(
            count_rows(docs, "doc_id") - count_rows(output_df, "doc_id")
        )
        if name == "line_dedup":
            expected_row = (generate_text(40, 11), len(generate_text(40, 11)))
            assert count_rows(output_df.filter("doc_id = 11"), "text", "n_chars") == {
                expected_row: 1
            }
        docs = output_df
    del dropped_ids["mixing"]
    assert dropped_ids == {
        "quality_rules": {1, 2, 3, 6, 7},
        "line_dedup": {12},
        "near_dedup": {14},
        "decontamination": {15},
    }
    final_rows = docs.collect()
    assert final_rows and conflicting_columns_preserved(final_rows)


def test_downstream_stages_handle_blank_texts(spark, tmp_path):
    corpus_dir = write_corpus_dir(spark, tmp_path, EDGE_CASE_ROWS[:3])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    row_counts = [
        stage(spark, docs, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 3, 3, 3, 0]


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, [])).collect()
        == []
    )


@pytest.fixture(scope="module")
def mixture(spark, sample_dir) -> list:
    return corpus_pipeline.run(spark, sample_dir).collect()


def test_sample_corpus_output_has_no_duplicate_lines(mixture):
    lines = [line for row in mixture for line in row.text.split("\n") if line.strip()]
    assert 300 < len(mixture) < 800 and len(set(lines)) == len(lines)


def test_mixture_is_unchanged_with_broadcast_joins_disabled(
    spark, sample_dir, mixture, settings, monkeypatch
):
    monkeypatch.setattr("tractwise.llm.tables.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(broadcast_if_few, "__defaults__", (None, -1))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(mixture)
