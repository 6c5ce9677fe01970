"""Tests for quality rules: metrics, filtering policies and ablations."""

from collections import Counter

from tests.builders import physical_plan, count_rows
from tests.comparison import diff_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    conflicting_columns_preserved,
    documents,
    generate_words,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tractwise.llm import quality_rules as rules
from tractwise.llm import queries

WORDS = generate_words(60, "rules")
# Synthetic texts that each fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": "just a few words",
    "repeated_passages": " ".join(WORDS + WORDS[:10]),
    "many_symbols": " | ".join(WORDS),
    "repeated_lines": generate_text(60, 1) + "\nnext page" * 5,
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 5 for word in WORDS),
    "few_letters": " ".join(str(number) for number in range(100, 160)),
    "shouting": generate_text(60, 2).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
}


def measure(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(i, i + 5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_rows_match_reference_metrics_and_preserve_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (9, "a a a a a a\n \n \nA a"),
    ]
    actual = rules.evaluate_rules(
        add_conflicting_columns(documents(spark, rows), "n_words")
    ).collect()
    assert [tuple(row[name] for name in rules.MEASUREMENTS)[:5] for row in actual] == [
        measure(text) for _, text in rows
    ]
    assert conflicting_columns_preserved(actual)
    assert [row.failed_bits for row in actual[:3]] == [rules.RULE_BITS["too_short"]] * 3


def test_each_rule_sets_its_own_bit_and_policies_differ_only_by_mask(spark):
    metrics_df = rules.build_quality_metrics(
        documents(
            spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(60, 3)]))
        )
    )
    results = rules.apply_policy(metrics_df).collect()
    assert [row.failed_rules for row in results] == [[rule] for rule in rules.RULES] + [
        []
    ]
    kept_counts = [
        rules.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in rules.POLICIES
    ]
    assert kept_counts == [8, 6, 1]


def test_ablation_predicts_rows_kept_when_rule_is_disabled(spark, sample_dir):
    metrics_df = rules.build_quality_metrics(
        queries.read(spark, sample_dir, "documents")
    )
    failure_masks = list(count_rows(metrics_df, "failed_bits").elements())
    report = rules.compute_rule_ablations(metrics_df, [rules.PROSE_POLICY]).collect()
    assert len(report) == len(rules.RULES) and any(row.rescued for row in report)
    for row in report:
        bit = rules.RULE_BITS[row.rule]
        assert row.kept + row.rescued == sum(mask & ~bit == 0 for mask in failure_masks)
        assert row.failing == sum(mask & bit > 0 for mask in failure_masks)


def test_filter_evaluates_udf_once_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "n_words", "failed_bits"
    )
    filtered_df = rules.drop_rejected(docs)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.columns == docs.columns
    assert count_rows(filtered_df, "doc_id", "n_words") == {
        (None, "mine"): 1,
        (4, "mine"): 3,
        (5, "mine"): 1,
    }


def test_empty_input_returns_empty_metrics(spark):
    metrics_df = rules.build_quality_metrics(documents(spark, []))
    assert (
        rules.apply_policy(metrics_df).collect()
        == rules.compute_rule_ablations(metrics_df).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.rule_verdicts(spark, sample_dir).toArrow()
    assert diff_tables(actual, run_reference_sql(sample_dir, "rule_verdicts")) == []
