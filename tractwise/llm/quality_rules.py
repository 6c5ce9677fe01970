"""Rule-based quality filtering that computes metrics once and reuses them across policies.

A single pass over the texts produces each document's metrics and one failure bit per rule. A policy
is a versioned bitmask over these bits, so changing it or running a rule ablation never rescans the
texts. The rules follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import mark_duplicates, segment_sums, to_struct_array
from tractwise.llm.tables import expand_struct
from tractwise.llm.texts import Spans, Texts, apply_text_udf

REPEAT_WINDOW = 5

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in a five-word window that occurs more than once",
    "n_lines": "lines that have a word",
    "n_stutters": "words that equal the word before",
    "n_letters": "A to Z in either case, and all characters beyond ASCII",
    "n_capitals": "A to Z in upper case",
}

# Failure condition for each rule. A rule's position determines its bit, so add new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "stuttering": "100 * n_stutters > 30 * n_words",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def failures(self) -> Column:
        """Return ``failed_bits`` masked to this policy's rules."""
        return F.col("failed_bits").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
LAYOUT_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, "many_symbols", "repeated_lines"))
PROSE_POLICY = QualityPolicy(
    3,
    (
        *LAYOUT_POLICY.rules,
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
POLICIES = (BASE_POLICY, LAYOUT_POLICY, PROSE_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the ``MEASUREMENTS`` and ``failed_bits`` for each full text, without a shuffle.

    A null or empty text gets zero for every metric and fails only ``too_short``. Rows are evaluated
    independently, so ids may be null or duplicated. Existing columns with these names are
    overwritten.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    bits = [
        F.when(F.expr(condition), RULE_BITS[rule]).otherwise(0)
        for rule, condition in RULES.items()
    ]
    metrics_df = expand_struct(docs, apply_text_udf(_compute_measurements, schema))
    failed_bits = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return metrics_df.withColumn("failed_bits", failed_bits.cast("long"))


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return only the columns to persist: ``doc_id``, the ``MEASUREMENTS`` and ``failed_bits``."""
    return evaluate_rules(docs).select("doc_id", *MEASUREMENTS, "failed_bits")


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and the names of the policy's ``failed_rules``."""
    failed_rule_names = [
        F.when(policy.failures().bitwiseAND(bit) != 0, F.lit(rule))
        for rule, bit in RULE_BITS.items()
    ]
    return metrics_df.withColumns(
        {
            "kept": policy.failures() == 0,
            "policy_version": F.lit(policy.version),
            "failed_rules": F.array_compact(F.array(*failed_rule_names)),
        }
    )


def drop_rejected(docs: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with the input columns unchanged."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    return evaluate_rules(nested_df).filter(policy.failures() == 0).select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule in each policy from a single histogram of ``failed_bits``.

    ``failing`` counts the documents that fail the rule. ``rescued`` counts those that fail no other
    rule in the policy and would be ``kept`` if the rule were dropped; ``rescued_words`` is their
    word count. ``overlap_bits`` marks the other rules that fail together with it on any document.
    An empty input returns no rows.
    """
    histogram_df = metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(RULE_BITS[rule]).cast("long").alias("bit"),
            policy.failures().alias("failures"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        histogram_df.select("documents", "words", F.inline(F.array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(failures = 0, documents, 0)) AS kept"),
            F.expr("sum(if(failures & bit != 0, documents, 0)) AS failing"),
            F.expr("sum(if(failures = bit, documents, 0)) AS rescued"),
            F.expr("sum(if(failures = bit, words, 0)) AS rescued_words"),
            F.expr(
                "bit_or(if(failures & bit != 0, failures ^ bit, 0)) AS overlap_bits"
            ),
        )
    )


def _compute_measurements(column: pa.Array) -> pa.Array:
    texts = Texts(column)
    words, lines = texts.words, texts.lines
    counts = texts.count_characters(texts.bounds)
    has_word = np.diff(texts.line_words) > 0
    repeats_previous = np.zeros(len(words.starts), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return to_struct_array(
        {
            "n_words": np.diff(words.bounds),
            "word_chars": np.diff(texts.bounds)
            - counts["space"]
            - counts["continuation"],
            "n_symbols": counts["symbol"],
            "n_dup_lines": segment_sums(
                has_word & mark_duplicates(lines.hashes, lines.owners), lines.bounds
            ),
            "n_repeat_words": segment_sums(_repeated_window_mask(words), words.bounds),
            "n_lines": segment_sums(has_word, lines.bounds),
            "n_stutters": segment_sums(repeats_previous, words.bounds),
            "n_letters": counts["lower"] + counts["upper"] + counts["wide"],
            "n_capitals": counts["upper"],
        }
    )


def _repeated_window_mask(words: Spans) -> np.ndarray:
    window_starts, hashes = words.windows(range(REPEAT_WINDOW))
    window_starts = window_starts[
        mark_duplicates(hashes, words.owners[window_starts], with_first=True)
    ]
    mask = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        mask[window_starts + offset] = True
    return mask
