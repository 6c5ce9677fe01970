"""Tests for the Pitman-Yor language model: sampling, probabilities and held-out performance."""

import math
import random
import zlib
from collections import Counter
from itertools import islice, pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    add_conflicting_columns,
    words_of,
)
from tractwise.llm import language_model, queries
from tractwise.llm.bigrams import CONTEXT, Grid
from tractwise.llm.language_model import (
    PitmanYorPrior,
    GibbsSampler,
    fit_language_model,
)
from tractwise.llm.parcels import Parcel, by_address
from tractwise.llm.seating import log_stirling_rows, sample_table_counts

FAST_SAMPLER = GibbsSampler(burn_in=1, samples=2)
END_TOKEN = None


def tokens(text: str | None) -> list:
    return [*words_of(text, lower=True), END_TOKEN]


def expected_base_metrics(text: str | None, counts: Counter) -> tuple:
    doc_tokens = tokens(text)
    total = counts.total() + 0.1 * (len(counts) + 1)
    score = math.fsum(math.log10((counts[token] + 0.1) / total) for token in doc_tokens)
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        pytest.approx(score, rel=1e-9),
    )


def spy_on_shuffles(monkeypatch, *handler_names: str) -> list[Parcel]:
    """Return a list that records each Parcel shuffled to the named handlers."""
    shuffled = []

    def by_address_spy(handler, *dfs, **kwargs):
        if getattr(handler, "__name__", None) in handler_names:
            shuffled.extend(
                Parcel(**row.asDict()) for df in dfs for row in df.collect()
            )
        return by_address(handler, *dfs, **kwargs)

    monkeypatch.setattr(language_model, "by_address", by_address_spy)
    return shuffled


def test_array_serialization_round_trip():
    arrays = [
        np.array(values)
        for values in ([-128, 127], [128], [-129], [-(2**63)], [2**63 - 1])
    ]
    arrays += [np.ones((2, 3), np.float32), np.zeros(0, np.uint64)]
    for original, decoded in zip(arrays, Parcel.of(0, 0, arrays).arrays(), strict=True):
        assert original.dtype == decoded.dtype and np.array_equal(original, decoded)


def test_stirling_numbers_match_simulated_chinese_restaurant_process():
    rng = random.Random(0)
    discount = 0.6
    strength = 2.0
    frequencies = Counter()
    for _ in range(20_000):
        tables = 0
        for customers in range(6):
            tables += rng.random() < (strength + discount * tables) / (
                strength + customers
            )
        frequencies[tables] += 1 / 20_000
    stirling_numbers = np.exp(next(islice(log_stirling_rows(discount), 5, None)))
    weights = stirling_numbers * np.cumprod(strength + discount * np.arange(6))
    assert weights / weights.sum() == pytest.approx(
        [frequencies[t] for t in range(1, 7)], abs=0.01
    )


@pytest.mark.parametrize("customers", [1, 2, 9, 64, 500])
@pytest.mark.parametrize("rate_per_customer", [1e-4, 0.3, 5])
def test_sampled_table_counts_match_exact_conditional_mean(
    customers, rate_per_customer
):
    rate = rate_per_customer * customers
    tables = np.arange(1, customers + 1)
    log_weights = next(
        islice(log_stirling_rows(0.8), customers - 1, None)
    ) + tables * np.log(rate)
    expected_mean = np.average(tables, weights=np.exp(log_weights - log_weights.max()))
    ones = np.ones(20_000, int)
    samples = sample_table_counts(
        customers * ones, rate * ones, 0.8, np.random.default_rng(0)
    )
    assert samples.min() >= 1 and samples.max() <= customers
    assert samples.mean() == pytest.approx(
        expected_mean, rel=0.02 if customers <= 64 else 0.1
    )


def test_probabilities_sum_to_one_in_every_context(spark):
    rng = random.Random(1)
    vocabulary = generate_words(12, "few")
    lengths = [rng.randint(0, 40) for _ in range(300)]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 13), k=length)) for length in lengths
    ]
    model = fit_language_model(documents(spark, list(enumerate(texts))), FAST_SAMPLER)
    symbols = [*vocabulary, "unknown"]
    test_texts = ["", *symbols, *(f"{a} {b}" for a in symbols for b in symbols)]
    scored = sorted(
        model.score(documents(spark, list(enumerate(test_texts))), waves=2).collect()
    )
    text_probs = {text: 10**row.score for text, row in zip(test_texts, scored)}
    # P(a b) / P(a) is P(b | a) P(end | b) / P(end | a). If P(. | a) sums to one, then
    # 1 / P(end | a) solves this system, and the start context must sum to one as well.
    ratios = np.array(
        [[text_probs[f"{a} {b}"] / text_probs[a] for b in symbols] for a in symbols]
    )
    inverse_end_probs = np.linalg.solve(
        np.eye(len(symbols)) - ratios, np.ones(len(symbols))
    )
    assert text_probs[""] + inverse_end_probs @ [
        text_probs[a] for a in symbols
    ] == pytest.approx(1, abs=1e-4)
    distinct_bigrams = len(
        {pair for text in texts for pair in pairwise([END_TOKEN, *tokens(text)])}
    )
    assert all(
        distinct_bigrams < n < model.totals.n_tokens
        for n in model.totals.parent_customers
    )
    repartitioned_model = fit_language_model(
        documents(spark, list(enumerate(texts))).repartition(5), FAST_SAMPLER
    )
    assert repartitioned_model.totals == model.totals


def test_deterministic_seating_matches_closed_form_probabilities(spark):
    # Every token occurs once, so each has one table in its context and one in the parent.
    sampler = GibbsSampler(
        PitmanYorPrior(0.5, 1), PitmanYorPrior(0.25, 2), burn_in=1, samples=1
    )
    model = fit_language_model(documents(spark, [(1, "a b c")]), sampler)
    p_parent_oov = (2 + 0.25 * 4) / 5 / (2 + 4)
    p_parent = 0.75 / (2 + 4) + p_parent_oov
    p_seen = (0.5 + 1.5 * p_parent) / 2
    p_unseen = 1.5 * p_parent / 2
    p_oov = 1.5 * p_parent_oov / 2
    expected = {
        "A b c": p_seen**4,
        "c": p_unseen * p_seen,
        "z": p_oov * p_parent,
        "": p_unseen,
    }
    scored = sorted(
        model.score(documents(spark, list(enumerate(expected))), waves=1).collect()
    )
    assert [10**row.score for row in scored] == pytest.approx(list(expected.values()))
    assert scored[0].perplexity == pytest.approx(1 / p_seen)


def test_edge_case_rows_are_counted_and_scored_without_truncation(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "n_tokens"
    )
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in tokens(text))
    model = fit_language_model(docs, GibbsSampler(burn_in=0, samples=1))
    actual = [row[:4] for row in model.score(docs, waves=1).collect()]
    expected = [
        (doc_id, *expected_base_metrics(text, counts))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert len(actual) == len(expected)
    assert all(
        actual.count(row) == EDGE_CASE_ROWS.count(input_row)
        for row, input_row in zip(expected, EDGE_CASE_ROWS)
    )
    assert model.score(docs.limit(0), waves=1).collect() == []


def test_gibbs_sweeps_do_not_shuffle_hashes(spark, monkeypatch):
    shuffled = spy_on_shuffles(monkeypatch, "seat_cell", "seat_slice")
    rows = [(1, "a b a b c"), (1, "a b a b c"), (None, "c a d"), (2, None), (3, "")]
    model = fit_language_model(
        documents(spark, rows), GibbsSampler(burn_in=0, samples=2)
    )
    bigrams = {
        pair for _, text in rows for pair in pairwise([END_TOKEN, *tokens(text)])
    }
    assert model.totals.parent_customers[0] == len(bigrams)
    assert {array.dtype.kind for message in shuffled for array in message.arrays()} == {
        "i",
        "f",
    }


def test_each_context_shard_is_shuffled_in_only_one_wave(spark, monkeypatch):
    shuffled = spy_on_shuffles(monkeypatch, "_look_up")
    text = " ".join(generate_words(30, "few"))
    model = fit_language_model(
        documents(spark, [(1, text)]), GibbsSampler(burn_in=0, samples=1)
    )
    rows = [(1, text), (1, text), (None, f"unknown {text}"), (2, None), (3, "")]
    multi_wave_rows = (
        model.score(documents(spark, rows), waves=2).orderBy("doc_id").collect()
    )
    shuffle_counts = Counter(
        message.address
        for message in shuffled
        if message.kind == language_model._VOCABULARY
    )
    assert {
        count
        for address, count in shuffle_counts.items()
        if Grid.side_of(address) == CONTEXT
    } == {1}
    single_wave_rows = (
        model.score(documents(spark, rows), waves=1).orderBy("doc_id").collect()
    )
    assert [tuple(row) for row in multi_wave_rows] == [
        pytest.approx(tuple(row)) for row in single_wave_rows
    ]


def test_empty_training_set_makes_every_token_out_of_vocabulary(spark):
    model = fit_language_model(documents(spark, []), GibbsSampler(burn_in=0, samples=1))
    (row,) = model.score(documents(spark, [(1, "a b")]), waves=1).collect()
    assert row[1:] == pytest.approx((3, 0, 0, 0, 1))


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    texts = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        t
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for t in tokens(text)
    )
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in actual
    } == {doc_id: expected_base_metrics(text, counts) for doc_id, text in texts.items()}
    assert {row.train_tokens for row in actual} == {counts.total()}
    held_out_rows = [row for row in actual if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )
