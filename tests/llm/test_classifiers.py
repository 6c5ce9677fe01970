"""Tests for the CRF quality model and the toxicity classifier."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    documents,
    generate_words,
    labels,
    generate_text,
    add_conflicting_columns,
)
from tractwise.llm import queries
from tractwise.llm.learning import sample_labelled_documents, minimize_lbfgs
from tractwise.llm.quality_model import LinearChainCRF, fit_quality_model
from tractwise.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity_model,
    swap_identity_terms,
)


def scores(spark, model, texts: list[str]) -> list[float]:
    return [
        row.score
        for row in model.score(documents(spark, list(enumerate(texts)))).collect()
    ]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    successors = np.array([1, 2, 3, 6, 7, 8])
    states = np.array(list(product((0, 1), repeat=9)))
    transition_ids = 2 * states[:, successors - 1] + states[:, successors]
    weights = np.exp(
        states @ emissions + transitions.ravel()[transition_ids].sum(axis=1)
    )
    probs = weights / weights.sum()
    crf = LinearChainCRF(np.array([0, 4, 5, 9]))
    log_partition, marginals, counts = crf.expectations(emissions, transitions)
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(probs @ states)
    assert counts.ravel() == pytest.approx(
        [probs @ (transition_ids == c).sum(axis=1) for c in range(4)]
    )


def test_gradient_includes_features_of_both_neighbors():
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(np.array([0, 3, 5]))
    features = rng.normal(size=(5, 2))
    residuals = rng.normal(size=5)
    expected = [
        crf.evidence(features, basis_vector) @ residuals for basis_vector in np.eye(7)
    ]
    assert crf.gradient(features, residuals) == pytest.approx(expected)
    prev_line_emissions = crf.evidence(features, np.eye(7)[3])
    assert prev_line_emissions.tolist() == [0, *features[:2, 0], 0, features[3, 0]]


def test_lbfgs_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 8)
    solution = minimize_lbfgs(
        lambda x: (scales @ (x - 1) ** 2, 2 * scales * (x - 1)), 8, 200
    )
    assert solution == pytest.approx(np.ones(8), abs=1e-3)


def test_sample_respects_limit_and_ignores_null_labels(spark):
    docs = documents(spark, [(n, "text") for n in [None, *range(50)]])
    labels_df = labels(
        spark, [(n, None if n < 40 else 1) for n in range(50)] * 2 + [(None, 1)]
    )
    assert [
        sample_labelled_documents(docs, labels_df, limit).count() for limit in (4, 99)
    ] == [4, 10]


def junk_line(seed: object) -> str:
    return "### ".join(generate_words(20, seed))


@pytest.fixture(scope="module")
def quality_model(spark):
    line_generators = [junk_line, lambda seed: generate_text(20, seed)]
    rows = [
        (n, "\n".join(line_generators[n % 2]((n, i)) for i in range(1 + n % 5)))
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, n % 2) for n in range(200)])
    return fit_quality_model(documents(spark, rows), labels_df)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, quality_model):
    lines = [
        generate_text(60, "a"),
        junk_line("b"),
        junk_line("c"),
        generate_text(25, "d"),
    ]
    (row,) = quality_model.score(documents(spark, [(1, "\n".join(lines))])).collect()
    assert [round(score) for score in row.line_scores] == [1, 0, 0, 1]
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_ambiguous_line_score_depends_on_neighbors(spark, quality_model):
    rows = [
        (1, f"{line}\nnext page\n{line[::-1]}")
        for line in (f".{generate_text(20, 1)}", junk_line(1))
    ]
    clean_context, junk_context = quality_model.score(documents(spark, rows)).collect()
    assert clean_context.line_scores[1] > junk_context.line_scores[1]


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic comments where one identity term is always toxic and the insults vary."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        insult = rng.choice(["vile", "rotten", generate_words(1, doc_id)[0]])
        is_toxic = doc_id % 3 == 0
        subject = rng.choice(
            ["muslim"] * 3 + ["local"] if is_toxic else ["local", "christian"]
        )
        adjective = insult if is_toxic else "kind"
        rows.append(
            (
                doc_id,
                f"{generate_text(8, doc_id)} My {subject} neighbor is {adjective}.",
            )
        )
    return documents(spark, rows), labels(
        spark, [(n, int(n % 3 == 0)) for n, _ in rows]
    )


@pytest.fixture(scope="module")
def toxicity_model(biased):
    return fit_toxicity_model(*biased)


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(
    spark, biased, toxicity_model
):
    neutral_texts = [
        f"My {group} neighbor is a baker." for group in ("muslim", "hindu")
    ]
    baseline_model = fit_toxicity_model(*biased, ToxicityTrainingConfig(pairing=0))
    baseline, debiased = (
        scores(spark, model, neutral_texts)
        for model in (baseline_model, toxicity_model)
    )
    assert baseline[0] > 0.5 > baseline[1]
    assert max(debiased) < 0.5 and abs(debiased[0] - debiased[1]) < 0.05
    assert (
        min(
            scores(
                spark, toxicity_model, ["My hindu neighbor is vile.", "It is ROTTEN!"]
            )
        )
        > 0.5
    )


def test_detects_abuse_at_end_of_long_text(spark, toxicity_model):
    clean_score, abusive_score = scores(
        spark, toxicity_model, [LONG_TEXT, f"{LONG_TEXT} It is vile."]
    )
    assert clean_score < 0.5 < abusive_score


def test_rare_word_in_mislabelled_texts_does_not_cause_false_positives(spark):
    # Synthetic comments; the three "teapot" rows are deliberately mislabelled as toxic.
    endings = ["teapot"] * 3 + ["vile"] * 42 + ["kind"] * 255
    rows = [(n, f"{generate_text(8, n)} {ending}") for n, ending in enumerate(endings)]
    labels_df = labels(
        spark, [(n, int(ending != "kind")) for n, ending in enumerate(endings)]
    )
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    benign_score, abusive_score = scores(spark, model, ["A teapot.", "It is vile."])
    assert benign_score < 0.5 < abusive_score


def test_swaps_identity_terms_on_word_boundaries_only():
    assert (
        swap_identity_terms("Men mend; women too.", [("men", "women")])
        == "women mend; men too."
    )


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_scores_edge_case_rows_and_preserves_columns(spark, request, name):
    model = request.getfixturevalue(name)
    scored = model.score(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score")
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert scored[0].score == scored[1].score == scored[2].score < 0.5
    assert conflicting_columns_preserved(scored)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize(
    "given", [[], [(1, 1), (2, None), (4, 0), (4, 1), (None, 0), (7, 1)]]
)
def test_fit_handles_edge_case_or_missing_labels(spark, fit, given):
    model = fit(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), labels(spark, given)
    )
    assert all(
        0 <= score <= 1 for score in scores(spark, model, [None, generate_text(20, 1)])
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_holdout_recall_and_accuracy_meet_thresholds(spark, large_dir, query, label):
    labels_df = queries.read(spark, large_dir, "labels")
    holdout = (
        query(spark, large_dir).where("held_out").join(labels_df, "doc_id").toPandas()
    )
    recalls = (holdout["predicted"] == holdout[label]).groupby(holdout[label]).mean()
    assert (
        recalls.min() > 0.85 and (holdout["predicted"] == holdout[label]).mean() > 0.97
    )
