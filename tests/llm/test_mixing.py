"""Tests that raking (iterative proportional fitting) meets all mixture targets simultaneously."""

import pytest
from pyspark.sql import functions as F

from tests.builders import count_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tractwise.llm import queries
from tractwise.llm.mixing import TOLERANCE, Shares, TemperatureSampling, fit_mixture


@pytest.fixture
def skewed(spark):
    """Return synthetic documents where one source has half the rows and language depends on source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7)) AS text",
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 10 > 1 THEN concat('s', id % 10) END AS source",
        "if(pmod(hash(id), 10) < if(id % 2 = 0, 8, 4), 'en', 'de') AS lang",
        "pmod(hash(id, 1), 3) AS topic",
    )


def shares(draws, group_col: str, weight_col: str) -> dict:
    tokens = (
        (draws["n_tokens"] * draws[weight_col])
        .groupby(draws[group_col].fillna("none"))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_explicit_targets_are_met_in_every_dimension(skewed):
    targets = {
        "source": Shares({"web": 0.3, None: 0.25, "s3": 0.0}),
        "lang": Shares({"en": 0.4, "de": 0.4, "absent": 0.2}),
        "topic": Shares({"0": 0.5}),
    }
    mixture = fit_mixture(skewed, targets, budget=30_000)
    draws = mixture.draw(skewed).toPandas()
    assert mixture.error <= TOLERANCE and mixture.expected_tokens == pytest.approx(
        30_000, rel=1e-3
    )
    for weight_col, tolerance in [("probability", 1e-3), ("selected", 0.02)]:
        source, lang, topic = (shares(draws, column, weight_col) for column in targets)
        actual = source["web"], source["none"], source["s3"], lang["en"], topic[0]
        assert actual == pytest.approx((0.3, 0.25, 0, 0.5, 0.5), abs=tolerance)
    assert draws["probability"].between(0, 1).all()
    sampled_ids = set(count_rows(mixture.sample(skewed.repartition(7)), "doc_id"))
    assert sampled_ids == set(draws["doc_id"][draws["selected"]])
    assert sampled_ids != set(count_rows(mixture.sample(skewed, seed=1), "doc_id"))


def test_values_outside_top_n_share_one_scaling_factor(skewed):
    draws = (
        fit_mixture(skewed, {"source": TemperatureSampling(power=0.5, named=1)})
        .draw(skewed)
        .toPandas()
    )
    weights = draws.groupby("source", dropna=False)["n_tokens"].sum() ** 0.5
    web_share = shares(draws, "source", "probability")["web"]
    assert web_share == pytest.approx(weights["web"] / weights.sum(), abs=1e-3)


def test_corpus_that_meets_targets_is_not_downsampled(skewed):
    identity_targets = dict.fromkeys(("source", "lang"), TemperatureSampling(power=1))
    assert fit_mixture(skewed, identity_targets).sample(skewed).count() == 30_000


def test_conflicting_targets_report_fit_error_and_still_yield_sample(skewed):
    docs = skewed.withColumn("source", F.col("lang"))
    mixture = fit_mixture(
        docs, {"source": Shares({"en": 0.8}), "lang": Shares({"en": 0.5})}
    )
    assert mixture.error > 0.1 and mixture.expected_tokens > 50_000
    with pytest.raises(ValueError):
        Shares({"en": 0.8, "de": 0.8})


def test_edge_case_rows_get_valid_probabilities_and_preserve_columns(spark):
    null_columns = dict.fromkeys(("source", "lang"), F.lit(None).cast("string"))
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS).withColumns(null_columns),
        "probability",
        "code_0",
    )
    mixture = fit_mixture(
        docs, dict.fromkeys(("source", "lang", "topic"), TemperatureSampling(power=1))
    )
    draws = mixture.draw(docs).collect()
    assert [row.probability for row in draws] == [0] * 3 + [1] * 7
    assert conflicting_columns_preserved(draws) and draws[7].n_tokens == 150_000
    assert count_rows(mixture.sample(docs), "probability") == {"mine": 7}
    assert fit_mixture(docs.limit(0)).draw(docs.limit(0)).collect() == []


def test_query_rebalances_languages(spark, sample_dir):
    draws = queries.mixture_draws(spark, sample_dir).toPandas()
    weights = draws.groupby("lang")["n_tokens"].sum() ** 0.7
    expected = (weights / weights.sum()).to_dict()
    assert shares(draws, "lang", "probability") == pytest.approx(expected, abs=1e-3)
    assert draws["selected"].mean() > 0.5
