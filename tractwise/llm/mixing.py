"""Sample a corpus so that its tokens jointly meet target shares by source, language and topic.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), finds one factor per source,
language and topic. A document's sampling probability is the product of its factors. Spark
aggregates the token count of every combination; only that table is collected to the driver for
fitting, subject to a size limit.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import mark_duplicates, to_struct_array
from tractwise.llm.tables import temporary
from tractwise.llm.texts import Texts, apply_text_udf

MAX_CELLS = 500_000
NUM_TOPICS = 8
TOPIC_WORD_BYTES = 6
MAX_ITERATIONS = 300
TOLERANCE = 1e-4

_POOLED_CODE = -1


@dataclass(frozen=True)
class Shares:
    """Explicit token shares, keyed by value as a string. Unlisted values share the remainder."""

    shares: Mapping[str | None, float]

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                "Shares must not be negative, nor add up to more than one."
            )

    def weights(self, totals: DataFrame) -> tuple[dict[str | None, float], float]:
        """Return the per-value weights and the pooled weight of all other values."""
        return dict(self.shares), max(round(1 - sum(self.shares.values()), 9), 0.0)


@dataclass(frozen=True)
class TemperatureSampling:
    """Shares proportional to tokens ** ``power``: 1 keeps the distribution and 0 makes it uniform.

    The top ``named`` values each get their own factor. All others are pooled under one factor,
    fitted to the sum of their targets.
    """

    power: float = 0.7
    named: int = 200

    def weights(self, totals: DataFrame) -> tuple[dict[str | None, float], float]:
        """Return the per-value weights and the pooled weight of all other values."""
        weighted = totals.select(
            "value", F.pow("tokens", F.lit(self.power)).alias("weight")
        )
        top_weights = dict(weighted.orderBy(F.desc("weight"), "value").take(self.named))
        if len(top_weights) < self.named:
            return top_weights, 0.0
        return top_weights, max(
            weighted.agg(F.sum("weight")).first()[0] - sum(top_weights.values()), 0.0
        )


Targets = Mapping[str, Shares | TemperatureSampling]
BALANCED_TARGETS: Targets = {
    "source": TemperatureSampling(),
    "lang": TemperatureSampling(),
    "topic": TemperatureSampling(),
}


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities per cell, a combination of one value from each dimension.

    ``error`` is the maximum absolute difference between a target share and the expected share. It
    exceeds ``TOLERANCE`` only if the targets conflict on this corpus.
    """

    values: Mapping[str, list[str | None]]
    cells: pd.DataFrame
    expected_tokens: float
    error: float

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``n_tokens``, ``probability``, ``selected`` and, if missing, ``topic`` columns.

        Selection uses a hash of id, text and seed, so it is deterministic across task retries and
        duplicate rows. Texts with no words, or in a cell unseen during fitting, have probability 0.
        """
        annotated = self._draw(docs, seed)
        added_cols = ["n_tokens", "probability", "selected"] + ["topic"] * (
            not _has_topic_column(docs)
        )
        input_cols = [
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_cols
        ]
        return annotated.select(*input_cols, *added_cols)

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows that ``draw`` selects, with the input columns unchanged."""
        return self._draw(docs, seed).where("selected").select("row.*")

    def _draw(self, docs: DataFrame, seed: int) -> DataFrame:
        codes = _encode_dimensions(self.values)
        schema = ", ".join([*(f"{code} int" for code in codes), "probability double"])
        cells = docs.sparkSession.createDataFrame(
            self.cells[[*codes, "probability"]], schema
        )
        probability = F.when(F.col("n_tokens") > 0, F.col("probability"))
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), 11)
            / 2**53
        )
        return (
            _add_mixture_dimensions(docs, list(self.values))
            .withColumns(codes)
            .join(F.broadcast(cells), list(codes), "left")
            .withColumn("probability", F.coalesce(probability, F.lit(0.0)))
            .withColumn("selected", uniform_hash < F.col("probability"))
        )


def fit_mixture(
    docs: DataFrame, targets: Targets = BALANCED_TARGETS, budget: int | None = None
) -> Mixture:
    """Fit sampling probabilities by raking token counts to ``targets``, keyed by column name.

    Tokens are words. Null is treated as a regular value, and the targets of values with no tokens
    are redistributed to the others. If there is no ``topic`` column, a coarse topic is derived: the
    hash bucket with the most of a document's distinct long words. Sampling is without replacement,
    so with no token ``budget`` the mixture is about as large as the targets allow. Empty input
    produces no cells.
    """
    dimensions = list(targets)
    with temporary(docs.sparkSession) as checkpoints:
        token_counts = checkpoints.store(
            _add_mixture_dimensions(docs, dimensions)
            .where("n_tokens > 0")
            .groupBy(*(f"value_{i}" for i in range(len(dimensions))))
            .agg(F.sum("n_tokens").alias("tokens"))
        )
        weights = [
            target.weights(
                token_counts.groupBy(F.col(f"value_{i}").alias("value")).agg(
                    F.sum("tokens").alias("tokens")
                )
            )
            for i, target in enumerate(targets.values())
        ]
        values = {
            name: list(value_weights)
            for name, (value_weights, _) in zip(dimensions, weights)
        }
        codes = _encode_dimensions(values)
        cell_counts = (
            token_counts.withColumns(codes)
            .groupBy(*codes)
            .agg(F.sum("tokens").alias("tokens"))
        )
        cells = (
            cell_counts.limit(MAX_CELLS + 1)
            .toArrow()
            .to_pandas()
            .sort_values(list(codes))
        )
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"The targets make more than {MAX_CELLS} cells; name fewer values."
        )

    # Pooled values have code -1, so their weight comes first.
    marginals = [
        (
            cells[code].to_numpy() - _POOLED_CODE,
            np.array([pooled_weight, *value_weights.values()]),
        )
        for code, (value_weights, pooled_weight) in zip(codes, weights)
    ]
    tokens = cells["tokens"].to_numpy(float)
    probabilities, error = _calibrate(tokens, marginals, budget)
    return Mixture(
        values, cells.assign(probability=probabilities), probabilities @ tokens, error
    )


def _calibrate(
    tokens: np.ndarray,
    marginals: list[tuple[np.ndarray, np.ndarray]],
    budget: int | None,
) -> tuple[np.ndarray, float]:
    """Fit cell probabilities for ``budget``, or for the largest budget that meets the targets."""
    is_eligible = np.logical_and.reduce(
        [weights[group_ids] > 0 for group_ids, weights in marginals]
    )
    eligible_tokens = tokens * is_eligible
    if not eligible_tokens.any() or budget == 0:
        return np.zeros(len(tokens)), 0.0
    target_shares, max_budget = [], np.inf
    for group_ids, weights in marginals:
        available = np.bincount(group_ids, eligible_tokens, len(weights))
        share = np.where(available > 0, weights, 0) / weights[available > 0].sum()
        target_shares.append((group_ids, share))
        max_budget = min(max_budget, np.min(available[share > 0] / share[share > 0]))

    fits = []
    for trial_budget in (
        max_budget * np.linspace(1, 0.05, 20)
        if budget is None
        else [min(budget, max_budget)]
    ):
        fits.append(_rake(eligible_tokens, target_shares, trial_budget))
        if fits[-1][1] <= TOLERANCE:
            break
    min_error = min(error for _, error in fits)
    return next(fit for fit in fits if fit[1] <= max(TOLERANCE, 1.1 * min_error))


def _rake(
    tokens: np.ndarray,
    target_shares: list[tuple[np.ndarray, np.ndarray]],
    budget: float,
) -> tuple[np.ndarray, float]:
    """Scale each dimension to its target shares in turn, capping cell probabilities at 1."""
    factors = (tokens > 0) * 1.0
    for _ in range(MAX_ITERATIONS):
        for group_ids, share in target_shares:
            expected = np.bincount(
                group_ids, np.minimum(factors, 1) * tokens, len(share)
            )
            scale = np.divide(
                share * budget, expected, out=np.ones(len(share)), where=expected > 0
            )
            factors = np.minimum(factors * scale[group_ids], 1e100)
        expected = np.minimum(factors, 1) * tokens
        error = max(
            np.abs(np.bincount(group_ids, expected, len(share)) / budget - share).max()
            for group_ids, share in target_shares
        )
        if error <= TOLERANCE:
            break
    return np.minimum(factors, 1).round(12), float(error)


def _encode_dimensions(values: Mapping[str, list[str | None]]) -> dict[str, Column]:
    """Encode each dimension's value as its index in ``values``, or ``_POOLED_CODE`` if unlisted."""
    codes = {}
    for i, categories in enumerate(values.values()):
        value = F.col(f"value_{i}")
        position = F.array_position(F.lit(categories).cast("array<string>"), value) - 1
        null_code = categories.index(None) if None in categories else _POOLED_CODE
        codes[f"code_{i}"] = (
            F.when(value.isNull(), null_code).otherwise(position).cast("int")
        )
    return codes


def _has_topic_column(docs: DataFrame) -> bool:
    return "topic" in map(str.lower, docs.columns)


def _add_mixture_dimensions(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """Nest the input in ``row``; add ``n_tokens``, derived ``topic`` and string dimension values."""
    text_stats = apply_text_udf(
        _compute_token_count_and_topic, "n_tokens bigint, topic int"
    )
    rows = docs.select(F.struct("*").alias("row"), text_stats.alias("found")).select(
        "row", "found.*"
    )
    derived_cols = {} if _has_topic_column(docs) else {"topic": F.col("topic")}
    return rows.withColumns(
        {
            f"value_{i}": derived_cols.get(name, F.col("row")[name]).cast("string")
            for i, name in enumerate(dimensions)
        }
    )


def _compute_token_count_and_topic(column: pa.Array) -> pa.Array:
    words = Texts.lowered(column).words
    is_long_word = words.ends - words.starts >= TOPIC_WORD_BYTES
    hashes = words.hashes[is_long_word]
    doc_indices = words.owners[is_long_word]
    bins = doc_indices * NUM_TOPICS + (hashes % np.uint64(NUM_TOPICS)).astype(np.int64)
    topic_counts = np.bincount(
        bins[~mark_duplicates(hashes, doc_indices)], minlength=len(column) * NUM_TOPICS
    )
    topics = topic_counts.reshape(-1, NUM_TOPICS).argmax(axis=1).astype(np.int32)
    return to_struct_array({"n_tokens": np.diff(words.bounds), "topic": topics})
