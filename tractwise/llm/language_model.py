"""Fit a hierarchical Pitman-Yor bigram model (Teh, 2006) on a full corpus and score documents.

In Chinese restaurant process terms, each context is a restaurant whose customers are the words that
follow it. Each table contributes one customer to a parent restaurant shared by all contexts, whose
base distribution is uniform over the vocabulary plus one unknown word. Gibbs sampling resamples the
seating arrangement over several sweeps, and a word's probability is its mean predictive probability
over the final samples.

Given the parent's word distribution and one auxiliary gamma variable per restaurant, the seating
arrangements of all bigrams are independent. Each sweep therefore has two parallel steps: the cells
of a ``Grid`` resample their bigrams' table counts, then the vocabulary slices resample the parent
and the auxiliary variables. No words or bigrams are pruned, and only a few sums per slice are
collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import find_run_offsets, batch_by_size, mix64
from tractwise.llm.bigrams import (
    BOUNDARY_TOKEN,
    CONTEXT,
    SIDES,
    MAX_TOKENS_PER_BATCH,
    WORD,
    Grid,
)
from tractwise.llm.parcels import Parcel, by_address, filter_by_kind
from tractwise.llm.seating import sample_table_counts
from tractwise.llm.tables import CheckpointStore, create_persistent_store, temporary
from tractwise.operators.columns import union_batches
from tractwise.operators.joins import broadcast_if_few, lookup_join

# Parcel kinds (message types), in the order in which a block receives them.
(
    _PAIRS,  # to a cell: its contexts, its words, and each bigram's context, word and value
    _REPEATS,  # to a cell: bigrams seen more than once, the only ones whose table count can vary
    _PLACES,  # slice indices of those bigrams' contexts or words; the sender identifies the side
    _VOCABULARY,  # to a slice: its hashes, their token counts, and other per-hash values
    _SINGLES,  # to a slice: the number of singleton bigrams for each hash
    _COUNTS,  # partial counts to sum, by bigram for a cell, or by hash or index for a slice
    _SAMPLE,  # a block's table counts after one sweep
    _QUESTION,  # to a slice: a lookup request for the values at the given hashes or indices
    _ANSWER,  # the lookup response; the sender identifies the side
    _BUNDLE,  # a batch of bigrams to score; the sender is the cell they belong to
    _TOTALS,  # the totals of one slice
    _SHARES,  # document keys and their partial sums from one batch
) = range(12)

BASE_SMOOTHING = 0.1
_KEYS_PER_BUCKET = 500_000
_SUM_COLUMNS = ("n_ends", "n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class PitmanYorPrior:
    """A Pitman-Yor prior, with a ``discount`` between 0 and 1 and a positive ``strength``."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def new_table_weight(self, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalized probability of opening a new table (backing off to the parent)."""
        return self.strength + self.discount * tables

    def draw_rate(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample the gamma variable that makes a restaurant's words conditionally independent."""
        return rng.gamma(self.strength / self.discount + tables, self.discount)


@dataclass(frozen=True)
class GibbsSampler:
    """Sampler settings: the priors, the number of burn-in sweeps and the samples to average.

    The first sweep assigns one table to each bigram, which is equivalent to Kneser-Ney smoothing.
    """

    contexts: PitmanYorPrior = PitmanYorPrior(0.9, 20.0)
    parent: PitmanYorPrior = PitmanYorPrior(0.7, 20.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def random(self, sweep: int, address: int) -> np.random.Generator:
        """Return a generator seeded per sweep and block, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, sweep, address % 2**63])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a materialized DataFrame of parameter blocks, plus global totals."""

    blocks: DataFrame
    totals: "_Totals"

    def score(self, docs: DataFrame, waves: int = 4) -> DataFrame:
        """Score the full text of each input row, returning its ``doc_id`` and scores.

        Tokens are the words, ASCII-lowercased, plus an end token, so a null or empty text has one
        token. ``score`` is their log10 probability, and ``perplexity`` is the per-token perplexity.
        ``n_known`` counts how many of the ``n_tokens`` were seen in training. ``base_score`` is the
        log10 probability under a smoothed unigram baseline. Ids may be null or duplicated, other
        columns are ignored, and empty input returns no rows.

        ``waves`` is the number of passes over which the grid's rows are split. Each pass rereads the
        texts, but needs only its fraction of the disk space of the full shuffle.
        """
        keyed_docs = docs.select(
            "doc_id", "text", F.xxhash64("doc_id", "text").alias("key")
        )
        row_bounds = np.unique(
            np.linspace(0, self.totals.grid.size, waves + 1).astype(int)
        ).tolist()
        n_buckets = self.totals.grid.size + docs.count() // _KEYS_PER_BUCKET
        with temporary(docs.sparkSession) as temp_store:
            partial_sums = [
                self._score_rows(keyed_docs, range(*r), n_buckets, temp_store)
                for r in pairwise(row_bounds)
            ]
            sums = (
                union_batches(partial_sums)
                .groupBy("key")
                .agg(*(F.sum(n).alias(n) for n in _SUM_COLUMNS))
            )
            # Duplicate rows share a key and each adds one end token, so divide by the end token count.
            per_doc = {name: F.col(name) / F.col("n_ends") for name in _SUM_COLUMNS}
            scores = lookup_join(
                keyed_docs.drop("text"), sums.hint("merge"), ["key"]
            ).select(
                "doc_id",
                per_doc["n_tokens"].cast("long").alias("n_tokens"),
                per_doc["n_known"].cast("long").alias("n_known"),
                per_doc["base_score"].alias("base_score"),
                per_doc["score"].alias("score"),
                F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")).alias(
                    "perplexity"
                ),
            )
            return create_persistent_store(docs.sparkSession).store(scores)

    def _score_rows(
        self,
        keyed_docs: DataFrame,
        grid_rows: range,
        n_buckets: int,
        result_store: CheckpointStore,
    ) -> DataFrame:
        """Compute each key's partial sums over the bigrams in ``grid_rows``, aggregated by bucket."""
        grid = self.totals.grid
        with temporary(keyed_docs.sparkSession) as temp_store:
            bigram_counts = grid.deal(keyed_docs, _COUNTS, grid_rows)
            batched = temp_store.store(
                by_address(_BigramBatcher(grid), bigram_counts, divisible=True), "kind"
            )
            batches = filter_by_kind(batched, _BUNDLE)
            cells = range(grid_rows.start * grid.size, grid_rows.stop * grid.size)
            slices = {
                grid.slice_address(cell, side) for cell in cells for side in SIDES
            }
            vocabulary = filter_by_kind(self.blocks, _VOCABULARY).where(
                F.col("address").isin(slices)
            )
            responses = by_address(
                _look_up, vocabulary, filter_by_kind(batched, _QUESTION)
            )
            in_grid_rows = F.col("address").between(cells[0], cells[-1])
            cell_to_batch = batches.selectExpr("sender AS address", "address AS bundle")
            pairs = (
                filter_by_kind(self.blocks, _PAIRS)
                .where(in_grid_rows)
                .join(broadcast_if_few(cell_to_batch, cell_to_batch.count()), "address")
                .selectExpr("bundle AS address", "sender", "payload", "kind")
            )
            schema = ", ".join(
                ["key bigint", *(f"{name} double" for name in _SUM_COLUMNS)]
            )
            partial_scores = by_address(
                partial(self.totals.score_bundle, n_buckets), pairs, responses, batches
            )
            return result_store.store(
                by_address(_sum_partial_scores, partial_scores, layout=schema)
            )


def fit_language_model(
    docs: DataFrame, sampler: GibbsSampler = GibbsSampler()
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row, including duplicates. Null is treated as empty.

    The result does not depend on how the input is partitioned. If there are no rows, every token
    maps to the unknown word, which then has probability 1.
    """
    grid = Grid.for_corpus(docs)
    with temporary(docs.sparkSession) as temp_store:
        bigram_counts = grid.deal(docs.select("text", F.lit(0).alias("key")), _COUNTS)
        cells = temp_store.store(
            by_address(partial(_count_cell, grid), bigram_counts), "kind"
        )
        slices = temp_store.store(
            by_address(_count_slice, filter_by_kind(cells, _COUNTS)), "kind"
        )
        n_tokens, n_words = _collect_totals(slices, 2)
        index_inputs = filter_by_kind(slices, _VOCABULARY), filter_by_kind(
            cells, _QUESTION
        )
        indexed = temp_store.store(
            by_address(_index_repeated_hashes, *index_inputs), "kind"
        )
        repeats = filter_by_kind(cells, _REPEATS), filter_by_kind(indexed, _PLACES)

        rng = np.random.default_rng(sampler.seed)
        state, tables, mass, history = slices, n_words, 0.0, []
        for sweep_index in range(sampler.burn_in + sampler.samples):
            new_table_mass = rng.gamma(sampler.parent.new_table_weight(tables))
            sweep = _GibbsSweep(
                grid,
                sampler,
                sweep_index,
                parent_mass=mass + new_table_mass,
                uniform_mass=new_table_mass / (n_words + 1),
                parent_rate=sampler.parent.draw_rate(tables, rng) / (n_words + 1),
            )
            cell_updates = by_address(
                sweep.seat_cell, *repeats, filter_by_kind(state, _ANSWER)
            )
            slice_inputs = cell_updates, filter_by_kind(indexed, _SINGLES, _QUESTION)
            state = temp_store.store(
                by_address(sweep.seat_slice, *slice_inputs), "kind"
            )
            customers, tables, mass = _collect_totals(state, 3)
            history.append((filter_by_kind(state, _SAMPLE), customers, tables))

        samples, customers, tables = zip(*history[sampler.burn_in :])
        count_blocks = filter_by_kind(cells, _PAIRS), filter_by_kind(
            slices, _VOCABULARY
        )
        blocks = by_address(
            partial(_build_scoring_block, sampler), *count_blocks, *samples
        )
        totals = _Totals(grid, sampler, int(n_tokens), int(n_words), customers, tables)
        return LanguageModel(
            create_persistent_store(docs.sparkSession).store(blocks, "kind"), totals
        )


def _collect_totals(parcels: DataFrame, n_totals: int) -> np.ndarray:
    rows = sorted(filter_by_kind(parcels, _TOTALS).collect())
    return sum((Parcel(**row.asDict()).arrays()[0] for row in rows), np.zeros(n_totals))


def _unpack_in_batches(parcels: Iterator[Parcel]) -> Iterator[list[list[np.ndarray]]]:
    """Deserialize the parcels' arrays in batches small enough to fit in a task's memory."""
    sized_arrays = ((len(arrays[0]), arrays) for arrays in map(Parcel.arrays, parcels))
    return batch_by_size(sized_arrays, MAX_TOKENS_PER_BATCH)


def _merge_counts_by_key(parcels: Iterator[Parcel]) -> list[np.ndarray]:
    """Group by the parcels' first array and sum the others. Return the sorted keys and the sums."""
    merged = []
    for batch in _unpack_in_batches(parcels):
        keys, *columns = map(np.concatenate, zip(*merged, *batch))
        codes, keys = pd.factorize(keys, sort=True)
        merged = [
            [
                keys,
                *(
                    np.bincount(codes, column).astype(column.dtype)
                    for column in columns
                ),
            ]
        ]
    return merged[0]


def _sum_by_index(indices: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, counts, size).astype(np.int64)


def _aggregate_bigram_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum the counts per distinct bigram and return the arrays of a ``_PAIRS`` parcel, sorted by hash."""
    (rows, contexts), (columns, words) = (
        pd.factorize(h, sort=True) for h in (contexts, words)
    )
    pairs, codes = np.unique(rows * len(words) + columns, return_inverse=True)
    return [
        contexts,
        words,
        *np.divmod(pairs, len(words) or 1),
        _sum_by_index(codes, counts, len(pairs)),
    ]


def _count_cell(grid: Grid, cell: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
    """Merge a cell's counts in bounded batches, and send the marginal counts to its two slices."""
    merged = []
    for batch in _unpack_in_batches(parcels):
        merged += [(contexts, words, counts) for contexts, words, _, counts in batch]
        pairs = _aggregate_bigram_counts(*map(np.concatenate, zip(*merged)))
        merged = [(pairs[0][pairs[2]], pairs[1][pairs[3]], pairs[4])]
    counts = pairs[4]
    repeats = _aggregate_bigram_counts(*(column[counts > 1] for column in merged[0]))
    yield Parcel.of(_PAIRS, cell, pairs)
    yield Parcel.of(_REPEATS, cell, repeats[2:])
    for side in SIDES:
        hashes, address = pairs[side], grid.slice_address(cell, side)
        sums = [
            _sum_by_index(pairs[2 + side], weights, len(hashes))
            for weights in (counts, counts == 1)
        ]
        yield Parcel.of(_COUNTS, address, [hashes, *sums])
        yield Parcel.of(_QUESTION, address, [repeats[side]], sender=cell)


def _count_slice(address: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
    """Aggregate the token count and singleton bigram count of each hash in a slice."""
    hashes, token_counts, singleton_counts = _merge_counts_by_key(parcels)
    yield Parcel.of(_VOCABULARY, address, [hashes, token_counts, singleton_counts])
    if Grid.side_of(address) == WORD:
        yield Parcel.of(_TOTALS, address, [np.array([token_counts.sum(), len(hashes)])])


def _index_repeated_hashes(address: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
    """Resolve each cell's hashes to slice indices once, so that the sweeps never shuffle hashes."""
    hashes, _, singleton_counts = next(parcels).arrays()
    yield Parcel.of(_SINGLES, address, [singleton_counts])
    for request in parcels:
        indices = np.searchsorted(hashes, *request.arrays())
        yield Parcel.of(_PLACES, request.sender, [indices], Grid.side_of(address))
        yield Parcel.of(_QUESTION, address, [indices], request.sender)


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep and the global variables shared by all blocks during it."""

    grid: Grid
    sampler: GibbsSampler
    number: int
    parent_mass: float
    uniform_mass: float
    parent_rate: float

    def seat_cell(self, cell: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        repeats, (context_indices,), (word_indices,), *responses = map(
            Parcel.arrays, parcels
        )
        rows, columns, counts = repeats
        tables = np.ones(len(counts), np.int64)
        if responses:
            (rates,), (masses,) = responses
            parent_probs = (masses.astype(float) + self.uniform_mass) / self.parent_mass
            rng = self.sampler.random(self.number, cell)
            prior = self.sampler.contexts
            tables = sample_table_counts(
                counts, rates[rows] * parent_probs[columns], prior.discount, rng
            )
        yield from self._sample(cell, tables)
        for side, indices in zip(SIDES, (context_indices, word_indices)):
            sums = _sum_by_index(repeats[side], tables, len(indices))
            yield Parcel.of(
                _COUNTS, self.grid.slice_address(cell, side), [indices, sums]
            )

    def seat_slice(self, address: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        if address >= 0:
            yield from parcels
            return
        (tables,) = next(parcels).arrays()
        by_kind = groupby(parcels, attrgetter("kind"))
        for indices, sums in map(Parcel.arrays, next(by_kind)[1]):
            tables[indices] += sums

        rng = self.sampler.random(self.number, address)
        parent_prior = self.sampler.parent
        if Grid.side_of(address) == CONTEXT:
            state = tables
            gamma_draws = self.sampler.contexts.draw_rate(tables, rng)
        else:
            rates = np.full(len(tables), self.parent_rate)
            parent_tables = sample_table_counts(
                tables, rates, parent_prior.discount, rng
            )
            state = tables - parent_prior.discount * parent_tables
            gamma_draws = rng.gamma(state)
            totals = np.array([tables.sum(), parent_tables.sum(), gamma_draws.sum()])
            yield Parcel.of(_TOTALS, address, [totals])
        yield from self._sample(address, state.astype(np.float32))
        for request in next(by_kind)[1]:
            (indices,) = request.arrays()
            values = gamma_draws[indices].astype(np.float32)
            yield Parcel.of(_ANSWER, request.sender, [values], Grid.side_of(address))

    def _sample(self, address: int, state: np.ndarray) -> Iterator[Parcel]:
        if self.number >= self.sampler.burn_in:
            yield Parcel.of(_SAMPLE, address, [state], self.number)


def _build_scoring_block(
    sampler: GibbsSampler, address: int, parcels: Iterator[Parcel]
) -> Iterator[Parcel]:
    """Combine a block's counts and samples. A bigram's value is its count minus its mean discount."""
    count_arrays, *samples = map(Parcel.arrays, parcels)
    states = np.array([state for (state,) in samples])
    if address < 0:
        yield Parcel.of(_VOCABULARY, address, [*count_arrays[:2], states])
        return
    counts = count_arrays.pop()
    tables = np.ones(len(counts))
    tables[counts > 1] = states.mean(axis=0)
    discounted_counts = counts - sampler.contexts.discount * tables
    yield Parcel.of(
        _PAIRS, address, [*count_arrays, discounted_counts.astype(np.float32)]
    )


class _BigramBatcher:
    """Splits a cell's bigrams into batches of bounded size, each with a unique address."""

    def __init__(self, grid: Grid):
        self.grid, self.made = grid, 0

    def __call__(self, cell: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
        for batch in _unpack_in_batches(parcels):
            self.made += 1
            batch_address = TaskContext.get().partitionId() << 32 | self.made
            *columns, counts = map(np.concatenate, zip(*batch))
            codes, uniques = zip(*map(pd.factorize, columns))
            yield Parcel.of(_BUNDLE, batch_address, [*codes, counts, uniques[2]], cell)
            for side in SIDES:
                slice_address = self.grid.slice_address(cell, side)
                yield Parcel.of(
                    _QUESTION, slice_address, [uniques[side]], batch_address
                )


def _look_up(address: int, parcels: Iterator[Parcel]) -> Iterator[Parcel]:
    """Respond to lookups with the hashes, their token counts and states. Unknown hashes get zeros."""
    vocabulary = pd.Index([], np.uint64)
    token_counts = np.zeros(1, np.int64)
    states = np.zeros((1, 1))
    for parcel in parcels:
        hashes, *values = parcel.arrays()
        if parcel.kind == _VOCABULARY:
            vocabulary = pd.Index(hashes)
            token_counts, states = (
                np.insert(array, len(hashes), 0, axis=-1) for array in values
            )
        else:
            indices = vocabulary.get_indexer(hashes)
            response = [hashes, token_counts[indices], states[:, indices]]
            yield Parcel.of(_ANSWER, parcel.sender, response, Grid.side_of(address))


@dataclass(frozen=True)
class _Totals:
    """Global statistics needed for scoring. The parent's counts have one entry per sample."""

    grid: Grid
    sampler: GibbsSampler
    n_tokens: int
    n_words: int
    parent_customers: tuple[float, ...]
    parent_tables: tuple[float, ...]

    def score_bundle(
        self, n_buckets: int, _: int, parcels: Iterator[Parcel]
    ) -> Iterator[Parcel]:
        *known_pairs, context_stats, word_stats, batch = map(Parcel.arrays, parcels)
        (contexts, customers, tables), (words, token_counts, word_weights) = (
            context_stats,
            word_stats,
        )
        rows, columns, key_indices, counts, keys = batch
        context_prior = self.sampler.contexts
        parent_prior = self.sampler.parent

        uniform_weight = parent_prior.new_table_weight(
            np.c_[list(self.parent_tables)]
        ) / (self.n_words + 1)
        parent_probs = (word_weights + uniform_weight) / (
            parent_prior.strength + np.c_[list(self.parent_customers)]
        )
        backoff_weights = np.broadcast_to(
            context_prior.new_table_weight(tables), (len(parent_probs), len(contexts))
        )
        bigram_weights = sum(
            w[rows] * p[columns] for w, p in zip(backoff_weights, parent_probs)
        ) / len(parent_probs)
        if known_pairs:
            bigram_weights += _lookup_bigram_values(
                *known_pairs, contexts, words, rows, columns
            )

        unigram_probs = (token_counts + BASE_SMOOTHING) / (
            self.n_tokens + BASE_SMOOTHING * (self.n_words + 1)
        )
        word_metrics = (
            words == BOUNDARY_TOKEN,
            np.ones(len(words)),
            token_counts > 0,
            np.log10(unigram_probs),
        )
        sums = [
            np.bincount(key_indices, counts * values[columns])
            for values in word_metrics
        ]
        log_probs = np.log10(
            bigram_weights / (context_prior.strength + customers)[rows]
        )
        sums.append(np.bincount(key_indices, counts * log_probs))
        order = np.argsort(keys % n_buckets)
        for start, stop in pairwise(find_run_offsets(keys[order] % n_buckets)):
            bucket_arrays = [column[order[start:stop]] for column in (keys, *sums)]
            yield Parcel.of(_SHARES, bucket_arrays[0][0] % n_buckets, bucket_arrays)


def _sum_partial_scores(_: int, parcels: Iterator[Parcel]) -> Iterator[pa.RecordBatch]:
    """Sum the partial scores into one row per key, since a document's bigrams span many cells."""
    keys, *sums = _merge_counts_by_key(parcels)
    yield pa.record_batch({"key": keys, **dict(zip(_SUM_COLUMNS, sums))})


def _lookup_bigram_values(
    pairs: list[np.ndarray],
    contexts: np.ndarray,
    words: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Return the stored value of each bigram (``contexts[rows]``, ``words[columns]``), or 0 if unseen."""
    known_contexts, known_words, known_rows, known_columns, values = pairs
    rows = pd.Index(known_contexts).get_indexer(contexts)[rows]
    columns = pd.Index(known_words).get_indexer(words)[columns]
    # An unknown context or word has index -1, so its packed bigram key is negative and never matches.
    indices = pd.Index(mix64(known_rows << 32 | known_columns)).get_indexer(
        mix64(rows << 32 | columns)
    )
    return np.append(values, 0)[indices]
