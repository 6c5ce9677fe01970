"""Detect benchmark passages in training documents, even where some words were replaced.

A spaced seed is a hash of the words at the 1 positions of a fixed mask, so it is unaffected by
changes at the 0 positions (Ma, Tromp and Li, "PatternHunter", 2002). Documents and benchmark items
are joined on their seeds, and the words around each hit are then compared position by position. A
fixed-size Bloom filter removes nearly all non-matching seeds before the join, and texts are never
shuffled to find hits.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import to_list_array, to_struct_array
from tractwise.llm.tables import (
    DOCUMENT_KEY,
    join_to_documents,
    broadcast_if_small,
    document_key_columns,
    create_persistent_store,
    temporary,
    unused_column_name,
)
from tractwise.llm.texts import Texts, apply_text_udf

# The Bloom filter takes 8 MB. Each seed sets two bits, indexed by two slices of its hash.
# A benchmark that saturates the filter makes the join larger, but never changes the result.
BLOOM_FILTER_BITS = 26
_BLOOM_FILTER_SHIFTS = (0, BLOOM_FILTER_BITS)

_SEED_TYPE = "array<struct<seed: bigint, position: bigint, n_words: bigint, around: array<bigint>>>"
_PADDING_HASH = 0


@dataclass(frozen=True)
class SeedSearch:
    """Configuration for the spaced-seed contamination search.

    A document is contaminated if at least ``min_matches`` of ``window`` aligned words match a
    benchmark item. The default ``masks`` guarantee a seed hit for every such overlap. Items with
    fewer than ``min_matches`` words must match in full. Items with fewer than ``min_item_words``
    words are skipped, as they are too common to indicate contamination. Matching ignores case and
    punctuation.
    """

    masks: tuple[str, ...] = ("110111", "11100101", "110100011")
    window: int = 13
    min_matches: int = 10
    min_item_words: int = 6

    def __post_init__(self):
        if max(map(len, self.masks)) > self.window or self.before + self.window > 63:
            raise ValueError(
                "The window must hold every mask, and at most about 32 words."
            )

    @property
    def before(self) -> int:
        """Maximum number of words by which a window can start before a seed hit."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SeedSearch = SeedSearch()
) -> DataFrame:
    """Add ``contaminated``, the matching ``item_ids`` and the number of ``matched_words``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are searched in full. A null or
    empty text on either side matches nothing, as does an empty benchmark. An item with a null ID
    still flags a document but is omitted from ``item_ids``. Duplicate rows get the same result,
    and existing columns with the output names are overwritten.
    """
    overlap_col_name = unused_column_name(docs)
    overlap_col = F.col(overlap_col_name)
    overlaps_df = find_overlaps(docs, benchmark, search)
    output_columns = {
        "contaminated": overlap_col.isNotNull(),
        "item_ids": F.coalesce(overlap_col["item_ids"], F.array()),
        "matched_words": F.coalesce(overlap_col["matched_words"], F.lit(0)),
    }
    return (
        join_to_documents(docs, overlaps_df, overlap_col_name)
        .withColumns(output_columns)
        .drop(overlap_col_name)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SeedSearch = SeedSearch()
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, with their columns unchanged."""
    return join_to_documents(
        docs,
        find_overlaps(docs, benchmark, search),
        unused_column_name(docs),
        "left_anti",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, search: SeedSearch
) -> DataFrame:
    """Materialize one row per contaminated document, with ``item_ids`` and ``matched_words``."""
    spark = docs.sparkSession
    with temporary(spark) as temp_store:
        benchmark_seeds_df = temp_store.store(
            _extract_benchmark_seeds(benchmark, search)
        )
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(benchmark_seeds_df))
        seeds_col = apply_text_udf(partial(_extract_seeds, search, bloom), _SEED_TYPE)
        doc_seeds_df = docs.select(*document_key_columns(), "text").select(
            *DOCUMENT_KEY, seeds_col.alias("seeds")
        )
        verified_df = (
            doc_seeds_df.select(*DOCUMENT_KEY, F.inline("seeds"))
            .join(broadcast_if_small(benchmark_seeds_df), "seed")
            .withColumn("equal", _word_match_bitmask(search))
            .withColumn("matched", _matching_window_bitmask(search))
        )
        context_start = F.col("position") - search.before
        matched_positions = F.filter(
            F.sequence(
                context_start, context_start + search.before + search.window - 1
            ),
            lambda _, offset: F.bit_get("matched", offset) == 1,
        )
        overlaps_df = (
            verified_df.select(
                *DOCUMENT_KEY, "item_id", F.explode(matched_positions).alias("word")
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.size(F.collect_set("word")).cast("long").alias("matched_words"),
            )
        )
        overlaps_df = create_persistent_store(spark).store(overlaps_df)
        bloom.destroy()
        return overlaps_df


def _extract_benchmark_seeds(benchmark: DataFrame, search: SeedSearch) -> DataFrame:
    seeds_col = apply_text_udf(partial(_extract_seeds, search, None), _SEED_TYPE)
    return (
        benchmark.select("item_id", seeds_col.alias("seeds"))
        .select("item_id", F.inline("seeds"))
        .filter(F.col("n_words") >= search.min_item_words)
        .select(
            "seed",
            "item_id",
            F.col("around").alias("item_words"),
            F.least("n_words", F.lit(search.min_matches)).alias("needed"),
        )
    )


def _build_bloom_filter(benchmark_seeds_df: DataFrame) -> np.ndarray:
    """Build the Bloom filter on the executors, collecting at most 2^20 64-bit words."""
    bit_indices = [
        F.shiftright("seed", shift).bitwiseAND(2**BLOOM_FILTER_BITS - 1)
        for shift in _BLOOM_FILTER_SHIFTS
    ]
    nonzero_words = (
        benchmark_seeds_df.select(F.explode(F.array(*bit_indices)).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(2**BLOOM_FILTER_BITS // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _extract_seeds(
    search: SeedSearch, bloom: Broadcast | None, column: pa.Array
) -> pa.Array:
    """Return each text's seeds with their context word hashes, filtered by ``bloom`` if given."""
    words = Texts.normalized(column).words
    seeds_per_mask = []
    for mask in search.masks:
        seed_starts, seeds = words.windows(
            [offset for offset, bit in enumerate(mask) if bit == "1"]
        )
        for shift in _BLOOM_FILTER_SHIFTS if bloom else ():
            bit_indices = (seeds.view(np.int64) >> shift) & (2**BLOOM_FILTER_BITS - 1)
            candidate_indices = np.flatnonzero(
                (bloom.value[bit_indices >> 6] >> (bit_indices & 63)) & 1
            )
            seed_starts, seeds = (
                seed_starts[candidate_indices],
                seeds[candidate_indices],
            )
        seeds_per_mask.append((seed_starts, seeds))
    seed_starts, seeds = map(np.concatenate, zip(*seeds_per_mask))
    sort_order = np.argsort(seed_starts)
    seed_starts, seeds = seed_starts[sort_order], seeds[sort_order]

    text_start, text_end = (
        words.bounds[words.owners[seed_starts] + offset] for offset in (0, 1)
    )
    context_indices = seed_starts[:, None] + np.arange(-search.before, search.window)
    in_bounds = (context_indices >= text_start[:, None]) & (
        context_indices < text_end[:, None]
    )
    context_hashes = np.where(
        in_bounds, words.hashes[context_indices * in_bounds], np.uint64(_PADDING_HASH)
    )
    seed_structs = to_struct_array(
        {
            "seed": seeds,
            "position": seed_starts - text_start,
            "n_words": text_end - text_start,
            "around": to_list_array(
                context_hashes.ravel(),
                np.arange(len(seed_starts) + 1) * context_indices.shape[1],
            ),
        }
    )
    return to_list_array(seed_structs, np.searchsorted(seed_starts, words.bounds))


def _word_match_bitmask(search: SeedSearch) -> Column:
    """Return a bitmask of the positions around a hit where the document and item words match."""
    bit_exprs = (
        f"if(around[{i}] = item_words[{i}] AND around[{i}] != {_PADDING_HASH}, {1 << i}L, 0L)"
        for i in range(search.before + search.window)
    )
    return F.expr(" | ".join(bit_exprs))


def _matching_window_bitmask(search: SeedSearch) -> Column:
    """Return the ``equal`` bits that fall in a window with at least ``needed`` matches."""
    window_exprs = (
        f"equal & {2**search.window - 1 << start}L"
        for start in range(search.before + 1)
    )
    return F.expr(
        " | ".join(
            f"if(bit_count({bits}) >= needed, {bits}, 0L)" for bits in window_exprs
        )
    )
